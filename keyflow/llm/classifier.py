"""Quality classifier: logistic regression on hashed word n-grams.

Training follows the regularised leader: each weight keeps the sum of its gradients
and of their squares, and is zero until the evidence outweighs the penalty. A score is
the dot product of a text's n-gram shares with the weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.config import ship_to_workers
from keyflow.llm.tables import map_batches
from keyflow.llm.words import BASE, hash_words, mix, slices, split_words

DIMENSIONS = 1 << 18
SCALE = 16.0
#: Learning rate and its offset, and the two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashed single words and pairs, one after another, and where they start and end.

    Runs of punctuation are words of their own, and a word that equals the one before it
    pairs up as "repeated", whatever it is.
    """
    apart = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([^\pL\pN\s]+)", r" \1 ")
    words, offsets = split_words(apart, lower=False)
    hashes = hash_words(words)
    pairs = np.zeros(len(hashes), np.uint64)
    pairs[1:] = np.where(hashes[1:] == hashes[:-1], np.uint64(1), hashes[:-1] * np.uint64(BASE) + hashes[1:])
    pairs[offsets[:-1][offsets[:-1] < len(pairs)]] = 0  # a first word has none before it
    both = np.stack([hashes, mix(pairs)], axis=1).ravel()
    return (both % np.uint64(DIMENSIONS)).astype(np.int64), 2 * offsets


def learn(rows: list[np.ndarray], labels: np.ndarray, passes: int = 3) -> np.ndarray:
    """Weights and, last, the bias, from each text's features and its label."""
    sums, squares = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = sums[at]
        return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(squares[at])) / ALPHA + L2))

    shares = []
    for row in rows:
        at, count = np.unique(row, return_counts=True)
        shares.append((np.append(at, DIMENSIONS), np.append(SCALE * count / max(len(row), 1), 1.0)))
    for _ in range(passes):
        for (at, share), label in zip(shares, labels, strict=True):
            own = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(own @ share, -30, 30))) - label) * share
            grown = squares[at] + gradient**2
            sums[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / ALPHA * own
            squares[at] = grown
    return weights(slice(None))


#: Below this place stands how many parts have learnt.
PART = -1


def _learn_part(table: pa.Table) -> pa.Table:
    table = table.sort_by("order").combine_chunks()
    rows = []
    for batch in slices(table.to_batches(), "text"):
        flat, offsets = features(batch.column("text"))
        rows += [flat[a:b] for a, b in pairwise(offsets.tolist())]
    learnt = learn(rows, table["label"].to_numpy())
    used = np.flatnonzero(learnt)
    return pa.table({"at": pa.array(np.append(used, PART), pa.int32()), "weight": pa.array(np.append(learnt[used], 1.0))})


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, parts: int = 4) -> np.ndarray:
    """Learn from up to ``max_rows`` labelled texts, chosen by a hash of their ids.

    Each of ``parts`` tasks learns from its own share, and the weights of those that have one are averaged. The
    model has a fixed size. Without labels, all weights are 0.
    """
    ship_to_workers(docs.sparkSession)
    labels = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    order = F.xxhash64("doc_id")
    chosen = labels.select(F.col("doc_id").alias("_id"), F.col("label").cast("double").alias("label"), order.alias("order"))
    chosen = F.broadcast(chosen.orderBy("order").limit(max_rows))
    docs = docs.select("doc_id", "text")
    rows = docs.join(chosen, docs["doc_id"] == chosen["_id"]).select(
        F.pmod("order", F.lit(parts)).alias("part"), "order", "label", F.col("text").cast("string").alias("text")
    )
    learnt = rows.groupBy("part").applyInArrow(_learn_part, "at int, weight double")
    learnt = learnt.groupBy("at").agg(F.sum("weight").alias("weight")).toArrow()
    weights = np.zeros(DIMENSIONS + 2)  # the last place is PART
    weights[learnt["at"].to_numpy()] = learnt["weight"].to_numpy()
    return weights[:PART] / max(weights[PART], 1.0)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, score)`` for every row: the probability of label 1. Null and empty texts get that of the bias alone."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            flat, offsets = features(batch.column("text"))
            sums = np.append(0.0, np.cumsum(weights[flat]))
            mean = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)
            chance = 1 / (1 + np.exp(-np.clip(SCALE * mean + weights[-1], -30, 30)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(chance)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", F.col("text").cast("string").alias("text")), work, f"doc_id {kind}, score double")
