"""Language model on a probabilistic suffix tree.

The tree predicts the next byte of a text from the longest context that it holds.
A context enters the tree if it is frequent enough and if its next bytes differ by more
than chance from what the tree predicts from shorter contexts. Its distribution is
smoothed with that prediction.

The tree grows with the corpus and stays a Spark table: a chance for every run of a
context and its next byte. The most frequent runs are sent to every task, and texts
reach all others by a join. Texts are read as lower-case words with one space
between them and a final end mark, so a text's probability doesn't depend on its
white space. Word counts give a plain unigram model to compare with.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import keep, map_batches
from keyflow.llm.words import hash_words, row_of, slices, split_words

DEPTH = 6
#: A context needs so many occurrences for a test of its next bytes.
LEAST = 20
END = "\n"
#: The share of all tokens from which on a word's count is sent to every task: at most 4 million words.
FREQUENT = 2.5e-7
#: The same for runs of bytes: at most 10 million.
FREQUENT_RUN = 1e-7


def byte_stream(words: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, and where each starts: a gap of ``DEPTH`` bytes that ends in a mark, words, an end mark."""
    lists = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), words)
    gap = pa.scalar("\0" * (DEPTH - 1) + END, pa.large_string())
    whole = pc.binary_join_element_wise(gap, pc.binary_join(lists, pa.scalar(" ", pa.large_string())), pa.scalar(END, pa.large_string()), pa.scalar("", pa.large_string()))
    return np.frombuffer(whole.buffers()[2], np.uint8), np.frombuffer(whole.buffers()[1], np.int64)[: len(whole) + 1]


def byte_runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the ``DEPTH`` bytes before it, as a number, and the row of its text."""
    run = np.zeros(max(0, len(data) - DEPTH), np.uint64)
    for k in range(DEPTH + 1):
        run = (run << np.uint64(8)) | data[k : k + len(run)]
    inside = np.ones(len(run), bool)
    for k in range(DEPTH):  # runs that end inside the next text's gap
        inside[(starts[1:-1] + k - DEPTH)] = False
    return run[inside], np.repeat(np.arange(len(starts) - 1), np.diff(starts) - DEPTH)


def _merged(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(values)
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (kind 0) and of runs of ``DEPTH + 1`` bytes (kind 1), summed over the task."""
    sums = [(np.empty(0, np.uint64), np.empty(0, np.int64))] * 2
    for batch in slices(batches, "text"):
        words, offsets = split_words(batch.column("text"))
        data, starts = byte_stream(words, offsets)
        run, _ = byte_runs(data, starts)
        ended = np.append(hash_words(words), np.repeat(end_word(), len(batch)))
        for kind, values in enumerate((ended, run)):
            own, counts = np.unique(values, return_counts=True)
            sums[kind] = _merged(np.append(sums[kind][0], own), np.append(sums[kind][1], counts))
    for kind, (values, counts) in enumerate(sums):
        for part in np.array_split(np.arange(len(values)), len(values) // 100_000 + 1):
            yield pa.record_batch({
                "kind": pa.array(np.full(len(part), kind), pa.int32()), "value": pa.array(values[part].view(np.int64)), "n": pa.array(counts[part]),
            })


def end_word() -> np.uint64:
    return hash_words(pa.array([END]))[0]


def next_byte_chances(runs: DataFrame) -> DataFrame:
    """The ``chance`` of each run's last byte after the bytes before it.

    ``runs`` has each ``value``, a number whose last byte is the latest, and how often it
    occurs in training as ``n``, which may be 0.
    """
    total = runs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    context, last = Window.partitionBy("context"), None
    for length in range(DEPTH + 1):
        ending = lambda size: F.col("value").bitwiseAND((1 << 8 * size) - 1)
        part = runs.select("value", "n")
        if length < DEPTH:
            part = part.groupBy(ending(length + 1).alias("value")).agg(F.sum("n").alias("n"))
        if last is None:
            last = part.withColumn("chance", ((F.col("n") + 1) / F.lit(total + 256.0)).cast("float"))
            continue
        part = part.join(last.select(F.col("value").alias("shorter"), "chance"), ending(length) == F.col("shorter")).drop("shorter")
        part = part.repartition(F.shiftright("value", 8)).withColumn("context", F.shiftright("value", 8))
        gain = F.when(F.col("n") > 0, F.col("n") * F.log(F.col("n") / F.col("chance")))
        part = part.withColumns({"size": F.sum("n").over(context), "kinds": F.count_if(F.col("n") > 0).over(context), "gain": F.sum(gain).over(context)})
        # The context's next bytes gain more over the shorter contexts than their number would by chance.
        chosen = (F.col("size") >= LEAST) & (F.col("gain") - F.col("size") * F.log("size") > 0.5 * F.col("kinds") * F.log("size"))
        for k in range(length):  # contexts don't reach into the gap before a text
            chosen &= F.shiftright("context", 8 * k).bitwiseAND(255) > 0
        smoothed = (F.col("n") + F.col("kinds") * F.col("chance")) / (F.col("size") + F.col("kinds"))
        last = part.select("value", "n", F.when(chosen, smoothed).otherwise(F.col("chance")).cast("float").alias("chance"))
    return last


def _times(values: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct values: the row, the value and how often it occurs there."""
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(fresh)
    return row[first], values[first], np.diff(np.append(first, len(order)))


def _found(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value in the sorted ``known``, and whether it is there."""
    place = np.searchsorted(known, values).clip(max=max(len(known) - 1, 0))
    return place, known[place] == values if len(known) else np.zeros(len(values), bool)


def _score(known: np.ndarray, known_counts: np.ndarray, runs: np.ndarray, chances: np.ndarray):
    """For each text one row with its own sums (kind 2), and one for each further word (kind 0) and run of bytes (kind 1)."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n = len(batch)
            words, offsets = split_words(batch.column("text"))
            run, run_row = byte_runs(*byte_stream(words, offsets))
            place, often = _found(run, runs)
            scores = np.bincount(run_row[often], chances[place[often]], n)
            rare_runs = _times(run[~often], run_row[~often])
            hashes, row = hash_words(words), row_of(offsets)
            place, often = _found(hashes, known)
            sums = np.bincount(row[often], np.log10(known_counts[place[often]] + 1.0), n)
            rare_words = _times(hashes[~often], row[~often])
            whole = np.arange(n), batch.column("row").to_numpy().view(np.uint64), np.zeros(n, np.int64)
            rows, values, times = (np.concatenate(x) for x in zip(whole, rare_words, rare_runs, strict=True))
            pad = lambda own, kind: pa.array(np.append(own, np.zeros(len(rows) - n)).astype(kind))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(rows)), "row": batch.column("row").take(pa.array(rows)),
                "kind": pa.array(np.repeat([2, 0, 1], [n, len(rare_words[0]), len(rare_runs[0])]), pa.int32()),
                "value": pa.array(values.view(np.int64)), "times": pa.array(times),
                "n_tokens": pad(np.diff(offsets) + 1, np.int64), "n_known": pad(np.bincount(row[often], minlength=n), np.int64),
                "base": pad(sums, np.float64), "score": pad(scores, np.float64),
            })

    return work


def score_texts(docs: DataFrame, training: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """Learn from the texts of ``training`` and score those of ``docs``.

    Both have ``doc_id`` and ``text``; other columns are ignored. One row per row of
    ``docs``: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (of these, seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under word counts plus
    one) and ``score`` (log10 probability under the suffix tree). Null texts are empty.
    All counts cover all training texts, and the tree has every context that they bear out.
    ``others`` may name the rows of ``docs`` that aren't in ``training``, so that only they are read for new runs.
    """
    text = F.col("text").cast("string").alias("text")
    counts = map_batches(training.select(text), _count, "kind int, value long, n long")
    counts = keep(counts.groupBy("kind", "value").agg(F.sum("n").alias("n")))
    words, runs = counts.where("kind = 0").select("value", "n"), counts.where("kind = 1").select("value", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    seen = map_batches((docs if others is None else others).select(text), _count, "kind int, value long, n long").where("kind = 1")
    runs = keep(next_byte_chances(keep(runs.union(seen.select("value", F.lit(0))).groupBy("value").agg(F.sum("n").alias("n")))))
    total = runs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = runs.where(F.col("n") >= max(1, FREQUENT_RUN * total)).select("value", F.log10("chance").cast("float").alias("log")).toArrow().sort_by("value")

    known = words.where(F.col("n") >= FREQUENT * tokens).toArrow()
    hashes = known["value"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    work = _score(hashes[order], known["n"].to_numpy()[order], frequent["value"].to_numpy().view(np.uint64), frequent["log"].to_numpy())
    numbered = docs.select("doc_id", text, F.monotonically_increasing_id().alias("row"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = map_batches(
        numbered, work,
        f"doc_id {kind}, row long, kind int, value long, times long, n_tokens long, n_known long, base double, score double",
    )
    known = words.select(F.lit(0).alias("kind"), "value", "n", F.lit(None).cast("float").alias("chance"))
    known = known.union(runs.select(F.lit(1), "value", F.lit(None).cast("long"), "chance"))
    rows = rows.join(known, ["kind", "value"], "left")
    seen = F.coalesce("n", F.lit(0))
    ended = words.where(F.col("value") == int(end_word().view(np.int64))).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return rows.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.sum(F.when(seen > 0, F.col("times")).otherwise(0)) + int(ended > 0)).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (
            F.sum(F.col("base") + F.col("times") * F.log10(seen + 1)) + float(np.log10(ended + 1))
            - F.sum("n_tokens") * float(np.log10(tokens + distinct + 1))
        ).alias("base_score"),
        F.sum(F.col("score") + F.coalesce(F.col("times") * F.log10("chance"), F.lit(0.0))).alias("score"),
    ).drop("row")
