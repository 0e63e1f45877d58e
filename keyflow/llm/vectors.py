"""Near-duplicate vectors by passes over random projections.

Each pass gives every vector a string of sign bits of random projections, and vectors
with equal strings are all compared. Similar vectors agree on most bits; a pair that one
pass separates meets in another. How often a pair agrees depends on its angle alone, so
the length of the strings gives the number of passes for the recall that is asked for,
however closely the vectors lie. The length is that with the least work, by how many
vectors of the table share such strings. Pairs that hold up exactly are united.

All links lie inside the groups that result, so they are counted there, tile by tile,
and never listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from keyflow.config import ship_to_workers
from keyflow.llm.tables import components, joined_groups, keep, map_batches

#: The longest string of sign bits, and the passes by which crowding is measured.
MOST_BITS, TRIALS = 30, 3
#: Vectors of a crowded string that are compared in one go with those of another tile, and rows of them at a time.
TILE, BLOCK = 4096, 256
#: Sending a vector to its place costs as much as so many comparisons.
SENDING = 1024
SIGNED = "node long, size int, signs array<long>, vector array<double>"


def passes_needed(bits: int, threshold: float, recall: float) -> int:
    """Passes after which a pair at the threshold has agreed on all ``bits`` once, with probability ``recall``."""
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    return 1 if meet >= recall else math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _sign_bits(passes: int, bits: int, seed: int):
    """Adds each vector's ``size`` and its sign bits in every pass."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(sizes):
                own = batch.take(pa.array(np.flatnonzero(sizes == size)))
                vectors = _matrix(own.column("vector"))
                signs = np.empty((len(own), passes), np.int64)
                for number in range(passes):
                    planes = np.random.default_rng([seed, number, int(size)]).standard_normal((size, bits))
                    signs[:, number] = (vectors @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64)[::-1])
                yield pa.record_batch({
                    "node": own.column("node"), "size": pa.array(np.full(len(own), size), pa.int32()),
                    "signs": pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * passes, pa.int32()), pa.array(signs.ravel())),
                    "vector": own.column("vector"),
                })

    return work


def near(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs have a cosine of at least ``threshold``, in double precision."""
    lengths = np.linalg.norm(left, axis=1)[:, None] * np.linalg.norm(right, axis=1)[None, :]
    return left @ right.T >= threshold * lengths


def _linked(table: pa.Table, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, other rows, and which of them link. Every pair of rows of one bucket is compared once."""
    vectors, tile = _matrix(table["vector"].chunk(0)), table["tile"].to_numpy()
    i, j = table["i"][0].as_py(), table["j"][0].as_py()
    if i != j:
        left, right = np.flatnonzero(tile == i), np.flatnonzero(tile == j)
        for start in range(0, len(left), BLOCK):
            rows = left[start : start + BLOCK]
            yield rows, right, near(vectors[rows], vectors[right], threshold)
        return
    bucket = table["bucket"].to_numpy()
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], bucket[order], "right")
    for start in range(0, len(order), BLOCK):
        rows = order[start : start + BLOCK]
        others = order[start : ends[start + len(rows) - 1]]
        yield rows, others, np.triu(near(vectors[rows], vectors[others], threshold), 1)


def _join_links(threshold: float):
    """Links that connect the same rows as all links do, at most one per row and block."""

    def work(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes, left, right = table["node"].to_numpy(), [np.empty(0, int)], [np.empty(0, int)]
        for rows, others, linked in _linked(table, threshold):
            i, j = np.nonzero(linked)
            if len(i):
                group = joined_groups(len(nodes), rows[i], others[j])
                left.append(np.flatnonzero(group != np.arange(len(nodes))))
                right.append(group[left[-1]])
        group = joined_groups(len(nodes), np.concatenate(left), np.concatenate(right))
        moved = np.flatnonzero(group != np.arange(len(nodes)))
        return pa.table({"a": pa.array(nodes[moved]), "b": pa.array(nodes[group[moved]])})

    return work


def _count_links(threshold: float):
    def work(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        root, copies = table["bucket"].to_numpy(), table["copies"].to_numpy()
        links = np.zeros(len(root), np.int64)
        for rows, others, linked in _linked(table, threshold):
            linked &= root[rows][:, None] == root[others][None, :]
            links[rows] += linked @ copies[others]
            links[others] += copies[rows] @ linked
        return pa.table({"node": table["node"], "links": pa.array(links)})

    return work


def _least_work(classes: DataFrame, threshold: float, recall: float, seed: int) -> tuple[int, int]:
    """The length of the strings, and the passes, with which the fewest vectors are sent and compared."""
    trials = map_batches(classes.select("node", "vector"), _sign_bits(TRIALS, MOST_BITS, seed), SIGNED)
    lengths = F.explode(F.sequence(F.lit(0), F.lit(MOST_BITS), F.lit(2))).alias("bits")
    trials = trials.select("size", F.posexplode("signs").alias("pass", "signs")).select("*", lengths)
    crowds = trials.groupBy("bits", "pass", "size", F.expr(f"shiftright(signs, {MOST_BITS} - bits)")).agg(F.count("*").cast("double").alias("n"))
    work = {
        r["bits"]: (SENDING * r["rows"] + r["pairs"]) * passes_needed(r["bits"], threshold, recall)
        for r in crowds.groupBy("bits").agg(F.sum("n").alias("rows"), F.sum(F.col("n") * F.col("n")).alias("pairs")).collect()
    }
    bits = min(work, key=work.get, default=0)
    return bits, passes_needed(bits, threshold, recall)


def _meetings(rows: DataFrame) -> GroupedData:
    """Deal out ``rows`` so that any two of the same ``size`` and ``bucket`` meet in one group.

    Small buckets share a group. Crowded ones are cut into tiles, and each two tiles have a group.
    """
    counts = rows.groupBy("size", "bucket").agg(F.count("*").alias("n"))
    crowded = keep(counts.where(F.col("n") > TILE).select("size", "bucket", F.ceil(F.col("n") / TILE).cast("int").alias("tiles")))
    shared = F.lit(rows.count() // TILE + 1)
    rows = rows.join(crowded, ["size", "bucket"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    rows = rows.withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
    place = F.xxhash64("bucket")
    home = F.when(F.col("tiles") > 1, place.bitwiseAND((1 << 63) - 1)).otherwise(-1 - F.pmod(place, shared))
    rows = rows.select("*", home.alias("home"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
    return rows.select("*", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j")).drop("tiles", "other").groupBy("size", "home", "i", "j")


def similar_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.995, seed: int = 0) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. One row per
    input row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id that links reach) and ``kept``, true for that vector. Vectors that are
    null, zero or hold a null or non-finite value link with nothing, and vectors of
    unequal length never link. Equal vectors are compared once. A pair at the threshold is
    found with probability ``recall``, and closer pairs more surely; no pair below it links.
    """
    ship_to_workers(vectors.sparkSession)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = keep(rows.withColumn("vector", F.when(sound, F.transform("vector", lambda x: x + F.lit(0.0)))))
    classes = keep(
        rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    bits, passes = _least_work(classes, threshold, recall, seed)
    signed = keep(map_batches(classes.select("node", "vector"), _sign_bits(passes, bits, seed), SIGNED))
    signed = signed.select("node", "size", "vector", F.posexplode("signs").alias("pass", "signs"))
    signed = signed.withColumn("bucket", F.xxhash64("pass", "signs")).drop("pass", "signs")
    found = components(_meetings(signed).applyInArrow(_join_links(threshold), "a long, b long"))

    groups = keep(classes.join(found, "node").select("node", "copies", "vector", F.size("vector").alias("size"), F.col("root").alias("bucket")))
    links = _meetings(groups).applyInArrow(_count_links(threshold), "node long, links long")
    links = links.groupBy("node").agg(F.sum("links").alias("links"))

    known = classes.join(found, "node", "left").join(links, "node", "left").withColumnRenamed("vector", "_vector")
    joined = rows.join(known, rows["vector"] == known["_vector"], "left")
    component = F.coalesce("root", "node", "vec_id")
    return joined.select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"),
    )
