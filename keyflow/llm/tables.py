"""Helpers for tables between the steps of an operator."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.config import ship_to_workers

ID_BUCKETS = 1 << 21


def keep(df: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder and go on from there, so that lost executors cost no earlier step."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="keyflow-checkpoint-"))
    return df.checkpoint()


def map_batches(
    df: DataFrame, work: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor."""
    ship_to_workers(df.sparkSession)
    return df.mapInArrow(work, schema)


def likely(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Drop most rows whose ``column`` isn't in ``ids``, before a join that drops the rest.

    Texts that no join needs are then never shuffled. The table of hashed ids has a fixed size.
    """
    bucket = lambda name: F.pmod(F.xxhash64(name), F.lit(ID_BUCKETS)).cast("int").alias("_bucket")
    wanted = np.zeros(ID_BUCKETS, bool)
    wanted[ids.select(bucket(ids.columns[0])).distinct().toArrow()["_bucket"].to_numpy()] = True

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.filter(pa.array(wanted[batch.column("_bucket").to_numpy()]))
            yield kept.drop_columns(["_bucket"])

    return map_batches(rows.select("*", bucket(column)), work, rows.schema)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the edges ``(a, b)``: one row ``(node, root)`` per node, root being its smallest node.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. A node with very
    many neighbours is only ever aggregated and joined, never gathered in one place.
    Nodes without an edge to another node, and null nodes, have no row.
    """
    stars = keep(
        edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    seen = None
    while True:
        mark = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == seen:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                stars.select("v", F.col("v")).distinct()
            )
        seen = mark
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        near = larger.join(least, "u")
        stars = keep(near.where("v != m").select("v", "m").union(least).toDF("u", "v").distinct())


def group_bounds(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Give each row the smallest and largest ``value`` of its ``key`` as ``first`` and ``last``; drop keys of one value.

    ``salt`` is negative for ordinary keys. Rows of a very frequent key carry salts
    from 0 up: their parts are sorted apart and only the parts' bounds meet.
    """
    part = Window.partitionBy(key, "salt")
    bounds = rows.withColumns({"first": F.min(value).over(part), "last": F.max(value).over(part)})
    bounds = keep(bounds.where("salt >= 0 or first != last"))
    parts = bounds.where("salt >= 0")
    whole = parts.groupBy(key).agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first != last")
    parts = parts.drop("first", "last").join(whole, key).select(bounds.columns)
    return bounds.where("salt < 0").union(parts)


def joined_groups(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` items, the smallest item that it reaches over the links ``left`` to ``right``."""
    group = np.arange(count)
    while True:
        before = group.copy()
        low = np.minimum(group[left], group[right])
        np.minimum.at(group, left, low)
        np.minimum.at(group, right, low)
        group = group[group]
        if (group == before).all():
            return group
