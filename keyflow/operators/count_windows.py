"""Count windows: windows of the last N readings of a key rather than of time.

Readings are numbered per key first (a prefix scan that splits hot keys). A
tumbling block is then a plain ``groupBy(key, block)``. A sliding window needs
the ``size - 1`` readings before each firing row; rows are grouped into chunks of
consecutive numbers and each chunk also receives a copy of the last ``size - 1``
rows of the chunk before it, so a bounded row frame inside each chunk sees every
window whole while no key is processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.scan import Agg, Buckets, running

# Consecutive readings of one key handled together by the sliding window.
CHUNK_ROWS = 1_000_000


def number_per_key(
    readings: DataFrame, key: str = "sensor_id", buckets: Buckets | None = None,
    dedup: bool = False,
) -> DataFrame:
    """Add ``n``: 1, 2, 3, ... per key in ``seq`` order."""
    return running(
        readings, [Agg("n", "count", F.lit(1))], keys=[key], buckets=buckets,
        dedup="seq" if dedup else None,
    )


def sliding_count_average(
    readings: DataFrame,
    size: int = 10,
    slide: int = 2,
    key: str = "sensor_id",
    value: str = "temperature",
    buckets: Buckets | None = None,
    chunk_rows: int = CHUNK_ROWS,
    dedup: bool = False,
) -> DataFrame:
    """At every ``slide``-th reading of a key, the mean of its last ``size`` readings.

    Early windows average fewer readings. Returns ``key, n, seq, avg_temperature``.
    """
    numbered = number_per_key(readings, key, buckets, dedup)
    return sliding_average_numbered(numbered, size, slide, key, value, chunk_rows)


def sliding_average_numbered(
    numbered: DataFrame,
    size: int = 10,
    slide: int = 2,
    key: str = "sensor_id",
    value: str = "temperature",
    chunk_rows: int = CHUNK_ROWS,
    emit: str | None = None,
) -> DataFrame:
    """The sliding count-window mean over rows already numbered ``n`` per key.

    Rows where the boolean column ``emit`` is false (for example rows carried
    over from an earlier micro-batch) feed windows but produce no output.
    """
    chunk = F.floor((F.col("n") - 1) / chunk_rows).cast("long")
    in_tail = ((F.col("n") - 1) % chunk_rows) >= (chunk_rows - (size - 1))
    copies = F.when(
        in_tail, F.array(F.struct(chunk.alias("c"), F.lit(False).alias("halo")),
                         F.struct((chunk + 1).alias("c"), F.lit(True).alias("halo")))
    ).otherwise(F.array(F.struct(chunk.alias("c"), F.lit(False).alias("halo"))))
    flag = F.col(emit) if emit else F.lit(True)
    spread = numbered.select(
        key, "n", "seq", value, flag.alias("_emit"), F.explode(copies).alias("_chunk")
    ).select(key, "n", "seq", value, "_emit", F.col("_chunk.c").alias("_c"),
             F.col("_chunk.halo").alias("_halo"))
    w = Window.partitionBy(key, "_c").orderBy("n").rowsBetween(-(size - 1), 0)
    return (
        spread.withColumn("avg_temperature", F.avg(value).over(w))
        .filter(~F.col("_halo") & F.col("_emit") & (F.col("n") % slide == 0))
        .select(key, "n", "seq", "avg_temperature")
    )


def tumbling_count_average(
    readings: DataFrame,
    size: int = 10,
    key: str = "sensor_id",
    value: str = "temperature",
    buckets: Buckets | None = None,
    dedup: bool = False,
) -> DataFrame:
    """Mean of each full block of ``size`` consecutive readings; a partial block never fires."""
    numbered = number_per_key(readings, key, buckets, dedup)
    return (
        numbered.withColumn("block", F.floor((F.col("n") - 1) / size).cast("long") + 1)
        .groupBy(key, "block")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.avg(value).alias("avg_temperature"),
        )
        .filter(F.col("_rows") == size)
        .select(key, "block", "first_seq", "last_seq", "avg_temperature")
    )
