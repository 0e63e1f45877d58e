"""Event-time sessions per key, split so that a busy key is not one task.

A session is a maximal run of a key's readings, sorted by event time, where each
reading is at most ``gap`` after the one before; readings exactly one gap apart
share a session. It starts at its first event time and ends ``gap`` after its
last one.

A row starts a session when the gap to the previous row (in event time) exceeds
``gap``. Rows are cut into event-time buckets per key:

1. Inside each ``(key, bucket)``, sorted by ``(ts, seq)``, the previous row is
   local except for the bucket's first row, and the latest session start seen so
   far is a running maximum.
2. One summary row per ``(key, bucket)`` (first and last event time, latest local
   start) is enough to decide whether each bucket's first row starts a session
   and which session is still open when the bucket begins; a window over these
   small summaries does that, and the result is joined back.

Each row then knows its session start, and sessions are a plain aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.scan import BUCKET, Buckets, plan_buckets


def session_starts(
    readings: DataFrame,
    gap_s: int = 60,
    key: str = "sensor_id",
    ts: str = "ts_s",
    buckets: Buckets | None = None,
    dedup: bool = False,
) -> DataFrame:
    """Add ``session_start`` (same unit as ``ts``) to every reading."""
    if buckets is None:
        buckets = plan_buckets(readings, ts)
    staged = readings.withColumn(BUCKET, buckets.expr())
    part = [key, BUCKET]
    if buckets.count > 1:
        staged = staged.repartition(*part)
    w = Window.partitionBy(*part).orderBy(ts, "seq")
    rows = staged
    if dedup:
        rows = rows.withColumn("_copy", F.lag("seq", 1).over(w) == F.col("seq"))
        rows = rows.filter(F.col("_copy").isNull() | ~F.col("_copy")).drop("_copy")
    prev = F.lag(ts, 1).over(w)
    rows = rows.withColumn("_local_start", F.when(prev.isNotNull() & (F.col(ts) - prev > gap_s), F.col(ts)))
    rows = rows.withColumn(
        "_in_start", F.max("_local_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    if buckets.count <= 1:
        start = F.coalesce(F.col("_in_start"), F.min(ts).over(Window.partitionBy(*part)))
        return rows.withColumn("session_start", start).drop("_local_start", "_in_start", BUCKET)

    summary = staged.groupBy(*part).agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    local = rows.groupBy(*part).agg(F.max("_local_start").alias("_latest_local"))
    by_bucket = Window.partitionBy(key).orderBy(BUCKET)
    opens = F.lag("_hi", 1).over(by_bucket)
    summary = (
        summary.join(local, on=part, how="left")
        .withColumn("_first_starts", opens.isNull() | (F.col("_lo") - opens > gap_s))
        .withColumn(
            "_cand",
            F.greatest(F.col("_latest_local"), F.when(F.col("_first_starts"), F.col("_lo"))),
        )
        .withColumn(
            "_open_before",
            F.max("_cand").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(*part, "_lo", "_first_starts", "_open_before")
    )
    joined = rows.join(summary, on=part, how="left")
    start = F.greatest(
        F.col("_in_start"),
        F.when(F.col("_first_starts"), F.col("_lo")),
        F.col("_open_before"),
    )
    return joined.withColumn("session_start", start).drop(
        "_local_start", "_in_start", "_lo", "_first_starts", "_open_before", BUCKET
    )


def sessions(
    readings: DataFrame,
    gap_s: int = 60,
    key: str = "sensor_id",
    ts: str = "ts_s",
    value: str | None = None,
    buckets: Buckets | None = None,
    dedup: bool = False,
) -> DataFrame:
    """One row per session: key, ``session_start``, ``session_end`` (timestamps) and ``count``.

    With ``value``, also ``min_``, ``max_`` and ``avg_temperature`` over the
    session's readings whose value is neither null nor NaN.
    """
    started = session_starts(readings, gap_s, key, ts, buckets, dedup)
    aggs = [F.count(F.lit(1)).alias("count"), F.max(ts).alias("_last")]
    if value:
        v = F.when(F.col(value).isNotNull() & ~F.isnan(value), F.col(value))
        aggs += [F.min(v).alias("min_temperature"), F.max(v).alias("max_temperature"),
                 F.avg(v).alias("avg_temperature")]
    out = started.groupBy(key, "session_start").agg(*aggs)
    cols = [
        key,
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds(F.col("_last") + gap_s).alias("session_end"),
        "count",
    ]
    if value:
        cols += ["min_temperature", "max_temperature", "avg_temperature"]
    return out.select(*cols)


def session_parts(
    readings: DataFrame, gap_s: int = 60, key: str = "sensor_id", ts: str = "ts_s"
) -> DataFrame:
    """Sessions among some of the readings: key, ``first_ts``, ``last_ts`` and ``count``.

    A session that spans several event-time buckets comes in one part for each, which
    :func:`joined_parts` joins.
    """
    part = [key, BUCKET]
    staged = readings.select(key, ts, plan_buckets(readings, ts).expr().alias(BUCKET)).repartition(*part)
    w = Window.partitionBy(*part).orderBy(ts)
    before = F.lag(ts, 1).over(w)
    started = staged.withColumn("_start", F.when(before.isNull() | (F.col(ts) - before > gap_s), F.col(ts)))
    started = started.withColumn("first_ts", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return started.groupBy(*part, "first_ts").agg(
        F.max(ts).alias("last_ts"), F.count(F.lit(1)).alias("count")
    ).drop(BUCKET)


def joined_parts(parts: DataFrame, gap_s: int = 60, key: str = "sensor_id") -> DataFrame:
    """Whole sessions from the parts that :func:`session_parts` found in separate batches.

    Parts at most ``gap_s`` apart belong together. The result equals :func:`sessions`
    over all readings at once.
    """
    by_start = Window.partitionBy(key).orderBy("first_ts", "last_ts")
    reached = F.max("last_ts").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reached.isNull() | (F.col("first_ts") - reached > gap_s), F.col("first_ts"))
    return (
        parts.withColumn("_start", starts)
        .withColumn("_start", F.max("_start").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(key, "_start")
        .agg(F.max("last_ts").alias("_last"), F.sum("count").alias("count"))
        .select(
            key,
            F.timestamp_seconds("_start").alias("session_start"),
            F.timestamp_seconds(F.col("_last") + gap_s).alias("session_end"),
            "count",
        )
    )
