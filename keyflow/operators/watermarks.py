"""Event-time watermarks, lateness classes and event-time window results.

The watermark of a row is the largest event time among all earlier rows (of
every key) minus a fixed delay. Rows of one key therefore close the windows of
other keys, and a row older than the watermark still counts while its own window
is open. The watermark is a global running maximum in arrival order, computed
as a bucketed prefix scan (:mod:`keyflow.operators.scan`), so no task sees the
whole table.

A row's class, with ``end`` the end of its tumbling window:

* ``on_time``: no watermark yet, or ``wm < end``;
* ``update``: ``end <= wm < end + lateness``;
* ``late``: ``wm >= end + lateness``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.time import HIGHEST, instant, later, window_start
from keyflow.operators.rolling import usable
from keyflow.operators.scan import Agg, Buckets, running

ON_TIME = "on_time"
UPDATE = "update"
LATE = "late"


def with_watermark(
    readings: DataFrame,
    delay_s: int = 2,
    ts: str = "ts_s",
    name: str = "wm",
    buckets: Buckets | None = None,
    dedup: bool = False,
) -> DataFrame:
    """Add ``name``: the largest ``ts`` among rows with a lower ``seq``, minus ``delay_s``."""
    out = running(
        readings, [Agg("_seen", "max", ts, exclusive=True)], keys=[], buckets=buckets,
        dedup="seq" if dedup else None,
    )
    return out.withColumn(name, later("_seen", -delay_s)).drop("_seen")


def ascending_watermark(
    readings: DataFrame, ts: str = "ts_s", buckets: Buckets | None = None, dedup: bool = False
) -> DataFrame:
    """Watermark with no delay, and ``out_of_order`` for rows behind it."""
    out = with_watermark(readings, 0, ts, "watermark", buckets, dedup)
    return out.withColumn(
        "out_of_order", F.coalesce(F.col(ts) < F.col("watermark"), F.lit(False))
    )


def delay_report(readings: DataFrame, shares: list[int], size_s: int = 15, ts: str = "ts_s", dedup: bool = False) -> DataFrame:
    """The shortest watermark delay that keeps each wanted share of the readings in their windows.

    ``shares`` are in ten-thousandths. A reading is kept if its window's end lies after the
    watermark, so each reading has a shortest delay of its own. These are counted per second
    and added up from the shortest on; the delay of a share is the first that reaches it.
    One row per share: ``share``, ``delay_s``, ``kept`` (readings that this delay keeps) and
    ``total``. Without readings all three are 0. The running sum has one row for each
    different delay, so it doesn't grow with the readings.
    """
    seen = with_watermark(readings.select("seq", ts), 0, ts, "_clock", dedup=dedup)
    end = later(window_start(ts, size_s), size_s)
    wanted = F.when(F.col("_clock") >= end, F.coalesce(F.try_add(F.try_subtract(F.col("_clock"), end), F.lit(1)), F.lit(HIGHEST))).otherwise(F.lit(0))
    counts = seen.select(wanted.cast("long").alias("delay_s"), F.lit(1).cast("long").alias("n"))
    none = readings.sparkSession.range(1).select(F.lit(0).cast("long").alias("delay_s"), F.lit(0).cast("long").alias("n"))
    counts = counts.groupBy("delay_s").agg(F.sum("n").alias("n")).union(none).groupBy("delay_s").agg(F.sum("n").alias("n"))
    upto = Window.orderBy("delay_s").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.orderBy("delay_s").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counts = counts.select("delay_s", F.sum("n").over(upto).alias("kept"), F.sum("n").over(whole).alias("total"))
    each = counts.withColumn("share", F.explode(F.array(*map(F.lit, shares))))
    enough = each.filter(F.col("kept").cast("decimal(38,0)") * 10_000 >= F.col("share") * F.col("total").cast("decimal(20,0)"))
    return enough.groupBy("share").agg(
        F.min("delay_s").alias("delay_s"), F.min("kept").alias("kept"), F.first("total").alias("total")
    )


def window_bounds(ts: str = "ts_s", size_s: int = 15) -> dict[str, Column]:
    """Epoch-aligned tumbling window of a row, in epoch seconds."""
    start = window_start(ts, size_s)
    return {"window_start": start, "window_end": later(start, size_s)}


def lateness_kind(wm: str = "wm", end: str = "window_end", lateness_s: int = 60) -> Column:
    w, e = F.col(wm), F.col(end)
    return (
        F.when(w.isNull() | (w < e), F.lit(ON_TIME))
        .when(w < later(e, lateness_s), F.lit(UPDATE))
        .otherwise(F.lit(LATE))
    )


def classify_lateness(
    readings: DataFrame,
    size_s: int = 15,
    delay_s: int = 2,
    lateness_s: int = 60,
    ts: str = "ts_s",
    buckets: Buckets | None = None,
    dedup: bool = False,
) -> DataFrame:
    """Every row with ``wm``, ``window_start``, ``window_end`` (epoch seconds) and ``kind``."""
    marked = with_watermark(readings, delay_s, ts, "wm", buckets, dedup)
    return marked.withColumns(window_bounds(ts, size_s)).withColumn(
        "kind", lateness_kind("wm", "window_end", lateness_s)
    )


def _coldest(rows: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    best = F.min(F.struct(F.col(value).alias("v"), F.col("seq").alias("s"), F.col(ts).alias("t")))
    return rows.groupBy(key, "window_start", "window_end").agg(best.alias("_best"))


def _window_result(df: DataFrame, key: str, ts: str, value: str, extra: list[Column]) -> DataFrame:
    return df.select(
        *extra,
        key,
        instant("window_start").alias("window_start"),
        instant("window_end").alias("window_end"),
        F.col("_best.s").alias("seq"),
        F.col("_best.t").alias(ts),
        F.col("_best.v").alias(value),
    )


def window_min(
    classified: DataFrame,
    key: str = "sensor_id",
    ts: str = "ts_s",
    value: str = "temperature",
    delay_s: int = 2,
    flush: bool = True,
) -> DataFrame:
    """Coldest kept reading per key and window; the lowest ``seq`` wins a tie.

    Takes :func:`classify_lateness` output. Rows whose window had closed when
    they arrived (``kind`` other than on time) are dropped; rows without a
    usable value move the watermark but join no window. With ``flush`` off, only
    windows the final watermark has reached are returned, as a stream that has
    not ended would show.
    """
    kept = classified.filter((F.col("kind") == ON_TIME) & usable(value))
    result = _coldest(kept, key, ts, value)
    if not flush:
        # The final watermark is one number.
        final_wm = classified.agg(F.max(ts)).first()[0]
        if final_wm is None:
            result = result.limit(0)
        else:
            result = result.filter(F.col("window_end") <= F.lit(final_wm - delay_s))
    return _window_result(result, key, ts, value, [])


def event_window_count(
    classified: DataFrame, key: str = "sensor_id"
) -> DataFrame:
    """Kept rows per key and event-time window (rows of closed windows are dropped)."""
    return (
        classified.filter(F.col("kind") == ON_TIME)
        .groupBy(key, "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            key,
            instant("window_start").alias("window_start"),
            instant("window_end").alias("window_end"),
            "count",
        )
    )


def allowed_lateness(
    classified: DataFrame,
    key: str = "sensor_id",
    ts: str = "ts_s",
    value: str = "temperature",
) -> DataFrame:
    """Window minimum with allowed lateness, updates and a side output of expired rows.

    Takes :func:`classify_lateness` output and returns one row per emission,
    with ``kind`` and ``trigger_seq``:

    * ``on_time``: once per window with on-time rows, its coldest on-time row;
    * ``update``: at every update row, the coldest of its window's on-time and
      update rows up to it, even when unchanged;
    * ``late``: every expired row, unchanged, for the side output.

    Rows without a usable value move the watermark and join no window, so they emit
    nothing unless they are late. A key's rows of one window are few, so a plain
    window function holds them.
    """
    rows = classified.filter(usable(value))
    on_time = _window_result(
        _coldest(rows.filter(F.col("kind") == ON_TIME), key, ts, value),
        key, ts, value, [F.lit(ON_TIME).alias("kind"), F.lit(None).cast("long").alias("trigger_seq")],
    )
    best = F.struct(F.col(value).alias("v"), F.col("seq").alias("s"), F.col(ts).alias("t"))
    so_far = Window.partitionBy(key, "window_start").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    scanned = rows.filter(F.col("kind").isin(ON_TIME, UPDATE)).withColumn("_best", F.min(best).over(so_far))
    updates = _window_result(
        scanned.filter(F.col("kind") == UPDATE),
        key, ts, value, [F.lit(UPDATE).alias("kind"), F.col("seq").alias("trigger_seq")],
    )
    late = classified.filter(F.col("kind") == LATE).select(
        F.lit(LATE).alias("kind"),
        F.col("seq").alias("trigger_seq"),
        key,
        instant("window_start").alias("window_start"),
        instant("window_end").alias("window_end"),
        "seq",
        ts,
        value,
    )
    return on_time.unionByName(updates).unionByName(late)
