"""Jobs over typed readings as a typed stream lands them.

A reading delivered twice appears as two identical rows sharing ``seq``; every
job here counts each ``seq`` once. Keyed prefix scans drop such copies inside
their own shuffle (``dedup=True``) instead of paying for a separate one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import count_windows, intervals, keyed_state, rolling, sessions, time_windows, transforms
from keyflow.operators import watermarks as wm
from keyflow.operators.dedup import distinct_deliveries
from keyflow.operators.rolling import usable
from keyflow.sinks.kv import latest_per_key
from keyflow.sources.simulated import START_TS, random_walk
from keyflow.sources.tables import read_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def readings_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct seq, every column unchanged."""
    return distinct_deliveries(_readings(spark, tables_dir))


def id_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct reading's sensor id and the id's length in code points."""
    r = distinct_deliveries(_readings(spark, tables_dir).select("seq", "sensor_id"))
    return transforms.id_length(r)


def latest_reading_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's last-arrived usable reading (the state the key-value and table sinks hold).

    Copies of a reading are identical, so taking the highest seq needs no
    de-duplication.
    """
    r = _readings(spark, tables_dir).filter(usable())
    best = F.max_by(F.struct("seq", "ts_s", "temperature", "arrival_ts"), F.col("seq"))
    return r.groupBy("sensor_id").agg(best.alias("_b")).select("sensor_id", "_b.*")


def rolling_max_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At every usable reading, the whole reading holding its sensor's running maximum."""
    return rolling.rolling_max_by(_readings(spark, tables_dir).filter(usable()), dedup=True)


def rolling_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At every usable reading, its sensor's running sum, with the sensor's first timestamp."""
    return rolling.rolling_sum(_readings(spark, tables_dir).filter(usable()), dedup=True)


def rolling_stats_per_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count, minimum, maximum and sum per sensor at every reading, in one pass."""
    return rolling.rolling_stats(_readings(spark, tables_dir), dedup=True)


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wm.classify_lateness(
        _readings(spark, tables_dir).select("seq", "sensor_id", "ts_s", "temperature"),
        size_s=15, delay_s=2, lateness_s=60, dedup=True,
    )


def _utc_day(seconds: str) -> Column:
    """The UTC date of epoch seconds, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col(seconds) / 86400).cast("int"))


def lateness_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct reading with its watermark, 15 s window and lateness class."""
    return _classified(spark, tables_dir).select(
        "seq", "sensor_id", "ts_s", "wm", "window_start", "window_end", "kind"
    )


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time, update and late readings per sensor and event-time day."""
    c = _classified(spark, tables_dir)
    day = _utc_day("ts_s")
    return c.groupBy("sensor_id", day.alias("day")).agg(
        F.count(F.when(F.col("kind") == wm.ON_TIME, 1)).alias("n_on_time"),
        F.count(F.when(F.col("kind") == wm.UPDATE, 1)).alias("n_update"),
        F.count(F.when(F.col("kind") == wm.LATE, 1)).alias("n_late"),
    )


def ascending_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ascending watermark over all readings and a flag for rows behind it."""
    r = _readings(spark, tables_dir).select("seq", "sensor_id", "ts_s")
    return wm.ascending_watermark(r, dedup=True).select(
        "seq", "sensor_id", "ts_s", "watermark", "out_of_order"
    )


def watermark_delay_report(
    spark: SparkSession, tables_dir: str, shares: tuple[int, ...] = (9000, 9900, 9990, 9999, 10000)
) -> DataFrame:
    """How long the watermark must wait to keep each share (in ten-thousandths) of the readings."""
    return wm.delay_report(_readings(spark, tables_dir), list(shares), dedup=True)


def session_window_count(spark: SparkSession, tables_dir: str, gap_s: int = 60) -> DataFrame:
    """Readings per sensor and event-time session (gap of one minute)."""
    r = _readings(spark, tables_dir).select("seq", "sensor_id", "ts_s")
    return sessions.sessions(r, gap_s, dedup=True)


def session_summary(spark: SparkSession, tables_dir: str, gap_s: int = 60) -> DataFrame:
    """Size, bounds and temperature statistics of every sensor session."""
    r = _readings(spark, tables_dir).select("seq", "sensor_id", "ts_s", "temperature")
    return sessions.sessions(r, gap_s, value="temperature", dedup=True)


def sliding_window_count(
    spark: SparkSession, tables_dir: str, size_s: int = 2, slide_s: int = 10
) -> DataFrame:
    """Readings per sensor in processing-time windows ``size_s`` wide starting every ``slide_s``."""
    r = distinct_deliveries(_readings(spark, tables_dir).select("seq", "sensor_id", "arrival_ts"))
    return time_windows.sliding_count(r, "arrival_ts", size_s, slide_s)


def tumbling_count_window_avg(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    """Mean of each full block of ``size`` usable readings of a sensor."""
    r = _readings(spark, tables_dir).filter(usable()).select("seq", "sensor_id", "temperature")
    return count_windows.tumbling_count_average(r, size, dedup=True)


def keyed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's list of temperatures, numbered so that every reading finds those before it."""
    r = _readings(spark, tables_dir).select("seq", "sensor_id", "temperature")
    return keyed_state.keyed_history(r, dedup=True)


def keyed_latest_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, a map from event-time day to the temperature of its latest usable arrival."""
    r = _readings(spark, tables_dir).filter(usable())
    return keyed_state.keyed_latest_map(r, _utc_day("ts_s"))


def high_temperature_spells(spark: SparkSession, tables_dir: str, threshold: float = 30.0) -> DataFrame:
    """When each sensor went above ``threshold``, for how long, and how hot it got."""
    return intervals.high_spells(_readings(spark, tables_dir), threshold, dedup=True)


def time_weighted_hours(spark: SparkSession, tables_dir: str, hold_s: int = 3600) -> DataFrame:
    """Each sensor's hourly mean temperature, weighted by how long each reading held."""
    return intervals.weighted_hours(_readings(spark, tables_dir), hold_s)


def simulated_readings(
    spark: SparkSession, tables_dir: str, ticks: int = 100, seed: int = 0, start_ts: int = START_TS
) -> DataFrame:
    """A reproducible random walk of ``ticks`` readings for every sensor seen in readings."""
    return random_walk(_readings(spark, tables_dir).select("sensor_id"), ticks, seed, start_ts)


def kv_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest usable temperature per sensor with its seq (used by the sink jobs)."""
    return latest_per_key(_readings(spark, tables_dir).filter(usable()))
