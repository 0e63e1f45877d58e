"""Jobs over raw reading lines as a topic or landing files deliver them.

Every function takes the session and the folder holding the landed tables and
returns the job's result as a DataFrame. Jobs that parse use the validation
rules of :mod:`keyflow.sources.lines`; invalid lines are left out (or counted,
for the quarantine report).
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.config import ship_to_workers
from keyflow.functions.time import instant
from keyflow.operators import alerts, count_windows, partitioning, rolling, time_windows, transforms
from keyflow.operators import watermarks as wm
from keyflow.operators.dedup import MESSAGE_KEY
from keyflow.operators.scan import Buckets, plan_buckets
from keyflow.sinks import index, jdbc, kv
from keyflow.sources.lines import classify_lines, origin, parse_readings
from keyflow.sources.tables import read_table
from keyflow.sources.text import echo_lines

#: Sends the rows of a job to an outside system.
Write = Callable[[DataFrame], None]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reading_lines")


def _parsed(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    return parse_readings(_lines(spark, tables_dir), keep=keep)


def _buckets(spark: SparkSession, tables_dir: str) -> Buckets:
    """Scan buckets sized from the raw lines' seq column, so planning reads one column."""
    return plan_buckets(read_table(spark, tables_dir, "reading_lines", spread=False), "seq")


def parse_reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from every valid line; redeliveries stay separate rows."""
    return _parsed(spark, tables_dir)


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid lines counted by origin and first broken rule, with the lowest seq."""
    tagged = classify_lines(_lines(spark, tables_dir).select("seq", "value", "topic"))
    return (
        tagged.filter(F.col("reason").isNotNull())
        .groupBy(origin().alias("origin"), "reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("seq").alias("first_seq"))
    )


def redelivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages delivered more than once, with their delivery span."""
    topic = _lines(spark, tables_dir).filter(F.col("topic").isNotNull())
    return (
        topic.groupBy(*MESSAGE_KEY)
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            (F.min("value") == F.max("value")).alias("same_value"),
        )
        .filter(F.col("deliveries") > 1)
    )


def line_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transforms.line_length(_lines(spark, tables_dir).select("seq", "value")).select(
        "seq", "length"
    )


def explode_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transforms.explode_fields(_lines(spark, tables_dir).select("seq", "value"))


def prefix_filter(spark: SparkSession, tables_dir: str, prefix: str = "sensor_1") -> DataFrame:
    return transforms.prefix_filter(_lines(spark, tables_dir).select("seq", "value"), prefix)


def text_file_echo(spark: SparkSession, tables_dir: str, label: str = "") -> DataFrame:
    """The lines of the landing files, unchanged or prefixed by ``label> ``."""
    files = _lines(spark, tables_dir).filter(F.col("file_name").isNotNull())
    return echo_lines(files, label, keep=["seq", "file_name"])


def event_time_echo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed readings with the event time taken from the record; null where no timestamp can hold it."""
    return _parsed(spark, tables_dir).withColumn("event_time", instant("ts_s"))


def _usable_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).filter(~F.isnan("temperature"))


def rolling_max_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running maximum per sensor, keeping the sensor's first timestamp."""
    return rolling.rolling_max(_usable_parsed(spark, tables_dir), buckets=_buckets(spark, tables_dir))


def rolling_reduce_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running maximum per sensor with each arriving row's own timestamp."""
    return rolling.rolling_reduce(_usable_parsed(spark, tables_dir), buckets=_buckets(spark, tables_dir))


def route_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed reading tagged ``high`` (above 30) or ``low``."""
    return transforms.route_by_threshold(_parsed(spark, tables_dir), 30.0)


def connect_co_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High readings as warnings and low readings as normal notices, in one output."""
    routed = transforms.route_by_threshold(_parsed(spark, tables_dir), 30.0)
    return transforms.connect_co_map(
        transforms.select_routes(routed, transforms.HIGH),
        transforms.select_routes(routed, transforms.LOW),
    )


def _tag_task(batch: pd.DataFrame, task: int) -> pd.DataFrame:
    return batch.assign(task=task)


def rich_map_job(spark: SparkSession, tables_dir: str, parallelism: int = 4) -> DataFrame:
    """Each parsed reading tagged with the task that handled it; setup and teardown per task."""
    ship_to_workers(spark)
    spread = partitioning.partition_shuffle(
        _parsed(spark, tables_dir).select("seq", "sensor_id"), parallelism
    )
    return partitioning.map_with_resource(
        spread,
        _tag_task,
        "seq long, sensor_id string, task int",
        open_resource=lambda: TaskContext.get().partitionId(),
    )


def partition_job(spark: SparkSession, tables_dir: str, parallelism: int = 4) -> DataFrame:
    """Parsed readings through key, shuffle and global redistribution, tagged with their partition."""
    parsed = _parsed(spark, tables_dir)
    cols = ["mode", "seq", "sensor_id", "ts_s", "temperature", "partition"]
    out = None
    for mode in ("key", "shuffle", "global"):
        moved = partitioning.redistribute(parsed, mode, "sensor_id", parallelism).select(*cols)
        out = moved if out is None else out.unionByName(moved)
    return out


def keyed_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers each parsed reading within its sensor."""
    return rolling.keyed_running_count(_parsed(spark, tables_dir), buckets=_buckets(spark, tables_dir))


def operator_state_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of parsed readings so far over all sensors, at every reading."""
    return rolling.running_record_count(
        _parsed(spark, tables_dir).select("seq"), buckets=_buckets(spark, tables_dir)
    )


def temperature_jump_alerts(spark: SparkSession, tables_dir: str, threshold: float = 10.0) -> DataFrame:
    """Alerts where consecutive readings of a sensor differ by at least ``threshold``."""
    return alerts.jump_alerts(_parsed(spark, tables_dir), threshold, buckets=_buckets(spark, tables_dir))


def merge_reading_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings and parsed lines in one schema; duplicates kept."""
    typed = read_table(spark, tables_dir, "readings").select(
        F.lit("readings").alias("origin"), "seq", "sensor_id", "ts_s", "temperature"
    )
    lines = _parsed(spark, tables_dir).select(
        F.lit("lines").alias("origin"), "seq", "sensor_id", "ts_s", "temperature"
    )
    return transforms.union_streams(typed, lines)


def processing_time_window_count(spark: SparkSession, tables_dir: str, size_s: int = 5) -> DataFrame:
    """Parsed readings per sensor in tumbling processing-time (arrival) windows."""
    parsed = _parsed(spark, tables_dir, keep=["arrival_ts"])
    return time_windows.tumbling_count(parsed, "arrival_ts", size_s)


def window_apply_job(spark: SparkSession, tables_dir: str, size_s: int = 5) -> DataFrame:
    """Each sensor's whole processing-time window handed to a function: key, end (ms), rows."""
    ship_to_workers(spark)
    parsed = _parsed(spark, tables_dir, keep=["arrival_ts"])
    return time_windows.window_apply(parsed.select("sensor_id", "arrival_ts"), "arrival_ts", size_s)


def count_window_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At every 2nd reading of a sensor, the mean of its last 10 readings."""
    return count_windows.sliding_count_average(
        _parsed(spark, tables_dir), size=10, slide=2, buckets=_buckets(spark, tables_dir)
    )


def _classified_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wm.classify_lateness(
        _parsed(spark, tables_dir), size_s=15, delay_s=2, lateness_s=60,
        buckets=_buckets(spark, tables_dir),
    )


def watermark_window_min_job(spark: SparkSession, tables_dir: str, flush: bool = True) -> DataFrame:
    """Coldest reading per sensor and 15 s event-time window under a 2 s watermark."""
    return wm.window_min(_classified_lines(spark, tables_dir), delay_s=2, flush=flush)


def allowed_lateness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window minimum with 60 s allowed lateness: on-time, update and late emissions."""
    return wm.allowed_lateness(_classified_lines(spark, tables_dir))


def kafka_publish_job(spark: SparkSession, tables_dir: str, write: Write | None = None) -> DataFrame:
    """The text message of every parsed reading; ``write`` publishes them, as :func:`keyflow.sinks.kafka.publish` does."""
    messages = transforms.format_readings(_parsed(spark, tables_dir))
    if write:
        write(messages)
    return messages


def kv_latest_job(spark: SparkSession, tables_dir: str, write: Write | None = None) -> DataFrame:
    """The hash after setting each sensor's field to its latest parsed temperature.

    ``write`` sends the changed fields, as :func:`keyflow.sinks.kv.write_hash` does.
    """
    updates = kv.hash_updates(_parsed(spark, tables_dir))
    if write:
        write(updates)
    return kv.merge_hash(read_table(spark, tables_dir, "latest_temp_hash"), updates)


def document_index_job(spark: SparkSession, tables_dir: str, write: Write | None = None) -> DataFrame:
    """The index after adding one document per parsed reading.

    ``write`` sends the documents, as :func:`keyflow.sinks.index.write_index` does.
    """
    docs = index.reading_documents(_parsed(spark, tables_dir))
    if write:
        write(docs)
    return index.merge_index(read_table(spark, tables_dir, "sensor_index"), docs)


def jdbc_upsert_job(spark: SparkSession, tables_dir: str, write: Write | None = None) -> DataFrame:
    """The relational table after update-else-insert of each sensor's latest temperature.

    ``write`` applies the updates, as :func:`keyflow.sinks.jdbc.jdbc_upsert` does.
    """
    updates = jdbc.table_updates(_parsed(spark, tables_dir))
    if write:
        write(updates)
    return jdbc.merge_table(read_table(spark, tables_dir, "sensor_temp"), updates)
