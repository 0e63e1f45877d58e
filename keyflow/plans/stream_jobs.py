"""Continuous jobs: each runs a Structured Streaming query over a landed table.

A landed table's folder stands in for the live source: new Parquet files are
new micro-batches. Every function here processes everything available,
flushes what a finished stream would emit (windows still open), and returns
the job's output table. Positions, state and outputs lie in ``run_dir``: a call with the
folder of an earlier run goes on where that one ended. Without it, a fresh folder
under the shared checkpoint location is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.config import new_run_dir
from keyflow.operators import sessions
from keyflow.sinks import index as index_sink
from keyflow.sinks import jdbc as jdbc_sink
from keyflow.sinks import kv as kv_sink
from keyflow.sources.tables import read_table, stream_table
from keyflow.streaming import jobs, windows
from keyflow.streaming.connect import both_feeds, connect_job, newest_lines
from keyflow.streaming.delivery import Writer
from keyflow.streaming.hourly import HourlyTable
from keyflow.streaming.line_log import folder_stream, line_log_job
from keyflow.streaming.runner import MicroBatchJob, distinct_rows
from keyflow.streaming.throttle import throttled_alerts_job


def _readings(spark: SparkSession, tables_dir: str, *further: str) -> DataFrame:
    """The readings without their arrival times, unless ``further`` names that column: each step reads them anew."""
    readings = stream_table(spark, tables_dir, "readings").select("seq", "sensor_id", "ts_s", "temperature", *further)
    return jobs.distinct_readings_stream(readings)


#: For each output or sink of a job, what sends its rows on; see :mod:`keyflow.streaming.delivery`.
Writers = dict[str, Writer] | None


def _run(
    spark: SparkSession, name: str, factory, stream: DataFrame, output_mode: str = "append",
    run_dir: str | None = None, writers: Writers = None,
):
    job: MicroBatchJob = factory(run_dir or new_run_dir(spark, name))
    job.writers = writers or {}
    last = job.run(stream, output_mode=output_mode)
    return job, last


def stream_jump_alerts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Jump alerts (threshold 10) over the readings stream, each alert appended once."""
    job, _ = _run(spark, "stream_jump_alerts", jobs.jump_alerts_job, _readings(spark, tables_dir),
                  run_dir=run_dir)
    return job.output(spark, "rows")


def alert_topic_publish(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, writers: Writers = None
) -> DataFrame:
    """Jump alerts rendered as ``(sensor,previous,current)`` topic messages."""
    job, _ = _run(spark, "alert_topic_publish", lambda d: jobs.jump_alerts_job(d, publish=True),
                  _readings(spark, tables_dir), run_dir=run_dir, writers=writers)
    return job.output(spark, "rows")


def stream_rolling_max(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running maximum per sensor with the sensor's first timestamp, one row per reading."""
    job, _ = _run(spark, "stream_rolling_max", jobs.rolling_max_job, _readings(spark, tables_dir),
                  run_dir=run_dir)
    return job.output(spark, "rows")


def stream_rolling_reduce(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running maximum per sensor with each arriving row's timestamp."""
    job, _ = _run(spark, "stream_rolling_reduce", jobs.rolling_reduce_job, _readings(spark, tables_dir),
                  run_dir=run_dir)
    return job.output(spark, "rows")


def stream_keyed_count(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each reading numbered within its sensor, continued across batches and restarts."""
    job, _ = _run(spark, "stream_keyed_count", jobs.keyed_count_job, _readings(spark, tables_dir),
                  run_dir=run_dir)
    return job.output(spark, "rows")


def stream_record_count(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Readings so far over all sensors, at every reading."""
    job, _ = _run(spark, "stream_record_count", jobs.record_count_job, _readings(spark, tables_dir),
                  run_dir=run_dir)
    return job.output(spark, "rows")


def stream_count_window_avg(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """At every 2nd usable reading of a sensor, the mean of its last 10."""
    job, _ = _run(spark, "stream_count_window_avg", jobs.count_window_avg_job, _readings(spark, tables_dir),
                  run_dir=run_dir)
    return job.output(spark, "rows")


def stream_window_min(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Coldest reading per sensor and 15 s event-time window, emitted as windows close."""
    job, last = _run(spark, "stream_window_min", jobs.window_min_job, _readings(spark, tables_dir),
                     run_dir=run_dir)
    return job.output(spark, "windows").unionByName(jobs.flush_window_min(job, spark, last))


def stream_event_window_count(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Kept readings per sensor and 15 s event-time window, appended as windows close."""
    job, last = _run(spark, "stream_event_window_count", jobs.event_window_count_job,
                     _readings(spark, tables_dir), run_dir=run_dir)
    return job.output(spark, "windows").unionByName(jobs.flush_event_window_count(job, spark, last))


def stream_allowed_lateness(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Window minimum with 60 s allowed lateness: on-time, update and late emissions."""
    job, last = _run(spark, "stream_allowed_lateness", jobs.allowed_lateness_job,
                     _readings(spark, tables_dir), run_dir=run_dir)
    return job.output(spark, "emissions").unionByName(jobs.flush_allowed_lateness(job, spark, last))


def stream_processing_window_count(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Readings per sensor in 5 s arrival-time windows, each emitted once it has ended."""
    job, last = _run(spark, "stream_processing_window_count", jobs.processing_window_count_job,
                     _readings(spark, tables_dir, "arrival_ts"), run_dir=run_dir)
    return job.output(spark, "windows").unionByName(
        jobs.flush_processing_window_count(job, spark, last))


def stream_session_window_count(
    spark: SparkSession, tables_dir: str, gap_s: int = 60, run_dir: str | None = None
) -> DataFrame:
    """Readings per sensor and event-time session; every reading counts, however late it lands."""
    job, _ = _run(spark, "stream_session_window_count", lambda d: jobs.session_count_job(d, gap_s),
                  _readings(spark, tables_dir), run_dir=run_dir)
    return sessions.joined_parts(job.output(spark, "parts"), gap_s)


def stream_route_outputs(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """High and low readings, written to two outputs; returned together."""
    job, _ = _run(spark, "stream_route_outputs", jobs.route_outputs_job, _readings(spark, tables_dir),
                  run_dir=run_dir)
    return job.output(spark, "high").unionByName(job.output(spark, "low"))


def stream_kafka_publish(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, writers: Writers = None
) -> DataFrame:
    """Every reading's text message, once per reading."""
    job, _ = _run(spark, "stream_kafka_publish", jobs.topic_publish_job, _readings(spark, tables_dir),
                  run_dir=run_dir, writers=writers)
    return job.output(spark, "messages")


def stream_document_index(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, writers: Writers = None
) -> DataFrame:
    """The search index after indexing one document per reading."""
    job, _ = _run(spark, "stream_document_index", jobs.document_index_job, _readings(spark, tables_dir),
                  run_dir=run_dir, writers=writers)
    return index_sink.merge_index(read_table(spark, tables_dir, "sensor_index"),
                                  job.output(spark, "documents"))


def stream_kv_latest(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, writers: Writers = None
) -> DataFrame:
    """The key-value hash after the stream: each sensor's latest temperature text."""
    job, last = _run(spark, "stream_kv_latest", jobs.kv_latest_job, _readings(spark, tables_dir),
                     run_dir=run_dir, writers=writers)
    return kv_sink.merge_hash(read_table(spark, tables_dir, "latest_temp_hash"),
                              job.state(spark, "hash", last))


def stream_jdbc_upsert(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, writers: Writers = None
) -> DataFrame:
    """The relational table after per-batch update-else-insert of each sensor's latest temperature."""
    job, last = _run(spark, "stream_jdbc_upsert", jobs.jdbc_upsert_job, _readings(spark, tables_dir),
                     run_dir=run_dir, writers=writers)
    updates = job.state(spark, "table", last).select("id", "temp")
    return jdbc_sink.merge_table(read_table(spark, tables_dir, "sensor_temp"), updates)


def readings_sink_fanout(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, writers: Writers = None
) -> DataFrame:
    """One readings stream written to four sinks in each batch; rows per sink afterwards."""
    job, last = _run(spark, "readings_sink_fanout", jobs.fanout_job, _readings(spark, tables_dir),
                     run_dir=run_dir, writers=writers)
    hash_after = kv_sink.merge_hash(read_table(spark, tables_dir, "latest_temp_hash"),
                                    job.state(spark, "hash", last))
    index_after = index_sink.merge_index(read_table(spark, tables_dir, "sensor_index"),
                                         job.output(spark, "documents"))
    table_after = jdbc_sink.merge_table(read_table(spark, tables_dir, "sensor_temp"),
                                        job.state(spark, "table", last).select("id", "temp"))
    parts = [
        ("topic", job.output(spark, "messages")),
        ("key_value", hash_after),
        ("search_index", index_after),
        ("relational", table_after),
    ]
    out = None
    for sink, df in parts:
        counted = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(sink).alias("sink"), "rows")
        out = counted if out is None else out.unionByName(counted)
    return out


def streaming_word_count(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Count so far at every token occurrence over a stream of text lines."""
    job, _ = _run(spark, "streaming_word_count", jobs.word_count_job,
                  stream_table(spark, tables_dir, "text_lines"), run_dir=run_dir)
    return job.output(spark, "rows")


def _lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.first_deliveries_stream(stream_table(spark, tables_dir, "reading_lines"))


def land_reading_lines(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, writers: Writers = None
) -> DataFrame:
    """Valid records landed once at their first delivery; invalid ones quarantined."""
    job, _ = _run(spark, "land_reading_lines", jobs.land_lines_job, _lines_stream(spark, tables_dir),
                  output_mode="update", run_dir=run_dir, writers=writers)
    return job.output(spark, "readings")


def kafka_readings_ingest(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, writers: Writers = None
) -> DataFrame:
    """Each topic message's value once, however often it was delivered."""
    job, _ = _run(spark, "kafka_readings_ingest", jobs.topic_ingest_job,
                  _lines_stream(spark, tables_dir), output_mode="update", run_dir=run_dir, writers=writers)
    return job.output(spark, "messages")


def kafka_etl_job(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, writers: Writers = None
) -> DataFrame:
    """Topic messages parsed and re-published as reading text, once per message."""
    job, _ = _run(spark, "kafka_etl_job", jobs.topic_etl_job, _lines_stream(spark, tables_dir),
                  output_mode="update", run_dir=run_dir, writers=writers)
    return job.output(spark, "messages")


def stream_window_apply(
    spark: SparkSession, tables_dir: str, function: windows.WindowFunction = windows.median_temperature,
    schema: str = windows.MEDIAN_SCHEMA, run_dir: str | None = None,
) -> DataFrame:
    """What ``function`` makes of each sensor's 5 s arrival-time window, called once when the window closes."""
    run_dir = run_dir or new_run_dir(spark, "stream_window_apply")
    windows.run_window_function(stream_table(spark, tables_dir, "readings"), run_dir, function, schema)
    return windows.window_results(spark, run_dir, function, schema)


def hourly_sensor_table(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Hourly temperatures per sensor from raw lines; late readings correct the hour that they belong to."""
    table = HourlyTable(run_dir or new_run_dir(spark, "hourly_sensor_table"))
    table.run(stream_table(spark, tables_dir, "reading_lines"))
    return table.read(spark)


def stream_alert_throttle(
    spark: SparkSession, tables_dir: str, hold_s: int = 3600, run_dir: str | None = None, writers: Writers = None
) -> DataFrame:
    """Temperature jumps, for each sensor and direction at most one in ``hold_s`` seconds."""
    job, _ = _run(spark, "stream_alert_throttle", lambda d: throttled_alerts_job(d, hold_s=hold_s),
                  _readings(spark, tables_dir, "arrival_ts"), run_dir=run_dir, writers=writers)
    return job.output(spark, "sent_alerts")


def folder_lines(spark: SparkSession, folder: str, run_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The lines of text files that land in ``folder``, numbered in reading order: ``line_no, file_name, line``."""
    job, _ = _run(spark, "folder_lines", line_log_job, folder_stream(spark, folder, max_files), run_dir=run_dir)
    return job.output(spark, "lines")


def stream_connect(spark: SparkSession, tables_dir: str, run_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Each reading with its sensor's newest raw-line reading at its event time, whichever feed runs ahead.

    Raw lines are first landed as typed readings, each once; that table is the second feed.
    """
    run_dir = run_dir or new_run_dir(spark, "stream_connect")
    land_reading_lines(spark, tables_dir, f"{run_dir}/lines")
    landed = spark.readStream.schema(jobs.LANDED_SCHEMA).parquet(f"{run_dir}/lines/out/readings/batch=*")
    feeds = distinct_rows(both_feeds(stream_table(spark, tables_dir, "readings", max_files), landed), feed="side")
    job, last = _run(spark, "stream_connect", connect_job, feeds, run_dir=run_dir)
    waiting = newest_lines(job.state(spark, "open", last))
    return job.output(spark, "joined").union(waiting)
