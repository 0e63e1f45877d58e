"""Jobs that check and clean what the sinks hold."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import java_double_text
from keyflow.sinks import index, jdbc
from keyflow.sinks.audit import audit
from keyflow.sinks.kv import latest_per_key
from keyflow.sources.tables import read_table


def sink_state_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors whose temperature in the hash or the relational table is missing or out of date."""
    readings = read_table(spark, tables_dir, "readings")
    due = latest_per_key(readings.filter(F.col("temperature").isNotNull()))
    due = due.select("sensor_id", java_double_text("temperature").alias("expected"), F.col("temperature").alias("due_temperature"))
    held = read_table(spark, tables_dir, "latest_temp_hash").select(F.col("field").alias("sensor_id"), F.col("value").alias("held"))
    in_hash = audit(held, due).select(F.lit("hash").alias("sink"), "*")

    due = latest_per_key(jdbc.writable(readings))
    due = due.select("sensor_id", F.col("temperature").alias("expected"), F.col("temperature").alias("due_temperature"))
    held = read_table(spark, tables_dir, "sensor_temp").select(F.col("id").alias("sensor_id"), F.col("temp").alias("held"))
    return in_hash.union(audit(held, due).select(F.lit("table").alias("sink"), "*"))


def index_copy_cleanup(
    spark: SparkSession, tables_dir: str, client_factory: Callable[[], index.BulkClient] | None = None
) -> DataFrame:
    """The search index without the copies that replays left. With a client, these are deleted in bulk requests."""
    docs = read_table(spark, tables_dir, "sensor_index")
    copies = index.repeated_documents(docs)
    if client_factory:
        index.delete_documents(copies, client_factory)
    return docs.join(copies, "doc_id", "left_anti")
