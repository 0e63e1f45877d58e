"""Fixed schemas and readers for the landed tables.

Tables are read with an explicit schema (no inference), so a scan only touches
the columns a query keeps and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keyflow.config import table_path

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts_s", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

READING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

TEXT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

SENSOR_TEMP_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("temp", T.DoubleType())]
)

HASH_SCHEMA = T.StructType(
    [T.StructField("field", T.StringType()), T.StructField("value", T.StringType())]
)

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("temp", T.StringType()),
        T.StructField("ts", T.StringType()),
    ]
)

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "reading_lines": READING_LINES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "sensor_temp": SENSOR_TEMP_SCHEMA,
    "latest_temp_hash": HASH_SCHEMA,
    "sensor_index": INDEX_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read one landed table with its fixed schema.

    With ``spread``, a scan that yields fewer splits than the cluster has cores
    (a small table stored as one row group) is hash-partitioned by its id column
    first, so CPU-heavy parsing that follows uses every core. A large table
    already scans in many splits and is left alone. It costs an exchange, so it
    is off unless asked for.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores, SCHEMAS[name].fieldNames()[0])
    return df


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a landed table, one file or a folder of part files, as a stream: new files become new micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams a single file only when a pattern names it; this one matches nothing else.
    return reader.parquet(f"{table_path(tables_dir, name)[:-1]}[t]")
