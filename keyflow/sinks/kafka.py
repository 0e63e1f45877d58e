"""Topic sink and source on Spark's Kafka connector.

Messages are published without a key, with the text payload in ``value``. The
connector jar (``spark-sql-kafka``) must be on the cluster's classpath; the
payload builders below need nothing and are what the jobs compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def topic_records(df: DataFrame, value: str = "value") -> DataFrame:
    """The single ``value`` column the connector publishes; no message key."""
    return df.select(F.col(value).cast("string").alias("value"))


def publish(df: DataFrame, bootstrap_servers: str, topic: str, **options: str) -> None:
    """Publish every row's ``value`` to ``topic`` (batch)."""
    writer = topic_records(df).write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def publish_stream(
    df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, **options: str
) -> StreamingQuery:
    """Publish a stream's ``value`` column continuously, with a checkpointed position."""
    writer = (
        topic_records(df)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    return writer.start()


def subscribe(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    group_id: str,
    starting_offsets: str = "latest",
    **options: str,
) -> DataFrame:
    """Consume ``topic`` as text: ``kafka_partition, kafka_offset, value``.

    The consumer group is ``group_id``; with no committed position the stream
    starts at ``starting_offsets``. Positions are then kept in the query's
    checkpoint, which is what makes a restart neither lose nor repeat messages.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("kafka.group.id", group_id)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("value").cast("string").alias("value"),
    )
