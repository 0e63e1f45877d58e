"""Removing repeated deliveries.

Two kinds of repeats exist. A typed reading delivered twice is a row repeating
its ``seq`` (and every other column). A topic message delivered twice repeats its
``(topic, partition, offset)`` with a new ``seq``; its first delivery is the one
with the lowest ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]


def distinct_deliveries(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per ``key``; the rows sharing it are identical copies.

    This is a hash aggregation on ``key`` with a map-side pre-aggregation, so
    copies within one input split are merged before the shuffle.
    """
    return df.dropDuplicates([key])


def first_deliveries(lines: DataFrame, order: str = "seq") -> DataFrame:
    """Topic messages at their first delivery; file lines pass unchanged.

    A message is identified by ``(topic, kafka_partition, kafka_offset)``; of its
    deliveries the one with the lowest ``order`` stays. File lines (null topic)
    are separate records each. Only topic rows are shuffled, by message key, and
    a message has a handful of deliveries, so no group is large.
    """
    topic = lines.filter(F.col("topic").isNotNull())
    files = lines.filter(F.col("topic").isNull())
    cols = lines.columns
    firsts = (
        topic.groupBy(*MESSAGE_KEY)
        .agg(F.min_by(F.struct(*[c for c in cols if c not in MESSAGE_KEY]), F.col(order)).alias("_r"))
        .select(*MESSAGE_KEY, "_r.*")
        .select(*cols)
    )
    return firsts.unionByName(files)
