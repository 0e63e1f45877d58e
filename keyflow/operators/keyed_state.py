"""Per-key list and map state, in their batch form.

* :func:`keyed_history` keeps a list of all values of a key, one row per value, so
  a busy key never becomes one large row.
* :func:`keyed_latest_map` keeps, per key, a map from a sub-key to the value of
  its latest arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.count_windows import number_per_key
from keyflow.operators.scan import Buckets


def keyed_history(
    readings: DataFrame,
    key: str = "sensor_id",
    value: str = "temperature",
    buckets: Buckets | None = None,
    dedup: bool = False,
) -> DataFrame:
    """Each key's whole list of values, stored once: ``seq``, key, ``n`` and the value.

    ``n`` is the value's place in the list, from 1 in order of ``seq``. What a reading
    finds in the list on arrival are the key's rows with a lower ``n``. Null values keep
    their place.
    """
    return number_per_key(readings, key, buckets, dedup).select("seq", key, "n", value)


def keyed_latest_map(
    readings: DataFrame,
    sub_key: Column,
    key: str = "sensor_id",
    value: str = "temperature",
) -> DataFrame:
    """Per key and sub-key, the value, ``seq`` and sub-key of the latest arrival.

    One row per ``(key, sub_key)`` entry of the map, so a key with many
    sub-keys never becomes one large row; a hash aggregation with map-side
    combining.
    """
    latest = F.max_by(F.struct(F.col(value).alias("v"), F.col("seq").alias("s")), F.col("seq"))
    return (
        readings.withColumn("sub_key", sub_key)
        .groupBy(key, "sub_key")
        .agg(latest.alias("_l"))
        .select(key, "sub_key", F.col("_l.s").alias("seq"), F.col("_l.v").alias(value))
    )
