"""Redistributing rows between tasks, and per-task setup and teardown.

* ``key``: every row of a key in one partition (hash partitioning);
* ``shuffle``: rows spread round-robin with no key affinity;
* ``global``: all rows in one partition, as the very last step so everything
  upstream stays parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def partition_by_key(df: DataFrame, key: str = "sensor_id", parallelism: int = 4) -> DataFrame:
    return df.repartition(parallelism, key)


def partition_shuffle(df: DataFrame, parallelism: int = 4) -> DataFrame:
    return df.repartition(parallelism)


def partition_global(df: DataFrame) -> DataFrame:
    return df.repartition(1)


def tag_partition(df: DataFrame, name: str = "partition") -> DataFrame:
    """Add the index of the partition (task) that holds each row."""
    return df.withColumn(name, F.spark_partition_id())


def redistribute(df: DataFrame, mode: str, key: str = "sensor_id", parallelism: int = 4) -> DataFrame:
    """Apply one redistribution ``mode`` and tag where each row landed."""
    if mode == "key":
        moved = partition_by_key(df, key, parallelism)
    elif mode == "shuffle":
        moved = partition_shuffle(df, parallelism)
    elif mode == "global":
        moved = partition_global(df)
    else:
        raise ValueError(f"unknown redistribution mode {mode!r}")
    return tag_partition(moved).withColumn("mode", F.lit(mode))


def map_with_resource(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, object], pd.DataFrame],
    schema: T.StructType | str,
    open_resource: Callable[[], object] = lambda: None,
    close_resource: Callable[[object], None] = lambda resource: None,
) -> DataFrame:
    """Map batches with a resource opened once per task and closed after its last row.

    ``open_resource`` runs before the task's first batch; ``close_resource`` runs
    after its last batch, also when ``fn`` fails. ``fn(batch, resource)`` maps
    one Arrow batch as a pandas DataFrame.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                yield fn(batch, resource)
        finally:
            close_resource(resource)

    return df.mapInPandas(run, schema)
