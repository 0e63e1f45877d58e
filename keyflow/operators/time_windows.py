"""Time windows keyed by sensor: tumbling, sliding (also with gaps) and apply.

Windows are ``[start, end)`` and aligned to the epoch. Counting is a hash
aggregation on ``(key, window)`` with map-side combining, so a busy key costs no
more than a quiet one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _micros(t: Column | str) -> Column:
    return F.unix_micros(F.col(t) if isinstance(t, str) else t)


def tumbling_count(
    df: DataFrame, time_col: str, size_s: int, key: str = "sensor_id"
) -> DataFrame:
    """Rows per key and tumbling window of ``size_s`` seconds on a timestamp column."""
    return (
        df.groupBy(key, F.window(time_col, f"{size_s} seconds").alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "count")
    )


def sliding_windows(time_col: str, size_s: int, slide_s: int) -> Column:
    """Starts (epoch microseconds) of every window ``[k*slide, k*slide + size)`` holding the row.

    Unlike Spark's ``window``, the slide may exceed the size; rows between
    windows then get an empty list.
    """
    t = _micros(time_col)
    size = F.lit(size_s * 1_000_000)
    slide = F.lit(slide_s * 1_000_000)
    last = F.floor(t / slide) * slide
    first = F.floor((t - size) / slide) * slide + slide
    starts = F.sequence(first.cast("long"), last.cast("long"), slide)
    return F.when(first <= last, starts).otherwise(F.array().cast("array<bigint>"))


def sliding_count(
    df: DataFrame, time_col: str, size_s: int, slide_s: int, key: str = "sensor_id"
) -> DataFrame:
    """Rows per key and sliding window; a row counts in every window holding it."""
    starts = df.select(key, F.explode(sliding_windows(time_col, size_s, slide_s)).alias("_s"))
    return (
        starts.groupBy(key, "_s")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            key,
            F.timestamp_micros("_s").alias("window_start"),
            F.timestamp_micros(F.col("_s") + F.lit(size_s * 1_000_000)).alias("window_end"),
            "count",
        )
    )


WindowFunction = Callable[[pd.DataFrame], pd.DataFrame]


def count_rows(windows: pd.DataFrame, key: str = "sensor_id") -> pd.DataFrame:
    """The default window function: key, window end and the number of rows of each window."""
    sizes = windows.groupby([key, "window_end_ms"], sort=False, dropna=False).size()
    return sizes.rename("count").reset_index()


COUNT_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("window_end_ms", T.LongType()),
        T.StructField("count", T.LongType()),
    ]
)


def window_apply(
    df: DataFrame,
    time_col: str,
    size_s: int,
    fn: WindowFunction = count_rows,
    schema: T.StructType = COUNT_ROWS_SCHEMA,
    key: str = "sensor_id",
) -> DataFrame:
    """Hand every key's whole tumbling windows to ``fn``.

    ``fn`` receives a pandas DataFrame holding the rows of one or more complete
    windows, with ``window_end_ms`` (the window end in epoch milliseconds)
    added; a window is never split between two calls, so ``fn`` may treat each
    ``(key, window_end_ms)`` group as the whole window. Rows are shuffled by
    ``(key, window)`` and sorted within partitions, then streamed through
    ``mapInPandas``: the window at the end of an Arrow batch is held back until
    the next batch shows it is complete, so nothing larger than one window is
    buffered and many small windows cost one vectorised call per batch.
    """
    size_us = size_s * 1_000_000
    end_ms = (F.floor(F.unix_micros(F.col(time_col)) / size_us) + 1) * (size_s * 1000)
    staged = (
        df.withColumn("window_end_ms", end_ms.cast("long"))
        .repartition(key, "window_end_ms")
        .sortWithinPartitions(key, "window_end_ms")
    )
    out_cols = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry: pd.DataFrame | None = None
        for batch in batches:
            if carry is not None and len(carry):
                batch = pd.concat([carry, batch], ignore_index=True)
            if batch.empty:
                continue
            last_key, last_end = batch[key].iloc[-1], batch["window_end_ms"].iloc[-1]
            tail = (batch[key] == last_key) & (batch["window_end_ms"] == last_end)
            carry = batch[tail]
            done = batch[~tail]
            if len(done):
                yield fn(done)[out_cols]
        if carry is not None and len(carry):
            yield fn(carry)[out_cols]

    return staged.mapInPandas(run, schema)
