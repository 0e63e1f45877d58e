"""Whole windows handed to a function as they close, on Spark's own state store.

A key's state is one stretch of its arrival time, so a busy key is spread over many
states and old stretches can be forgotten. Arrival times never fall, so a window is
complete once its key has a later reading. Only the newest window of a stretch waits
for a timer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from math import isfinite
from operator import itemgetter
from statistics import median

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from keyflow.config import ship_to_workers

#: One reading of a window: ``seq``, ``ts_s`` and ``temperature``, which is NaN if it is missing.
Reading = tuple[int, int, float]
#: Turns the readings of one sensor and window, in ``seq`` order, into result rows. It also gets the window's end in ms.
WindowFunction = Callable[[str, int, list[Reading]], Iterable[tuple]]

ROWS = "seq bigint, ts_s bigint, temperature double, arrival_us bigint"
NAMES = ["seq", "ts_s", "temperature", "arrival_us"]
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: How long the watermark waits, so that readings of the latest instant aren't taken for late ones.
SLACK = "1 second"
DAY_US = 86_400_000_000


def median_temperature(sensor_id: str, window_end_ms: int, readings: list[Reading]) -> list[tuple]:
    """The number of readings and the median of their finite temperatures."""
    finite = [t for *_, t in readings if isfinite(t)]
    return [(sensor_id, window_end_ms, len(readings), median(finite) if finite else None)]


MEDIAN_SCHEMA = "sensor_id string, window_end_ms bigint, count bigint, median_temperature double"


def apply_to_windows(sensor_id: str, readings: pd.DataFrame, size_us: int, function: WindowFunction, names: list[str]) -> pd.DataFrame:
    """What ``function`` makes of each window in ``readings``, each ``seq`` once."""
    readings = readings.drop_duplicates("seq").sort_values("arrival_us")
    rows = zip(readings.arrival_us // size_us, readings.seq, readings.ts_s, readings.temperature.astype(float), strict=True)
    found = [row for place, own in groupby(rows, key=itemgetter(0)) for row in function(sensor_id, (place + 1) * size_us // 1000, sorted(r[1:] for r in own))]
    return pd.DataFrame(found, columns=names)


class WindowProcessor(StatefulProcessor):
    """Keeps the readings of the open window and the end of the last closed one."""

    def __init__(self, size_us: int, function: WindowFunction, names: list[str]):
        self.settings = size_us, function, names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getListState("open", ROWS)
        self.closed = handle.getValueState("closed", "until_us bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat([part[NAMES] for part in rows])
        until = self.closed.get()[0] if self.closed.exists() else None
        if until is not None:
            new = new[new.arrival_us >= until]  # copies of readings whose window is done
        if new.empty:
            return
        held = list(self.open.get())
        if held:
            new = pd.concat([pd.DataFrame(held, columns=NAMES), new])
        size_us, *_ = self.settings
        start = int(new.arrival_us.max()) // size_us * size_us
        done = new.arrival_us < start
        yield apply_to_windows(key[0], new[done], *self.settings)
        self.open.put(list(new[~done].drop_duplicates("seq").itertuples(index=False, name=None)))
        self.closed.update((start,))
        for timer in self.handle.listTimers():
            self.handle.deleteTimer(timer)
        self.handle.registerTimer((start + size_us) // 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame(list(self.open.get()), columns=NAMES)
        self.open.clear()
        self.closed.clear()  # from now on the watermark keeps copies out
        yield apply_to_windows(key[0], held, *self.settings)

    def close(self) -> None:
        pass


def run_window_function(
    readings: DataFrame, run_dir: str, function: WindowFunction = median_temperature, schema: str = MEDIAN_SCHEMA, size_s: int = 5
) -> None:
    """Take all readings that a stream has to offer and write what ``function`` makes of each closed window.

    Windows go by ``arrival_ts``, are ``size_s`` long and aligned to the epoch. The results lie in
    ``run_dir``, in files that Spark's sink commits with each batch, so every window is written
    once. Another run with the same ``run_dir`` goes on where the last one ended.
    """
    spark, size_us = readings.sparkSession, size_s * 1_000_000
    ship_to_workers(spark)
    names = StructType.fromDDL(schema).names
    at = F.unix_micros("arrival_ts")
    stretch = F.floor(at / max(DAY_US // size_us * size_us, size_us)).cast("long")
    rows = readings.withWatermark("arrival_ts", SLACK).select(
        "sensor_id", stretch.alias("stretch"), "seq", "ts_s", "temperature", at.alias("arrival_us"), "arrival_ts"
    )
    results = rows.groupBy("sensor_id", "stretch").transformWithStateInPandas(WindowProcessor(size_us, function, names), schema, "append", "eventTime")
    writer = results.writeStream.format("parquet").option("path", f"{run_dir}/windows").option("checkpointLocation", f"{run_dir}/checkpoint")
    before = spark.conf.get(PROVIDER_CONF, None)
    spark.conf.set(PROVIDER_CONF, PROVIDER)  # a query keeps the settings that it starts with
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(PROVIDER_CONF, before) if before else spark.conf.unset(PROVIDER_CONF)
    query.awaitTermination()


def window_results(
    spark: SparkSession, run_dir: str, function: WindowFunction = median_temperature, schema: str = MEDIAN_SCHEMA, size_s: int = 5
) -> DataFrame:
    """The results of closed windows, and what ``function`` makes of those still open, as if the stream had ended."""
    closed = spark.read.schema(schema).parquet(f"{run_dir}/windows")
    held = spark.read.format("statestore").option("stateVarName", "open").load(f"{run_dir}/checkpoint")
    size_us, names = size_s * 1_000_000, StructType.fromDDL(schema).names

    def whole(own: pd.DataFrame) -> pd.DataFrame:
        return apply_to_windows(own.sensor_id[0], own[NAMES], size_us, function, names)

    held = held.select("key.sensor_id", "list_element.*")
    start = F.floor(F.col("arrival_us") / size_us)
    return closed.union(held.groupBy("sensor_id", start.alias("start")).applyInPandas(whole, schema))
