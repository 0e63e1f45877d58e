"""Holds back alerts that repeat too soon."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.config import ship_to_workers
from keyflow.streaming.jobs import ALERT_SCHEMA, jump_alerts_job
from keyflow.streaming.runner import BatchContext, MicroBatchJob

SENT = "sensor_id string, direction string, sent_us bigint"
OUTPUT = "seq bigint, sensor_id string, direction string, previous_temperature double, temperature double"


def throttled(alerts: DataFrame, sent: DataFrame, hold_us: int) -> DataFrame:
    """The alerts that may go out, and the last one sent before for each key, which has a null ``seq``.

    ``alerts`` has the columns of ``OUTPUT`` and ``sent_us``, the time that counts; ``sent`` has those
    of ``SENT``. An alert goes out if the last one sent is at least ``hold_us`` older. Whether one
    goes out depends on all before it, so a key's alerts are streamed through one task in order.
    """
    ship_to_workers(alerts.sparkSession)
    rows = alerts.unionByName(sent, allowMissingColumns=True)
    rows = rows.repartition("sensor_id", "direction").sortWithinPartitions("sensor_id", "direction", "seq")

    def work(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, last = None, 0
        for part in parts:
            passes = []
            for *own, at in zip(part.sensor_id, part.direction, part.sent_us, strict=True):
                free = own != key or at - last >= hold_us
                if free:
                    key, last = own, at
                passes.append(free)
            yield part[passes]

    return rows.mapInPandas(work, rows.schema)


def throttled_alerts_job(run_dir: str, threshold: float = 10.0, hold_s: int = 3600) -> MicroBatchJob:
    """Temperature jumps, for each sensor and direction at most one in ``hold_s`` seconds of arrival time.

    The state remembers when each sensor's last alert in each direction was sent. An entry
    is forgotten once it is too old to hold anything back.
    """
    alerts = jump_alerts_job(run_dir, threshold, columns=["arrival_ts"])

    def step(batch: DataFrame, ctx: BatchContext) -> None:
        alerts.step(batch, ctx)
        direction = F.when(F.col("temperature") > F.col("previous_temperature"), "rise").otherwise("fall")
        found = ctx.emitted("rows").withColumns({"direction": direction, "sent_us": F.unix_micros("arrival_ts")}).drop("arrival_ts")
        rows = throttled(found, ctx.prior("sent"), hold_s * 1_000_000).persist()
        ctx.emit("sent_alerts", rows.filter("seq is not null").select(*ctx.job.outputs["sent_alerts"].names))
        now = batch.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
        last = rows.groupBy("sensor_id", "direction").agg(F.max("sent_us").alias("sent_us"))
        ctx.keep("sent", last if now is None else last.filter(F.col("sent_us") > now - hold_s * 1_000_000))
        rows.unpersist()

    return MicroBatchJob(
        run_dir, step,
        {"rows": T.StructType.fromDDL(f"{ALERT_SCHEMA}, arrival_ts timestamp"), "sent_alerts": T.StructType.fromDDL(OUTPUT)},
        alerts.states | {"sent": T.StructType.fromDDL(SENT)},
    )
