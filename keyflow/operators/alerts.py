"""Temperature jump alerts between consecutive readings of a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.rolling import usable
from keyflow.operators.scan import Agg, Buckets, running


def jump_alerts(
    readings: DataFrame,
    threshold: float = 10.0,
    key: str = "sensor_id",
    value: str = "temperature",
    buckets: Buckets | None = None,
    dedup: bool = False,
) -> DataFrame:
    """``seq, key, previous_temperature, temperature`` where consecutive readings differ by ``threshold`` or more.

    Readings without a usable value are skipped; every other reading becomes
    the next one's previous reading whether it alerted or not, and a key's first
    reading never alerts. The previous reading is the one just before in
    arrival order, found by a prefix scan that splits busy keys. A difference
    of NaN (infinity minus infinity) does not alert.
    """
    rows = readings.filter(usable(value))
    scanned = running(
        rows, [Agg("previous_temperature", "last", value, exclusive=True)], keys=[key],
        buckets=buckets, dedup="seq" if dedup else None,
    )
    diff = F.abs(F.col(value) - F.col("previous_temperature"))
    return scanned.filter(
        F.col("previous_temperature").isNotNull() & ~F.isnan(diff) & (diff >= F.lit(threshold))
    ).select("seq", key, "previous_temperature", value)
