"""Per-key rolling aggregates that emit one row per input row.

Each function takes readings with ``seq`` (arrival order), a key and a value,
and returns one row per reading with the aggregate over that key's readings up
to and including it. They are prefix scans (:mod:`keyflow.operators.scan`), so a
hot key is split across tasks.

``dedup`` drops copies that repeat a ``seq``; readings delivered twice are
identical, so they are dropped inside the scan's own shuffle rather than by a
separate one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import Agg, Buckets, running


def usable(temperature: str = "temperature") -> Column:
    """A temperature that is neither null nor NaN."""
    t = F.col(temperature)
    return t.isNotNull() & ~F.isnan(t)


def rolling_max(
    readings: DataFrame,
    key: str = "sensor_id",
    value: str = "temperature",
    ts: str = "ts_s",
    buckets: Buckets | None = None,
    dedup: bool = False,
) -> DataFrame:
    """Running maximum; ``ts`` stays that of the key's first reading."""
    out = running(
        readings,
        [Agg("_max", "max", value), Agg("_first_ts", "first", ts)],
        keys=[key],
        buckets=buckets,
        dedup="seq" if dedup else None,
    )
    return out.select("seq", key, F.col("_first_ts").alias(ts), F.col("_max").alias(value))


def rolling_reduce(
    readings: DataFrame,
    key: str = "sensor_id",
    value: str = "temperature",
    ts: str = "ts_s",
    buckets: Buckets | None = None,
    dedup: bool = False,
) -> DataFrame:
    """Running maximum with the timestamp of the row that just arrived."""
    out = running(
        readings, [Agg("_max", "max", value)], keys=[key], buckets=buckets,
        dedup="seq" if dedup else None,
    )
    return out.select("seq", key, ts, F.col("_max").alias(value))


def rolling_sum(
    readings: DataFrame,
    key: str = "sensor_id",
    value: str = "temperature",
    ts: str = "ts_s",
    buckets: Buckets | None = None,
    dedup: bool = False,
) -> DataFrame:
    """Running sum; ``ts`` stays that of the key's first reading."""
    out = running(
        readings,
        [Agg("_sum", "sum", value), Agg("_first_ts", "first", ts)],
        keys=[key],
        buckets=buckets,
        dedup="seq" if dedup else None,
    )
    return out.select("seq", key, F.col("_first_ts").alias(ts), F.col("_sum").alias(value))


def rolling_max_by(
    readings: DataFrame,
    key: str = "sensor_id",
    value: str = "temperature",
    ts: str = "ts_s",
    buckets: Buckets | None = None,
    dedup: bool = False,
) -> DataFrame:
    """The whole reading holding the running maximum; the earlier one wins a tie.

    The running maximum of ``(value, -seq)`` picks the highest value and, among
    equal values, the lowest ``seq``.
    """
    best = F.struct(F.col(value).alias("v"), (-F.col("seq")).alias("neg_seq"),
                    F.col("seq").alias("s"), F.col(ts).alias("t"))
    out = running(
        readings, [Agg("_best", "argmax", best)], keys=[key], buckets=buckets,
        dedup="seq" if dedup else None,
    )
    return out.select(
        "seq",
        key,
        F.col("_best.s").alias("max_seq"),
        F.col("_best.t").alias("max_ts_s"),
        F.col("_best.v").alias(value),
    )


def keyed_running_count(
    readings: DataFrame,
    key: str = "sensor_id",
    buckets: Buckets | None = None,
    dedup: bool = False,
) -> DataFrame:
    """Numbers each key's readings 1, 2, 3, ... in arrival order."""
    out = running(
        readings, [Agg("count", "count", F.lit(1))], keys=[key], buckets=buckets,
        dedup="seq" if dedup else None,
    )
    return out.select("seq", key, "count")


def running_record_count(
    readings: DataFrame, buckets: Buckets | None = None, dedup: bool = False
) -> DataFrame:
    """Number of records so far over all keys, at every record.

    A global prefix: buckets of ``seq`` ranges are counted in parallel and their
    counts added up in order, so no task sees the whole table.
    """
    out = running(
        readings, [Agg("count", "count", F.lit(1))], keys=[], buckets=buckets,
        dedup="seq" if dedup else None,
    )
    return out.select("seq", "count")


def rolling_stats(
    readings: DataFrame,
    key: str = "sensor_id",
    value: str = "temperature",
    buckets: Buckets | None = None,
    dedup: bool = False,
) -> DataFrame:
    """Running count of all readings and min, max and sum of the usable ones."""
    v = F.when(usable(value), F.col(value))
    out = running(
        readings,
        [
            Agg("n", "count", F.lit(1)),
            Agg("running_min", "min", v),
            Agg("running_max", "max", v),
            Agg("running_sum", "sum", v),
        ],
        keys=[key],
        buckets=buckets,
        dedup="seq" if dedup else None,
    )
    return out.select("seq", key, "n", "running_min", "running_max", "running_sum")
