"""A reproducible random-walk readings generator, standing in for live sensors.

Each sensor starts at its own N(mean, sd^2) level and adds an N(0, 1) step before
every emission. Draws come from a hash of ``(seed, sensor, tick, stream)``
turned into normals by Box-Muller, so a row's value depends only on its
coordinates and never on how the work is partitioned. The walk itself is a
running sum per sensor (a bucketed prefix scan).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import Agg, running

START_TS = 1709510400  # 2024-03-04 00:00:00 UTC
_TWO_53 = float(2**53)


def _uniform(*parts: Column) -> Column:
    """A uniform draw in (0, 1) from a 64-bit hash of ``parts``."""
    h = F.xxhash64(*parts)
    return ((F.shiftrightunsigned(h, 11).cast("double")) + F.lit(0.5)) / F.lit(_TWO_53)


def normal(seed: int, *parts: Column) -> Column:
    """A standard normal draw, deterministic in ``seed`` and ``parts``."""
    u1 = _uniform(F.lit(seed), F.lit(1), *parts)
    u2 = _uniform(F.lit(seed), F.lit(2), *parts)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def random_walk(
    sensors: DataFrame,
    ticks: int = 100,
    seed: int = 0,
    start_ts: int = START_TS,
    mean: float = 60.0,
    sd: float = 20.0,
    key: str = "sensor_id",
) -> DataFrame:
    """``sensor_id, tick, ts_s, temperature`` for each sensor in ``sensors`` and tick 0..ticks-1."""
    grid = sensors.select(key).distinct().select(
        key, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ticks - 1).cast("long"))).alias("tick")
    )
    stepped = grid.withColumns(
        {
            "_step": normal(seed, F.col(key), F.col("tick")),
            "_level0": F.lit(mean) + F.lit(sd) * normal(seed, F.col(key), F.lit(-1).cast("long")),
        }
    )
    walked = running(stepped, [Agg("_walk", "sum", "_step")], keys=[key], order=["tick"])
    return walked.select(
        key,
        "tick",
        (F.lit(start_ts) + F.col("tick")).cast("long").alias("ts_s"),
        (F.col("_level0") + F.col("_walk")).alias("temperature"),
    )
