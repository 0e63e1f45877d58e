"""Column expressions for event times in epoch seconds, which may be any 64-bit integer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
#: Timestamps count microseconds in 64 bits.
LAST_SECOND = HIGHEST // 1_000_000 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(seconds: Column | str) -> Column:
    """The timestamp of epoch seconds; null where no timestamp can hold it."""
    s = _col(seconds)
    return F.timestamp_seconds(F.when(s.between(-LAST_SECOND, LAST_SECOND), s))


def later(seconds: Column | str, by: int) -> Column:
    """``seconds`` plus ``by`` (which may be negative), stopping at the ends of the 64-bit range."""
    s, end = _col(seconds), HIGHEST if by >= 0 else LOWEST
    return F.when(s.isNotNull(), F.coalesce(F.try_add(s, F.lit(by).cast("long")), F.lit(end)))


def window_start(seconds: Column | str, size_s: int) -> Column:
    """Start of the epoch-aligned window of ``size_s`` seconds, in whole numbers throughout."""
    s = _col(seconds)
    return F.coalesce(F.try_subtract(s, F.pmod(s, F.lit(size_s).cast("long"))), F.lit(LOWEST))
