"""Sums of doubles that don't depend on the order in which they are added."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Values of this size are added as decimals, which is exact for up to 15 digits.
SMALLEST, LARGEST = 1e-3, 1e9


def split(value: Column | str) -> tuple[Column, Column]:
    """``value`` as a decimal, or as a double if it is very large or very small; the other one is null.

    Sums of the first give one result in any order and grouping, sums of the second are
    rounded as usual.
    """
    v = F.col(value) if isinstance(value, str) else value
    plain = F.abs(v).between(SMALLEST, LARGEST) | (v == 0)
    return F.when(plain, v).cast("decimal(28,18)"), F.when(~plain, v)


def total(decimals: Column | str, doubles: Column | str) -> Column:
    """The sum as a double; null if both parts are."""
    a, b = (F.col(x).cast("double") if isinstance(x, str) else x.cast("double") for x in (decimals, doubles))
    return F.coalesce(a + b, a, b)
