"""Running (prefix) aggregates in arrival order that split hot keys.

Most operators of this library are prefix scans: the running maximum of a
sensor, the count so far, the largest event time seen before a row (the
watermark), the previous reading. The obvious Spark form,
``Window.partitionBy(key).orderBy(seq)``, sends every row of a key to one task,
and with no key at all (the watermark) every row of the table. One sensor can
hold a third of all rows, so that form does not scale.

:func:`running` cuts the ordering column into ranges ("buckets") and works in two
phases:

1. Rows are shuffled by ``(key, bucket)``, so a hot key is spread over many
   tasks. A window inside each ``(key, bucket)`` gives the running value within
   the bucket.
2. Each ``(key, bucket)`` is reduced to one summary row. A window over the
   summary (one row per non-empty bucket of a key, so small) gives the value
   accumulated over all *earlier* buckets, which is joined back and combined
   with the in-bucket value.

Every supported aggregate is associative, and sums are added as decimals, so the
result equals the sequential scan exactly, however the rows are cut. When the input
fits one bucket the second phase is skipped and the plan is a single window.

The rows are shuffled once. The summary is aggregated from the rows as they are read,
so only its own few rows are shuffled for it. Bucket boundaries come from quantiles of
the ordering column (:func:`plan_buckets`).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions import exact
from keyflow.functions.time import HIGHEST

# Rows per bucket aimed for.
ROWS_PER_BUCKET = 2_000_000
#: Quantiles of long columns are taken from one value in so many, chosen by a hash. They only set where ranges end.
ONE_IN = 64
#: Columns with fewer values in that selection are read once more, in full.
LEAST_CHOSEN = 10_000
#: Shares of the rows at which the width of the buckets may change. They lie close together at both ends, where
#: single rows may be far off.
SHARES = [0.0001, 0.001, 0.01, *(k / 16 for k in range(1, 16)), 0.99, 0.999, 0.9999]

BUCKET = "_bucket"


@dataclass(frozen=True)
class Buckets:
    """Ranges of an integer ordering column that hold about equally many rows.

    Each segment ``(low, width, first)`` starts at the value ``low`` with bucket ``first``.
    """

    column: str
    segments: tuple[tuple[int, int, int], ...] = ((0, 1, 0),)
    count: int = 1

    def expr(self) -> Column:
        if self.count <= 1:
            return F.lit(0).cast("long")
        # One array holds all segments, since a formula for each would be too long for Spark to compile well.
        firsts = [first for _, _, first in self.segments]
        own = F.element_at(F.array(*[
            F.array(*[F.lit(x).cast("long") for x in (low, width, first, after - 1)])
            for (low, width, first), after in zip(self.segments, [*firsts[1:], self.count], strict=True)
        ]), self._segment(0, len(self.segments)))
        low, width, first, last = (own[k] for k in range(4))
        above = F.coalesce(F.try_subtract(F.coalesce(self.column, low), low), F.lit(HIGHEST))
        return F.least(F.call_function("div", F.greatest(above, F.lit(0)), width) + first, last)

    def _segment(self, start: int, stop: int) -> Column:
        """The number, from 1, of the segment among ``start`` to ``stop`` that holds a value."""
        if stop - start == 1:
            return F.lit(stop)
        middle = (start + stop) // 2
        beyond = F.col(self.column) >= self.segments[middle][0]
        return F.when(beyond, self._segment(middle, stop)).otherwise(self._segment(start, middle))


def plan_buckets(df: DataFrame, column: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> Buckets:
    """Choose bucket ranges for ``column`` from its row count and, if one bucket isn't enough, its quantiles.

    One pass reads a single column and returns a few numbers. Between
    quantiles the buckets have equal width, so one far-off value leaves the others as they are.
    """
    return ranges_of(df, column, extent_of(df, column), rows_per_bucket)


#: Smallest and largest value of a column, the number of rows, and quantiles at ``SHARES`` if there are many rows.
Extent = tuple[int | None, int | None, int, list[int] | None]


def extent_of(df: DataFrame, column: str) -> Extent:
    """What :func:`ranges_of` needs to know of a column, in one pass."""
    chosen = F.when(F.xxhash64(column) % ONE_IN == 0, F.col(column))
    return tuple(df.agg(F.min(column), F.max(column), F.count(F.lit(1)), F.percentile_approx(chosen, SHARES, 10_000)).first())


def ranges_of(df: DataFrame, column: str, extent: Extent, rows_per_bucket: int = ROWS_PER_BUCKET) -> Buckets:
    """:func:`plan_buckets` for a column whose extent is known."""
    lo, hi, n, quantiles = extent
    if not n or lo is None or n <= rows_per_bucket:
        return Buckets(column)
    if not quantiles or n < LEAST_CHOSEN * ONE_IN:
        quantiles = [int(q) for q in df.approxQuantile(column, SHARES, 0.00005)]
    bounds = [lo, *(min(max(q, lo), hi) for q in quantiles), hi + 1]
    shares = [b - a for a, b in pairwise([0, *SHARES, 1])]
    joined: list[tuple[int, int, float]] = []  # neighbours that fit one bucket together
    for low, high, share in zip(bounds[:-1], bounds[1:], shares, strict=True):
        if joined and (joined[-1][2] + share) * n <= rows_per_bucket:
            low, _, before = joined.pop()
            share += before
        if high > low:
            joined.append((low, high, share))
    segments, first = [], 0
    for low, high, share in joined:
        width = -(-(high - low) // max(1, math.ceil(share * n / rows_per_bucket)))
        segments.append((low, min(width, HIGHEST), first))
        first += -(-(high - low) // width)
    return Buckets(column, tuple(segments), first)


@dataclass(frozen=True)
class Agg:
    """One running aggregate.

    ``kind`` is one of ``max``, ``min``, ``sum``, ``count``, ``first``, ``last``,
    ``argmax`` and ``argmin`` (the last two take a struct value and keep the
    greatest or least struct, so ties are broken by the later struct fields).
    ``first`` and ``last`` are the value of the first row and of the latest row
    in order. With ``exclusive`` the current row is left out, so ``last`` becomes
    the previous row's value and ``max`` the largest value seen before.
    ``first`` and ``last`` expect non-null values; a null counts as missing.
    """

    name: str
    kind: str
    value: Column | str
    exclusive: bool = False

    def col(self) -> Column:
        return F.col(self.value) if isinstance(self.value, str) else self.value


_SUMMARY = {
    "max": F.max,
    "min": F.min,
    "part": F.sum,
    "count": F.sum,  # summed from per-bucket counts
    "argmax": F.max,
    "argmin": F.min,
}


def _within(agg: Agg, ordered: Window, frame: Window) -> Column:
    v = agg.col()
    if agg.kind == "last":
        return F.lag(v, 1).over(ordered) if agg.exclusive else v
    if agg.kind == "first":
        return F.first(v).over(frame)
    if agg.kind == "count":
        return F.count(v).over(frame)
    fn = {"max": F.max, "min": F.min, "part": F.sum, "argmax": F.max, "argmin": F.min}[agg.kind]
    return fn(v).over(frame)


def _combine(kind: str, before: Column, inside: Column) -> Column:
    if kind in ("max", "argmax"):
        return F.greatest(before, inside)
    if kind in ("min", "argmin"):
        return F.least(before, inside)
    if kind in ("sum", "part"):
        return F.when(before.isNull(), inside).when(inside.isNull(), before).otherwise(before + inside)
    if kind == "count":
        return F.coalesce(before, F.lit(0)) + inside
    if kind == "first":
        return F.coalesce(before, inside)
    if kind == "last":
        return F.coalesce(inside, before)
    raise ValueError(f"unknown running aggregate {kind!r}")


def summarised(
    df: DataFrame,
    aggs: list[Agg],
    keys: list[str],
    order: list[str],
    buckets: Buckets,
    dedup: str | None = None,
    prior: DataFrame | None = None,
) -> DataFrame:
    """One row per key and bucket with what its rows add to each aggregate; ``prior`` counts as a bucket before all others."""
    part = [*keys, BUCKET]
    base = df.withColumn(BUCKET, buckets.expr())
    if dedup and any(a.kind in ("part", "count") for a in aggs):  # copies change nothing else
        base = base.dropDuplicates([*part, dedup])
    order_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    summary_cols = []
    for a in aggs:
        v = a.col()
        if a.kind == "first":
            summary_cols.append(F.min_by(v, order_key).alias(a.name))
        elif a.kind == "last":
            summary_cols.append(F.max_by(v, order_key).alias(a.name))
        elif a.kind == "count":
            summary_cols.append(F.count(v).alias(a.name))
        else:
            summary_cols.append(_SUMMARY[a.kind](v).alias(a.name))
    summary = base.groupBy(*part).agg(*summary_cols)
    if prior is None:
        return summary
    return summary.unionByName(prior.select(*keys, F.lit(-1).cast("long").alias(BUCKET), *[a.name for a in aggs]))


def reached(summary: DataFrame, aggs: list[Agg], keys: list[str]) -> DataFrame:
    """The aggregates after each key's last row, from what :func:`summarised` returns."""
    cols = []
    for a in aggs:
        v = F.col(a.name)
        if a.kind in ("first", "last"):
            pick = F.min_by if a.kind == "first" else F.max_by
            cols.append(pick(v, F.when(v.isNotNull(), F.col(BUCKET))).alias(a.name))
        else:
            cols.append(_SUMMARY[a.kind](v).alias(a.name))
    return summary.groupBy(*keys).agg(*cols)


def running(
    df: DataFrame,
    aggs: list[Agg],
    keys: list[str] | None = None,
    order: list[str] | None = None,
    buckets: Buckets | None = None,
    dedup: str | None = None,
    prior: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over rows of each key in ``order``.

    ``buckets`` cuts the first ordering column into ranges; ``None`` plans them
    from the data. ``dedup`` names a column that identifies a row: rows repeating
    the previous row's value in that column are copies and are dropped first
    (copies must sort next to each other, which holds when the column is part of
    the order).

    ``prior`` carries what came before this input, as a stream's state does:
    one row per key with the keys and one column per aggregate name, holding
    the value accumulated so far. It is combined like an earlier bucket. With no
    keys it is a single row.

    ``summary`` is what :func:`summarised` returned for the same input, ``buckets`` and
    ``prior``, if the caller has it already; ``prior`` is then left out here.
    """
    sums = [a for a in aggs if a.kind == "sum"]
    if sums:
        parts = [a for a in aggs if a.kind != "sum"]
        for a in sums:
            parts += [Agg(f"_{a.name}_{k}", "part", value, a.exclusive) for k, value in enumerate(exact.split(a.col()))]
        out = running(df, parts, keys, order, buckets, dedup)
        out = out.withColumns({a.name: exact.total(f"_{a.name}_0", f"_{a.name}_1") for a in sums})
        return _with_prior(out.select(*df.columns, *[a.name for a in aggs]), aggs, list(keys or []), prior, df.columns)
    keys = list(keys or [])
    order = list(order or ["seq"])
    if buckets is None:
        buckets = plan_buckets(df, order[0])
    staged = df.withColumn(BUCKET, buckets.expr())
    part = [*keys, BUCKET]
    ordered = Window.partitionBy(*part).orderBy(*order)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)

    if buckets.count > 1:
        # Hash by (key, bucket) once; the window, the de-duplication and the join
        # with the summary all reuse this partitioning.
        staged = staged.repartition(*part)

    rows = staged
    if dedup:
        rows = rows.withColumn("_copy", F.lag(dedup, 1).over(ordered) == F.col(dedup))
        rows = rows.filter(F.col("_copy").isNull() | ~F.col("_copy")).drop("_copy")

    inside = {a.name: _within(a, ordered, before if a.exclusive else upto) for a in aggs}

    if buckets.count <= 1 and summary is None:
        out = rows.withColumns(inside).select(*df.columns, *[a.name for a in aggs])
        return _with_prior(out, aggs, keys, prior, df.columns)

    rows = rows.withColumns({f"_in_{k}": v for k, v in inside.items()})

    # Phase 2: one summary row per (key, bucket) and the prefix over earlier buckets.
    if summary is None:
        summary = summarised(df, aggs, keys, order, buckets, dedup, prior if keys else None)
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prior_cols = {}
    for a in aggs:
        s = F.col(a.name)
        if a.kind == "first":
            prior_cols[f"_pre_{a.name}"] = F.first(s, ignorenulls=True).over(earlier)
        elif a.kind == "last":
            prior_cols[f"_pre_{a.name}"] = F.last(s, ignorenulls=True).over(earlier)
        else:
            fn = {"max": F.max, "min": F.min, "part": F.sum, "count": F.sum,
                  "argmax": F.max, "argmin": F.min}[a.kind]
            prior_cols[f"_pre_{a.name}"] = fn(s).over(earlier)
    prefix = summary.withColumns(prior_cols).select(*part, *prior_cols.keys())

    joined = rows.join(prefix, on=part, how="left")
    out = joined.withColumns(
        {a.name: _combine(a.kind, F.col(f"_pre_{a.name}"), F.col(f"_in_{a.name}")) for a in aggs}
    )
    out = out.select(*df.columns, *[a.name for a in aggs])
    return out if keys else _with_prior(out, aggs, keys, prior, df.columns)


def _with_prior(
    out: DataFrame, aggs: list[Agg], keys: list[str], prior: DataFrame | None, cols: list[str]
) -> DataFrame:
    if prior is None:
        return out
    carried = prior.select(*keys, *[F.col(a.name).alias(f"_prior_{a.name}") for a in aggs])
    if keys:
        joined = out.join(carried, on=keys, how="left")
    else:
        # Global totals are one row: read it and use its values as literals.
        row = carried.first()
        joined = out.withColumns(
            {f"_prior_{a.name}": F.lit(row[f"_prior_{a.name}"] if row else None) for a in aggs}
        )
    combined = joined.withColumns(
        {a.name: _combine(a.kind, F.col(f"_prior_{a.name}"), F.col(a.name)) for a in aggs}
    )
    return combined.select(*cols, *[a.name for a in aggs])
