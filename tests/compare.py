"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["readings", "reading_lines", "text_lines", "sensor_temp", "latest_temp_hash", "sensor_index"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


# pandas turns nulls of numeric columns into NaN on one side and NA on the
# other, so null and NaN compare equal here.
NULL = "<null>"


def _norm_value(v):
    """A comparable form: floats to 10 significant digits, times to UTC microseconds."""
    if v is None or v is pd.NaT or v is pd.NA:
        return NULL
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp, str)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return NULL
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.10g}")
    if isinstance(v, datetime.datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).value // 1000
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v) if abs(v) < 2**53 else v
    return v


def rows(df: pd.DataFrame) -> Counter:
    out: Counter = Counter()
    for rec in df.itertuples(index=False, name=None):
        out[tuple(_norm_value(x) for x in rec)] += 1
    return out


def spark_rows(df) -> tuple[list[str], Counter]:
    pdf = df.toPandas()
    return list(pdf.columns), rows(pdf)


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    cols, got = spark_rows(spark_df)
    exp_df = duck(tables_dir, sql)
    assert cols == list(exp_df.columns), f"columns {cols} != {list(exp_df.columns)}"
    exp = rows(exp_df)
    if got != exp:
        missing = list((exp - got).items())[:5]
        extra = list((got - exp).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(exp.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
