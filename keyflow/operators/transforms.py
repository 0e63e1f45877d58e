"""Stateless row operators: projections, filters, routing, merging and text forms.

All of them are narrow: no shuffle, one pass, built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import code_points, java_double_text, split_keep_leading

HIGH = "high"
LOW = "low"


def line_length(lines: DataFrame, value: str = "value", name: str = "length") -> DataFrame:
    """Each line's length in Unicode code points."""
    return lines.withColumn(name, code_points(value).cast("int"))


def explode_fields(
    lines: DataFrame, value: str = "value", delimiter: str = ",", keep: list[str] | None = None
) -> DataFrame:
    """One row per delimited field: ``pos`` (0-based) and ``field``, text unchanged.

    Trailing empty fields are dropped (see :func:`split_keep_leading`).
    """
    keep = keep or ["seq"]
    return lines.select(
        *keep, F.posexplode(split_keep_leading(value, delimiter)).alias("pos", "field")
    )


def prefix_filter(lines: DataFrame, prefix: str = "sensor_1", value: str = "value") -> DataFrame:
    """Lines that begin with exactly ``prefix``; case-sensitive, nothing trimmed.

    ``startswith`` compares characters literally, unlike ``LIKE`` where the
    underscore would be a wildcard.
    """
    return lines.filter(F.col(value).startswith(prefix))


def id_length(readings: DataFrame, key: str = "sensor_id") -> DataFrame:
    """The sensor id and its length in code points."""
    return readings.withColumn("id_length", code_points(key).cast("int"))


def route(temperature: Column | str = "temperature", threshold: float = 30.0) -> Column:
    """``high`` above ``threshold``, otherwise ``low``.

    Spark orders NaN above every number, so NaN is routed explicitly: it is not
    above anything and goes ``low``.
    """
    t = F.col(temperature) if isinstance(temperature, str) else temperature
    return F.when(~F.isnan(t) & (t > F.lit(threshold)), F.lit(HIGH)).otherwise(F.lit(LOW))


def route_by_threshold(
    readings: DataFrame, threshold: float = 30.0, temperature: str = "temperature"
) -> DataFrame:
    """Tag every reading with its ``route``."""
    return readings.withColumn("route", route(temperature, threshold))


def select_routes(routed: DataFrame, *names: str) -> DataFrame:
    """The rows of the named routes."""
    return routed.filter(F.col("route").isin(list(names)))


def union_streams(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Merge inputs of one schema; duplicates stay and the interleaving is not fixed."""
    out = first
    for other in others:
        out = out.unionByName(other)
    return out


def connect_co_map(
    high: DataFrame,
    low: DataFrame,
    warning: str = "high temp warning",
    normal: str = "normal",
) -> DataFrame:
    """Map two differently shaped inputs into one output.

    High rows keep their temperature and carry ``warning``; low rows carry a null
    temperature and ``normal``.
    """
    warnings = high.select(
        "seq", "sensor_id", F.col("temperature"), F.lit(warning).alias("message")
    )
    notices = low.select("seq", "sensor_id", F.lit(normal).alias("message"))
    return warnings.unionByName(notices, allowMissingColumns=True).select(
        "seq", "sensor_id", "temperature", "message"
    )


def reading_text(
    key: str = "sensor_id", ts: str = "ts_s", temperature: str = "temperature"
) -> Column:
    """A reading's text form, the payload of the outgoing topic.

    ``SensorReading{id='<id>', timestamp=<ts>, temperature=<double text>}``, with
    the id inserted as is.
    """
    return F.concat(
        F.lit("SensorReading{id='"),
        F.col(key),
        F.lit("', timestamp="),
        F.col(ts).cast("string"),
        F.lit(", temperature="),
        java_double_text(temperature),
        F.lit("}"),
    )


def format_readings(readings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``value``: each reading rendered as its text form, plus ``keep`` columns."""
    keep = keep if keep is not None else ["seq"]
    return readings.select(*keep, reading_text().alias("value"))


def labelled_text(value: str = "value", label: str = "") -> Column:
    """The line itself, or ``label> line`` when a label is given."""
    if not label:
        return F.col(value)
    return F.concat(F.lit(f"{label}> "), F.col(value))
