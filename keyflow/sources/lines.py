"""Parsing raw ``id,epoch_seconds,temperature`` lines into typed readings.

A line is split at commas with trailing empty fields dropped. It is valid when
at least three fields remain, field 2 is an optionally signed base-10 integer
that fits 64 bits (no spaces or other characters), and field 3, trimmed of
surrounding white space and control characters, is a decimal number with an
optional sign and exponent, or ``NaN`` or a signed ``Infinity``. Extra fields are
ignored and field 1 is the sensor id exactly as written.

Invalid lines are not lost: :func:`classify_lines` tags each line with the first
rule it breaks, :func:`quarantine` keeps those lines with their raw value, and
:func:`parse_readings` with ``strict=True`` fails the run on the first one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import split_keep_leading

TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"
BAD_TEMPERATURE = "bad_temperature"

# Accepted forms of the timestamp field and of the trimmed temperature field.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = r"\A[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z"
# Characters trimmed around the temperature: the JVM's trim set (U+0000..U+0020).
TRIM_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def _fields(value: Column) -> Column:
    # Validation needs fields 1 to 3 and whether at least 3 exist; a fourth
    # piece holding the rest of the line keeps long junk lines cheap.
    return split_keep_leading(value, ",", limit=4)


def classify_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``sensor_id``, ``ts_s``, ``temperature`` and ``reason`` to every line.

    ``reason`` is null for a valid line and otherwise names the first failing
    rule; the typed columns are null on invalid lines.
    """
    fields = _fields(F.col(value_col))
    f2 = F.get(fields, 1)
    f3 = F.regexp_replace(F.get(fields, 2), TRIM_PATTERN, "")
    ts = F.expr("try_cast(_f2 AS BIGINT)")
    temp = F.expr("try_cast(_f3 AS DOUBLE)")
    staged = lines.withColumns(
        {
            "_n": F.size(fields),
            "_f1": F.get(fields, 0),
            "_f2": f2,
            "_f3": f3,
        }
    )
    ok_ts = F.col("_f2").rlike(INTEGER_PATTERN) & ts.isNotNull()
    ok_temp = F.col("_f3").rlike(NUMBER_PATTERN) & temp.isNotNull()
    reason = (
        F.when(F.col("_n") < 3, F.lit(TOO_FEW_FIELDS))
        .when(~ok_ts, F.lit(BAD_TIMESTAMP))
        .when(~ok_temp, F.lit(BAD_TEMPERATURE))
    )
    valid = reason.isNull()
    return staged.withColumns(
        {
            "reason": reason,
            "sensor_id": F.when(valid, F.col("_f1")),
            "ts_s": F.when(valid, ts),
            "temperature": F.when(valid, temp),
        }
    ).drop("_n", "_f1", "_f2", "_f3")


def parse_readings(
    lines: DataFrame, keep: list[str] | None = None, strict: bool = False
) -> DataFrame:
    """Typed readings ``seq, sensor_id, ts_s, temperature`` from the valid lines.

    ``keep`` lists extra input columns to carry along. With ``strict`` the first
    invalid line raises an error when the result is computed, as a job that
    trusts its input would fail.
    """
    keep = keep or []
    tagged = classify_lines(lines)
    if strict:
        failure = F.raise_error(
            F.concat(F.lit("invalid reading line at seq "), F.col("seq").cast("string"),
                     F.lit(": "), F.col("reason"))
        )
        tagged = tagged.withColumn(
            "reason", F.when(F.col("reason").isNotNull(), failure.cast("string"))
        )
    # Valid lines become a one-element array that is exploded; invalid ones an
    # empty one. A predicate on the generated columns cannot be pushed below
    # the generator, so the split and checks are evaluated once per line
    # rather than copied into every downstream filter.
    typed = F.struct(
        F.col("sensor_id").alias("sensor_id"), F.col("ts_s").alias("ts_s"),
        F.col("temperature").alias("temperature"),
    )
    valid_rows = F.when(F.col("reason").isNull(), F.array(typed)).otherwise(
        F.array().cast("array<struct<sensor_id:string,ts_s:bigint,temperature:double>>")
    )
    return tagged.select("seq", *keep, F.inline(valid_rows)).select(
        "seq", "sensor_id", "ts_s", "temperature", *keep
    )


def quarantine(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The invalid lines: ``seq``, the raw ``value`` and the ``reason``."""
    keep = keep or []
    return (
        classify_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select("seq", "value", "reason", *keep)
    )


def origin(topic: Column | str = "topic") -> Column:
    """``topic`` for messages from a topic, ``file`` for lines read from files."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.when(t.isNotNull(), F.lit("topic")).otherwise(F.lit("file"))
