"""Line parsing, splitting and text rendering on small hand-made rows, odd ones included."""

import pytest
from pyspark.sql import functions as F

from keyflow.functions.text import java_double_text, split_keep_leading
from keyflow.operators import transforms
from keyflow.operators.wordcount import tokenize, word_count
from keyflow.sources.lines import classify_lines, parse_readings


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "seq long, value string")


def test_split_drops_only_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a,,b,,",), ("",), (",,",), (",a",), ("a,\r",)], "v string")
    got = [r[0] for r in df.select(split_keep_leading("v", ",")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"], ["a", "\r"]]


@pytest.mark.parametrize(
    "value, reason, temperature",
    [
        ("sensor_1,1547718199,35.8", None, 35.8),
        ("sensor_1,1547718199,33", None, 33.0),
        ("a,5,36,5", None, 36.0),
        ("a,5,7.5,,", None, 7.5),
        ("a,5, 7.5 \r", None, 7.5),
        ("a,5,+7.5", None, 7.5),
        ("a,5,1e2", None, 100.0),
        ("a,5,-Infinity", None, float("-inf")),
        ("a,+5,1.0", None, 1.0),
        (" a , 5 , 7.5 ", "bad_timestamp", None),
        ("a,5", "too_few_fields", None),
        ("", "too_few_fields", None),
        (",,", "too_few_fields", None),
        ("a,5.5,1.0", "bad_timestamp", None),
        ("a,99999999999999999999,1.0", "bad_timestamp", None),
        ("a,,1.0", "bad_timestamp", None),
        ("a,5,n/a", "bad_temperature", None),
        ("a,5,", "too_few_fields", None),
        ("a,5,36 5", "bad_temperature", None),
        ("a,5,inf", "bad_temperature", None),
    ],
)
def test_line_rules(spark, value, reason, temperature):
    row = classify_lines(_lines(spark, [value])).first()
    assert row["reason"] == reason
    if reason is None:
        assert row["temperature"] == temperature
        assert row["ts_s"] is not None


def test_nan_temperature_is_valid(spark):
    row = parse_readings(_lines(spark, ["s,1,NaN"])).first()
    assert row["temperature"] != row["temperature"]


def test_strict_parsing_fails_on_invalid_line(spark):
    with pytest.raises(Exception, match="invalid reading line"):
        parse_readings(_lines(spark, ["s,1,2.0", "garbage"]), strict=True).collect()


def test_java_double_text(spark):
    values = [33.0, 35.8, 1.0e7, 1.0e-4, 0.001, -0.0, float("nan"), float("inf"), 9999999.9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(java_double_text("x")).collect()]
    assert got == ["33.0", "35.8", "1.0E7", "1.0E-4", "0.001", "-0.0", "NaN", "Infinity", "9999999.9"]


def test_reading_text_keeps_id_as_is(spark):
    df = spark.createDataFrame([(1, " sensor_1", 5, 33.0)], "seq long, sensor_id string, ts_s long, temperature double")
    assert transforms.format_readings(df).first()["value"] == (
        "SensorReading{id=' sensor_1', timestamp=5, temperature=33.0}"
    )


def test_prefix_filter_is_literal(spark):
    values = ["sensor_1,1,1", "sensor_10,1,1", "sensorX1,1,1", " sensor_1,1,1", "SENSOR_1,1,1"]
    got = [r["value"] for r in transforms.prefix_filter(_lines(spark, values)).collect()]
    assert got == ["sensor_1,1,1", "sensor_10,1,1"]


def test_route_treats_nan_and_threshold_as_low(spark):
    df = spark.createDataFrame([(30.0,), (float("nan"),), (30.1,), (float("inf"),)], "temperature double")
    got = [r["route"] for r in transforms.route_by_threshold(df).collect()]
    assert got == ["low", "low", "high", "high"]


def test_word_count_is_exact(spark):
    # Made-up text lines for the test: case, punctuation, tabs and both forms of é.
    lines = spark.createDataFrame(
        [(1, "Ka ka ka, ka"), (2, ""), (3, "   "), (4, "café café  x "), (5, "a\tb")],
        "line_id long, value string",
    )
    counts = {r["word"]: r["count"] for r in word_count(tokenize(lines)).collect()}
    assert counts == {"Ka": 1, "ka": 2, "ka,": 1, "": 2, "café": 1, "café": 1, "x": 1, "a\tb": 1}
    assert sum(counts.values()) == tokenize(lines).count()


def test_explode_fields_positions(spark):
    df = transforms.explode_fields(_lines(spark, ["a,,b,,", ",,", ""]))
    assert sorted(df.select("seq", "pos", "field").collect()) == [
        (0, 0, "a"), (0, 1, ""), (0, 2, "b"), (2, 0, "")
    ]


def test_line_length_counts_code_points(spark):
    df = transforms.line_length(_lines(spark, ["", "a\r", "\U0001F600", "é"]))
    assert [r["length"] for r in df.orderBy("seq").collect()] == [0, 2, 1, 2]
    assert df.select(F.max("length")).first()[0] == 2
