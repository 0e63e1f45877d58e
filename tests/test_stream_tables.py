"""Streams over tables stored as folders, and parsing and time rules at their edges."""

from keyflow.plans import reading_jobs, stream_jobs
from keyflow.sources.lines import classify_lines


def readings(spark, rows):
    return spark.createDataFrame(rows, "seq long, sensor_id string, ts_s long, temperature double, arrival string").selectExpr(
        "seq", "sensor_id", "ts_s", "temperature", "to_timestamp(arrival) as arrival_ts"
    )


def test_a_stream_over_a_folder_loses_no_reading_that_lands_late(spark, tmp_path):
    early = [(k, "a", 1_709_510_400 + k, 20.0, "2024-03-04 00:00:00") for k in range(50)]
    late = [(100 + k, "a", 1_709_600_000 + k, 20.0, "2024-03-05 00:00:00") for k in range(50)]
    table = str(tmp_path / "readings.parquet")
    readings(spark, late).coalesce(1).write.parquet(table)
    readings(spark, [*early, late[0]]).coalesce(1).write.mode("append").parquet(table)
    assert stream_jobs.stream_kafka_publish(spark, str(tmp_path)).count() == 100


def test_days_are_utc_in_any_session(spark, tmp_path):
    readings(spark, [(1, "a", 1_709_510_400, 20.0, "2024-03-04 00:00:00")]).write.parquet(str(tmp_path / "readings.parquet"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert str(reading_jobs.late_rows_report(spark, str(tmp_path)).first()["day"]) == "2024-03-04"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_line_break_is_no_part_of_a_timestamp(spark):
    lines = spark.createDataFrame([("a,5\r,1.0",), ("a,5\n,1.0",), ("a,5,1.0",)], "value string")
    assert [r["reason"] for r in classify_lines(lines).collect()] == ["bad_timestamp", "bad_timestamp", None]
