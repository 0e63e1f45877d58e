"""Sessions found batch by batch, lists of past values and late rows without a temperature."""

from pyspark.sql import functions as F

from keyflow.operators import keyed_state, sessions
from keyflow.operators import watermarks as wm

SCHEMA = "seq long, sensor_id string, ts_s long, temperature double"


def test_session_parts_join_to_whole_sessions(spark):
    # The last reading comes late and joins two sessions of a.
    rows = [(1, "a", 100, 1.0), (2, "a", 160, 1.0), (3, "a", 280, 1.0), (4, "b", 0, 1.0), (5, "a", 500, 1.0), (6, "a", 220, 1.0)]
    readings = spark.createDataFrame(rows, SCHEMA)
    parts = [sessions.session_parts(readings.where(F.col("seq") % 3 == k)) for k in range(3)]
    got = sessions.joined_parts(parts[0].union(parts[1]).union(parts[2]))
    assert sorted(got.collect()) == sorted(sessions.sessions(readings).collect())
    seconds = got.select("sensor_id", F.unix_timestamp("session_start"), F.unix_timestamp("session_end"), "count")
    assert sorted(map(tuple, seconds.collect())) == [("a", 100, 280 + 60, 4), ("a", 500, 560, 1), ("b", 0, 60, 1)]


def test_history_keeps_every_value(spark):
    rows = [(n, "a", n, None if n == 3 else float(n)) for n in range(1, 9)] + [(9, "b", 9, 0.5), (9, "b", 9, 0.5)]
    got = keyed_state.keyed_history(spark.createDataFrame(rows, SCHEMA), dedup=True)
    expected = [(n, "a", n, None if n == 3 else float(n)) for n in range(1, 9)] + [(9, "b", 1, 0.5)]
    assert sorted(map(tuple, got.collect())) == expected


def test_late_rows_without_a_temperature_are_emitted(spark):
    rows = [(1, "a", 1000, 5.0), (2, "a", 10, None), (3, "b", 980, None)]
    late = wm.allowed_lateness(wm.classify_lateness(spark.createDataFrame(rows, SCHEMA)))
    assert sorted((r["kind"], r["seq"], r["temperature"]) for r in late.collect()) == [("late", 2, None), ("on_time", 1, 5.0)]
