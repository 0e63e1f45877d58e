"""Bucketed prefix scans, sessions and count windows against brute-force versions.

Small bucket sizes force the split path, so a hot key is cut into many
buckets; the results must equal a sequential scan.
"""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators import alerts, count_windows, rolling, scan, sessions
from keyflow.operators import watermarks as wm
from keyflow.operators.scan import Agg, plan_buckets, reached, running, summarised


@pytest.fixture(scope="module")
def readings(spark):
    rnd = random.Random(7)
    rows = []
    for seq in range(0, 4000, 2):
        # A third of the rows belong to one key.
        key = "hot" if rnd.random() < 0.34 else f"s{rnd.randint(1, 9)}"
        temp = rnd.choice([None, float("nan")]) if rnd.random() < 0.03 else float(rnd.randint(0, 60))
        rows.append((seq, key, 1_000 + rnd.randint(0, 400), temp))
        if rnd.random() < 0.05:
            rows.append(rows[-1])
    return spark.createDataFrame(rows, "seq long, sensor_id string, ts_s long, temperature double"), rows


def _same(a, b):
    """Row lists equal as multisets, with NaN equal to NaN."""
    def norm(rows):
        return sorted(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in rows)

    return norm(a.collect()) == norm(b.collect())


def _distinct(rows):
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r[0]):
        if r[0] not in seen:
            seen.add(r[0])
            out.append(r)
    return out


def _usable(t):
    return t is not None and t == t


@pytest.mark.parametrize("rows_per_bucket", [10**9, 37])
def test_running_matches_sequential(spark, readings, rows_per_bucket):
    df, rows = readings
    buckets = plan_buckets(df, "seq", rows_per_bucket=rows_per_bucket)
    aggs = [
        Agg("n", "count", F.lit(1)),
        Agg("mx", "max", "temperature"),
        Agg("first_ts", "first", "ts_s"),
        Agg("wm", "max", "ts_s", exclusive=True),
    ]
    keyed = running(df.filter(F.col("temperature").isNotNull() & ~F.isnan("temperature")),
                    aggs[:3], keys=["sensor_id"], buckets=buckets, dedup="seq")
    glob = running(df, aggs[3:], keys=[], buckets=buckets, dedup="seq")
    got_keyed = {r["seq"]: (r["n"], r["mx"], r["first_ts"]) for r in keyed.collect()}
    got_glob = {r["seq"]: r["wm"] for r in glob.collect()}
    state, seen_max, expected_keyed, expected_glob = {}, None, {}, {}
    for seq, key, ts, temp in _distinct(rows):
        expected_glob[seq] = seen_max
        seen_max = ts if seen_max is None else max(seen_max, ts)
        if _usable(temp):
            n, mx, first = state.get(key, (0, None, ts))
            state[key] = (n + 1, temp if mx is None else max(mx, temp), first)
            expected_keyed[seq] = state[key]
    assert got_keyed == expected_keyed
    assert got_glob == expected_glob
    if rows_per_bucket < 100:
        assert buckets.count > 10


def test_split_and_single_plans_agree_for_every_operator(spark, readings):
    df, _ = readings
    small = plan_buckets(df, "seq", rows_per_bucket=41)
    one = plan_buckets(df, "seq", rows_per_bucket=10**9)
    usable = df.filter(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    pairs = [
        (rolling.rolling_max_by(usable, buckets=small, dedup=True), rolling.rolling_max_by(usable, buckets=one, dedup=True)),
        (rolling.rolling_stats(df, buckets=small, dedup=True), rolling.rolling_stats(df, buckets=one, dedup=True)),
        (alerts.jump_alerts(df, buckets=small, dedup=True), alerts.jump_alerts(df, buckets=one, dedup=True)),
        (wm.classify_lateness(df, buckets=small, dedup=True), wm.classify_lateness(df, buckets=one, dedup=True)),
        (count_windows.sliding_count_average(usable, buckets=small, chunk_rows=13, dedup=True),
         count_windows.sliding_count_average(usable, buckets=one, dedup=True)),
    ]
    for split, single in pairs:
        assert _same(split, single)


def test_sessions_split_matches_single(spark, readings):
    df, rows = readings
    split = sessions.sessions(df, 60, buckets=plan_buckets(df, "ts_s", rows_per_bucket=23), dedup=True)
    single = sessions.sessions(df, 60, buckets=plan_buckets(df, "ts_s", rows_per_bucket=10**9), dedup=True)
    assert _same(split, single)
    by_key = {}
    for _, key, ts, _ in _distinct(rows):
        by_key.setdefault(key, []).append(ts)
    expected = 0
    for times in by_key.values():
        times.sort()
        expected += 1 + sum(1 for a, b in zip(times, times[1:]) if b - a > 60)
    assert split.count() == expected


def test_session_gap_is_inclusive(spark):
    df = spark.createDataFrame([(1, "a", 0), (2, "a", 60), (3, "a", 121)], "seq long, sensor_id string, ts_s long")
    got = sorted((r["session_start"].timestamp(), r["session_end"].timestamp(), r["count"])
                 for r in sessions.sessions(df, 60).collect())
    assert got == [(0, 120, 2), (121, 181, 1)]


def test_jump_alert_trace(spark):
    # Eight readings and the four alerts they raise, threshold 10.
    rows = [(1, "sensor_1", 207, 36.3), (2, "sensor_1", 207, 37.9), (3, "sensor_1", 209, 48.0),
            (4, "sensor_4", 205, 38.1), (5, "sensor_4", 205, 35.0), (6, "sensor_1", 212, 36.0),
            (7, "sensor_4", 205, 46.0), (8, "sensor_1", 212, 47.0)]
    df = spark.createDataFrame(rows, "seq long, sensor_id string, ts_s long, temperature double")
    got = sorted(tuple(r) for r in alerts.jump_alerts(df).collect())
    assert got == [(3, "sensor_1", 37.9, 48.0), (6, "sensor_1", 48.0, 36.0),
                   (7, "sensor_4", 35.0, 46.0), (8, "sensor_1", 36.0, 47.0)]


def _trace(spark, rows):
    base = 1547718000
    return spark.createDataFrame(
        [(i + 1, f"sensor_{s}", base + t, v) for i, (s, t, v) in enumerate(rows)],
        "seq long, sensor_id string, ts_s long, temperature double",
    ), base


def test_window_minimum_trace(spark):
    rows = [(1, 199, 35.8), (2, 201, 15.4), (3, 202, 6.7), (4, 205, 38.1), (1, 207, 36.3),
            (1, 209, 36.5), (1, 210, 34.7), (1, 211, 32.8), (1, 212, 37.1), (1, 213, 33.0),
            (1, 224, 32.1), (1, 225, 31.6), (1, 216, 21.2), (1, 227, 33.6), (1, 240, 13.3),
            (1, 242, 32.1)]
    df, base = _trace(spark, rows)
    out = wm.window_min(wm.classify_lateness(df), flush=False)
    got = sorted((r["sensor_id"], r["ts_s"] - base, r["temperature"]) for r in out.collect())
    assert got == sorted([("sensor_1", 199, 35.8), ("sensor_2", 201, 15.4), ("sensor_3", 202, 6.7),
                          ("sensor_4", 205, 38.1), ("sensor_1", 216, 21.2), ("sensor_1", 225, 31.6)])
    flushed = wm.window_min(wm.classify_lateness(df), flush=True)
    assert ("sensor_1", 240, 13.3) in [(r["sensor_id"], r["ts_s"] - base, r["temperature"])
                                       for r in flushed.collect()]


def test_allowed_lateness_trace(spark):
    rows = [(1, 199, 35.8), (1, 210, 34.7), (1, 211, 32.8), (1, 212, 37.1), (1, 225, 31.6),
            (1, 227, 33.6), (1, 270, 31.0), (1, 203, 31.9), (1, 272, 34.0), (1, 203, 30.6),
            (1, 203, 31.9)]
    df, base = _trace(spark, rows)
    out = wm.allowed_lateness(wm.classify_lateness(df))
    got = sorted((r["kind"], r["ts_s"] - base, r["temperature"]) for r in out.collect())
    # With the stream flushed, the windows 240-255 and 270-285 emit as well.
    assert got == sorted([
        ("on_time", 199, 35.8), ("on_time", 211, 32.8), ("on_time", 225, 31.6),
        ("update", 203, 31.9), ("late", 203, 30.6), ("late", 203, 31.9),
        ("on_time", 270, 31.0),
    ])


def test_update_row_that_is_not_a_new_minimum_reemits_old_one(spark):
    rows = [(1, 0, 10.0), (1, 30, 50.0), (1, 5, 20.0)]
    df, base = _trace(spark, rows)
    out = wm.allowed_lateness(wm.classify_lateness(df))
    updates = [(r["trigger_seq"], r["ts_s"] - base, r["temperature"])
               for r in out.filter(F.col("kind") == "update").collect()]
    assert updates == [(3, 0, 10.0)]


def test_tumbling_count_window_drops_partial_block(spark):
    df = spark.createDataFrame([(i, "a", float(i)) for i in range(1, 26)], "seq long, sensor_id string, temperature double")
    got = [(r["block"], r["avg_temperature"]) for r in count_windows.tumbling_count_average(df).orderBy("block").collect()]
    assert got == [(1, 5.5), (2, 15.5)]


def test_a_busy_key_stays_spread_when_a_scan_goes_on_from_earlier_rows(spark):
    rows = spark.range(4000).selectExpr("id as seq", "'busy' as k")
    prior = spark.createDataFrame([("busy", 100), ("other", 7)], "k string, n bigint")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        buckets = plan_buckets(rows, "seq", 200)
        found = running(rows, [Agg("n", "count", F.lit(1))], ["k"], buckets=buckets, prior=prior)
        found = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sorted((r["seq"], r["n"]) for r in found) == [(k, 101 + k) for k in range(4000)]
    assert len({r["task"] for r in found}) > 2


def test_ranges_of_a_long_column_take_one_pass(spark, monkeypatch):
    monkeypatch.setattr(scan, "ONE_IN", 2)
    monkeypatch.setattr(scan, "LEAST_CHOSEN", 100)
    monkeypatch.setattr(DataFrame, "approxQuantile", lambda *_: pytest.fail("the column was read again"))
    rows = spark.range(4000).selectExpr("if(id = 0, -1000000000000, id) as seq")
    buckets = plan_buckets(rows, "seq", 200)
    sizes = [r["count"] for r in rows.groupBy(buckets.expr()).count().collect()]
    assert len(sizes) >= 20 and max(sizes) <= 600


def test_rows_are_cut_into_no_more_ranges_than_they_need(spark):
    rows = spark.range(4000).selectExpr("case id when 0 then -9223372036854775808 when 3999 then 9223372036854775807 else id * id end as seq")
    buckets = plan_buckets(rows, "seq", 1000)
    found = [tuple(r) for r in rows.select("seq", buckets.expr()).orderBy("seq").collect()]
    places = [place for _, place in found]
    assert places == sorted(places) and 0 <= places[0] and places[-1] < buckets.count <= 6
    assert max(places.count(p) for p in set(places)) <= 1100
    assert spark.sql("select cast(null as bigint) as seq").select(buckets.expr()).first()[0] == 0


@pytest.mark.parametrize("rows_per_bucket", [7, 1000])
def test_a_summary_tells_what_a_scan_has_reached(spark, rows_per_bucket):
    rows = spark.range(100).selectExpr("id as seq", "concat('k', id % 3) as k", "cast(id * 7 % 31 as double) as v")
    aggs = [Agg("top", "max", "v"), Agg("n", "count", F.lit(1)), Agg("start", "first", "seq"), Agg("before", "last", "v", exclusive=True)]
    prior = spark.createDataFrame([("k0", 99.0, 5, -1, 1.0), ("old", 2.0, 3, -2, 4.0)], "k string, top double, n bigint, start bigint, before double")
    buckets = plan_buckets(rows, "seq", rows_per_bucket)
    summary = summarised(rows, aggs, ["k"], ["seq"], buckets, prior=prior)
    own = [(k, [i for i in range(100) if i % 3 == k]) for k in range(3)]
    want = [(f"k{k}", float(max(i * 7 % 31 for i in ids)), len(ids), ids[0], float(ids[-1] * 7 % 31)) for k, ids in own]
    want[0] = ("k0", 99.0, want[0][2] + 5, -1, want[0][4])
    assert sorted(tuple(r) for r in reached(summary, aggs, ["k"]).collect()) == [*want, ("old", 2.0, 3, -2, 4.0)]
    columns = ["seq", "top", "n", "start", "before"]
    with_summary = running(rows, aggs, ["k"], buckets=buckets, summary=summary).select(columns)
    assert sorted(with_summary.collect()) == sorted(running(rows, aggs, ["k"], buckets=buckets, prior=prior).select(columns).collect())
