"""Event times at the ends of the 64-bit range, delays, spells and weighted hours on small invented readings."""

import math
import random

import pytest
from keyflow.operators import watermarks as wm
from keyflow.operators.scan import Agg, plan_buckets, running
from keyflow.sinks import index
from keyflow.sinks.audit import audit

FAR = [17095104000000, 9223372036854775807, -9223372036854775808]
SCHEMA = "seq long, sensor_id string, ts_s long, temperature double"


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    return [
        (seq, f"s{min(pick.randint(0, 5), 2)}", 1_709_500_000 + 40 * seq - pick.choice([0, 0, 5, 90, 7000]) - pick.randint(0, 30),
         pick.choice([29.5, 30.0, 30.1, 35.0, 12.0, None, math.nan, math.inf]))
        for seq in range(600)
    ]


def test_far_off_times_leave_other_windows_right(spark, rows):
    plain = spark.createDataFrame(rows, SCHEMA)
    far = [(1000 + k, "far", ts, 1.0) for k, ts in enumerate(FAR)]
    with_far = spark.createDataFrame(rows + far, SCHEMA)
    for job in (wm.window_min, wm.allowed_lateness, wm.event_window_count):
        want = {str(r) for r in job(wm.classify_lateness(plain)).collect()}
        found = job(wm.classify_lateness(with_far)).collect()
        assert {str(r) for r in found if r["sensor_id"] != "far"} == want
    ends = {r["ts_s"]: (r["window_start"], r["window_end"]) for r in wm.classify_lateness(with_far).filter("sensor_id = 'far'").collect()}
    for ts, (start, end) in ends.items():
        assert start == max(ts - ts % 15, -(2**63)) and end == min(start + 15, 2**63 - 1)


def test_the_delay_report_equals_trying_every_delay(spark, rows):
    seen, needed = None, []
    for _, _, ts, _ in rows:
        end = ts - ts % 15 + 15
        needed.append(0 if seen is None else max(0, seen - end + 1))
        seen = ts if seen is None else max(seen, ts)
    want = set()
    for share in (0, 5000, 9000, 9990, 10000):
        delay = next(d for d in range(max(needed) + 1) if sum(n <= d for n in needed) * 10000 >= share * len(rows))
        want.add((share, delay, sum(n <= delay for n in needed), len(rows)))
    readings = spark.createDataFrame(rows + rows[:50], SCHEMA)
    assert {tuple(r) for r in wm.delay_report(readings, [0, 5000, 9000, 9990, 10000], dedup=True).collect()} == want
    assert {tuple(r) for r in wm.delay_report(readings.limit(0), [10000]).collect()} == {(10000, 0, 0, 0)}


def ordered(rows, usable):
    by_sensor = {}
    for row in sorted(set(rows), key=lambda r: (r[2], r[0])):
        if row[3] is not None and usable(row[3]):
            by_sensor.setdefault(row[1], []).append(row)
    return by_sensor


def split_running(rows, aggs, keys, order, dedup):
    return running(rows, aggs, keys, order, buckets=plan_buckets(rows, order[0], 40), dedup=dedup)


def test_replayed_documents_are_found_and_deleted_once(spark, tmp_path):
    docs = [
        ("a-1", "a", "1.0", "5"), ("a-2", "a", "1.0", "5"), ("zz", "a", "1.0", "5"), ("b", "b", "1.0", "5"), ("c", "b", "1.0", "5"),
        ("d", "b", None, "5"), ("e", "b", None, "5"), ("a-x", "a", "2.0", "5"), ("a-3x", "a", "2.0", "5"), ("f", "a", "3.0", "5"), (None, "a", "9", "9"),
    ]
    table = spark.createDataFrame(docs, "doc_id string, id string, temp string, ts string")
    copies = index.repeated_documents(table)
    assert {r["doc_id"] for r in copies.collect()} == {"zz", "c", "a-x"}
    left = table.join(copies, "doc_id", "left_anti")
    assert left.count() == len(docs) - 3 and index.repeated_documents(left).count() == 0

    folder = str(tmp_path)

    class Client:
        def bulk(self, body):
            with open(f"{folder}/{hash(body)}", "w") as f:
                f.write(body)

        def close(self):
            pass

    index.delete_documents(copies, Client, chunk_docs=2)
    sent = "".join(p.read_text() for p in tmp_path.iterdir()).splitlines()
    assert sorted(sent) == sorted(f'{{"delete":{{"_index":"sensor","_type":"readingdata","_id":"{k}"}}}}' for k in ("zz", "c", "a-x"))


def test_every_state_of_a_sink_entry(spark):
    held = spark.createDataFrame([("a", "1.0"), ("a", "1.0"), ("b", "1.0"), ("b", "2.0"), ("c", "x"), (None, "1.0"), ("e", None)], "sensor_id string, held string")
    due = spark.createDataFrame([("a", "1.0", 1.0), ("b", "1.0", 1.0), ("d", "4.0", 4.0), (None, "1.0", 1.0), ("e", "1.0", 1.0)], "sensor_id string, expected string, due_temperature double")
    found = {r["sensor_id"]: (r["entries"], r["status"]) for r in audit(held, due).collect()}
    assert found == {"a": (2, "current"), "b": (2, "stale"), "c": (1, "unfed"), "d": (0, "missing"), None: (1, "current"), "e": (1, "stale")}


def test_one_far_off_row_leaves_no_oversized_range_and_sums_are_the_same(spark):
    pick = random.Random(4)
    rows = [(seq * 7, f"s{seq % 3 % 2}", seq, pick.choice([0.1, 0.2, 35.7, 1e-9, 1e12])) for seq in range(20_000)]
    rows += [(2**62, "s0", 1, 0.3), (-(2**62), "s1", 1, 0.3)]
    table = spark.createDataFrame(rows, SCHEMA)
    buckets = plan_buckets(table, "seq", 500)
    sizes = [r["count"] for r in table.groupBy(buckets.expr().alias("b")).count().collect()]
    assert max(sizes) <= 1000 and len(sizes) >= 40
    sums = lambda own: {r["seq"]: r["s"] for r in running(table.filter("temperature between 0.1 and 40"), [Agg("s", "sum", "temperature")], ["sensor_id"], buckets=own).collect()}
    assert sums(buckets) == sums(plan_buckets(table, "seq"))


def test_a_split_scan_shuffles_the_rows_once(spark, capsys):
    table = spark.range(5000).selectExpr("id seq", "id % 3 sensor_id", "id ts_s", "1.5D temperature")
    scanned = running(table, [Agg("m", "max", "temperature")], ["sensor_id"], buckets=plan_buckets(table, "seq", 500), dedup="seq")
    scanned.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("REPARTITION_BY_COL" in line for line in shuffles) == 1 and len(shuffles) <= 3
