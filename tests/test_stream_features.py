"""Streams that are cut into batches, stopped, restarted and repeated, against plain Python on small invented input."""

import math
import os
import random
import statistics
import time
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keyflow.config import new_run_dir
from keyflow.operators import count_windows, sessions
from keyflow.operators.rolling import usable
from keyflow.operators.scan import plan_buckets
from keyflow.plans import stream_jobs
from keyflow.sources.tables import stream_table
from keyflow.streaming import delivery, jobs, line_log, runner

START = datetime(2024, 3, 4, tzinfo=timezone.utc)
READINGS = pa.schema([
    ("seq", pa.int64()), ("sensor_id", pa.string()), ("ts_s", pa.int64()), ("temperature", pa.float64()), ("arrival_ts", pa.timestamp("us", tz="UTC")),
])
LINES = pa.schema([
    ("seq", pa.int64()), ("value", pa.string()), ("topic", pa.string()), ("kafka_partition", pa.int32()),
    ("kafka_offset", pa.int64()), ("file_name", pa.string()), ("arrival_ts", pa.timestamp("us", tz="UTC")),
])


def land(folder, name, schema, rows, number):
    """Write rows as one more part of a table, newer than the parts before."""
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    path = f"{folder}/{name}.parquet/part-{number:03d}.parquet"
    columns = zip(*rows, strict=True)
    pq.write_table(pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema), path)
    stamp = time.time() - 1000 + number
    os.utime(path, (stamp, stamp))


@pytest.fixture(scope="module")
def readings():
    pick, at, out = random.Random(1), START, []
    for seq in range(900):
        at += timedelta(seconds=pick.choice([0, 0, 1, 2, 900 if seq % 90 == 0 else 3]), microseconds=pick.randint(0, 9))
        temperature = pick.choice([None, math.nan, math.inf, 10.0, 25.5, 12.5, 31.0, 20.0])
        out.append((seq, f"s{min(pick.randint(0, 4), 2)}", int(at.timestamp()), temperature, at))
    return out


def parts_of(rows, count):
    size = -(-len(rows) // count)
    return [rows[k : k + size] for k in range(0, len(rows), size)]


def test_a_window_function_gets_each_window_once_over_restarts(spark, readings, tmp_path):
    windows = {}
    for seq, sensor, _, temperature, at in readings:
        end = (int(at.timestamp()) // 5 + 1) * 5000
        windows.setdefault((sensor, end), []).append(temperature)
    finite = lambda own: [t for t in own if t is not None and math.isfinite(t)]
    want = {(*k, len(v), statistics.median(finite(v)) if finite(v) else None) for k, v in windows.items()}
    folder, run_dir = str(tmp_path), new_run_dir(spark, "test_window_apply")
    parts = parts_of(readings, 5)
    for number, part in enumerate(parts):
        copies = parts[number - 1][-40:] if number else []  # delivered again, one file later
        land(folder, "readings", READINGS, copies + part, number)
        if number in (1, 4):
            found = stream_jobs.stream_window_apply(spark, folder, run_dir=run_dir)
    rows = [tuple(None if isinstance(x, float) and math.isnan(x) else x for x in r) for r in found.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_any_function_can_be_applied_to_windows(spark, readings, tmp_path):
    def spread(sensor_id, window_end_ms, own):
        return [(sensor_id, own[0][0], own[-1][0])]

    land(str(tmp_path), "readings", READINGS, readings[:100], 0)
    found = stream_jobs.stream_window_apply(spark, str(tmp_path), spread, "sensor_id string, first bigint, last bigint").collect()
    windows = {}
    for seq, sensor, _, _, at in readings[:100]:
        windows.setdefault((sensor, int(at.timestamp()) // 5), []).append(seq)
    assert {tuple(r) for r in found} == {(k[0], min(v), max(v)) for k, v in windows.items()}


def test_alerts_are_held_back_over_restarts(spark, readings, tmp_path):
    last, sent, want = {}, {}, set()
    for seq, sensor, _, t, at in readings:
        if t is None or math.isnan(t):
            continue
        before = last.get(sensor)
        last[sensor] = t
        if before is None or not abs(t - before) >= 10:
            continue
        direction = "rise" if t > before else "fall"
        if (sensor, direction) not in sent or at - sent[sensor, direction] >= timedelta(seconds=300):
            sent[sensor, direction] = at
            want.add((seq, sensor, direction, before, t))
    folder, run_dir = str(tmp_path), new_run_dir(spark, "test_throttle")
    for number, part in enumerate(parts_of(readings, 4)):
        land(folder, "readings", READINGS, part, number)
        if number != 1:
            found = stream_jobs.stream_alert_throttle(spark, folder, hold_s=300, run_dir=run_dir)
    rows = found.collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    state = spark.read.parquet(f"{run_dir}/state/sent")
    kept = state.filter(state["batch"] == state.agg({"batch": "max"}).first()[0]).count()
    assert kept == sum(readings[-1][4] - at < timedelta(seconds=300) for at in sent.values())


def test_landing_files_become_one_numbered_log(spark, tmp_path):
    pick = random.Random(2)
    texts = [[pick.choice(["", " two  words ", "é,中\r", "x" * 50]) for _ in range(n)] for n in (5000, 1, 0, 3000, 40)]
    folder, run_dir = tmp_path / "landing", new_run_dir(spark, "test_log")
    folder.mkdir()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for number, lines in enumerate(texts):
            path = folder / f"{9 - number}.txt"
            path.write_bytes("".join(f"{line}\n" for line in lines).encode())
            os.utime(path, (time.time() - 1000 + number,) * 2)
            if number in (1, 4):
                found = stream_jobs.folder_lines(spark, str(folder), run_dir, max_files=None if number == 1 else 1)
        once = line_log.read_numbered_lines(spark, str(folder)).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(k, line) for k, line in enumerate(sum(texts, []), 1)]
    assert [(r["line_no"], r["line"]) for r in found.orderBy("line_no").collect()] == want
    assert [(r["line_no"], r["line"]) for r in once] == want
    assert spark.read.option("lineSep", "\n").text(f"{run_dir}/text").count() == len(want)


def file_ledger(folder):
    """A client for a sink that stores each chunk as a file named by its token."""

    class FileLedger:
        def commit(self, token, rows):
            if not os.path.exists(f"{folder}/{token}"):
                with open(f"{folder}/{token}", "w") as file:
                    file.writelines(f"{sorted(row.items())}\n" for row in rows)

        def close(self):
            pass

    return FileLedger


def test_sinks_receive_each_row_once_over_restarts_and_repeats(spark, readings, tmp_path):
    folder, run_dir = str(tmp_path / "landing"), new_run_dir(spark, "test_sinks")
    names = {"messages": "seq", "documents": "doc_id", "hash": "field", "table": "id"}
    for name in names:
        (tmp_path / name).mkdir()
    writers = {name: delivery.once(file_ledger(str(tmp_path / name)), key, parts=3, chunk_rows=50) for name, key in names.items()}
    job = None
    for number, part in enumerate(parts_of(readings, 3)):
        land(folder, "readings", READINGS, part, number)
        job = jobs.fanout_job(run_dir)
        job.writers = writers
        job.run(jobs.distinct_readings_stream(stream_table(spark, folder, "readings")))
    rows = spark.createDataFrame(parts_of(readings, 3)[2], "seq long, sensor_id string, ts_s long, temperature double, arrival_ts timestamp")
    job(rows.repartition(5), job.last_batch)  # the last batch once more, dealt differently
    usable = [r for r in readings if r[3] is not None]
    sent = {name: [line for p in (tmp_path / name).iterdir() for line in p.read_text().splitlines()] for name in names}
    assert len(sent["messages"]) == len(set(sent["messages"])) == len(sent["documents"]) == len(usable)
    assert len(sent["hash"]) == len(set(sent["hash"])) == 9  # three sensors in three batches


def test_only_states_that_a_repeat_needs_are_left(spark, readings, tmp_path):
    run_dir = new_run_dir(spark, "test_states")
    for number, part in enumerate(parts_of(readings, 5)):
        land(str(tmp_path), "readings", READINGS, part, number)
    job = jobs.keyed_count_job(run_dir)
    last = job.run(jobs.distinct_readings_stream(stream_table(spark, str(tmp_path), "readings", 1)))
    assert sorted(os.listdir(f"{run_dir}/state/keys".removeprefix("file:"))) == [f"batch={k}" for k in sorted((last - 1, last))]


def test_a_job_remembers_a_bit_for_each_reading_and_drops_late_copies(spark, readings, tmp_path):
    run_dir = new_run_dir(spark, "test_seen")
    for number, part in enumerate(parts_of(readings, 4)):
        land(str(tmp_path), "readings", READINGS, part + readings[:50] + part[:9], number)
    job = jobs.count_window_avg_job(run_dir)
    last = job.run(jobs.distinct_readings_stream(stream_table(spark, str(tmp_path), "readings", 1)))
    assert job.state(spark, "seen", last).count() == math.ceil(len(readings) / 64)
    once = spark.createDataFrame(readings, "seq long, sensor_id string, ts_s long, temperature double, arrival_ts timestamp")
    want = count_windows.sliding_count_average(once.filter(usable()))
    rounded = lambda rows: sorted((r["sensor_id"], r["n"], r["seq"], str(r["avg_temperature"])) for r in rows.collect())
    assert last == 3 and rounded(job.output(spark, "rows")) == rounded(want)
    assert job.state(spark, "tail", last).count() == 3 * 9


@pytest.mark.parametrize("most", [0, 100])
def test_only_blocks_with_copies_are_looked_through(spark, readings, tmp_path, monkeypatch, most):
    monkeypatch.setattr(runner, "MOST_REPEATED", most)
    run_dir = new_run_dir(spark, "test_repeated")
    land(str(tmp_path), "readings", READINGS, readings[:640] + readings[70:75], 0)
    land(str(tmp_path), "readings", READINGS, readings[640:] + readings[:3] + readings[700:701], 1)
    job = jobs.keyed_count_job(run_dir)
    last = job.run(jobs.distinct_readings_stream(stream_table(spark, str(tmp_path), "readings", 1)))
    blocks = [sorted(r["_block"] for r in job.state(spark, "repeated", k).collect()) for k in range(last + 1)]
    assert blocks == [[1], [0, 10]]
    assert sorted(r["seq"] for r in job.output(spark, "rows").collect()) == list(range(len(readings)))


def test_a_larger_batch_is_shuffled_in_more_parts(spark, readings, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "ROWS_PER_PART", 10)
    land(str(tmp_path), "readings", READINGS, readings, 0)
    parts = []

    def step(batch, ctx):
        parts.append(ctx.spark.conf.get("spark.sql.shuffle.partitions"))

    job = runner.MicroBatchJob(new_run_dir(spark, "test_parts"), step, {})
    job.run(jobs.distinct_readings_stream(stream_table(spark, str(tmp_path), "readings")))
    assert parts == ["90"]


def test_parts_of_sessions_join_over_ranges_of_time(spark, readings, monkeypatch):
    rows = spark.createDataFrame(readings, "seq long, sensor_id string, ts_s long, temperature double, arrival_ts timestamp")
    want = sorted(sessions.sessions(rows).collect())
    monkeypatch.setattr(sessions, "plan_buckets", lambda df, column: plan_buckets(df, column, 20))
    parts = sessions.session_parts(rows)
    assert parts.count() > len(want)
    assert sorted(sessions.joined_parts(parts).collect()) == want
