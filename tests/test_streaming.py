"""Continuous jobs: cut into micro-batches, stopped and restarted, they give the batch result."""

import os
import tempfile
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keyflow.config import new_run_dir
from keyflow.operators import alerts, rolling
from keyflow.operators import watermarks as wm
from keyflow.sources.tables import stream_table
from keyflow.streaming import jobs

SCHEMA = pa.schema([
    ("seq", pa.int64()), ("sensor_id", pa.string()), ("ts_s", pa.int64()),
    ("temperature", pa.float64()), ("arrival_ts", pa.timestamp("us", tz="UTC")),
])


def _write_parts(folder, table: pd.DataFrame, cuts):
    """Write ``table`` as part files of the table folder, one per seq range, oldest first."""
    os.makedirs(os.path.join(folder, "readings.parquet"))
    bounds = [table.seq.min()] + list(cuts) + [table.seq.max() + 1]
    for k, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = table[(table.seq >= lo) & (table.seq < hi)]
        path = os.path.join(folder, "readings.parquet", f"part-{k:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=SCHEMA, preserve_index=False), path)
        stamp = time.time() - 1000 + k
        os.utime(path, (stamp, stamp))


@pytest.fixture(scope="module")
def landed(spark, sf_small):
    table = pd.read_parquet(os.path.join(sf_small, "readings.parquet"))
    table = table.sort_values("seq").reset_index(drop=True)
    folder = tempfile.mkdtemp(prefix="keyflow-landed-")
    seqs = table.seq.to_numpy()
    _write_parts(folder, table, [seqs[len(seqs) // 4], seqs[len(seqs) // 2], seqs[3 * len(seqs) // 4]])
    # A repeated delivery arriving in a later file than the original.
    extra = os.path.join(folder, "readings.parquet", "part-999.parquet")
    pq.write_table(pa.Table.from_pandas(table.iloc[[5]], schema=SCHEMA, preserve_index=False), extra)
    os.utime(extra, (time.time(), time.time()))
    batch = spark.read.parquet(os.path.join(folder, "readings.parquet")).dropDuplicates(["seq"])
    return folder, batch


def _stream(spark, folder):
    return jobs.distinct_readings_stream(stream_table(spark, folder, "readings", max_files_per_trigger=1))


def test_micro_batches_give_batch_result(spark, landed):
    folder, batch = landed
    job = jobs.jump_alerts_job(new_run_dir(spark, "test_alerts"))
    last = job.run(_stream(spark, folder))
    assert last >= 3
    assert sorted(job.output(spark, "rows").collect()) == sorted(alerts.jump_alerts(batch).collect())

    job = jobs.keyed_count_job(new_run_dir(spark, "test_counts"))
    job.run(_stream(spark, folder))
    expected = rolling.keyed_running_count(batch)
    assert sorted(job.output(spark, "rows").collect()) == sorted(expected.collect())


def test_window_jobs_across_batches(spark, landed):
    folder, batch = landed
    classified = wm.classify_lateness(batch)
    job = jobs.allowed_lateness_job(new_run_dir(spark, "test_lateness"))
    last = job.run(_stream(spark, folder))
    got = job.output(spark, "emissions").unionByName(jobs.flush_allowed_lateness(job, spark, last))
    assert sorted(got.collect()) == sorted(wm.allowed_lateness(classified).collect())

    job = jobs.window_min_job(new_run_dir(spark, "test_window_min"))
    last = job.run(_stream(spark, folder))
    got = job.output(spark, "windows").unionByName(jobs.flush_window_min(job, spark, last))
    assert sorted(got.collect()) == sorted(wm.window_min(classified).collect())


def test_restart_continues_without_loss_or_repeat(spark, landed, tmp_path):
    folder, batch = landed
    parts = os.path.join(folder, "readings.parquet")
    files = sorted(os.listdir(parts))
    first = tmp_path / "landing"
    table = first / "readings.parquet"
    table.mkdir(parents=True)
    for name in files[:2]:
        os.link(os.path.join(parts, name), table / name)
    run_dir = new_run_dir(spark, "test_restart")
    jobs.record_count_job(run_dir).run(_stream(spark, str(first)))
    for name in files[2:]:
        os.link(os.path.join(parts, name), table / name)
    job = jobs.record_count_job(run_dir)
    job.run(_stream(spark, str(first)))
    got = job.output(spark, "rows")
    assert got.count() == batch.count()
    assert sorted(r["count"] for r in got.collect()) == list(range(1, batch.count() + 1))
    assert jobs.record_count_job(run_dir).run(_stream(spark, str(first))) == job.last_batch  # nothing new


def test_replaying_a_batch_rewrites_the_same_rows(spark, landed):
    folder, batch = landed
    job = jobs.kv_latest_job(new_run_dir(spark, "test_replay"))
    rows = spark.read.parquet(os.path.join(folder, "readings.parquet"))
    job(rows.dropDuplicates(["seq"]), 0)
    first = sorted(job.state(spark, "hash", 0).collect())
    job(rows.dropDuplicates(["seq"]), 0)
    assert sorted(job.state(spark, "hash", 0).collect()) == first
