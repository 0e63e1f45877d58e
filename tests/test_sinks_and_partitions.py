"""Sink payloads and merges, redistribution invariants and the random-walk source."""

import json
import math
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from keyflow.operators import partitioning
from keyflow.plans import line_jobs
from keyflow.sinks import index, jdbc, kv
from keyflow.sources.simulated import random_walk

READING = "seq long, sensor_id string, ts_s long, temperature double"


def test_hash_updates_last_arrival_wins(spark):
    rows = [(1, "a", 10, 1.0), (2, "a", 5, 2.0), (3, "b", 1, float("nan")), (4, "c", 1, 1.0e7)]
    before = spark.createDataFrame([("a", "0.5"), ("z", "36.50")], "field string, value string")
    after = kv.merge_hash(before, kv.hash_updates(spark.createDataFrame(rows, READING)))
    assert dict(after.collect()) == {"a": "2.0", "b": "NaN", "c": "1.0E7", "z": "36.50"}


def test_hash_writer_sends_one_write_per_key(spark):
    folder = tempfile.mkdtemp(prefix="keyflow-kv-")

    class FileHashClient:
        """Appends every write to a file, standing in for a key-value store."""

        def __init__(self):
            self.path = os.path.join(folder, f"part-{os.getpid()}-{id(self)}.jsonl")

        def set_if_newer(self, name, rows):
            with open(self.path, "a") as f:
                for field, value, seq in rows:
                    f.write(json.dumps([name, field, value, seq]) + "\n")

        def close(self):
            pass

    rows = [(i, f"s{i % 3}", i, float(i)) for i in range(30)]
    updates = kv.hash_updates(spark.createDataFrame(rows, READING))
    kv.write_hash(updates, FileHashClient, "sensor_temp", chunk_rows=2)
    written = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as f:
            written += [json.loads(line) for line in f]
    assert sorted(written) == sorted(["sensor_temp", f"s{k}", str(float(27 + k)), 27 + k] for k in range(3))


def test_index_merge_replaces_by_id_and_keeps_copies(spark):
    before = spark.createDataFrame(
        [("s-1", "s", "1.0", "5"), ("x1", "s", "2.0", "6"), ("x2", "s", "2.0", "6")],
        "doc_id string, id string, temp string, ts string",
    )
    docs = index.reading_documents(spark.createDataFrame([(1, "s", 7, 3.0)], READING))
    after = sorted(tuple(r) for r in index.merge_index(before, docs).collect())
    assert after == [("s-1", "s", "3.0", "7"), ("x1", "s", "2.0", "6"), ("x2", "s", "2.0", "6")]
    body = index.bulk_body([r.asDict() for r in docs.collect()], "sensor", "readingdata")
    action, source = body.splitlines()
    assert json.loads(action) == {"index": {"_index": "sensor", "_type": "readingdata", "_id": "s-1"}}
    assert json.loads(source) == {"id": "s", "temp": "3.0", "ts": "7"}


def test_table_upsert_without_primary_key(spark):
    before = spark.createDataFrame(
        [("a", 1.0), ("a", 2.0), ("b", 3.0), ("b", 3.0), ("old", 9.0)], "id string, temp double"
    )
    rows = [(1, "a", 1, 5.0), (2, "a", 2, 6.0), (3, "new", 1, 7.0), (4, "x" * 21, 1, 1.0),
            (5, "b", 1, float("inf")), (6, "new", 1, float("nan"))]
    after = sorted(tuple(r) for r in jdbc.merge_table(before, jdbc.table_updates(spark.createDataFrame(rows, READING))).collect())
    assert after == [("a", 6.0), ("a", 6.0), ("b", 3.0), ("b", 3.0), ("new", 7.0), ("old", 9.0)]
    update, insert = jdbc.upsert_statements("sensor_temp", "staging")
    assert update.startswith("UPDATE sensor_temp SET temp") and "WHERE EXISTS" in update
    assert insert.startswith("INSERT INTO sensor_temp") and "WHERE NOT EXISTS" in insert


def test_redistribution_invariants(spark):
    df = spark.createDataFrame([(i, f"s{i % 7}", i, 1.0) for i in range(200)], READING)
    by_key = partitioning.redistribute(df, "key", parallelism=4)
    places = by_key.groupBy("sensor_id").agg(F.countDistinct("partition").alias("n")).collect()
    assert all(r["n"] == 1 for r in places)
    shuffled = partitioning.redistribute(df, "shuffle", parallelism=4)
    assert {r["partition"] for r in shuffled.collect()} <= {0, 1, 2, 3}
    assert shuffled.count() == 200
    assert {r["partition"] for r in partitioning.redistribute(df, "global").collect()} == {0}


def test_resource_opened_and_closed_once_per_task(spark):
    folder = tempfile.mkdtemp(prefix="keyflow-res-")

    def opened():
        path = os.path.join(folder, f"{os.getpid()}-{id(object())}")
        open(path + ".open", "w").close()
        return path

    def closed(path):
        open(path + ".closed", "w").close()

    df = spark.range(100).repartition(4)
    out = partitioning.map_with_resource(df, lambda b, r: b, "id long", opened, closed)
    assert out.count() == 100
    names = os.listdir(folder)
    assert len([n for n in names if n.endswith(".open")]) == len([n for n in names if n.endswith(".closed")]) == 4


def test_random_walk_statistics(spark):
    sensors = spark.createDataFrame([(f"sensor_{i}",) for i in range(200)], "sensor_id string")
    walk = random_walk(sensors, ticks=100, seed=3).persist()
    assert walk.count() == 200 * 100
    again = random_walk(sensors.repartition(7), ticks=100, seed=3)
    assert sorted(walk.collect()) == sorted(again.collect())
    pdf = walk.toPandas().sort_values(["sensor_id", "tick"])
    steps = pdf.groupby("sensor_id")["temperature"].diff().dropna()
    n = 200
    assert abs(steps.mean()) < 4 / math.sqrt(n * 99)
    assert abs(steps.std() - 1) < 0.05
    first = pdf[pdf.tick == 0]["temperature"]
    assert abs(first.mean() - 60) < 80 / math.sqrt(n) + 0.5
    assert abs(first.std() - 20) < 0.35 * 20


def test_batch_jobs_send_what_they_return(spark, sf_small, tmp_path):
    folder = str(tmp_path)

    class Client:
        """Appends what it is sent to a file of its own."""

        def __init__(self):
            self.file = open(f"{folder}/{uuid.uuid4()}", "w")

        def bulk(self, body):
            self.file.write(body)

        def set_if_newer(self, name, rows):
            self.file.writelines(f"{field}={value}\n" for field, value, _ in rows)

        def close(self):
            self.file.close()

    def sent():
        lines = [line for path in tmp_path.iterdir() for line in path.read_text().splitlines()]
        for path in tmp_path.iterdir():
            path.unlink()
        return lines

    after = line_jobs.kv_latest_job(spark, sf_small, lambda rows: kv.write_hash(rows, Client))
    lines = sent()
    assert len(lines) == len(set(lines)) > 50
    assert set(lines) <= {f"{r['field']}={r['value']}" for r in after.collect()}
    after = line_jobs.document_index_job(spark, sf_small, lambda rows: index.write_index(rows, Client))
    ids = {json.loads(line)["index"]["_id"] for line in sent() if line.startswith('{"index"')}
    assert len(ids) == line_jobs.kafka_publish_job(spark, sf_small).count() and ids <= {r["doc_id"] for r in after.collect()}
