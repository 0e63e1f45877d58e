"""The corpus jobs over the given tables: which rows they learn from, and what the first pipeline stages keep."""

import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyflow.llm import jaccard, jobs, rules


@pytest.fixture(scope="module")
def documents(spark, sf_small):
    return jobs.read(spark, sf_small, "documents")


@pytest.mark.parametrize(("job", "parts", "rest"), [(jobs.classified_documents, 3, 1), (jobs.scored_documents, 7, 2)])
def test_held_out_rows_follow_a_hash_of_their_ids(spark, sf_small, documents, job, parts, rest):
    want = {r["doc_id"]: zlib.crc32(str(r["doc_id"]).encode()) % parts == rest for r in documents.select("doc_id").collect()}
    assert {r["doc_id"]: r["held_out"] for r in job(spark, sf_small).collect()} == want and True in want.values()


def test_labels_of_held_out_rows_teach_nothing(spark, sf_small, tmp_path):
    labels = jobs.read(spark, sf_small, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels.withColumn("quality", F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality")).cast(labels.schema["quality"].dataType)).write.parquet(f"{tmp_path}/labels.parquet")
    os.symlink(f"{sf_small}/documents.parquet", f"{tmp_path}/documents.parquet")
    scores = [{r["doc_id"]: r["score"] for r in jobs.classified_documents(spark, folder).collect()} for folder in (sf_small, str(tmp_path))]
    assert scores[0] == pytest.approx(scores[1])


def test_the_first_stages_keep_whole_rows(spark, sf_small, documents):
    good = corpus_pipeline.keep_good(spark, documents, sf_small)
    kept = {r["doc_id"] for r in rules.judge_quality(documents, jobs.read(spark, sf_small, "labels")).where("kept").collect()}
    rows = {r["doc_id"]: r for r in documents.collect()}
    assert {r["doc_id"]: r for r in good.collect()} == {k: rows[k] for k in kept}
    single = corpus_pipeline.keep_one_of_similar(spark, documents, sf_small)
    groups = {r["component_id"] for r in jaccard.similar_texts(documents).collect()}
    assert {r["doc_id"]: r for r in single.collect()} == {k: rows[k] for k in groups} and len(groups) < len(rows)
