"""Jobs that apply the operators to a folder of tables, each ``fn(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.config import new_run_dir, table_path
from keyflow.llm import classifier, decontaminate, divergence, jaccard, mixing, pieces, rules, suffix_tree, suffixes, vectors, warc

PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and say whether the quality rules keep it."""
    return rules.judge_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles agree to three quarters or more."""
    return jaccard.similar_texts(read(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the passages of 50 words or more that documents share."""
    return suffixes.repeated_passages(read(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every document its place in a mix in which each source keeps its target weight."""
    docs = read(spark, tables_dir, "documents")
    return mixing.interleave(docs.selectExpr("doc_id", "source", "char_length(text) as chars"))


def piece_model(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document as a sampled sequence of SentencePiece ids."""
    return pieces.sample_pieces(read(spark, tables_dir, "documents"), piece_model())


def id_remainder(parts: int) -> Column:
    """Splits documents by a hash of their ids, so that the split never changes."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def classified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document, having learnt from two thirds of the labels."""
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").where(id_remainder(3) != 1)
    scores = classifier.score(docs, classifier.fit(docs, labels.select("doc_id", F.col("quality").alias("label"))))
    held_out = F.coalesce(id_remainder(3) == 1, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document under a language model that has learnt from six sevenths of them."""
    docs = read(spark, tables_dir, "documents")
    learnt = F.coalesce(id_remainder(7) != 2, F.lit(False))
    scores = suffix_tree.score_texts(docs, docs.where(learnt), docs.where(~learnt))
    return scores.withColumn("held_out", F.coalesce(id_remainder(7) == 2, F.lit(False)))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link the embeddings whose cosine is 0.95 or more."""
    return vectors.similar_vectors(read(spark, tables_dir, "embeddings"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a WARC record for every page, read the archive back and describe its records."""
    folder = new_run_dir(spark, "warc")
    warc.write_archive(read(spark, tables_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1(F.col("payload")).alias("payload_digest"), "record_type", "refers_to",
    )


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the word use of every source of the documents with that of its language's other sources."""
    return divergence.audit_sources(read(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Say how much of each document repeats ten words or more of a benchmark item, and of which."""
    found = decontaminate.benchmark_hits(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
