"""Turns raw documents into a deduplicated, mixed and tokenised training corpus.

Each stage works on all that the stage before it kept, and its result is written as
a table and read again, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.config import new_run_dir
from keyflow.llm import jobs
from keyflow.llm.jaccard import similar_texts
from keyflow.llm.mixing import mixed
from keyflow.llm.pieces import sample_pieces
from keyflow.llm.rules import good_documents
from keyflow.llm.suffixes import drop_repeats, repeated_passages


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that break a quality rule."""
    return good_documents(docs, jobs.read(spark, tables_dir, "labels"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = similar_texts(docs).where("component_id != doc_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return drop_repeats(docs, repeated_passages(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in an order that keeps every source at its weight."""
    return mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn every text into sampled SentencePiece ids."""
    return sample_pieces(docs, jobs.piece_model())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, folder = jobs.read(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
