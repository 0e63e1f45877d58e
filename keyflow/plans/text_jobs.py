"""Word counts over lines of plain-text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators.wordcount import running_word_count, tokenize, word_count
from keyflow.sources.tables import read_table


def batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final count of every distinct token over all lines."""
    lines = read_table(spark, tables_dir, "text_lines").select("value")
    return word_count(tokenize(lines, keep=[]))


def running_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count so far at every token occurrence, in (line_id, pos) order (batch form)."""
    lines = read_table(spark, tables_dir, "text_lines").select("line_id", "value")
    return running_word_count(tokenize(lines)).select("line_id", "pos", "word", "count")
