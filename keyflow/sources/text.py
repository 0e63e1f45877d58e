"""Text files: batch scans and watched-directory streams, one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.transforms import labelled_text


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, value``: the lines of the text files at ``path``, no header, no inference."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )


def line_stream(spark: SparkSession, directory: str, max_files_per_trigger: int = 1) -> DataFrame:
    """New text files in ``directory`` as a stream of lines (an unbounded source)."""
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        .text(directory)
        .select(F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    )


def echo_lines(lines: DataFrame, label: str = "", keep: list[str] | None = None) -> DataFrame:
    """Each line unchanged, or prefixed ``label> `` when a label is given."""
    keep = keep if keep is not None else []
    return lines.select(*keep, labelled_text("value", label).alias("line"))


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row; each task writes its own file."""
    lines.select(column).write.mode("overwrite").text(path)
