"""Text files that land in a folder, as one log of numbered lines.

Spark may read a large file in several pieces and in any order. Lines are counted per
piece, the counts of earlier pieces are added up, and each line's place in its own piece
does the rest, so numbering needs no sort of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.streaming.runner import BatchContext, MicroBatchJob

PIECE = ["landed", "file_name", "start"]


def positioned(lines: DataFrame) -> DataFrame:
    """Lines of text files with the piece of the file that each comes from."""
    return lines.select(
        F.col("_metadata.file_modification_time").alias("landed"), F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"),
    )


def numbered(lines: DataFrame, before: int = 0) -> DataFrame:
    """``line_no, file_name, line`` of :func:`positioned` lines, counted on from ``before``.

    Files go by landing time and then by name. The running sum has one row per piece.
    """
    lines = lines.withColumn("place", F.monotonically_increasing_id())  # without gaps inside a piece
    pieces = lines.groupBy(*PIECE).agg(F.count("*").alias("n"), F.min("place").alias("first"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy(*PIECE).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = pieces.select(*PIECE, (earlier + before + 1 - F.col("first")).alias("shift"))
    return lines.join(pieces, PIECE).select((F.col("place") + F.col("shift")).alias("line_no"), "file_name", "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the text files at ``path``, numbered in reading order. Only U+000A ends a line."""
    return numbered(positioned(spark.read.option("lineSep", "\n").text(path)))


def folder_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """New text files of a folder and its subfolders as a stream of :func:`positioned` lines."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", True)
    return positioned((reader.option("maxFilesPerTrigger", max_files) if max_files else reader).text(folder))


def line_log_job(run_dir: str) -> MicroBatchJob:
    """Appends the lines of each batch to the log: as text files in order, and as a table with numbers.

    The state is one row, the number of lines so far.
    """

    def step(batch: DataFrame, ctx: BatchContext) -> None:
        so_far = ctx.prior("total").first()
        so_far = so_far["lines"] if so_far else 0
        ctx.emit("lines", numbered(batch, so_far))
        rows = ctx.emitted("lines")
        ordered = rows.repartitionByRange("line_no").sortWithinPartitions("line_no")
        ordered.select("line").write.mode("overwrite").option("lineSep", "\n").text(f"{ctx.job.run_dir}/text/batch={ctx.batch_id}")
        ctx.keep("total", rows.agg((F.count("*") + so_far).alias("lines")))

    lines = T.StructType.fromDDL("line_no bigint, file_name string, line string")
    return MicroBatchJob(run_dir, step, {"lines": lines}, {"total": T.StructType.fromDDL("lines bigint")})
