"""Micro-batch jobs whose state is carried from batch to batch as tables.

A :class:`MicroBatchJob` is the ``foreachBatch`` function of a Structured
Streaming query. For every micro-batch it calls ``step(batch, ctx)``, which
applies ordinary batch operators to the new rows together with the state the
previous batch left (``ctx.prior``), writes this batch's results
(``ctx.emit``) and the new state (``ctx.keep``).

Everything is keyed by the batch id under one run folder in the shared
checkpoint location:

* ``out/<name>/batch=<id>``: results of batch ``id``;
* ``state/<name>/batch=<id>``: state after batch ``id``.

Both are overwritten when Spark replays a batch after a failure, and a batch
reads only the state of the batch before it, so a replay produces the same
files: results are written exactly once. The query's own checkpoint records
which batches committed, so a restart resumes after the last one. Reading the
state back from files also cuts the lineage every batch. States that no repeated batch
can ask for any more are removed by the run that wrote them.

A stream made by :func:`distinct_rows` repeats rows. The job passes each on once, and remembers
one bit for each number that it has seen, in a state of its own. Only rows near a copy are
shuffled for it; the others are read from the source whenever a step needs them. Such a batch
is shuffled in more parts the more rows it has, so no task's share grows with the batch.

A job may have writers for its outputs and sinks; :mod:`keyflow.streaming.delivery` makes
writers that deliver each row once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators.scan import ROWS_PER_BUCKET, Buckets, Extent, extent_of, plan_buckets, ranges_of
from keyflow.streaming.delivery import Writer


#: Marks streams that repeat rows: the block of 64 numbers to which a row's ``seq`` belongs.
BLOCK = "_block"
BIT = "shiftleft(1L, cast(seq & 63 as int))"
#: ``again`` marks the blocks in which the latest batch has copies.
SEEN = T.StructType([T.StructField(BLOCK, T.LongType()), T.StructField("bits", T.LongType()), T.StructField("again", T.BooleanType())])
#: Blocks in which a batch has copies, of its own rows or of earlier ones.
REPEATED = T.StructType([T.StructField(BLOCK, T.LongType())])
#: Up to so many of these blocks, each task gets the list of them; else the whole batch is shuffled, once.
MOST_REPEATED = 2_000_000
#: Rows of a batch for each part of a shuffle, at most.
ROWS_PER_PART = 1_000_000
PARTS_CONF = "spark.sql.shuffle.partitions"


def distinct_rows(rows: DataFrame, feed: str | None = None) -> DataFrame:
    """A stream of which a :class:`MicroBatchJob` takes each ``seq`` once, however late a copy comes.

    If the stream joins two feeds, ``feed`` names the column that is 0 or 1 for them; each has its own numbers.
    """
    block = F.shiftright("seq", 6)
    return rows.withColumn(BLOCK, block * 2 + F.col(feed) if feed else block)


class BatchContext:
    """What one micro-batch of a :class:`MicroBatchJob` sees."""

    def __init__(self, job: MicroBatchJob, spark: SparkSession, batch_id: int):
        self.job = job
        self.spark = spark
        self.batch_id = batch_id
        self.extent: Extent | None = None

    def ranges(self, rows: DataFrame, column: str = "seq", rows_per_bucket: int = ROWS_PER_BUCKET) -> Buckets:
        """Ranges of ``column`` with about equally many of this batch's rows; those of ``seq`` may need no further pass."""
        if self.extent and column == "seq":
            return ranges_of(rows, column, self.extent, rows_per_bucket)
        return plan_buckets(rows, column, rows_per_bucket)

    def prior(self, name: str) -> DataFrame:
        """State ``name`` as the previous batch left it (the initial state before the first)."""
        return self.job.state(self.spark, name, self.batch_id - 1)

    def kept(self, name: str) -> DataFrame:
        """State ``name`` as this batch has written it."""
        return self.job.state(self.spark, name, self.batch_id)

    def emit(self, name: str, df: DataFrame) -> None:
        """Write this batch's rows of output ``name``, and send them on if the job has a writer for it."""
        df.write.mode("overwrite").parquet(self.job.out_path(name, self.batch_id))
        if name in self.job.writers:
            self.job.writers[name](self.emitted(name), self.batch_id)

    def emitted(self, name: str) -> DataFrame:
        """What this batch wrote as output ``name``."""
        return self.spark.read.schema(self.job.outputs[name]).parquet(self.job.out_path(name, self.batch_id))

    def send(self, name: str, df: DataFrame) -> None:
        """Send changes to the sink ``name`` if the job has a writer for it; they aren't kept here."""
        if name in self.job.writers:
            self.job.writers[name](df, self.batch_id)

    def keep(self, name: str, df: DataFrame) -> None:
        """Write state ``name`` as it stands after this batch."""
        path = self.job.state_path(name, self.batch_id)
        df.write.mode("overwrite").parquet(path)
        self.job.written.append((self.batch_id, path))


Step = Callable[[DataFrame, BatchContext], None]


class MicroBatchJob:
    """A ``foreachBatch`` function with carried state; see the module docstring."""

    def __init__(
        self,
        run_dir: str,
        step: Step,
        outputs: dict[str, T.StructType],
        states: dict[str, T.StructType] | None = None,
        initial: dict[str, DataFrame] | None = None,
        writers: dict[str, Writer] | None = None,
    ):
        self.run_dir = run_dir.rstrip("/")
        self.step = step
        self.outputs = outputs
        self.states = {**(states or {}), "seen": SEEN, "repeated": REPEATED}
        self.initial = initial or {}
        self.writers = writers or {}
        self.written: list[tuple[int, str]] = []
        self.last_batch = -1

    def out_path(self, name: str, batch_id: int) -> str:
        return f"{self.run_dir}/out/{name}/batch={batch_id}"

    def state_path(self, name: str, batch_id: int) -> str:
        return f"{self.run_dir}/state/{name}/batch={batch_id}"

    def state(self, spark: SparkSession, name: str, batch_id: int) -> DataFrame:
        schema = self.states[name]
        if batch_id >= 0:  # a missing state is an error: only the first batch starts afresh
            return spark.read.schema(schema).parquet(self.state_path(name, batch_id))
        if name in self.initial:
            return self.initial[name]
        return spark.createDataFrame([], schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.last_batch = max(self.last_batch, batch_id)
        context = BatchContext(self, spark, batch_id)
        if BLOCK in batch.columns:
            parts = spark.conf.get(PARTS_CONF)
            context.extent = extent_of(batch, "seq")
            spark.conf.set(PARTS_CONF, max(int(parts), -(-context.extent[2] // ROWS_PER_PART)))
            try:
                self.step_once(batch, context)
            finally:
                spark.conf.set(PARTS_CONF, parts)
        else:
            batch = batch.persist()
            try:
                self.step(batch, context)
            finally:
                batch.unpersist()
        self.forget(spark, batch_id - 1)

    def step_once(self, batch: DataFrame, context: BatchContext) -> None:
        """The step for one row of each ``seq`` that no earlier batch had."""
        bits = batch.select(BLOCK, F.expr(BIT).alias("bits"), F.lit(1).alias("n"))
        before = context.prior("seen").select(BLOCK, "bits", F.bit_count("bits").alias("n"))
        seen = bits.union(before).groupBy(BLOCK).agg(F.bit_or("bits").alias("bits"), F.sum("n").alias("n"))
        context.keep("seen", seen.select(BLOCK, "bits", (F.col("n") > F.bit_count("bits")).alias("again")))
        context.keep("repeated", context.kept("seen").filter("again").select(BLOCK))
        repeated = F.broadcast(context.kept("repeated"))
        few = context.kept("repeated").count() <= MOST_REPEATED
        near = batch.join(repeated, BLOCK, "left_semi") if few else batch
        once = near.repartition(BLOCK).dropDuplicates([BLOCK, "seq"])
        if context.batch_id > 0:
            known = F.coalesce(F.expr(f"bits & {BIT}"), F.lit(0)) != 0
            once = once.join(context.prior("seen").drop("again"), BLOCK, "left").filter(~known)
        once = once.select(batch.columns).persist()
        rows = batch.join(repeated, BLOCK, "left_anti").select(batch.columns).union(once) if few else once
        try:
            self.step(rows.drop(BLOCK), context)
        finally:
            once.unpersist()

    def forget(self, spark: SparkSession, before: int) -> None:
        """Remove the states that this object wrote for batches before ``before``: no repeated batch needs them."""
        for path in [path for batch_id, path in self.written if batch_id < before]:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self.written = [kept for kept in self.written if kept[0] >= before]

    def start(self, stream: DataFrame, checkpoint: str | None = None, available_now: bool = True,
              processing_time: str | None = None, output_mode: str = "append") -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self).outputMode(output_mode).option(
            "checkpointLocation", checkpoint or f"{self.run_dir}/checkpoint"
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def run(self, stream: DataFrame, checkpoint: str | None = None, output_mode: str = "append") -> int:
        """Process everything available now, then stop; returns the last batch id (-1 if none)."""
        query = self.start(stream, checkpoint, output_mode=output_mode)
        query.awaitTermination()
        if query.exception():
            raise query.exception()
        if self.last_batch < 0:
            self.last_batch = self.last_kept(stream.sparkSession)
        return self.last_batch

    def last_kept(self, spark: SparkSession) -> int:
        """The latest batch of earlier runs that left state, or -1: a restart may find nothing new."""
        batches = [-1]
        for name in self.states:
            try:
                kept = spark.read.parquet(f"{self.run_dir}/state/{name}")
            except AnalysisException:
                continue  # no batch has run yet
            batches.append(kept.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0])
        return max(batches)

    def output(self, spark: SparkSession, name: str) -> DataFrame:
        """All rows of output ``name`` written so far."""
        schema = self.outputs[name]
        try:
            rows = spark.read.schema(schema).parquet(f"{self.run_dir}/out/{name}")
            return rows.select(*schema.fieldNames())
        except AnalysisException:
            return spark.createDataFrame([], schema)
