"""Continuous forms of the operators, as micro-batch steps with carried state.

Each ``*_job`` function builds a :class:`~keyflow.streaming.runner.MicroBatchJob`
whose step applies the batch operator to the new rows, combined with the state
the earlier batches left. Results therefore do not depend on how the stream is
cut into batches, and a replayed batch rewrites the same files.

State is small and keyed: per sensor (a count, a maximum, the last value, the
last few values), per open event-time window, or one row of global totals
(the largest event time seen, the record count). Rows themselves are never
kept in state.

:func:`distinct_readings_stream` marks a stream that repeats deliveries. The job then drops
the copies before the batch step, however late they come.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.time import LOWEST, instant, later
from keyflow.operators import count_windows, sessions
from keyflow.operators import transforms
from keyflow.operators import watermarks as wm
from keyflow.operators.rolling import usable
from keyflow.operators.scan import Agg, reached, running, summarised
from keyflow.operators.wordcount import tokenize
from keyflow.sinks import index as index_sink
from keyflow.sinks import jdbc as jdbc_sink
from keyflow.sinks import kv as kv_sink
from keyflow.sources.lines import classify_lines, origin
from keyflow.streaming.runner import BatchContext, MicroBatchJob, distinct_rows

TOPIC = "sensor"


def distinct_readings_stream(readings: DataFrame) -> DataFrame:
    """A readings stream with each ``seq`` once, however late a copy or a reading comes.

    The job that runs the stream keeps one bit for each ``seq`` seen, and nothing else of a reading.
    """
    return distinct_rows(readings)


def merge_latest(prior: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """State after a batch: updated keys take their new row, other keys keep theirs."""
    return updates.unionByName(prior.join(updates.select(*keys), on=keys, how="left_anti"))


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


# ---------------------------------------------------------------- keyed scans

def keyed_scan_job(
    run_dir: str,
    aggs: list[Agg],
    shape: Callable[[DataFrame], DataFrame],
    out_schema: str,
    key: str = "sensor_id",
    order: list[str] | None = None,
    rows_filter=None,
    prepare=None,
) -> MicroBatchJob:
    """Per-key running aggregates continued across batches.

    The state holds, per key, the aggregate values after the key's latest row.
    ``shape`` turns the scanned rows into the output rows. The state comes from the scan's
    summary, so the scanned rows are used once and never held.
    """
    order = order or ["seq"]
    state_cols = ", ".join(f"{a.name} {_state_type(a)}" for a in aggs)
    state_schema = _schema(f"{key} string, {state_cols}")

    def step(batch: DataFrame, ctx: BatchContext) -> None:
        rows = prepare(batch) if prepare else batch
        if rows_filter is not None:
            rows = rows.filter(rows_filter)
        buckets = ctx.ranges(rows, order[0])
        summary = summarised(rows, aggs, [key], order, buckets, prior=ctx.prior("keys")).persist()
        ctx.keep("keys", reached(summary, aggs, [key]))
        ctx.emit("rows", shape(running(rows, aggs, keys=[key], order=order, buckets=buckets, summary=summary)))
        summary.unpersist()

    return MicroBatchJob(run_dir, step, {"rows": _schema(out_schema)}, {"keys": state_schema})


def _state_type(a: Agg) -> str:
    return {"count": "bigint", "first": "bigint"}.get(a.kind, "double")


def keyed_count_job(run_dir: str) -> MicroBatchJob:
    return keyed_scan_job(
        run_dir, [Agg("count", "count", F.lit(1))], lambda s: s.select("seq", "sensor_id", "count"),
        "seq bigint, sensor_id string, count bigint",
    )


def rolling_max_job(run_dir: str) -> MicroBatchJob:
    return keyed_scan_job(
        run_dir,
        [Agg("temp_max", "max", "temperature"), Agg("first_ts", "first", "ts_s")],
        lambda s: s.select("seq", "sensor_id", F.col("first_ts").alias("ts_s"),
                           F.col("temp_max").alias("temperature")),
        "seq bigint, sensor_id string, ts_s bigint, temperature double",
        rows_filter=usable(),
    )


def rolling_reduce_job(run_dir: str) -> MicroBatchJob:
    return keyed_scan_job(
        run_dir,
        [Agg("temp_max", "max", "temperature")],
        lambda s: s.select("seq", "sensor_id", "ts_s", F.col("temp_max").alias("temperature")),
        "seq bigint, sensor_id string, ts_s bigint, temperature double",
        rows_filter=usable(),
    )


ALERT_SCHEMA = "seq bigint, sensor_id string, previous_temperature double, temperature double"


def jump_alerts_job(
    run_dir: str, threshold: float = 10.0, publish: bool = False, columns: list[str] | None = None
) -> MicroBatchJob:
    """Jump alerts continued across batches; with ``publish`` the rows are topic messages.

    ``columns`` names further columns of the readings for the alerts to carry.
    """
    diff = F.abs(F.col("temperature") - F.col("previous_temperature"))
    alerting = F.col("previous_temperature").isNotNull() & ~F.isnan(diff) & (diff >= F.lit(threshold))

    def shape(scanned: DataFrame) -> DataFrame:
        alerts_df = scanned.filter(alerting)
        if publish:
            return alerts_df.select("seq", alert_text().alias("value"))
        return alerts_df.select("seq", "sensor_id", "previous_temperature", "temperature", *columns or [])

    return keyed_scan_job(
        run_dir,
        [Agg("previous_temperature", "last", "temperature", exclusive=True)],
        shape,
        "seq bigint, value string" if publish else ALERT_SCHEMA,
        rows_filter=usable(),
    )


def alert_text() -> F.Column:
    """``(sensor_id,previous,current)`` with both temperatures as Java double text."""
    return F.concat(
        F.lit("("), F.col("sensor_id"), F.lit(","), F.col("previous_temperature").cast("string"),
        F.lit(","), F.col("temperature").cast("string"), F.lit(")"),
    )


def record_count_job(run_dir: str) -> MicroBatchJob:
    """Records so far over all keys, continued across batches (one row of state)."""
    state_schema = _schema("count bigint")

    def step(batch: DataFrame, ctx: BatchContext) -> None:
        prior = ctx.prior("total")
        counted = running(batch.select("seq"), [Agg("count", "count", F.lit(1))], keys=[], prior=prior)
        ctx.emit("rows", counted.select("seq", "count"))
        before = prior.first()
        total = (before["count"] if before else 0) + batch.count()
        ctx.keep("total", ctx.spark.createDataFrame([(total,)], state_schema))

    return MicroBatchJob(run_dir, step, {"rows": _schema("seq bigint, count bigint")},
                         {"total": state_schema})


def word_count_job(run_dir: str) -> MicroBatchJob:
    """Count so far at every token occurrence, continued across batches."""
    return keyed_scan_job(
        run_dir,
        [Agg("count", "count", F.lit(1))],
        lambda s: s.select("line_id", "pos", "word", "count"),
        "line_id bigint, pos int, word string, count bigint",
        key="word",
        order=["line_id", "pos"],
        prepare=lambda lines: tokenize(lines, keep=["line_id"]),
    )


def count_window_avg_job(run_dir: str, size: int = 10, slide: int = 2) -> MicroBatchJob:
    """Sliding count-window mean continued across batches.

    State per sensor: its reading count, and its last ``size - 1`` readings,
    which the next batch's first windows need.
    """
    counts_schema = _schema("sensor_id string, n bigint")
    tail_schema = _schema("sensor_id string, n bigint, seq bigint, temperature double")

    def step(batch: DataFrame, ctx: BatchContext) -> None:
        rows = batch.filter(usable()).select("seq", "sensor_id", "temperature")
        counts = ctx.prior("counts")
        numbered = running(rows, [Agg("n", "count", F.lit(1))], keys=["sensor_id"], prior=counts)
        numbered = numbered.withColumn("_new", F.lit(True)).persist()
        carried = ctx.prior("tail").withColumn("_new", F.lit(False))
        both = numbered.select("sensor_id", "n", "seq", "temperature", "_new").unionByName(carried)
        ctx.emit("rows", count_windows.sliding_average_numbered(
            both, size, slide, emit="_new").select("sensor_id", "n", "seq", "avg_temperature"))
        updates = numbered.groupBy("sensor_id").agg(F.max("n").alias("n"))
        ctx.keep("counts", merge_latest(counts, updates, ["sensor_id"]))
        newest = ctx.kept("counts").withColumnRenamed("n", "_newest")
        tail = both.join(newest, "sensor_id").filter(F.col("n") > F.col("_newest") - (size - 1))
        ctx.keep("tail", tail.select("sensor_id", "n", "seq", "temperature"))
        numbered.unpersist()

    return MicroBatchJob(
        run_dir, step,
        {"rows": _schema("sensor_id string, n bigint, seq bigint, avg_temperature double")},
        {"counts": counts_schema, "tail": tail_schema},
    )


# ------------------------------------------------------- event-time windows

CLOCK_SCHEMA = "_seen bigint"
#: The watermark's scan has no key that would spread the rows, so only its ranges do.
ROWS_PER_RANGE = 250_000
WINDOW_MIN_SCHEMA = (
    "sensor_id string, window_start timestamp, window_end timestamp, seq bigint, ts_s bigint, "
    "temperature double"
)
LATENESS_SCHEMA = "kind string, trigger_seq bigint, " + WINDOW_MIN_SCHEMA
BEST = "struct<v: double, s: bigint, t: bigint>"
#: A sensor's window. Its start comes first, since rows are sorted faster by numbers than by names.
WINDOW = ["window_start", "window_end", "sensor_id"]


def _classify(batch: DataFrame, ctx: BatchContext, size_s: int, delay_s: int, lateness_s: int):
    """Rows with their per-row watermark, continued from the largest event time seen before.

    Also returns the watermark after the batch.
    """
    rows = batch.select("seq", "sensor_id", "ts_s", "temperature")
    latest = [Agg("_seen", "max", "ts_s", exclusive=True)]
    buckets = ctx.ranges(rows, rows_per_bucket=ROWS_PER_RANGE)
    summary = summarised(rows, latest, [], ["seq"], buckets, prior=ctx.prior("clock"))
    summary = ctx.spark.createDataFrame(summary.collect(), summary.schema)  # a row for each range
    marked = running(rows, latest, keys=[], buckets=buckets, summary=summary)
    classified = (
        marked.withColumn("wm", later("_seen", -delay_s))
        .withColumns(wm.window_bounds("ts_s", size_s))
        .withColumn("kind", wm.lateness_kind("wm", "window_end", lateness_s))
    )
    seen = reached(summary, latest, []).first()["_seen"]
    ctx.keep("clock", ctx.spark.createDataFrame([(seen,)], _schema(CLOCK_SCHEMA)))
    final_wm = None if seen is None else max(seen - delay_s, LOWEST)
    return classified, final_wm


def _closed(final_wm, end_col: str = "window_end", extra: int = 0):
    if final_wm is None:
        return F.lit(False)
    return later(end_col, extra) <= F.lit(final_wm)


def window_min_job(run_dir: str, size_s: int = 15, delay_s: int = 2) -> MicroBatchJob:
    """Coldest reading per sensor and event-time window, emitted once when the window closes."""
    open_schema = _schema(f"sensor_id string, window_start bigint, window_end bigint, _best {BEST}")

    def step(batch: DataFrame, ctx: BatchContext) -> None:
        classified, final_wm = _classify(batch, ctx, size_s, delay_s, 0)
        kept = classified.filter((F.col("kind") == wm.ON_TIME) & usable())
        best = F.struct(F.col("temperature").alias("v"), F.col("seq").alias("s"), F.col("ts_s").alias("t"))
        new = kept.select("sensor_id", "window_start", "window_end", best.alias("_best"))
        merged = ctx.prior("open").unionByName(new).groupBy(*WINDOW).agg(F.min("_best").alias("_best")).persist()
        ctx.emit("windows", _window_rows(merged.filter(_closed(final_wm))))
        ctx.keep("open", merged.filter(~_closed(final_wm)))
        merged.unpersist()

    return MicroBatchJob(run_dir, step, {"windows": _schema(WINDOW_MIN_SCHEMA)},
                         {"clock": _schema(CLOCK_SCHEMA), "open": open_schema})


def _window_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "sensor_id",
        instant("window_start").alias("window_start"),
        instant("window_end").alias("window_end"),
        F.col("_best.s").alias("seq"), F.col("_best.t").alias("ts_s"), F.col("_best.v").alias("temperature"),
    )


def flush_window_min(job: MicroBatchJob, spark, last_batch: int) -> DataFrame:
    """Windows still open when the stream ended, as a final flush emits them."""
    return _window_rows(job.state(spark, "open", last_batch))


def event_window_count_job(run_dir: str, size_s: int = 15, delay_s: int = 2) -> MicroBatchJob:
    """Kept rows per sensor and event-time window, appended once each window closes."""
    open_schema = _schema("sensor_id string, window_start bigint, window_end bigint, count bigint")

    def step(batch: DataFrame, ctx: BatchContext) -> None:
        classified, final_wm = _classify(batch, ctx, size_s, delay_s, 0)
        new = classified.filter(F.col("kind") == wm.ON_TIME).select(*WINDOW, F.lit(1).cast("long").alias("count"))
        merged = ctx.prior("open").unionByName(new).groupBy(*WINDOW).agg(F.sum("count").alias("count")).persist()
        ctx.emit("windows", _count_rows(merged.filter(_closed(final_wm))))
        ctx.keep("open", merged.filter(~_closed(final_wm)))
        merged.unpersist()

    return MicroBatchJob(
        run_dir, step,
        {"windows": _schema("sensor_id string, window_start timestamp, window_end timestamp, count bigint")},
        {"clock": _schema(CLOCK_SCHEMA), "open": open_schema},
    )


def _count_rows(df: DataFrame, seconds: bool = True) -> DataFrame:
    conv = instant if seconds else F.timestamp_micros
    return df.select(
        "sensor_id", conv("window_start").alias("window_start"), conv("window_end").alias("window_end"),
        "count",
    )


def flush_event_window_count(job: MicroBatchJob, spark, last_batch: int) -> DataFrame:
    return _count_rows(job.state(spark, "open", last_batch))


def allowed_lateness_job(
    run_dir: str, size_s: int = 15, delay_s: int = 2, lateness_s: int = 60
) -> MicroBatchJob:
    """Window minimum with allowed lateness, continued across batches.

    State per open window: the coldest on-time row, the coldest of on-time and
    update rows, and whether the on-time result was emitted. A window's state
    is dropped once the watermark passes its end plus the lateness.
    """
    open_schema = _schema(
        f"sensor_id string, window_start bigint, window_end bigint, on_best {BEST}, "
        f"all_best {BEST}, emitted boolean"
    )

    def step(batch: DataFrame, ctx: BatchContext) -> None:
        classified, final_wm = _classify(batch, ctx, size_s, delay_s, lateness_s)
        classified = classified.persist()
        best = F.struct(F.col("temperature").alias("v"), F.col("seq").alias("s"), F.col("ts_s").alias("t"))
        rows = classified.filter(usable() & F.col("kind").isin(wm.ON_TIME, wm.UPDATE)).withColumn("_cand", best)
        on_time_best = F.when(F.col("kind") == wm.ON_TIME, F.col("_cand"))
        new = rows.select(
            *WINDOW, on_time_best.alias("on_best"), F.col("_cand").alias("all_best"), F.lit(False).alias("emitted"),
            on_time_best.alias("_before"),
        )
        merged = (
            ctx.prior("open").withColumn("_before", F.col("all_best")).unionByName(new).groupBy(*WINDOW)
            .agg(F.min("on_best").alias("on_best"), F.min("all_best").alias("all_best"),
                 F.max("emitted").alias("emitted"), F.min("_before").alias("_before"))
            .persist()
        )
        # The watermark never falls, so a window's updates come after all its on-time rows.
        scanned = running(
            rows.filter(F.col("kind") == wm.UPDATE), [Agg("_best", "argmin", "_cand")], keys=WINDOW,
            prior=merged.select(*WINDOW, F.col("_before").alias("_best")),
        )
        updates = scanned.select(
            F.lit(wm.UPDATE).alias("kind"), F.col("seq").alias("trigger_seq"), "sensor_id",
            "window_start", "window_end", "_best",
        )
        late = classified.filter(F.col("kind") == wm.LATE).select(
            F.lit(wm.LATE).alias("kind"), F.col("seq").alias("trigger_seq"), "sensor_id",
            "window_start", "window_end", best.alias("_best"),
        )
        due = F.col("on_best").isNotNull() & ~F.col("emitted") & _closed(final_wm)
        on_time = merged.filter(due).select(
            F.lit(wm.ON_TIME).alias("kind"), F.lit(None).cast("bigint").alias("trigger_seq"),
            "sensor_id", "window_start", "window_end", F.col("on_best").alias("_best"),
        )
        ctx.emit("emissions", _emission_rows(on_time.unionByName(updates).unionByName(late)))
        ctx.emit("late", _emission_rows(late))
        kept = merged.filter(~_closed(final_wm, extra=lateness_s)).drop("_before").withColumn(
            "emitted", F.col("emitted") | due
        )
        ctx.keep("open", kept)
        merged.unpersist()
        classified.unpersist()

    return MicroBatchJob(
        run_dir, step,
        {"emissions": _schema(LATENESS_SCHEMA), "late": _schema(LATENESS_SCHEMA)},
        {"clock": _schema(CLOCK_SCHEMA), "open": open_schema},
    )


def _emission_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "kind", "trigger_seq", "sensor_id",
        instant("window_start").alias("window_start"),
        instant("window_end").alias("window_end"),
        F.col("_best.s").alias("seq"), F.col("_best.t").alias("ts_s"), F.col("_best.v").alias("temperature"),
    )


def flush_allowed_lateness(job: MicroBatchJob, spark, last_batch: int) -> DataFrame:
    left = job.state(spark, "open", last_batch).filter(F.col("on_best").isNotNull() & ~F.col("emitted"))
    return _emission_rows(left.select(
        F.lit(wm.ON_TIME).alias("kind"), F.lit(None).cast("bigint").alias("trigger_seq"),
        "sensor_id", "window_start", "window_end", F.col("on_best").alias("_best"),
    ))


def session_count_job(run_dir: str, gap_s: int = 60) -> MicroBatchJob:
    """Readings per sensor and session, as the part of each session that a batch holds.

    A late reading can lengthen a session or join two, so parts are only ever added;
    :func:`keyflow.operators.sessions.joined_parts` turns them into sessions. No state is
    carried and no reading is dropped for being late.
    """

    def step(batch: DataFrame, ctx: BatchContext) -> None:
        ctx.emit("parts", sessions.session_parts(batch, gap_s))

    parts = _schema("sensor_id string, first_ts bigint, last_ts bigint, count bigint")
    return MicroBatchJob(run_dir, step, {"parts": parts})


def processing_window_count_job(run_dir: str, size_s: int = 5) -> MicroBatchJob:
    """Readings per sensor in tumbling arrival-time windows, each emitted once after it ends.

    The processing clock is the latest arrival time seen; a window is complete
    once the clock reaches its end, since arrival times never fall.
    """
    size_us = size_s * 1_000_000
    open_schema = _schema("sensor_id string, window_start bigint, window_end bigint, count bigint")
    clock_schema = _schema("clock bigint")

    def step(batch: DataFrame, ctx: BatchContext) -> None:
        t = F.unix_micros("arrival_ts")
        start = F.floor(t / size_us).cast("long") * size_us
        partial = (
            batch.select("sensor_id", start.alias("window_start"))
            .withColumn("window_end", F.col("window_start") + F.lit(size_us))
            .groupBy("sensor_id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("count"))
        )
        before = ctx.prior("clock").first()
        now = batch.agg(F.max(t)).first()[0]
        clock = max(v for v in (before["clock"] if before else None, now) if v is not None) if (
            (before and before["clock"] is not None) or now is not None) else None
        ctx.keep("clock", ctx.spark.createDataFrame([(clock,)], clock_schema))
        merged = (
            ctx.prior("open").unionByName(partial)
            .groupBy("sensor_id", "window_start", "window_end").agg(F.sum("count").alias("count"))
            .persist()
        )
        done = F.lit(False) if clock is None else F.col("window_end") <= F.lit(clock)
        ctx.emit("windows", _count_rows(merged.filter(done), seconds=False))
        ctx.keep("open", merged.filter(~done))
        merged.unpersist()

    return MicroBatchJob(
        run_dir, step,
        {"windows": _schema("sensor_id string, window_start timestamp, window_end timestamp, count bigint")},
        {"clock": clock_schema, "open": open_schema},
    )


def flush_processing_window_count(job: MicroBatchJob, spark, last_batch: int) -> DataFrame:
    return _count_rows(job.state(spark, "open", last_batch), seconds=False)


# ------------------------------------------------------------------- sinks

READING_SCHEMA = "seq bigint, sensor_id string, ts_s bigint, temperature double"


def route_outputs_job(run_dir: str, threshold: float = 30.0) -> MicroBatchJob:
    """High and low readings appended to two separate outputs."""

    def step(batch: DataFrame, ctx: BatchContext) -> None:
        routed = transforms.route_by_threshold(
            batch.filter(F.col("temperature").isNotNull()), threshold
        ).select("route", "seq", "sensor_id", "ts_s", "temperature")
        ctx.emit("high", transforms.select_routes(routed, transforms.HIGH))
        ctx.emit("low", transforms.select_routes(routed, transforms.LOW))

    schema = _schema("route string, " + READING_SCHEMA)
    return MicroBatchJob(run_dir, step, {"high": schema, "low": schema})


def topic_publish_job(run_dir: str) -> MicroBatchJob:
    """Each reading's text message for the outgoing topic, once per reading."""

    def step(batch: DataFrame, ctx: BatchContext) -> None:
        ctx.emit("messages", transforms.format_readings(batch.filter(F.col("temperature").isNotNull())))

    return MicroBatchJob(run_dir, step, {"messages": _schema("seq bigint, value string")})


def document_index_job(run_dir: str) -> MicroBatchJob:
    """One document per reading, keyed by ``<sensor_id>-<seq>`` so replays replace themselves."""

    def step(batch: DataFrame, ctx: BatchContext) -> None:
        docs = index_sink.reading_documents(batch.filter(F.col("temperature").isNotNull()))
        ctx.emit("documents", docs)

    return MicroBatchJob(
        run_dir, step, {"documents": _schema("doc_id string, id string, temp string, ts string")}
    )


HASH_STATE = "field string, value string, seq bigint"


def kv_latest_job(run_dir: str) -> MicroBatchJob:
    """Latest temperature text per sensor, applied only when newer than what is stored."""

    def step(batch: DataFrame, ctx: BatchContext) -> None:
        updates = kv_sink.hash_updates(batch.filter(F.col("temperature").isNotNull()))
        ctx.keep("hash", _apply_newer(ctx.prior("hash"), updates, "field"))
        ctx.send("hash", updates)

    return MicroBatchJob(run_dir, step, {}, {"hash": _schema(HASH_STATE)})


def _apply_newer(prior: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Per key, the entry with the highest ``seq`` of the stored and the new ones."""
    both = prior.unionByName(updates.select(*prior.columns))
    best = F.max_by(F.struct(*[c for c in prior.columns if c != key]), F.col("seq"))
    return both.groupBy(key).agg(best.alias("_b")).select(key, "_b.*")


TABLE_STATE = "id string, temp double, seq bigint"


def jdbc_upsert_job(run_dir: str) -> MicroBatchJob:
    """Latest writable temperature per id, as the relational sink applies it per batch."""

    def step(batch: DataFrame, ctx: BatchContext) -> None:
        writable = jdbc_sink.writable(batch)
        latest = kv_sink.latest_per_key(writable).select(
            F.col("sensor_id").alias("id"), F.col("temperature").alias("temp"), "seq"
        )
        ctx.keep("table", _apply_newer(ctx.prior("table"), latest, "id"))
        ctx.send("table", latest)

    return MicroBatchJob(run_dir, step, {}, {"table": _schema(TABLE_STATE)})


def fanout_job(run_dir: str) -> MicroBatchJob:
    """One stream written to the topic, key-value, index and relational sinks in each batch."""
    topic = topic_publish_job(run_dir)
    docs = document_index_job(run_dir)
    kv = kv_latest_job(run_dir)
    table = jdbc_upsert_job(run_dir)

    def step(batch: DataFrame, ctx: BatchContext) -> None:
        for part in (topic, docs, kv, table):
            part.step(batch, ctx)

    return MicroBatchJob(
        run_dir, step, {**topic.outputs, **docs.outputs},
        {**kv.states, **table.states},
    )


# ------------------------------------------------------------- raw lines

LANDED_SCHEMA = (
    "seq bigint, origin string, kafka_partition int, kafka_offset bigint, file_name string, "
    "sensor_id string, ts_s bigint, temperature double"
)
QUARANTINE_SCHEMA = "seq bigint, origin string, value string, reason string"


def first_deliveries_stream(lines: DataFrame) -> DataFrame:
    """Each source record once, at its lowest ``seq``, as an update-mode aggregation.

    A topic message is keyed by ``(topic, partition, offset)``; a file line by
    its ``seq``. The aggregation keeps each record's lowest-``seq`` delivery in
    Spark's checkpointed state and marks the micro-batches in which the record
    was first and last seen, so a batch step can tell new records from
    redeliveries (``first_batch == last_batch``).
    """
    record = F.struct(
        F.col("topic"), F.col("kafka_partition"), F.col("kafka_offset"),
        F.when(F.col("topic").isNull(), F.col("seq")).alias("file_seq"),
    )
    body = F.struct("seq", "value", "topic", "kafka_partition", "kafka_offset", "file_name")
    return (
        lines.withColumns({"_record": record, "_batch_ts": F.current_timestamp()})
        .groupBy("_record")
        .agg(
            F.min_by(body, F.col("seq")).alias("_first"),
            F.min("_batch_ts").alias("first_batch"),
            F.max("_batch_ts").alias("last_batch"),
        )
    )


def _new_records(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col("first_batch") == F.col("last_batch")).select("_first.*")


def land_lines_job(run_dir: str) -> MicroBatchJob:
    """Valid records appended to the typed table; invalid ones to the quarantine, each once."""

    def step(batch: DataFrame, ctx: BatchContext) -> None:
        tagged = classify_lines(_new_records(batch)).withColumn("origin", origin()).persist()
        ctx.emit("readings", tagged.filter(F.col("reason").isNull()).select(
            "seq", "origin", "kafka_partition", "kafka_offset", "file_name", "sensor_id", "ts_s",
            "temperature"))
        ctx.emit("quarantine", tagged.filter(F.col("reason").isNotNull()).select(
            "seq", "origin", "value", "reason"))
        tagged.unpersist()

    return MicroBatchJob(
        run_dir, step,
        {"readings": _schema(LANDED_SCHEMA), "quarantine": _schema(QUARANTINE_SCHEMA)},
    )


def topic_ingest_job(run_dir: str) -> MicroBatchJob:
    """Each topic message's value once, unparsed."""

    def step(batch: DataFrame, ctx: BatchContext) -> None:
        new = _new_records(batch).filter(F.col("topic") == TOPIC)
        ctx.emit("messages", new.select("kafka_partition", "kafka_offset", "value"))

    return MicroBatchJob(
        run_dir, step, {"messages": _schema("kafka_partition int, kafka_offset bigint, value string")}
    )


def topic_etl_job(run_dir: str) -> MicroBatchJob:
    """Topic messages parsed and re-published as reading text; unparseable ones quarantined."""

    def step(batch: DataFrame, ctx: BatchContext) -> None:
        tagged = classify_lines(_new_records(batch).filter(F.col("topic") == TOPIC)).persist()
        ok = tagged.filter(F.col("reason").isNull())
        ctx.emit("messages", ok.select("kafka_partition", "kafka_offset",
                                       transforms.reading_text().alias("value")))
        ctx.emit("quarantine", tagged.filter(F.col("reason").isNotNull()).select(
            "seq", F.lit("topic").alias("origin"), "value", "reason"))
        tagged.unpersist()

    return MicroBatchJob(
        run_dir, step,
        {"messages": _schema("kafka_partition int, kafka_offset bigint, value string"),
         "quarantine": _schema(QUARANTINE_SCHEMA)},
    )
