"""Interleaving of sources so that each holds its target weight at every point.

Each source's documents are cut into blocks of equal size. Block ``i`` of a source
with weight ``w`` may not come before slot ``i / w`` and must be placed by slot
``(i + 1) / w``. Serving the released block with the earliest deadline keeps every
source within one block of its exact share at any time.

Weights are whole parts of a period, so the schedule of one period holds for all
others. It is a table of a few thousand entries, and Spark gives every block its
slot by a join, however many blocks there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIOD = 10_000
CHUNK_ROWS = 2_000


def parts_of_period(weights: Mapping[str | None, float], period: int) -> dict[str | None, int]:
    """Whole slots for each source, in proportion to its weight, one at least, adding up to ``period``."""
    total = sum(weights.values())
    exact = {source: max(1.0, weight / total * period) for source, weight in weights.items()}
    parts = {source: int(share) for source, share in exact.items()}
    by_rest = sorted(exact, key=lambda s: (parts[s] - exact[s], str(s)))
    for source in by_rest[: max(0, period - sum(parts.values()))]:
        parts[source] += 1
    while (over := sum(parts.values()) - period) > 0:
        largest = max(parts, key=parts.__getitem__)
        parts[largest] -= min(over, parts[largest] - 1)
    return parts


def earliest_deadlines(parts: Mapping[str | None, int]) -> dict[str | None, list[int]]:
    """The slots of each source in one period: always the released block with the earliest deadline."""
    period = sum(parts.values())
    sources = list(parts)
    waiting = [(0, k, 0) for k in range(len(sources))]
    ready: list[tuple[int, int, int]] = []
    slots: dict[str | None, list[int]] = {source: [] for source in sources}
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, k, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * period // parts[sources[k]]), k, block))
        _, k, block = heapq.heappop(ready)
        slots[sources[k]].append(slot)
        if block + 1 < parts[sources[k]]:
            heapq.heappush(waiting, ((block + 1) * period // parts[sources[k]], k, block + 1))
    return slots


def interleave(
    rows: DataFrame, weights: Mapping[str | None, float] | None = None, block_chars: int = 100_000
) -> DataFrame:
    """Give each document its place in the mix: the columns ``block``, ``release``, ``deadline``, ``slot`` and ``offset``.

    ``rows`` has ``doc_id``, ``source`` and ``chars``, the length of the text; further
    columns pass through. Reading by ``slot``, then ``offset``, gives the mix. Every row
    appears once. ``weights`` names the target share of each source; without it, shares
    follow the square root of the sources' sizes, and a source that it doesn't name gets
    the smallest share that it names. Null is a source of its own, and a null length
    counts as 0. Inside a source, rows are shuffled by a hash of their ids.

    A document belongs to the block in which it starts. Once a source runs out, its
    slots stay empty and the others keep their proportions. Sources are named corpora:
    the driver holds one number for each.
    """
    rows = rows.withColumns({"chars": F.coalesce("chars", F.lit(0)).cast("long"), "_order": F.xxhash64("doc_id")})
    found = {r["source"]: (r["n"], r["chars"]) for r in rows.groupBy("source").agg(F.count("*").alias("n"), F.sum("chars").alias("chars")).collect()}
    if weights is None:
        shares = {source: max(chars, 1) ** 0.5 for source, (_, chars) in found.items()}
    else:
        shares = {source: weights.get(source, min(weights.values())) for source in found}
    parts = parts_of_period(shares, max(PERIOD, 2 * len(shares))) if shares else {}
    slots = earliest_deadlines(parts)
    schema = T.StructType([
        T.StructField("_source", rows.schema["source"].dataType), T.StructField("_chunks", T.LongType()),
        T.StructField("_parts", T.LongType()), T.StructField("_slots", T.ArrayType(T.LongType())),
    ])
    table = rows.sparkSession.createDataFrame(
        [(source, found[source][0] // CHUNK_ROWS + 1, parts[source], slots[source]) for source in parts], schema
    )
    period = sum(parts.values())

    # The length of all earlier rows of a source: within chunks of its rows, then over the chunks.
    sizes = table.select("_source", "_chunks")
    rows = rows.join(F.broadcast(sizes), rows["source"].eqNullSafe(sizes["_source"])).drop("_source")
    rows = rows.withColumn("_chunk", F.pmod("_order", "_chunks"))
    inside = Window.partitionBy("source", "_chunk").orderBy("_order", "doc_id", "chars")
    rows = rows.withColumn("_before", F.sum("chars").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("chars"))
    chunks = rows.groupBy(F.col("source").alias("_of"), F.col("_chunk").alias("_k")).agg(F.sum("chars").alias("_sum"))
    over = Window.partitionBy("_of").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    chunks = chunks.select("_of", "_k", (F.sum("_sum").over(over) - F.col("_sum")).alias("_base"))
    rows = rows.join(chunks, rows["source"].eqNullSafe(chunks["_of"]) & (rows["_chunk"] == chunks["_k"]))

    # The slots come last, so that no shuffle carries them.
    slots_of = table.drop("_chunks")
    rows = rows.join(F.broadcast(slots_of), rows["source"].eqNullSafe(slots_of["_source"]))
    start = F.col("_base") + F.col("_before")
    rows = rows.withColumns({"block": F.floor(start / block_chars), "offset": F.pmod(start, F.lit(block_chars))})
    return rows.withColumns({
        "release": F.expr(f"block * {period} div _parts"),
        "deadline": F.expr(f"((block + 1) * {period} + _parts - 1) div _parts"),
        "slot": F.expr(f"block div _parts * {period} + _slots[cast(block % _parts as int)]"),
    }).drop("_order", "_source", "_chunks", "_parts", "_slots", "_chunk", "_before", "_of", "_k", "_base")


def mixed(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """All rows of ``docs``, sorted into the order of the mix and otherwise unchanged."""
    chars = F.char_length(F.col("text").cast("string")).alias("chars")
    rows = docs.select("doc_id", "source", chars, F.struct(*docs.columns).alias("row"))
    return interleave(rows, weights).orderBy("slot", "source", "offset", "doc_id").select("row.*")
