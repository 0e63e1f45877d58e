"""How far the word use of each source departs from the other sources of its language.

Terms are counted by single-pass in-memory indexing. Each task reads its texts once
and collects postings in a block; when the block is full, it leaves the task as a run
sorted by term. Runs are dealt by a hash of their terms, and each shard merges its
runs with a heap, which holds one open piece of each overlapping run at a time.

The distance of two sources adds up ``|p - q|`` over all terms. Since
``|p - q| = p + q - 2 min(p, q)``, only the smaller chances are missing. What they
would be if the sources had no term in common follows from each source's own counts.
Terms that both use correct that sum; these corrections are streamed in blocks of terms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush, heapreplace
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import keep, map_batches
from keyflow.llm.words import hash_words, row_of, slices, split_words

SHARDS = 4096
#: Postings that a task holds before it gives them away as a run.
BLOCK_POSTINGS = 3_000_000
#: Terms in one piece of a run, and rows in one batch of results.
PIECE, BATCH = 1024, 50_000
#: Cells of a block of terms by sources.
CELLS = 2_000_000
UNIT = 1_000_000_000

#: Bytes of terms in lower case; all others part terms.
TERM_BYTES = np.full(256, 0x20, np.uint8)
TERM_BYTES[0x61:0x7B] = TERM_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)
TERM_BYTES[0x80:] = np.arange(0x80, 0x100)

RUNS = (
    "shard int, lang string, first string, terms array<string>, docs array<long>, sizes array<long>,"
    " sources array<string>, counts array<long>"
)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms in order, and the offsets at which each text's terms start and end."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    spaced = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(TERM_BYTES[data]))
    return split_words(spaced, lower=False)


def sums_of(values: np.ndarray, *numbers: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct values in order, and the sum of each value's numbers."""
    order = np.argsort(values)
    values = values[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return values[first], *(np.add.reduceat(own[order], first) for own in numbers)


class Block:
    """Postings held in memory: how often each (lang, source) uses each term, and in how many texts."""

    def __init__(self) -> None:
        self.groups: dict[tuple[str, str], int] = {}
        self.parts: list[tuple] = []
        self.size = 0

    def add(self, batch: pa.RecordBatch) -> None:
        """Count the terms of some texts. Each of their groups also gets a posting for the empty term."""
        pairs = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
        group = np.array([self.groups.setdefault(pair, len(self.groups)) for pair in pairs], np.int64)
        words, offsets = split_terms(batch.column("text"))
        coded = words.dictionary_encode()
        names = pa.concat_arrays([coded.dictionary.cast(pa.large_string()), pa.array([""], pa.large_string())])
        in_text, times = np.unique((row_of(offsets) << 32) + coded.indices.to_numpy(), return_counts=True)
        marks = (np.unique(group) << 32) + len(names) - 1
        values, counts, docs = sums_of(
            np.append((group[in_text >> 32] << 32) + (in_text & 0xFFFFFFFF), marks),
            np.append(times, np.zeros_like(marks)), np.append(np.ones_like(times), np.zeros_like(marks)),
        )
        terms = pa.DictionaryArray.from_arrays(pa.array(values & 0xFFFFFFFF, pa.int32()), names)
        self.parts.append((terms, values >> 32, counts, docs))
        self.size += len(values)

    def run(self) -> Iterator[pa.RecordBatch]:
        """The block as one run: entries sorted by shard, language and term, each with its sources, cut into pieces."""
        chunks, *rest = zip(*self.parts, strict=True)
        chunks = pa.chunked_array(chunks).unify_dictionaries().chunks
        names, (langs, sources) = chunks[-1].dictionary, zip(*self.groups, strict=True)
        by_name = pc.sort_indices(names).to_numpy()
        rank = np.empty(len(names), np.int64)
        rank[by_name] = np.arange(len(names))
        group, counts, docs = map(np.concatenate, rest)
        values, counts, docs = sums_of((group << 32) + rank[np.concatenate([x.indices.to_numpy() for x in chunks])], counts, docs)

        names, sources = names.cast(pa.string()).take(pa.array(by_name)), pa.array(sources)
        group, term = values >> 32, values & 0xFFFFFFFF
        shard = (hash_words(names) % np.uint64(SHARDS)).astype(np.int64)[term]
        lang = np.unique(np.array(langs, object), return_inverse=True)[1][group]
        order = np.lexsort((term, (shard << 32) + lang))
        group, term, shard, lang, counts, docs = (x[order] for x in (group, term, shard, lang, counts, docs))

        place = (shard << 32) + lang
        entry = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (term[1:] != term[:-1])))
        place = place[entry]
        starts = np.append(np.flatnonzero(np.append(True, place[1:] != place[:-1])), len(entry))
        starts = np.concatenate([np.arange(a, b, PIECE) for a, b in pairwise(starts)] + [starts[-1:]])
        sizes, docs = np.diff(np.append(entry, len(order))), np.add.reduceat(docs, entry)
        for low in range(0, len(starts) - 1, 1024):
            bounds = starts[low : low + 1025]
            a, b = bounds[0], bounds[-1]
            held = np.append(entry, len(order))[bounds]
            lists = lambda values, bounds: pa.ListArray.from_arrays(pa.array(bounds - bounds[0], pa.int32()), values)
            heads = entry[bounds[:-1]]
            yield pa.record_batch({
                "shard": pa.array(shard[heads], pa.int32()), "lang": pa.array([langs[k] for k in group[heads]], pa.string()),
                "first": names.take(pa.array(term[heads])), "terms": lists(names.take(pa.array(term[entry[a:b]])), bounds),
                "docs": lists(pa.array(docs[a:b]), bounds), "sizes": lists(pa.array(sizes[a:b]), bounds),
                "sources": lists(sources.take(pa.array(group[held[0] : held[-1]])), held), "counts": lists(pa.array(counts[held[0] : held[-1]]), held),
            })


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = Block()
    for batch in slices(batches, "text"):
        block.add(batch)
        if block.size > BLOCK_POSTINGS:
            yield from block.run()
            block = Block()
    if block.groups:
        yield from block.run()


def merge_runs(pieces: Iterable[tuple[tuple, Iterator[tuple]]]) -> Iterator[tuple]:
    """Merge sorted pieces of runs, given in the order of their first keys, into one sorted stream.

    A piece is its first key and an iterator over entries ``(key, ...)``. The heap only
    holds pieces that overlap.
    """
    heap = []
    for number, (start, entries) in enumerate(chain(pieces, [(None, iter(()))])):
        while heap and (start is None or heap[0][0] < start):
            _, place, top, rest = heap[0]
            yield top
            following = next(rest, None)
            if following is None:
                heappop(heap)
            else:
                heapreplace(heap, (following[0], place, following, rest))
        if start is not None:
            heappush(heap, (start, number, next(entries), entries))


def _entries(shard: int, lang: str, terms: list, docs: list, sizes: list, sources: list, counts: list) -> Iterator[tuple]:
    start = 0
    for term, in_docs, size in zip(terms, docs, sizes, strict=True):
        yield (shard, lang, term), in_docs, sources[start : start + size], counts[start : start + size]
        start += size


def _lists(column: pa.ListArray) -> list[list]:
    """A column of lists as Python lists; equal strings are one object."""
    flat, bounds = column.flatten(), column.offsets.to_numpy()
    if pa.types.is_string(flat.type):
        coded = flat.dictionary_encode()
        flat = np.array(coded.dictionary.to_pylist(), object)[coded.indices.to_numpy()]
    items = (flat if isinstance(flat, np.ndarray) else flat.to_numpy()).tolist()
    return [items[a:b] for a, b in pairwise((bounds - bounds[0]).tolist())]


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            shard, lang, first, *lists = batch.slice(start, 256).columns
            keys = zip(shard.to_pylist(), lang.to_pylist(), first.to_pylist(), strict=True)
            for key, *own in zip(keys, *map(_lists, lists), strict=True):
                yield key, _entries(*key[:2], *own)


def _frequencies(least_docs: int):
    """The frequencies of the terms that enough documents of a language hold: ``fresh`` is 1 once for each term."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for (_, lang, term), entries in groupby(merge_runs(_pieces(batches)), key=itemgetter(0)):
            found = list(entries)
            if term and sum(entry[1] for entry in found) < least_docs:
                continue
            sums: dict[str, int] = {}
            for *_, sources, counts in found:
                for source, count in zip(sources, counts, strict=True):
                    sums[source] = sums.get(source, 0) + count
            total, fresh = sum(sums.values()), int(term != "")
            for source, count in sums.items():
                out.append((lang, source, term, count, total, fresh))
                fresh = 0
            if len(out) >= BATCH:
                yield _rows(out)
                out = []
        if out:
            yield _rows(out)

    return work


def _rows(out: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 3 + [pa.int64()] * 3
    columns = [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)]
    return pa.record_batch(columns, names=["lang", "source", "term", "n", "lang_n", "fresh"])


def term_frequencies(docs: DataFrame, least_docs: int = 30) -> DataFrame:
    """Count each language's terms in each of its sources.

    One row per (lang, source, term) with at least one occurrence: ``n``, the
    occurrences, ``lang_n``, those in the whole language, and ``fresh``, 1 in one row of
    each (lang, term). Terms in fewer than ``least_docs`` documents of a language are left
    out. Every (lang, source) also has one row with an empty term and ``n`` 0.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    runs = map_batches(docs.select(text("text"), text("lang"), text("source")), _index, RUNS)
    dealt = runs.repartition("shard").sortWithinPartitions("shard", "lang", "first")
    return map_batches(dealt, _frequencies(least_docs), "lang string, source string, term string, n long, lang_n long, fresh long")


def whole_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows sorted by ``lang`` and ``term`` anew, so that all rows of a term are in one batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        lang, term = batch.column("lang"), batch.column("term")
        start = pc.index(pc.and_(pc.equal(lang, lang[-1]), pc.equal(term, term[-1])), True).as_py()
        if start:
            yield pa.concat_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.concat_batches(held)


def _corrections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For sources ``a`` and ``b`` of a language, what terms of both add to the smaller chances.

    ``floor``, the chance of a term that a source lacks, is not larger for ``a``.
    """
    for batch in whole_terms(batches):
        lang = batch.column("lang").dictionary_encode().indices.to_numpy()
        for low, high in pairwise([0, *(np.flatnonzero(np.diff(lang)) + 1).tolist(), len(batch)]):
            part = batch.slice(low, high - low)
            coded, terms = part.column("source").dictionary_encode(), part.column("term").dictionary_encode().indices.to_numpy()
            source, names = coded.indices.to_numpy(), coded.dictionary.to_pylist()
            chance, floor = part.column("p").to_numpy(), np.zeros(len(names), np.int64)
            floor[source] = part.column("floor").to_numpy()
            order = sorted(range(len(names)), key=lambda k: (floor[k], names[k]))
            place = np.argsort(order)
            source, floor, names = place[source], floor[order], [names[k] for k in order]
            sums = np.zeros((len(names), len(names)), np.int64)
            step = max(1, CELLS // len(names))
            for first in range(0, int(terms.max()) + 1, step):
                own = (terms >= first) & (terms < first + step)
                held = np.zeros((min(step, int(terms.max()) + 1 - first), len(names)), np.int64)
                filled = np.broadcast_to(floor, held.shape).copy()
                held[terms[own] - first, source[own]] = filled[terms[own] - first, source[own]] = chance[own]
                for a in range(len(names) - 1):
                    has = held[:, a] > 0
                    mine = held[has, a, None]
                    sums[a, a + 1 :] += (np.minimum(mine, filled[has, a + 1 :]) - np.minimum(mine, floor[a + 1 :])).sum(axis=0)
            a, b = np.nonzero(sums)
            name = pa.array(names, pa.string())
            yield pa.record_batch({
                "lang": pa.array([part.column("lang")[0].as_py()] * len(a), pa.string()),
                "source": name.take(pa.array(a)), "other": name.take(pa.array(b)), "more": pa.array(sums[a, b]),
            })


def _chance(count: str) -> str:
    """The smoothed chance of a term with ``count`` occurrences among ``total``, in units of 1e-9, rounded down, plus 1."""
    return f"1 + coalesce(({UNIT} * (cast({count} as decimal(19, 0)) + smooth)) div nullif(total + smooth * terms, 0), 0)"


def source_distances(scored: DataFrame, sources: DataFrame) -> DataFrame:
    """The distance of every two sources of a language, once in each direction: ``(lang, source, item, value)``."""
    sums = scored.groupBy("lang", "source").agg(F.sum("p").alias("sum"), F.count("*").alias("used"))
    whole = F.coalesce("sum", F.lit(0)) + (F.col("terms") - F.coalesce("used", F.lit(0))) * F.col("floor")
    own = sources.join(sums, ["lang", "source"], "left").select(
        "lang", "source", "floor", whole.alias("whole"), F.coalesce("used", F.lit(0)).alias("used"), "terms"
    )
    other = own.select("lang", F.col("source").alias("other"), F.col("floor").alias("other_floor"), F.col("whole").alias("other_whole"))
    pairs = own.join(other, "lang").where("struct(floor, source) < struct(other_floor, other)")

    # The smaller chances if the other source had none of the source's terms, from running sums over the source's chances.
    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    chances = scored.groupBy("lang", "source", F.col("p").alias("at")).agg(F.count("*").alias("n"))
    chances = chances.select("lang", "source", "at", "n", none("string", "other"), none("long", "both"), none("long", "used"), none("long", "rest"))
    rest = (F.col("terms") - F.col("used")) * F.col("floor")
    asked = pairs.select(
        "lang", "source", F.col("other_floor").alias("at"), F.lit(0).cast("long").alias("n"), "other",
        (F.col("whole") + F.col("other_whole")).alias("both"), "used", rest.alias("rest"),
    )
    upto = Window.partitionBy("lang", "source").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    least = F.sum(F.col("n") * F.col("at")).over(upto) + F.col("at") * (F.col("used") - F.sum("n").over(upto)) + F.col("rest")
    apart = chances.union(asked).withColumn("least", least).where("other is not null")

    shared = scored.select("lang", "source", "term", "p", "floor").repartition("lang", "term").sortWithinPartitions("lang", "term")
    more = map_batches(shared, _corrections, "lang string, source string, other string, more long")
    more = more.groupBy("lang", "source", "other").agg(F.sum("more").alias("more"))
    value = F.col("both") - 2 * (F.col("least") + F.coalesce("more", F.lit(0)))
    found = apart.join(more, ["lang", "source", "other"], "left").select("lang", "source", "other", value.alias("value"))
    both_ways = F.explode(F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item"))))
    return found.select("lang", both_ways.alias("x"), "value").select("lang", "x.source", "x.item", "value")


def audit_sources(docs: DataFrame, least_docs: int = 30, smooth: int = 5, top: int = 50) -> DataFrame:
    """Compare the word use of every source with the other sources of its language.

    ``docs`` has ``text``, ``lang`` and ``source``, null counting as empty; other columns are
    ignored. A term is a run of letters, those from A to Z in lower case. A source's
    chance of a term is ``1 + floor(1e9 * (n + smooth) / (all + smooth * terms))``, in
    whole numbers, over the terms in at least ``least_docs`` documents of the language.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``. Part ``pair`` has a row
    for every other source ``item`` of the language, its ``value`` being the sum of
    differences over all terms. Part ``term`` lists the ``top`` terms that the source uses
    more than its language does, by difference. Ranks start at 1 for the largest value;
    ties go by ``item``. Rows that repeat count each time, and an empty table gives no rows.
    """
    counts = keep(term_frequencies(docs, least_docs))
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("fresh").alias("fresh"))
    lang = Window.partitionBy("lang")
    sources = sources.select(
        "lang", "source", F.sum("fresh").over(lang).alias("terms"), F.lit(smooth).alias("smooth"),
        F.col("total").cast("decimal(19, 0)").alias("total"), F.sum("total").over(lang).cast("decimal(19, 0)").alias("lang_total"),
    )
    sources = keep(sources.withColumn("floor", F.expr(_chance("0"))))
    used = counts.where("n > 0").join(sources, ["lang", "source"])
    used = used.withColumns({"p": F.expr(_chance("n")), "q": F.expr(_chance("lang_n").replace("total", "lang_total"))})
    scored = keep(used.select("lang", "source", "term", "p", "q", "floor"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    terms = scored.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    terms = terms.withColumn("rank", rank).where(F.col("rank") <= top)
    pairs = source_distances(scored, sources).withColumn("rank", rank)
    return pairs.select(*columns("pair")).union(terms.select(*columns("term")))
