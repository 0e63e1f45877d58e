"""Passages that repeat across documents, by hashes of chosen places.

Of each stretch of words that is long enough to count as a repeat, the hash of a few
words is kept: the lowest one inside it. Equal passages choose equal hashes, whatever
surrounds them. Hashes that no other document has are dropped, which leaves a small part
of the corpus. There, every stretch whose lowest hash is shared is hashed as a whole and
grouped with its equals, and shared stretches that overlap or touch join into the longest
repeated spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import group_bounds, keep, likely, map_batches
from keyflow.llm.words import hash_words, ngram_hashes, slices, split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values that start at each position."""
    if len(values) < width:
        return values[:0]
    low, reach = values, 1
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def _anchors(hashes: np.ndarray, min_words: int, opening: int) -> np.ndarray:
    """For each start of ``min_words`` words, the lowest hash of ``opening`` words inside them."""
    return lowest_within(ngram_hashes(hashes, opening), min_words - opening + 1)


def _keep_suffixes(min_words: int, opening: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, offsets = split_words(batch.column("text"))
            hashes = hash_words(words)
            own = [np.unique(_anchors(hashes[a:b], min_words, opening)) for a, b in pairwise(offsets.tolist())]
            rows = np.repeat(np.arange(len(own)), [len(x) for x in own])
            yield pa.record_batch({
                "anchor": pa.array(np.concatenate(own).view(np.int64)), "doc_id": batch.column("doc_id").take(pa.array(rows)),
            })

    return work


def _extend(min_words: int, opening: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, offsets = split_words(batch.column("text"))
            hashes = hash_words(words)
            out = []
            for row, (a, b) in enumerate(pairwise(offsets.tolist())):
                matched = batch.column("matched")[row].values
                anchors = matched.field("anchor").to_numpy().view(np.uint64)
                order = np.argsort(anchors)
                own = _anchors(hashes[a:b], min_words, opening)
                place = order[np.searchsorted(anchors, own, sorter=order).clip(max=len(order) - 1)]
                start = np.flatnonzero(anchors[place] == own)
                spread = matched.field("spread").to_numpy()[place[start]]
                passage = ngram_hashes(hashes[a:b], min_words)[start]
                fresh = np.ones(len(start), bool)  # a word said again and again gives one row
                fresh[1:] = (passage[1:] != passage[:-1]) | (np.diff(start) > 1)
                begin = np.flatnonzero(fresh)
                run = np.diff(np.append(begin, len(start)))
                out.append((np.full(len(begin), row), passage[begin], start[begin], run, spread[begin]))
            rows, passage, start, run, spread = (np.concatenate(x) for x in zip(*out, strict=True))
            ids = batch.column("doc_id").take(pa.array(rows))
            salt = np.where(spread > 1, np.abs(ids.to_numpy()) % np.maximum(spread, 1), -1)
            yield pa.record_batch({
                "passage": pa.array(passage.view(np.int64)), "salt": pa.array(salt, pa.int32()), "doc_id": ids,
                "start": pa.array(start, pa.int32()), "run": pa.array(run, pa.int32()),
            })

    return work


def repeated_passages(
    docs: DataFrame, min_words: int = 50, opening: int = 15, group_rows: int = 1_000_000
) -> DataFrame:
    """Find the passages of ``min_words`` or more words that two or more documents share.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are ignored. Words
    are compared with A-Z in lower case, and white space doesn't count. One row per
    span: ``doc_id``, ``start_word`` and ``end_word`` (counted from 0, end excluded),
    ``n_words``, ``first_doc_id`` (the smallest ``doc_id`` that holds a part of it) and
    ``is_first``, true where that is this document. Spans of one document with equal
    ``is_first`` never touch. Repeats within one document alone don't count, and rows
    that share a ``doc_id`` are one document. Null and short texts, and null ids, have
    no rows. ``opening`` is the number of words in a chosen place's hash. Passages in over
    ``group_rows`` documents are sorted in parts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.where("doc_id is not null and text is not null")
    kept = map_batches(docs, _keep_suffixes(min_words, opening), "anchor long, doc_id long")
    shared = (
        kept.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
        .where("low < high").select("anchor", (F.floor(F.col("n") / group_rows) + 1).cast("int").alias("spread"))
    )
    matched = kept.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "spread")).alias("matched"))
    matched = keep(matched)
    near = likely(docs, matched.select("doc_id"), "doc_id").join(matched.hint("shuffle_hash"), "doc_id")
    starts = map_batches(near, _extend(min_words, opening), "passage long, salt int, doc_id long, start int, run int")
    found = group_bounds(starts, "passage", "doc_id").select(
        "doc_id", "start", (F.col("start") + F.col("run") + min_words - 1).alias("end"), "first",
        (F.col("first") == F.col("doc_id")).alias("is_first"),
    )
    order = Window.partitionBy("doc_id", "is_first").orderBy("start")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.withColumn("apart", F.when(F.col("start") <= before, 0).otherwise(1))
    return (
        apart.withColumn("span", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "is_first", "span")
        .agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("first").alias("first_doc_id"))
        .selectExpr("doc_id", "start_word", "end_word", "end_word - start_word as n_words", "first_doc_id", "is_first")
    )


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without its words from start to end of each span, and without the white space after them."""
    bounds = [word.start() for word in WORD.finditer(text)] + [len(text)]
    out, done = [], 0
    for start, end in sorted(spans):
        out.append(text[done : bounds[start]])
        done = bounds[end]
    return "".join([*out, text[done:]])


#: The column that carries a text's spans to where they are cut.
CUTS = "_spans_to_cut"


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts = [
            text if spans is None or text is None else without_spans(text, [(x["start_word"], x["end_word"]) for x in spans])
            for text, spans in zip(batch.column("text").to_pylist(), batch.column(CUTS).to_pylist(), strict=True)
        ]
        place = batch.schema.get_field_index("text")
        yield batch.set_column(place, "text", pa.array(texts, batch.schema.field(place).type)).drop_columns([CUTS])


def drop_repeats(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Cut from each text the spans that a document with a smaller id has too, and keep all rows and columns.

    ``spans`` comes from ``repeated_passages``. A column ``n_chars``, where there is one,
    counts the new text. A text that is cut altogether becomes empty.
    """
    later = spans.where("not is_first").groupBy(F.col("doc_id").alias("cut_id"))
    later = later.agg(F.collect_list(F.struct("start_word", "end_word")).alias(CUTS))
    joined = docs.join(later, docs["doc_id"] == later["cut_id"], "left").select(*(docs[c] for c in docs.columns), CUTS)
    schema = docs.schema
    touched = joined.where(f"{CUTS} is not null")
    cut = map_batches(touched, _cut, schema)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(schema["n_chars"].dataType))
    return joined.where(f"{CUTS} is null").drop(CUTS).unionByName(cut)
