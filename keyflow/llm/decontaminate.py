"""Benchmark passages inside training texts, found by winnowing.

Of all runs of a few words inside a window, the one with the smallest hash is the
window's fingerprint. Equal windows have equal fingerprints, and neighbouring windows
mostly share theirs, so a text needs few of them. Documents and benchmark items are
joined on fingerprints. Each hit is then extended to the windows around it, which count
if the benchmark has the same whole window. No shared window can be missed.

Everything here is a column expression; texts stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.config import new_run_dir

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What lies between words: all of ASCII but digits and small letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _over_runs(table: DataFrame, source: str, target: str, size: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``target``: for each run of ``size`` values of ``source``, all of them combined. Overlapping halves are joined."""
    table, width = table.withColumn(target, F.col(source)), 1
    while width < size:
        step = min(width, size - width)
        count = F.greatest(F.size(target) - step, F.lit(0))
        pairs = F.zip_with(F.slice(target, 1, count), F.slice(target, 1 + step, count), combine)
        table, width = table.withColumn(target, pairs), width + step
    return table


def _windows(texts: DataFrame, sizes: list[int], gram: int) -> DataFrame:
    """Add ``n_words`` and, for each window size, the fingerprint and the content of every window, as hashes."""
    words = F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), CAPITALS, SMALL), BETWEEN), "")
    texts = texts.withColumn("words", words).withColumn("n_words", F.size("words").cast("long"))
    texts = texts.withColumn("words", F.transform("words", lambda word: F.xxhash64(word)))
    for size in sizes:
        short = min(gram, size)
        texts = _over_runs(texts, "words", f"gram{size}", short, lambda a, b: F.xxhash64(a, b))
        texts = _over_runs(texts, f"gram{size}", f"print{size}", size - short + 1, lambda a, b: F.least(a, b))
    return texts


def _prints(sizes: list[int]) -> Column:
    """Every distinct fingerprint of a text with its window size, and the text's own digest under size 0."""
    sized = lambda size, values: F.transform(values, lambda x: F.struct(F.lit(size).alias("size"), x.alias("print")))
    own = [sized(size, F.array_distinct(f"print{size}")) for size in sizes]
    return F.inline(F.concat(sized(0, F.array("digest")), *own))


def _placed(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """One row ``(size, at, print, content)`` for every window, beside the other columns of its text."""
    columns = [name for name in texts.columns if name != "words" and not name.startswith(("gram", "print"))]
    for size in sizes:
        texts = _over_runs(texts, "words", f"content{size}", size, lambda a, b: F.xxhash64(a, b))

    def placed(size: int) -> Column:
        both = F.arrays_zip(F.col(f"print{size}").alias("print"), F.col(f"content{size}").alias("content"))
        return F.transform(both, lambda x, at: F.struct(F.lit(size).alias("size"), at.alias("at"), x["print"].alias("print"), x["content"].alias("content")))

    return texts.select(*columns, F.inline(F.concat(*map(placed, sizes))))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 5) -> DataFrame:
    """Find the benchmark items of which a text holds ``span`` words in a row.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns
    are ignored. Words are runs of digits, letters and characters beyond ASCII, compared
    without regard to the case of A to Z. An item of fewer than ``span`` words must occur
    whole. One row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside a shared
    window) and ``items``, the sorted ids of those items as text. Null texts have no words,
    and null ids of items are written as empty text. Items that share an id count as one.
    Words are compared as 64-bit hashes.

    All texts are read once for their fingerprints, and those with a hit a second time to
    extend it. The driver receives the window sizes in use, ``span`` at most.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "decontaminate")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text, no_items = F.col("text").cast("string").alias("text"), F.array().cast("array<string>")
    docs = docs.select("doc_id", text, F.xxhash64("text").alias("digest"))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), text)
    own_size = F.least("n_words", F.lit(span)).cast("int").alias("own_size")
    sizes = sorted(r[0] for r in _windows(items, [], gram).where("n_words > 0").select(own_size).distinct().collect())
    if not sizes:
        return _windows(docs, [], gram).select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), no_items.alias("items"))
    held = _placed(_windows(items, sizes, gram).withColumn("own_size", own_size), sizes).where("size = own_size")
    held = written(held.groupBy("size", "print", "content").agg(F.collect_set("item").alias("items")), "items")

    known = held.select("size", "print", F.lit(True).alias("known")).distinct()
    prints = _windows(docs, sizes, gram).select("doc_id", "digest", "n_words", _prints(sizes))
    prints = written(prints.join(known, ["size", "print"], "left").where("size = 0 or known").drop("print", "known"), "prints")

    same = lambda a, b: a["doc_id"].eqNullSafe(b["_id"]) & (a["digest"] == b["_digest"])
    renamed = {"doc_id": "_id", "digest": "_digest"}
    hit = prints.where("size > 0").select("doc_id", "digest").distinct().withColumnsRenamed(renamed)
    places = _placed(_windows(docs.join(hit, same(docs, hit), "left_semi"), sizes, gram), sizes)
    places = written(places.join(held, ["size", "print", "content"]).select("doc_id", "digest", "at", "size", "items"), "places")

    covered = places.groupBy("doc_id", "digest", "at").agg((F.col("at") + F.max("size")).alias("end"))
    before = Window.partitionBy("doc_id", "digest").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("at", F.max("end").over(before))
    covered = covered.withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy("doc_id", "digest").agg(F.sum("fresh").alias("n_hit"))
    lists = places.select("doc_id", "digest", "items").distinct().select("doc_id", "digest", F.explode("items").alias("item"))
    lists = lists.groupBy("doc_id", "digest").agg(F.sort_array(F.collect_set("item")).alias("items"))

    found = prints.where("size = 0")
    for part in (covered.withColumnsRenamed(renamed), lists.withColumnsRenamed(renamed)):
        found = found.join(part, same(found, part), "left").drop("_id", "_digest")
    return found.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", no_items).alias("items"))
