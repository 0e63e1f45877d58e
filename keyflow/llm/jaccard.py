"""Similarity join of texts on their word shingles, by heavy and light sets.

Small sets enumerate subsets: two sets of similarity ``t`` share two of their
``n - ceil(t * n) + 2`` rarest shingles, so every pair of those is posted. "Rare"
comes from a table of hashed counts over all texts; any fixed order is valid there.

Large sets have too many such pairs and go to inverted lists. A list for a single
shingle would grow with the corpus, since unrelated texts share passages and common
phrases. So each list stands for a group of shingles, the smallest ones under a few
random orders. Two sets of similarity ``t`` agree on a group of ``g`` with a chance
of ``t ** g``, and there are so many groups that similar sets miss each other in all
of them less often than once in 10**11 pairs. A cost estimate sets the boundary
between small and large.

Sets in a list aren't compared pair by pair. Each is compared with the list's
most central set, and then only sets that are still in different groups meet, in
blocks of bounded size. The groups that result are the same as from all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import components, group_bounds, joined_groups, keep, likely, map_batches
from keyflow.llm.words import hash_words, mix, ngram_hashes, slices, split_words

BUCKET_BITS = 19
#: A block of sets to compare holds about so many shingles on each side, and a set counts as this many more.
BLOCK_SHINGLES, SET_COST = 200_000, 200
LARGEST_SMALL_SET = 64
#: Shingles in a group, and how often two sets at the threshold may miss each other in all groups.
GROUP, MISS = 5, 1e-11
PAIR_SALT = np.uint64(0x5851F42D4C957F2D)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted. A text of fewer words is one shingle; one without words has none."""
    words, offsets = split_words(texts)
    hashes = hash_words(words)
    grams = ngram_hashes(hashes, size)
    out = []
    for start, end in pairwise(offsets.tolist()):
        own = grams[start : end - size + 1].copy() if end - start >= size else ngram_hashes(hashes[start:end], max(1, end - start))
        own.sort()
        out.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return out


def least_overlap(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of ``n`` must share with any set that is similar enough."""
    return -(-n * percent // 100)


def _measure(size: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), size)
            for own in sets:
                tally[own >> np.uint64(64 - BUCKET_BITS)] += 1
            digests = np.array([int(mix(own).sum()) for own in sets], np.uint64).view(np.int64)
            yield pa.record_batch({
                "bucket": pa.nulls(len(sets), pa.int32()), "doc_id": batch.column("doc_id"),
                "n": pa.array([len(own) for own in sets], pa.int64()), "digest": pa.array(digests),
            })
        full = np.flatnonzero(tally)
        for part in np.array_split(full, len(full) // 50_000 + 1):
            yield pa.record_batch({
                "bucket": pa.array(part, pa.int32()), "doc_id": pa.nulls(len(part), pa.int64()),
                "n": pa.array(tally[part]), "digest": pa.nulls(len(part), pa.int64()),
            })

    return work


def group_count(percent: int) -> int:
    """How many groups of shingles a large set needs so that it meets every similar one."""
    return int(np.ceil(np.log(MISS) / np.log1p(-min(percent / 100, 0.999) ** GROUP)))


def boundary(sizes: dict[int, int], percent: int) -> int:
    """The size up to which posting pairs of rare shingles takes fewer rows than posting groups.

    ``sizes`` counts the small sets of each size. Sets just below the boundary post both.
    """
    n = np.arange(LARGEST_SMALL_SET + 1)
    rare = n - least_overlap(n, percent)
    count = np.array([sizes.get(int(k), 0) for k in n], float)
    pairs, groups = np.cumsum(count * (rare + 2) * (rare + 1) / 2), np.cumsum(count) * group_count(percent)
    both = np.array([count[least_overlap(int(b) + 1, percent) : b + 1].sum() for b in n]) * group_count(percent)
    return int(np.argmin(pairs - groups + both))


def smallest(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest product of the 32-bit ``values`` with each factor, modulo 2**32."""
    out = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), 64):
        np.minimum(out, (values[start : start + 64, None] * factors).min(axis=0), out=out)
    return out


def _post(size: int, percent: int, order: np.ndarray, weight: np.ndarray, light: int, group_rows: int):
    groups = group_count(percent)
    factors = (mix(np.arange(1, groups * GROUP + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    back = np.array([pow(int(f), -1, 1 << 32) for f in factors], np.uint32)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift, rest = np.uint64(64 - BUCKET_BITS), np.uint64((1 << (64 - BUCKET_BITS)) - 1)
        by_rank, usual = np.sort(weight), 2 * int(weight.mean())
        done = set()
        for batch in slices(batches, "text"):
            keys, nodes, centres, salts = [], [], [], []
            for own in shingle_sets(batch.column("text"), size):
                n, node = len(own), int(mix(own).sum())
                if n < 2 or node in done:
                    continue  # a set of one is only similar to equal sets, and those count as one
                done.add(node)
                buckets = own >> shift
                post, held = [], []
                if n <= light:
                    ranked = np.sort((order[buckets] << shift) | (own & rest))[: n - least_overlap(n, percent) + 2]
                    first, second = np.triu_indices(len(ranked), 1)
                    post.append(mix(ranked[first] * PAIR_SALT + ranked[second]))
                    held.append(by_rank[(ranked[first] >> shift).astype(np.int64)])
                if n >= least_overlap(light + 1, percent):
                    least = smallest((own >> np.uint64(32)).astype(np.uint32), factors)
                    key = np.arange(groups, dtype=np.uint64)
                    for part in least.reshape(GROUP, groups).astype(np.uint64):
                        key = mix(key * PAIR_SALT + part)
                    post.append(key)
                    held.append(weight[(least * back) >> np.uint32(32 - BUCKET_BITS)].reshape(GROUP, groups).min(axis=0))
                post = np.concatenate(post)
                spread = np.maximum(np.concatenate(held) - usual, 0) // group_rows + 1
                keys.append(post)
                nodes.append(np.full(len(post), node, np.uint64))
                centres.append(np.full(len(post), -int(1000 * weight[buckets].mean()), np.int64))
                salts.append(np.where(spread > 1, (node >> 1) % spread, -1).astype(np.int32))
            if keys:
                yield pa.record_batch({
                    "key": pa.array(np.concatenate(keys).view(np.int64)), "salt": pa.array(np.concatenate(salts)),
                    "centre": pa.array(np.concatenate(centres)), "digest": pa.array(np.concatenate(nodes).view(np.int64)),
                })

    return work


def _sets(size: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [own.tobytes() for own in shingle_sets(batch.column("text"), size)]
            yield pa.record_batch({"node": batch.column("doc_id"), "shingles": pa.array(sets, pa.binary())})

    return work


def linked(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """For each set of a block, the first set of its group, where only left and right sets are compared."""
    sizes = np.array([len(own) for own in sets])
    owner, flat = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    values, place, times = np.unique(flat, return_inverse=True, return_counts=True)
    shared = times[place] > 1
    columns = np.cumsum(times > 1) - 1
    owner, place = owner[shared], columns[place[shared]]
    overlap = np.zeros((left.sum(), right.sum()), np.float32)
    by_place = np.argsort(place, kind="stable")
    owner, place = owner[by_place], place[by_place]
    width = 4096
    for low in range(0, int((times > 1).sum()), width):
        a, b = np.searchsorted(place, (low, low + width))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], place[a:b] - low] = 1
        overlap += held[left] @ held[right].T
    union = sizes[left][:, None] + sizes[right][None, :] - overlap
    near = 100 * overlap.astype(np.float64) >= percent * union
    i, j = np.nonzero(near)
    return joined_groups(len(sets), np.flatnonzero(left)[i], np.flatnonzero(right)[j])


def _compare(percent: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
            side = np.array([x[0] for x in rows])
            sets = [np.frombuffer(x[2], np.uint64) for x in rows]
            group = linked(sets, side == 1, side == 2, percent)
            moved = np.flatnonzero(group != np.arange(len(rows)))
            nodes = np.array([x[1] for x in rows], np.int64)
            return pa.record_batch({"a": pa.array(nodes[moved]), "b": pa.array(nodes[group[moved]])})

        block, rows = None, []
        for batch in batches:
            for *key, side, node, shingles in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if key != block and rows:
                    yield done(rows)
                    rows = []
                block = key
                rows.append((side, node, shingles))
        if rows:
            yield done(rows)

    return work


def _verify(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges ``(a, b)`` that join the similar sets of each block ``(centre, i, j)``, side 1 meeting side 2."""
    rows = blocks.join(sets, "node").select("centre", "i", "j", "side", "node", "shingles")
    rows = rows.repartition("centre", "i", "j").sortWithinPartitions("centre", "i", "j", "node")
    return map_batches(rows, _compare(percent), "a long, b long")


def _chunks(members: DataFrame, column: str, of: str) -> DataFrame:
    """Deal the members of each centre into as many chunks as their sizes ask for."""
    total = members.groupBy("centre").agg(F.ceil(F.sum(F.col("n") + SET_COST) / BLOCK_SHINGLES).alias(of))
    return members.join(total, "centre").withColumn(column, F.pmod(F.xxhash64("node"), of).cast("int"))


def _promising(members: DataFrame, percent: int) -> DataFrame:
    """Drop the members of a centre's lists whose size is too far from that of every other member."""
    sizes = members.groupBy(F.col("centre").alias("other"), F.col("n").alias("other_n")).agg(F.count("*").alias("times"))
    able = F.expr(f"(n != other_n or times > 1) and 100 * least(n, other_n) >= {percent} * greatest(n, other_n)")
    return members.join(sizes, (members["centre"] == sizes["other"]) & able, "left_semi")


def _first_blocks(members: DataFrame) -> DataFrame:
    """Each centre against all members of its lists."""
    dealt = _chunks(members.where("node != centre"), "j", "of").select("centre", F.lit(0).alias("i"), "j", F.lit(2).alias("side"), "node")
    own = dealt.select("centre", "i", "j", F.lit(1).alias("side"), F.col("centre").alias("node")).distinct()
    return dealt.union(own)


def _later_blocks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members that are still apart from their centre against all members of the same lists."""
    root = groups.withColumnRenamed("root", "own")
    members = members.join(root, "node", "left").withColumn("own", F.coalesce("own", "node"))
    of_centre = groups.select(F.col("node").alias("centre"), F.col("root").alias("middle"))
    members = keep(members.join(of_centre, "centre", "left").withColumn("middle", F.coalesce("middle", "centre")))
    apart = F.col("own") != F.col("middle")
    some = members.groupBy("centre").agg(F.count_if(apart).alias("apart"), F.count("*").alias("all"))
    members = members.join(some.where("apart > 0 and all > 1").select("centre"), "centre")
    right, left = _chunks(members, "j", "js"), _chunks(members.where(apart), "i", "is")
    left_of = left.groupBy("centre").agg(F.first("is").alias("is"))
    right_of = right.groupBy("centre").agg(F.first("js").alias("js"))
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count).cast("int") - 1))
    return (
        left.join(right_of, "centre").select("centre", "i", each("js").alias("j"), F.lit(1).alias("side"), "node")
        .union(right.join(left_of, "centre").select("centre", each("is").alias("i"), "j", F.lit(2).alias("side"), "node"))
    )


def similar_texts(docs: DataFrame, size: int = 5, percent: int = 75, group_rows: int = 1_000_000) -> DataFrame:
    """Group texts whose word shingles have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are ignored. The
    result has one row per input row: ``doc_id``, ``n_shingles`` (distinct shingles of
    ``size`` words; a shorter text is one shingle) and ``component_id``, the smallest
    ``doc_id`` that is reachable over similar pairs. Null, empty and blank texts have no
    shingles and stand alone. Rows that share a ``doc_id`` count as one document. Lists
    of over about ``group_rows`` members are split before their centre is sought.
    Shingles are held as 64-bit hashes. Two large sets at the threshold miss each other
    about once in 10**11 pairs, see above; pairs that meet are compared exactly.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measured = keep(map_batches(docs, _measure(size), "bucket int, doc_id long, n long, digest long"))
    texts = measured.where("bucket is null").select("doc_id", "n", "digest")
    counts = measured.where("bucket is not null").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    tally = np.zeros(1 << BUCKET_BITS, np.int64)
    tally[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    order = np.empty(len(tally), np.uint64)
    order[np.argsort(tally, kind="stable")] = np.arange(len(tally), dtype=np.uint64)
    sizes = {r["n"]: r["count"] for r in texts.where(f"n <= {LARGEST_SMALL_SET}").groupBy("n").count().collect()}
    light = boundary(sizes, percent)

    posted = map_batches(
        docs, _post(size, percent, order, tally, light, group_rows), "key long, salt int, centre long, digest long"
    )
    lists = group_bounds(posted.select("key", "salt", F.struct("centre", "digest").alias("own")), "key", "own")
    pairs = lists.select("own.digest", F.col("first.digest").alias("middle")).distinct()

    classes = texts.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("n").alias("n"))
    middles = classes.select(F.col("digest").alias("middle"), F.col("node").alias("centre"))
    members = pairs.join(classes, "digest").join(middles, "middle").select("centre", "node", "n")
    members = keep(_promising(keep(members), percent))
    wanted = members.select("node").union(members.select("centre")).distinct()
    rows = likely(docs.where("doc_id is not null"), wanted, "doc_id").join(wanted.toDF("doc_id"), "doc_id", "left_semi")
    sets = keep(map_batches(rows, _sets(size), "node long, shingles binary"))

    links = keep(_verify(_first_blocks(members), sets, percent))
    later = _verify(_later_blocks(members, components(links)), sets, percent)
    groups = components(links.union(later))
    return (
        texts.join(classes.select("digest", "node"), "digest", "left").join(groups, "node", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "node", "doc_id").alias("component_id"))
    )
