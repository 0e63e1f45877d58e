"""Sampled SentencePiece segmentations, reproducible and lossless.

All ways to cut a word into vocabulary pieces form a lattice. A forward pass sums
the weight of every way to reach each position; walking back from the end and
drawing each last piece in proportion to those sums gives an exact sample. The
draws depend only on the row's key and the place in its text, so a rerun or another
partitioning gives the same pieces.

Words are worked on many at a time: the forward pass runs over distinct words, and
each step back draws a piece for every word. Chances are whole numbers, so rounding
doesn't depend on which words happen to share a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import map_batches
from keyflow.llm.words import BASE, INVERSE, mix, powers, slices

SPACE = 0x20
#: In longer runs without a space, the sums are rescaled every so many bytes and so stay in range.
STRETCH = 32
#: Texts are worked on in parts of about so many bytes: a part takes some hundred times its size in memory.
PART_BYTES = 1 << 20
BYTE_WEIGHT = 1e-5


@dataclass
class Vocabulary:
    """Pieces by id, with spaces as themselves, and all their beginnings by hash."""

    pieces: pa.Array
    weights: np.ndarray
    byte_ids: np.ndarray
    hashes: np.ndarray
    ids: np.ndarray
    #: The same for the first one and two bytes, by their value: the id, -1 for a mere beginning, -2 for neither.
    openings: tuple[np.ndarray, np.ndarray]


def substring_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors: bytes ``a`` to ``b`` have the hash ``(sums[b] - sums[a]) * factors[a]``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return sums, powers(INVERSE, len(data) + 1)


def load_vocabulary(model_file: str, sharpness: float = 1.0) -> Vocabulary:
    """Read a SentencePiece model that has byte pieces. A piece of rank ``r`` weighs ``1 / r``, to the power ``sharpness``.

    The scores of a byte-pair vocabulary are ranks and not probabilities, so weights
    follow Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    count = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(count)]
    plain = [i for i in range(count) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    byte_ids = np.full(256, -1, np.int32)
    pieces = [b""] * count
    for i in range(count):
        if model.is_byte(i):
            value = int(names[i][1:-1], 16)
            byte_ids[value], pieces[i] = i, bytes([value])
    if (byte_ids < 0).any():
        raise ValueError(f"{model_file} has no byte pieces, so it can't encode every text")
    beginnings: dict[bytes, int] = {}
    weights = np.zeros(count)
    for rank, i in enumerate(sorted(plain, key=lambda i: (-model.get_score(i), i)), 1):
        piece = pieces[i] = names[i].replace("▁", " ").encode()
        weights[i] = 1 / rank
        for end in range(1, len(piece)):
            beginnings.setdefault(piece[:end], -1)
        beginnings[piece] = i
    weights = weights**sharpness / (weights**sharpness).sum()
    weights[byte_ids] = BYTE_WEIGHT
    openings = np.full(256, -2, np.int32), np.full(65536, -2, np.int32)
    for start, i in beginnings.items():
        if len(start) <= 2:
            openings[len(start) - 1][int.from_bytes(start)] = i
    ends = np.cumsum([len(x) for x in beginnings])
    sums, factors = substring_hashes(np.frombuffer(b"".join(beginnings), np.uint8))
    starts = np.append(0, ends[:-1])
    hashes = (sums[ends] - sums[starts]) * factors[starts]
    order = np.argsort(hashes)
    ids = np.array(list(beginnings.values()), np.int32)[order]
    return Vocabulary(pa.array(pieces, pa.binary()), weights, byte_ids, hashes[order], ids, openings)


def _arcs(data: np.ndarray, starts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pieces inside the words that start at ``starts``: where each begins and ends, and its id."""
    stops = np.repeat(np.append(starts[1:], len(data)), np.diff(np.append(starts, len(data))))
    sums, factors = substring_hashes(data)
    alive = np.arange(len(data))
    begins, ends, ids = [], [], []
    length = 0
    while len(alive):
        length += 1
        alive = alive[alive + length <= stops[alive]]
        if length <= 2:
            value = data[alive].astype(np.int32)
            found = vocabulary.openings[length - 1][value if length == 1 else value * 256 + data[alive + 1]]
            known = found > -2
            alive, piece = alive[known], found[known]
        else:
            own = (sums[alive + length] - sums[alive]) * factors[alive]
            place = np.searchsorted(vocabulary.hashes, own).clip(max=len(vocabulary.hashes) - 1)
            known = vocabulary.hashes[place] == own
            alive, piece = alive[known], vocabulary.ids[place[known]]
        real = piece >= 0
        begins.append(alive[real])
        ends.append(alive[real] + length)
        ids.append(piece[real])
    begins, ends, ids = np.concatenate(begins), np.concatenate(ends), np.concatenate(ids)
    first = np.flatnonzero((data & 0xC0) != 0x80)  # characters without a piece of their own are spelt in bytes
    width = np.diff(np.append(first, len(data)))
    size = np.zeros(len(data), np.int64)
    size[first] = width
    spelt = np.ones(len(data), bool)
    spelt[begins[ends - begins == size[begins]]] = False
    alone = np.flatnonzero(np.repeat(spelt[first], width))
    return np.append(begins, alone), np.append(ends, alone + 1), np.append(ids, vocabulary.byte_ids[data[alone]])


def segment(data: np.ndarray, rows: np.ndarray, keys: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Sample pieces for texts that lie one after another in ``data`` and start at ``rows``: ids, and pieces per text."""
    space = data == SPACE
    cut = np.append(True, space[1:] & ~space[:-1])
    cut[rows[rows < len(data)]] = True
    starts = np.flatnonzero(cut)
    row = np.searchsorted(rows, starts, side="right") - 1
    state = mix(keys[row] + (starts - rows[row]).astype(np.uint64))
    parts = np.searchsorted(starts, np.arange(PART_BYTES, len(data), PART_BYTES)).tolist()
    chosen = []
    for low, high in pairwise([0, *parts, len(starts)]):
        if low < high:
            first, end = starts[low], starts[high] if high < len(starts) else len(data)
            chosen.append(_draw(data[first:end], starts[low:high] - first, state[low:high], vocabulary))
    chosen = np.concatenate(chosen)
    used = np.append(0, np.cumsum(chosen >= 0))
    return chosen[chosen >= 0], np.diff(used[np.append(rows, len(data))])


def _draw(data: np.ndarray, starts: np.ndarray, state: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Cut the words that begin at ``starts`` into pieces: for each byte the piece that begins there, or -1."""
    lengths = np.diff(np.append(starts, len(data)))
    bounds = np.append(starts, len(data)).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    coded = words.dictionary_encode()
    which = coded.indices.to_numpy()
    sizes = np.zeros(len(coded.dictionary), np.int64)
    sizes[which] = lengths
    own = np.append(0, np.cumsum(sizes))
    distinct = np.frombuffer(coded.dictionary.buffers()[2], np.uint8)[: own[-1]]

    begins, ends, ids = _arcs(distinct, own[:-1], vocabulary)
    word_start = np.repeat(own[:-1], sizes)
    base = word_start + np.repeat(np.arange(len(sizes)), sizes)  # a word of n bytes has n + 1 places
    inside = begins - word_start[begins]
    begins, ends = base[begins] + inside, base[begins] + inside + ends - begins
    weight = vocabulary.weights[ids]
    reach = np.zeros(own[-1] + len(sizes))
    reach[own[:-1] + np.arange(len(sizes))] = 1
    order = np.argsort(inside.astype(np.uint8 if sizes.max() < 256 else np.int64), kind="stable")
    steps = np.append(0, np.cumsum(np.bincount(inside)))
    powers_of_two, widest = np.zeros(len(reach), np.int64), np.arange((ends - begins).max() + 1)
    for step, (low, high) in enumerate(pairwise(steps)):
        if step and step % STRETCH == 0:
            long = np.flatnonzero(sizes > step)
            at = own[long] + long + step
            near = np.minimum(at[:, None] + widest, (own[long + 1] + long)[:, None])
            power = np.frexp(reach[near].max(axis=1))[1]
            reach[near] = np.ldexp(reach[near], -power[:, None])
            powers_of_two[at] = power
        arc = order[low:high]
        np.add.at(reach, ends[arc], reach[begins[arc]] * weight[arc])

    order = np.argsort(ends, kind="stable")  # runs of each length are in order already
    begins, ends, ids = begins[order], ends[order], ids[order]
    chance = reach[begins] * weight[order] / reach[ends]
    if sizes.max() > STRETCH:
        power = np.cumsum(powers_of_two)
        chance = np.ldexp(chance, power[begins] - power[ends])
    share = (chance * 2.0**32).astype(np.int64)
    total = np.cumsum(share)
    group = np.append(True, ends[1:] != ends[:-1])
    before = (total - share)[group][np.cumsum(group) - 1]
    bound = (ends << 32) + np.minimum(total - before, 1 << 32)
    last = np.append(group[1:], True)
    bound[last] = (ends[last] + 1) << 32

    seen = np.argsort(which)  # equal words together read the same memory
    word = which[seen]
    first, state, at = (own[:-1] + np.arange(len(sizes)))[word], state[seen], lengths[seen]
    at, shift = first + at, starts[seen] - first
    chosen = np.full(len(data), -1, np.int32)
    while len(at):
        arc = np.searchsorted(bound, (at << 32) + (state >> np.uint64(32)).astype(np.int64), side="right")
        at = begins[arc]
        chosen[at + shift] = ids[arc]
        more = np.flatnonzero(at > first)
        at, shift, first = at[more], shift[more], first[more]
        state = state[more] * np.uint64(BASE)
        state ^= state >> np.uint64(32)
    return chosen


def decode(ids: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> list[str]:
    """The texts that the pieces spell; the space that encoding puts before each text goes."""
    spelt = vocabulary.pieces.take(pa.array(ids))
    ends = np.frombuffer(spelt.buffers()[1], np.int32)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int32)
    data = spelt.buffers()[2].to_pybytes() if len(ids) else b""
    bounds = ends[np.append(0, np.cumsum(counts))].tolist()
    return [data[a + 1 : b].decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _encode(vocabulary: Vocabulary, seed: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", PART_BYTES):
            texts = batch.column("text").to_pylist()
            spaced = [b" " + text.encode() if text else b"" for text in texts]
            rows = np.append(0, np.cumsum([len(x) for x in spaced]))[:-1]
            data = np.frombuffer(b"".join(spaced), np.uint8)
            keys = mix(batch.column("_key").to_numpy().view(np.uint64) + np.uint64(seed))
            ids, counts = segment(data, rows, keys, vocabulary) if len(data) else (np.empty(0, np.int32), np.zeros(len(rows), int))
            back = decode(ids, counts, vocabulary)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids, pa.int32()))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "piece_ids": lists, "n_pieces": pa.array(counts, pa.int64()),
                "lossless": pa.array([a == (b or "") for a, b in zip(back, texts, strict=True)]),
            })

    return work


def sample_pieces(docs: DataFrame, model_file: str, seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """Encode each text as a sampled sequence of SentencePiece ids and check that it decodes to the same text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. One row per input row:
    ``doc_id``, ``piece_ids``, ``n_pieces`` and ``lossless``. The same ``doc_id``, ``text`` and
    ``seed`` always give the same pieces, and a larger ``sharpness`` favours frequent ones.
    A run without spaces has one lattice, however long it is, and is held in memory whole.
    Null and empty texts have no pieces. The driver reads ``model_file`` and sends the
    vocabulary to the executors.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("doc_id").alias("_key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    work = _encode(load_vocabulary(model_file, sharpness), seed)
    return map_batches(rows, work, f"doc_id {kind}, piece_ids array<int>, n_pieces long, lossless boolean")
