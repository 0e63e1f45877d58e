"""Words of text columns as flat arrays, for functions that see Arrow batches.

A word is a run of characters other than space and the control characters
U+0009 to U+000D. Whole columns are split, lower-cased and hashed by Arrow and
numpy, so no Python code runs for each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``most_bytes`` in each; one longer text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(lengths, dtype=np.int64) - lengths) // most_bytes
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield batch.take(pa.array(range(start, end)))  # a copy: string functions misread long slices


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and the offsets at which each text's words start and end. Null holds no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    real = pc.greater(pc.binary_length(flat), 0)
    if not pc.all(real, min_count=0).as_py():
        before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
        flat, offsets = flat.filter(real), before[offsets]
    return flat, offsets


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit polynomial hash of each word's bytes, the same in every process."""
    words = words.cast(pa.large_binary())
    _, ends, data = words.buffers()
    bounds = np.frombuffer(ends, np.int64)[words.offset : words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int64)
    values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].astype(np.uint64) if data else np.empty(0, np.uint64)
    bounds = bounds - bounds[0]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * powers(BASE, len(values)), out=sums[1:])
    return mix((sums[bounds[1:]] - sums[bounds[:-1]]) * powers(INVERSE, len(values) + 1)[bounds[:-1]])


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power 0, 1, 2 and so on, modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, out=out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (the finaliser of a public hash function)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` words that start at each position; positions without ``n`` words are left out."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    return mix(out)


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row number of each item, for items that lie between ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
