"""Splitting and hashing the words of many texts at once.

Texts arrive as Arrow arrays of bytes.  All texts of a block are handled end to
end as one numpy array, so the work per word is a few vector operations.  Words
are runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; UTF-8 never uses those bytes inside a longer character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256)
LOWER[65:91] += 32

_STEP = 0x9E3779B97F4A7C13  # odd, so that it has an inverse modulo 2**64


class Words(NamedTuple):
    """``first`` holds each text's first word number and, last, the number of words."""
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finishing steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_FOLDED_CODES = _BYTE_CODES[LOWER]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the step and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        for i, base in enumerate((_STEP, pow(_STEP, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0][:n], _powers[1][:n]


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each pair, independent of the position."""
    up, down = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False).astype(np.int64)
        total = np.cumsum(sizes)
        start = 0
        while start < len(sizes):
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` end to end and each text's offset; NULL is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, between: np.ndarray = WHITESPACE) -> Words:
    """The words of all texts; ``between`` tells for each byte whether it separates words."""
    data, offsets = text_bytes(texts)
    inside = ~between[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    # Texts follow each other without a gap: their ends also end a word.
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    begins[heads] = inside[heads]
    stops[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def hash_words(words: Words, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of every word; ``fold_case`` treats A-Z as a-z."""
    codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[words.data]
    return range_hashes(codes, words.starts, words.ends)


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they are of one text."""
    n = len(hashes)
    out, whole = np.zeros(n, np.uint64), np.zeros(n, bool)
    if n >= size:
        starts = np.arange(n - size + 1)
        out[:n - size + 1] = range_hashes(hashes, starts, starts + size)
        text_end = np.repeat(first[1:], np.diff(first))
        whole[:n - size + 1] = starts + size <= text_end[:n - size + 1]
    return out, whole


def deal(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each hash by its upper half, in the order of the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def binary_runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per run ``values[bounds[i]:bounds[i + 1]]``."""
    values = np.ascontiguousarray(values)
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def joined(column: pa.ChunkedArray | pa.Array, dtype) -> np.ndarray:
    """All values packed in a binary column, end to end."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def dealt(bucket: np.ndarray, buckets: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket in use, with its share of each column packed in a binary value."""
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    used = np.diff(bounds) > 0
    return pa.RecordBatch.from_arrays(
        [pa.array(np.flatnonzero(used), pa.int32()),
         *[binary_runs(x[order], bounds).filter(pa.array(used)) for x in columns.values()]],
        ["bucket", *columns])


def home(ids: np.ndarray, versions: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket in which everything about a text meets."""
    return deal(mix(ids.view(np.uint64) ^ mix(versions.view(np.uint64))), buckets)


def ordered_texts(block: pa.RecordBatch) -> pa.RecordBatch:
    """The texts of a block by ``id`` and ``version``, equal ones once."""
    ids, versions = (block.column(c).to_numpy() for c in ("id", "version"))
    order = np.lexsort((versions, ids))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(ids[order]) != 0) | (np.diff(versions[order]) != 0)
    return block.take(pa.array(order[new]))
