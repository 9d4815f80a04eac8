"""Words, word hashes and shingles of whole texts, computed on Arrow buffers with NumPy.

Words are maximal runs of characters other than the blank and the control characters 9 to 13,
with the letters A to Z taken in lower case. All of these are single bytes in UTF-8, so the text
is read as bytes and no string object is made for a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
"""Text handled at once; a longer text makes a block of its own."""

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
"""A code for each byte; words are hashed by these."""
ANY_CASE = EXACT.copy()
ANY_CASE[ord("A"):ord("Z") + 1] = EXACT[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0 .. base ** (size - 1), modulo 2 ** 64."""
    if len(_powers[base]) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:size]


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts as (first row, bytes, row offsets) in blocks of about max_bytes; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each row the number of words before it."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~spaces[data]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    cuts = offsets[(offsets < len(data)) & (offsets > 0)]
    starts = inside & ~before
    starts[cuts] = inside[cuts]
    ends = before & ~inside
    ends[cuts] = before[cuts]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def span_hasher(data: np.ndarray, codes: np.ndarray = EXACT) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives a 64-bit hash of the bytes from each start to its end, at the same cost for any length."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _power_table(_BASE, len(data)), out=total[1:])
    shift = _power_table(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return lambda starts, ends: mix((total[ends] - total[starts]) * shift[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = ANY_CASE) -> np.ndarray:
    """A 64-bit hash of every word, by default equal for words that differ only in the case of A to Z."""
    return span_hasher(data, codes)(starts, ends)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` words; runs at the end of one row reach into the next."""
    n = max(len(words) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out + words[k:k + n] * np.uint64(2 * k + 1))
    return out


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text with fewer words than `size` has its whole word sequence as its only shingle; one
    without words has none.
    """
    for _, data, offsets in blocks(texts):
        starts, ends, rows = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        shingles = shingle_hashes(words, size)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if b - a >= size:
                found = np.sort(shingles[a:b - size + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            else:
                yield shingle_hashes(words[a:b], b - a) ^ np.uint64(b - a) if b > a else words[:0]


BATCH_BYTES = 2 << 20
"""Text whose results are held together; a longer text makes a batch of its own."""


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with the text as second column, cut to about BATCH_BYTES of it."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(ends // BATCH_BYTES, prepend=0)).tolist()
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()
