"""Burrows-Wheeler transforms of short strings, built by shards and merged without sorting all suffixes again.

A string is read in blocks of `step` bytes, from each of `step` first bytes, so that every place of the string begins
a sequence of blocks and few rounds compare many bytes. Merging follows J. Holt and L. McMillan: which shard the
suffix at each merged place comes from is first guessed by shard, then refined. Each round carries the shards'
transforms through the order found so far, which sorts the suffixes by one more block. Places that no round has
parted have a common prefix of that many blocks: together they are an interval of repeated text.
"""

from __future__ import annotations

import numpy as np

from voxspark.llm.words import span_hasher

SHARD = 1 << 16
"""Bytes of the strings that one transform is built of, about."""


def _by_rank(ranks: np.ndarray) -> np.ndarray:
    """Stable order of non-negative ranks, by digits of 16 bits."""
    order = np.argsort((ranks & 0xFFFF).astype(np.uint16), kind="stable")
    for shift in range(16, int(ranks.max(initial=0)).bit_length(), 16):
        order = order[np.argsort((ranks[order] >> shift & 0xFFFF).astype(np.uint16), kind="stable")]
    return order


class Strings:
    """Strings of at least two blocks side by side, each followed by one byte for the last of its ends.

    symbol, before and after give the block at each place, and the places of the blocks before and after it. A
    sequence's end, symbol 0, follows its last block; its first block follows that.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, step: int):
        sizes = np.diff(np.append(starts, len(data)))
        at = np.arange(len(data)) - np.repeat(starts, sizes)
        size, place = np.repeat(sizes - 1, sizes), np.arange(len(data))
        self.starts, self.longest = starts, int(sizes.max()) // step + 1
        whole = at + step <= size
        symbol = np.zeros(len(data), np.int64)
        blocks = span_hasher(data)(place[whole], place[whole] + step)
        symbol[whole] = np.unique(blocks, return_inverse=True)[1] + 1
        self.symbol = symbol
        self.after = np.where(whole, place + step, place - at + at % step)
        self.before = np.where(at >= step, place - step, place - at + size - step + 1 + (at - (size - step + 1)) % step)


def transform(strings: Strings, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a shard, the places from first to end, in order, and the block before each."""
    ranks, after = strings.symbol[first:end], strings.after[first:end] - first
    for _ in range((strings.longest - 1).bit_length()):
        ranks = np.unique(ranks * (int(ranks.max()) + 1) + ranks[after], return_inverse=True)[1]
        after = after[after]
    order = _by_rank(ranks) + first
    return order, strings.symbol[strings.before[order]]


def merge(shards: list[tuple[np.ndarray, np.ndarray]], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in the order of their first `rounds` blocks, and the number of the interval each one is in.

    Suffixes in the same interval agree in all these blocks.
    """
    source = np.repeat(np.arange(len(shards)), [len(order) for order, _ in shards])
    texts, interval = np.concatenate([text for _, text in shards]), np.zeros(len(source), np.int64)
    for _ in range(rounds):
        block = np.empty_like(texts)
        block[_by_rank(source)] = texts
        place = _by_rank(block)
        source, block, interval = source[place], block[place], interval[place]
        new = (block[1:] != block[:-1]) | (interval[1:] != interval[:-1])
        interval = np.append(0, np.cumsum(new))
    suffixes = np.empty_like(texts)
    suffixes[_by_rank(source)] = np.concatenate([order for order, _ in shards])
    return suffixes, interval


def repeated_places(texts: list[bytes], size: int, step: int) -> np.ndarray:
    """The places in the strings, laid side by side with a byte between, where `size` bytes begin that also begin elsewhere.

    size is a multiple of step; every string has at least `size` bytes.
    """
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    lengths = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(lengths)
    strings = Strings(data, ends - lengths, step)
    cuts = np.append(0, ends[np.flatnonzero(np.diff(ends // SHARD, append=-1))])
    suffixes, interval = merge([transform(strings, a, b) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())], size // step)
    whole = suffixes + size < np.repeat(ends, lengths)[suffixes]
    suffixes, interval = suffixes[whole], interval[whole]
    return np.sort(suffixes[np.bincount(interval)[interval] > 1])
