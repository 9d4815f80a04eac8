"""Token ids of whole texts by a byte-level BPE vocabulary, with a cache of words.

No token reaches from one word into the white space after it, so a text is encoded as a series of
pieces, each white space with the word behind it, and a piece seen before costs one lookup.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

from voxspark.llm.words import EXACT, SPACES, blocks, word_hashes

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""The vocabulary's published rule for parting a text before merging."""
OTHER_SPACES = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
"""White space outside ASCII: texts that have any are encoded whole, as are those with added tokens."""
CACHED = 400_000
_SHARED: dict[int, WordEncoder] = {}


class WordEncoder:
    """Encodes texts; ranks is the content of a .tiktoken file, added the ids of tokens that are never split."""

    def __init__(self, ranks: bytes, added: dict[str, int]):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self._bpe = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=table, special_tokens=added)
        self._added = [token.encode() for token in added]
        self._clear()

    @classmethod
    def shared(cls, ranks: bytes, added: dict[str, int]) -> WordEncoder:
        """The process's own encoder for this vocabulary, so that tasks that follow each other hold one cache."""
        key = hash((ranks, *sorted(added.items())))
        if key not in _SHARED:
            _SHARED.clear()
            _SHARED[key] = cls(ranks, added)
        return _SHARED[key]

    def _clear(self) -> None:
        self._rows: dict[int, int] = {}
        self._ids, self._used = np.zeros(1 << 20, np.uint32), 0
        self._starts, self._sizes = np.zeros(2 * CACHED, np.int64), np.zeros(2 * CACHED, np.int64)

    def _row(self, key: int, piece: bytes) -> int:
        ids = self._bpe.encode_ordinary(piece.decode())
        row, end = len(self._rows), self._used + len(ids)
        if end > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(max(end, len(self._ids)), np.uint32)])
        if row == len(self._starts):
            self._starts, self._sizes = (np.concatenate([x, np.zeros_like(x)]) for x in (self._starts, self._sizes))
        self._ids[self._used:end] = ids
        self._starts[row], self._sizes[row], self._used = self._used, len(ids), end
        self._rows[key] = row
        return row

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit numbers; a null text is empty."""
        for _, data, offsets in blocks(texts):
            raw = data.tobytes()
            if OTHER_SPACES.search(raw) or any(token in raw for token in self._added):
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    yield np.array(self._bpe.encode(raw[a:b].decode(), allowed_special="all"), np.uint32)
                continue
            space = SPACES[data]
            cut = np.zeros(len(data) + 1, bool)
            cut[1:-1] = space[1:] & ~space[:-1]
            cut[offsets] = True
            cut[-1] = False
            starts = np.flatnonzero(cut)
            ends = np.append(starts[1:], len(data))
            keys, first, inverse = np.unique(word_hashes(data, starts, ends, EXACT), return_index=True, return_inverse=True)
            if len(self._rows) > CACHED:
                self._clear()
            known = self._rows.get
            rows = np.array([r if (r := known(k)) is not None else self._row(k, raw[starts[i]:ends[i]])
                             for k, i in zip(keys.tolist(), first.tolist())], np.int64)[inverse]
            sizes = self._sizes[rows]
            total = np.concatenate([[0], np.cumsum(sizes)])
            ids = self._ids[np.repeat(self._starts[rows] - total[:-1], sizes) + np.arange(total[-1])]
            bounds = total[np.searchsorted(starts, offsets)]
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                yield ids[a:b]
