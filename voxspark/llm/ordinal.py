"""Ordinal cumulative-link regression on hashed text features, in NumPy.

All grades share one weight per feature; ordered thresholds part the score line, so that
P(grade > k) = sigmoid(score - threshold k).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from voxspark.llm.words import ANY_CASE, EXACT, blocks, mix, word_hashes, word_spans

BUCKETS = 1 << 18


def features(texts: pa.Array, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """The distinct feature numbers of each text.

    These are its words in any case, how words begin and end, the endings of at least a sixteenth and
    of a quarter of all words, and the share of words that differ, in eighths.
    """
    for _, data, offsets in blocks(texts):
        starts, ends, rows = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        heads = mix(word_hashes(data, starts, np.minimum(starts + 2, ends), EXACT) + np.uint64(1))
        tails = mix(word_hashes(data, np.maximum(ends - 2, starts), ends, EXACT) + np.uint64(2))
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            own, ends_of = np.unique(words[a:b]), np.unique(tails[a:b], return_counts=True)
            often = [mix(ends_of[0][ends_of[1] * k >= b - a] + np.uint64(k)) for k in (4, 16)]
            differ = mix(np.array([8 * len(own) // max(b - a, 1)], np.uint64))
            yield np.unique(np.concatenate([own, heads[a:b], ends_of[0], *often, differ]) % np.uint64(buckets)).astype(np.int32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def scores(rows: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    sizes = np.array([len(r) for r in rows])
    total = np.concatenate([[0.0], np.cumsum(weights[np.concatenate([*rows, np.zeros(0, np.int32)])], dtype=np.float64)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def fit(rows: list[np.ndarray], grades: np.ndarray, n_grades: int, buckets: int = BUCKETS,
        epochs: int = 20, step: float = 0.1, penalty: float = 1e-3, seen: int = 20, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds by adaptive gradient steps on small batches.

    Features of fewer than `seen` texts keep the weight 0, so that no text is learnt by heart.
    """
    known = np.bincount(np.concatenate([*rows, np.zeros(0, np.int32)]), minlength=buckets) >= min(seen, len(rows) // 50 + 1)
    rows = [r[known[r]] for r in rows]
    weights, squares = np.zeros(buckets), np.full(buckets, 1e-6)
    above = np.array([(grades > k).mean() for k in range(n_grades - 1)]).clip(0.01, 0.99)
    cuts, cut_squares = -np.log(above / (1 - above)), np.full(n_grades - 1, 1e-6)
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 64):
            batch = [rows[i] for i in order[at:at + 64]]
            miss = sigmoid(scores(batch, weights)[:, None] - cuts) - (grades[order[at:at + 64], None] > np.arange(n_grades - 1))
            sizes = np.array([len(r) for r in batch])
            used, where = np.unique(np.concatenate(batch), return_inverse=True)
            share = np.repeat(miss.sum(1), sizes)
            slope = np.bincount(where, share, len(used)) / len(batch) + penalty * weights[used]
            squares[used] += slope ** 2
            weights[used] -= step * slope / np.sqrt(squares[used])
            slope = -miss.mean(0)
            cut_squares += slope ** 2
            cuts = np.maximum.accumulate(cuts - step * slope / np.sqrt(cut_squares))
    return weights, cuts
