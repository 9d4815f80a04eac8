"""Removal of repeated strings against a count of all strings. The texts are made up for these tests."""

import random
from collections import Counter

import numpy as np
import pytest

from voxspark.llm import repeats, transforms

SIZE = 40


def made_up_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    parts = ["".join(rng.choice("abé ") for _ in range(rng.randint(15, 70))) for _ in range(8)]
    texts = ["".join(rng.choice(parts) if rng.random() < 0.6 else "".join(rng.choice("abcdé") for _ in range(30))
                     for _ in range(rng.randint(0, 6))) for _ in range(60)]
    return texts + [None, "", "x" * (SIZE - 1), "y" * 150, texts[3], texts[3], "ab" * 60]


def brute_force(texts: list[str | None], size: int) -> list[tuple[int, int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    often = Counter(t[i:i + size] for t in data for i in range(len(t) - size + 1))
    out = []
    for t in data:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - size + 1):
            if often[t[i:i + size]] > 1:
                gone[i:i + size] = True
        out.append((len(t), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), bytes(b for b, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("crowd", [50_000, 1])
def test_equals_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats.repeated_runs, "__defaults__", (200, 100, 100, crowd))
    texts = made_up_texts(crowd)
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.rest)) for r in repeats.strip_repeats(docs, SIZE).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, SIZE)


def test_rows_without_id_and_empty_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "z" * 90), (None, "q" * 30), (5, "z" * 60), (5, "fresh")], schema)
    got = sorted((r.n_bytes, r.n_removed) for r in repeats.strip_repeats(docs, SIZE).collect())
    assert got == [(5, 0), (30, 0), (60, 60), (90, 90)]
    assert repeats.strip_repeats(spark.createDataFrame([], schema)).isEmpty()


@pytest.mark.parametrize("shard", [60, 1 << 16])
def test_merged_transforms_find_all_repeats(monkeypatch, shard):
    monkeypatch.setattr(transforms, "SHARD", shard)
    texts = [t.encode() for t in made_up_texts(7) if t and len(t) >= SIZE]
    often = Counter(t[i:i + SIZE] for t in texts for i in range(len(t) - SIZE + 1))
    at, want = 0, []
    for t in texts:
        want += [at + i for i in range(len(t) - SIZE + 1) if often[t[i:i + SIZE]] > 1]
        at += len(t) + 1
    for step in (8, 10, 20):
        assert transforms.repeated_places(texts, SIZE, step).tolist() == want
