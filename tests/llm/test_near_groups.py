"""The near-copy join against brute force, with large groups whose members are about as alike as the limit. Texts are made up."""

import random

from voxspark.llm import near_copies


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def made_up_texts() -> list[list[str]]:
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    base, passage = ([rng.choice(vocabulary) for _ in range(n)] for n in (120, 60))
    texts = [edited(rng, base, rng.randint(0, 7)) for _ in range(260)]
    texts += [passage + [rng.choice(vocabulary) for _ in range(rng.randint(5, 40))] for _ in range(150)]
    texts += [[rng.choice(vocabulary[:12]) for _ in range(rng.randint(1, 14))] for _ in range(120)]
    texts += [texts[-1], texts[0], []]
    rng.shuffle(texts)
    return texts


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "PIVOTS", 2)
    texts = made_up_texts()
    sets = [{tuple(t[i:i + 5]) for i in range(max(len(t) - 4, 1))} if t else set() for t in texts]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for k in range(i):
            common = len(one & sets[k])
            if one and 100 * common >= 75 * len(one | sets[k]):
                a, b = sorted((find(i), find(k)))
                root[b] = a
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [(len(s), find(i)) for i, s in enumerate(sets)]
    assert 20 < len({find(i) for i in range(len(texts))}) < len(texts) - 100
