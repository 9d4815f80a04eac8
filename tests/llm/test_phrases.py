"""Phrase mining against plain counting of all n-grams. The texts are made up for these tests."""

import random
import re
from collections import Counter, defaultdict

from voxspark.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n long"


def made_up_docs() -> list[tuple]:
    rng = random.Random(4)
    words = ["New", "york", "city", "the", "of", "hall", "é", "a1", "times"]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words if rng.random() < 0.7 else ["New York city", "of the", "city hall of new york"])
                       + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", " "]) for _ in range(rng.randint(0, 25)))
        rows.append((i, text, rng.choice(["en", "en", None, "und", "fr"]), 1))
    return rows + [(900, None, "en", 1), (901, "", "xx", 1), (902, "lonely", "yy", 1)]


def brute_force(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals, out = defaultdict(Counter), Counter(), []
    for _, text, lang, _ in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = Counter()
        for p, a in found.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    inner[p[i:i + m]] = max(inner[p[i:i + m]], a)
        best = []
        for p, a in found.items():
            if inner[p] < a:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), a, f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), a, left, right, totals[lang], -score)
                for i, (score, _, p, a, left, right) in enumerate(sorted(best)[:top])]
    return sorted(out)


def test_equals_brute_force(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for least, top in ((8, 2000), (3, 20)):
        got = phrases.collocations(docs, least=least, top=top).collect()
        assert sorted(tuple(r) for r in got) == brute_force(rows, least, top) and got


def test_products_beyond_64_bits(spark, monkeypatch):
    counts = spark.createDataFrame([("en", "a", 1, 7 * 10**12), ("en", "b", 1, 3 * 10**12 + 1), ("en", "a b", 2, 10**12 + 3)],
                                   "lang string, phrase string, k int, f long")
    totals = spark.createDataFrame([("en", 9 * 10**15 + 7)], "lang string, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: (counts, totals))
    got = phrases.collocations(spark.createDataFrame([], SCHEMA)).first()
    assert got.score == 1000 * (10**12 + 3) * (9 * 10**15 + 7) // (7 * 10**12 * (3 * 10**12 + 1))


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).isEmpty()
