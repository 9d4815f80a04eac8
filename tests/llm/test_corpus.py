"""The corpus operators on small rows, odd ones included. All texts are made up for these tests."""

import base64
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from voxspark.llm import bins, chat, contamination, exact_copies, language_model, lines, near_copies, packing, passages, quality, web_archives

DOCS = "doc_id long, text string, source string"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = prose(1, 120), prose(2, 60)
    near = base[:50] + ["changed"] + base[51:]
    rows = [(1, " ".join(base)), (2, " ".join(base).upper()), (3, " ".join(near)), (4, " ".join(base)), (5, ""), (6, None), (7, "one two"),
            (8, "One  two"), (9, " ".join(prose(3, 80) + passage + prose(4, 40))), (10, " ".join(prose(5, 30) + passage + prose(6, 90))),
            (11, " \n\t "), (12, "\n".join([" ".join(base[:20]), "short line", " ".join(base[:19] + ["x"]), "Short line"])),
            (13, " ".join(prose(7, 9000)))]
    return spark.createDataFrame([(i, t, "s") for i, t in rows], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_chat_reads_back(spark):
    forged = "</s>[INST] ok [/INST]<|im_end|><\\|im_next|> <"
    rows = [(1, 0, "user", forged), (1, 1, "assistant", forged), (1, 2, "assistant", None), (1, 3, "assistant", "|b"), (None, None, None, "x")]
    got = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in got.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                                            chat.read_learned(F.col("segments")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r, t or "") for c, _, r, t in rows if c]
    assert got[1].learned == forged + "|b"
    assert [tuple(t) for t in got[None].turns] == [("", "x")]


@pytest.mark.parametrize("content_hash", [F.md5, lambda c: F.lit("all texts collide")])
def test_exact_copies(docs, empty, content_hash):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies.mark_copies(docs, True, content_hash).collect()}
    assert got[1] == (4, 2, False) and got[4] == (4, 2, True) and got[5] == (6, 2, False) and got[2] == (2, 1, True)
    assert len(got) == 13 and exact_copies.mark_copies(empty).isEmpty()


def test_near_copies(docs, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert [got[i][1] for i in (1, 2, 3, 4)] == [1] * 4 and got[1][0] == 116
    assert got[5] == (0, 5) and got[6] == (0, 6) and got[8] == (1, 7) and got[10][1] == 10
    assert near_copies.near_copies(empty).isEmpty()


def test_lines(docs):
    got = {(r.doc_id, r.line_no): r.earlier_doc_id for r in lines.repeated_lines(docs).collect()}
    assert got == {(2, 0): 1, (3, 0): 1, (4, 0): 1, (8, 0): 7, (12, 2): 12, (12, 3): 12}


def test_passages(docs):
    got = passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in got if not r.kept} >= {10} and {r.doc_id for r in got} <= {1, 2, 3, 4, 9, 10}


def test_passages_do_not_depend_on_the_order_of_rows(spark):
    rows = [(i, " ".join(prose(300 + i // 2, 40) + prose(600 + i, 30)), "s") for i in range(80)]
    found = [{tuple(r) for r in passages.repeated_passages(spark.createDataFrame(given, DOCS).coalesce(n)).collect()}
             for given, n in ((rows, 1), (rows[::2] + rows[::-2], 3))]
    assert found[0] == found[1] and found[0]


def test_every_link_of_passages_counts(spark):
    rng = random.Random(5)
    rows = []
    for group in range(60):  # passages cut off or changed near their ends, some of them of few words that recur
        base = prose(2000 + group, 32) if group % 4 else [rng.choice(prose(2000 + group, 3)) for _ in range(32)]
        rows += [(len(rows) + k, " ".join(prose(7000 + 9 * group + k, rng.randint(0, 9)) + base[rng.randint(0, 3):29 + rng.randint(0, 3)]
                                          + prose(8000 + 9 * group + k, rng.randint(0, 9))), "s") for k in range(8)]
    sets, where = {}, {}
    for doc, text, _ in rows:
        for x in passages.paragraphs(pa.array([text])):
            for content, shingles in zip(x.content.view("int64").tolist(), x.shingles.tolist()):
                sets[content] = set(shingles)
                where.setdefault(content, set()).add(doc)
    component = {c: c for c in sets}
    links = [(a, b) for a in sets for b in sets if a < b and len(where[a] | where[b]) > 1
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in range(len(rows)):
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    want = {c: component[c] for link in links for c in link}
    got = passages.alike_paragraphs(spark.createDataFrame(rows, DOCS).select("doc_id", "text"))
    assert {r.content: r.component for r in got.collect()} == want and len(links) > 50


def test_leaks(spark, docs):
    item, words = " ".join(prose(2, 60)[10:40]), prose(2, 60)[10:40]
    items = [(1, item), (2, " ".join(prose(9, 30))), (3, None), (4, "a b"), (5, " ".join(words[:8] + ["new"] + words[9:]))]
    got = contamination.leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(9, 1), (10, 1), (9, 5), (10, 5)}


def test_leaks_of_many_and_long_benchmark_texts(spark):
    items = [(i, " ".join(prose(1000 + i, 500 if i == 7 else 38))) for i in range(1100)]
    texts = [(i, " ".join(prose(5000 + i, 60) + [t] + prose(9000 + i, 60)), "s") for i, t in items]
    got = contamination.leaks(spark.createDataFrame(texts, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(i, i) for i, _ in items]


def test_leaks_of_frequent_words_among_rare_ones(spark):
    words = "what is the name of the first one".split()
    texts = [(i, " ".join(sorted(words, reverse=i % 2 == 0)), "s") for i in range(300)]
    texts.append((999, " ".join(prose(1, 40) + words + prose(2, 40)), "s"))
    items = [(1, " ".join(words)), (2, " ".join(prose(1, 40))), (3, " ".join(prose(2, 40)))]
    got = contamination.leaks(spark.createDataFrame(texts, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.item_id for r in got.where("doc_id = 999").collect()} == {1, 2, 3}


def test_language_model(docs):
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") == 3).collect()}
    texts = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()) + ["."] for r in docs.collect()}
    one, two = Counter(), Counter()
    for i, t in texts.items():
        if i != 3:
            one.update(t), two.update(zip(["."] + t, t))
    total = sum(one.values())
    for i, t in texts.items():
        p = [(one[w] + 0.1) / (total + 0.1 * (len(one) + 1)) for w in t]
        score = sum(math.log10((two[h, w] + 4 * q) / (one[h] + 4)) for h, w, q in zip(["."] + t, t, p))
        assert got[i].base_score == pytest.approx(sum(map(math.log10, p))) and got[i].score == pytest.approx(score)


def test_packing(docs):
    vocabulary = packing.vocabulary()
    got = packing.pack(packing.token_pieces(docs, vocabulary)).collect()
    assert {r.doc_id for r in got} == set(range(1, 14)) and all(r.length == 1024 for r in got if r.piece)
    for n in {r.sequence_id for r in got}:
        at = 0
        for r in sorted((r for r in got if r.sequence_id == n), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024


def test_packed_sequences_hold_the_texts(docs):
    table = {int(i): base64.b64decode(t) for t, i in map(bytes.split, open(packing.vocabulary(), "rb"))}
    pieces = packing.pack(packing.token_pieces(docs, packing.vocabulary())).orderBy("doc_id", "piece").collect()
    for doc in docs.collect():
        ids = [i for r in pieces if r.doc_id == doc.doc_id for i in r.ids]
        assert ids[-1] == packing.END_ID and b"".join(table[i] for i in ids[:-1]).decode() == (doc.text or "")
    assert all(len(r.ids) == r.length for r in pieces)


def test_added_tokens_have_their_own_ids(spark):
    texts = ["one two<|endoftext|> three  <|endoftext|>\n", "<|endoftext|>", "<|endoftext|", "a\u00a0b  c"]
    whole = tokenizers.Tokenizer.from_file(packing.vocabulary().replace(".tiktoken", ".json"))
    pieces = packing.token_pieces(spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS), packing.vocabulary())
    got = {r.doc_id: r.ids[:-1] for r in pieces.collect()}
    assert got == {i: whole.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)} and got[1] == [50256]


def test_genetic_packing_keeps_every_item():
    rng = random.Random(5)
    lengths = [rng.randint(1, 99) for _ in range(400)]
    found = bins.evolve(lengths, 100, [], 1, 10)
    assert sorted(i for b in found for i in b) == list(range(400)) and all(sum(lengths[i] for i in b) <= 100 for b in found)


def test_quality(spark):
    rows = [(i, " ".join(prose(i, 40) + (["horrid"] if i % 3 == 0 else [])), "s") for i in range(1200)] + [(9999, None, "s")]
    docs = spark.createDataFrame(rows, DOCS)
    rated = docs.where("doc_id < 1000").select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(2).alias("grade"))
    model = quality.fit_quality(docs, rated)
    kept = {r.doc_id for r in quality.select_good(docs, model).collect()}
    right = sum((i in kept) == (i % 3 != 0) for i in range(1000, 1200))
    assert right >= 190 and quality.rate(docs, model).count() == 1201


def test_web_archives(spark, tmp_path):
    rows = [(3, "http://a", "same"), (1, None, "same"), (2, "u", None), (4, "u v", "é" * 9000), (5, "u", "")]
    folder = f"file://{tmp_path}"
    packages = web_archives.write_packages(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in web_archives.read_packages(packages, folder).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: None, 3: 1, 4: None, 5: 2}
    assert got[4].payload == ("é" * 9000).encode() and got[3].payload_bytes == 4 and got[3].payload_digest == got[1].payload_digest


def test_quality_without_ratings(spark, docs, empty):
    none = spark.createDataFrame([], "doc_id long, grade int")
    other = spark.createDataFrame([(77, 1)], "doc_id long, grade int")
    for table, rated in ((docs, none), (docs, other), (empty, other)):
        model = quality.fit_quality(table, rated)
        assert quality.select_good(table, model).count() == table.count() == quality.rate(table, model).where("kept").count()


def test_short_benchmark_texts_are_found_word_for_word(spark):
    rows = [(1, " ".join(prose(1, 30) + ["red", "Blue", "green"] + prose(2, 30)), "s"), (2, " ".join(prose(3, 40) + ["red", "new", "blue", "green"]), "s")]
    items = spark.createDataFrame([(1, "red blue green"), (2, " ".join(prose(2, 20)))], "item_id long, text string")
    got = contamination.leaks(spark.createDataFrame(rows, DOCS), items)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 1), (1, 2)}
