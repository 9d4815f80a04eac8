"""Phrases whose words stand together more often than chance, in each language.

Every word starts one window, made of the word and lead columns with the words after it in its piece of text.
Only these longest windows are counted; a rollup over the lead columns then adds them up to the counts of all
shorter phrases. A window is padded where a phrase can't go on: at the end of a piece, and where one, two or three
words are rarer than any candidate. This loses nothing, since a phrase is never more frequent than its parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxspark.llm.frames import cut, free_disk, table
from voxspark.llm.slots import inside, slot, slot_set, slots
from voxspark.llm.words import blocks, mix, word_hashes, word_spans

LONGEST, LEAST, TOP = 5, 100, 2000
ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
"""Bytes that end a piece of text."""
BETWEEN = ENDS | np.isin(np.arange(256), [0x20, 0x09])
BLOCK = 2 << 20
SPREAD = 256
"""Parts of a language's phrases that are ranked on their own first."""


class Words(NamedTuple):
    """The words of a block of texts."""

    text: pa.Array  # in lower case
    lang: pa.Array
    code: np.ndarray  # a hash of word and language
    goes_on: np.ndarray  # whether the next word follows in the same piece


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        langs = batch.column(0)
        tongue = mix(np.array([zlib.crc32(x.encode()) for x in langs.to_pylist()], np.uint64))
        for row, data, offsets in blocks(batch.column(1), BLOCK):
            starts, ends, rows = word_spans(data, offsets, BETWEEN)
            if not len(starts):
                continue
            of = np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(rows))
            piece = np.cumsum(ENDS[data])[starts]
            letters = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
            text = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(0, np.cumsum(ends - starts)).astype(np.int32)),
                                               pa.py_buffer(letters[~BETWEEN[data]]))
            yield Words(text, langs.take(pa.array(of)), mix(word_hashes(data, starts, ends) + tongue[of]),
                        np.append((piece[1:] == piece[:-1]) & (of[1:] == of[:-1]), False))


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of every word, and of all words of a language with null as word."""
    for words in _words(batches):
        code, first, n = np.unique(words.code, return_index=True, return_counts=True)
        first = pa.array(first)
        yield pa.record_batch([words.lang.take(first), words.text.take(first), pa.array(code.view(np.int64)), pa.array(n)],
                              ["lang", "word", "code", "n"])
        total = words.lang.value_counts()
        yield pa.record_batch([total.field("values"), pa.nulls(len(total), pa.string()), pa.nulls(len(total), pa.int64()),
                               total.field("counts")], ["lang", "word", "code", "n"])


def _linked(words: Words, common: np.ndarray) -> np.ndarray:
    """Words that are common, as is the next one of their piece."""
    often = inside(common, words.code)
    return often & words.goes_on & np.append(often[1:], False)


def _pairs(code: np.ndarray) -> np.ndarray:
    return mix(code * np.uint64(3) + np.append(code[1:], np.uint64(0)))


def _triples(words: Words, common: np.ndarray, paired: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words that make a common pair with the next one, those that begin two such pairs, and the hash of their three words."""
    pairs = _pairs(words.code)
    two = _linked(words, common) & inside(paired, pairs)
    return two, two & np.append(two[1:], False), mix(pairs * np.uint64(5) + np.append(words.code[2:], np.zeros(min(2, len(pairs)), np.uint64)))


def _gram_slots(common, paired=None):
    """Slots of pairs of common words or, with the common pairs given, of three words in two of these."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _words(batches):
            used, grams = ((_linked(words, common.value), _pairs(words.code)) if paired is None
                           else _triples(words, common.value, paired.value)[1:])
            at, n = np.unique(slots(grams[used]), return_counts=True)
            yield pa.record_batch([pa.array(at), pa.array(n)], ["slot", "n"])
    return run


def _windows(common, paired, tripled, longest: int):
    """The longest windows of common words with their number in a block; "" pads."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _words(batches):
            two, three, grams = _triples(words, common.value, paired.value)
            three &= inside(tripled.value, grams)
            code, size = words.code.copy(), inside(common.value, words.code).astype(np.int64)
            for k in range(1, longest):
                known, ahead = (two, 0) if k == 1 else (three, k - 2)
                goes_on = np.flatnonzero(np.append(known[ahead:], np.zeros(min(ahead, len(known)), bool)) & (size == k))
                size[goes_on] += 1
                code[goes_on] = mix(code[goes_on] * np.uint64(3) + words.code[goes_on + k])
            used = np.flatnonzero(size)
            _, first, n = np.unique(code[used] + size[used].astype(np.uint64), return_index=True, return_counts=True)
            first = used[first]
            lead = [words.text.take(pa.array(np.where(size[first] > k, first + k, 0), mask=size[first] <= k)).fill_null("")
                    for k in range(longest)]
            yield pa.record_batch([words.lang.take(pa.array(first)), *lead, pa.array(n)], ["lang", *_lead(longest), "n"])
    return run


def _lead(longest: int) -> list[str]:
    return [f"w{k}" for k in range(1, longest + 1)]


def phrase_counts(texts: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to `longest` words that occur at least `least` times (lang, phrase, k, f), and all words by lang (lang, n)."""
    single = texts.mapInArrow(_single, "lang string, word string, code long, n long").groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))
    single = cut(single.where((F.col("n") >= least) | F.col("word").isNull()))
    common = slot_set(single.where("word is not null").select(slot(F.col("code")).alias("slot")))
    often = lambda grams: slot_set(texts.mapInArrow(grams, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    paired = often(_gram_slots(common))
    tripled = often(_gram_slots(common, paired))
    free_disk(texts.sparkSession)

    lead = _lead(longest)
    windows = (texts.mapInArrow(_windows(common, paired, tripled, longest), "lang string, " + ", ".join(f"{w} string" for w in lead) + ", n long")
               .groupBy("lang", *lead).agg(F.sum("n").alias("n")))
    level = F.lit(longest + 1) - F.bit_count(F.grouping_id())
    counts = windows.rollup("lang", *lead).agg(F.sum("n").alias("f"), level.alias("depth")).where(F.col("f") >= least)
    words = F.slice(F.array(*lead), 1, F.col("k"))
    counts = (counts.withColumn("k", F.col("depth") - 1).where((F.col("k") >= 1) & (F.element_at(F.array(*lead), F.greatest("k", F.lit(1))) != ""))
              .select("lang", F.array_join(words, " ").alias("phrase"), "k", "f"))
    return cut(counts), single.where("word is null").select("lang", "n")


def _inner(words: Column, k: Column, sizes: Column) -> Column:
    """All phrases of these sizes that stand within the words."""
    return F.flatten(F.transform(sizes, lambda m: F.transform(
        F.sequence(F.lit(1), k - m + 1), lambda at: F.array_join(F.slice(words, at, m), " "))))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP, share: int = 100) -> DataFrame:
    """The phrases of each language that hold together best: lang, rank, phrase, a, l, r, n, score.

    Texts are taken in lower case (A to Z), cut into pieces at punctuation and line ends, and these into words at
    blanks. A phrase of 2 to `longest` words with at least `least` occurrences (a) is cut in two where that
    gives the lowest score 1000 a n / (l r), rounded down; l and r count the parts, n all words of the language. A
    phrase is left out if a longer one has `share` percent of its occurrences. Equal scores rank by a, then by phrase.
    Documents with a null text count for nothing, a null lang is `und`; repeated rows count each; other
    columns are ignored. Without candidates there are no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    counts, totals = phrase_counts(texts, longest, least)
    words, k = F.split("phrase", " "), F.col("k")
    found = counts.where("k > 1").select("lang", "phrase", "k", F.col("f").alias("a"), words.alias("words"))
    whole = found.where("k > 2").select("lang", F.explode(_inner(F.col("words"), k, F.sequence(F.lit(2), k - 1))).alias("phrase"), "a")
    whole = whole.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))

    cuts = found.select("lang", "phrase", "k", "a", "words", F.explode(F.sequence(F.lit(1), k - 1)).alias("at")).select(
        "lang", "phrase", "a", "at", F.array_join(F.slice("words", 1, F.col("at")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("at") + 1, k - F.col("at")), " ").alias("rest"))
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    big = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = (cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(totals, "lang")
            .withColumns({"over": (big("a") * big("n")).cast("decimal(34,0)") * F.lit(1000).cast("decimal(4,0)"), "under": big("l") * big("r")})
            .withColumn("score", F.expr("over div under")))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "at", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "n", "cut.*")
    scored = scored.join(whole, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {share} * a")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))).orderBy(*order)
    scored = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return scored.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The best collocations of every language in the documents."""
    return collocations(table(spark, root, "documents"))
