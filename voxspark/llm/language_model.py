"""Language-model scores of whole texts by a backoff automaton that is never held in one place.

The states of the automaton are the words of the training texts and a root. A state has an arc for each
word seen after it, and a failure arc to the root, which has an arc for every word. Arc weights are log
probabilities of counts smoothed with PRIOR pseudo-counts of the shorter n-gram:

    p(w | h) = (c(h w) + PRIOR * p(w)) / (c(h) + PRIOR)

so the failure arc of h weighs PRIOR / (c(h) + PRIOR), and all that can follow h sums up to one.

Counts of all training texts are needed for every text. Texts are dealt into blocks of bounded size; a
block asks for the counts of its distinct n-grams, tasks that own a range of n-grams add them up over
all blocks, and each block gets back the arcs that its texts can take.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.llm.frames import table
from voxspark.llm.words import blocks, mix, word_hashes, word_spans

PRIOR = 4.0
BLOCK_TEXT = 16 << 20
"""Bytes of text in a block, on average; also sets the number of n-gram ranges."""
END = np.uint64(0x2545F4914F6CDD1D)
"""Stands for the end of a text, which is also what the next one begins after."""


def token_hashes(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts, each text closed by its end, and the number of tokens of each."""
    words, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        for _, data, offsets in blocks(chunk):
            starts, ends, rows = word_spans(data, offsets)
            words.append(np.insert(word_hashes(data, starts, ends), rows[1:], END))
            sizes.append(np.diff(rows) + 1)
    return np.concatenate(words), np.concatenate(sizes)


def _ngrams(words: np.ndarray) -> np.ndarray:
    """Keys of each single token, then of each token with the one before it."""
    before = np.append(END, words[:-1]) if len(words) else words
    return np.concatenate([words, mix(before * np.uint64(3) + words)])


def _planes(x: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones: the highest are mostly zero, which shuffles well compressed."""
    return x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes()


def _numbers(planes: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = np.unique(token_hashes(batch.column(0))[0], return_counts=True)
        yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _ask(ranges: int):
    """A block's distinct n-grams by range, each as its distance from the one before, with their numbers in its training texts."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        words, sizes = token_hashes(rows["text"])
        learn = np.repeat(~rows["held_out"].to_numpy(), sizes)
        grams, where = np.unique(_ngrams(words), return_inverse=True)
        counts = np.bincount(where, np.tile(learn, 2), len(grams)).astype("<u4")
        cuts = np.searchsorted(grams, _borders(ranges)).tolist()
        found = [(a, b, k) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        return pa.table({"block": pa.array([key[0].as_py()] * len(found), pa.int64()), "part": pa.array([k for *_, k in found], pa.int64()),
                         "grams": pa.array([_planes(np.diff(grams[a:b], prepend=np.uint64(0))) for a, b, _ in found], pa.binary()),
                         "counts": pa.array([_planes(counts[a:b]) for a, b, _ in found], pa.binary())})
    return run


def _borders(ranges: int) -> np.ndarray:
    return np.array([k * 2**64 // ranges for k in range(ranges)] + [2**64 - 1], np.uint64)


def _answer(key: tuple, rows: pa.Table) -> pa.Table:
    """The counts over all blocks of each n-gram that a block asked for."""
    asked = [np.cumsum(_numbers(x, "<u8"), dtype=np.uint64) for x in rows["grams"].to_pylist()]
    counts = np.concatenate([_numbers(x, "<u4") for x in rows["counts"].to_pylist()])
    grams, where = np.unique(np.concatenate(asked), return_inverse=True)
    total = np.bincount(where, counts, len(grams)).astype("<u8")[where]
    ends = np.cumsum([len(a) for a in asked])
    return pa.table({"block": rows["block"], "part": rows["part"], "totals": pa.array(
        [_planes(total[e - len(a):e]) for a, e in zip(asked, ends)], pa.binary())})


def _traverse(tokens: int, words: int):
    """Walk all texts of a block through its part of the automaton, one token after the other."""
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        now, sizes = token_hashes(texts["text"])
        _, where = np.unique(_ngrams(now), return_inverse=True)
        totals = np.concatenate([_numbers(x, "<u8") for x in answers.sort_by("part")["totals"].to_pylist()])[where].astype(float)
        one, two = totals[:len(now)], totals[len(now):]
        state = np.append(0.0, one[:-1])  # of the token before; a text starts in the state of its block's ends
        ends = np.cumsum(sizes)
        state[ends - sizes] = one[ends[-1] - 1]
        root = (one + 0.1) / (tokens + 0.1 * (words + 1))
        failure = PRIOR / (state + PRIOR)
        arc = np.log10(two / (state + PRIOR) + failure * root)
        add = lambda x: np.add.reduceat(x, ends - sizes)
        return pa.table({"doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": pa.array(sizes),
                         "n_known": pa.array(add((one > 0).astype(np.int64))), "train_tokens": pa.array(np.full(len(sizes), tokens)),
                         "base_score": pa.array(add(np.log10(root))), "score": pa.array(add(arc))})
    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every row of docs with a model of those that aren't held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (single
    words only) and score, both log10 probabilities of the text and its end. A null text is empty; rows that
    repeat a doc_id are scored each; a null in held_out counts as false.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    seen = (rows.where("not held_out").select("text").mapInArrow(_vocabulary, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first())
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = size // BLOCK_TEXT + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n)))
    asked = rows.groupBy("block").applyInArrow(_ask(n), "block long, part long, grams binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(_answer, "block long, part long, totals binary")
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _traverse(*seen), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                          "base_score double, score double")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them, chosen by the checksum of doc_id."""
    return score_texts(table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
