"""Benchmark decontamination by latent semantic retrieval.

Benchmark texts, long ones in parts, become TF-IDF rows, with document frequencies of the whole corpus. A
randomised singular value decomposition, whose products are summed up over tasks, gives a latent space with a
direction for each row, so that none is lost in it. Every passage of every document is projected into it and
compared with all rows by cosine. What comes near, or holds the rarest words of a benchmark text in one run, is
checked word by word: by the longest common subsequence, and for paraphrases by the answer as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.llm.frames import cut, table
from voxspark.llm.words import blocks, shingle_hashes, word_hashes, word_spans

STEP, NEAR = 16, 0.35
SAME, ALIKE = 0.75, 0.6
"""Shares of a benchmark text's words found in order: enough alone, and enough with the answer."""
PART = 64
"""Words of a row at most: twice a passage, so that a copied passage comes near the row it is from."""
RUN = 8
"""Words of the run that gives a verbatim copy away, at most."""
ROW_BLOCK = 512
"""Rows that are searched for at once; more of them take more passes over the documents."""


def _words(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in blocks(texts):
        starts, ends, rows = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        for a, b in zip(rows[:-1], rows[1:]):
            yield words[a:b]


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with a bit for each word of the item."""
    places: dict[int, int] = {}
    for k, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for w in text.tolist():
        hit = places.get(w)
        if hit:
            both = row & hit
            row = (row + both | row - both) & full
    return len(item) - row.bit_count()


def _frequencies(known: np.ndarray):
    """For each word of the benchmark, the documents that have it; at the last place, all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for words in _words(batch.column(0)):
                place = np.searchsorted(known, np.unique(words))
                place = np.minimum(place, len(known) - 1)
                total[place[known[place] == np.unique(words)]] += 1
                total[-1] += 1
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["word", "n"])
    return run


def latent_space(rows: DataFrame, width: int, rank: int, seed: int = 11, turns: int = 2) -> np.ndarray:
    """The first right singular vectors of sparse rows (words array<int>, weights array<float>), width x rank.

    Randomised subspace iteration: every task multiplies its rows and sends one width x rank matrix.
    """
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, min(rank, width))))[0].astype(np.float32)
    for _ in range(turns):
        shared = rows.sparkSession.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(shared.value)
            for batch in batches:
                for words, weights in zip(batch.column(0), batch.column(1)):
                    w, x = words.values.to_numpy(), weights.values.to_numpy(zero_copy_only=False).astype(np.float32)
                    total[w] += x[:, None] * (x @ shared.value[w])
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["part"])

        product = np.zeros_like(basis)
        for part in rows.mapInArrow(multiply, "part binary").toLocalIterator():
            product += np.frombuffer(part[0], np.float32).reshape(basis.shape)
        basis = np.linalg.qr(product)[0].astype(np.float32)
    return basis


def _parts(words: np.ndarray) -> list[np.ndarray]:
    """The text in as few parts of about equal length as PART allows."""
    return np.array_split(words, -(-len(words) // PART))


def _search(items: list[tuple[int, np.ndarray, np.ndarray]], known, weights, rest: float, basis, same: float, alike: float):
    """Documents' passages against the items: doc_id, item_id, cosine, common (share of words in order)."""
    def vector(words: np.ndarray) -> np.ndarray:
        place = np.searchsorted(known, words)
        out = weights[place] @ basis[place]
        return out / max(np.linalg.norm(out), 1e-9)

    parts_of = [_parts(words) for _, words, _ in items]
    targets = np.array([vector(part) for parts in parts_of for part in parts], np.float32).T
    owner = np.repeat(np.arange(len(items)), [len(parts) for parts in parts_of])
    runs: dict[int, dict[int, list[int]]] = {}
    for k, (_, words, _) in enumerate(items):
        size = min(RUN, len(words))
        rarest = int(np.convolve(weights[np.searchsorted(known, words)], np.ones(size), "valid").argmax())
        runs.setdefault(size, {}).setdefault(int(shingle_hashes(words[rarest:rarest + size], size)[0]), []).append(k)
    run_keys = {size: np.array(sorted(keys), np.uint64) for size, keys in runs.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for doc, words in zip(batch.column(0).to_pylist(), _words(batch.column(1))):
                if not len(words):
                    continue
                place = np.minimum(np.searchsorted(known, words), len(known) - 1)
                inside = known[place] == words
                size = np.where(inside, weights[place], rest)
                cuts = np.arange(0, len(words), STEP)
                norm, hits = (np.add.reduceat(x, cuts) for x in (size ** 2, np.where(inside, size, 0) ** 2))
                pair = lambda x: x + np.append(x[1:], np.zeros_like(x[:1]), axis=0)
                norm, hits = np.sqrt(pair(norm)), np.sqrt(pair(hits))
                maybe = hits >= NEAR * norm  # a cosine can't be above this share
                copied = []
                for n, keys in run_keys.items():
                    own_runs = shingle_hashes(words, n)
                    same_run = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, own_runs), len(keys) - 1)] == own_runs)
                    copied += [(at, k) for at in same_run.tolist() for k in runs[n][int(own_runs[at])]]
                maybe[[at // STEP for at, _ in copied]] = True
                maybe = np.flatnonzero(maybe)
                if not len(maybe):
                    continue
                parts = np.unique(np.concatenate([maybe, np.minimum(maybe + 1, len(cuts) - 1)]))
                latent = np.zeros((len(cuts) + 1, basis.shape[1]), np.float32)
                for c in parts.tolist():
                    own = slice(c * STEP, (c + 1) * STEP)
                    here = place[own][inside[own]]
                    latent[c] = weights[here] @ basis[here]
                cosines = (latent[maybe] + latent[maybe + 1]) @ targets / norm[maybe, None]
                near = {(at, owner[row]) for at, row in zip(*np.nonzero(cosines >= NEAR))}
                exact = {(int(np.searchsorted(maybe, at // STEP)), k) for at, k in copied}
                near |= exact
                best: dict[int, tuple] = {}
                for at, k in near:
                    item, answer = items[k][1:]
                    start = max(0, int(maybe[at]) * STEP - len(item))
                    text = words[start:int(maybe[at]) * STEP + 2 * STEP + len(item)]
                    share = common_words(item, text) / len(item)
                    if len(item) < RUN and (at, k) not in exact:
                        continue
                    if share >= same or share >= alike and len(answer) and answer.tobytes() in text.tobytes():
                        best[k] = max(best.get(k, (0, -1)), (share, float(cosines[at, owner == k].max())))
                found += [(doc, items[k][0], cosine, share) for k, (share, cosine) in best.items()]
            if found:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*found), (pa.int64(), pa.int64(), pa.float64(), pa.float64()))], ["doc_id", "item_id", "cosine", "common"])
    return run


def leaks(docs: DataFrame, benchmark: DataFrame, same: float = SAME, alike: float = ALIKE) -> DataFrame:
    """Pairs of a document and a benchmark text that it holds: doc_id, item_id, cosine, common.

    benchmark has item_id, text and maybe answer; without that column the last five words are the answer.
    Benchmark texts of fewer than eight words are only found word for word; null and empty ones are left
    out. Rows without doc_id are searched too. Benchmarks are taken in blocks of about ROW_BLOCK rows.
    """
    spark = docs.sparkSession
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit("")
    asked = benchmark.select(F.col("item_id").cast("long"), "text", answer.alias("answer")).where("text is not null").distinct()

    def search(items: list[tuple[int, np.ndarray, np.ndarray]]) -> DataFrame:
        if not items:
            return spark.createDataFrame([], "doc_id long, item_id long, cosine double, common double")
        known = np.unique(np.concatenate([t for _, t, _ in items]))
        counts = np.zeros(len(known) + 1)
        for word, n in docs.select("text").mapInArrow(_frequencies(known), "word long, n long").groupBy("word").agg(F.sum("n")).collect():
            counts[word] = n
        weights = np.log((1 + counts[-1]) / (1 + counts[:-1])).astype(np.float32) + np.float32(0.01)
        rows = []
        for part in (part for _, words, _ in items for part in _parts(words)):
            place, often = np.unique(np.searchsorted(known, part), return_counts=True)
            rows.append((place.tolist(), (weights[place] * often).tolist()))
        basis = latent_space(spark.createDataFrame(rows, "words array<int>, weights array<float>"), len(known), len(rows))
        rest = float(np.median(weights))
        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _search(items, known, weights, rest, basis, same, alike), "doc_id long, item_id long, cosine double, common double")

    found, block, size = None, [], 0
    for row in asked.toLocalIterator():
        text, answer = _words(pa.array([row["text"], row["answer"]], pa.string()))
        if not len(text):
            continue
        block.append((row["item_id"], text, answer if len(answer) else text[-5:]))
        size += len(_parts(text))
        if size >= ROW_BLOCK:
            found, block, size = (cut(search(block)) if found is None else cut(found.union(search(block)))), [], 0
    last = search(block)
    return last if found is None else found.union(last)


def leaked_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark text found in a document."""
    return leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
