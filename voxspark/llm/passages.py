"""Substring deduplication: passages that several documents share, by an exact similarity join of paragraphs.

A paragraph is a run of PASSAGE words that begins where the text itself says so: at each place whose
three words have the smallest hash within ANCHOR places. The same passage therefore begins paragraphs at the
same words in every document, wherever it stands, and any repeat of 50 words holds at least one whole paragraph.

A paragraph is the set of its five-word shingles, ordered by rarity. Paragraphs alike enough share one within a
short prefix. Equal sets are one node of the join, however many documents hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voxspark.llm.components import components
from voxspark.llm.frames import BROADCAST_ROWS, cut, free_disk, only, table
from voxspark.llm.near_copies import frequent_shingles
from voxspark.llm.words import blocks, mix, shingle_hashes, word_hashes, word_spans

PASSAGE, ANCHOR, SHINGLE, SHARE = 26, 24, 5, 75


class Paragraphs(NamedTuple):
    """The paragraphs of a block of texts, and their shingles in rising order of a given rank."""

    row: np.ndarray
    at: np.ndarray  # first word
    content: np.ndarray
    shingles: np.ndarray  # one line each
    new: np.ndarray  # whether a shingle is the first of its kind in the line


def _least(x: np.ndarray, size: int, pick=np.minimum) -> np.ndarray:
    """The smallest value of every run of `size`."""
    done = 1
    while done < size:
        step = min(done, size - done)
        x, done = pick(x[:-step], x[step:]), done + step
    return x


def _contents(shingles: np.ndarray, new: np.ndarray) -> np.ndarray:
    """A number for each set: a hash, and above it 32 bits that tell whether an odd number of shingles falls on each.

    Two sets differ in at least as many shingles as bits.
    """
    odd = np.bitwise_xor.reduce(np.where(new, np.uint64(1) << (shingles & np.uint64(31)), np.uint64(0)), axis=1)
    return odd << np.uint64(32) | np.where(new, mix(shingles), np.uint64(0)).sum(1, dtype=np.uint64) >> np.uint64(32)


def paragraphs(texts: pa.Array, rank=lambda shingles: shingles) -> Iterator[Paragraphs]:
    for row, data, offsets in blocks(texts):
        starts, ends, rows = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        if len(words) < PASSAGE:
            continue
        marks = shingle_hashes(words, 3)
        least = _least(marks, ANCHOR)
        text_ends = np.repeat(rows[1:], np.diff(rows))[:len(least)]
        least[np.arange(len(least)) + ANCHOR + 2 > text_ends] = 0  # these places reach into the next text
        around = np.pad(least, ANCHOR - 1)
        at = np.flatnonzero(_least(around, ANCHOR, np.maximum)[:len(marks)] == marks)
        of = np.searchsorted(rows, at, "right") - 1
        whole = at + PASSAGE <= rows[of + 1]
        at, of = at[whole], of[whole]
        shingles = shingle_hashes(words, SHINGLE)
        ranks = rank(shingles)
        places = at[:, None] + np.arange(PASSAGE - SHINGLE + 1)
        places = np.take_along_axis(places, np.argsort(ranks[places], axis=1), 1)
        found = shingles[places]
        new = np.ones(found.shape, bool)
        new[:, 1:] = found[:, 1:] != found[:, :-1]
        yield Paragraphs(row + of, at - rows[of], _contents(found, new), found, new)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch.column(0).to_numpy()
        for x in paragraphs(batch.column(1)):
            yield pa.record_batch([pa.array(x.content.view(np.int64)), pa.array(docs[x.row]), pa.array(x.at.astype(np.int32))],
                                  ["content", "doc_id", "at"])


def _prefixes(share: int, frequent):
    """Index entries of each paragraph: key, content, doc_id, at, n (shingles), most (of a partner)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, order = frequent.value

        def rarity(shingles: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
            return np.where(known[at] == shingles, np.uint64(1 << 63) + order[at].astype(np.uint64), shingles >> np.uint64(1))

        for batch in batches:
            docs = batch.column(0).to_numpy()
            for x in paragraphs(batch.column(1), rarity):
                n, place = x.new.sum(1), x.new.cumsum(1) - 1
                line, column = np.nonzero(x.new & (place <= (n + (-share * n) // 100)[:, None]))
                n = n[line]
                most = (n - place[line, column]) * (100 + share) // share - n
                yield pa.record_batch([
                    pa.array(x.shingles[line, column].view(np.int64)), pa.array(x.content[line].view(np.int64)), pa.array(docs[x.row[line]]),
                    pa.array(x.at[line].astype(np.int32)), pa.array(n.astype(np.int8)), pa.array(most.astype(np.int8))],
                    ["key", "content", "doc_id", "at", "n", "most"])
    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch.column(0).to_numpy()
        for x in paragraphs(batch.column(1)):
            ends = np.append(0, x.new.sum(1).cumsum()).astype(np.int32)
            yield pa.record_batch([
                pa.array(x.content.view(np.int64)), pa.array(docs[x.row]), pa.array(x.at.astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(x.shingles[x.new].view(np.int64)))], ["content", "doc_id", "at", "shingles"])


def _few(df: DataFrame) -> DataFrame:
    """A checkpointed table, sent to every task if it is counted to be small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _possible(share: int) -> Column:
    """Whether two entries x and y of a key can be of sets alike enough, stand in two documents, and differ."""
    differ = F.bit_count(F.shiftrightunsigned(F.col("x.content").bitwiseXOR(F.col("y.content")), 32))
    return (F.expr("x.content <> y.content and x.n <= y.most and y.n <= x.most and least(x.first, y.first) < greatest(x.last, y.last)")
            & (differ * (100 + share) <= (F.col("x.n").cast("int") + F.col("y.n")) * (100 - share)))


def _alike(pairs: DataFrame, entries: DataFrame, texts: DataFrame, share: int) -> DataFrame:
    """The pairs (a, b) of contents whose whole sets are similar enough."""
    pairs = cut(pairs.select(F.least("x.content", "y.content").alias("a"), F.greatest("x.content", "y.content").alias("b")).distinct())
    nodes = cut(pairs.select(F.col("a").alias("content")).union(pairs.select("b")).distinct())
    samples = cut(only(entries, nodes, "content").groupBy("content").agg(F.min("sample").alias("p")).select("content", "p.*"))
    sets = only(texts, cut(samples.select("doc_id").distinct()), "doc_id").mapInArrow(
        _sets, "content long, doc_id long, at int, shingles array<long>")
    sets = cut(sets.join(_few(samples), ["content", "doc_id", "at"]).select("content", "shingles"))
    both = F.size(F.array_intersect("s", "t"))
    return cut(pairs.join(sets.select(F.col("content").alias("a"), F.col("shingles").alias("s")), "a")
               .join(sets.select(F.col("content").alias("b"), F.col("shingles").alias("t")), "b")
               .where(both * (100 + share) >= (F.size("s") + F.size("t")) * share).select("a", "b"))


def alike_paragraphs(texts: DataFrame, share: int = SHARE) -> DataFrame:
    """content, component: the clusters of different paragraphs that links between documents join.

    Each key's entries are first compared with one of them. Then every entry outside that one's component is
    compared with all of its key in other components, so a crowd of similar paragraphs makes no pairs of its own.
    """
    spark = texts.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_shingles(texts, SHINGLE))
    key = Window.partitionBy("key")
    entries = texts.mapInArrow(_prefixes(share, frequent), "key long, content long, doc_id long, at int, n byte, most byte")
    entries = entries.withColumns({
        "a": F.min("content").over(key), "b": F.max("content").over(key), "x": F.min("doc_id").over(key),
        "y": F.max("doc_id").over(key), "least": F.min("n").over(key)}).where("a < b and x < y and most >= least")
    entries = cut(entries.groupBy("key", "content", "n", "most").agg(
        F.min(F.struct("doc_id", "at")).alias("sample"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")))
    free_disk(spark)

    leads = entries.groupBy("key").agg(F.min_by(F.struct("content", "n", "most", "first", "last"), F.struct("n", "content")).alias("y"))
    row = F.struct("content", "n", "most", "first", "last")
    links = _alike(entries.select("key", row.alias("x")).join(leads, "key").where(_possible(share)), entries, texts, share)
    free_disk(spark)

    joined = components(links).withColumnRenamed("node", "content")
    row = F.struct("content", "n", "most", "first", "last", F.coalesce("component", "content").alias("component"))
    rest = entries.join(_few(joined), "content", "left").select("key", row.alias("y"))
    main = rest.groupBy("key").agg(F.min_by("y.component", F.struct("y.n", "y.content")).alias("main"))
    others = cut(rest.join(main, "key").where("y.component <> main").select("key", F.col("y").alias("x")))
    pairs = others.join(rest, "key").where(_possible(share) & F.expr("x.component <> y.component"))
    links = cut(links.union(_alike(pairs, entries, texts, share)))
    free_disk(spark)
    return components(links).withColumnRenamed("node", "content")


def repeated_passages(docs: DataFrame, share: int = SHARE) -> DataFrame:
    """Passages that stand in more than one document: doc_id, first_word, n_words, cluster_id, kept.

    Two paragraphs of different documents link if they are alike to `share` percent of their five-word shingles
    (Jaccard similarity); every such link counts, and a cluster is all that links lead to. A cluster's passage is
    kept in the document with the smallest doc_id and can be removed from the others. Neighbouring paragraphs with
    the same decision make one row. Repeats of 50 words or more are always found; shorter ones if they hold a whole
    paragraph. Texts with fewer words than a paragraph, null texts and rows without doc_id have no passages; a text
    that repeats itself alone isn't reported.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    clusters = alike_paragraphs(texts, share)
    places = texts.mapInArrow(_places, "content long, doc_id long, at int").distinct().join(_few(clusters), "content", "left")
    places = cut(places.select(F.coalesce("component", "content").alias("cluster_id"), "doc_id", "at"))
    free_disk(docs.sparkSession)
    first = places.groupBy("cluster_id").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    places = places.join(first, "cluster_id").withColumn("kept", F.col("doc_id") == F.col("first"))
    order = Window.partitionBy("doc_id", "kept").orderBy("at")
    runs = places.withColumn("new", (F.col("at") > F.lag("at", 1, -PASSAGE - 1).over(order) + PASSAGE).cast("int")).withColumn(
        "run", F.sum("new").over(order))
    return runs.groupBy("doc_id", "kept", "run").agg(
        F.min("at").alias("first_word"), (F.max("at") + PASSAGE - F.min("at")).alias("n_words"),
        F.min_by("cluster_id", "at").alias("cluster_id")).select("doc_id", "first_word", "n_words", "cluster_id", "kept")


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage that documents share, and in which document it stays."""
    return repeated_passages(table(spark, root, "documents"))
