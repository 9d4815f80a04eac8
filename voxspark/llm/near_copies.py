"""Exact similarity join of documents on word shingles, by token-combination prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches a share. All sets are
put in one order: rare shingles first, then the frequent ones by rising count. Documents that link
must then meet early in that order:

- Rare shingles are indexed one by one, from a prefix a little longer than one common shingle
  needs, so that a pair has to share several of them.
- Where the prefix reaches frequent shingles, these are indexed as combinations of two that stand
  close together. Among a pair's first common shingles two always do: the shingles between them are
  not common, and there are too few of these to part every two.

Each entry knows the largest partner that it still admits from its place in the order. Groups of many
similar documents are joined through the smallest document of each entry first, then through others drawn at
random; pairs are only then made between documents that no link has joined yet. A bitmap of each set tells most
pairs that differ too much apart before they are made. Every pair is verified on the whole sets.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.llm.components import components
from voxspark.llm.frames import cut, free_disk, only, table
from voxspark.llm.words import mix, shingle_sets, small_batches

SALT = np.uint64(0x5851F42D4C957F2D)
SHINGLE, SHARE = 5, 75
SHARED = 8
"""Rare shingles that a pair must share in its prefixes."""
REACH = 8
"""Places between two frequent shingles of a combination, at most."""
FREQUENT = 32
PIVOTS = 8
"""Documents that all others of a crowded key are compared with in a round."""
LISTED = 1_000_000
"""Frequent shingles that are sent to every task (8 MB); all others count as rare, which is as exact."""


PARITY = [f"p{k}" for k in range(8)]


def _parities(shingles: np.ndarray) -> list[int]:
    """512 bits, each telling whether an odd number of shingles falls on it, as 8 numbers.

    Two sets differ in at least as many shingles as bits.
    """
    odd = np.bincount((shingles & np.uint64(511)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64).tolist()


def _profile(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), mix(s).sum(dtype=np.uint64), mix(s ^ SALT).sum(dtype=np.uint64), *_parities(s))
                    for s in shingle_sets(batch.column(1), size)]
            columns = [pa.array(np.array(c, np.uint64).view(np.int64)) for c in zip(*rows)]
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "n_shingles", "s1", "s2", *PARITY])
    return run


def _repeated(size: int):
    """Shingles that several documents of a batch have, with their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = np.concatenate([*shingle_sets(batch.column(0), size), np.zeros(0, np.uint64)])
            shingles.sort()
            keys, more = np.unique(shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(more + 1)], ["key", "n"])
    return run


def frequent_shingles(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in rising order, and the place of each by frequency."""
    common = (texts.select("text").mapInArrow(_repeated(size), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "key").limit(LISTED).toPandas())
    known = np.append(common["key"].to_numpy(np.int64).view(np.uint64), np.uint64(2**64 - 1))
    rank = np.argsort(known, kind="stable")
    return known[rank], len(known) - rank


def _bounds(n: int, share: int) -> tuple[int, int, int]:
    """For a set of n: shingles common with any partner at least, those to find alone, and those among
    which two stand close together (the rest of both sets can't part more)."""
    common = -(-share * n // 100)
    return common, min(SHARED, common), (100 - share) * n // share // REACH + 1


def _entries(size: int, share: int, frequent):
    """Index entries of each document: key, doc_id, n, most (largest partner), weight."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, order = frequent.value
        for batch in small_batches(batches):
            keys, docs, sizes, most, weights = [], [], [], [], []
            for doc, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), size)):
                n = len(shingles)
                if not n:
                    continue
                common, need, gaps = _bounds(n, share)
                place = np.searchsorted(known, shingles)
                often = known[np.minimum(place, len(known) - 1)] == shingles
                rare, later = shingles[~often], shingles[often]
                single = rare[:n - common + need]
                found = [(single, n - np.arange(len(single)) + need - 1, 1)]
                prefix = n - common + need + gaps - len(rare)
                if prefix > 0 and len(later):
                    smallest = _bounds(-(-share * n // 100), share)
                    if smallest[0] < smallest[1] + smallest[2]:
                        found.append((later, np.full(len(later), n), SHARED))
                    later = later[np.argsort(order[place[often]], kind="stable")][:prefix]
                    for apart in range(1, min(REACH + 1, len(later))):
                        pair = mix(later[:-apart] * np.uint64(3) + later[apart:])
                        found.append((pair, n - len(rare) - np.arange(len(pair)) + need + gaps, SHARED))
                for key, reach, weight in found:
                    keys.append(key)
                    docs.append(np.full(len(key), doc, np.int64))
                    sizes.append(np.full(len(key), n, np.int32))
                    most.append((np.minimum(reach, n) * (100 + share) // share - n).astype(np.int32))
                    weights.append(np.full(len(key), weight, np.int8))
            if keys:
                yield pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(docs)),
                                       pa.array(np.concatenate(sizes)), pa.array(np.concatenate(most)),
                                       pa.array(np.concatenate(weights))], ["key", "doc_id", "n", "most", "weight"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = [s.view(np.int64) for s in shingle_sets(part.column(1), size)]
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                values = pa.array(np.concatenate(sets))
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)],
                                      ["doc_id", "shingles"])
    return run


def _near_enough(share: int, n: str, other: str, suffix: str) -> Column:
    """Whether two rows with PARITY columns can be similar enough: bits that differ stand for shingles that do."""
    differ = sum(F.bit_count(F.col(p).bitwiseXOR(F.col(p + suffix))) for p in PARITY)
    return differ * (100 + share) <= (F.col(n) + F.col(other)) * (100 - share)


def _verify(pairs: DataFrame, profile: DataFrame, texts: DataFrame, size: int, share: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough; bitmaps first leave out most others."""
    one = profile.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n"), *PARITY)
    two = profile.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("n_2"), *(F.col(p).alias(f"{p}_2") for p in PARITY))
    pairs = cut(pairs.join(one, "a").join(two, "b").where(_near_enough(share, "n", "n_2", "_2")).select("a", "b"))
    ids = cut(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    sets = only(texts, ids, "doc_id").mapInArrow(_sets(size), "doc_id long, shingles array<long>")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(both * (100 + share) >= (F.size("x") + F.size("y")) * share).select("a", "b"))


def _join_crowds(entries: DataFrame, profile: DataFrame, texts: DataFrame, size: int, share: int) -> tuple[DataFrame, DataFrame]:
    """Entries of the keys that still part components, and links found on the way.

    In a large group of near copies many documents are too unlike the first leader, but like others. So the documents
    of crowded keys are compared with PIVOTS others of their key, drawn anew each round, as long as a round spares a
    tenth of the pairs between components. A round makes pairs in proportion to the entries.
    """
    spark, before = texts.sparkSession, None
    links = spark.createDataFrame([], "a long, b long")
    for turn in itertools.count():
        parts = entries.groupBy("key", "component").agg(F.count("*").alias("c"))
        keys = parts.groupBy("key").agg(F.sum("c").alias("c"), (F.pow(F.sum("c"), 2) - F.sum(F.pow("c", F.lit(2)))).alias("between"))
        keys = cut(keys.where("between > 0"))
        entries = cut(entries.join(keys.select("key"), "key"))
        crowded = keys.where(F.col("between") > F.col("c") * PIVOTS * 2)
        left = crowded.agg(F.coalesce(F.sum("between"), F.lit(0.0))).first()[0]
        if not left or before is not None and left > 0.9 * before:
            return entries, links
        before, group, me = left, entries.join(crowded.select("key"), "key"), F.struct("doc_id", "n", "most", "component")
        pivots = group.groupBy("key").agg(F.array(*[F.min_by(me, F.xxhash64("doc_id", F.lit(turn * PIVOTS + k))) for k in range(PIVOTS)]).alias("p"))
        pivots = pivots.select("key", F.explode(F.array_distinct("p")).alias("p"))
        pairs = group.join(pivots, "key").where("component <> p.component and n <= p.most and p.n <= most").select(
            F.least("doc_id", "p.doc_id").alias("a"), F.greatest("doc_id", "p.doc_id").alias("b")).distinct()
        found = cut(_verify(pairs, profile, texts, size, share))
        links = links.union(found)
        of = cut(entries.select("doc_id", "component").distinct())
        ends = found.join(of.select(F.col("doc_id").alias("a"), F.col("component").alias("x")), "a").join(
            of.select(F.col("doc_id").alias("b"), F.col("component").alias("y")), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
        merged = components(ends).select(F.col("node").alias("component"), F.col("component").alias("joined"))
        entries = cut(entries.join(merged, "component", "left").select(
            "key", "doc_id", "n", "most", "weight", F.coalesce("joined", "component").alias("component")))
        free_disk(spark)


def near_copies(docs: DataFrame, size: int = SHINGLE, share: int = SHARE) -> DataFrame:
    """One row per doc_id: n_shingles and component_id, the smallest doc_id that links lead to.

    Documents link when their sets of `size`-word shingles have a Jaccard similarity of at least
    `share` percent. A text with fewer words is one shingle; one without words, or null, links with
    nothing. Rows without doc_id are left out; of rows that repeat one, the longest text counts.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    columns = ["n_shingles", "s1", "s2", *PARITY]
    profile = cut(texts.mapInArrow(_profile(size), "doc_id long, " + ", ".join(f"{c} long" for c in columns))
                  .groupBy("doc_id").agg(F.max(F.struct(*columns)).alias("p")).select("doc_id", "p.*"))
    same = (profile.where("n_shingles > 0").groupBy("n_shingles", "s1", "s2")
            .agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    copies = cut(profile.join(same, ["n_shingles", "s1", "s2"]).where("doc_id <> first").select("doc_id", "first"))
    texts = only(texts, copies.select("doc_id"), "doc_id", "left_anti")

    frequent = spark.sparkContext.broadcast(frequent_shingles(texts, size))

    entries = texts.mapInArrow(_entries(size, share, frequent), "key long, doc_id long, n int, most int, weight byte")
    limits = entries.groupBy("key").agg(F.count("*").alias("c"), F.min("n").alias("least"), F.max("most").alias("top"))
    entries = cut(entries.join(limits.where("c > 1"), "key").where("most >= least and n <= top").drop("c", "least", "top"))
    free_disk(spark)

    pivot = entries.groupBy("key").agg(F.min(F.struct("n", "doc_id", "most")).alias("p"))
    pairs = (entries.join(pivot, "key").where("doc_id <> p.doc_id and n <= p.most and p.n <= most")
             .groupBy(F.col("p.doc_id").alias("a"), F.col("doc_id").alias("b")).agg(F.sum("weight").alias("w"), F.min("p.n").alias("n"))
             .where(F.col("w") >= F.least(F.lit(SHARED), F.ceil(F.col("n") * share / 100))))
    links = cut(_verify(pairs.select("a", "b"), profile, texts, size, share))
    free_disk(spark)

    joined = components(links).withColumnRenamed("node", "doc_id")
    rest = cut(entries.join(joined, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
    free_disk(spark)
    rest, more = _join_crowds(rest, profile, texts, size, share)
    links = links.union(more)
    rest = rest.join(profile.select("doc_id", *PARITY), "doc_id")
    other = rest.select("key", *(F.col(c).alias(f"{c}_2") for c in ("doc_id", "n", "most", "component", "weight", *PARITY)))
    pairs = (rest.join(other, (rest["key"] == other["key"]) & F.expr("component < component_2 and n <= most_2 and n_2 <= most")
                       & _near_enough(share, "n", "n_2", "_2"))
             .groupBy(F.col("doc_id").alias("a"), F.col("doc_id_2").alias("b"))
             .agg(F.sum(F.least("weight", "weight_2")).alias("w"), F.min(F.least("n", "n_2")).alias("n"))
             .where(F.col("w") >= F.least(F.lit(SHARED), F.ceil(F.col("n") * share / 100))))
    links = links.union(cut(_verify(pairs.select("a", "b"), profile, texts, size, share)))
    free_disk(spark)
    links = links.union(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    groups = components(links).withColumnRenamed("node", "doc_id")
    return profile.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_copies(table(spark, root, "documents"))
