"""Exact deduplication: one row stays of all documents with the same text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.llm.frames import cut, only, table


def mark_copies(docs: DataFrame, keep_largest: bool = False,
                content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Rows are grouped by a 128-bit hash of the text. The row with the smallest doc_id stays, or with
    keep_largest the one with the largest. The texts of repeated hashes are then compared
    themselves, so that a collision never joins different texts: grouping by (hash, text) leaves
    one copy per task before the shuffle, however large a group is.

    A null text is empty. A row without doc_id stays only if no equal text has one. Rows that repeat
    a doc_id count in group_size and share its decision.
    """
    pick = F.max if keep_largest else F.min
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("_hash", content_hash(F.col("text")))
    rows = texts.select("doc_id", "_hash", F.sha2("text", 256).alias("text_sha256"))
    groups = rows.groupBy("_hash").agg(F.count("*").alias("group_size"), pick("doc_id").alias("keep_id"))
    repeated = cut(groups.where("group_size > 1").select("_hash"))
    apart = only(texts, repeated, "_hash").groupBy("_hash", "text").agg(
        F.count("*").alias("group_size"), pick("doc_id").alias("keep_id"))
    clashes = cut(apart.groupBy("_hash").agg(F.count("*").alias("n")).where("n > 1").select("_hash"))
    if clashes.isEmpty():
        marked = rows.join(groups, "_hash")
    else:
        single = only(rows, clashes, "_hash", "left_anti").join(groups, "_hash")
        mixed = (only(texts, clashes, "_hash").join(only(apart, clashes, "_hash"), ["_hash", "text"])
                 .withColumn("text_sha256", F.sha2("text", 256)))
        marked = single.unionByName(mixed.select(*single.columns))
    return marked.select("doc_id", "keep_id", "group_size",
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of equal texts, of which the latest row stays."""
    return mark_copies(table(spark, root, "documents"), keep_largest=True)
