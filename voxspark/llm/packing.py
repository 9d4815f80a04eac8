"""Best-fit packing: token pieces of all documents into few sequences of one length."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voxspark.llm.bins import evolve
from voxspark.llm.frames import BROADCAST_ROWS, cut, table
from voxspark.llm.tokens import WordEncoder
from voxspark.llm.words import small_batches
from voxspark.session import new_work_dir

END_ID = 2
SHARD = 32_768
"""Pieces that are packed together; a task holds their lengths only."""
ISLANDS, ROUNDS, GENERATIONS = 2, 2, 6
PIECES = "doc_id long, piece int, start long, length long, ids array<int>"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = END_ID) -> DataFrame:
    """The token pieces of every document: doc_id, piece, start, length, ids.

    vocabulary is the path of a .tiktoken file, read by the session's driver with the added tokens in the
    .json file of the same name; where a text holds one, it gets that token's id. A document is its ids and
    end_id; one of more than `capacity` ids is cut so that all pieces but the first are full. A null
    text is empty and gives the end id alone.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    with open(os.path.splitext(vocabulary)[0] + ".json", encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    known = docs.sparkSession.sparkContext.broadcast((ranks, added))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(*known.value)
        for batch in small_batches(batches):
            found, all_ids = [], []
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                all_ids += [ids, [end_id]]
                n = len(ids) + 1
                first = (n - 1) % capacity + 1
                for k, end in enumerate(range(first, n + 1, capacity)):
                    start = max(0, end - capacity) if k else 0
                    found.append((doc, k, start, end - start))
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))]
            ends = np.cumsum([0, *columns[3].to_numpy()]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(all_ids).astype(np.int32))))
            yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECES)


def _islands(capacity: int, generations: int, turn: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths, guests = row["lengths"], []
                for of in filter(None, row["elites"]):
                    bins: list[list[int]] = [[] for _ in range(max(of) + 1)]
                    for item, b in enumerate(of):
                        bins[b].append(item)
                    guests.append(bins)
                best = evolve(lengths, capacity, guests, row["shard"] * 1009 + row["island"] * 31 + turn, generations)
                bin_of = np.zeros(len(lengths), np.int32)
                for b, items in enumerate(best):
                    bin_of[items] = b
                yield pa.record_batch([pa.array([row["shard"]], pa.int64()), pa.array([row["island"]], pa.int32()),
                                       pa.array([lengths], pa.list_(pa.int32())), pa.array([bin_of], pa.list_(pa.int32())),
                                       pa.array([len(best)], pa.int32())], ["shard", "island", "lengths", "bins", "n_bins"])
    return run


def pack(pieces: DataFrame, capacity: int = 1024, shard: int = SHARD, islands: int = ISLANDS,
         rounds: int = ROUNDS, generations: int = GENERATIONS) -> DataFrame:
    """pieces with sequence_id and offset: their place in sequences of at most `capacity` tokens.

    A sequence is the ids of its pieces in the order of offset. They are written once under the shared
    checkpoint folder and join their places at the end; the packing itself handles lengths only.
    A full piece is a sequence by itself. The others are dealt at random to shards of about `shard`
    pieces. Each shard is packed by a grouping genetic algorithm on several islands, which are tasks of
    their own; after each round an island also gets its neighbour's best packing.
    """
    spark, folder, columns = pieces.sparkSession, new_work_dir(pieces.sparkSession, "pieces"), pieces.columns
    pieces.select("*", F.monotonically_increasing_id().alias("row"), F.xxhash64("doc_id", "piece", "ids").alias("mark")).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    whole = pieces.where(F.col("length") == capacity).select(
        *columns, (F.col("row") * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    part = pieces.where(F.col("length") < capacity).select("doc_id", "piece", "length", "row", "mark")
    n = part.count() // shard + 1
    shards = cut(part.groupBy(F.pmod(F.col("mark"), F.lit(n)).alias("shard"))
                 .agg(F.collect_list(F.struct(*part.columns)).alias("items")))
    none = F.array().cast("array<array<int>>")
    state = shards.select("shard", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                          F.col("items.length").cast("array<int>").alias("lengths"), none.alias("elites"))
    for turn in range(rounds):
        best = cut(state.repartition(n * islands, "shard", "island").mapInArrow(
            _islands(capacity, generations, turn), "shard long, island int, lengths array<int>, bins array<int>, n_bins int"))
        guests = best.select("shard", ((F.col("island") + 1) % islands).alias("island"), F.col("bins").alias("guest"))
        state = best.join(guests, ["shard", "island"]).select(
            "shard", "island", "lengths", F.array("bins", "guest").alias("elites"))
    chosen = best.groupBy("shard").agg(F.min_by("bins", F.struct("n_bins", "island")).alias("bins"))
    placed = (shards.join(chosen, "shard")
              .select("shard", F.explode(F.arrays_zip("items", "bins")).alias("x"))
              .select("x.items.*", ((F.col("shard") * (1 << 24) + F.col("x.bins")) * 2).alias("sequence_id")))
    before = Window.partitionBy("sequence_id").orderBy("doc_id", "piece", "mark", "row").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = cut(placed.select("row", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")))
    placed = pieces.where(F.col("length") < capacity).join(F.broadcast(placed) if placed.count() <= BROADCAST_ROWS else placed, "row")
    return placed.select(*columns, "sequence_id", "offset").union(whole)


def vocabulary(folder: str | None = None) -> str:
    """Path of the 50,000-token vocabulary in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_pylist()
        sums = pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
        yield batch.set_column(batch.schema.get_field_index("ids"), "ids_crc32", sums)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1,024 tokens, and a checksum for the ids."""
    packed = pack(token_pieces(table(spark, root, "documents"), vocabulary()))
    return packed.mapInArrow(_digests, PIECES.replace("ids array<int>", "ids_crc32 long") + ", sequence_id long, offset long")
