"""Line deduplication: an exact set-similarity join of lines.

A line is the set of its five-word shingles. Its shingles are ordered by rarity, with the most frequent ones
of the corpus last. Lines alike enough then share one within a short prefix; how far back in the order it stands
and how long both lines are rules out most pairs before any is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voxspark.llm.frames import BROADCAST_ROWS, cut, free_disk, only, table
from voxspark.llm.near_copies import frequent_shingles
from voxspark.llm.words import EXACT, SPACES, blocks, mix, shingle_hashes, word_hashes, word_spans

SHINGLE, SHARE = 5, 75
PLACE = ["doc_id", "line_no"]


class Lines(NamedTuple):
    """The lines with words of a block of texts, and their distinct shingles in order of rarity."""

    row: np.ndarray
    number: np.ndarray
    sizes: np.ndarray
    line: np.ndarray  # of each shingle
    place: np.ndarray  # of each shingle within its line
    shingles: np.ndarray


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row of a block, number within the row, first byte and end of every line."""
    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[:len(starts)]
    ends = ends - (data[ends - 1] == 10)
    of = np.searchsorted(offsets, starts, "right") - 1
    return of, np.arange(len(starts)) - np.searchsorted(starts, offsets[of]), starts, ends


def _sorted_lines(line: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The order by line, then rarity: by one number that holds the line and the leading bits of the rarity.

    Only if these bits don't tell two rarities of a line apart are both sorted in full.
    """
    bits = int(line.max(initial=0)).bit_length()
    key = line.astype(np.uint64) << np.uint64(64 - bits) | rarity >> np.uint64(bits) if bits else rarity
    by = np.argsort(key)
    key, rarity_by = key[by], rarity[by]
    unclear = (key[1:] == key[:-1]) & (rarity_by[1:] != rarity_by[:-1])
    return np.lexsort((rarity, line)) if unclear.any() else by


def line_sets(texts: pa.Array, known: np.ndarray, order: np.ndarray) -> Iterator[Lines]:
    """Lines by blocks of texts; a line with fewer words than a shingle is one shingle."""
    for row, data, offsets in blocks(texts):
        of, number, starts, ends = line_spans(data, offsets)
        if not len(starts):
            continue
        a, b, cuts = word_spans(data, np.append(starts, len(data)))
        words, count = word_hashes(data, a, b), np.diff(cuts)
        line = np.repeat(np.arange(len(starts)), count)
        whole = np.flatnonzero(np.arange(len(words)) + SHINGLE <= cuts[line + 1])
        parts, lines = [shingle_hashes(words, SHINGLE)[whole]], [line[whole]]
        for m in range(1, SHINGLE):
            short = np.flatnonzero(count == m)
            parts.append(shingle_hashes(words, m)[cuts[short]] ^ np.uint64(m))
            lines.append(short)
        shingles, line = np.concatenate(parts), np.concatenate(lines)
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        often = np.uint64(1 << 63) + (order[at].astype(np.uint64) << np.uint64(32))
        by = _sorted_lines(line, np.where(known[at] == shingles, often, shingles >> np.uint64(1)))
        shingles, line = shingles[by], line[by]
        new = np.append(True, (shingles[1:] != shingles[:-1]) | (line[1:] != line[:-1]))[:len(line)]
        shingles, line = shingles[new], line[new]
        sizes = np.bincount(line, minlength=len(starts))
        used = sizes > 0
        rank = np.cumsum(used) - 1
        first = np.cumsum(sizes) - sizes
        yield Lines(row + of[used], number[used], sizes[used], rank[line], np.arange(len(line)) - first[line], shingles)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of the exact text of every line with words."""
    for batch in batches:
        docs = batch.column(0).to_numpy()
        for row, data, offsets in blocks(batch.column(1)):
            of, number, starts, ends = line_spans(data, offsets)
            filled = np.append(0, np.cumsum(~SPACES[data]))
            used = filled[ends] > filled[starts]
            text, check = (word_hashes(data, starts[used], ends[used], codes) for codes in (EXACT, mix(EXACT)))
            yield pa.record_batch([pa.array(text.view(np.int64)), pa.array(check.view(np.int64)), pa.array(docs[row + of[used]]),
                                   pa.array(number[used].astype(np.int32))], ["text", "check", *PLACE])


def _prefixes(share: int, frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for x in line_sets(batch.column(1), *frequent.value):
                n = x.sizes[x.line]
                early = x.place <= n + (-share * n) // 100
                line, n = x.line[early], n[early]
                most = (n - x.place[early]) * (100 + share) // share - n
                yield pa.record_batch([pa.array(x.shingles[early].view(np.int64)), pa.array(docs[x.row[line]]), pa.array(
                    x.number[line].astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(most.astype(np.int32))],
                    ["key", *PLACE, "n", "most"])
    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    none = np.array([2**64 - 1], np.uint64), np.ones(1, np.int64)
    for batch in batches:
        docs = batch.column(0).to_numpy()
        for x in line_sets(batch.column(1), *none):
            ends = pa.array(np.append(0, np.cumsum(x.sizes)).astype(np.int32))
            yield pa.record_batch([pa.array(docs[x.row]), pa.array(x.number.astype(np.int32)),
                                   pa.ListArray.from_arrays(ends, pa.array(x.shingles.view(np.int64)))], [*PLACE, "x"])


def repeated_lines(docs: DataFrame, share: int = SHARE) -> DataFrame:
    """Lines that repeat an earlier one: doc_id, line_no, earlier_doc_id, earlier_line_no.

    Lines are parted by line feeds, numbered from 0 and ordered by doc_id and number. A line is returned if an
    earlier one has the same text, or shingles with a Jaccard similarity of at least `share` percent. Lines
    without words, null texts and rows without doc_id have no part in it; rows that repeat a doc_id count as one
    if their texts are equal. Every other line of a document can stay.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    lines = docs.mapInArrow(_texts, "text long, check long, doc_id long, line_no int")
    copies = (lines.groupBy("text", "check").agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    later = cut(lines.join(copies, ["text", "check"]).where(F.struct(*PLACE) != F.col("first")).select(*PLACE, "first"))

    places = later.select(*PLACE)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, SHINGLE))
    entries = docs.mapInArrow(_prefixes(share, frequent), "key long, doc_id long, line_no int, n int, most int").join(
        F.broadcast(places) if places.count() <= BROADCAST_ROWS else places, PLACE, "left_anti")
    group = Window.partitionBy("key")
    entries = cut(entries.withColumns({"least": F.min("n").over(group), "c": F.count("*").over(group)})
                  .where("c > 1 and most >= least").select("key", F.struct(*PLACE).alias("line"), "n", "most"))
    free_disk(docs.sparkSession)

    lead = entries.groupBy("key").agg(F.min(F.struct("line", "n", "most")).alias("e"))
    pairs = entries.join(lead, "key").where("line > e.line and n <= e.most and e.n <= most").select("line", F.col("e.line").alias("earlier"))
    near = cut(_alike(pairs, docs, share))
    free_disk(docs.sparkSession)
    done = near.select("line").distinct()
    rest = entries.join(done, "line", "left_anti")
    other = entries.select("key", F.col("line").alias("earlier"), F.col("n").alias("n2"), F.col("most").alias("most2"))
    pairs = rest.join(other, "key").where("line > earlier and n <= most2 and n2 <= most").select("line", "earlier")
    near = near.union(_alike(pairs, docs, share)).groupBy("line").agg(F.min("earlier").alias("first"))
    return later.union(near.select("line.*", "first")).select(
        *PLACE, F.col("first.doc_id").alias("earlier_doc_id"), F.col("first.line_no").alias("earlier_line_no"))


def _alike(pairs: DataFrame, docs: DataFrame, share: int) -> DataFrame:
    """The pairs (line, earlier) whose whole sets are similar enough."""
    pairs = cut(pairs.distinct())
    used = cut(pairs.select("line.*").union(pairs.select("earlier.*")).distinct())
    docs = only(docs, cut(used.select("doc_id").distinct()), "doc_id")
    used = F.broadcast(used) if used.count() <= BROADCAST_ROWS else used
    sets = cut(docs.mapInArrow(_sets, "doc_id long, line_no int, x array<long>").join(used, PLACE)
               .select(F.struct(*PLACE).alias("line"), "x"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets, "line").join(sets.select(F.col("line").alias("earlier"), F.col("x").alias("y")), "earlier")
            .where(both * (100 + share) >= (F.size("x") + F.size("y")) * share).select("line", "earlier"))


def later_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the documents that an earlier line makes superfluous."""
    return repeated_lines(table(spark, root, "documents"))
