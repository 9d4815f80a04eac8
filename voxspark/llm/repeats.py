"""Removal of repeated strings: every byte that a string of `size` bytes covers which also begins elsewhere.

1. Each string belongs to an anchor, the part of GRAM bytes in it with the smallest hash. Equal strings have equal
   anchors, so a repeat can only be where an anchor occurs twice. Neighbouring strings with one anchor make a run.
2. Runs of equal text are repeats of each other as they are.
3. At the edges of a repeat, runs share the anchor but not all of their text. One of each kind is cut out of its
   document and sent to the task of its anchor, where Burrows-Wheeler transforms of these pieces are merged into
   intervals of repeated strings. Anchors with more pieces than a task should hold are spread over all tasks by
   the hashes of their strings instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.llm.frames import BROADCAST_ROWS, cut, free_disk, table
from voxspark.llm.slots import inside, slot, slot_set, slots
from voxspark.llm.transforms import repeated_places
from voxspark.llm.words import blocks, mix, span_hasher
from voxspark.session import HadoopFS, new_work_dir

SIZE, GRAM, STEP = 200, 100, 100
PIECES = 4_000
"""Pieces in a task, on average (some 1 MB of text)."""
CROWD = 50_000
"""Pieces of one anchor that are compared in one task, at most."""
OTHER = np.uint64(0xA24BAED4963EE407)
WHERE = "doc_id long, mark long, place long"
"""A run's document and, in one number, where its first (upper half) and its last string begin."""


class Runs(NamedTuple):
    """Runs of strings in a block of texts: row, place, hashes, and the bytes they stand in."""

    row: np.ndarray
    place: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    data: np.ndarray
    start: np.ndarray  # in data
    end: np.ndarray


def _place(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return first << 32 | last


def _least(x: np.ndarray, size: int) -> np.ndarray:
    """The smallest value of every run of `size`."""
    done = 1
    while done < size:
        step = min(done, size - done)
        x, done = np.minimum(x[:-step], x[step:]), done + step
    return x


def string_runs(texts: pa.Array, size: int, gram: int) -> Iterator[Runs]:
    for row, data, offsets in blocks(texts):
        if len(data) < size:
            continue
        spans, place = span_hasher(data), np.arange(len(data) + 1)
        grams = spans(place[:-gram], place[gram:])
        marked = grams & np.uint64(0xFFFFFFFF00000000) | place[:len(grams)].astype(np.uint64)
        at = (_least(marked, size - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        whole = place[:len(at)] + size <= np.repeat(offsets[1:], np.diff(offsets))[:len(at)]
        turn = at[1:] != at[:-1]
        first = np.flatnonzero(whole & np.append(True, turn | ~whole[:-1]))
        last = np.flatnonzero(whole & np.append(turn | ~whole[1:], True))
        of = np.searchsorted(offsets, first, "right") - 1
        yield Runs(row + of, _place(first - offsets[of], last - offsets[of]), grams[at[first]], spans(first, last + size), data, first, last + size)


def _long(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _anchors(size: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs in string_runs(batch.column(0), size, gram):
                anchor, n = np.unique(runs.anchor, return_counts=True)
                yield pa.record_batch([_long(anchor), pa.array(n)], ["anchor", "n"])
    return run


def _shared_runs(size: int, gram: int, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs in string_runs(batch.column(2), size, gram):
                used = inside(shared.value, runs.anchor)
                row = pa.array(runs.row[used])
                yield pa.record_batch([_long(runs.anchor[used]), _long(runs.content[used]), batch.column(0).take(row), batch.column(1).take(row),
                                       pa.array(runs.place[used])], ["anchor", "content", "doc_id", "mark", "place"])
    return run


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that follow each other without a gap, as one."""
    for batch in batches:
        doc, mark, place = (c.fill_null(0).to_numpy() for c in batch.columns)
        first, last = place >> 32, place & 0xFFFFFFFF
        new = np.append(True, (mark[1:] != mark[:-1]) | (doc[1:] != doc[:-1]) | (first[1:] != last[:-1] + 1))[:len(place)]
        end = last[np.append(new[1:], True)[:len(place)]]
        rows = batch.filter(pa.array(new))
        yield rows.set_column(2, "place", pa.array(_place(first[new], end)))


def _place_code(mark: np.ndarray, place: np.ndarray) -> np.ndarray:
    return mix(mark.view(np.uint64) + mix(place.view(np.uint64)))


def _place_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([pa.array(slots(_place_code(batch.column(0).to_numpy(), batch.column(1).to_numpy())))], ["slot"])


def _pieces(size: int, gram: int, shared, wanted):
    """The text of the wanted runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(1).to_numpy()
            for runs in string_runs(batch.column(2), size, gram):
                used = np.flatnonzero(inside(shared.value, runs.anchor) & inside(wanted.value, _place_code(marks[runs.row], runs.place)))
                row = pa.array(runs.row[used])
                texts = [runs.data[a:b].tobytes() for a, b in zip(runs.start[used].tolist(), runs.end[used].tolist())]
                yield pa.record_batch([_long(runs.anchor[used]), batch.column(0).take(row), batch.column(1).take(row), pa.array(runs.place[used] >> 32),
                                       pa.array(texts, pa.binary())], ["anchor", "doc_id", "mark", "first", "text"])
    return run


def _merged(size: int, step: int):
    """Runs of repeated strings among the pieces of a task."""
    def run(pieces: pa.Table) -> pa.Table:
        texts = pieces["text"].to_pylist()
        starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        found = repeated_places(texts, size, step)
        of = np.searchsorted(starts, found, "right") - 1
        new = np.append(True, (found[1:] != found[:-1] + 1) | (of[1:] != of[:-1]))[:len(found)]
        first, last = found[new], found[np.append(new[1:], True)[:len(found)]]
        of = of[new]
        at, rows = pieces["first"].to_numpy()[of] - starts[of], pieces.select(["doc_id", "mark"]).take(pa.array(of))
        return rows.append_column("place", pa.array(_place(first + at, last + at)))
    return run


def _single_strings(size: int):
    """Two hashes of each string of a piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, text in enumerate(batch.column(3).to_pylist()):
                data, at = np.frombuffer(text, np.uint8), np.arange(len(text) - size + 1)
                one = span_hasher(data)(at, at + size)
                two = span_hasher(data ^ np.uint8(0x55))(at, at + size) + OTHER
                row = pa.array(np.full(len(at), k))
                yield pa.record_batch([_long(one), _long(two), *(batch.column(c).take(row) for c in (0, 1)),
                                       pa.array(at + batch.column(2)[k].as_py())], ["one", "two", "doc_id", "mark", "first"])
    return run


def _near(rows: DataFrame) -> DataFrame:
    """A checkpointed table, to be broadcast if it is counted to be small."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def repeated_runs(texts: DataFrame, size: int = SIZE, gram: int = GRAM, step: int = STEP, crowd: int = CROWD) -> DataFrame:
    """Where strings begin that begin elsewhere too: doc_id, mark, and places, a list of runs.

    texts has doc_id, mark (a hash that tells a document's text from others) and text.
    """
    spark, folder = texts.sparkSession, new_work_dir(texts.sparkSession, "runs")
    anchors = texts.select("text").mapInArrow(_anchors(size, gram), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    shared = slot_set(anchors.where("n > 1").select(slot(F.col("anchor")).alias("slot")))
    texts.select("doc_id", "mark", "text").mapInArrow(_shared_runs(size, gram, shared), "anchor long, content long, " + WHERE).write.parquet(folder)
    runs, kind = spark.read.parquet(folder), ["anchor", "content"]
    free_disk(spark)

    kinds = cut(runs.groupBy(*kind).count())
    mixed = cut(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"))
    edges = cut(kinds.select(*kind).join(_near(mixed), "anchor", "left_semi"))
    edges = runs.join(_near(edges), kind).groupBy(*kind).agg(F.min(F.struct("mark", "place")).alias("one")).select("one.*")
    wanted = slot_set(edges.mapInArrow(_place_slots, "slot long"))
    free_disk(spark)

    single = cut(kinds.where("count = 1").select(*kind))
    equal = runs.join(_near(single), kind, "left_anti").select("doc_id", "mark", "place").mapInArrow(_joined, WHERE)
    pieces = texts.select("doc_id", "mark", "text").mapInArrow(
        _pieces(size, gram, shared, wanted), "anchor long, doc_id long, mark long, first long, text binary")
    total = mixed.agg(F.coalesce(F.sum("kinds"), F.lit(0))).first()[0]
    crowded = mixed.where(F.col("kinds") > crowd).select("anchor")
    few = pieces.join(crowded, "anchor", "left_anti").withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(total // PIECES + 1)))
    found = equal.union(few.groupBy("part").applyInArrow(_merged(size, step), WHERE))
    if not crowded.isEmpty():
        strings = cut(pieces.join(crowded, "anchor", "left_semi").select("doc_id", "mark", "first", "text").mapInArrow(
            _single_strings(size), "one long, two long, doc_id long, mark long, first long"))
        often = strings.distinct().groupBy("one", "two").count().where("count > 1").drop("count")
        found = found.union(strings.join(often, ["one", "two"]).select("doc_id", "mark", F.col("first") * (1 << 32) + F.col("first")))
    found = cut(found.repartition("doc_id", "mark").groupBy("doc_id", "mark").agg(F.collect_list("place").alias("places")))
    HadoopFS(spark, folder).delete(folder)
    return found


def _strip(size: int):
    """Texts without the bytes that repeated strings cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, rest = [], [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    place = found.values.to_numpy()
                    np.add.at(edge, place >> 32, 1)
                    np.add.at(edge, (place & 0xFFFFFFFF) + size, -1)
                gone = np.cumsum(edge[:-1]) > 0
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                spans.append(int((gone & ~np.append(False, gone[:-1])).sum()) if len(data) else 0)
                rest.append(data[~gone].tobytes())
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                                   pa.array(rest, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "rest"])
    return run


def strip_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Every document without its repeated strings: doc_id, n_bytes, n_removed, n_spans, rest.

    Texts are taken as UTF-8 bytes, so rest is binary and may begin or end within a character. A byte goes if a
    string of `size` bytes covers it that begins anywhere else too, in the same text or another; no string reaches
    from one text into the next. All occurrences go, the first one as well. Null texts are empty. Rows that repeat
    a doc_id are documents of their own, null ids are kept, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("mark"), "text")
    runs = repeated_runs(texts, size, size // 2, size // 2 if size % 2 == 0 else size)
    free_disk(docs.sparkSession)
    marks = _near(cut(runs.select("mark").distinct()))
    runs = runs.select(F.col("doc_id").alias("doc"), F.col("mark").alias("text_mark"), "places")
    some = texts.join(marks, "mark", "left_semi").join(
        runs, F.col("doc_id").eqNullSafe(F.col("doc")) & (F.col("mark") == F.col("text_mark")), "left")
    none = texts.join(marks, "mark", "left_anti").withColumn("places", F.lit(None).cast("array<long>"))
    return some.select("doc_id", "text", "places").union(none.select("doc_id", "text", "places")).mapInArrow(_strip(size), "doc_id long, n_bytes long, n_removed long, n_spans long, rest binary")


def stripped_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a checksum of what is left."""
    return strip_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))
