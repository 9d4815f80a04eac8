"""Quality classifier: expected grade and chance of the top grade for every document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.llm import ordinal
from voxspark.llm.frames import table

TOP = 2
LABELLED = 20_000
"""Graded documents that the model is fitted on, at most; every document is then scored."""


def grades(labels: DataFrame) -> DataFrame:
    """doc_id and grade: 0 for toxic texts, 1 for other bad ones, 2 for good ones. Rows with a null are left out."""
    return labels.dropna(subset=["doc_id", "quality", "toxic"]).select(
        "doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(TOP).alias("grade"))


def fit_quality(docs: DataFrame, rated: DataFrame, labelled: int = LABELLED) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds from graded documents (doc_id, grade), at most `labelled` of them.

    With more, those with the smallest hash of doc_id are taken. Without any, the model accepts all texts.
    """
    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(list(ordinal.features(batch.column(2))), pa.list_(pa.int32()))
            yield pa.record_batch([batch.column(0), batch.column(1), found], ["doc_id", "grade", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = list(batches)
        if sum(b.num_rows for b in known):
            known = pa.Table.from_batches(known).sort_by("doc_id").combine_chunks()
            rows = known["features"].combine_chunks()
            ends, values = rows.offsets.to_numpy(), rows.values.to_numpy()
            weights, cuts = ordinal.fit([values[a:b] for a, b in zip(ends[:-1], ends[1:])], known["grade"].to_numpy(), TOP + 1)
            yield pa.record_batch([pa.array([weights.astype("<f4").tobytes()], pa.binary()), pa.array([cuts])], ["weights", "cuts"])

    chosen = F.broadcast(rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled).select("doc_id", F.col("grade").cast("int")))
    model = (docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("doc_id").cast("long"), "grade", "text")
             .mapInArrow(prepare, "doc_id long, grade int, features array<int>").repartition(1)
             .mapInArrow(fit, "weights binary, cuts array<double>").first())
    if model is None:
        return np.zeros(ordinal.BUCKETS, np.float32), np.full(TOP, -1.0)
    return np.frombuffer(model["weights"], "<f4"), np.array(model["cuts"])


def _chances(texts: pa.Array, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    weights, cuts = model
    return ordinal.sigmoid(ordinal.scores(list(ordinal.features(texts)), weights)[:, None] - cuts)


def rate(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], least: float = 0.5) -> DataFrame:
    """doc_id, expected_grade, tail_probability (of the top grade) and kept for every row; null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = _chances(batch.column(1), shared.value)
            yield pa.record_batch([batch.column(0), pa.array(above.sum(1)), pa.array(above[:, -1]), pa.array(above[:, -1] >= least)],
                                  ["doc_id", "expected_grade", "tail_probability", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, expected_grade double, tail_probability double, kept boolean")


def select_good(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], least: float = 0.5) -> DataFrame:
    """The rows of docs, with all their columns, whose chance of the top grade is at least `least`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_chances(batch.column(place), shared.value)[:, -1] >= least))

    return docs.mapInArrow(run, docs.schema)


def rated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the grade that the model expects for it."""
    docs = table(spark, root, "documents")
    return rate(docs, fit_quality(docs, grades(table(spark, root, "labels"))))
