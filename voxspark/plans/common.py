"""Table access shared by the query modules: every query reads tables under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxspark.catalog import catalog_labels
from voxspark.operators.labels import clean_labels as _clean_labels
from voxspark.operators.labels import labels_long as _labels_long
from voxspark.sources.tables import read_table


def usable_labels(spark: SparkSession, root: str) -> DataFrame:
    return _clean_labels(read_table(spark, root, "series_labels"))


def label_catalog(spark: SparkSession, root: str):
    return catalog_labels(read_table(spark, root, "label_catalog"))


def long_labels(spark: SparkSession, root: str) -> DataFrame:
    return _labels_long(usable_labels(spark, root), label_catalog(spark, root))
