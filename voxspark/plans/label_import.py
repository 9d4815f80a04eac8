"""Import of the label table from the CSV files it is delivered in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxspark.catalog import LABEL_COLUMNS
from voxspark.operators.labels import clean_labels
from voxspark.session import new_work_dir, work_root
from voxspark.sources.label_files import read_label_files


def import_labels(spark: SparkSession, paths: list[str], unread_dir: str | None = None) -> DataFrame:
    """Usable labels of all files, one row per series.

    Labels that are no numbers are written to ``unread_dir`` (a fresh work folder
    by default) with the file and series they stand in; their rows are dropped.
    """
    rows, unread = read_label_files(spark, paths)
    unread.write.mode("errorifexists").parquet(unread_dir or new_work_dir(spark, "unread-labels"))
    work_root(spark)
    return clean_labels(rows.checkpoint()).select("series_uid", *LABEL_COLUMNS)
