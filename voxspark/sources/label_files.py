"""Label tables delivered as CSV files."""

from __future__ import annotations

import csv
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxspark.catalog import LABEL_COLUMNS
from voxspark.functions.columns import parse_decimal, strip_ws
from voxspark.session import HadoopFS
from voxspark.sources.tables import SERIES_LABELS

# Texts that stand for a missing id or label.
MISSING = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")


def _read_as_text(spark: SparkSession, paths: list[str], wanted: list[str], required: list[str]) -> DataFrame:
    """The wanted columns of all files as text, found by name in each file's own header.

    Files with the same header line are read together, so there are as many
    reads as there are different column orders.
    """
    by_header: dict[str, list[str]] = defaultdict(list)
    for path in paths:
        fs = HadoopFS(spark, path)
        for file in fs.list_files(path):
            by_header[fs.first_line(file).lstrip("﻿")].append(file)
    if not by_header:
        raise FileNotFoundError(f"no label files below {', '.join(paths)}")
    out = None
    for header, files in sorted(by_header.items()):
        names = [name.strip() for name in next(csv.reader([header]), [])]
        missing = [c for c in required if c not in names]
        if missing:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        schema = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))])
        rows = spark.read.schema(schema).option("multiLine", True).option("escape", '"').option("header", True).option(
            "enforceSchema", True).csv(files)
        rows = rows.select(*[F.col(f"_{names.index(c)}").alias(c) if c in names else F.lit(None).cast("string").alias(c) for c in wanted],
                           F.col("_metadata.file_path").alias("file"))
        out = rows if out is None else out.unionByName(rows)
    return out


def _known(text: Column) -> Column:
    text = strip_ws(text)
    return F.when(~text.isin(*MISSING), text)


def _time(text: Column) -> Column:
    """A time with its own zone, or else in UTC."""
    text = strip_ws(text)
    return F.coalesce(F.concat(text, F.lit("Z")).try_cast("timestamp"), text.try_cast("timestamp"))


def read_label_files(spark: SparkSession, paths: list[str], id_column: str = "series_uid") -> tuple[DataFrame, DataFrame]:
    """Label rows in the schema of series_labels, and the labels that could not be read.

    Files have a header line and may differ in the order of their columns; columns
    that aren't needed are ignored, an absent id or label column raises
    ValueError. Every value is read as text and then turned into its declared type. A label that is
    neither missing nor a number becomes null, so that its row is not usable, and is listed in the second
    table: file, series_uid, label, value.
    """
    wanted = [id_column if f.name == "series_uid" else f.name for f in SERIES_LABELS.fields]
    text = _read_as_text(spark, paths, wanted, [id_column, *LABEL_COLUMNS]).withColumnRenamed(id_column, "series_uid")
    parse = {T.DoubleType(): lambda c: parse_decimal(_known(c)), T.TimestampType(): _time,
             T.IntegerType(): lambda c: parse_decimal(_known(c)).cast("int"), T.StringType(): lambda c: c}
    rows = text.select(*[(_known(F.col(f.name)) if f.name == "series_uid" else parse[f.dataType](F.col(f.name))).alias(f.name)
                         for f in SERIES_LABELS.fields])
    labels = F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).alias("value")) for c in LABEL_COLUMNS])
    unread = text.select("file", "series_uid", F.inline(labels)).where(
        _known(F.col("value")).isNotNull() & parse_decimal(F.col("value")).isNull())
    return rows, unread
