"""One-row summaries of several DataFrames, side by side, without a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*one_row: DataFrame) -> DataFrame:
    """Put one-row aggregates with distinct, non-null columns into one row.

    The parts are unioned (missing columns as null) and folded by one global
    ``max`` per column, so the plan stays a union of partial aggregates with no
    nested-loop or cartesian join.
    """
    u = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), one_row)
    return u.agg(*[F.max(c).alias(c) for c in u.columns])


def row_counts(**frames: DataFrame) -> DataFrame:
    """One row with the number of rows of each named DataFrame (column = name)."""
    return side_by_side(*[df.agg(F.count(F.lit(1)).alias(name)) for name, df in frames.items()])
