"""Small helpers that the corpus operators share."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.session import work_root

BROADCAST_ROWS = 2_000_000
"""Rows of one or two numbers that are sent to every executor at most (some 40 MB)."""


def cut(df: DataFrame) -> DataFrame:
    """The rows written once under the shared checkpoint folder, so that later steps reread them."""
    work_root(df.sparkSession)
    return df.checkpoint()


def free_disk(spark: SparkSession) -> None:
    """Remove shuffle files and checkpoints that no table needs any more.

    Spark does so once the driver has collected its garbage, which may not happen between two long steps. Python's comes
    first: its data frames refer to each other in circles, and each keeps the shuffle files of its plan. Their end is
    reported to the JVM once a second. The files of the last step only go with a second collection.
    """
    gc.collect()
    for pause in (1.2, 0.3):
        time.sleep(pause)
        spark.sparkContext._jvm.System.gc()


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def only(df: DataFrame, ids: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Rows of df whose id is among ids (or is not, with left_anti).

    The ids, a checkpointed one-column table, are broadcast if they are counted to be few;
    otherwise both sides are shuffled on the id.
    """
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, column, how)
