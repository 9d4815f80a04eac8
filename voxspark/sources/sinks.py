"""Table sinks: writes partitioned by a key, sized by Spark rather than by the key's skew."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` under ``path`` in one folder per value of ``by`` (``by=value/``).

    The ``rebalance`` hint groups rows of a key into few tasks, so each folder
    gets few files, while adaptive execution still splits a key that holds a
    large share of the rows over several tasks. The target must not exist yet.
    """
    df.hint("rebalance", *by).write.mode("errorifexists").partitionBy(*by).format(fmt).save(path)
