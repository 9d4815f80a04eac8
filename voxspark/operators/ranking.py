"""Exact seeded ranks without a one-partition window, and quota arithmetic.

A seeded order is (md5(seed:salt:id), id). A global ``row_number`` over it
would run in one task; instead rows are ranked inside hash buckets (the first
hex digits of the digest) and a bucket's offset is the count of all earlier
buckets. The offsets table has at most 16**digits rows per stratum, a size
fixed by the parameter and not by the data, so broadcasting it is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxspark.functions.columns import seeded_hash


def hash_rank(df: DataFrame, id_col: str, seed: int, by: tuple[str, ...] | list[str] = (),
              salt: str = "", digits: int = 2, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: 0-based place of each row in the seeded order, within ``by``.

    ``by`` columns must not be null. Equal for the same seed and input whatever
    the partitioning.
    """
    by = list(by)
    d = df.withColumn("_h", seeded_hash(seed, id_col, salt=salt)).withColumn(
        "_b", F.substring("_h", 1, digits))
    local = d.withColumn(
        "_lr", F.row_number().over(Window.partitionBy(*by, "_b").orderBy("_h", id_col)) - 1)
    counts = d.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    return (local.join(F.broadcast(offsets), [*by, "_b"])
            .withColumn(rank_col, (F.col("_off") + F.col("_lr")).cast("long"))
            .drop("_h", "_b", "_lr", "_off"))


def class_counts(df: DataFrame, stratum: str) -> dict[int, int]:
    """Rows per stratum value: one aggregate whose result has one row per class."""
    return {int(r[0]): int(r[1]) for r in df.groupBy(stratum).count().collect()}


def largest_remainder(total: int, counts: dict[int, int]) -> dict[int, int]:
    """Share ``total`` over strata in proportion to ``counts``, exactly.

    Each stratum gets floor(total * c / N); the rest goes one by one to the
    largest fractional parts, ties to the stratum with more rows, then the lower
    value. Integer arithmetic, so no float rounding decides a quota.
    """
    n = sum(counts.values())
    if n == 0:
        return {s: 0 for s in counts}
    base = {s: (total * c) // n for s, c in counts.items()}
    rem = {s: (total * c) % n for s, c in counts.items()}
    left = total - sum(base.values())
    for s in sorted(counts, key=lambda s: (-rem[s], -counts[s], s))[:left]:
        base[s] += 1
    return base


def stratum_lookup(values: dict[int, int], stratum: str, default=None):
    """A column mapping each stratum value to its number in ``values``."""
    expr = None
    for s, v in values.items():
        expr = (F.when(F.col(stratum) == s, F.lit(v)) if expr is None
                else expr.when(F.col(stratum) == s, F.lit(v)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
