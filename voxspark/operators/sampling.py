"""Exact-size samples, stratified splits and folds of usable label rows.

All draws are seeded hash orders (``ranking.hash_rank``), so a given seed and
input give the same rows under any partitioning. Class counts and quotas are
one small aggregate brought to the driver (one row per stratum).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxspark.catalog import PRIMARY_LABEL
from voxspark.operators.ranking import class_counts, hash_rank, largest_remainder, stratum_lookup

# Error texts of the series selection.
SHORT_POSITIVES = "Not enough positive samples for balanced sampling"
SHORT_NEGATIVES = "Not enough negative samples for balanced sampling"
BAD_STRATEGY = "sampling strategy must be 'balanced', 'stratified', or 'all'."
TOO_FEW_IN_CLASS = ("The least populated class in y has only 1 member, which is too few. "
                    "The minimum number of groups for any class cannot be less than 2.")

STRATEGIES = ("all", "balanced", "stratified")


def _with_stratum(df: DataFrame, strat_col: str) -> DataFrame:
    return df.withColumn("_stratum", F.col(strat_col).cast("int"))


def balanced_sample(df: DataFrame, n: int, seed: int, strat_col: str = PRIMARY_LABEL,
                    id_col: str = "series_uid") -> DataFrame:
    """n // 2 rows with stratum 1 and n - n // 2 with stratum 0, then a seeded shuffle.

    Returns the input columns plus ``pos`` (0..n-1, place in the shuffle).
    Raises ValueError when a class has fewer rows than its quota.
    """
    n_pos, n_neg = n // 2, n - n // 2
    cls = df.withColumn(
        "_cls", F.when(F.col(strat_col) == 1, F.lit(1)).when(F.col(strat_col) == 0, F.lit(0)))
    cls = cls.filter(F.col("_cls").isNotNull())
    counts = class_counts(cls, "_cls")
    if counts.get(1, 0) < n_pos:
        raise ValueError(SHORT_POSITIVES)
    if counts.get(0, 0) < n_neg:
        raise ValueError(SHORT_NEGATIVES)
    ranked = hash_rank(cls, id_col, seed, by=["_cls"], salt="class", rank_col="_r")
    quota = F.when(F.col("_cls") == 1, F.lit(n_pos)).otherwise(F.lit(n_neg))
    taken = ranked.filter(F.col("_r") < quota).drop("_r", "_cls")
    return hash_rank(taken, id_col, seed, salt="shuffle", rank_col="pos").withColumn(
        "pos", F.col("pos").cast("int"))


def stratified_quotas(counts: dict[int, int], n: int) -> dict[int, int]:
    """Rows each stratum keeps in an exact stratified sample of n rows.

    The left-out count N - n is shared in proportion to the class sizes by
    largest remainder; a stratum keeps the rest of its rows.
    """
    total = sum(counts.values())
    left_out = largest_remainder(total - n, counts)
    return {s: counts[s] - left_out[s] for s in counts}


def stratified_sample(df: DataFrame, n: int, seed: int, strat_col: str = PRIMARY_LABEL,
                      id_col: str = "series_uid") -> DataFrame:
    """Exactly n rows whose class counts of the stratum follow the table's proportions."""
    d = _with_stratum(df, strat_col)
    counts = class_counts(d, "_stratum")
    total = sum(counts.values())
    if min(counts.values(), default=0) < 2:
        raise ValueError(TOO_FEW_IN_CLASS)
    if not 0 < n < total:
        raise ValueError(f"sample size {n} must be between 1 and {total - 1}")
    keep = stratified_quotas(counts, n)
    ranked = hash_rank(d, id_col, seed, by=["_stratum"], salt="stratified", rank_col="_r")
    return ranked.filter(F.col("_r") < stratum_lookup(keep, "_stratum", 0)).drop("_r", "_stratum")


def select_series(usable: DataFrame, max_series: int | None, strategy: str, seed: int,
                  strat_col: str = PRIMARY_LABEL, id_col: str = "series_uid") -> DataFrame:
    """Series to work on: all, an exact balanced or an exact stratified sample.

    The strategy name is checked always. Without a cap, with 'all', or when the
    usable rows are at most ``max_series``, every usable row is returned.
    """
    if strategy not in STRATEGIES:
        raise ValueError(BAD_STRATEGY)
    if max_series is None or strategy == "all":
        return usable
    if usable.count() <= max_series:
        return usable
    if strategy == "balanced":
        return balanced_sample(usable, max_series, seed, strat_col, id_col).drop("pos")
    return stratified_sample(usable, max_series, seed, strat_col, id_col)


def validation_count(n: int, fraction: float) -> int:
    """ceil(fraction x n) in double arithmetic, the validation size of a split."""
    return int(math.ceil(fraction * n))


def train_valid_split(df: DataFrame, fraction: float, seed: int, strat_col: str = PRIMARY_LABEL,
                      id_col: str = "series_uid") -> DataFrame:
    """Add ``split`` = 'valid' for a stratified ceil(fraction x N) rows, else 'train'."""
    d = _with_stratum(df, strat_col)
    counts = class_counts(d, "_stratum")
    if not counts or min(counts.values()) < 2:
        raise ValueError(TOO_FEW_IN_CLASS)
    v = validation_count(sum(counts.values()), fraction)
    per_class = largest_remainder(v, counts)
    ranked = hash_rank(d, id_col, seed, by=["_stratum"], salt="split", rank_col="_r")
    return ranked.withColumn(
        "split", F.when(F.col("_r") < stratum_lookup(per_class, "_stratum", 0), F.lit("valid"))
        .otherwise(F.lit("train"))).drop("_r", "_stratum")


def stratified_kfold(df: DataFrame, k: int, seed: int, strat_col: str = PRIMARY_LABEL,
                     id_col: str = "series_uid") -> DataFrame:
    """Add ``fold`` in 0..k-1: per stratum and overall the fold sizes differ by at most one.

    Rows are laid out stratum after stratum in seeded order and dealt round robin,
    so each stratum starts at the fold where the previous one stopped.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    d = _with_stratum(df, strat_col)
    counts = class_counts(d, "_stratum")
    if not counts or k > max(counts.values()):
        raise ValueError(f"n_splits={k} cannot be greater than the number of members in each class.")
    offsets, acc = {}, 0
    for s in sorted(counts):
        offsets[s] = acc
        acc += counts[s]
    ranked = hash_rank(d, id_col, seed, by=["_stratum"], salt="kfold", rank_col="_r")
    fold = F.pmod(F.col("_r") + stratum_lookup(offsets, "_stratum", 0), F.lit(k)).cast("int")
    return ranked.withColumn("fold", fold).drop("_r", "_stratum")


def fold_views(folds: DataFrame, k: int, id_col: str = "series_uid") -> DataFrame:
    """Every series once per view: view_fold, series_uid, role 'valid' or 'train'.

    A narrow explode of the k view numbers; no join.
    """
    views = F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("view_fold")
    return folds.select(views, F.col(id_col), F.col("fold")).select(
        F.col("view_fold").cast("int").alias("view_fold"), F.col(id_col),
        F.when(F.col("fold") == F.col("view_fold"), F.lit("valid")).otherwise(F.lit("train")).alias("role"),
    )


def split_report(split_df: DataFrame, split_col: str = "split", strat_col: str = PRIMARY_LABEL) -> DataFrame:
    """Rows and prevalence of the primary label in each part of a split."""
    return split_df.groupBy(split_col).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.col(strat_col)).alias("prevalence"))
