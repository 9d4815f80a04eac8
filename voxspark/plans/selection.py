"""Selection, split and fold queries over usable, cached label rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.catalog import PRIMARY_LABEL
from voxspark.operators import sampling as ops
from voxspark.operators.cache_state import series_ids
from voxspark.operators.counts import row_counts
from voxspark.plans.common import usable_labels
from voxspark.plans.sql import USABLE_LABELS_SQL
from voxspark.sources.tables import read_table

SEED = 42
MAX_SERIES = 3000
VALID_FRACTION = 0.15
N_FOLDS = 5


def filter_to_cached_rows(usable: DataFrame, slices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows whose series has a cached slice, one-row counts before/found/after)."""
    ids = series_ids(slices)
    kept = usable.join(ids, "series_uid", "left_semi")
    counts = row_counts(labels_before=usable, cached_found=ids, labels_after=kept)
    return kept, counts


def kept_labels(spark: SparkSession, root: str) -> DataFrame:
    """Usable labels of series that have rows in cache_slices."""
    kept, _ = filter_to_cached_rows(usable_labels(spark, root), read_table(spark, root, "cache_slices"))
    return kept


def filter_to_cached(spark: SparkSession, root: str) -> DataFrame:
    """Counts of usable labels before and after keeping cached series."""
    _, counts = filter_to_cached_rows(usable_labels(spark, root), read_table(spark, root, "cache_slices"))
    return counts


def select_series(spark: SparkSession, root: str) -> DataFrame:
    """Series to work on: stratified exact sample of at most 3,000 usable series (seed 42)."""
    sel = ops.select_series(usable_labels(spark, root), MAX_SERIES, "stratified", SEED)
    return sel.select("series_uid", PRIMARY_LABEL)


def _sample_size(usable: DataFrame) -> int:
    """Rows of a sample whose size isn't given: MAX_SERIES, or half of the usable rows if there are no more than that."""
    count = usable.count()
    return MAX_SERIES if count > MAX_SERIES else count // 2


def balanced_sample(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Exact balanced sample of n usable series with its shuffled order; a given n is never lowered."""
    usable = usable_labels(spark, root)
    return ops.balanced_sample(usable, _sample_size(usable) if n is None else n, SEED).select("series_uid", PRIMARY_LABEL, "pos")


def stratified_sample(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Exact stratified sample of n usable series; a given n must be below the usable count."""
    usable = usable_labels(spark, root)
    return ops.stratified_sample(usable, _sample_size(usable) if n is None else n, SEED).select("series_uid", PRIMARY_LABEL)


def train_valid_split(spark: SparkSession, root: str) -> DataFrame:
    """Stratified 15% validation split of the usable cached series."""
    return ops.train_valid_split(kept_labels(spark, root), VALID_FRACTION, SEED).select(
        "series_uid", PRIMARY_LABEL, "split")


def stratified_kfold(spark: SparkSession, root: str) -> DataFrame:
    """Five stratified folds of the usable cached series."""
    return ops.stratified_kfold(kept_labels(spark, root), N_FOLDS, SEED).select(
        "series_uid", PRIMARY_LABEL, "fold")


def fold_views(spark: SparkSession, root: str) -> DataFrame:
    """All five train/valid views of the fold assignment."""
    return ops.fold_views(stratified_kfold(spark, root), N_FOLDS)


def split_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and prevalence of the primary label per part of the validation split."""
    return ops.split_report(train_valid_split(spark, root))


# Usable label rows before and after keeping series present in cache_slices.
CACHED_COUNTS_SQL = f"""
select (select count(*) from ({USABLE_LABELS_SQL}) u) as labels_before,
  (select count(distinct series_uid) from cache_slices) as cached_found,
  (select count(*) from ({USABLE_LABELS_SQL}) u where series_uid in (select series_uid from cache_slices)) as labels_after
"""

SQL = {"filter_to_cached": CACHED_COUNTS_SQL}
