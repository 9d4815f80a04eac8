import math

import pytest
from pyspark.sql import functions as F

from voxspark.operators import sampling as s
from voxspark.operators.ranking import hash_rank, largest_remainder
from voxspark.plans import selection
from voxspark.plans.common import usable_labels


def _labels(spark, n_pos, n_neg, odd=0):
    rows = [(f"id{i:04d}", 1.0) for i in range(n_pos)] + [(f"id{i:04d}", 0.0) for i in range(n_pos, n_pos + n_neg)]
    rows += [(f"odd{i}", 0.5) for i in range(odd)]
    return spark.createDataFrame(rows, "series_uid string, aneurysm_present double")


def test_hash_rank_is_a_permutation_and_partition_free(spark):
    df = _labels(spark, 300, 500)
    a = {r["series_uid"]: r["rank"] for r in hash_rank(df, "series_uid", 7).collect()}
    b = {r["series_uid"]: r["rank"] for r in hash_rank(df.repartition(13), "series_uid", 7, digits=1).collect()}
    assert sorted(a.values()) == list(range(800))
    assert a == b


def test_largest_remainder_exact():
    assert largest_remainder(10, {0: 5, 1: 5}) == {0: 5, 1: 5}
    assert largest_remainder(3, {0: 10, 1: 10}) == {0: 2, 1: 1}
    q = largest_remainder(7, {0: 13, 1: 6, 2: 1})
    assert sum(q.values()) == 7


def test_balanced_sample_sizes_and_order(spark):
    df = _labels(spark, 40, 60, odd=5)
    out = s.balanced_sample(df, 31, seed=3).collect()
    assert len(out) == 31
    assert sum(1 for r in out if r["aneurysm_present"] == 1) == 15
    assert sorted(r["pos"] for r in out) == list(range(31))
    again = s.balanced_sample(df.repartition(5), 31, seed=3).collect()
    assert {(r["series_uid"], r["pos"]) for r in out} == {(r["series_uid"], r["pos"]) for r in again}


def test_balanced_sample_errors(spark):
    with pytest.raises(ValueError, match="positive"):
        s.balanced_sample(_labels(spark, 3, 60), 10, seed=1)
    with pytest.raises(ValueError, match="negative"):
        s.balanced_sample(_labels(spark, 30, 2), 10, seed=1)


def test_stratified_sample_counts(spark):
    df = _labels(spark, 43, 57)
    out = s.stratified_sample(df, 30, seed=5).collect()
    assert len(out) == 30
    pos = sum(1 for r in out if r["aneurysm_present"] == 1)
    assert pos == 43 - largest_remainder(70, {1: 43, 0: 57})[1]


def test_select_series_paths(spark):
    df = _labels(spark, 20, 20)
    assert s.select_series(df, None, "balanced", 1).count() == 40
    assert s.select_series(df, 10, "all", 1).count() == 40
    assert s.select_series(df, 100, "stratified", 1).count() == 40
    assert s.select_series(df, 10, "balanced", 1).count() == 10
    with pytest.raises(ValueError, match="sampling strategy"):
        s.select_series(df, 100, "random", 1)


def test_train_valid_split_sizes(spark):
    df = _labels(spark, 17, 23)
    out = s.train_valid_split(df, 0.15, seed=2).collect()
    valid = [r for r in out if r["split"] == "valid"]
    assert len(valid) == math.ceil(0.15 * 40)
    with pytest.raises(ValueError):
        s.train_valid_split(_labels(spark, 1, 10), 0.15, seed=2)


def test_stratified_kfold_balance(spark):
    df = _labels(spark, 37, 64)
    out = s.stratified_kfold(df, 5, seed=9).collect()
    sizes = [sum(1 for r in out if r["fold"] == f) for f in range(5)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 101
    for cls in (0.0, 1.0):
        c = [sum(1 for r in out if r["fold"] == f and r["aneurysm_present"] == cls) for f in range(5)]
        assert max(c) - min(c) <= 1
    views = s.fold_views(s.stratified_kfold(df, 5, seed=9), 5).collect()
    assert len(views) == 505
    assert sum(1 for v in views if v["role"] == "valid") == 101
    with pytest.raises(ValueError):
        s.stratified_kfold(df, 1, seed=9)


def test_sample_size_defaults_to_half_of_a_small_table(spark, sf001):
    n = usable_labels(spark, sf001).count() // 2
    assert selection.balanced_sample(spark, sf001).count() == selection.stratified_sample(spark, sf001).count() == n


def test_kept_selection_on_tables(spark, sf001):
    usable = usable_labels(spark, sf001)
    n = usable.count()
    assert usable.select("series_uid").distinct().count() == n
    sample = s.stratified_sample(usable, n // 2, 42)
    assert sample.count() == n // 2
