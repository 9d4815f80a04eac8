"""Training jobs on cached volumes: per-label weighted fits, scoring, single split and k-fold.

Features are block means of each cached volume (grid 2, eight numbers per
series), so the per-label fits run on one small row per series while the
feature pass over the slices is a distributed aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.catalog import LABEL_COLUMNS, PRIMARY_LABEL
from voxspark.operators import metrics as mx
from voxspark.operators import model as ml
from voxspark.operators.features import volume_features
from voxspark.operators.labels import labels_long, pos_weights
from voxspark.operators.logistic import fit_logistic
from voxspark.operators.sampling import split_report, stratified_kfold, train_valid_split
from voxspark.plans.common import label_catalog
from voxspark.plans.selection import N_FOLDS, SEED, VALID_FRACTION, filter_to_cached_rows
from voxspark.operators.sampling import select_series
from voxspark.plans.common import usable_labels
from voxspark.session import new_work_dir, work_root
from voxspark.sources.tables import read_table

GRID = 2
MAX_SERIES = 3000


def training_rows(spark: SparkSession, root: str, max_series: int | None = None) -> DataFrame:
    """Usable labels of cached series, at most ``max_series`` if given, joined with their volume features.

    Raises ValueError when no labelled series has a cached volume.
    """
    selected = select_series(usable_labels(spark, root), max_series, "stratified", SEED)
    slices = read_table(spark, root, "cache_slices")
    kept, _ = filter_to_cached_rows(selected, slices)
    if kept.limit(1).count() == 0:
        raise ValueError("No cached series found for the selected labels")
    feats = volume_features(slices.join(kept.select("series_uid"), "series_uid", "left_semi"), GRID)
    return kept.join(feats, "series_uid")


def _weights(train: DataFrame, catalog) -> dict[str, float]:
    return {r["label"]: float(r["pos_weight"]) for r in pos_weights(train, catalog).collect()}


def _scored(features: DataFrame, models: list[dict], catalog) -> DataFrame:
    long = labels_long(features, catalog).select("series_uid", "label", F.col("y").alias("target"))
    return ml.score_multilabel(features, models).join(long, ["series_uid", "label"])


def fit_split(spark: SparkSession, root: str, model_dir: str | None = None, max_series: int | None = None):
    """(split rows, models, training rows, validation rows) of the 15% stratified split."""
    rows = training_rows(spark, root, max_series)
    # Cut the lineage once, so the feature pass over every cached slice is not
    # repeated for fitting, weighting and scoring.
    work_root(spark)
    split = train_valid_split(rows, VALID_FRACTION, SEED).checkpoint()
    train, valid = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "valid")
    catalog = label_catalog(spark, root)
    models = ml.fit_multilabel(train, list(LABEL_COLUMNS), _weights(train, catalog), model_dir=model_dir)
    return split, models, train, valid, catalog


def fit_multilabel(spark: SparkSession, root: str) -> DataFrame:
    """Per label: fitted flag, training counts, weight and AUC on the training rows; models saved."""
    model_dir = new_work_dir(spark, "models")
    _, models, train, _, catalog = fit_split(spark, root, model_dir)
    auc = mx.per_label_auc(_scored(train, models, catalog), ["label"]).select("label", F.col("auc").alias("train_auc"))
    return ml.models_table(spark, models).join(auc, "label", "left").select(
        "label", "fitted", "n_train", "n_pos", "pos_weight",
        F.coalesce("train_auc", F.lit(float("nan"))).alias("train_auc"))


def score_multilabel(spark: SparkSession, root: str) -> DataFrame:
    """Logit, probability and target of every validation series for every fitted label."""
    _, models, _, valid, catalog = fit_split(spark, root)
    return _scored(valid, models, catalog).select("series_uid", "label", "logit", "prob", "target")


def _history_rows(spark: SparkSession, models: list[dict], run_id: int) -> DataFrame:
    rows = [(run_id, m["label"], i + 1, v) for m in models for i, v in enumerate(m["history"])]
    return spark.createDataFrame(rows, "run_id bigint, label string, epoch int, train_loss double")


def train_single_split(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole single-split run; per label: n_valid, validation AUC and the positive weight used.

    Writes under ``out_dir`` (a fresh work folder by default): training history
    per iteration, validation predictions and the split report.
    """
    out_dir = out_dir or new_work_dir(spark, "single-split")
    split, models, _, valid, catalog = fit_split(spark, root, max_series=MAX_SERIES)
    scored = _scored(valid, models, catalog)
    scored.write.mode("errorifexists").parquet(f"{out_dir}/valid_predictions")
    _history_rows(spark, models, 0).write.mode("errorifexists").parquet(f"{out_dir}/history")
    split_report(split).write.mode("errorifexists").parquet(f"{out_dir}/split_report")
    preds = spark.read.parquet(f"{out_dir}/valid_predictions")
    auc = mx.per_label_auc(preds, ["label"]).select("label", "auc")
    n_valid = valid.count()
    return ml.models_table(spark, models).join(auc, "label", "left").select(
        "label", F.lit(n_valid).cast("long").alias("n_valid"),
        F.coalesce("auc", F.lit(float("nan"))).alias("auc"), "pos_weight")


def wide_oof(probs: DataFrame, label_cols) -> DataFrame:
    """Per (fold, series): prob_<label>, target_<label> interleaved in label order.

    A (fold, series, label) seen more than once takes the row with the greatest logit.
    """
    best = probs.groupBy("fold", "series_uid", "label").agg(
        F.max_by(F.struct("prob", "target"), "logit").alias("_v"))
    wide = best.groupBy("fold", "series_uid").pivot("label", list(label_cols)).agg(F.first("_v"))
    cols = [F.col("fold"), F.col("series_uid")]
    for c in label_cols:
        cols += [F.col(f"`{c}`.prob").alias(f"prob_{c}"), F.col(f"`{c}`.target").alias(f"target_{c}")]
    return wide.select(*cols)


def write_oof_wide(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Out-of-fold predictions of the first cv_id in the wide layout, written and read back."""
    from voxspark.plans.evaluation import _probs
    probs = _probs(spark, root)
    first = probs.agg(F.min("cv_id")).first()[0]
    out_dir = out_dir or new_work_dir(spark, "oof-wide")
    wide_oof(probs.filter(F.col("cv_id") == first), LABEL_COLUMNS).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def fit_folds(folds: DataFrame, k: int, labels: list[str]) -> dict[tuple, dict]:
    """Models by (fold, label), each fitted on the rows of all other folds, all of them together.

    Every row is repeated (a narrow explode) for the k - 1 folds whose training
    part it belongs to; each fold's positive weights come from its own training rows.
    """
    others = F.filter(F.array(*[F.lit(i) for i in range(k)]), lambda f: f != F.col("fold"))
    train = folds.select(F.explode(others).alias("model_fold"), "features", *labels)
    return fit_logistic(folds.sparkSession, ml.long_training_rows(train, labels, keep=("model_fold",)), ["model_fold", "label"])


def cross_validate_kfold(spark: SparkSession, root: str, k: int = N_FOLDS, out_dir: str | None = None) -> DataFrame:
    """Whole k-fold run; returns the fold summary (fold '0'..'k-1' and 'overall_oof', best_auc).

    Writes out-of-fold predictions (wide), the summary and per-fold fit history.
    """
    out_dir = out_dir or new_work_dir(spark, "kfold")
    rows = training_rows(spark, root, MAX_SERIES)
    folds = stratified_kfold(rows, k, SEED)
    folds.write.mode("errorifexists").parquet(f"{out_dir}/folds")
    folds = spark.read.parquet(f"{out_dir}/folds")
    catalog = label_catalog(spark, root)
    labels = list(LABEL_COLUMNS)
    fits = fit_folds(folds, k, labels)
    oof, history = None, []
    for i in range(k):
        models = [{"label": c, **fits[(i, c)]} for c in labels if (i, c) in fits]
        scored = _scored(folds.filter(F.col("fold") == i), models, catalog).withColumn("fold", F.lit(i))
        oof = scored if oof is None else oof.unionByName(scored)
        history += [(i, m["label"], e + 1, v) for m in models for e, v in enumerate(m["history"])]
    (spark.createDataFrame(history, "fold int, label string, epoch int, train_loss double")
     .withColumn("run_id", F.col("fold").cast("long"))
     .write.mode("errorifexists").partitionBy("fold").parquet(f"{out_dir}/history"))
    oof.withColumn("cv_id", F.lit(0).cast("long")).write.mode("errorifexists").parquet(f"{out_dir}/oof_long")
    oof = spark.read.parquet(f"{out_dir}/oof_long")
    wide_oof(oof, LABEL_COLUMNS).write.mode("errorifexists").parquet(f"{out_dir}/oof_wide")
    summary = mx.with_all_folds(mx.fold_summary(oof).select("fold", "best_auc"), k)
    summary.write.mode("errorifexists").parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")
