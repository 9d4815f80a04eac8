"""Training over epochs, and the augmented training set for a trainer outside Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.catalog import LABEL_COLUMNS
from voxspark.operators import augment
from voxspark.operators import epochs as ops
from voxspark.operators.features import volume_features
from voxspark.operators.labels import pos_weights, swap_lr_labels
from voxspark.operators.model import model_features, save_models
from voxspark.operators.ranking import hash_rank
from voxspark.operators.sampling import train_valid_split
from voxspark.plans.common import label_catalog
from voxspark.plans.selection import SEED, VALID_FRACTION, filter_to_cached_rows
from voxspark.plans.common import usable_labels
from voxspark.session import new_work_dir, work_root
from voxspark.sources.tables import read_table

EPOCHS, GRID = 25, 2
SERIES_PER_FILE = 64
HISTORY = ("epoch int, n_train bigint, n_valid bigint, learning_rate double, train_loss double, valid_loss double, "
           "valid_macro_auc double, best_epoch int")


def split_labels(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Label rows for training and for validation, and the cached slices with each one once."""
    slices = read_table(spark, root, "cache_slices")
    kept, _ = filter_to_cached_rows(usable_labels(spark, root), slices)
    work_root(spark)
    split = train_valid_split(kept, VALID_FRACTION, SEED).select("series_uid", *LABEL_COLUMNS, "split").checkpoint()
    slices = slices.select("series_uid", "z", "height", "width", "pixels").dropDuplicates(["series_uid", "z"])
    return split.where("split = 'train'").drop("split"), split.where("split = 'valid'").drop("split"), slices


def train_epochs(spark: SparkSession, root: str, out_dir: str | None = None, epochs: int = EPOCHS) -> DataFrame:
    """Whole training run over epochs; returns its history, one row per epoch.

    Each epoch trains on freshly augmented volumes with matching labels and is then
    validated. Writes under ``out_dir`` (a fresh work folder by default): history, and, if any
    epoch could be rated, models (of the best epoch, see ``load_models``) and valid_predictions (that epoch's).
    """
    out_dir = out_dir or new_work_dir(spark, "epochs")
    train, valid, slices = split_labels(spark, root)
    catalog = label_catalog(spark, root)
    slices = slices.join(train.select("series_uid"), "series_uid", "left_semi").checkpoint()
    features = volume_features(read_table(spark, root, "cache_slices").join(valid.select("series_uid"), "series_uid", "left_semi"), GRID)
    x, y = model_features(F.col("features")).alias("x"), F.array(*[F.col(c).cast("double") for c in LABEL_COLUMNS]).alias("y")
    valid = valid.join(features, "series_uid").select("series_uid", x, y)

    def rows(wanted: list[int]) -> DataFrame:
        ids = train.select("series_uid", F.explode(F.array(*[F.lit(e) for e in wanted])).alias("epoch"))
        plan = augment.aug_plan(ids, F.col("epoch"), SEED)
        key = F.concat_ws(":", "series_uid", "epoch")
        volumes = augment.augmented_rows(slices, plan, "gated", SEED, F.col("epoch"), True).withColumn("series_uid", key)
        labels = train.join(plan.select("series_uid", "epoch", "flip_width"), "series_uid").select(
            key.alias("key"), "series_uid", "epoch", "flip_width", *LABEL_COLUMNS)
        mirrored = swap_lr_labels(labels.drop("series_uid").withColumnRenamed("key", "series_uid"), catalog, flag="flip_width")
        found = volume_features(volumes, GRID).join(mirrored, "series_uid").select(F.col("series_uid").alias("key"), x, y)
        return found.join(labels.select("key", "epoch", "series_uid"), "key").select("epoch", "series_uid", "x", "y")

    size = GRID ** 3
    plain = volume_features(slices, GRID).select(x).agg(
        *[F.avg(F.col("x")[i]) for i in range(size)], *[F.stddev_pop(F.col("x")[i]) for i in range(size)]).first()
    weights = {r["label"]: float(r["pos_weight"]) for r in pos_weights(train, catalog).collect()}
    run = ops.train_epochs(rows, valid, LABEL_COLUMNS, weights, (np.array(plain[:size]), np.array(plain[size:])),
                           (train.count(), valid.count()), epochs, seed=SEED)
    if run.models:
        save_models(spark, run.models, f"{out_dir}/models")
        run.predictions.write.parquet(f"{out_dir}/valid_predictions")
    spark.createDataFrame(run.history, HISTORY).coalesce(1).write.parquet(f"{out_dir}/history")
    return spark.read.parquet(f"{out_dir}/history")


def export_training_set(spark: SparkSession, root: str, out_dir: str | None = None, epochs: int = EPOCHS) -> DataFrame:
    """Augmented training volumes of every epoch with their labels, and the unchanged validation volumes as epoch 0.

    One row per epoch and slice; pos is the series' place in its epoch, shuffled anew each
    time. Written to ``out_dir`` (a fresh work folder by default) as ``epoch=<e>/part=<p>``, each part the next
    SERIES_PER_FILE series in order of pos and z, so that a trainer reads one epoch alone and in order.
    """
    out_dir = out_dir or new_work_dir(spark, "training-set")
    train, valid, slices = split_labels(spark, root)
    ids = train.select("series_uid", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    ids = ids.union(valid.select("series_uid", F.lit(0))).withColumn("key", F.concat_ws(":", "series_uid", "epoch"))
    places = hash_rank(ids, "key", SEED, by=["epoch"], salt="epoch order", rank_col="pos").drop("key")
    plan = augment.aug_plan(places, F.col("epoch"), SEED).join(places, ["series_uid", "epoch"])
    changed = F.col("epoch") > 0
    plan = plan.withColumns({c: F.col(c) & changed for c in ("flip_depth", "flip_width", "do_scale", "do_noise")})

    labels = train.union(valid)
    vector = F.array(*[F.col(c).cast("float") for c in LABEL_COLUMNS])
    mirrored = swap_lr_labels(labels, label_catalog(spark, root)).select("series_uid", vector.alias("mirrored"))
    labels = labels.select("series_uid", vector.alias("plain")).join(mirrored, "series_uid")
    plan = plan.join(labels, "series_uid").withColumn("labels", F.when(F.col("flip_width"), F.col("mirrored")).otherwise(F.col("plain")))
    rows = augment.augmented_rows(slices, plan.drop("plain", "mirrored"), "gated", SEED, F.col("epoch"), True)
    rows = rows.select(
        "epoch", F.floor(F.col("pos") / SERIES_PER_FILE).cast("int").alias("part"), "pos", "series_uid", "z", "flip_depth", "flip_width",
        F.col("do_noise").alias("noise"), F.when(F.col("do_scale"), F.col("scale")).otherwise(F.lit(1.0)).alias("scale"),
        F.when(F.col("do_scale"), F.col("shift")).otherwise(F.lit(0.0)).alias("shift"), "pixels", "labels")
    (rows.repartition("epoch", "part").sortWithinPartitions("epoch", "part", "pos", "z")
     .write.partitionBy("epoch", "part").parquet(out_dir))
    return spark.read.parquet(out_dir).select("epoch", *[c for c in rows.columns if c not in ("epoch", "part")])
