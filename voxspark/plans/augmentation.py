"""Augmentation, label attachment and feature queries over cached volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.catalog import LABEL_COLUMNS
from voxspark.operators import augment as ops
from voxspark.operators.features import volume_features as _volume_features
from voxspark.operators.labels import swap_lr_labels
from voxspark.plans.common import label_catalog, usable_labels
from voxspark.plans.selection import SEED, VALID_FRACTION, kept_labels
from voxspark.operators.sampling import train_valid_split
from voxspark.plans.sql import USABLE_LABELS_SQL
from voxspark.session import new_work_dir
from voxspark.sources.tables import read_table

EPOCH = 1
GRID = 2


def _slices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cache_slices")


def aug_plan(spark: SparkSession, root: str, epoch: int = EPOCH) -> DataFrame:
    """Coins and draws of one epoch for every usable series."""
    return ops.aug_plan(usable_labels(spark, root).select("series_uid"), epoch, SEED)


def flip_depth(spark: SparkSession, root: str) -> DataFrame:
    """Every cached volume mirrored along the slice axis."""
    return ops.flip_depth(_slices(spark, root)).select("series_uid", "z", "height", "width", "pixels")


def flip_width(spark: SparkSession, root: str) -> DataFrame:
    """Every cached slice mirrored left to right."""
    return ops.flip_width(_slices(spark, root)).select("series_uid", "z", "height", "width", "pixels")


def jitter_intensity(spark: SparkSession, root: str, mode: str = "gated") -> DataFrame:
    """Voxels scaled and shifted by the series' draw of epoch 1 (where its coin says so)."""
    return ops.jitter_intensity(_slices(spark, root), EPOCH, SEED, mode)


def add_noise(spark: SparkSession, root: str) -> DataFrame:
    """Seeded Gaussian noise (sd 0.02) on every cached voxel, epoch 1."""
    return ops.add_noise(_slices(spark, root), SEED, EPOCH)


def _training_plan(spark: SparkSession, root: str, epoch: int):
    split = train_valid_split(kept_labels(spark, root), VALID_FRACTION, SEED)
    train = split.filter(F.col("split") == "train")
    return train, ops.aug_plan(train.select("series_uid"), epoch, SEED)


def augment_volumes(spark: SparkSession, root: str, epoch: int = EPOCH, mode: str = "gated",
                    labels_dir: str | None = None) -> DataFrame:
    """Epoch augmentations of the training series' volumes, noise off.

    Their labels are written to ``labels_dir`` (a fresh work folder by default).
    """
    augmented_labels(spark, root, epoch).write.mode("errorifexists").parquet(labels_dir or new_work_dir(spark, "augmented-labels"))
    _, plan = _training_plan(spark, root, epoch)
    return ops.augment_volumes(_slices(spark, root), plan, mode, SEED, epoch, with_noise=False).select(
        "series_uid", "z", "pixels")


def augmented_labels(spark: SparkSession, root: str, epoch: int = EPOCH) -> DataFrame:
    """Side table of augment_volumes: training labels, left/right swapped where the width is flipped."""
    train, plan = _training_plan(spark, root, epoch)
    usable = usable_labels(spark, root).join(train.select("series_uid"), "series_uid", "left_semi")
    flagged = usable.join(plan.select("series_uid", "flip_width"), "series_uid")
    return swap_lr_labels(flagged, label_catalog(spark, root), flag="flip_width").withColumn(
        "epoch", F.lit(epoch)).join(plan.select("series_uid", "flip_width"), "series_uid")


def attach_labels(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Every slice of a labelled series with its label vector."""
    return ops.attach_labels(_slices(spark, root), usable_labels(spark, root), LABEL_COLUMNS, strict)


def volume_features(spark: SparkSession, root: str, grid: int = GRID) -> DataFrame:
    """Block-mean features (grid 2: 8 values) of every cached volume."""
    return _volume_features(_slices(spark, root), grid)


def _u(name: str, epoch: int = EPOCH) -> str:
    h = f"md5('{SEED}:{name}' || ':' || series_uid || ':' || '{epoch}')"
    return f"(cast(('0x' || substr({h}, 1, 13)) as ubigint) / 4503599627370496.0)"


# Coins and draws of epoch 1: uniform values from the first 13 hex digits of md5(seed:name:id:epoch).
AUG_PLAN_SQL = f"""
select series_uid, cast({EPOCH} as int) as epoch, {_u('flip_depth')} < 0.5 as flip_depth,
  {_u('flip_width')} < 0.5 as flip_width, {_u('do_scale')} < 0.5 as do_scale, {_u('do_noise')} < 0.5 as do_noise,
  0.9 + 0.2 * {_u('scale')} as scale, -0.05 + 0.1 * {_u('shift')} as shift
from ({USABLE_LABELS_SQL}) u
"""

# Slices mirrored along z.
FLIP_DEPTH_SQL = """
select s.series_uid, cast(d.depth - 1 - s.z as int) as z, s.height, s.width, s.pixels
from cache_slices s join (select series_uid, max(z) + 1 as depth from cache_slices group by series_uid) d
  on s.series_uid = d.series_uid
"""

# Slices with every pixel row reversed.
FLIP_WIDTH_SQL = """
select series_uid, z, height, width,
  flatten(list_transform(range(height), lambda y: list_reverse(pixels[y * width + 1 : (y + 1) * width]))) as pixels
from cache_slices
"""

# Slices scaled and shifted where the series' scale coin is up.
JITTER_SQL = f"""
select series_uid, z, case when {_u('do_scale')} < 0.5
  then list_transform(pixels, lambda x: x * cast(0.9 + 0.2 * {_u('scale')} as float)
                                          + cast(-0.05 + 0.1 * {_u('shift')} as float))
  else pixels end as pixels
from cache_slices
"""

# Slices of labelled series with the label vector as floats.
SLICE_LABELS_SQL = f"""
select s.series_uid, s.z, [{", ".join(f"cast(u.{c} as float)" for c in LABEL_COLUMNS)}] as labels
from cache_slices s join ({USABLE_LABELS_SQL}) u on s.series_uid = u.series_uid
"""

SQL = {
    "aug_plan": AUG_PLAN_SQL,
    "flip_depth": FLIP_DEPTH_SQL,
    "flip_width": FLIP_WIDTH_SQL,
    "jitter_intensity": JITTER_SQL,
    "attach_labels": SLICE_LABELS_SQL,
}
