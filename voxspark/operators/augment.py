"""Seeded augmentation of cached volumes together with their labels.

Every draw is a pure function of (seed, series, epoch, draw name) or, for
noise, of (seed, epoch, series, z, voxel index), so results repeat exactly
after task retries and under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxspark.functions.columns import gaussian_from_hash, hash_unit, let
from voxspark.functions.pixels import flip_rows

SCALE_RANGE = (0.9, 1.1)
SHIFT_RANGE = (-0.05, 0.05)
NOISE_SIGMA = 0.02


def draws(epoch: int | F.Column, seed: int, p: float = 0.5) -> list[F.Column]:
    """Four coins with probability p and the scale and shift draws, as columns of any table with series_uid."""
    def u(name):
        return hash_unit(seed, "series_uid", F.lit(epoch), salt=name)
    lo_s, hi_s = SCALE_RANGE
    lo_b, hi_b = SHIFT_RANGE
    return [
        (u("flip_depth") < p).alias("flip_depth"), (u("flip_width") < p).alias("flip_width"),
        (u("do_scale") < p).alias("do_scale"), (u("do_noise") < p).alias("do_noise"),
        (F.lit(lo_s) + F.lit(hi_s - lo_s) * u("scale")).alias("scale"),
        (F.lit(lo_b) + F.lit(hi_b - lo_b) * u("shift")).alias("shift")]


def aug_plan(ids: DataFrame, epoch: int | F.Column, seed: int, p: float = 0.5) -> DataFrame:
    """Per (series, epoch): the ``draws``. ``epoch`` is one epoch for all rows, or a column of ``ids``."""
    return ids.select("series_uid", F.lit(epoch).cast("int").alias("epoch"), *draws(epoch, seed, p))


def volume_depth(slices: DataFrame) -> DataFrame:
    """Depth of every cached volume: 1 + its greatest z (a partial aggregate)."""
    return slices.groupBy("series_uid").agg((F.max("z") + 1).alias("depth"))


def flip_depth(slices: DataFrame, when: str | None = None) -> DataFrame:
    """z -> depth - 1 - z (only where column ``when`` is true, if given); pixels untouched."""
    s = slices.join(volume_depth(slices), "series_uid")
    z = F.col("depth") - 1 - F.col("z")
    if when is not None:
        z = F.when(F.col(when), z).otherwise(F.col("z"))
    return s.withColumn("z", z.cast("int")).drop("depth")


def flip_width(slices: DataFrame, when: str | None = None) -> DataFrame:
    """Reverse every pixel row (only where ``when`` is true, if given)."""
    flipped = flip_rows(F.col("pixels"), F.col("height"), F.col("width"))
    if when is not None:
        flipped = F.when(F.col(when), flipped).otherwise(F.col("pixels"))
    return slices.withColumn("pixels", flipped)


def jitter(pixels: F.Column, scale: F.Column, shift: F.Column) -> F.Column:
    """x * scale + shift in float32."""
    by = F.struct(scale.cast("float").alias("s"), shift.cast("float").alias("b"))
    return let(by, lambda d: F.transform(pixels, lambda x: x * d["s"] + d["b"]))


def noise(pixels: F.Column, seed: int, epoch: int | F.Column, sigma: float = NOISE_SIGMA) -> F.Column:
    """x + e, e ~ N(0, sigma) from xxhash64(seed, epoch, series, z, index), as float."""
    def add(x, i):
        h = F.xxhash64(F.lit(seed), F.lit(epoch), F.col("series_uid"), F.col("z"), i)
        return (x + F.lit(sigma) * gaussian_from_hash(h)).cast("float")
    return F.transform(pixels, add)


def jitter_intensity(slices: DataFrame, epoch: int, seed: int, mode: str = "gated") -> DataFrame:
    """Scale and shift every voxel of a series by its draw (only where do_scale in mode 'gated').

    The draws depend on the series id alone, so each row makes its own: no join, no shuffle.
    """
    s = slices.select("series_uid", "z", "pixels", *draws(epoch, seed))
    j = jitter(F.col("pixels"), F.col("scale"), F.col("shift"))
    if mode == "gated":
        j = F.when(F.col("do_scale"), j).otherwise(F.col("pixels"))
    elif mode != "always":
        raise ValueError("mode must be 'gated' or 'always'")
    return s.select("series_uid", "z", j.alias("pixels"))


def add_noise(slices: DataFrame, seed: int, epoch: int, sigma: float = NOISE_SIGMA) -> DataFrame:
    """Independent Gaussian noise on every voxel, repeatable."""
    return slices.select("series_uid", "z", noise(F.col("pixels"), seed, epoch, sigma).alias("pixels"))


def augment_volumes(slices: DataFrame, plan: DataFrame, mode: str = "gated", seed: int = 42,
                    epoch: int = 1, with_noise: bool = True) -> DataFrame:
    """The epoch's augmentations on the slices of the series in ``plan`` (training series).

    Depth flip and width flip follow their coins; jitter and noise follow their
    coins in mode 'gated' and apply to every series in mode 'always'. Returns
    series_uid, z, height, width, pixels.
    """
    return augmented_rows(slices, plan, mode, seed, epoch, with_noise).select("series_uid", "z", "height", "width", "pixels")


def augmented_rows(slices: DataFrame, plan: DataFrame, mode: str, seed: int, epoch: int | F.Column, with_noise: bool) -> DataFrame:
    """``augment_volumes`` with all columns of the plan, which may have several epochs for a series."""
    if mode not in ("gated", "always"):
        raise ValueError("mode must be 'gated' or 'always'")
    s = slices.join(volume_depth(slices), "series_uid").join(plan, "series_uid")
    s = s.withColumn("z", F.when(F.col("flip_depth"), F.col("depth") - 1 - F.col("z")).otherwise(F.col("z")).cast("int")).drop("depth")
    s = flip_width(s, when="flip_width")
    j = jitter(F.col("pixels"), F.col("scale"), F.col("shift"))
    s = s.withColumn("pixels", j if mode == "always" else F.when(F.col("do_scale"), j).otherwise(F.col("pixels")))
    if with_noise:
        n = noise(F.col("pixels"), seed, epoch)
        s = s.withColumn("pixels", n if mode == "always" else F.when(F.col("do_noise"), n).otherwise(F.col("pixels")))
    return s


def attach_labels(slices: DataFrame, usable: DataFrame, label_cols, strict: bool = False) -> DataFrame:
    """Every slice of a labelled series with the label vector (float, catalogue order).

    In strict mode a labelled series without any slice raises an error naming it.
    """
    labels = usable.select("series_uid", F.array(*[F.col(c).cast("float") for c in label_cols]).alias("labels"))
    if strict:
        missing = labels.join(slices.select("series_uid").distinct(), "series_uid", "left_anti").limit(1).collect()
        if missing:
            raise FileNotFoundError(f"no cached volume for labelled series {missing[0]['series_uid']}")
    return slices.join(labels, "series_uid").select("series_uid", "z", "labels")
