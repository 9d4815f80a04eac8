import numpy as np
from pyspark.sql import functions as F

from voxspark.operators import augment as aug
from voxspark.plans import augmentation
from voxspark.operators.labels import swap_lr_labels
from voxspark.plans.common import label_catalog, usable_labels
from voxspark.sources.tables import read_table


def _as_dict(df):
    return {(r["series_uid"], r["z"]): list(r["pixels"]) for r in df.collect()}


def test_flips_are_involutions(spark, sf001):
    slices = read_table(spark, sf001, "cache_slices").dropDuplicates(["series_uid", "z"])
    base = _as_dict(slices)
    assert _as_dict(aug.flip_width(aug.flip_width(slices))) == base
    assert _as_dict(aug.flip_depth(aug.flip_depth(slices))) == base
    one = _as_dict(aug.flip_width(slices))
    for k, v in base.items():
        assert sorted(one[k]) == sorted(v)


def test_label_swap_twice_is_identity(spark, sf001):
    usable = usable_labels(spark, sf001)
    cat = label_catalog(spark, sf001)
    twice = swap_lr_labels(swap_lr_labels(usable, cat), cat)
    cols = ["series_uid"] + [c for _, c, _ in cat]
    assert sorted(map(tuple, twice.select(*cols).collect())) == sorted(map(tuple, usable.select(*cols).collect()))


def test_noise_statistics_and_repeatability(spark):
    # Made-up constant volumes: 40 series x 8 slices x 400 voxels = 128,000 voxels.
    rows = [(f"s{i}", z, [0.5] * 400) for i in range(40) for z in range(8)]
    df = spark.createDataFrame(rows, "series_uid string, z int, pixels array<float>")
    a = aug.add_noise(df, seed=42, epoch=1)
    b = aug.add_noise(df.repartition(7), seed=42, epoch=1)
    va = np.concatenate([np.asarray(r["pixels"]) for r in a.orderBy("series_uid", "z").collect()]) - 0.5
    vb = np.concatenate([np.asarray(r["pixels"]) for r in b.orderBy("series_uid", "z").collect()]) - 0.5
    assert np.array_equal(va, vb)
    assert abs(va.mean()) < 0.001
    assert abs(va.std() - 0.02) < 0.02 * 0.02


def test_aug_plan_rates(spark):
    ids = spark.range(4000).select(F.concat(F.lit("s"), F.col("id").cast("string")).alias("series_uid"))
    plan = aug.aug_plan(ids, epoch=3, seed=42).toPandas()
    se = 3 * (0.25 / 4000) ** 0.5
    for c in ("flip_depth", "flip_width", "do_scale", "do_noise"):
        assert abs(plan[c].mean() - 0.5) < se
    assert plan["scale"].between(0.9, 1.1).all() and plan["shift"].between(-0.05, 0.05).all()


def test_labels_beside_augmented_volumes(spark, sf001, tmp_path):
    augmentation.augment_volumes(spark, sf001, labels_dir=f"{tmp_path}/labels")
    plain = {r.series_uid: r for r in usable_labels(spark, sf001).collect()}
    rows = spark.read.parquet(f"{tmp_path}/labels").collect()
    assert rows
    for r in rows:
        source = "right_mca" if r.flip_width else "left_mca"
        assert r.left_mca == plain[r.series_uid][source]


def test_augment_keeps_values_without_jitter(spark, sf001):
    slices = read_table(spark, sf001, "cache_slices").dropDuplicates(["series_uid", "z"])
    plan = aug.aug_plan(slices.select("series_uid").distinct(), 1, 42).withColumn("do_scale", F.lit(False))
    out = aug.augment_volumes(slices, plan, "gated", with_noise=False)
    a = sorted(v for r in out.collect() for v in r["pixels"])
    b = sorted(v for r in slices.collect() for v in r["pixels"])
    assert a == b
