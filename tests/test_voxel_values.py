"""Voxel statistics and reads without repeats against NumPy."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxspark.operators.intensity import hounsfield_stats
from voxspark.plans import frames
from voxspark.sources.tables import read_distinct, read_table


def test_stats_of_made_up_voxels(spark):
    rng = np.random.default_rng(1)
    rows = [("a" if i % 3 else "b", "MONOCHROME1" if i % 4 == 0 else None, [2.0, 0.0, None][i % 3], [None, -50.25][i % 2],
             (rng.standard_normal(50) * 300).astype(np.float32).tolist() + [0.0, -0.0]) for i in range(40)]
    rows.append(("a", None, 1.0, 0.0, [float("nan"), 5.0]))
    table = spark.createDataFrame(rows, "kind string, photometric string, rescale_slope double, rescale_intercept double, pixels array<float>")
    shares = {"p01": 0.01, "half": 0.5, "p99": 0.99}
    got = hounsfield_stats(table.repartition(3), F.col("kind"), -100.0, 700.0, shares)
    for kind in "ab":
        values = []
        for k, photometric, slope, intercept, pixels in rows:
            x = np.array(pixels, np.float32)
            x = x.max() - x if photometric else x
            values += [x * np.float32(slope or 1) + np.float32(intercept or 0)] if k == kind else []
        x = np.sort(np.concatenate(values))
        x = x[~np.isnan(x)]
        want = {"n": len(x), "below": (x < -100).mean(), "above": (x > 700).mean()}
        want |= {name: float(x[int(np.ceil(round(len(x) * share, 6))) - 1]) for name, share in shares.items()}
        assert got[kind] == pytest.approx(want)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_distinct_frames_and_preprocess_loss(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip("no such tables")
    keys = ["path", "frame_no"]
    found = read_distinct(spark, root, "ct_frames", tuple(keys))
    assert sorted(found.select(*keys).collect()) == sorted(read_table(spark, root, "ct_frames").select(*keys).distinct().collect())
    plan = frames.window_scale(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert not any("Exchange" in line and "pixels" in line for line in plan.splitlines())
    failed = {r.series_uid for r in frames.preprocess_failures(spark, root).collect()}
    rows = frames.preprocess_loss(spark, root).collect()
    assert sum(r.n_failed for r in rows) == len(failed)
    units = [(r.series_uid, r.pixels) for r in frames.hounsfield_units(spark, root).collect() if r.series_uid not in failed]
    total = sum(np.isfinite(p).sum() for _, p in units)
    below = sum((np.array(p) < -100).sum() for _, p in units) / total
    assert min(r.below for r in rows if r.n_series) - 1e-12 <= below <= max(r.below for r in rows if r.n_series) + 1e-12
    assert all(0 <= r.cut <= 1 and 0 <= r.padded <= 1 and r.p01 <= r.p99 for r in rows if r.n_series)
