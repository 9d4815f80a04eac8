"""Per-volume statistics of a cache: counts, zero share, mean, range and completeness."""

import datetime as dt
import math

from voxspark.operators.cache_state import volume_stats
from voxspark.sources.tables import CACHE_META, CACHE_SLICES


def test_volume_stats_on_hand_made_cache(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    nan = float("nan")
    # Made-up cache: "a" is whole (2 slices of 2x2) with one NaN voxel and slice 1 written
    # twice (the later copy counts); "b" lacks its second slice; "c" has no metadata.
    slices = [("a", 0, 2, 2, [0.0, 0.5, nan, 1.0], t1),
              ("a", 1, 2, 2, [9.0, 9.0, 9.0, 9.0], t1), ("a", 1, 2, 2, [0.0, 0.0, 0.25, 0.25], t2),
              ("b", 0, 2, 2, [0.2, 0.2, 0.2, 0.2], t1),
              ("c", 0, 1, 2, [0.0, 0.0], t1)]
    meta = [("a", 5, 4, 4, 1.0, 1.0, 1.0, 2, 2, 2, 1.0, 1, t1),
            ("b", 5, 4, 4, 1.0, 1.0, 1.0, 2, 2, 2, 0.0, 1, t1)]
    got = {r["series_uid"]: r for r in volume_stats(spark.createDataFrame(slices, CACHE_SLICES),
                                                    spark.createDataFrame(meta, CACHE_META)).collect()}
    a, b, c = got["a"], got["b"], got["c"]
    assert (a["n_slices"], a["voxels"], a["nan_count"], a["expected_voxels"], a["complete"]) == (2, 8, 1, 8, True)
    assert a["zero_share"] == 3 / 8 and math.isclose(a["mean"], 2.0 / 7)
    assert (a["min_value"], a["max_value"]) == (0.0, 1.0)
    assert (b["n_slices"], b["expected_voxels"], b["complete"]) == (1, 8, False)
    assert c["expected_voxels"] is None and c["complete"] is False and c["zero_share"] == 1.0
