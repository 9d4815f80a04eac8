import numpy as np
import pytest
from pyspark.sql import functions as F
from voxspark.operators import frames as fr
from voxspark.sources.tables import read_table


def _spark_volumes(slices_df, uids):
    rows = slices_df.filter(F.col("series_uid").isin(uids)).collect()
    out = {}
    for r in rows:
        out.setdefault(r["series_uid"], {})[r["z"]] = np.asarray(r["pixels"], dtype=np.float32).reshape(
            r["height"], r["width"])
    return {u: np.stack([v[z] for z in sorted(v)]) for u, v in out.items()}


def test_order_frames_buckets_are_exact(spark, sf001):
    headers = fr.frame_headers(read_table(spark, sf001, "ct_frames"))
    a = {(r["path"], r["frame_no"]): r["z"] for r in fr.order_frames(headers, rows_per_bucket=7).collect()}
    b = {(r["path"], r["frame_no"]): r["z"] for r in fr.order_frames(headers).collect()}
    assert a == b
