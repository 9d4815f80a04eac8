"""Results don't depend on how a table is stored or split."""

import os

from voxspark.operators.frames import order_frames, with_range
from voxspark.plans import streams
from voxspark.sources.tables import read_table


def test_streams_read_folder_tables(spark, sf001, tmp_path):
    for name in ("cache_attempts", "train_history"):
        read_table(spark, sf001, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for query in (streams.stream_reconcile_attempts, streams.stream_best_epoch):
        one, many = query(spark, sf001), query(spark, str(tmp_path))
        assert one.count() > 0
        assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_frame_order_with_any_range_size(spark):
    keys = [None, float("-inf"), 3.0, 1.0, 2.0, float("inf"), float("nan"), 0.5]
    rows = [("s", f"f{k}", 0, [0.0, 0.0, x], None) for k, x in enumerate(keys)]
    frames = spark.createDataFrame(rows, "series_uid string, path string, frame_no int, image_position array<double>, instance_number double")
    order = lambda n: [r.path for r in order_frames(frames, n).orderBy("z").collect()]
    assert order(2) == order(1000) == ["f0", "f1", "f7", "f3", "f4", "f2", "f5", "f6"]


def test_outlying_positions_leave_frame_ranges_even(spark):
    # Made-up series: 20,000 frames one millimetre apart, one far away, and a short series.
    rows = spark.range(20_001).selectExpr(
        "'long' as series_uid", "concat('f', lpad(id, 6, '0')) as path", "0 as frame_no",
        "array(0d, 0d, if(id = 20000, 1e12, cast(id as double))) as image_position", "cast(null as double) as instance_number")
    rows = rows.union(rows.where("path < 'f000100'").selectExpr("'short'", "path", "frame_no", "image_position", "instance_number"))
    parts = {(r.series_uid, r._b): r["count"] for r in with_range(rows, 1000).groupBy("series_uid", "_b").count().collect()}
    assert parts.pop(("short", 0)) == 100 and max(parts.values()) < 400
    places = order_frames(rows, 1000).where("cast(substr(path, 2) as int) <> z")
    assert places.isEmpty()
