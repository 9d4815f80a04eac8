"""The order of a line's shingles, and the disk space that long jobs give back."""

import gc
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voxspark.llm import lines
from voxspark.llm.frames import cut, free_disk


@pytest.mark.parametrize("top", [3, 1 << 62])
@pytest.mark.parametrize("count", [1, 2, 900])
def test_shingles_are_ordered_by_line_and_rarity(top, count):
    rng = np.random.default_rng(4)
    line, rarity = rng.integers(0, count, 5000), rng.integers(0, top, 5000).astype(np.uint64)
    by = lines._sorted_lines(line, rarity)
    want = np.lexsort((rarity, line))
    assert (line[by] == line[want]).all() and (rarity[by] == rarity[want]).all()


def test_shuffle_files_go_once_a_table_is_written(spark):
    def shuffle_files() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f for f in files.mkString("\n").split("\n") if "shuffle_" in f}

    before = shuffle_files()
    gc.disable()  # so that only free_disk collects
    try:
        rows = cut(spark.range(20000).withColumn("c", F.count("*").over(Window.partitionBy(F.col("id") % 1000))))
        written = shuffle_files() - before
        free_disk(spark)
        for _ in range(50):
            if not written & shuffle_files():
                break
            time.sleep(0.2)
        assert written and not written & shuffle_files()
        assert rows.count() == 20000
    finally:
        gc.enable()
