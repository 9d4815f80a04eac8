"""Block-average pooling of cached volumes into fixed-length feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxspark.functions.columns import NAN, let


def _block_bounds(b, n, g):
    """First index and end of block b of an axis of n cut into g blocks (i in block floor(i*g/n))."""
    return (F.ceil(b * n / F.lit(g)).cast("int"), F.ceil((b + 1) * n / F.lit(g)).cast("int"))


def slice_block_sums(slices: DataFrame, g: int) -> DataFrame:
    """Per slice: g x g in-plane block (sum, count) of non-NaN values, as rows."""
    def block(k):
        by, bx = (k / F.lit(g)).cast("int"), k % F.lit(g)
        y0, y1 = _block_bounds(by, F.col("height"), g)
        x0, x1 = _block_bounds(bx, F.col("width"), g)

        def over_rows(v):
            def row(acc, y):
                part = F.slice(v, y * F.col("width") + x0 + 1, F.greatest(x1 - x0, F.lit(0)))
                return F.aggregate(part, acc, lambda a, x: F.when(F.isnan(x), a).otherwise(
                    F.struct((a["s"] + x).alias("s"), (a["c"] + 1).alias("c"))))
            init = F.struct(F.lit(0.0).alias("s"), F.lit(0).cast("long").alias("c"))
            rows = F.when(y1 > y0, F.sequence(y0, y1 - 1)).otherwise(F.array().cast("array<int>"))
            return F.aggregate(rows, init, row)
        return F.struct(by.alias("hb"), bx.alias("wb"), let(F.col("pixels"), over_rows).alias("sc"))

    blocks = F.transform(F.sequence(F.lit(0), F.lit(g * g - 1)), block)
    return slices.select("series_uid", "z", F.inline(blocks))


def volume_features(slices: DataFrame, g: int = 2, depth: int | None = None) -> DataFrame:
    """Per series: n_slices and g^3 block means ordered by (depth, height, width block).

    Rows repeated with the same (series_uid, z) count once. The depth of a volume is
    1 + its greatest z, so slices missing in the middle leave the others in their
    blocks; n_slices counts those present. Each slice is first
    reduced to g x g sums (a narrow map), so the shuffles carry g^2 numbers per
    slice instead of its pixels. If all volumes have the same known ``depth``,
    naming it saves a pass over the slices.
    """
    per = slice_block_sums(slices, g)
    per = per.groupBy("series_uid", "z", "hb", "wb").agg(F.first("sc").alias("sc"))
    if depth is None:
        per = per.join(slices.groupBy("series_uid").agg((F.max("z") + 1).alias("depth")), "series_uid")
    else:
        per = per.withColumn("depth", F.lit(depth))
    per = per.withColumn("db", F.least(F.floor(F.col("z") * g / F.col("depth")).cast("int"), F.lit(g - 1)))
    blocks = per.groupBy("series_uid", "db", "hb", "wb").agg(
        F.sum("sc.s").alias("s"), F.sum("sc.c").alias("c"), F.count(F.lit(1)).alias("n"))
    mean = F.when(F.col("c") > 0, F.col("s") / F.col("c")).otherwise(F.lit(NAN))
    blocks = blocks.select("series_uid", "n",
                           F.struct(((F.col("db") * g + F.col("hb")) * g + F.col("wb")).alias("i"), mean.alias("m")).alias("e"))
    # Every slice has g x g blocks.
    out = blocks.groupBy("series_uid").agg((F.sum("n") / g ** 2).alias("n_slices"), F.map_from_entries(F.collect_list("e")).alias("_e"))
    full = F.transform(F.sequence(F.lit(0), F.lit(g ** 3 - 1)),
                       lambda i: F.coalesce(F.try_element_at(F.col("_e"), i), F.lit(NAN)))
    return out.select("series_uid", F.col("n_slices").cast("long"), full.alias("features"))
