"""Frame-table operators: de-duplication, slice order, shape, spacing, resampling plan.

Header work never reads ``pixels``: these plans project the header columns
only, so the Parquet scan skips the pixel column entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxspark.functions.columns import nan_to_null, parse_decimal, strip_ws

HEADER_COLUMNS = ("series_uid", "path", "frame_no", "image_position", "instance_number",
                  "pixel_spacing", "spacing_between_slices", "slice_thickness", "photometric",
                  "modality", "rescale_slope", "rescale_intercept", "height", "width")

# Failure texts of a series that cannot be built.
UNEQUAL_SHAPES = "all input arrays must have the same shape"
MALFORMED_SPACING = "malformed spacing"
INVALID_SHAPE = "Invalid resampled shape"


def frame_headers(frames: DataFrame) -> DataFrame:
    """Header columns of every distinct frame; rows equal in (path, frame_no) are one frame."""
    return frames.select(*HEADER_COLUMNS).dropDuplicates(["path", "frame_no"])


def sort_key() -> F.Column:
    """Third position component if the position has 3 values, else instance number, else 0."""
    return F.when(F.size("image_position") == 3, F.element_at("image_position", 3)).when(
        F.col("instance_number").isNotNull(), F.col("instance_number")).otherwise(F.lit(0.0))


RANGES = 256
"""Parts that the sort keys of a very long series are cut into."""


def with_range(headers: DataFrame, rows_per_bucket: int = 200_000) -> DataFrame:
    """Add sort_key and _b, the range of the series' sort keys that a frame falls into.

    Series of at most ``rows_per_bucket`` frames have one range. Longer ones are cut at approximate
    quantiles, so outlying positions leave the ranges even. Null and minus infinity go to the first
    range, NaN and infinity to the last.
    """
    h = headers.withColumn("sort_key", sort_key())
    finite = F.col("sort_key").isNotNull() & ~F.isnan("sort_key") & (F.abs("sort_key") < F.lit(1e300))
    cuts = F.percentile_approx(F.when(finite, F.col("sort_key")), [k / RANGES for k in range(1, RANGES)], 4 * RANGES)
    stats = h.groupBy("series_uid").agg(F.count(F.lit(1)).alias("_n"), cuts.alias("_cuts"))
    stats = stats.select("series_uid", F.when(F.col("_n") > rows_per_bucket, F.array_distinct("_cuts")).alias("_cuts"))
    first = F.col("sort_key").isNull() | (F.col("sort_key") <= F.lit(-1e300))
    part = (F.when(F.col("_cuts").isNull() | first, F.lit(0)).when(~finite, F.lit(RANGES))
            .otherwise(F.size(F.filter("_cuts", lambda c: c < F.col("sort_key")))))
    return h.join(stats, "series_uid").withColumn("_b", part).drop("_cuts")


def order_frames(headers: DataFrame, rows_per_bucket: int = 200_000) -> DataFrame:
    """Add sort_key and z, the 0-based place of each frame in its series.

    Order: sort_key ascending, then path, then frame_no. A window per series
    would sort a very long series in one task, so frames are ranked inside a
    range of its sort keys (``with_range``) and a range's offset is the count of
    frames in the earlier ranges of the series. Exact for any split.
    """
    # Dealt out by range, or a join on the series alone would leave all its ranges in one task.
    h = with_range(headers, rows_per_bucket).repartition("series_uid", "_b")
    order = Window.partitionBy("series_uid", "_b").orderBy(
        F.col("sort_key").asc_nulls_first(), "path", "frame_no")
    local = h.withColumn("_lr", F.row_number().over(order) - 1)
    counts = h.groupBy("series_uid", "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy("series_uid").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    return (local.join(offsets, ["series_uid", "_b"])
            .withColumn("z", (F.col("_off") + F.col("_lr")).cast("int"))
            .drop("_b", "_lr", "_off"))


def _spacing_fields():
    between_text = F.col("spacing_between_slices")
    thick_text = F.col("slice_thickness")
    between_given = between_text.isNotNull() & (strip_ws(between_text) != "")
    between, thick = parse_decimal(between_text), parse_decimal(thick_text)
    z = F.when(between_given, between).when(thick_text.isNotNull(), thick).otherwise(F.lit(1.0))
    malformed = (between_given & between.isNull()) | (~between_given & thick_text.isNotNull() & thick.isNull())
    two = F.size("pixel_spacing") >= 2
    y = F.when(two, F.element_at("pixel_spacing", 1)).otherwise(F.lit(1.0))
    x = F.when(two, F.element_at("pixel_spacing", 2)).otherwise(F.lit(1.0))
    return z, y, x, malformed


def series_summary(headers: DataFrame) -> DataFrame:
    """One aggregate per series: frame count, shape agreement and the first frame's spacing.

    The first frame in slice order is found with ``min_by`` on (sort_key, path,
    frame_no): a partial aggregate, no sort, so a long series costs no more than
    its share of the scan.
    """
    z, y, x, malformed = _spacing_fields()
    first = F.min_by(
        F.struct(z.alias("z"), y.alias("y"), x.alias("x"), malformed.alias("bad")),
        F.struct(sort_key().alias("k"), F.col("path"), F.col("frame_no")))
    g = headers.groupBy("series_uid").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.min("height").alias("_hmin"), F.max("height").alias("_hmax"),
        F.min("width").alias("_wmin"), F.max("width").alias("_wmax"),
        first.alias("_sp"))
    uniform = (F.col("_hmin") == F.col("_hmax")) & (F.col("_wmin") == F.col("_wmax"))
    bad = F.col("_sp.bad")
    return g.select(
        "series_uid", "n_frames",
        F.when(uniform, F.col("_hmin")).alias("height"), F.when(uniform, F.col("_wmin")).alias("width"),
        uniform.alias("uniform"),
        F.when(~bad, F.col("_sp.z")).alias("spacing_z"), F.when(~bad, F.col("_sp.y")).alias("spacing_y"),
        F.when(~bad, F.col("_sp.x")).alias("spacing_x"),
        F.when(bad, F.lit(MALFORMED_SPACING)).alias("spacing_error"),
    )


def series_shape(headers: DataFrame) -> DataFrame:
    """Per series: n_frames, common height and width (null if they differ), uniform."""
    return series_summary(headers).select("series_uid", "n_frames", "height", "width", "uniform")


def resolve_spacing(headers: DataFrame) -> DataFrame:
    """Per series: spacing_z, spacing_y, spacing_x from the first ordered frame, or an error."""
    return series_summary(headers).select(
        "series_uid", "spacing_z", "spacing_y", "spacing_x", F.col("spacing_error").alias("error"))


def _out_size(n: str, spacing: str, target: float) -> F.Column:
    return F.bround(F.col(n).cast("double") * (F.col(spacing) / F.lit(float(target))), 0)


def series_plan(headers: DataFrame, target: float = 1.0, final=(160, 160, 160)) -> DataFrame:
    """Everything the pixel work needs per series, with the first failure cause.

    Columns: series_uid, n_frames, height, width, spacing_z/y/x, out_depth/height/width
    (resampled size), for each axis the crop start, kept count and pad before in
    the final volume, and error (null when the series can be built).
    """
    s = series_summary(headers)
    out = {"d": _out_size("n_frames", "spacing_z", target), "h": _out_size("height", "spacing_y", target),
           "w": _out_size("width", "spacing_x", target)}
    ok_in = F.col("uniform") & F.col("spacing_error").isNull()
    s = s.select("*", *[F.when(ok_in, F.when(v < 2 ** 31, v)).cast("int").alias(f"out_{a}") for a, v in
                        (("depth", out["d"]), ("height", out["h"]), ("width", out["w"]))])
    zero = (F.col("out_depth") <= 0) | (F.col("out_height") <= 0) | (F.col("out_width") <= 0)
    error = (F.when(~F.col("uniform"), F.lit(UNEQUAL_SHAPES))
             .when(F.col("spacing_error").isNotNull(), F.col("spacing_error"))
             .when(zero | F.col("out_depth").isNull() | F.col("out_height").isNull()
                   | F.col("out_width").isNull(), F.lit(INVALID_SHAPE)))
    cols = [F.col(c) for c in s.columns if c != "spacing_error"]
    for axis, t in zip(("depth", "height", "width"), final):
        n = F.col(f"out_{axis}")
        cols += [
            F.when(n > t, F.floor((n - t) / 2)).otherwise(F.lit(0)).cast("int").alias(f"start_{axis}"),
            F.least(n, F.lit(t)).cast("int").alias(f"keep_{axis}"),
            F.when(n < t, F.floor((F.lit(t) - n) / 2)).otherwise(F.lit(0)).cast("int").alias(f"pad_{axis}"),
        ]
    return s.select(*cols, error.alias("error"))


def resample_plan(headers: DataFrame, target: float = 1.0) -> DataFrame:
    """Resampled size per axis of uniform, well-spaced series; 'Invalid resampled shape' on a zero."""
    p = series_plan(headers, target)
    return p.filter(F.col("uniform") & F.col("spacing_z").isNotNull()).select(
        "series_uid", "out_depth", "out_height", "out_width", "error")


def explode_multiframe(files: DataFrame) -> DataFrame:
    """One row per frame of multi-frame files (``frames``: array of pixel arrays in file order)."""
    return files.select("series_uid", "path", F.posexplode("frames").alias("frame_no", "pixels")).select(
        "series_uid", "path", F.col("frame_no").cast("int"), "pixels")
