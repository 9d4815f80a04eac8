"""Frame and volume queries over ``ct_frames``: order, shape, spacing, intensity, resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.catalog import PRIMARY_LABEL
from voxspark.functions import pixels as px
from voxspark.operators import frames as ops
from voxspark.operators import resample as rs
from voxspark.operators.cache_state import NO_FILES_PREFIX
from voxspark.operators.intensity import hounsfield_stats
from voxspark.plans.common import usable_labels
from voxspark.plans.sql import USABLE_LABELS_SQL
from voxspark.session import work_root
from voxspark.sources.tables import read_distinct, read_table

TARGET_SPACING = 1.0
FINAL_SIZE = rs.FINAL_SIZE
HU_WINDOW = rs.HU_WINDOW


def _frames(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ct_frames")


def _distinct_frames(spark: SparkSession, root: str) -> DataFrame:
    """The frame table with every frame once; no pixels are shuffled for it."""
    return read_distinct(spark, root, "ct_frames", ("path", "frame_no"))


def _pixel_frames(spark: SparkSession, root: str) -> DataFrame:
    """The frame table for jobs that work on pixels, spread over all cores if its scan is small."""
    return rs.spread_small_scan(_frames(spark, root))


def _headers(spark: SparkSession, root: str) -> DataFrame:
    return ops.frame_headers(_frames(spark, root))


def order_frames(spark: SparkSession, root: str) -> DataFrame:
    """Slice index z of every distinct frame within its series."""
    return ops.order_frames(_headers(spark, root)).select("series_uid", "path", "frame_no", "sort_key", "z")


def series_shape(spark: SparkSession, root: str) -> DataFrame:
    """Frame count and common frame size per series."""
    return ops.series_shape(_headers(spark, root))


def resolve_spacing(spark: SparkSession, root: str) -> DataFrame:
    """Voxel spacing per series from its first ordered frame."""
    return ops.resolve_spacing(_headers(spark, root))


def invert_monochrome1(spark: SparkSession, root: str) -> DataFrame:
    """MONOCHROME1 frames inverted so that bright means dense."""
    f = _distinct_frames(spark, root)
    return f.select("series_uid", "path", "frame_no", px.inverted(F.col("pixels"), F.col("photometric")).alias("pixels"))


def hounsfield_units(spark: SparkSession, root: str) -> DataFrame:
    """Frames in Hounsfield units after inversion."""
    f = _distinct_frames(spark, root)
    inv = px.inverted(F.col("pixels"), F.col("photometric"))
    return f.select("series_uid", "path", "frame_no",
                    px.hounsfield(inv, F.col("rescale_slope"), F.col("rescale_intercept")).alias("pixels"))


def window_scale(spark: SparkSession, root: str) -> DataFrame:
    """Frames clipped to the (-100, 700) window and scaled to 0..1."""
    return rs.windowed_pixels(_distinct_frames(spark, root), *HU_WINDOW)


def resample_plan(spark: SparkSession, root: str) -> DataFrame:
    """Resampled size per axis at 1.0 mm."""
    return ops.resample_plan(_headers(spark, root), TARGET_SPACING)


def _plan(spark: SparkSession, root: str) -> DataFrame:
    """The per-series plan, computed once and checkpointed (one small row per series)."""
    work_root(spark)
    return ops.series_plan(_headers(spark, root), TARGET_SPACING).checkpoint(eager=True)


def resample_plane(spark: SparkSession, root: str) -> DataFrame:
    """Windowed frames resampled in-plane to the planned height and width."""
    return rs.resample_plane(_distinct_frames(spark, root), TARGET_SPACING, HU_WINDOW, _plan(spark, root), repeats=False)


def _depth_resampled(spark: SparkSession, root: str, plan: DataFrame) -> DataFrame:
    plane = rs.resample_plane(_distinct_frames(spark, root), TARGET_SPACING, HU_WINDOW, plan, repeats=False)
    return rs.resample_depth(plane, plan)


def resample_depth(spark: SparkSession, root: str) -> DataFrame:
    """In-plane resampled volumes resampled along the slice axis to the planned depth."""
    return _depth_resampled(spark, root, _plan(spark, root))


def center_crop_pad(spark: SparkSession, root: str, final=FINAL_SIZE) -> DataFrame:
    """Resampled volumes cut or padded to the final size around their centre."""
    plan = _plan(spark, root)
    n_ok = plan.filter(F.col("error").isNull()).count()
    return rs.center_crop_pad(_depth_resampled(spark, root, plan), final, rs.output_partitions(n_ok, final), plan)


def preprocess_series(spark: SparkSession, root: str, final=FINAL_SIZE) -> DataFrame:
    """Fixed-size normalised volume (slice rows) of every series that can be built."""
    slices, _, _ = rs.preprocess(_pixel_frames(spark, root), TARGET_SPACING, final, HU_WINDOW)
    return slices


def preprocess_failures(spark: SparkSession, root: str) -> DataFrame:
    """series_uid, error of every series of ct_frames that cannot be built."""
    _, _, failures = rs.preprocess(_pixel_frames(spark, root), TARGET_SPACING, FINAL_SIZE, HU_WINDOW)
    return failures


LOSS_COLUMNS = ("modality string, n_series bigint, n_failed bigint, below double, above double, p01 double, p99 double, "
                "cut double, padded double")


def preprocess_loss(spark: SparkSession, root: str, final=FINAL_SIZE, window=HU_WINDOW) -> DataFrame:
    """Per scan type: what the intensity window clips and the centre crop cuts away, to choose both settings.

    A series' scan type is the modality of its first frame, CT if that has none. below, above: shares of
    voxels outside the window; p01, p99: exact percentiles; cut: share of the resampled voxels outside the crop;
    padded: share of the final volumes that no voxel fills. Null where a scan type has no series that can be built.
    """
    headers = _headers(spark, root)
    first = F.min_by(F.struct("modality"), F.struct(ops.sort_key(), F.col("path"), F.col("frame_no")))
    kinds = headers.groupBy("series_uid").agg(F.coalesce(first["modality"], F.lit("CT")).alias("kind"))
    work_root(spark)
    plan = ops.series_plan(headers, TARGET_SPACING, final).join(kinds, "series_uid").checkpoint()
    built = F.col("error").isNull()
    size = lambda axes: F.when(built, F.lit(1.0) * F.col(axes[0]) * F.col(axes[1]) * F.col(axes[2]))
    kept = F.sum(size(("keep_depth", "keep_height", "keep_width")))
    sizes = plan.groupBy("kind").agg(
        F.count_if(built).alias("n"), F.count_if(~built).alias("failed"),
        (1 - kept / F.sum(size(("out_depth", "out_height", "out_width")))).alias("cut"),
        (1 - kept / F.when(F.count_if(built) > 0, F.count_if(built) * F.lit(float(final[0] * final[1] * final[2])))).alias("padded"))
    kinds = plan.where(built).select("series_uid", "kind")
    few = kinds.count() <= rs.BROADCAST_SERIES
    frames = rs.spread_small_scan(_distinct_frames(spark, root)).join(F.broadcast(kinds) if few else kinds, "series_uid")
    stats = hounsfield_stats(frames, F.col("kind"), *window, {"p01": 0.01, "p99": 0.99})
    rows = [(r["kind"], r["n"], r["failed"], *[stats.get(r["kind"], {}).get(k) for k in ("below", "above", "p01", "p99")], r["cut"], r["padded"])
            for r in sizes.collect()]
    return spark.createDataFrame(rows, LOSS_COLUMNS)


def metadata_rows(plan: DataFrame, usable: DataFrame, final=FINAL_SIZE) -> DataFrame:
    """Metadata row of every series whose plan has no error, with its primary label (left join)."""
    ok = plan.filter(F.col("error").isNull())
    return ok.join(usable.select("series_uid", PRIMARY_LABEL), "series_uid", "left").select(
        "series_uid", F.col("n_frames").cast("int").alias("original_depth"),
        F.col("height").alias("original_height"), F.col("width").alias("original_width"),
        "spacing_z", "spacing_y", "spacing_x",
        F.lit(final[0]).alias("processed_depth"), F.lit(final[1]).alias("processed_height"),
        F.lit(final[2]).alias("processed_width"), PRIMARY_LABEL)


def series_metadata(spark: SparkSession, root: str) -> DataFrame:
    """One metadata row per series that preprocessing builds."""
    plan = ops.series_plan(_headers(spark, root), TARGET_SPACING, FINAL_SIZE)
    return metadata_rows(plan, usable_labels(spark, root))


def failure_rows(usable: DataFrame, plan: DataFrame) -> DataFrame:
    """First failure cause of every usable series: no frames, unequal shapes, spacing, zero size."""
    j = usable.select("series_uid").join(plan.select("series_uid", "error", F.lit(True).alias("_has")),
                                          "series_uid", "left")
    err = F.when(F.col("_has").isNull(), F.concat(F.lit(NO_FILES_PREFIX), F.col("series_uid"))).otherwise(F.col("error"))
    return j.select("series_uid", err.alias("error")).filter(F.col("error").isNotNull())


def frame_failures(spark: SparkSession, root: str) -> DataFrame:
    """Why each failing usable series fails, checked before any pixel work."""
    plan = ops.series_plan(_headers(spark, root), TARGET_SPACING, FINAL_SIZE)
    return failure_rows(usable_labels(spark, root), plan)


_DISTINCT_FRAMES = """
select * from (select *, row_number() over (partition by path, frame_no order by series_uid) as _dn from ct_frames) d
where _dn = 1
"""
_SORT_KEY = ("case when len(image_position) = 3 then image_position[3] "
             "when instance_number is not null then instance_number else 0.0 end")

# Slice index of every distinct frame by (sort key, path, frame_no) within its series.
FRAME_ORDER_SQL = f"""
select series_uid, path, frame_no, {_SORT_KEY} as sort_key,
  cast(row_number() over (partition by series_uid order by {_SORT_KEY} asc nulls first, path, frame_no) - 1 as int) as z
from ({_DISTINCT_FRAMES}) f
"""

# Frame count and common size per series.
SERIES_SHAPE_SQL = f"""
select series_uid, count(*) as n_frames,
  case when min(height) = max(height) and min(width) = max(width) then min(height) end as height,
  case when min(height) = max(height) and min(width) = max(width) then min(width) end as width,
  min(height) = max(height) and min(width) = max(width) as uniform
from ({_DISTINCT_FRAMES}) f group by series_uid
"""

_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _parse(col: str) -> str:
    t = rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"
    return f"case when regexp_full_match({t}, {_NUM}) then cast({t} as double) end"


_BETWEEN_GIVEN = r"(spacing_between_slices is not null and regexp_replace(spacing_between_slices, '^\s+|\s+$', '', 'g') <> '')"

_FIRST = f"""
select series_uid,
  case when {_BETWEEN_GIVEN} then {_parse('spacing_between_slices')}
       when slice_thickness is not null then {_parse('slice_thickness')} else 1.0 end as sz,
  case when len(pixel_spacing) >= 2 then pixel_spacing[1] else 1.0 end as sy,
  case when len(pixel_spacing) >= 2 then pixel_spacing[2] else 1.0 end as sx,
  ({_BETWEEN_GIVEN} and {_parse('spacing_between_slices')} is null)
   or (not {_BETWEEN_GIVEN} and slice_thickness is not null and {_parse('slice_thickness')} is null) as bad
from (
  select *, row_number() over (partition by series_uid order by {_SORT_KEY} asc nulls first, path, frame_no) as _z
  from ({_DISTINCT_FRAMES}) f
) o where _z = 1
"""

# Spacing of each series from its first ordered frame, or 'malformed spacing'.
SERIES_SPACING_SQL = f"""
select series_uid, case when bad then null else sz end as spacing_z, case when bad then null else sy end as spacing_y,
  case when bad then null else sx end as spacing_x, case when bad then 'malformed spacing' end as error
from ({_FIRST}) s
"""

_PLAN = f"""
select s.series_uid, s.n_frames, s.height, s.width, p.spacing_z, p.spacing_y, p.spacing_x, s.uniform, p.error as sp_err,
  cast(round_even(s.n_frames * (p.spacing_z / 1.0), 0) as int) as out_depth,
  cast(round_even(s.height * (p.spacing_y / 1.0), 0) as int) as out_height,
  cast(round_even(s.width * (p.spacing_x / 1.0), 0) as int) as out_width
from ({SERIES_SHAPE_SQL}) s join ({SERIES_SPACING_SQL}) p on s.series_uid = p.series_uid
"""

_PLAN_ERR = f"""
select *, case when not uniform then 'all input arrays must have the same shape'
  when sp_err is not null then sp_err
  when out_depth <= 0 or out_height <= 0 or out_width <= 0 then 'Invalid resampled shape' end as error
from ({_PLAN}) q
"""

# Every series of ct_frames that cannot be built, with its first failure cause.
PREPROCESS_FAILURES_SQL = f"""
select series_uid, error from ({_PLAN_ERR}) q where error is not null
"""

# Resampled size per axis of uniform, well-spaced series.
RESAMPLE_PLAN_SQL = f"""
select series_uid, out_depth, out_height, out_width,
  case when out_depth <= 0 or out_height <= 0 or out_width <= 0 then 'Invalid resampled shape' end as error
from ({_PLAN}) q where uniform and sp_err is null
"""

# First failure cause of every usable series.
FRAME_FAILURES_SQL = f"""
select u.series_uid, case when p.series_uid is null then 'No DICOM files found in /series/' || u.series_uid
  else p.error end as error
from ({USABLE_LABELS_SQL}) u left join ({_PLAN_ERR}) p on u.series_uid = p.series_uid
where p.series_uid is null or p.error is not null
"""

# Metadata row of every series that can be built, with its usable primary label.
SERIES_METADATA_SQL = f"""
select p.series_uid, cast(p.n_frames as int) as original_depth, p.height as original_height, p.width as original_width,
  p.spacing_z, p.spacing_y, p.spacing_x, 160 as processed_depth, 160 as processed_height, 160 as processed_width,
  u.aneurysm_present
from ({_PLAN_ERR}) p left join ({USABLE_LABELS_SQL}) u on p.series_uid = u.series_uid
where p.error is null
"""

# MONOCHROME1 frames inverted by their maximum.
INVERTED_FRAMES_SQL = f"""
select series_uid, path, frame_no,
  case when photometric = 'MONOCHROME1' then list_transform(pixels, lambda x: list_max(pixels) - x) else pixels end as pixels
from ({_DISTINCT_FRAMES}) f
"""

_HU = """list_transform(inv, lambda x: x * cast(case when rescale_slope is null or rescale_slope = 0 then 1.0 else rescale_slope end as float)
  + cast(coalesce(rescale_intercept, 0.0) as float))"""

# Inverted frames converted to Hounsfield units in float32.
HOUNSFIELD_SQL = f"""
select series_uid, path, frame_no, {_HU} as pixels
from (select *, case when photometric = 'MONOCHROME1' then list_transform(pixels, lambda x: list_max(pixels) - x)
      else pixels end as inv from ({_DISTINCT_FRAMES}) f) g
"""

# Hounsfield frames windowed to (-100, 700) and scaled to 0..1.
WINDOWED_SQL = f"""
select series_uid, path, frame_no,
  list_transform(hu, lambda x: case when isnan(x) then x
    else cast((least(greatest(x, cast(-100 as float)), cast(700 as float)) - cast(-100 as float)) / cast(800 as float) as float) end) as pixels
from ({HOUNSFIELD_SQL.replace('as pixels', 'as hu', 1)}) h
"""

SQL = {
    "order_frames": FRAME_ORDER_SQL,
    "series_shape": SERIES_SHAPE_SQL,
    "resolve_spacing": SERIES_SPACING_SQL,
    "resample_plan": RESAMPLE_PLAN_SQL,
    "frame_failures": FRAME_FAILURES_SQL,
    "preprocess_failures": PREPROCESS_FAILURES_SQL,
    "series_metadata": SERIES_METADATA_SQL,
    "invert_monochrome1": INVERTED_FRAMES_SQL,
    "hounsfield_units": HOUNSFIELD_SQL,
    "window_scale": WINDOWED_SQL,
}
