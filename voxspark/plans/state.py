"""Queries over the cache state tables: work list, upserts, failures, attempt log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxspark.operators import cache_state as ops
from voxspark.plans.common import usable_labels
from voxspark.plans.sql import USABLE_LABELS_SQL
from voxspark.sources.tables import read_table


def work_list(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    """Usable series not yet complete in the cache (slices and metadata present)."""
    return ops.work_list(usable_labels(spark, root), read_table(spark, root, "cache_slices"),
                         read_table(spark, root, "cache_meta"), overwrite)


def upsert_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Current metadata row per series from the append log."""
    return ops.upsert_metadata(read_table(spark, root, "cache_meta"))


def clear_solved_failures(spark: SparkSession, root: str) -> DataFrame:
    """Latest unsolved failure per series."""
    return ops.clear_solved_failures(read_table(spark, root, "cache_failures"), read_table(spark, root, "cache_meta"))


def drop_beaten(spark: SparkSession, root: str) -> DataFrame:
    """Outcome per (run, batch, series): a success beats failures of the same batch."""
    return ops.drop_beaten(read_table(spark, root, "cache_attempts"))


def reconcile_cache_log(spark: SparkSession, root: str) -> DataFrame:
    """Success and failure state per series rebuilt from the attempt log."""
    return ops.reconcile_log(read_table(spark, root, "cache_attempts"))


def incomplete_cache_series(spark: SparkSession, root: str) -> DataFrame:
    """Cached volumes left partial, cached without metadata, or metadata without slices."""
    meta = ops.upsert_metadata(read_table(spark, root, "cache_meta"))
    return ops.incomplete_cache_series(read_table(spark, root, "cache_slices"), meta)


def cache_volume_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per cached volume: voxels, zero share, mean, NaN count, range and completeness, to check a build."""
    meta = ops.upsert_metadata(read_table(spark, root, "cache_meta"))
    return ops.volume_stats(read_table(spark, root, "cache_slices"), meta)


def missing_series(spark: SparkSession, root: str) -> DataFrame:
    """Usable series that have no frames at all."""
    return ops.missing_series(usable_labels(spark, root), read_table(spark, root, "ct_frames"))


# Usable series not complete (no slice row or no metadata row), with both flags.
WORK_LIST_SQL = f"""
select u.series_uid,
  u.series_uid in (select series_uid from cache_slices) as has_slices,
  u.series_uid in (select series_uid from cache_meta) as has_meta
from ({USABLE_LABELS_SQL}) u
where not (u.series_uid in (select series_uid from cache_slices)
           and u.series_uid in (select series_uid from cache_meta))
"""

_META_COLS = ("series_uid, original_depth, original_height, original_width, spacing_z, spacing_y, spacing_x, "
              "processed_depth, processed_height, processed_width, aneurysm_present, run_no, written_at")

# Last metadata row per series by (written_at, run_no, original_depth, spacing_z, rest).
CURRENT_META_SQL = f"""
select {_META_COLS} from (
  select *, row_number() over (partition by series_uid order by written_at desc nulls last,
    run_no desc nulls last, original_depth desc nulls last, spacing_z desc nulls last,
    original_height desc nulls last, original_width desc nulls last, spacing_y desc nulls last,
    spacing_x desc nulls last, processed_depth desc nulls last, processed_height desc nulls last,
    processed_width desc nulls last, aneurysm_present desc nulls last) as _rn
  from cache_meta
) m where _rn = 1
"""

# Latest failure per series unless metadata was written after it.
UNSOLVED_FAILURES_SQL = """
select f.series_uid, f.error, f.failed_at from (
  select *, row_number() over (partition by series_uid order by failed_at desc, error desc nulls last) as _rn
  from cache_failures
) f
left join (select series_uid, max(written_at) as w from cache_meta group by series_uid) m
  on f.series_uid = m.series_uid
where f._rn = 1 and (m.w is null or m.w <= f.failed_at)
"""

# Outcome per run, batch and series.
BATCH_OUTCOME_SQL = """
select run_no, batch_no, series_uid,
  case when bool_or(ok) then 'ok' else 'failed' end as outcome, count(*) as n_attempts
from cache_attempts group by run_no, batch_no, series_uid
"""

# State per series from its last batch in (run_no, batch_no) order.
RECONCILED_STATE_SQL = """
with a as (select distinct * from cache_attempts),
last as (
  select series_uid, run_no, batch_no from (
    select series_uid, run_no, batch_no,
      row_number() over (partition by series_uid order by run_no desc, batch_no desc) as _rn
    from a group by series_uid, run_no, batch_no
  ) x where _rn = 1
),
st as (
  select l.series_uid, l.run_no, l.batch_no, bool_or(a.ok) as any_ok
  from last l join a on a.series_uid = l.series_uid and a.run_no = l.run_no and a.batch_no = l.batch_no
  group by l.series_uid, l.run_no, l.batch_no
),
err as (
  select series_uid, error from (
    select a.series_uid, a.error,
      row_number() over (partition by a.series_uid order by a.attempted_at desc, a.attempt_id desc) as _rn
    from a join last l on a.series_uid = l.series_uid and a.run_no = l.run_no and a.batch_no = l.batch_no
    where not a.ok
  ) y where _rn = 1
)
select st.series_uid, case when st.any_ok then 'ok' else 'failed' end as status,
  st.run_no as last_run_no, st.batch_no as last_batch_no,
  (select max(attempted_at) from a where a.series_uid = st.series_uid and a.ok) as last_success_at,
  case when st.any_ok then null else err.error end as error
from st left join err on st.series_uid = err.series_uid
"""

# Series whose cached z values are not exactly 0..processed_depth-1, or with one side missing.
INCOMPLETE_CACHE_SQL = f"""
with z as (
  select series_uid, count(distinct z) as n_slices, min(z) as zmin, max(z) as zmax
  from cache_slices group by series_uid
),
m as (select series_uid, processed_depth as expected_depth from ({CURRENT_META_SQL}) c),
j as (
  select coalesce(z.series_uid, m.series_uid) as series_uid, z.n_slices, z.zmin, z.zmax, m.expected_depth
  from z full outer join m on z.series_uid = m.series_uid
)
select series_uid, cast(coalesce(n_slices, 0) as bigint) as n_slices, expected_depth,
  case when expected_depth is null then 'no_meta'
       when n_slices is null then 'no_slices'
       else 'partial' end as problem
from j
where expected_depth is null or n_slices is null
   or not (n_slices = expected_depth and zmin = 0 and zmax = expected_depth - 1)
"""

# Per volume statistics of the latest copy of each slice, beside the current metadata.
CACHE_VOLUME_STATS_SQL = f"""
with per as (
  select series_uid, z, written_at, cast(len(pixels) as bigint) as n,
    cast(len(list_filter(pixels, lambda x: isnan(x))) as bigint) as nan,
    cast(len(list_filter(pixels, lambda x: not isnan(x) and x = 0)) as bigint) as zero,
    coalesce(list_sum(list_transform(list_filter(pixels, lambda x: not isnan(x)), lambda x: cast(x as double))), 0.0) as s,
    list_min(list_transform(list_filter(pixels, lambda x: not isnan(x)), lambda x: cast(x as double))) as lo,
    list_max(list_transform(list_filter(pixels, lambda x: not isnan(x)), lambda x: cast(x as double))) as hi
  from cache_slices
),
last as (
  select * from (
    select *, row_number() over (partition by series_uid, z
      order by written_at desc, n desc, nan desc, zero desc, s desc) as _rn from per
  ) p where _rn = 1
),
g as (
  select series_uid, count(*) as n_slices, min(z) as zmin, max(z) as zmax, sum(n) as voxels,
    sum(nan) as nan_count, sum(zero) as zero_count, sum(s) as s, min(lo) as min_value, max(hi) as max_value,
    min(n) as nmin, max(n) as nmax
  from last group by series_uid
),
m as (select series_uid, processed_depth as d, processed_height as h, processed_width as w
      from ({CURRENT_META_SQL}) c)
select g.series_uid, g.n_slices, cast(g.voxels as bigint) as voxels,
  case when g.voxels > 0 then g.zero_count / g.voxels else cast('NaN' as double) end as zero_share,
  case when g.voxels - g.nan_count > 0 then g.s / (g.voxels - g.nan_count) else cast('NaN' as double) end as mean,
  cast(g.nan_count as bigint) as nan_count, g.min_value, g.max_value,
  cast(m.d as bigint) * m.h * m.w as expected_voxels,
  coalesce(g.n_slices = m.d and g.zmin = 0 and g.zmax = m.d - 1 and g.nmin = m.h * m.w and g.nmax = m.h * m.w,
           false) as complete
from g left join m on g.series_uid = m.series_uid
"""

# Usable series with no frame row.
MISSING_SERIES_SQL = f"""
select u.series_uid, 'No DICOM files found in /series/' || u.series_uid as error
from ({USABLE_LABELS_SQL}) u
where u.series_uid not in (select series_uid from ct_frames where series_uid is not null)
"""

SQL = {
    "work_list": WORK_LIST_SQL,
    "upsert_metadata": CURRENT_META_SQL,
    "clear_solved_failures": UNSOLVED_FAILURES_SQL,
    "drop_beaten": BATCH_OUTCOME_SQL,
    "reconcile_cache_log": RECONCILED_STATE_SQL,
    "incomplete_cache_series": INCOMPLETE_CACHE_SQL,
    "missing_series": MISSING_SERIES_SQL,
    "cache_volume_stats": CACHE_VOLUME_STATS_SQL,
}
