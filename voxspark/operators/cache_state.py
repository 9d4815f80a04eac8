"""State of the incremental cache build: work list, upserts, failures and reconciliation.

All keyed reductions use ``max_by`` over an ordering struct rather than a
window, so they run as hash aggregates with a partial (map-side) step: a
series with very many log rows is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Error of a requested series without any frame file.
NO_FILES_PREFIX = "No DICOM files found in /series/"

META_COLUMNS = ("series_uid", "original_depth", "original_height", "original_width",
                "spacing_z", "spacing_y", "spacing_x", "processed_depth", "processed_height",
                "processed_width", "aneurysm_present")


def series_ids(df: DataFrame) -> DataFrame:
    """Distinct series ids of a table (only that column is read)."""
    return df.select("series_uid").distinct()


def work_list(selected: DataFrame, slices: DataFrame, meta: DataFrame, overwrite: bool = False) -> DataFrame:
    """Selected series that are not complete (all of them with ``overwrite``).

    Complete = at least one slice row and at least one metadata row. Returns
    series_uid, has_slices, has_meta. The id sets are joined by hash; AQE turns
    them into broadcasts when they are small at run time.
    """
    s = series_ids(slices).withColumn("has_slices", F.lit(True))
    m = series_ids(meta).withColumn("has_meta", F.lit(True))
    out = (selected.select("series_uid").join(s, "series_uid", "left").join(m, "series_uid", "left")
           .select("series_uid", F.coalesce("has_slices", F.lit(False)).alias("has_slices"),
                   F.coalesce("has_meta", F.lit(False)).alias("has_meta")))
    if overwrite:
        return out
    return out.filter(~(F.col("has_slices") & F.col("has_meta")))


def upsert_metadata(meta_log: DataFrame) -> DataFrame:
    """Current metadata row per series from an append log: the last write wins.

    Order: latest written_at, then higher run_no, then greater original_depth,
    then spacing_z, then the remaining columns (so the pick is total).
    """
    cols = meta_log.columns
    first = ["written_at", "run_no", "original_depth", "spacing_z"]
    order = F.struct(*[F.col(c) for c in first + [c for c in cols if c not in first and c != "series_uid"]])
    best = meta_log.groupBy("series_uid").agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_r"))
    return best.select(*[F.col("_r")[c].alias(c) for c in cols])


def clear_solved_failures(failures: DataFrame, meta_log: DataFrame) -> DataFrame:
    """Latest failure of every series that has no metadata row written after it.

    Ties on failed_at go to the greatest error text, a null error last.
    Returns series_uid, error, failed_at.
    """
    key = F.struct("failed_at", F.col("error").isNotNull(), "error")
    last = failures.groupBy("series_uid").agg(F.max_by(F.struct("error", "failed_at"), key).alias("_f"))
    last = last.select("series_uid", F.col("_f.error").alias("error"), F.col("_f.failed_at").alias("failed_at"))
    written = meta_log.groupBy("series_uid").agg(F.max("written_at").alias("_w"))
    return (last.join(written, "series_uid", "left")
            .filter(F.col("_w").isNull() | (F.col("_w") <= F.col("failed_at")))
            .drop("_w"))


def drop_beaten(attempts: DataFrame) -> DataFrame:
    """Outcome per (run_no, batch_no, series_uid): 'ok' if any attempt succeeded, else 'failed'."""
    return attempts.groupBy("run_no", "batch_no", "series_uid").agg(
        F.when(F.bool_or("ok"), F.lit("ok")).otherwise(F.lit("failed")).alias("outcome"),
        F.count(F.lit(1)).alias("n_attempts"))


def batch_outcomes(attempts: DataFrame) -> DataFrame:
    """Per (series, run, batch): any success, its latest failing attempt, latest success time.

    ``_err`` is struct(attempted_at, attempt_id, error) of the failing attempt with
    the greatest (attempted_at, attempt_id), so two partial results merge by ``max``.
    """
    failing = ~F.col("ok")
    return attempts.groupBy("series_uid", "run_no", "batch_no").agg(
        F.bool_or("ok").alias("any_ok"),
        F.max(F.when(failing, F.struct("attempted_at", "attempt_id", "error"))).alias("_err"),
        F.max(F.when(F.col("ok"), F.col("attempted_at"))).alias("ok_at"),
    )


def merge_outcomes(outcomes: DataFrame) -> DataFrame:
    """One outcome row per series: its last batch's merged outcome, success time over all batches.

    Input rows may repeat a (series, run, batch) from several partial results
    (earlier state plus new attempts); they are merged first. The result has the
    same columns, so it can be merged again with later attempts.
    """
    per_batch = outcomes.groupBy("series_uid", "run_no", "batch_no").agg(
        F.bool_or("any_ok").alias("any_ok"), F.max("_err").alias("_err"), F.max("ok_at").alias("ok_at"))
    last = per_batch.groupBy("series_uid").agg(
        F.max_by(F.struct("run_no", "batch_no", "any_ok", "_err"), F.struct("run_no", "batch_no")).alias("_l"),
        F.max("ok_at").alias("ok_at"))
    return last.select("series_uid", F.col("_l.run_no").alias("run_no"), F.col("_l.batch_no").alias("batch_no"),
                       F.col("_l.any_ok").alias("any_ok"), F.col("_l._err").alias("_err"), "ok_at")


def outcome_state(merged: DataFrame) -> DataFrame:
    """The reconciled table from merged per-series outcomes."""
    ok = F.col("any_ok")
    return merged.select(
        "series_uid",
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        F.col("run_no").alias("last_run_no"), F.col("batch_no").alias("last_batch_no"),
        F.col("ok_at").alias("last_success_at"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.col("_err.error")).alias("error"),
    )


def reconcile_log(attempts: DataFrame) -> DataFrame:
    """Success and failure state per series from the full attempt log.

    The last batch touching a series in (run_no, batch_no) order decides its
    status; a success anywhere sets last_success_at. Two hash aggregates with
    partial steps; repeated rows change neither a maximum nor an ``any``, so no
    de-duplication pass is needed.
    """
    return outcome_state(merge_outcomes(batch_outcomes(attempts)))


def missing_series(usable: DataFrame, frames: DataFrame) -> DataFrame:
    """Usable series without any frame row, with the no-files error."""
    return (usable.select("series_uid").join(series_ids(frames), "series_uid", "left_anti")
            .select("series_uid", F.concat(F.lit(NO_FILES_PREFIX), F.col("series_uid")).alias("error")))


def incomplete_cache_series(slices: DataFrame, meta_current: DataFrame) -> DataFrame:
    """Series whose cached slices are not exactly z = 0..processed_depth-1, or that lack a side.

    ``problem`` is 'no_meta' (slices only), 'no_slices' (metadata only) or 'partial'.
    Distinct z per series by two partial aggregates, then a full outer join.
    """
    zs = slices.groupBy("series_uid", "z").agg(F.count(F.lit(1)).alias("_c")).groupBy("series_uid").agg(
        F.count(F.lit(1)).alias("n_slices"), F.min("z").alias("_zmin"), F.max("z").alias("_zmax"))
    m = meta_current.select("series_uid", F.col("processed_depth").alias("expected_depth"))
    j = zs.join(m, "series_uid", "full_outer")
    sound = ((F.col("n_slices") == F.col("expected_depth")) & (F.col("_zmin") == 0)
             & (F.col("_zmax") == F.col("expected_depth") - 1))
    problem = (F.when(F.col("expected_depth").isNull(), F.lit("no_meta"))
               .when(F.col("n_slices").isNull(), F.lit("no_slices"))
               .when(~sound, F.lit("partial")))
    return j.select("series_uid", F.coalesce("n_slices", F.lit(0)).cast("long").alias("n_slices"),
                    "expected_depth", problem.alias("problem")).filter(F.col("problem").isNotNull())


def slice_stats(slices: DataFrame) -> DataFrame:
    """Per stored slice row: voxels, NaN count, zero count, sum, min and max of the non-NaN values.

    One pass of ``aggregate`` over the pixel array, inside the JVM.
    """
    init = F.struct(F.lit(0).cast("long").alias("nan"), F.lit(0).cast("long").alias("zero"),
                    F.lit(0.0).alias("s"), F.lit(None).cast("double").alias("lo"),
                    F.lit(None).cast("double").alias("hi"))

    def step(a, x):
        v = x.cast("double")
        return F.when(F.isnan(x), a.withField("nan", a["nan"] + 1)).otherwise(F.struct(
            a["nan"].alias("nan"), (a["zero"] + F.when(v == 0.0, 1).otherwise(0)).alias("zero"),
            (a["s"] + v).alias("s"), F.least(a["lo"], v).alias("lo"), F.greatest(a["hi"], v).alias("hi")))

    acc = F.aggregate(F.coalesce(F.col("pixels"), F.array().cast("array<float>")), init, step)
    return slices.select("series_uid", "z", "written_at", F.size("pixels").cast("long").alias("n"),
                         acc["nan"].alias("nan"), acc["zero"].alias("zero"), acc["s"].alias("s"),
                         acc["lo"].alias("lo"), acc["hi"].alias("hi"))


def volume_stats(slices: DataFrame, meta_current: DataFrame) -> DataFrame:
    """Per cached volume: slices, voxels, share of zero voxels, mean, NaN count, range, completeness.

    Each slice is reduced to a few numbers first (a narrow map), so the
    shuffles carry no pixels. A slice stored more than once counts once: the
    latest written copy, then the larger counts and sum. The current metadata
    row gives the expected voxel count; ``complete`` needs slices 0..depth-1,
    each of height x width voxels. Zero voxels include the padding of the
    centre crop and values at or below the intensity window.
    """
    per = slice_stats(slices)
    last = per.groupBy("series_uid", "z").agg(F.max_by(
        F.struct("n", "nan", "zero", "s", "lo", "hi"),
        F.struct("written_at", "n", "nan", "zero", "s")).alias("_r"))
    g = last.groupBy("series_uid").agg(
        F.count(F.lit(1)).alias("n_slices"), F.min("z").alias("_zmin"), F.max("z").alias("_zmax"),
        F.sum("_r.n").alias("voxels"), F.sum("_r.nan").alias("nan_count"),
        F.sum("_r.zero").alias("zero_count"), F.sum("_r.s").alias("_s"),
        F.min("_r.lo").alias("min_value"), F.max("_r.hi").alias("max_value"),
        F.min("_r.n").alias("_nmin"), F.max("_r.n").alias("_nmax"))
    m = meta_current.select("series_uid", "processed_depth", "processed_height", "processed_width")
    j = g.join(m, "series_uid", "left")
    finite = F.col("voxels") - F.col("nan_count")
    expected = (F.col("processed_depth").cast("long") * F.col("processed_height").cast("long")
                * F.col("processed_width").cast("long"))
    plane = F.col("processed_height").cast("long") * F.col("processed_width").cast("long")
    complete = F.coalesce(
        (F.col("n_slices") == F.col("processed_depth")) & (F.col("_zmin") == 0)
        & (F.col("_zmax") == F.col("processed_depth") - 1) & (F.col("_nmin") == plane) & (F.col("_nmax") == plane),
        F.lit(False))
    return j.select(
        "series_uid", "n_slices", "voxels",
        F.when(F.col("voxels") > 0, F.col("zero_count") / F.col("voxels")).otherwise(F.lit(float("nan")))
        .alias("zero_share"),
        F.when(finite > 0, F.col("_s") / finite).otherwise(F.lit(float("nan"))).alias("mean"),
        "nan_count", "min_value", "max_value", expected.alias("expected_voxels"), complete.alias("complete"))
