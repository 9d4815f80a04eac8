"""Training-history analytics: de-duplication, best epoch, early stop, LR plateaus, losses.

NaN validation AUC never wins a comparison: it is turned into null first,
because Spark orders NaN above every number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxspark.functions.columns import nan_to_null


def history_dedupe(history: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the latest logged wins, then greatest AUC (NaN lowest), then train loss."""
    cols = history.columns
    order = F.struct("logged_at", nan_to_null(F.col("valid_macro_auc")), "train_loss",
                     *[c for c in cols if c not in ("run_id", "epoch", "logged_at", "train_loss")])
    best = history.groupBy("run_id", "epoch").agg(F.max_by(F.struct(*cols), order).alias("_r"))
    return best.select(*[F.col("_r")[c].alias(c) for c in cols])


def best_epoch(history: DataFrame) -> DataFrame:
    """Per run: the first epoch with the greatest non-NaN AUC above -1 (else 0 and -1.0).

    A strict-improvement walk from -1.0 ends at the first epoch reaching the
    maximum, so one aggregate per run gives it; no ordering of rows is needed.
    """
    v = nan_to_null(F.col("valid_macro_auc"))
    key = F.when(v > -1.0, F.struct(v.alias("v"), (-F.col("epoch")).alias("e")))
    g = history.groupBy("run_id").agg(
        F.max_by(F.col("epoch"), key).alias("_be"), F.max(F.when(v > -1.0, v)).alias("_ba"),
        F.count(F.lit(1)).alias("n_epochs"))
    return g.select("run_id", F.coalesce("_be", F.lit(0)).cast("int").alias("best_epoch"),
                    F.coalesce("_ba", F.lit(-1.0)).alias("best_auc"), "n_epochs")


def with_running_best(history: DataFrame) -> DataFrame:
    """Add ``best_so_far``: the best epoch after each epoch of its run (0 before any valid AUC)."""
    v = nan_to_null(F.col("valid_macro_auc"))
    w = Window.partitionBy("run_id").orderBy("epoch")
    prev = F.max(v).over(w.rowsBetween(Window.unboundedPreceding, -1))
    h = history.withColumn("_improved", v.isNotNull() & (v > F.coalesce(prev, F.lit(-1.0))))
    return h.withColumn("best_so_far", F.coalesce(
        F.max(F.when(F.col("_improved"), F.col("epoch"))).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        F.lit(0)).cast("int"))


def early_stop(history: DataFrame, patience: int = 7) -> DataFrame:
    """Per run: first epoch at least ``patience`` epochs after the best so far.

    Returns run_id, stop_epoch (null if never), best_epoch at the stop (or at the end),
    kept_epochs (epochs up to the stop, all if never). The stop is found in the
    same window partitioning as the running best, then one aggregate per run.
    """
    h = with_running_best(history)
    stops = F.col("epoch") - F.col("best_so_far") >= patience
    h = h.withColumn("_stop", F.min(F.when(stops, F.col("epoch"))).over(Window.partitionBy("run_id")))
    g = h.groupBy("run_id").agg(
        F.max("_stop").alias("stop_epoch"),
        F.max(F.when(F.col("epoch") == F.col("_stop"), F.col("best_so_far"))).alias("_best_at_stop"),
        F.max_by(F.col("best_so_far"), F.col("epoch")).alias("_best_at_end"),
        F.count_if(F.col("_stop").isNull() | (F.col("epoch") <= F.col("_stop"))).alias("kept_epochs"),
    )
    return g.select("run_id", F.col("stop_epoch").cast("int"),
                    F.coalesce("_best_at_stop", "_best_at_end").cast("int").alias("best_epoch"),
                    F.col("kept_epochs").cast("long"))


def plateau_lr(history: DataFrame, lr0: float = 3e-4, factor: float = 0.5, patience: int = 3,
               threshold: float = 1e-4, eps: float = 1e-8) -> DataFrame:
    """Learning rate per epoch when it is halved on a plateau of validation AUC (mode max).

    The schedule is a state machine along a run's epochs. Its epochs (tens per
    run, bounded by the training length) are gathered per run and folded with
    ``aggregate`` inside the JVM; the result is exploded back to rows.
    """
    out_type = "array<struct<epoch:int,lr_used:double,lr_after:double>>"
    runs = history.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("epoch").cast("int").alias("epoch"),
                                             F.col("valid_macro_auc").alias("a")))).alias("_ep"))
    init = F.struct(F.lit(float("-inf")).alias("best"), F.lit(0).alias("bad"),
                    F.lit(float(lr0)).alias("lr"), F.array().cast(out_type).alias("out"))

    def step(st, e):
        a = e["a"]
        better = (~F.isnan(a)) & (a > st["best"] * F.lit(1.0 + threshold))
        best = F.when(better, a).otherwise(st["best"])
        bad = F.when(better, F.lit(0)).otherwise(st["bad"] + 1)
        reduce = bad > patience
        new_lr = st["lr"] * F.lit(factor)
        lr = F.when(reduce & (st["lr"] - new_lr > F.lit(eps)), new_lr).otherwise(st["lr"])
        bad = F.when(reduce, F.lit(0)).otherwise(bad)
        rec = F.struct(e["epoch"].alias("epoch"), st["lr"].alias("lr_used"), lr.alias("lr_after"))
        return F.struct(best.alias("best"), bad.alias("bad"), lr.alias("lr"),
                        F.concat(st["out"], F.array(rec)).alias("out"))

    folded = runs.select("run_id", F.aggregate("_ep", init, step).alias("_s"))
    return folded.select("run_id", F.inline("_s.out"))


def epoch_loss(batches: DataFrame) -> DataFrame:
    """Epoch loss = sum(batch_loss x batch_size) / max(1, sum(batch_size)), with the batch count."""
    return batches.groupBy("run_id", "epoch").agg(
        (F.sum(F.col("batch_loss") * F.col("batch_size"))
         / F.greatest(F.sum("batch_size"), F.lit(1))).alias("loss"),
        F.count(F.lit(1)).alias("n_batches"))


def best_epoch_predictions(records: DataFrame, best: DataFrame) -> DataFrame:
    """Rows of each run's best epoch; runs whose best epoch is 0 give none."""
    keys = best.filter(F.col("best_epoch") > 0).select("run_id", F.col("best_epoch").alias("epoch"))
    return records.join(keys, ["run_id", "epoch"], "left_semi")


def select_best_run(best: DataFrame, buckets: int = 1024) -> DataFrame:
    """Runs with a valid AUC ranked by best_auc (1 + runs strictly better; ties share).

    Exact rank without a one-task window: values fall in ``buckets`` ranges of
    [0, 1] (AUC range; outside values in the end buckets); ranks are local to a
    range plus the count of rows in better ranges, a table of at most
    ``buckets`` rows.
    """
    b = best.filter(F.col("best_auc") > -1.0)
    bucket = F.floor(F.least(F.greatest(F.col("best_auc"), F.lit(0.0)), F.lit(1.0)) * buckets).cast("int")
    b = b.withColumn("_b", bucket)
    local = b.withColumn("_lr", F.rank().over(Window.partitionBy("_b").orderBy(F.col("best_auc").desc())))
    counts = b.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    above = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(above), F.lit(0))).drop("_c")
    return local.join(F.broadcast(offsets), "_b").select(
        "run_id", "best_epoch", "best_auc", (F.col("_off") + F.col("_lr")).cast("int").alias("rank"))
