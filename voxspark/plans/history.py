"""Training-history queries: de-duplicated epochs, best epoch, early stop, schedules, losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxspark.operators import history as ops
from voxspark.plans.sql import is_nan
from voxspark.session import new_work_dir
from voxspark.sources.sinks import write_partitioned
from voxspark.sources.tables import read_table

PATIENCE = 7


def _history(spark: SparkSession, root: str) -> DataFrame:
    return ops.history_dedupe(read_table(spark, root, "train_history"))


def history_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One history row per (run_id, epoch): the last logged wins."""
    return _history(spark, root)


def best_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Best epoch and AUC of every run."""
    return ops.best_epoch(_history(spark, root))


def early_stop(spark: SparkSession, root: str) -> DataFrame:
    """Stop epoch of every run with patience 7."""
    return ops.early_stop(_history(spark, root), PATIENCE)


def plateau_lr(spark: SparkSession, root: str) -> DataFrame:
    """Learning rate per epoch under halving on a validation-AUC plateau."""
    return ops.plateau_lr(_history(spark, root))


def epoch_loss(spark: SparkSession, root: str) -> DataFrame:
    """Epoch training loss weighted by batch size."""
    return ops.epoch_loss(read_table(spark, root, "batch_losses"))


def best_epoch_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Batch records of each run's best epoch."""
    return ops.best_epoch_predictions(read_table(spark, root, "batch_losses"), best_epoch(spark, root))


def select_best_run(spark: SparkSession, root: str) -> DataFrame:
    """Runs ranked by their best validation macro AUC."""
    return ops.select_best_run(best_epoch(spark, root))


def write_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-epoch history as a training run leaves it: one folder per run, read back.

    The de-duplicated history goes to ``<out_dir>/history/run_id=<run>/`` with
    ``is_best`` marking each run's best epoch, and the batch records of the
    best epochs to ``<out_dir>/best_epoch_records`` beside it.
    """
    from pyspark.sql import functions as F

    out_dir = out_dir or new_work_dir(spark, "history")
    deduped = history_dedupe(spark, root)
    best = ops.best_epoch(deduped).select("run_id", "best_epoch")
    flagged = deduped.join(best, "run_id", "left").withColumn(
        "is_best", F.coalesce(F.col("epoch") == F.col("best_epoch"), F.lit(False))).drop("best_epoch")
    write_partitioned(flagged, f"{out_dir}/history", ["run_id"])
    records = ops.best_epoch_predictions(read_table(spark, root, "batch_losses"), best)
    records.write.mode("errorifexists").parquet(f"{out_dir}/best_epoch_records")
    return spark.read.schema(flagged.schema).parquet(f"{out_dir}/history")


_V = f"case when {is_nan('valid_macro_auc')} then null else valid_macro_auc end"

# Last logged row per run and epoch (ties: greater AUC with NaN lowest, then train loss).
DEDUPED_HISTORY_SQL = f"""
select run_id, epoch, train_loss, valid_loss, valid_macro_auc, learning_rate, logged_at from (
  select *, row_number() over (partition by run_id, epoch order by logged_at desc,
    {_V} desc nulls last, train_loss desc, valid_loss desc nulls last, learning_rate desc) as _rn
  from train_history
) h where _rn = 1
"""

_H = f"select run_id, epoch, {_V} as v from ({DEDUPED_HISTORY_SQL}) d"

# First epoch reaching the run's greatest valid AUC above -1.
BEST_EPOCH_SQL = f"""
select r.run_id, cast(coalesce(b.best_epoch, 0) as int) as best_epoch,
  coalesce(b.best_auc, -1.0) as best_auc, r.n_epochs
from (select run_id, count(*) as n_epochs from ({_H}) h group by run_id) r
left join (
  select run_id, min(epoch) as best_epoch, max(v) as best_auc from (
    select *, max(v) over (partition by run_id) as m from ({_H}) h where v > -1
  ) x where v = m group by run_id
) b on r.run_id = b.run_id
"""

# De-duplicated history with each run's best epoch flagged.
WRITTEN_HISTORY_SQL = f"""
select h.*, coalesce(h.epoch = b.best_epoch, false) as is_best
from ({DEDUPED_HISTORY_SQL}) h left join ({BEST_EPOCH_SQL}) b on h.run_id = b.run_id
"""

# Stop epoch: first epoch at least 7 after the running best epoch.
EARLY_STOP_SQL = f"""
with w as (
  select run_id, epoch, v,
    max(v) over (partition by run_id order by epoch rows between unbounded preceding and 1 preceding) as prev
  from ({_H}) h
),
i as (
  select *, coalesce(max(case when v is not null and v > coalesce(prev, -1.0) then epoch end)
    over (partition by run_id order by epoch rows between unbounded preceding and current row), 0) as bsf
  from w
),
s as (select run_id, min(case when epoch - bsf >= {PATIENCE} then epoch end) as stop_epoch from i group by run_id)
select s.run_id, cast(s.stop_epoch as int) as stop_epoch,
  cast(coalesce((select max(bsf) from i where i.run_id = s.run_id and i.epoch = s.stop_epoch),
                (select arg_max(bsf, epoch) from i where i.run_id = s.run_id)) as int) as best_epoch,
  cast((select count(*) from i where i.run_id = s.run_id and (s.stop_epoch is null or i.epoch <= s.stop_epoch))
       as bigint) as kept_epochs
from s
"""

# Batch-size weighted epoch loss.
EPOCH_LOSS_SQL = """
select run_id, epoch, sum(batch_loss * batch_size) / greatest(sum(batch_size), 1) as loss, count(*) as n_batches
from batch_losses group by run_id, epoch
"""

# Batch rows of each run's best epoch.
BEST_EPOCH_ROWS_SQL = f"""
select b.run_id, b.epoch, b.batch_no, b.batch_size, b.batch_loss
from batch_losses b join ({BEST_EPOCH_SQL}) e on b.run_id = e.run_id and b.epoch = e.best_epoch
where e.best_epoch > 0
"""

# Runs with a valid AUC ranked by it.
BEST_RUN_SQL = f"""
select run_id, best_epoch, best_auc, cast(rank() over (order by best_auc desc) as int) as rank
from ({BEST_EPOCH_SQL}) b where best_auc > -1
"""

SQL = {
    "history_dedupe": DEDUPED_HISTORY_SQL,
    "best_epoch": BEST_EPOCH_SQL,
    "early_stop": EARLY_STOP_SQL,
    "epoch_loss": EPOCH_LOSS_SQL,
    "best_epoch_predictions": BEST_EPOCH_ROWS_SQL,
    "select_best_run": BEST_RUN_SQL,
    "write_history": WRITTEN_HISTORY_SQL,
}
