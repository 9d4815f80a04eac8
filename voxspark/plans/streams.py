"""Streaming queries: the tables are consumed as file streams (all files available now)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxspark.plans.cache_build import BUILT_METADATA_SQL, BuildParams, metadata_table, seeded_store
from voxspark.plans.history import BEST_EPOCH_SQL, EPOCH_LOSS_SQL
from voxspark.plans.state import RECONCILED_STATE_SQL
from voxspark.session import new_work_dir
from voxspark.sources.tables import read_table, stream_source
from voxspark.streaming import attempts, cache, history


def stream_reconcile_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Success/failure state per series maintained from the attempt log read as a stream."""
    source, glob = stream_source(spark, root, "cache_attempts")
    state = attempts.reconcile_stream(spark, source, new_work_dir(spark, "attempts-stream"), file_glob=glob)
    return attempts.current_state(state)


def stream_best_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Best epoch per run maintained from the training history read as a stream."""
    source, glob = stream_source(spark, root, "train_history")
    state = history.best_epoch_stream(spark, source, new_work_dir(spark, "history-stream"), file_glob=glob)
    return history.best_epochs(state)


def stream_epoch_loss(spark: SparkSession, root: str) -> DataFrame:
    """Epoch losses maintained from batch losses read as a stream."""
    source, glob = stream_source(spark, root, "batch_losses")
    out = history.epoch_loss_stream(spark, source, new_work_dir(spark, "loss-stream"), file_glob=glob)
    return history.epoch_losses(out)


def stream_cache_build(spark: SparkSession, root: str) -> DataFrame:
    """Cache build over ct_frames read as a stream; returns the metadata table after it."""
    store = seeded_store(spark, root, "cache-stream")
    source, glob = stream_source(spark, root, "ct_frames")
    cache.cache_build_stream(spark, source, read_table(spark, root, "series_labels"), store,
                             new_work_dir(spark, "cache-stream-work"), BuildParams(max_series=None),
                             file_glob=glob)
    return metadata_table(store)


SQL = {
    "stream_reconcile_attempts": RECONCILED_STATE_SQL,
    "stream_best_epoch": BEST_EPOCH_SQL,
    "stream_epoch_loss": EPOCH_LOSS_SQL,
    "stream_cache_build": BUILT_METADATA_SQL,
}
