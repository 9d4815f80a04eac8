"""Reconciled success/failure state kept up to date from a stream of attempt rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from voxspark.operators.cache_state import batch_outcomes, merge_outcomes, outcome_state
from voxspark.sources.tables import CACHE_ATTEMPTS
from voxspark.streaming.state_table import FILES_PER_BATCH, VersionedTable

OUTCOME_STATE = T.StructType([
    T.StructField("series_uid", T.StringType()), T.StructField("run_no", T.IntegerType()),
    T.StructField("batch_no", T.IntegerType()), T.StructField("any_ok", T.BooleanType()),
    T.StructField("_err", T.StructType([T.StructField("attempted_at", T.TimestampType()),
                                        T.StructField("attempt_id", T.LongType()),
                                        T.StructField("error", T.StringType())])),
    T.StructField("ok_at", T.TimestampType()),
])


def reconcile_stream(spark: SparkSession, source: str, work_dir: str, files_per_batch: int = FILES_PER_BATCH,
                     file_glob: str = "*.parquet",
                     schema: T.StructType = CACHE_ATTEMPTS) -> VersionedTable:
    """Consume all attempt files under ``source`` (available now) into a per-series state table.

    Each micro-batch merges its attempts into the previous state version: a
    late row of an older batch only updates a series whose last batch it is.
    """
    state = VersionedTable(spark, f"{work_dir}/state", OUTCOME_STATE)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        prev = state.read(before=batch_id)
        state.write(merge_outcomes(prev.unionByName(batch_outcomes(batch))), batch_id)

    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).option("pathGlobFilter", file_glob).parquet(source))
    q = (stream.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{work_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return state


def current_state(state: VersionedTable) -> DataFrame:
    return outcome_state(state.read())
