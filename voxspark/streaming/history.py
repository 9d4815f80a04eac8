"""Best epochs and epoch losses kept up to date from streams of training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxspark.operators.history import best_epoch, history_dedupe
from voxspark.sources.tables import BATCH_LOSSES, TRAIN_HISTORY
from voxspark.streaming.state_table import FILES_PER_BATCH, VersionedTable

LOSS_STATE = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("epoch", T.IntegerType()),
    T.StructField("weighted", T.DoubleType()), T.StructField("size", T.LongType()),
    T.StructField("n_batches", T.LongType()),
])


def best_epoch_stream(spark: SparkSession, source: str, work_dir: str, files_per_batch: int = FILES_PER_BATCH,
                      file_glob: str = "*.parquet") -> VersionedTable:
    """Keep the de-duplicated history (one row per run and epoch) per micro-batch.

    A repeat logged later replaces an epoch even when it arrives first, because
    every merge keeps the latest logged row of each (run, epoch).
    """
    state = VersionedTable(spark, f"{work_dir}/history", TRAIN_HISTORY)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        state.write(history_dedupe(state.read(before=batch_id).unionByName(batch)), batch_id)

    stream = spark.readStream.schema(TRAIN_HISTORY).option("maxFilesPerTrigger", files_per_batch).option("pathGlobFilter", file_glob).parquet(source)
    (stream.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{work_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return state


def best_epochs(state: VersionedTable) -> DataFrame:
    return best_epoch(state.read())


def epoch_loss_stream(spark: SparkSession, source: str, work_dir: str, files_per_batch: int = FILES_PER_BATCH,
                      file_glob: str = "*.parquet") -> VersionedTable:
    """Streaming aggregation of weighted batch losses per (run, epoch), updated output per batch.

    Spark keeps the running sums in its checkpointed state store; each
    micro-batch writes the epochs that it changed under its batch id, so the
    work grows with the losses that arrive and not with those already summed.
    """
    out = VersionedTable(spark, f"{work_dir}/loss", LOSS_STATE)
    stream = spark.readStream.schema(BATCH_LOSSES).option("maxFilesPerTrigger", files_per_batch).option("pathGlobFilter", file_glob).parquet(source)
    agg = stream.groupBy("run_id", "epoch").agg(
        F.sum(F.col("batch_loss") * F.col("batch_size")).alias("weighted"),
        F.sum("batch_size").cast("long").alias("size"), F.count(F.lit(1)).alias("n_batches"))
    (agg.writeStream.outputMode("update").foreachBatch(lambda df, bid: out.write(df, bid))
     .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return out


def epoch_losses(out: VersionedTable) -> DataFrame:
    t = out.read_latest(["run_id", "epoch"])
    return t.select("run_id", "epoch", (F.col("weighted") / F.greatest(F.col("size"), F.lit(1))).alias("loss"),
                    "n_batches")
