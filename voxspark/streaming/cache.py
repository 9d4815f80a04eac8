"""The cache build as a stream over arriving frame files.

While files arrive, each micro-batch only notes which series has frames in which
file; no pixels are read or copied. Once the stream has consumed what is there,
the build runs over the noted files: every series is judged on all of its frames
and built once, however many files and batches they came in. The build commits
metadata and failures batch by batch, so a restart goes on after the last commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.operators.resample import spread_small_scan
from voxspark.plans.cache_build import BuildParams, counts_of, run_build
from voxspark.session import HadoopFS
from voxspark.sources.cache_store import CacheStore
from voxspark.sources.tables import CT_FRAMES
from voxspark.streaming.state_table import FILES_PER_BATCH


def note_arrivals(spark: SparkSession, frames_source: str, work_dir: str, files_per_batch: int = FILES_PER_BATCH,
                  file_glob: str = "*.parquet") -> DataFrame:
    """Consume the frame files available now; returns every (series_uid, file, batch_id) noted so far.

    A replayed batch writes its folder again, so nothing is noted twice.
    """
    arrivals = f"{work_dir}/arrivals"

    def note(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{arrivals}/batch_id={batch_id}")

    stream = (spark.readStream.schema(CT_FRAMES).option("maxFilesPerTrigger", files_per_batch)
              .option("pathGlobFilter", file_glob).parquet(frames_source)
              .select("series_uid", F.col("_metadata.file_path").alias("file")))
    (stream.writeStream.foreachBatch(note).option("checkpointLocation", f"{work_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    schema = "series_uid string, file string, batch_id long"
    if not HadoopFS(spark, arrivals).exists(arrivals):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(arrivals)


def cache_build_stream(spark: SparkSession, frames_source: str, labels_raw: DataFrame, store: CacheStore,
                       work_dir: str, params: BuildParams = BuildParams(max_series=None),
                       files_per_batch: int = FILES_PER_BATCH, file_glob: str = "*.parquet") -> dict:
    """Consume every frame file under ``frames_source`` (available now) into ``store``; returns the run report.

    The files must stay in place until the build ends. Called again with the same
    ``work_dir``, it takes up new files: series that failed before are judged
    again with their late frames, complete series stay as they are. Without new
    files it only finishes a build that was cut off.
    """
    arrived = note_arrivals(spark, frames_source, work_dir, files_per_batch, file_glob)
    last = arrived.agg(F.max("batch_id")).first()[0]
    tag = f"{work_dir}#{last}/"  # other builds and streams of the store number their batches alike
    state = store.current() or {}
    report = store.report()
    if any(str(b).startswith(tag) for b in state.get("batches") or []) and not report.get("open"):
        return counts_of(report)
    files = arrived.select("file").distinct()
    frames = spread_small_scan(spark.read.schema(CT_FRAMES).option("pathGlobFilter", file_glob).parquet(frames_source)
                               .withColumn("file", F.col("_metadata.file_path")))
    return run_build(spark, frames.join(files, "file", "left_semi").drop("file"), labels_raw, store, params, tag=tag)
