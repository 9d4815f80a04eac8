"""Explicit schemas of the project's tables and their readers.

Every read names its schema, so no job depends on inference and the Parquet
scan prunes columns that a plan does not use (``pixels`` stays out of every
header-only plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxspark.catalog import LABEL_COLUMNS
from voxspark.session import HadoopFS, work_root

_D = T.DoubleType()
_I = T.IntegerType()
_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SERIES_LABELS = _schema(
    ("series_uid", _S), ("patient_age", _I), ("patient_sex", _S), ("modality", _S),
    *[(c, _D) for c in LABEL_COLUMNS],
    ("labeled_at", _TS),
)

LABEL_CATALOG = _schema(
    ("label_idx", _I), ("column_name", _S), ("label_name", _S), ("side", _S),
    ("mirror_column", _S), ("is_primary", T.BooleanType()),
)

CT_FRAMES = _schema(
    ("series_uid", _S), ("path", _S), ("frame_no", _I),
    ("image_position", T.ArrayType(_D)), ("instance_number", _D),
    ("pixel_spacing", T.ArrayType(_D)), ("spacing_between_slices", _S),
    ("slice_thickness", _S), ("photometric", _S), ("modality", _S),
    ("rescale_slope", _D), ("rescale_intercept", _D), ("height", _I), ("width", _I),
    ("pixels", T.ArrayType(T.FloatType())), ("acquired_at", _TS),
)

CACHE_SLICES = _schema(
    ("series_uid", _S), ("z", _I), ("height", _I), ("width", _I),
    ("pixels", T.ArrayType(T.FloatType())), ("written_at", _TS),
)

CACHE_META = _schema(
    ("series_uid", _S), ("original_depth", _I), ("original_height", _I), ("original_width", _I),
    ("spacing_z", _D), ("spacing_y", _D), ("spacing_x", _D),
    ("processed_depth", _I), ("processed_height", _I), ("processed_width", _I),
    ("aneurysm_present", _D), ("run_no", _I), ("written_at", _TS),
)

CACHE_FAILURES = _schema(("series_uid", _S), ("error", _S), ("failed_at", _TS))

CACHE_ATTEMPTS = _schema(
    ("attempt_id", _L), ("series_uid", _S), ("run_no", _I), ("batch_no", _I),
    ("ok", T.BooleanType()), ("error", _S), ("attempted_at", _TS),
)

TRAIN_HISTORY = _schema(
    ("run_id", _L), ("epoch", _I), ("train_loss", _D), ("valid_loss", _D),
    ("valid_macro_auc", _D), ("learning_rate", _D), ("logged_at", _TS),
)

BATCH_LOSSES = _schema(
    ("run_id", _L), ("epoch", _I), ("batch_no", _I), ("batch_size", _I), ("batch_loss", _D),
)

OOF_SCORES = _schema(
    ("cv_id", _L), ("fold", _I), ("series_uid", _S), ("label", _S), ("logit", _D),
)

SCHEMAS = {
    "series_labels": SERIES_LABELS,
    "label_catalog": LABEL_CATALOG,
    "ct_frames": CT_FRAMES,
    "cache_slices": CACHE_SLICES,
    "cache_meta": CACHE_META,
    "cache_failures": CACHE_FAILURES,
    "cache_attempts": CACHE_ATTEMPTS,
    "train_history": TRAIN_HISTORY,
    "batch_losses": BATCH_LOSSES,
    "oof_scores": OOF_SCORES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` (``<root>/<name>.parquet``) with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file pattern to stream table ``name`` from, stored as one file or as a folder of part files."""
    path = table_path(root, name)
    if HadoopFS(spark, path).is_folder(path):
        return path, "*.parquet"
    return root, f"{name}.parquet"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                  **options) -> DataFrame:
    """Read a table, or an empty one of ``schema`` when the path is missing or has no bytes.

    Earlier runs of an incremental job may not have left a table yet; the explicit
    schema makes an empty table and a read one interchangeable in every plan.
    """
    fs = HadoopFS(spark, path)
    if not fs.exists(path) or fs.size(path) == 0:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.options(**options).format(fmt).load(path)


REPEATS_BROADCAST = 2_000_000


def read_distinct(spark: SparkSession, root: str, name: str, keys: tuple[str, ...]) -> DataFrame:
    """Read a table without its repeats: of rows that agree in ``keys`` only the first one is left.

    Rows are told apart by the place they are stored at, so only keys and places
    are shuffled, never wide columns. The places of repeats are sent to every task up to a
    counted number; beyond it the join shuffles.
    """
    place = [F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    rows = read_table(spark, root, name)
    places = rows.select(*keys, F.struct(*place).alias("_place"))
    known = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys] + [F.isnull(k) for k in keys]
    groups = places.withColumn("_key", F.struct(*known))
    first = groups.groupBy("_key").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    work_root(spark)
    repeats = groups.join(first, "_key").where(F.col("_place") != F.col("_first")).select("_place._file", "_place._row").checkpoint()
    few = repeats.count() <= REPEATS_BROADCAST
    return rows.select("*", *place).join(F.broadcast(repeats) if few else repeats, ["_file", "_row"], "left_anti").drop("_file", "_row")
