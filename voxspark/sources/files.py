"""Listing of the frame files of many series stored as one folder per series.

The layout is ``<root>/<series_id>/.../<file>.dcm``: every folder directly below
the root holds the files of one series, at any depth. The folders are listed by
the tasks and the files stay rows of a table, so millions of small files need no
memory in the driver. No file content is read.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.session import HadoopFS

# File-name pattern of frame files: the suffix ".dcm" in any letter case.
FRAME_FILE_GLOB = "*.[dD][cC][mM]"
LISTING_TASKS = 4
"""Tasks for each core that list folders, so that a few large ones do not hold up the rest."""


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """The file system of a qualified folder and the folder's path in it."""
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri[len("file:"):].strip("/")
    return FileSystem.from_uri(uri)


def _hidden(name: str) -> bool:
    return name.startswith(".") or name.startswith("_") and "=" not in name


def _folders(uri: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                files, top = open_folder(uri)
                found = files.get_file_info(FileSelector(top))
                names = [f.base_name for f in found if f.type == FileType.Directory and not _hidden(f.base_name)]
                yield pa.record_batch([pa.array(names, pa.string())], ["series_id"])
    return run


def _files(uri: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = open_folder(uri)
        for series in (s for batch in batches for s in batch.column(0).to_pylist()):
            waiting = [series]
            while waiting:
                folder = waiting.pop()
                found = [f for f in files.get_file_info(FileSelector(posixpath.join(top, folder))) if not _hidden(f.base_name)]
                waiting += [f"{folder}/{f.base_name}" for f in found if f.type == FileType.Directory]
                found = [f for f in found if f.type == FileType.File and f.size]
                yield pa.record_batch([pa.array([series] * len(found), pa.string()), pa.array(
                    [f"{folder}/{f.base_name}" for f in found], pa.string()), pa.array([f.size for f in found], pa.int64())],
                    ["series_id", "path", "length"])
    return run


def list_series_files(spark: SparkSession, root: str, glob: str = FRAME_FILE_GLOB) -> DataFrame:
    """One row per frame file below ``root``: series_id, path relative to root, length in bytes.

    Files whose names do not match ``glob`` are ignored, as are files lying
    directly in ``root`` (they belong to no series folder). A series folder
    without any matching file yields no row; ``missing_series`` turns the
    series asked for but absent here into failures. Like Spark's file sources,
    the listing skips empty files and names starting with ``_`` or ``.``.
    """
    uri = HadoopFS(spark, root).qualify(root)
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.GlobPattern(glob).compiled().pattern()
    series = spark.range(0, 1, 1, 1).mapInArrow(_folders(uri), "series_id string")
    series = series.repartition(LISTING_TASKS * spark.sparkContext.defaultParallelism, "series_id")
    return (series.mapInArrow(_files(uri), "series_id string, path string, length long")
            .where(F.substring_index("path", "/", -1).rlike(f"^(?:{name})$")))
