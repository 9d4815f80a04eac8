"""Web pages as WARC records in ZIP packages: writing, and reading single records by range.

A package holds `archive/data.warc.gz`, one gzip member for each record, and `indexes/index.cdx` with
a line "offset length" for each. Both are stored without further compression, so that a record can be
read from the package itself.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.llm.frames import BROADCAST_ROWS, cut, table
from voxspark.session import HadoopFS, new_work_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PACKAGE_BYTES = 256 << 20


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One gzipped WARC record: a response, or a revisit of page `first` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    name = "" if page_id is None else page_id
    target = "".join((url or f"urn:page:{name}").split())
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{name}>",
             f"WARC-Target-URI: {target}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a gzipped record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = lambda text: dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def write_packages(pages: DataFrame, folder: str, revisit_from: int = 0, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write pages (page_id, url, html) below `folder`, which all executors share; returns the packages' paths.

    Of equal payloads of at least `revisit_from` bytes, the smallest page_id becomes the response and the
    others revisit it. A null html is empty. A package ends after PACKAGE_BYTES. Packages of failed
    tasks aren't among the returned paths.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn(
        "_sha1", F.sha1("payload"))
    again = cut(rows.where(F.octet_length("payload") >= revisit_from).groupBy("_sha1")
                .agg(F.count("*").alias("n"), F.min("page_id").alias("first")).where("n > 1").drop("n"))
    rows = rows.join(F.broadcast(again) if again.count() <= BROADCAST_ROWS else again, "_sha1", "left").select(
        "page_id", "url", "payload", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = FileSystem.from_uri(folder)
        texts = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        row = next(texts, None)
        while row:
            path, lines, at = f"{top}/{uuid.uuid4().hex}.zip", [], 0
            with files.open_output_stream(path) as out, zipfile.ZipFile(out, "w") as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while row and at < PACKAGE_BYTES:
                        data = record(row[0], row[1], row[2], row[3], date)
                        archive.write(data)
                        lines.append(f"{at} {len(data)}\n")
                        at, row = at + len(data), next(texts, None)
                package.writestr(INDEX, "".join(lines))
            yield pa.record_batch([pa.array([path])], ["path"])

    return cut(rows.mapInArrow(write, "path string"))


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """Every record of the packages: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    The indexes are read first; records are then dealt out to tasks and read by range. The length and
    digest of a revisit are those of the payload that it refers to. A damaged payload raises an error.
    """
    from voxspark.llm.zip_members import members

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with files.open_input_file(path) as file:
                inside = {m.name: m for m in members(file)}
                lines = file.read_at(inside[INDEX].size, inside[INDEX].start).split()
                starts = [int(x) + inside[ARCHIVE].start for x in lines[::2]]
            yield pa.record_batch([pa.array([path] * len(starts)), pa.array(starts, pa.int64()),
                                   pa.array([int(x) for x in lines[1::2]], pa.int64())], ["path", "start", "size"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        page = lambda name: int(name[10:-1]) if name and name != "<urn:page:>" else None
        path, file = None, None
        for batch in batches:
            found = []
            for at, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                if at != path:
                    path, file = at, files.open_input_file(at)
                warc, http, payload = parse(file.read_at(size, start))
                told = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                if warc["WARC-Type"] == "response" and digest(payload) != told:
                    raise ValueError(f"damaged record at {start} of {at}")
                found.append((page(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], warc["WARC-Type"],
                              page(warc.get("WARC-Refers-To")), int(http["Content-Length"]), told, payload))
            names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
            types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    places = packages.mapInArrow(locate, "path string, start long, size long")
    # A fixed number of tasks: the places are small rows, but each stands for a record to read.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = places.repartition(tasks, "path", F.floor(F.col("start") / (1 << 20))).sortWithinPartitions("path", "start")
    return places.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                                   "payload_digest string, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the packages back and describe the records."""
    folder = new_work_dir(spark, "packages")
    HadoopFS(spark, folder).mkdirs(folder)
    packages = write_packages(table(spark, root, "pages"), folder)
    return read_packages(packages, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
