"""Frame rows from raw DICOM files: header fields and pixel matrices, one row per frame.

The files are listed and read by the tasks; each batch of file contents is decoded
there by ``decode_file``, a small reader of uncompressed little-endian data sets (explicit or implicit VR). All frames of
a multi-frame file carry the file's header and are numbered in file order. A
file that cannot be decoded gives one row with ``error`` set and no pixels; no
task fails on bad data.
"""

from __future__ import annotations

import datetime as dt
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.session import HadoopFS, work_root
from voxspark.sources.files import FRAME_FILE_GLOB, list_series_files, open_folder

TASK_BYTES = 128 << 20
BATCH_BYTES, BATCH_FILES = 16 << 20, 1000

EXPLICIT_LE = "1.2.840.10008.1.2.1"
IMPLICIT_LE = "1.2.840.10008.1.2"

# Data elements read from a file: (group, element) -> (field, value representation).
# The VR is used for implicit-VR files, whose elements do not name it.
TAGS = {
    (0x0002, 0x0010): ("transfer_syntax", "UI"),
    (0x0008, 0x0022): ("acquisition_date", "DA"),
    (0x0008, 0x0032): ("acquisition_time", "TM"),
    (0x0008, 0x0060): ("modality", "CS"),
    (0x0018, 0x0050): ("slice_thickness", "DS"),
    (0x0018, 0x0088): ("spacing_between_slices", "DS"),
    (0x0020, 0x0013): ("instance_number", "IS"),
    (0x0020, 0x0032): ("image_position", "DS"),
    (0x0028, 0x0004): ("photometric", "CS"),
    (0x0028, 0x0008): ("number_of_frames", "IS"),
    (0x0028, 0x0010): ("rows", "US"),
    (0x0028, 0x0011): ("columns", "US"),
    (0x0028, 0x0030): ("pixel_spacing", "DS"),
    (0x0028, 0x0100): ("bits_allocated", "US"),
    (0x0028, 0x0103): ("pixel_representation", "US"),
    (0x0028, 0x1052): ("rescale_intercept", "DS"),
    (0x0028, 0x1053): ("rescale_slope", "DS"),
    (0x7FE0, 0x0008): ("float_pixels", "OF"),
    (0x7FE0, 0x0010): ("pixels", "OW"),
}

# Explicit VRs whose length field is 4 bytes after 2 reserved bytes.
LONG_VRS = {"OB", "OD", "OF", "OL", "OV", "OW", "SQ", "SV", "UC", "UN", "UR", "UT", "UV"}
UNDEFINED = 0xFFFFFFFF
ITEM, ITEM_END, SEQ_END = (0xFFFE, 0xE000), (0xFFFE, 0xE00D), (0xFFFE, 0xE0DD)

FRAME_SCHEMA = pa.schema([
    ("path", pa.string()), ("frame_no", pa.int32()),
    ("image_position", pa.list_(pa.float64())), ("instance_number", pa.float64()),
    ("pixel_spacing", pa.list_(pa.float64())), ("spacing_between_slices", pa.string()),
    ("slice_thickness", pa.string()), ("photometric", pa.string()), ("modality", pa.string()),
    ("rescale_slope", pa.float64()), ("rescale_intercept", pa.float64()),
    ("height", pa.int32()), ("width", pa.int32()), ("pixels", pa.list_(pa.float32())),
    ("acquired_at", pa.timestamp("us")), ("error", pa.string()),
])
FRAME_DDL = ("path string, frame_no int, image_position array<double>, instance_number double, "
             "pixel_spacing array<double>, spacing_between_slices string, slice_thickness string, "
             "photometric string, modality string, rescale_slope double, rescale_intercept double, "
             "height int, width int, pixels array<float>, acquired_at timestamp_ntz, error string")


class DicomError(ValueError):
    pass


def _element_header(buf: bytes, pos: int, explicit: bool) -> tuple[tuple[int, int], str | None, int, int]:
    """(tag, vr, value length, value start) of the element at ``pos``."""
    group, elem = struct.unpack_from("<HH", buf, pos)
    tag = (group, elem)
    if tag in (ITEM, ITEM_END, SEQ_END):
        return tag, None, struct.unpack_from("<I", buf, pos + 4)[0], pos + 8
    if explicit:
        vr = buf[pos + 4:pos + 6].decode("ascii", "replace")
        if vr in LONG_VRS:
            return tag, vr, struct.unpack_from("<I", buf, pos + 8)[0], pos + 12
        return tag, vr, struct.unpack_from("<H", buf, pos + 6)[0], pos + 8
    return tag, TAGS.get(tag, (None, "UN"))[1], struct.unpack_from("<I", buf, pos + 4)[0], pos + 8


def _elements(buf: bytes, pos: int, end: int, explicit: bool, found: dict | None) -> int:
    """Walk data elements in buf[pos:end], keeping raw values of TAGS in ``found``; returns the end.

    Inside sequences (``found`` None) elements are only walked to find where
    the sequence ends. A file-meta walk (group 2) stops at the first other group.
    """
    meta = explicit is None
    while pos + 8 <= end:
        if meta and struct.unpack_from("<H", buf, pos)[0] != 0x0002:
            return pos
        tag, vr, length, pos = _element_header(buf, pos, True if meta else explicit)
        if tag in (ITEM_END, SEQ_END):
            return pos
        if length == UNDEFINED:
            if tag in ((0x7FE0, 0x0010), (0x7FE0, 0x0008)):
                raise DicomError("compressed pixel data is not supported")
            pos = _elements(buf, pos, end, explicit, None)
            continue
        if pos + length > end:
            raise DicomError("truncated element")
        if found is not None and tag in TAGS:
            found[TAGS[tag][0]] = buf[pos:pos + length]
        pos += length
    return pos


def _text(raw: bytes | None) -> str | None:
    return None if raw is None else raw.decode("latin-1").strip(" \x00")


def _numbers(raw: bytes | None) -> list[float] | None:
    t = _text(raw)
    if t is None or t == "":
        return None
    return [float(v) for v in t.split("\\")]


def _number(raw: bytes | None) -> float | None:
    vals = _numbers(raw)
    return None if vals is None else vals[0]


def _ushort(raw: bytes | None, default: int | None = None) -> int | None:
    return default if raw is None or len(raw) < 2 else struct.unpack_from("<H", raw)[0]


def _timestamp(date: bytes | None, time: bytes | None) -> dt.datetime | None:
    d, t = _text(date), _text(time) or ""
    if not d:
        return None
    whole, _, frac = t.partition(".")
    whole = (whole + "000000")[:6]
    micro = int((frac + "000000")[:6]) if frac else 0
    return dt.datetime.strptime(d + whole, "%Y%m%d%H%M%S").replace(microsecond=micro)


def decode_file(content: bytes) -> tuple[dict, np.ndarray]:
    """(header fields, float32 array of shape (frames, rows * columns)) of one file."""
    start = 132 if len(content) >= 132 and content[128:132] == b"DICM" else 0
    found: dict = {}
    # The file meta group is always explicit VR; its transfer syntax fixes the rest.
    meta_end = _elements(content, start, len(content), None, found)
    syntax = _text(found.get("transfer_syntax")) or IMPLICIT_LE
    if syntax not in (EXPLICIT_LE, IMPLICIT_LE):
        raise DicomError(f"unsupported transfer syntax {syntax}")
    _elements(content, meta_end, len(content), syntax == EXPLICIT_LE, found)
    rows, cols = _ushort(found.get("rows")), _ushort(found.get("columns"))
    if rows is None or cols is None:
        raise DicomError("no image size")
    n_frames = int(_number(found.get("number_of_frames")) or 1)
    if "float_pixels" in found:
        flat = np.frombuffer(found["float_pixels"], dtype="<f4")
    elif "pixels" in found:
        bits, signed = _ushort(found.get("bits_allocated"), 16), _ushort(found.get("pixel_representation"), 0)
        kinds = {(8, 0): "u1", (8, 1): "i1", (16, 0): "<u2", (16, 1): "<i2", (32, 0): "<u4", (32, 1): "<i4"}
        if (bits, signed) not in kinds:
            raise DicomError(f"unsupported pixel layout: {bits} bits")
        flat = np.frombuffer(found["pixels"], dtype=kinds[(bits, signed)])
    else:
        raise DicomError("no pixel data")
    if flat.size < n_frames * rows * cols:
        raise DicomError("pixel data shorter than the image size")
    pixels = flat[:n_frames * rows * cols].astype(np.float32).reshape(n_frames, rows * cols)
    header = {
        "image_position": _numbers(found.get("image_position")),
        "instance_number": _number(found.get("instance_number")),
        "pixel_spacing": _numbers(found.get("pixel_spacing")),
        "spacing_between_slices": _text(found.get("spacing_between_slices")),
        "slice_thickness": _text(found.get("slice_thickness")),
        "photometric": _text(found.get("photometric")) or None,
        "modality": _text(found.get("modality")) or None,
        "rescale_slope": _number(found.get("rescale_slope")),
        "rescale_intercept": _number(found.get("rescale_intercept")),
        "height": rows, "width": cols,
        "acquired_at": _timestamp(found.get("acquisition_date"), found.get("acquisition_time")),
    }
    return header, pixels


HEADER_FIELDS = [f.name for f in FRAME_SCHEMA if f.name not in ("path", "frame_no", "pixels", "error")]


def _decode_batches(batches):
    """Arrow batches of (path, content) to Arrow batches of frame rows."""
    for batch in batches:
        cols = {f.name: [] for f in FRAME_SCHEMA if f.name != "pixels"}
        values, offsets, missing = [], [0], []
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            try:
                header, pixels, error = *decode_file(content), None
            except (DicomError, ValueError, struct.error) as exc:
                header, pixels, error = {}, None, str(exc) or type(exc).__name__
            for i in range(1 if pixels is None else pixels.shape[0]):
                cols["path"].append(path)
                cols["frame_no"].append(i)
                for k in HEADER_FIELDS:
                    cols[k].append(header.get(k))
                cols["error"].append(error)
                missing.append(pixels is None)
                if pixels is not None:
                    values.append(pixels[i])
                offsets.append(offsets[-1] + (0 if pixels is None else pixels.shape[1]))
        flat = np.concatenate(values) if values else np.zeros(0, np.float32)
        pixel_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.float32()),
                                               mask=pa.array(missing, pa.bool_()))
        arrays = [pixel_lists if f.name == "pixels" else pa.array(cols[f.name], f.type) for f in FRAME_SCHEMA]
        yield pa.RecordBatch.from_arrays(arrays, schema=FRAME_SCHEMA)


def _read_batches(uri: str):
    """Arrow batches of (path, length) to frame rows; contents of about BATCH_BYTES are held at once."""
    def contents(batches):
        files, top = open_folder(uri)
        paths, held, size = [], [], 0
        for path, length in ((p, n) for batch in batches for p, n in zip(*(c.to_pylist() for c in batch.columns))):
            with files.open_input_stream(f"{top}/{path}") as file:
                held.append(file.read())
            paths.append(path)
            size += length
            if size >= BATCH_BYTES or len(paths) >= BATCH_FILES:
                yield pa.record_batch([pa.array(paths), pa.array(held, pa.large_binary())], ["path", "content"])
                paths, held, size = [], [], 0
        if paths:
            yield pa.record_batch([pa.array(paths), pa.array(held, pa.large_binary())], ["path", "content"])
    return lambda batches: _decode_batches(contents(batches))


def read_dicom_frames(spark: SparkSession, root: str, glob: str = FRAME_FILE_GLOB) -> DataFrame:
    """Decoded frames of every file below ``root`` whose name matches ``glob``.

    Columns: series_uid (first folder below root), path (relative to root),
    frame_no, the header fields of the frame table, pixels (stored values,
    float) and error (null when the file decoded). Empty files are skipped, as
    by every Spark file source. The files are dealt out to tasks so that each
    holds about ``TASK_BYTES`` of file content.
    """
    work_root(spark)
    files = list_series_files(spark, root, glob).select("path", "length").checkpoint()
    size = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    frames = files.repartition(tasks).mapInArrow(_read_batches(HadoopFS(spark, root).qualify(root)), FRAME_DDL)
    return frames.select(F.substring_index("path", "/", 1).alias("series_uid"), "path", "frame_no",
                         "image_position", "instance_number", "pixel_spacing", "spacing_between_slices",
                         "slice_thickness", "photometric", "modality", "rescale_slope", "rescale_intercept",
                         "height", "width", "pixels", F.col("acquired_at").cast("timestamp").alias("acquired_at"),
                         "error")
