"""The DICOM reader on small hand-made files."""

import struct

import numpy as np

from voxspark.sources.dicom import decode_file, read_dicom_frames


def _implicit(tag, value):
    if len(value) % 2:
        value += b" "
    return struct.pack("<HHI", *tag, len(value)) + value


def _implicit_file(rows, cols, pixels, signed):
    # Made-up implicit-VR file without preamble, with a sequence of undefined length to skip.
    seq = (struct.pack("<HHI", 0x0008, 0x1140, 0xFFFFFFFF)
           + struct.pack("<HHI", 0xFFFE, 0xE000, 0xFFFFFFFF) + _implicit((0x0008, 0x1150), b"1.2.3")
           + struct.pack("<HHI", 0xFFFE, 0xE00D, 0) + struct.pack("<HHI", 0xFFFE, 0xE0DD, 0))
    body = (seq + _implicit((0x0020, 0x0032), b"1.5\\-2\\30.25") + _implicit((0x0028, 0x0004), b"MONOCHROME1")
            + _implicit((0x0028, 0x0010), struct.pack("<H", rows)) + _implicit((0x0028, 0x0011), struct.pack("<H", cols))
            + _implicit((0x0028, 0x0100), struct.pack("<H", 16))
            + _implicit((0x0028, 0x0103), struct.pack("<H", 1 if signed else 0))
            + _implicit((0x0028, 0x1053), b"2 ")
            + _implicit((0x7FE0, 0x0010), np.asarray(pixels, "<i2" if signed else "<u2").tobytes()))
    return body


def test_implicit_file_with_sequence():
    header, px = decode_file(_implicit_file(2, 3, [-5, 0, 7, 100, -32768, 32767], signed=True))
    assert header["image_position"] == [1.5, -2.0, 30.25]
    assert header["photometric"] == "MONOCHROME1"
    assert header["rescale_slope"] == 2.0 and header["rescale_intercept"] is None
    assert (header["height"], header["width"]) == (2, 3)
    assert px.dtype == np.float32 and px.tolist() == [[-5, 0, 7, 100, -32768, 32767]]


def test_bad_files_give_error_rows(spark, tmp_path):
    series = tmp_path / "series" / "2.25.7"
    series.mkdir(parents=True)
    (series / "good.dcm").write_bytes(_implicit_file(1, 2, [1, 2], signed=False))
    # Made-up broken files: cut short, and text that is no data set at all.
    (series / "cut.DCM").write_bytes(_implicit_file(4, 4, list(range(16)), signed=False)[:-10])
    (series / "junk.dcm").write_bytes(b"this is not an image file")
    # Empty files are skipped by Spark's file sources.
    (series / "empty.dcm").write_bytes(b"")
    (series / "readme.txt").write_bytes(b"not a frame")
    rows = {r["path"]: r for r in read_dicom_frames(spark, str(tmp_path / "series")).collect()}
    assert set(rows) == {"2.25.7/good.dcm", "2.25.7/cut.DCM", "2.25.7/junk.dcm"}
    assert rows["2.25.7/good.dcm"]["error"] is None and rows["2.25.7/good.dcm"]["pixels"] == [1.0, 2.0]
    assert rows["2.25.7/good.dcm"]["series_uid"] == "2.25.7"
    for bad in ("2.25.7/cut.DCM", "2.25.7/junk.dcm"):
        assert rows[bad]["error"] and rows[bad]["pixels"] is None
