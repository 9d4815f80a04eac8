"""Row-wise pixel expressions on ``array<float>`` frames and slices (all JVM-side).

Values stay float32 where the stored data is float32: float x float and
float + float are float arithmetic in Spark, and a quotient is computed in
double and rounded to float once, which gives the correctly rounded float result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxspark.functions.columns import let, zeros


def _f(v) -> Column:
    return F.lit(float(v)).cast("float")


def rescale_slope(slope: Column) -> Column:
    """Rescale slope as float: 1 when null or 0."""
    return F.when(slope.isNull() | (slope == 0), F.lit(1.0)).otherwise(slope).cast("float")


def rescale_intercept(intercept: Column) -> Column:
    """Rescale intercept as float: 0 when null."""
    return F.coalesce(intercept, F.lit(0.0)).cast("float")


def inverted(pixels: Column, photometric: Column) -> Column:
    """max(frame) - x for MONOCHROME1 frames, the stored values otherwise."""
    return F.when(photometric == "MONOCHROME1",
                  let(F.array_max(pixels), lambda mx: F.transform(pixels, lambda x: mx - x))
                  ).otherwise(pixels)


def hounsfield(pixels: Column, slope: Column, intercept: Column) -> Column:
    """x * slope + intercept in float32 with the slope and intercept fallbacks."""
    s, b = rescale_slope(slope), rescale_intercept(intercept)
    return F.transform(pixels, lambda x: x * s + b)


def _window_value(x: Column, lo: float, hi: float) -> Column:
    clipped = F.least(F.greatest(x, _f(lo)), _f(hi))
    return F.when(F.isnan(x), x).otherwise(((clipped - _f(lo)) / _f(hi - lo)).cast("float"))


def windowed(pixels: Column, lo: float, hi: float) -> Column:
    """(clip(x, lo, hi) - lo) / (hi - lo) as float; NaN stays NaN."""
    if not hi > lo:
        raise ValueError("intensity window needs hi > lo")
    return F.transform(pixels, lambda x: _window_value(x, lo, hi))


def intensity(pixels: Column, photometric: Column, slope: Column, intercept: Column,
              lo: float, hi: float) -> Column:
    """Inversion, Hounsfield conversion and windowing fused into one pass over the frame."""
    if not hi > lo:
        raise ValueError("intensity window needs hi > lo")
    s, b = rescale_slope(slope), rescale_intercept(intercept)

    def fused(mx):
        return F.transform(pixels, lambda x: _window_value(
            F.when(photometric == "MONOCHROME1", mx - x).otherwise(x) * s + b, lo, hi))

    return let(F.when(photometric == "MONOCHROME1", F.array_max(pixels)), fused)


def _axis(start: Column, count: Column, n_in: Column, n_out: Column, name: str) -> Column:
    """Per output index in [start, start+count): struct(i0, i1, w) of linear interpolation.

    Source coordinate i * (n_in - 1) / (n_out - 1), 0 when n_out = 1, clamped to n_in - 1.
    """
    def point(i):
        c = F.when(n_out == 1, F.lit(0.0)).otherwise(
            i.cast("double") * (n_in - 1).cast("double") / (n_out - 1).cast("double"))
        c = F.least(c, (n_in - 1).cast("double"))
        i0 = F.floor(c).cast("int")
        return F.struct(i0.alias("i0"), F.least(i0 + 1, n_in - 1).alias("i1"),
                        (c - i0.cast("double")).alias("w"))

    return F.transform(F.sequence(start, start + count - 1), point).alias(name)


def bilinear(values: Column, height: Column, width: Column, out_h: Column, out_w: Column,
             row_start: Column, n_rows: Column, col_start: Column, n_cols: Column) -> Column:
    """Rows [row_start, +n_rows) x columns [col_start, +n_cols) of the frame resampled to out_h x out_w.

    Bilinear interpolation with end points aligned, row-major, in double.
    """
    rows = _axis(row_start, n_rows, height, out_h, "rows")
    cols = _axis(col_start, n_cols, width, out_w, "cols")

    def body(v):
        def per_row(r):
            def per_col(c):
                a = F.get(v, r["i0"] * width + c["i0"])
                b = F.get(v, r["i0"] * width + c["i1"])
                d = F.get(v, r["i1"] * width + c["i0"])
                e = F.get(v, r["i1"] * width + c["i1"])
                one = F.lit(1.0)
                return ((one - r["w"]) * ((one - c["w"]) * a + c["w"] * b)
                        + r["w"] * ((one - c["w"]) * d + c["w"] * e))
            return let(cols, lambda cs: F.transform(cs, per_col))
        return F.flatten(let(rows, lambda rs: F.transform(rs, per_row)))

    return let(values, body)


def pad_plane(values: Column, n_rows: Column, n_cols: Column, pad_top: Column, pad_left: Column,
              out_h: int, out_w: int) -> Column:
    """Place an n_rows x n_cols slice at (pad_top, pad_left) of an out_h x out_w zero slice.

    Only the rows that hold values are built one by one; the blocks of zeros above and below are
    joined to them outside the lambda, where Spark compiles the copy.
    """
    def body(v):
        return F.flatten(F.transform(F.sequence(F.lit(0), n_rows - 1), lambda y: F.concat(
            zeros(pad_left), F.slice(v, y * n_cols + 1, n_cols), zeros(F.lit(out_w) - pad_left - n_cols))))
    return F.concat(zeros(pad_top * out_w), let(values, body), zeros((F.lit(out_h) - pad_top - n_rows) * out_w))


def flip_rows(pixels: Column, height: Column, width: Column) -> Column:
    """Reverse every row of a row-major height x width slice (left-right mirror)."""
    return let(pixels, lambda v: F.flatten(F.transform(
        F.sequence(F.lit(0), height - 1), lambda y: F.reverse(F.slice(v, y * width + 1, width)))))
