"""Exact statistics of voxel values, by counting instead of sorting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxspark.functions import pixels as px

HALF = 16
"""Bits of a value that one pass over the voxels looks at."""


def _ordered_bits(x: np.ndarray) -> np.ndarray:
    """32-bit floats as whole numbers in the same order; both zeros are equal."""
    bits = (x + np.float32(0)).view(np.int32).astype(np.int64)
    return np.where(bits < 0, 0x7FFFFFFF - (bits & 0x7FFFFFFF), bits + 0x80000000)


def _value(bits: int) -> float:
    raw = bits - 0x80000000 if bits >= 0x80000000 else (0x7FFFFFFF - bits) | 0x80000000
    return float(np.array([raw], np.uint32).view(np.float32)[0])


def hounsfield_values(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    """Group and voxels in Hounsfield units, without NaN, of frames (group, invert, slope, intercept, pixels)."""
    for group, invert, slope, intercept, pixels in zip(*(batch.column(k) for k in range(5))):
        x = pixels.values.to_numpy(zero_copy_only=False).astype(np.float32, copy=False)
        if invert.as_py():
            x = (np.float32(np.nan) if np.isnan(x).any() else x.max(initial=-np.inf)) - x
        x = x * np.float32(slope.as_py()) + np.float32(intercept.as_py())
        yield group.as_py(), x[~np.isnan(x)]


def _first_half(low: float, high: float):
    """Voxels by group and upper half of their value; half -1 and -2 count those below and above the window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for group, x in hounsfield_values(batch):
                total = found.setdefault(group, np.zeros((1 << HALF) + 2, np.int64))
                total[:-2] += np.bincount(_ordered_bits(x) >> HALF, minlength=1 << HALF)
                total[-2:] += [int((x > np.float32(high)).sum()), int((x < np.float32(low)).sum())]
        yield from _counted(found, lambda at: np.where(at < 1 << HALF, at, at - (1 << HALF) - 2))
    return run


def _second_half(wanted: dict[str, list[int]]):
    """Voxels with a wanted upper half, by group and whole value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for group, x in hounsfield_values(batch):
                bits = _ordered_bits(x)
                for half in wanted.get(group, []):
                    total = found.setdefault((group, half), np.zeros(1 << HALF, np.int64))
                    total += np.bincount(bits[bits >> HALF == half] & 0xFFFF, minlength=1 << HALF)
        for (group, half), total in found.items():
            yield from _counted({group: total}, lambda at, half=half: at + (half << HALF))
    return run


def _counted(found: dict[str, np.ndarray], name) -> Iterator[pa.RecordBatch]:
    for group, total in found.items():
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array([group] * len(at), pa.string()), pa.array(name(at), pa.int64()), pa.array(total[at])], ["group", "key", "n"])


def _reached(counts: DataFrame, shares: dict[str, float]) -> dict[tuple[str, str], tuple[int, int]]:
    """For each group and share: the first key by which so many voxels are reached, and the voxels before it."""
    order = Window.partitionBy("group").orderBy("key")
    sums = counts.withColumn("upto", F.sum("n").over(order)).withColumn("total", F.sum("n").over(Window.partitionBy("group")))
    firsts = [F.min(F.when(F.col("upto") >= F.ceil(F.col("total") * F.lit(share).cast("decimal(6,4)")),
                           F.struct("key", (F.col("upto") - F.col("n")).alias("before")))).alias(name) for name, share in shares.items()]
    return {(r["group"], name): (r[name]["key"], r[name]["before"]) for r in sums.groupBy("group").agg(*firsts).collect() for name in shares}


def hounsfield_stats(frames: DataFrame, group: Column, low: float, high: float, shares: dict[str, float]) -> dict[str, dict]:
    """Per group of frames: voxels n, shares below and above the window, and exact quantiles, NaN aside.

    A quantile is the smallest voxel value that at least so many voxels don't exceed. Two passes count
    voxels by the upper and then, where a quantile lies, by the lower half of their bits. A task holds 65,536
    counts per group (and quantile), so memory doesn't grow with the voxels. Groups are few, such as scan types.
    """
    columns = frames.select(group.alias("group"), F.coalesce(F.col("photometric") == "MONOCHROME1", F.lit(False)).alias("invert"),
                            px.rescale_slope(F.col("rescale_slope")).alias("slope"),
                            px.rescale_intercept(F.col("rescale_intercept")).alias("intercept"), "pixels")
    schema = "group string, key long, n long"
    upper = columns.mapInArrow(_first_half(low, high), schema).groupBy("group", "key").agg(F.sum("n").alias("n")).checkpoint()
    edges = {(r["group"], r["key"]): r["n"] for r in upper.where("key < 0").collect()}
    totals = {r["group"]: r["n"] for r in upper.where("key >= 0").groupBy("group").agg(F.sum("n").alias("n")).collect()}
    coarse = _reached(upper.where("key >= 0"), shares)
    wanted: dict[str, list[int]] = {}
    for (name, _), (half, _) in coarse.items():
        if half not in wanted.setdefault(name, []):
            wanted[name].append(half)
    lower = columns.mapInArrow(_second_half(wanted), schema).groupBy("group", "key").agg(F.sum("n").alias("n")).orderBy("key").collect()
    out = {}
    for name, total in totals.items():
        out[name] = {"n": total, "below": edges.get((name, -1), 0) / total, "above": edges.get((name, -2), 0) / total}
        for share_name, share in shares.items():
            half, seen = coarse[name, share_name]
            need = -(-total * round(share * 10_000) // 10_000)
            for row in lower:
                if row["group"] == name and row["key"] >> HALF == half:
                    seen += row["n"]
                    if seen >= need:
                        out[name][share_name] = _value(row["key"])
                        break
    return out
