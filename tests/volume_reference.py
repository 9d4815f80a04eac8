"""Brute-force NumPy volume builder used to check the Spark preprocessing."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def sort_key(row):
    pos = row["image_position"]
    if pos is not None and len(pos) == 3:
        return pos[2]
    if row["instance_number"] is not None and not pd.isna(row["instance_number"]):
        return row["instance_number"]
    return 0.0


def window(frame: np.ndarray, row, lo=-100.0, hi=700.0) -> np.ndarray:
    x = frame.astype(np.float32)
    if row["photometric"] == "MONOCHROME1":
        x = np.float32(x.max()) - x
    slope = row["rescale_slope"]
    slope = 1.0 if slope is None or pd.isna(slope) or slope == 0 else slope
    icpt = row["rescale_intercept"]
    icpt = 0.0 if icpt is None or pd.isna(icpt) else icpt
    x = x * np.float32(slope) + np.float32(icpt)
    out = ((np.clip(x, np.float32(lo), np.float32(hi)) - np.float32(lo)) / np.float32(hi - lo)).astype(np.float32)
    return np.where(np.isnan(x), x, out)


def axis_points(n_in: int, n_out: int):
    pts = []
    for o in range(n_out):
        c = 0.0 if n_out == 1 else o * (n_in - 1) / (n_out - 1)
        c = min(c, n_in - 1)
        i0 = int(math.floor(c))
        pts.append((i0, min(i0 + 1, n_in - 1), c - i0))
    return pts


def zoom_linear(vol: np.ndarray, shape) -> np.ndarray:
    out = vol.astype(np.float64)
    for axis, n_out in enumerate(shape):
        pts = axis_points(out.shape[axis], n_out)
        lo = np.take(out, [p[0] for p in pts], axis=axis)
        hi = np.take(out, [p[1] for p in pts], axis=axis)
        w = np.array([p[2] for p in pts])
        bshape = [1] * out.ndim
        bshape[axis] = n_out
        w = w.reshape(bshape)
        out = np.where(w == 0, lo, (1 - w) * lo + w * hi)
    return out


def crop_pad(vol: np.ndarray, final) -> np.ndarray:
    pads = []
    for n, t in zip(vol.shape, final):
        p = max(0, t - n)
        pads.append((p // 2, p - p // 2))
    vol = np.pad(vol, pads)
    sl = []
    for n, t in zip(vol.shape, final):
        s = max(0, (n - t) // 2)
        sl.append(slice(s, s + t))
    return vol[tuple(sl)]


def build(frames: pd.DataFrame, spacing, final, target=1.0) -> np.ndarray:
    """Volume of one series from its (distinct) frames and resolved (z, y, x) spacing."""
    rows = sorted(frames.to_dict("records"), key=lambda r: (sort_key(r), r["path"].encode(), r["frame_no"]))
    h, w = rows[0]["height"], rows[0]["width"]
    vol = np.stack([window(np.asarray(r["pixels"], dtype=np.float32).reshape(h, w), r) for r in rows])
    shape = tuple(int(round(n * (s / target))) for n, s in zip(vol.shape, spacing))
    return crop_pad(zoom_linear(vol, shape), final).astype(np.float32)
