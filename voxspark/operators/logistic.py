"""Many class-weighted logistic models fitted together by distributed Newton steps.

Input rows carry the model key columns, ``x`` (array<double>, the same length
for every row), ``y`` (0 or 1) and belong to one model each; a row
of the positive class weighs the model's positive weight, others 1. Each model
minimises

    sum_i w_i * logloss_i / sum_i w_i  +  reg / 2 * sum_j var_j * beta_j**2

(the intercept is not penalised; ``var_j`` is the weighted variance of feature
j, so the penalty acts on standardised coefficients and a constant feature keeps
coefficient 0).

Every Newton iteration is one Spark aggregation for all models at once: each
row adds its loss, gradient and (upper-triangle) Hessian terms to its model's
sums, which Spark combines on the map side before the shuffle. A model holding
most rows is therefore summed by many tasks. The driver keeps
only models x (d + 1)**2 numbers and solves one small system per model; a
rejected step is halved (backtracking), so no accepted iterate raises the
objective beyond round-off. A model stops when half its Newton decrement
falls below ``tol``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.functions.columns import sigmoid, softplus
from voxspark.session import work_root

# Models whose coefficient rows are broadcast to the training rows; above this
# the (small) coefficient table is joined by a shuffle instead.
BROADCAST_MODELS = 100_000


def class_stats(rows: DataFrame, keys: list[str]) -> dict[tuple, dict]:
    """Per model: n, n_pos and per-class sums of x and x**2, from one aggregation."""
    pos = F.col("y") == 1
    vals = F.concat(F.array(F.lit(1.0)), F.col("x"), F.transform("x", lambda v: v * v))
    agg = (rows.select(*keys, pos.alias("_pos"), F.posexplode(vals).alias("_i", "_v"))
           .groupBy(*keys, "_pos", "_i").agg(F.sum("_v").alias("_s")))
    out: dict[tuple, dict] = {}
    for r in agg.collect():
        key = tuple(r[k] for k in keys)
        m = out.setdefault(key, {"sums": {True: {}, False: {}}})
        m["sums"][bool(r["_pos"])][int(r["_i"])] = float(r["_s"])
    for m in out.values():
        width = max(max(s, default=0) for s in m["sums"].values())
        d = width // 2
        per = {}
        for cls, s in m["sums"].items():
            v = np.array([s.get(i, 0.0) for i in range(1 + 2 * d)])
            per[cls] = (v[0], v[1:1 + d], v[1 + d:])
        m["n_pos"] = int(per[True][0])
        m["n"] = int(per[True][0] + per[False][0])
        m["d"] = d
        m["per_class"] = per
    return out


def positive_weight(n_pos: int, n: int, lo: float = 1.0, hi: float = 20.0) -> float:
    """(1 - m) / (m + 1e-6) clipped to [lo, hi] and rounded to float32, m = n_pos / n."""
    m = n_pos / n
    return float(np.float32(min(max((1.0 - m) / (m + 1e-6), lo), hi)))


def _weighted_variance(stat: dict, w_pos: float) -> np.ndarray:
    (c1, s1, q1), (c0, s0, q0) = stat["per_class"][True], stat["per_class"][False]
    total = w_pos * c1 + c0
    mean = (w_pos * s1 + s0) / total
    return np.maximum((w_pos * q1 + q0) / total - mean * mean, 0.0)


def _start(stat: dict, w_pos: float) -> np.ndarray:
    """Intercept-only optimum: log odds of the weighted positive share, coefficients 0."""
    theta = np.zeros(stat["d"] + 1)
    theta[0] = np.log(w_pos * stat["n_pos"] / (stat["n"] - stat["n_pos"]))
    return theta


def _pairs(p: int) -> list[tuple[int, int]]:
    """Upper-triangle positions of a p x p symmetric matrix, row by row."""
    return [(a, c) for a in range(p) for c in range(a, p)]


def _sums(data: DataFrame, keys: list[str], coefs: DataFrame, n_models: int, d: int) -> DataFrame:
    """Per model: loss, gradient and upper-triangle Hessian sums at the current coefficients.

    Plain column arithmetic and ``sum`` aggregates (whole-stage code generation,
    partial aggregation per task); one row per model.
    """
    side = F.broadcast(coefs) if n_models <= BROADCAST_MODELS else coefs
    xs = [F.lit(1.0)] + [F.col("x")[i] for i in range(d)]
    z = F.col("_b")
    for i in range(d):
        z = z + F.col("x")[i] * F.col("_beta")[i]
    w = F.when(F.col("y") == 1, F.col("_wpos")).otherwise(F.lit(1.0))
    j = data.join(side, keys).select(*keys, *[v.alias(f"_x{i}") for i, v in enumerate(xs)], "y",
                                     w.alias("w"), z.alias("z"))
    j = j.withColumn("p", sigmoid(F.col("z")))
    xc = [F.col(f"_x{i}") for i in range(d + 1)]
    r = F.col("w") * (F.col("p") - F.col("y"))
    h = F.col("w") * F.col("p") * (F.lit(1.0) - F.col("p"))
    j = j.select(*keys, *xc, r.alias("_r"), h.alias("_h"),
                 (F.col("w") * (softplus(F.col("z")) - F.col("y") * F.col("z"))).alias("_loss"))
    aggs = [F.sum("_loss").alias("s0")]
    aggs += [F.sum(F.col("_r") * xc[i]).alias(f"g{i}") for i in range(d + 1)]
    aggs += [F.sum(F.col("_h") * xc[a] * xc[c]).alias(f"h{a}_{c}") for a, c in _pairs(d + 1)]
    return j.groupBy(*keys).agg(*aggs)


def fit_logistic(spark: SparkSession, rows: DataFrame, keys: list[str],
                 pos_weight: dict[tuple, float] | Callable[[int, int], float] = positive_weight,
                 reg: float = 0.01, max_iter: int = 100, tol: float = 1e-13) -> dict[tuple, dict]:
    """Fit one model per key of ``rows`` (keys..., x, y).

    ``pos_weight`` maps a key to its positive weight, or is a function of the
    model's (n_pos, n) (by default the clipped prevalence rule). A model with a
    single class is not fitted. Returns per key: fitted, n_train, n_pos,
    pos_weight, coef, intercept and history (objective of every accepted
    iterate). The rows are checkpointed once and read once per iteration.
    """
    work_root(spark)
    data = rows.select(*keys, "x", F.col("y").cast("double").alias("y")).checkpoint()
    stats = class_stats(data, keys)
    models: dict[tuple, dict] = {}
    for key, st in stats.items():
        w_pos = pos_weight[key] if isinstance(pos_weight, dict) else pos_weight(st["n_pos"], st["n"])
        fitted = 0 < st["n_pos"] < st["n"]
        models[key] = {"fitted": fitted, "n_train": st["n"], "n_pos": st["n_pos"], "pos_weight": float(w_pos),
                       "coef": None, "intercept": None, "history": []}
        if not fitted:
            continue
        var = _weighted_variance(st, w_pos)
        models[key].update({
            "_W": w_pos * st["n_pos"] + (st["n"] - st["n_pos"]), "_pen": reg * var,
            "_active": np.concatenate([[True], var > 0]), "_theta": _start(st, w_pos),
            "_acc": None, "_f": None, "_step": None, "_halvings": 0, "_done": False,
        })
    live = [k for k, m in models.items() if m["fitted"]]
    widths = {stats[k]["d"] for k in live}
    if len(widths) > 1:
        raise ValueError(f"feature arrays of different lengths: {sorted(widths)}")
    d = widths.pop() if widths else 0
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data.select(*keys).schema.fields)
    for _ in range(max_iter):
        todo = [k for k in live if not models[k]["_done"]]
        if not todo:
            break
        coef_rows = [(*k, float(models[k]["_theta"][0]), [float(v) for v in models[k]["_theta"][1:]],
                      models[k]["pos_weight"]) for k in todo]
        coefs = spark.createDataFrame(coef_rows, f"{key_schema}, _b double, _beta array<double>, _wpos double")
        got = {tuple(r[c] for c in keys): [float(v) for v in r[len(keys):]]
               for r in _sums(data, keys, coefs, len(todo), d).collect()}
        for k in todo:
            _newton_update(models[k], got.get(k), tol)
    for m in models.values():
        if m["fitted"]:
            theta = m["_acc"] if m["_acc"] is not None else m["_theta"]
            m["intercept"], m["coef"] = float(theta[0]), [float(v) for v in theta[1:]]
        for name in [n for n in m if n.startswith("_")]:
            del m[name]
    return models


def _newton_update(m: dict, sums: list[float] | None, tol: float) -> None:
    p = m["_theta"].size
    if sums is None:
        m["_done"] = True
        return
    grad, hess = np.array(sums[1:1 + p]), np.zeros((p, p))
    for (a, c), v in zip(_pairs(p), sums[1 + p:]):
        hess[a, c] = hess[c, a] = v
    theta, pen = m["_theta"], m["_pen"]
    f = sums[0] / m["_W"] + 0.5 * float(np.sum(pen * theta[1:] ** 2))
    if m["_f"] is not None and not f <= m["_f"] + 1e-12 * max(1.0, abs(m["_f"])):
        m["_halvings"] += 1
        if m["_halvings"] > 40 or np.max(np.abs(m["_step"])) < 1e-14:
            m["_done"] = True
            return
        m["_step"] = m["_step"] / 2.0
        m["_theta"] = m["_acc"] + m["_step"]
        return
    m["_acc"], m["_f"], m["_halvings"] = theta.copy(), f, 0
    m["history"].append(float(f))
    grad /= m["_W"]
    hess /= m["_W"]
    grad[1:] += pen * theta[1:]
    hess[1:, 1:] += np.diag(pen)
    act = m["_active"]
    step = np.zeros(p)
    try:
        step[act] = np.linalg.solve(hess[np.ix_(act, act)], -grad[act])
    except np.linalg.LinAlgError:
        step[act] = np.linalg.lstsq(hess[np.ix_(act, act)], -grad[act], rcond=None)[0]
    if 0.5 * float(-grad @ step) < tol:
        m["_done"] = True
        return
    m["_step"] = step
    m["_theta"] = theta + step
