"""Training of one linear model with an output per label, over epochs, on distributed rows.

In an epoch every part of the rows, dealt anew by hash, takes mini-batch steps
(AdamW) from the shared model in a task of its own. The parts' models and
moment estimates are then averaged, weighted by rows, and carried to the next
epoch. With few rows there is one part, which is plain mini-batch training.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxspark.functions.columns import sigmoid
from voxspark.operators import metrics as mx

PART_ROWS = 4096
BATCH = 8
DECAY = 1e-4


@dataclass
class Plateau:
    """Learning rate that is halved once the score has not risen for more than ``patience`` epochs."""

    rate: float = 3e-4
    factor: float = 0.5
    patience: int = 3
    threshold: float = 1e-4
    eps: float = 1e-8
    best: float = -np.inf
    bad: int = 0

    def after(self, score: float) -> None:
        if score > self.best * (1 + self.threshold):
            self.best, self.bad = score, 0
            return
        self.bad += 1
        if self.bad > self.patience:
            if self.rate * (1 - self.factor) > self.eps:
                self.rate *= self.factor
            self.bad = 0


@dataclass
class State:
    """Weights per label on standardised features, intercept last, with the optimiser's moments and step count."""

    weights: np.ndarray
    moments: np.ndarray = field(default=None)
    steps: float = 0.0

    def __post_init__(self):
        if self.moments is None:
            self.moments = np.zeros((2, *self.weights.shape))

    def pack(self) -> list[float]:
        return [self.steps, *self.weights.ravel().tolist(), *self.moments.ravel().tolist()]

    @classmethod
    def unpack(cls, values: Sequence[float], shape: tuple[int, int]) -> State:
        parts = np.array(values[1:]).reshape(3, *shape)
        return cls(parts[0], parts[1:], values[0])


def losses(logits: np.ndarray, targets: np.ndarray, pos_weight: np.ndarray) -> np.ndarray:
    """Positive-weighted cross-entropy of each row and label."""
    return pos_weight * targets * np.logaddexp(0, -logits) + (1 - targets) * np.logaddexp(0, logits)


def descend(state: State, x: np.ndarray, y: np.ndarray, pos_weight: np.ndarray, rate: float, batch: int = BATCH) -> float:
    """Steps over all rows in the given order; returns the sum of their mean losses before each step."""
    total = 0.0
    for at in range(0, len(x), batch):
        own, targets = x[at:at + batch], y[at:at + batch]
        logits = own @ state.weights.T
        total += losses(logits, targets, pos_weight).mean(1).sum()
        chance = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
        slope = ((1 - targets) * chance - pos_weight * targets * (1 - chance)).T @ own / own.shape[0] / y.shape[1]
        state.steps += 1
        state.moments[0] += 0.1 * (slope - state.moments[0])
        state.moments[1] += 0.001 * (slope ** 2 - state.moments[1])
        first, second = state.moments[0] / (1 - 0.9 ** state.steps), state.moments[1] / (1 - 0.999 ** state.steps)
        state.weights *= 1 - rate * DECAY
        state.weights -= rate * first / (np.sqrt(second) + 1e-8)
    return total


def train_pass(rows: DataFrame, n_rows: int, state: State, centre: np.ndarray, spread: np.ndarray, pos_weight: np.ndarray,
               rate: float, seed: int, part_rows: int = PART_ROWS) -> tuple[State, float]:
    """One epoch over rows (series_uid, x, y): the averaged state and the mean loss."""
    start, shape, parts = state.pack(), state.weights.shape, -(-n_rows // part_rows)

    def run(part: pa.Table) -> pa.Table:
        part = part.sort_by("series_uid")
        x, y = (np.array(part[c].to_pylist(), float) for c in ("x", "y"))
        order = np.random.default_rng(seed).permutation(len(x))
        own = State.unpack(start, shape)
        loss = descend(own, np.column_stack([(x - centre) / spread, np.ones(len(x))])[order], y[order], pos_weight, rate)
        return pa.table({"n": pa.array([len(x)], pa.int64()), "loss": [float(loss)], "state": pa.array([own.pack()], pa.list_(pa.float64()))})

    done = (rows.withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "series_uid"), F.lit(parts))).groupBy("part")
            .applyInArrow(run, "n long, loss double, state array<double>"))
    terms = done.select("n", F.posexplode(F.concat(F.array(F.col("loss") / F.col("n")), "state")).alias("i", "v"))
    mean = terms.groupBy("i").agg((F.sum(F.col("n") * F.col("v")) / F.sum("n")).alias("v")).orderBy("i").collect()
    values = [r["v"] for r in mean]
    return State.unpack(values[1:], shape), values[0]


@dataclass
class Run:
    """History rows of a run, and what its best epoch left: the models and the validation scores."""

    history: list[tuple]
    models: list[dict] | None
    predictions: DataFrame | None


def train_epochs(epoch_rows: Callable[[list[int]], DataFrame], valid: DataFrame, labels: Sequence[str], pos_weight: dict[str, float],
                 scale: tuple[np.ndarray, np.ndarray], counts: tuple[int, int], epochs: int = 25, patience: int = 7,
                 rate: float = 3e-4, seed: int = 42, part_rows: int = PART_ROWS) -> Run:
    """Train until ``patience`` epochs pass without a better validation AUC, at most ``epochs``.

    ``epoch_rows(epochs)`` gives the training rows (epoch, series_uid, x, y) of some epochs. It is asked for all those at
    once that are sure to run, up to the next possible stop. ``valid`` has series_uid, x and y, with the labels in order.
    ``scale`` is the mean and the standard deviation of each feature, ``counts`` the rows for training and
    validation. History rows: epoch, n_train, n_valid, learning_rate, train_loss, valid_loss,
    valid_macro_auc, best_epoch.
    """
    spark, (centre, spread), schedule = valid.sparkSession, scale, Plateau(rate)
    spread = np.where(spread > 0, spread, 1.0)
    weights = np.array([pos_weight[c] for c in labels])
    weight_rows = spark.createDataFrame([(c, float(pos_weight[c])) for c in labels], "label string, pos_weight double")
    targets = valid.select("series_uid", "x", F.posexplode("y").alias("i", "target")).checkpoint()
    state, run, best, ready = State(np.zeros((len(labels), len(centre) + 1))), Run([], None, None), (0, -1.0), 0
    for epoch in range(1, epochs + 1):
        if epoch > ready:
            ready = min(best[0] + patience, epochs)
            rows = epoch_rows(list(range(epoch, ready + 1))).checkpoint()
        used = schedule.rate
        state, train_loss = train_pass(rows.where(F.col("epoch") == epoch), counts[0], state, centre, spread, weights, used,
                                       seed * 1000 + epoch, part_rows)
        coef = state.weights[:, :-1] / spread
        models = [{"label": c, "fitted": True, "coef": w.tolist(), "intercept": float(b - w @ centre), "pos_weight": pos_weight[c]}
                  for c, w, b in zip(labels, coef, state.weights[:, -1])]
        # A table, not literals, so that the compiled plan serves every epoch.
        heads = spark.createDataFrame([(i, m["label"], m["coef"], m["intercept"]) for i, m in enumerate(models)],
                                      "i int, label string, coef array<double>, intercept double")
        logit = F.aggregate(F.zip_with("x", "coef", lambda x, c: x * c), F.col("intercept"), lambda a, v: a + v)
        scored = targets.join(F.broadcast(heads), "i").select("series_uid", "label", logit.alias("logit"), "target")
        scored = scored.withColumn("prob", sigmoid(F.col("logit"))).checkpoint()
        loss = mx.weighted_bce(scored, weight_rows, []).first()["loss"]
        auc = mx.macro_auc(mx.per_label_auc(scored, ["label"]), []).first()["macro_auc"]
        if auc > best[1]:
            best, run.models, run.predictions = (epoch, auc), models, scored
        run.history.append((epoch, *counts, used, train_loss, loss, auc, best[0]))
        schedule.after(auc)
        if epoch - best[0] >= patience:
            break
    return run
