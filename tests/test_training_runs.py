"""Runs over epochs, saved fold models and the exported training set, on small tables and made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from voxspark.operators import epochs, history
from voxspark.operators import metrics as mx
from voxspark.operators.model import load_models, save_models, score_multilabel
from voxspark.plans import selection
from voxspark.plans.common import label_catalog
from voxspark.plans.epochs import export_training_set, train_epochs
from voxspark.sources.tables import read_table


def test_plateau_follows_the_schedule_of_logged_runs(spark):
    scores = [0.5, 0.6, float("nan"), 0.6, 0.6, 0.59, 0.7, 0.7, 0.7, 0.7, 0.7, 0.7, 0.7, 0.7, 0.8]
    rows = [(1, i + 1, s) for i, s in enumerate(scores)]
    want = history.plateau_lr(spark.createDataFrame(rows, "run_id long, epoch int, valid_macro_auc double")).orderBy("epoch").collect()
    plateau = epochs.Plateau()
    for row, score in zip(want, scores):
        assert plateau.rate == row.lr_used
        plateau.after(score)
        assert plateau.rate == row.lr_after


def test_steps_follow_the_slope_of_the_loss():
    rng = np.random.default_rng(3)
    x, y, weight = rng.standard_normal((6, 4)), rng.integers(0, 2, (6, 3)).astype(float), np.array([1.0, 5.0, 20.0])
    start = rng.standard_normal((3, 4))
    loss = lambda w: epochs.losses(x @ w.T, y, weight).mean()
    state = epochs.State(start.copy())
    assert epochs.descend(state, x, y, weight, 1e-3, batch=6) == pytest.approx(6 * loss(start))
    for at in np.ndindex(3, 4):
        step = np.zeros((3, 4))
        step[at] = 1e-6
        slope = (loss(start + step) - loss(start - step)) / 2e-6
        assert state.moments[0][at] == pytest.approx(0.1 * slope, abs=1e-7)


@pytest.mark.parametrize("part_rows", [4096, 60])
def test_a_separable_label_is_learnt_and_the_best_model_reloads(spark, tmp_path, part_rows):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((300, 2))
    rows = [(str(i), v, [float(v[0] > 0), float(i % 2)]) for i, v in enumerate(x.tolist())]
    table = spark.createDataFrame(rows, "series_uid string, x array<double>, y array<double>")
    train, valid = table.where("series_uid < '5'"), table.where("series_uid >= '5'")
    asked = []

    def given(wanted):
        asked.extend(wanted)
        return train.select(F.explode(F.array(*[F.lit(e) for e in wanted])).alias("epoch"), "*")

    run = epochs.train_epochs(given, valid, ["a", "b"], {"a": 1.0, "b": 2.0}, (np.zeros(2), np.ones(2)), (train.count(), valid.count()),
                              epochs=6, patience=2, rate=0.05, part_rows=part_rows)
    assert [r[0] for r in run.history] == list(range(1, len(run.history) + 1)) and asked[:2] == [1, 2]
    best = run.history[-1][-1]
    save_models(spark, run.models, f"{tmp_path}/models")
    scored = score_multilabel(valid.withColumnRenamed("x", "features"), load_models(spark, f"{tmp_path}/models"))
    truth = valid.select("series_uid", F.explode(F.map_from_arrays(F.array(F.lit("a"), F.lit("b")), "y")).alias("label", "target"))
    auc = {r.label: r.auc for r in mx.per_label_auc(scored.join(truth, ["series_uid", "label"]), ["label"]).collect()}
    assert auc["a"] > 0.95 and sum(auc.values()) / 2 == pytest.approx(run.history[best - 1][6])


def test_training_run_over_epochs(spark, sf001, tmp_path):
    rows = train_epochs(spark, sf001, f"{tmp_path}/run", epochs=2).orderBy("epoch").collect()
    split = {r.split: r["count"] for r in selection.train_valid_split(spark, sf001).groupBy("split").count().collect()}
    assert [r.epoch for r in rows] == [1, 2] and {(r.n_train, r.n_valid) for r in rows} == {(split["train"], split["valid"])}
    assert all(r.train_loss >= 0 and r.valid_loss >= 0 and r.learning_rate == 3e-4 for r in rows)
    kept = spark.read.parquet(f"{tmp_path}/run/valid_predictions")
    auc = mx.macro_auc(mx.per_label_auc(kept, ["label"]), []).first()["macro_auc"]
    assert auc == pytest.approx(rows[rows[-1].best_epoch - 1].valid_macro_auc)


def test_exported_epochs_hold_augmented_volumes_in_order(spark, sf001, tmp_path):
    rows = export_training_set(spark, sf001, f"{tmp_path}/set", epochs=2).collect()
    slices = {(r.series_uid, r.z): r.pixels for r in read_table(spark, sf001, "cache_slices").collect()}
    depth = {}
    for uid, z in slices:
        depth[uid] = max(depth.get(uid, 0), z + 1)
    names = [c for _, c, _ in label_catalog(spark, sf001)]
    mirror = {c: m or c for _, c, m in label_catalog(spark, sf001)}
    labels = {r.series_uid: r for r in selection.kept_labels(spark, sf001).collect()}
    split = {r.series_uid: r.split for r in selection.train_valid_split(spark, sf001).collect()}
    for r in rows:
        assert (r.epoch == 0) == (split[r.series_uid] == "valid")
        source = np.array(slices[r.series_uid, depth[r.series_uid] - 1 - r.z if r.flip_depth else r.z], np.float32).reshape(8, 8)
        want = (source[:, ::-1] if r.flip_width else source).ravel() * np.float32(r.scale) + np.float32(r.shift)
        assert np.allclose(r.pixels, want, atol=0.2 if r.noise else 1e-6, equal_nan=True)
        assert r.labels == [labels[r.series_uid][mirror[c] if r.flip_width else c] for c in names]
    for epoch in range(3):
        places = {r.pos: r.series_uid for r in rows if r.epoch == epoch}
        assert sorted(places) == list(range(len(places))) and len(set(places.values())) == len(places)
    one = spark.read.parquet(f"{tmp_path}/set/epoch=1/part=0").coalesce(1).collect()
    assert [(r.pos, r.z) for r in one] == sorted((r.pos, r.z) for r in one)
