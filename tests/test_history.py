import math
import random

from voxspark.operators import history as h


def _plateau_loop(aucs, lr0=3e-4, factor=0.5, patience=3, threshold=1e-4, eps=1e-8):
    best, bad, lr, out = -math.inf, 0, lr0, []
    for a in aucs:
        used = lr
        if not math.isnan(a) and a > best * (1 + threshold):
            best, bad = a, 0
        else:
            bad += 1
        if bad > patience:
            new = lr * factor
            if lr - new > eps:
                lr = new
            bad = 0
        out.append((used, lr))
    return out


def _early_loop(epochs, aucs, patience):
    best, best_ep, stop = -1.0, 0, None
    for e, a in zip(epochs, aucs):
        if not math.isnan(a) and a > best:
            best, best_ep = a, e
        if e - best_ep >= patience:
            stop = e
            break
    return stop, best_ep


def _history(spark, runs):
    rows = []
    for run_id, eps in runs.items():
        for e, a in eps:
            rows.append((run_id, e, 0.5, None, a, 3e-4, None))
    schema = ("run_id bigint, epoch int, train_loss double, valid_loss double, valid_macro_auc double, "
              "learning_rate double, logged_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_plateau_and_early_stop_match_loops(spark):
    rng = random.Random(4)
    runs = {}
    for r in range(60):
        eps = sorted(rng.sample(range(1, 40), rng.randint(1, 25)))
        runs[r] = [(e, float("nan") if rng.random() < 0.15 else round(rng.random(), 2)) for e in eps]
    df = _history(spark, runs)
    lr = {(r["run_id"], r["epoch"]): (r["lr_used"], r["lr_after"]) for r in h.plateau_lr(df).collect()}
    stops = {r["run_id"]: r for r in h.early_stop(df, 7).collect()}
    best = {r["run_id"]: r for r in h.best_epoch(df).collect()}
    for run_id, eps in runs.items():
        expect = _plateau_loop([a for _, a in eps])
        got = [lr[(run_id, e)] for e, _ in eps]
        for (u1, a1), (u2, a2) in zip(expect, got):
            assert math.isclose(u1, u2) and math.isclose(a1, a2)
        stop, best_ep = _early_loop([e for e, _ in eps], [a for _, a in eps], 7)
        assert stops[run_id]["stop_epoch"] == stop
        assert stops[run_id]["best_epoch"] == best_ep
        assert stops[run_id]["kept_epochs"] == (len(eps) if stop is None else sum(1 for e, _ in eps if e <= stop))
        full_best, full_ep = -1.0, 0
        for e, a in eps:
            if not math.isnan(a) and a > full_best:
                full_best, full_ep = a, e
        assert best[run_id]["best_epoch"] == full_ep and best[run_id]["best_auc"] == full_best


def test_select_best_run_ranks_ties(spark):
    df = spark.createDataFrame([(1, 3, 0.9), (2, 1, 0.95), (3, 2, 0.9), (4, 0, -1.0), (5, 4, 1.0)],
                               "run_id bigint, best_epoch int, best_auc double")
    got = {r["run_id"]: r["rank"] for r in h.select_best_run(df, buckets=4).collect()}
    assert got == {5: 1, 2: 2, 1: 3, 3: 3}


def test_write_history_layout(spark, data_root, tmp_path):
    import os as _os

    from voxspark.plans.history import history_dedupe, write_history

    root = _os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "run")
    back = write_history(spark, root, out)
    runs = {r[0] for r in history_dedupe(spark, root).select("run_id").distinct().collect()}
    folders = {n for n in _os.listdir(f"{out}/history") if n.startswith("run_id=")}
    assert len(folders) == len(runs)
    assert back.count() == history_dedupe(spark, root).count()
    assert back.filter("is_best").select("run_id").distinct().count() <= len(runs)
    assert spark.read.parquet(f"{out}/best_epoch_records").count() >= 0
