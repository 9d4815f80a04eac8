import numpy as np

from voxspark.operators.features import volume_features
from voxspark.sources.tables import read_table


def _blocks(n, g):
    return [int(np.floor(i * g / n)) for i in range(n)]


def test_volume_features_match_numpy(spark, sf001):
    slices = read_table(spark, sf001, "cache_slices").dropDuplicates(["series_uid", "z"])
    got = {r["series_uid"]: r for r in volume_features(slices, 2).collect()}
    vols = {}
    for r in slices.collect():
        vols.setdefault(r["series_uid"], {})[r["z"]] = np.asarray(r["pixels"], dtype=np.float64).reshape(r["height"], r["width"])
    for uid, zs in vols.items():
        keys = sorted(zs)
        n = len(keys)
        vol = np.stack([zs[k] for k in keys])
        db = np.minimum([int(np.floor(z * 2 / n)) for z in keys], 1)
        hb, wb = _blocks(vol.shape[1], 2), _blocks(vol.shape[2], 2)
        feats = []
        for d in range(2):
            for y in range(2):
                for x in range(2):
                    sel = vol[np.ix_(np.asarray(db) == d, np.asarray(hb) == y, np.asarray(wb) == x)]
                    sel = sel[~np.isnan(sel)]
                    feats.append(sel.mean() if sel.size else float("nan"))
        assert got[uid]["n_slices"] == n
        np.testing.assert_allclose(got[uid]["features"], feats, rtol=1e-12)


def test_models_take_empty_blocks_as_zero(spark):
    from voxspark.operators.model import fit_multilabel, score_multilabel

    nan = float("nan")
    # Made-up feature rows; two have empty (NaN) blocks, as a partial volume gives.
    rows = [("a", [0.1, 0.2, nan, nan], 1.0), ("b", [0.9, 0.8, 0.7, 0.6], 0.0),
            ("c", [0.2, 0.1, 0.3, 0.2], 1.0), ("d", [0.8, 0.9, nan, 0.5], 0.0),
            ("e", [0.15, 0.25, 0.2, 0.1], 1.0), ("f", [0.7, 0.6, 0.9, 0.8], 0.0)]
    train = spark.createDataFrame(rows, "series_uid string, features array<double>, y double")
    models = fit_multilabel(train, ["y"], {"y": 1.0})
    assert models[0]["fitted"]
    scored = score_multilabel(train, models).collect()
    assert len(scored) == 6
    assert all(np.isfinite(r["logit"]) for r in scored)
    same_as_zero = train.selectExpr("series_uid", "transform(features, x -> if(isnan(x), 0d, x)) as features")
    again = {r["series_uid"]: r["logit"] for r in score_multilabel(same_as_zero, models).collect()}
    assert all(abs(again[r["series_uid"]] - r["logit"]) < 1e-12 for r in scored)


def test_missing_slices_leave_the_others_in_their_blocks(spark):
    # Made-up volume of eight slices, of which three in the first half are missing.
    rows = [("a", z, 1, 1, [float(z)]) for z in (0, 4, 5, 6, 7)] + [("b", z, 1, 1, [float(z)]) for z in (0, 1, 2, 3, 7)]
    slices = spark.createDataFrame(rows, "series_uid string, z int, height int, width int, pixels array<float>")
    got = {r.series_uid: (r.n_slices, [x for x in r.features if x == x]) for r in volume_features(slices, 2).collect()}
    assert got == {"a": (5, [0.0, 5.5]), "b": (5, [1.5, 7.0])}
