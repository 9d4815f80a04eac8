import numpy as np

from voxspark.operators.logistic import fit_logistic, positive_weight


def _rows():
    # Made-up feature rows for three models; the last feature is constant 0.
    rng = np.random.default_rng(0)
    rows = []
    for g in range(3):
        n = 200 + 50 * g
        x = rng.normal(size=(n, 4)) * [1.0, 2.0, 0.5, 0.0]
        y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(size=n) > 1.0).astype(float)
        rows += [(g, [float(v) for v in r], float(t)) for r, t in zip(x, y)]
    # One model with a single class, which must stay unfitted.
    rows += [(9, [1.0, 2.0, 3.0, 0.0], 0.0), (9, [2.0, 1.0, 0.0, 0.0], 0.0)]
    return rows


def test_grouped_fit_reaches_each_models_optimum(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g int, x array<double>, y double")
    reg = 0.01
    fits = fit_logistic(spark, df, ["g"], reg=reg)
    assert set(fits) == {(0,), (1,), (2,), (9,)}
    assert not fits[(9,)]["fitted"] and fits[(9,)]["coef"] is None
    for g in range(3):
        m = fits[(g,)]
        x = np.array([r[1] for r in rows if r[0] == g])
        y = np.array([r[2] for r in rows if r[0] == g])
        assert (m["n_train"], m["n_pos"]) == (len(y), int(y.sum()))
        assert m["pos_weight"] == positive_weight(int(y.sum()), len(y))
        w = np.where(y == 1, m["pos_weight"], 1.0)
        total = w.sum()
        mean = (w[:, None] * x).sum(0) / total
        var = (w[:, None] * x * x).sum(0) / total - mean ** 2
        beta = np.array(m["coef"])
        p = 1.0 / (1.0 + np.exp(-(m["intercept"] + x @ beta)))
        # The objective is strictly convex: a zero gradient is its unique optimum.
        grad_b = (w * (p - y)).sum() / total
        grad = (w[:, None] * (p - y)[:, None] * x).sum(0) / total + reg * var * beta
        assert abs(grad_b) < 1e-7 and np.abs(grad).max() < 1e-7
        assert beta[3] == 0.0
        assert all(np.diff(m["history"]) <= 1e-12)


def test_grouped_fit_is_repeatable(spark):
    df = spark.createDataFrame(_rows(), "g int, x array<double>, y double")
    a = fit_logistic(spark, df, ["g"])
    b = fit_logistic(spark, df.repartition(5), ["g"])
    for key in a:
        if a[key]["fitted"]:
            np.testing.assert_allclose(a[key]["coef"], b[key]["coef"], rtol=1e-9, atol=1e-12)
