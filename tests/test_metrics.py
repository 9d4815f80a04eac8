import math
import random

from pyspark.sql import functions as F

from voxspark.operators import metrics as m
from voxspark.plans import evaluation


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return float("nan")
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def _scores(spark, groups):
    rows = [(g, y, s) for g, rs in groups.items() for y, s in rs]
    return spark.createDataFrame(rows, "g string, target double, prob double")


def test_auc_matches_pair_count_with_ties(spark):
    rng = random.Random(1)
    groups = {f"g{i}": [(float(rng.random() < 0.3), round(rng.random(), 1)) for _ in range(rng.randint(1, 60))]
              for i in range(25)}
    groups["one_class"] = [(1.0, 0.3), (1.0, 0.2)]
    groups["all_tied"] = [(1.0, 0.5), (0.0, 0.5), (0.0, 0.5)]
    got = {r["g"]: r for r in m.per_label_auc(_scores(spark, groups), ["g"]).collect()}
    for g, rows in groups.items():
        expect = _brute_auc(rows)
        a = got[g]["auc"]
        assert (math.isnan(a) and math.isnan(expect)) or math.isclose(a, expect, abs_tol=1e-12), g
        assert got[g]["n_pos"] == sum(1 for y, _ in rows if y == 1)
    assert got["all_tied"]["auc"] == 0.5


def test_auc_invariant_under_increasing_transform(spark):
    rng = random.Random(2)
    groups = {"a": [(float(rng.random() < 0.5), rng.random()) for _ in range(200)]}
    df = _scores(spark, groups)
    a = m.per_label_auc(df, ["g"]).first()["auc"]
    b = m.per_label_auc(df.withColumn("prob", F.exp(F.col("prob") * 3)), ["g"]).first()["auc"]
    c = m.per_label_auc(df.withColumn("prob", -F.col("prob")), ["g"]).first()["auc"]
    assert math.isclose(a, b) and math.isclose(c, 1 - a)


def test_approx_auc_within_bound(spark):
    rng = random.Random(3)
    groups = {}
    for i in range(6):
        k = rng.choice([50, 400, 3000])
        groups[f"g{i}"] = [(float(rng.random() < 0.2), round(rng.gauss(0, 1), 2)) for _ in range(k)]
    groups["none"] = [(0.0, 0.1), (0.0, 0.2)]
    df = _scores(spark, groups)
    exact = {r["g"]: r for r in m.per_label_auc(df, ["g"]).collect()}
    approx = {r["g"]: r for r in m.approx_auc(df, ["g"], bins=200).collect()}
    for g in groups:
        e, a = exact[g], approx[g]
        assert (e["n_pos"], e["n_neg"]) == (a["n_pos"], a["n_neg"])
        if math.isnan(e["auc"]):
            assert math.isnan(a["auc"])
        else:
            assert abs(e["auc"] - a["auc"]) <= 0.005, g


def test_approx_auc_with_few_negatives_below_a_large_tie(spark):
    # Made-up scores: nearly all positives share one value, and the negatives lie just below it.
    rows = [(1.0, 0.5)] * 9000 + [(1.0, i / 2000) for i in range(1000)] + [(0.0, 0.4999)] * 10
    df = _scores(spark, {"a": rows})
    assert abs(m.approx_auc(df, ["g"]).first()["auc"] - _brute_auc(rows)) <= 0.005


def test_sigmoid_extremes(spark):
    df = spark.createDataFrame([(800.0,), (-800.0,), (float("nan"),), (0.0,)], "x double")
    from voxspark.functions.columns import sigmoid
    vals = [r[0] for r in df.select(sigmoid(F.col("x"))).collect()]
    assert vals[0] == 1.0 and vals[1] == 0.0 and math.isnan(vals[2]) and vals[3] == 0.5


def test_negatives_below_exact_with_few_ranges(spark):
    import random

    from voxspark.operators.metrics import negatives_below

    rng = random.Random(7)
    # Made-up (group, score) counts with heavy ties and one dominant group.
    rows = [("a" if rng.random() < 0.8 else "b", float(rng.randint(0, 60)) / 4, rng.randint(0, 3)) for _ in range(900)]
    df = spark.createDataFrame(rows, "g string, s double, n int").groupBy("g", "s").agg({"n": "sum"}) \
        .withColumnRenamed("sum(n)", "_n")
    got = {(r["g"], r["s"]): r["_nb"] for r in negatives_below(df, ["g"], "s", ranges=3).collect()}
    table = {(r["g"], r["s"]): r["_n"] for r in df.collect()}
    for (g, s), nb in got.items():
        assert nb == sum(n for (g2, s2), n in table.items() if g2 == g and s2 < s)
    assert len(got) == len(table)


def test_folds_without_scores_keep_their_summary_row(spark):
    summary = spark.createDataFrame([("0", 0.8), ("2", -1.0), ("overall_oof", 0.7)], "fold string, best_auc double")
    rows = {r["fold"]: r["best_auc"] for r in m.with_all_folds(summary, 4).collect()}
    assert rows == {"0": 0.8, "1": -1.0, "2": -1.0, "3": -1.0, "overall_oof": 0.7}
    rows = {r["fold"]: r["best_auc"] for r in m.with_all_folds(summary.limit(0), 2).collect()}
    assert math.isnan(rows.pop("overall_oof")) and rows == {"0": -1.0, "1": -1.0}


def test_fold_summary_is_written(spark, sf0001, tmp_path):
    out = f"{tmp_path}/summary"
    returned = evaluation.fold_summary(spark, sf0001, out).collect()
    assert returned and sorted(map(str, spark.read.parquet(out).collect())) == sorted(map(str, returned))
