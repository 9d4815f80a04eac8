"""Evaluation operators: probabilities, tie-aware AUC, macro and pooled AUC, weighted loss.

AUC is computed from one aggregate per (group, distinct score) followed by a
running count of negatives below each score, so the pair count is never
materialised. The running count is taken inside score ranges cut at
approximate quantiles of each group, plus the counts of the ranges below, so
no task sorts a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxspark.functions.columns import NAN, nan_to_null, sigmoid, softplus

MACRO_LABEL = "__macro__"
OVERALL = "overall_oof"


def sigmoid_probs(scores: DataFrame, long_labels: DataFrame) -> DataFrame:
    """Every score row whose series has a usable label, with prob and its target.

    ``long_labels`` is (series_uid, label, y). The join key (series_uid, label)
    is unique on the label side; repeated score rows stay repeated.
    """
    targets = long_labels.select("series_uid", "label", F.col("y").alias("target"))
    return scores.join(targets, ["series_uid", "label"], "inner").select(
        "cv_id", "fold", "series_uid", "label", "logit",
        sigmoid(F.col("logit")).alias("prob"), "target",
    )


# Score ranges per group for the running count of negatives.
SCORE_RANGES = 256


def counts_below(by_score: DataFrame, group_cols: list[str], score: str, counts: dict[str, str],
                 ranges: int = SCORE_RANGES) -> DataFrame:
    """For each column in ``counts`` add its sum over the rows of the group with a smaller score (exact).

    ``counts`` maps a column to the name of its running sum. ``by_score`` has one
    row per (group, distinct score). Each group's scores are cut into ``ranges``
    parts at approximate quantiles (a partial aggregate); rows are ordered within
    a part, and a part's offset is the total of the parts below it, a table of at
    most ``ranges`` rows per group.
    """
    qs = [i / ranges for i in range(1, ranges)]
    bounds = by_score.groupBy(*group_cols).agg(F.percentile_approx(score, qs, 10 * ranges).alias("_bounds"))
    cut = by_score.join(bounds, group_cols).withColumn(
        "_r", F.size(F.filter("_bounds", lambda b: b < F.col(score)))).drop("_bounds").repartition(*group_cols, "_r")
    below = Window.partitionBy(*group_cols, "_r").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group_cols).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    local = cut.withColumns({f"_l{c}": F.coalesce(F.sum(c).over(below), F.lit(0)) for c in counts})
    totals = cut.groupBy(*group_cols, "_r").agg(*[F.sum(c).alias(f"_t{c}") for c in counts])
    offsets = totals.select(*group_cols, "_r", *[F.coalesce(F.sum(f"_t{c}").over(earlier), F.lit(0)).alias(f"_o{c}") for c in counts])
    return (local.join(offsets, [*group_cols, "_r"])
            .withColumns({name: F.col(f"_o{c}") + F.col(f"_l{c}") for c, name in counts.items()})
            .drop("_r", *[f"_{k}{c}" for c in counts for k in "lo"]))


def negatives_below(by_score: DataFrame, group_cols: list[str], score: str, ranges: int = SCORE_RANGES) -> DataFrame:
    """Add ``_nb``: the sum of ``_n`` over the rows of the group with a smaller score."""
    return counts_below(by_score, group_cols, score, {"_n": "_nb"}, ranges)


def score_counts(df: DataFrame, group_cols: list[str], target: str = "target",
                 score: str = "prob") -> DataFrame:
    """Positives (``_p``) and negatives (``_n``) per (group, distinct score).

    Rows with a null or NaN score are dropped; targets other than 0 and 1 are
    counted in neither class. Counts of several groups add up, so a pooled AUC
    can be taken from them without reading the rows again.
    """
    s = df.filter(F.col(score).isNotNull() & ~F.isnan(F.col(score)))
    return s.groupBy(*group_cols, score).agg(
        F.count_if(F.col(target) == 1).alias("_p"), F.count_if(F.col(target) == 0).alias("_n"))


def auc_from_counts(by_score: DataFrame, group_cols: list[str], score: str = "prob") -> DataFrame:
    """AUC per group from ``score_counts`` rows, ties one half; NaN when a class is missing."""
    by_score = negatives_below(by_score, group_cols, score)
    g = by_score.groupBy(*group_cols).agg(
        F.sum("_p").alias("n_pos"), F.sum("_n").alias("n_neg"),
        F.sum(F.col("_p").cast("double") * (F.col("_nb") + F.lit(0.5) * F.col("_n"))).alias("_num"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg"))).otherwise(F.lit(NAN))
    return g.select(*group_cols, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("auc"))


def per_label_auc(df: DataFrame, group_cols: list[str], target: str = "target",
                  score: str = "prob") -> DataFrame:
    """AUC per group with ties counted one half; NaN when a class is missing.

    Rows with a null or NaN score are dropped; targets other than 0 and 1 are
    counted in neither class. Returns group_cols, n_pos, n_neg, auc.
    """
    return auc_from_counts(score_counts(df, group_cols, target, score), group_cols, score)


def auc_confidence(df: DataFrame, group_cols: list[str], target: str = "target", score: str = "prob", z: float = 1.96) -> DataFrame:
    """AUC per group with limits that hold it with 95% confidence, from the spread of the rows' own shares.

    A positive's share is that of the negatives scored below it, a negative's
    that of the positives above it, ties one half; both average to the AUC, and
    the variances of both add up to that of the AUC (DeLong). Shares come from
    counts on either side of each distinct score, so no pairs are made. Returns
    group_cols, n_pos, n_neg, auc, ci_low, ci_high; NaN where a class has too few
    rows (one for the AUC, two for the limits).
    """
    by_score = counts_below(score_counts(df, group_cols, target, score), group_cols, score, {"_n": "_nb", "_p": "_pb"})
    below, upto = F.col("_nb") + F.col("_n") / 2, F.col("_pb") + F.col("_p") / 2
    g = by_score.groupBy(*group_cols).agg(
        F.sum("_p").alias("n_pos"), F.sum("_n").alias("n_neg"),
        F.sum(F.col("_p") * below).alias("_v1"), F.sum(F.col("_p") * below * below).alias("_v2"),
        F.sum(F.col("_n") * upto).alias("_w1"), F.sum(F.col("_n") * upto * upto).alias("_w2"))
    pos, neg = F.col("n_pos").cast("double"), F.col("n_neg").cast("double")

    def variance(first: str, second: str, n, others):
        """Of a mean over n rows; their shares are counts among the others."""
        return F.greatest(F.col(second) / n - F.pow(F.col(first) / n, 2), F.lit(0.0)) / (others * others * (n - 1))

    both, several = (pos > 0) & (neg > 0), (pos > 1) & (neg > 1)
    auc = F.when(both, F.col("_v1") / (pos * neg)).otherwise(F.lit(NAN))
    error = F.when(several, F.sqrt(variance("_v1", "_v2", pos, neg) + variance("_w1", "_w2", neg, pos)))
    return g.select(*group_cols, "n_pos", "n_neg", auc.alias("auc"), error.alias("_e")).select(
        *group_cols, "n_pos", "n_neg", "auc",
        F.when(F.col("_e").isNull(), F.lit(NAN)).otherwise(F.greatest(F.col("auc") - z * F.col("_e"), F.lit(0.0))).alias("ci_low"),
        F.when(F.col("_e").isNull(), F.lit(NAN)).otherwise(F.least(F.col("auc") + z * F.col("_e"), F.lit(1.0))).alias("ci_high"))


def macro_auc(per_label: DataFrame, group_cols: list[str]) -> DataFrame:
    """Mean AUC over the labels whose AUC is not NaN; NaN if none. Adds n_labels."""
    a = nan_to_null(F.col("auc"))
    return per_label.groupBy(*group_cols).agg(
        F.coalesce(F.avg(a), F.lit(NAN)).alias("macro_auc"), F.count(a).cast("int").alias("n_labels"))


def _pooled(df: DataFrame) -> DataFrame:
    """Each row once with its fold as text and once under the pooled fold value."""
    return df.withColumn("fold", F.explode(F.array(F.col("fold").cast("string"), F.lit(OVERALL))))


def oof_auc(probs: DataFrame) -> DataFrame:
    """Per-fold and pooled AUC per (cv_id, label), plus a '__macro__' row per fold value.

    The pooled rows are made by a narrow explode, so one aggregate and one window
    serve both the folds and the pooled set.
    """
    per = per_label_auc(_pooled(probs), ["cv_id", "fold", "label"])
    macro = macro_auc(per, ["cv_id", "fold"]).select(
        "cv_id", "fold", F.lit(MACRO_LABEL).alias("label"), F.col("macro_auc").alias("auc"))
    return per.select("cv_id", "fold", "label", "auc").unionByName(macro)


def fold_summary(probs: DataFrame) -> DataFrame:
    """Per (cv_id, fold '0'..) the fold's macro AUC (-1.0 where NaN), plus 'overall_oof'.

    The overall row pools the rows of folds whose macro AUC is a number; it is
    taken from the per-fold score counts, so the predictions are read and
    shuffled by score once.
    """
    keys = ["cv_id", "fold", "label"]
    counts = score_counts(probs, keys)
    per_fold = macro_auc(auc_from_counts(counts, keys), ["cv_id", "fold"])
    valid = per_fold.filter(~F.isnan("macro_auc")).select("cv_id", "fold")
    pooled = (counts.join(valid, ["cv_id", "fold"], "left_semi")
              .groupBy("cv_id", "label", "prob").agg(F.sum("_p").alias("_p"), F.sum("_n").alias("_n"))
              .withColumn("fold", F.lit(OVERALL)))
    overall = macro_auc(auc_from_counts(pooled, keys), ["cv_id", "fold"])
    cv_ids = probs.select("cv_id").distinct()
    overall = cv_ids.join(overall, "cv_id", "left").select(
        "cv_id", F.lit(OVERALL).alias("fold"), F.coalesce("macro_auc", F.lit(NAN)).alias("best_auc"))
    folds = per_fold.select(
        "cv_id", F.col("fold").cast("string").alias("fold"),
        F.when(F.isnan("macro_auc"), F.lit(-1.0)).otherwise(F.col("macro_auc")).alias("best_auc"))
    return folds.unionByName(overall)


def with_all_folds(summary: DataFrame, k: int) -> DataFrame:
    """The summary (fold, best_auc) of one k-fold run with a row for each of its folds and for all together.

    A fold that no model could score counts as not evaluable (-1.0); so does the pooled row (NaN) if none could.
    """
    names = summary.sparkSession.range(k).select(F.col("id").cast("string").alias("fold"))
    names = names.union(summary.sparkSession.range(1).select(F.lit(OVERALL)))
    missing = F.when(F.col("fold") == OVERALL, F.lit(NAN)).otherwise(F.lit(-1.0))
    return names.join(summary, "fold", "left").select("fold", F.coalesce("best_auc", missing).alias("best_auc"))


def weighted_bce(probs: DataFrame, weights: DataFrame, group_cols: list[str]) -> DataFrame:
    """Mean positive-weighted binary cross-entropy of the logits per group.

    Row loss w*y*softplus(-x) + (1-y)*softplus(x); ``weights`` is (label, pos_weight),
    14 rows, joined by broadcast.
    """
    w = weights.select("label", F.col("pos_weight").cast("double").alias("_w"))
    s = probs.filter(F.col("logit").isNotNull() & ~F.isnan("logit")).join(F.broadcast(w), "label")
    x, y = F.col("logit"), F.col("target")
    loss = F.col("_w") * y * softplus(-x) + (F.lit(1.0) - y) * softplus(x)
    return s.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("loss"))


def approx_auc(df: DataFrame, group_cols: list[str], target: str = "target", score: str = "prob",
               bins: int = 2000, accuracy: int = 20000) -> DataFrame:
    """AUC per group from a bounded summary of its scores.

    Pass one: per group, ``bins - 1`` quantile edges of the scores from Spark's
    bounded-memory percentile sketch. Pass two: every row falls in the bin found
    by a binary search over the edges (log2(bins) steps inside the JVM); per
    (group, bin) only positive and negative counts are kept. Scores equal to an
    edge have a bin of their own, so large ties are exact. Pairs in different
    bins are ordered exactly; pairs between the same two edges count one half. As
    such a bin holds about 1 / bins of all rows, it holds at most 2 / bins of the
    larger class, so the error is at most 1 / bins plus the sketch's rank error.
    n_pos and n_neg are exact.
    """
    s = df.filter(F.col(score).isNotNull() & ~F.isnan(F.col(score)))
    probs = [i / bins for i in range(1, bins)]
    edges = s.groupBy(*group_cols).agg(
        F.percentile_approx(score, probs, accuracy).alias("_edges"))
    joined = s.join(edges, group_cols)
    steps = max(1, (bins - 1).bit_length())
    # Binary search for the number of edges strictly below the score.
    init = F.struct(F.lit(0).alias("lo"), F.size("_edges").alias("hi"))
    search = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)), init,
        lambda st, _: F.when(
            st["lo"] < st["hi"],
            F.when(F.get("_edges", F.floor((st["lo"] + st["hi"]) / 2).cast("int")) < F.col(score),
                   F.struct((F.floor((st["lo"] + st["hi"]) / 2).cast("int") + 1).alias("lo"), st["hi"].alias("hi")))
            .otherwise(F.struct(st["lo"].alias("lo"), F.floor((st["lo"] + st["hi"]) / 2).cast("int").alias("hi")))
        ).otherwise(st),
        lambda st: st["lo"])
    edge = F.coalesce((F.get("_edges", F.col("_below")) == F.col(score)).cast("int"), F.lit(0))
    binned = joined.withColumn("_below", search).withColumn("_bin", 2 * F.col("_below") + edge).groupBy(*group_cols, "_bin").agg(
        F.count_if(F.col(target) == 1).alias("_p"), F.count_if(F.col(target) == 0).alias("_n"))
    below = Window.partitionBy(*group_cols).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    binned = binned.withColumn("_nb", F.coalesce(F.sum("_n").over(below), F.lit(0)))
    g = binned.groupBy(*group_cols).agg(
        F.sum("_p").alias("n_pos"), F.sum("_n").alias("n_neg"),
        F.sum(F.col("_p").cast("double") * (F.col("_nb") + F.lit(0.5) * F.col("_n"))).alias("_num"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg"))).otherwise(F.lit(NAN))
    return g.select(*group_cols, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("auc"))
