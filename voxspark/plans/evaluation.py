"""Evaluation queries over out-of-fold scores: probabilities, AUC, summaries, loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.operators import labels as label_ops
from voxspark.operators import metrics as ops
from voxspark.plans.common import label_catalog, long_labels, usable_labels
from voxspark.plans.labels import POSITIVE_WEIGHTS_SQL
from voxspark.plans.sql import OOF_PROBS_SQL, USABLE_LABELS_SQL, auc_sql, is_nan
from voxspark.session import new_work_dir
from voxspark.sources.tables import read_table


def _probs(spark: SparkSession, root: str) -> DataFrame:
    return ops.sigmoid_probs(read_table(spark, root, "oof_scores"), long_labels(spark, root))


def sigmoid_probs(spark: SparkSession, root: str) -> DataFrame:
    """Probability and target of every out-of-fold logit of a usable series."""
    return _probs(spark, root)


def per_label_auc(spark: SparkSession, root: str) -> DataFrame:
    """Tie-aware AUC per (cv_id, fold, label)."""
    return ops.per_label_auc(_probs(spark, root), ["cv_id", "fold", "label"])


def macro_auc(spark: SparkSession, root: str) -> DataFrame:
    """Mean AUC over the evaluable labels of each (cv_id, fold)."""
    return ops.macro_auc(per_label_auc(spark, root), ["cv_id", "fold"])


def oof_auc(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold and pooled AUC per label, with '__macro__' rows."""
    return ops.oof_auc(_probs(spark, root))


def fold_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fold summary: macro AUC per fold (-1.0 if not evaluable) plus 'overall_oof'.

    Written to ``out_dir`` (a fresh work folder by default) and read back.
    """
    out_dir = out_dir or new_work_dir(spark, "fold-summary")
    ops.fold_summary(_probs(spark, root)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def weighted_bce(spark: SparkSession, root: str) -> DataFrame:
    """Positive-weighted binary cross-entropy per (cv_id, fold)."""
    weights = label_ops.pos_weights(usable_labels(spark, root), label_catalog(spark, root))
    return ops.weighted_bce(_probs(spark, root), weights, ["cv_id", "fold"])


def auc_confidence(spark: SparkSession, root: str) -> DataFrame:
    """95% confidence limits of every label's out-of-fold AUC, all folds pooled, per scan type and overall ('__all__')."""
    kinds = usable_labels(spark, root).select("series_uid", F.explode(F.array_distinct(F.array("modality", F.lit("__all__")))).alias("modality"))
    probs = _probs(spark, root).where(F.col("target").isin(0, 1) & ~F.isnan("prob"))
    return ops.auc_confidence(probs.join(kinds, "series_uid"), ["cv_id", "modality", "label"])


def approx_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC per (cv_id, fold, label) from a bounded per-group score summary."""
    return ops.approx_auc(_probs(spark, root), ["cv_id", "fold", "label"])


# Tie-aware AUC per run, fold and label by average ranks.
PER_LABEL_AUC_SQL = auc_sql(OOF_PROBS_SQL, "cv_id, fold, label")

# Mean of the non-NaN label AUCs per run and fold.
MACRO_AUC_SQL = f"""
select cv_id, fold,
  coalesce(avg(case when isnan(auc) then null else auc end), cast('NaN' as double)) as macro_auc,
  cast(count(case when isnan(auc) then null else auc end) as int) as n_labels
from ({PER_LABEL_AUC_SQL}) a group by cv_id, fold
"""

_POOLED = f"""
select cv_id, cast(fold as varchar) as fold, series_uid, label, logit, prob, target from ({OOF_PROBS_SQL}) p
union all
select cv_id, 'overall_oof' as fold, series_uid, label, logit, prob, target from ({OOF_PROBS_SQL}) p
"""
_POOLED_AUC = auc_sql(_POOLED, "cv_id, fold, label")

# Per-fold and pooled AUC per label, plus one '__macro__' row per fold value.
OOF_AUC_SQL = f"""
select cv_id, fold, label, auc from ({_POOLED_AUC}) a
union all
select cv_id, fold, '__macro__' as label,
  coalesce(avg(case when isnan(auc) then null else auc end), cast('NaN' as double)) as auc
from ({_POOLED_AUC}) b group by cv_id, fold
"""

_VALID_FOLDS = f"select cv_id, fold from ({MACRO_AUC_SQL}) m where not isnan(macro_auc)"
_OVERALL_IN = f"""
select p.cv_id, 'overall_oof' as fold, p.series_uid, p.label, p.logit, p.prob, p.target
from ({OOF_PROBS_SQL}) p join ({_VALID_FOLDS}) v on p.cv_id = v.cv_id and p.fold = v.fold
"""

# Fold macro AUC (-1 when NaN) plus the pooled macro AUC over the evaluable folds.
FOLD_SUMMARY_SQL = f"""
select cv_id, cast(fold as varchar) as fold, case when isnan(macro_auc) then -1.0 else macro_auc end as best_auc
from ({MACRO_AUC_SQL}) m
union all
select c.cv_id, 'overall_oof' as fold, coalesce(o.best_auc, cast('NaN' as double)) as best_auc
from (select distinct cv_id from ({OOF_PROBS_SQL}) p) c
left join (
  select cv_id, coalesce(avg(case when isnan(auc) then null else auc end), cast('NaN' as double)) as best_auc
  from ({auc_sql(_OVERALL_IN, "cv_id, fold, label")}) a group by cv_id
) o on c.cv_id = o.cv_id
"""

# Mean weighted log loss per run and fold.
WEIGHTED_BCE_SQL = f"""
select p.cv_id, p.fold, count(*) as n,
  avg(cast(w.pos_weight as double) * p.target * (greatest(-p.logit, 0) + ln(1 + exp(-abs(p.logit))))
      + (1 - p.target) * (greatest(p.logit, 0) + ln(1 + exp(-abs(p.logit))))) as loss
from ({OOF_PROBS_SQL}) p join ({POSITIVE_WEIGHTS_SQL}) w on p.label = w.label
where p.logit is not null and not {is_nan('p.logit')}
group by p.cv_id, p.fold
"""

_SHARES = f"""
select cv_id, modality, label, target, prob from (
  select p.*, unnest([u.modality, '__all__']) as modality from ({OOF_PROBS_SQL}) p join ({USABLE_LABELS_SQL}) u using (series_uid)
) where target in (0, 1) and not isnan(prob)
"""

# AUC with 95% confidence limits per run, scan type and label, from all pairs of a positive and a negative.
AUC_CONFIDENCE_SQL = f"""
with rows as (select row_number() over () as id, * from ({_SHARES})),
pairs as (
  select p.cv_id, p.modality, p.label, p.id as pos, n.id as neg,
    case when p.prob > n.prob then 1.0 when p.prob = n.prob then 0.5 else 0.0 end as won
  from rows p join rows n using (cv_id, modality, label) where p.target = 1 and n.target = 0),
v as (select cv_id, modality, label, var_samp(v) / count(*) as e from (
  select cv_id, modality, label, pos, avg(won) as v from pairs group by all) group by all having count(*) > 1),
w as (select cv_id, modality, label, var_samp(w) / count(*) as e from (
  select cv_id, modality, label, neg, avg(won) as w from pairs group by all) group by all having count(*) > 1),
auc as (select cv_id, modality, label, avg(won) as auc from pairs group by all),
n as (select cv_id, modality, label, count(*) filter (target = 1) as n_pos, count(*) filter (target = 0) as n_neg from rows group by all)
select cv_id, modality, label, n_pos, n_neg, coalesce(auc, cast('NaN' as double)) as auc,
  coalesce(case when v.e is null or w.e is null then null else greatest(auc - 1.96 * sqrt(v.e + w.e), 0) end, cast('NaN' as double)) as ci_low,
  coalesce(case when v.e is null or w.e is null then null else least(auc + 1.96 * sqrt(v.e + w.e), 1) end, cast('NaN' as double)) as ci_high
from n left join auc using (cv_id, modality, label) left join v using (cv_id, modality, label) left join w using (cv_id, modality, label)
"""

SQL = {
    "auc_confidence": AUC_CONFIDENCE_SQL,
    "sigmoid_probs": OOF_PROBS_SQL,
    "per_label_auc": PER_LABEL_AUC_SQL,
    "macro_auc": MACRO_AUC_SQL,
    "oof_auc": OOF_AUC_SQL,
    "fold_summary": FOLD_SUMMARY_SQL,
    "weighted_bce": WEIGHTED_BCE_SQL,
}
