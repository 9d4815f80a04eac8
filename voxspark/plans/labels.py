"""Label-table queries over a folder of tables: usable rows, long form, mirror, weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.catalog import LABEL_COLUMNS
from voxspark.operators import labels as ops
from voxspark.plans.common import label_catalog, long_labels, usable_labels
from voxspark.plans.sql import LABEL_LIST, LONG_LABELS_SQL, USABLE_LABELS_SQL
from voxspark.sources.tables import read_table

_MIRRORED = {
    "left_infraclinoid_ica": "right_infraclinoid_ica", "right_infraclinoid_ica": "left_infraclinoid_ica",
    "left_supraclinoid_ica": "right_supraclinoid_ica", "right_supraclinoid_ica": "left_supraclinoid_ica",
    "left_mca": "right_mca", "right_mca": "left_mca", "left_aca": "right_aca", "right_aca": "left_aca",
    "left_pcom": "right_pcom", "right_pcom": "left_pcom",
}

# Usable labels with every left label taking its right partner's value and vice versa.
MIRRORED_LABELS_SQL = "select series_uid, " + ", ".join(
    f"{_MIRRORED.get(c, c)} as {c}" for c in LABEL_COLUMNS) + f" from ({USABLE_LABELS_SQL}) u"

# Per label: prevalence over usable rows and the clipped positive weight.
POSITIVE_WEIGHTS_SQL = f"""
select c.column_name as label, c.label_idx, m.prevalence,
  cast(least(greatest((1 - m.prevalence) / (m.prevalence + 0.000001), 1.0), 20.0) as float) as pos_weight
from (unpivot (select {", ".join(f"avg({c}) as {c}" for c in LABEL_COLUMNS)} from ({USABLE_LABELS_SQL}) u)
      on {LABEL_LIST} into name label value prevalence) m
join label_catalog c on c.column_name = m.label
"""


def clean_labels(spark: SparkSession, root: str) -> DataFrame:
    """Usable label rows of ``series_labels``: one per series, id present, all 14 labels known."""
    return usable_labels(spark, root)


def clean_labels_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of label rows dropped by cause."""
    return ops.clean_labels_report(read_table(spark, root, "series_labels"))


def labels_long(spark: SparkSession, root: str) -> DataFrame:
    """Usable labels as one row per (series, label) in catalogue order."""
    return long_labels(spark, root)


def swap_lr_labels(spark: SparkSession, root: str) -> DataFrame:
    """Usable labels mirrored left to right (the five catalogue pairs swapped)."""
    return ops.swap_lr_labels(usable_labels(spark, root), label_catalog(spark, root))


def pos_weights(spark: SparkSession, root: str) -> DataFrame:
    """Positive-class weight per label from its prevalence over the usable rows."""
    return ops.pos_weights(usable_labels(spark, root), label_catalog(spark, root))


SQL = {
    "clean_labels": USABLE_LABELS_SQL,
    "labels_long": LONG_LABELS_SQL,
    "swap_lr_labels": MIRRORED_LABELS_SQL,
    "pos_weights": POSITIVE_WEIGHTS_SQL,
}
