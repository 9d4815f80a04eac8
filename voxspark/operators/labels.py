"""Label-table operators: usable rows, long form, left/right mirror, class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxspark.catalog import LABEL_COLUMNS, MISSING_TOKENS
from voxspark.functions.columns import strip_ws
from voxspark.operators.counts import side_by_side

_OTHER = ("patient_age", "patient_sex", "modality", "labeled_at")


def _prepared(raw: DataFrame, label_cols=LABEL_COLUMNS) -> DataFrame:
    uid = strip_ws(F.col("series_uid"))
    return raw.select(
        F.when(uid.isin(*MISSING_TOKENS), None).otherwise(uid).alias("series_uid"),
        *[F.col(c) for c in label_cols],
        *[F.col(c) for c in _OTHER],
    )


def _labels_known(label_cols=LABEL_COLUMNS):
    cond = F.lit(True)
    for c in label_cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def clean_labels(raw: DataFrame, label_cols=LABEL_COLUMNS) -> DataFrame:
    """Usable label rows: one per series with a present id and all labels known.

    Ids are stripped of surrounding white space, and missing-value tokens count
    as no id. Rows with a null or NaN label are dropped. When an id still has
    several rows, the latest ``labeled_at`` wins; if the latest rows disagree on
    the labels, the id is dropped. Repeated rows need no separate pass: they
    neither change the latest time nor the set of label vectors.

    One aggregation by ``series_uid`` built from partial aggregates only
    (``max_by`` and ``max`` of structs), so rows of an id that repeats very
    often are combined on the map side before the shuffle. The label vectors at
    the latest time agree exactly when their largest and smallest vectors are
    equal; the smallest is the largest of the negated vectors.
    """
    df = _prepared(raw, label_cols).filter(F.col("series_uid").isNotNull() & _labels_known(label_cols))
    vec = F.array(*[F.col(c) for c in label_cols])
    # Latest row first; among equal times, present values before nulls.
    key = F.struct("labeled_at", "patient_age", "patient_sex", "modality")
    g = df.groupBy("series_uid").agg(
        F.max_by(F.struct(*label_cols, *_OTHER), key).alias("_row"),
        F.max(F.struct(F.col("labeled_at").alias("t"), vec.alias("v"))).alias("_hi"),
        F.max(F.struct(F.col("labeled_at").alias("t"),
                       F.transform(vec, lambda x: F.lit(0.0) - x).alias("v"))).alias("_lo"),
    )
    agree = F.col("_hi.v") == F.transform(F.col("_lo.v"), lambda x: F.lit(0.0) - x)
    return g.filter(agree).select("series_uid", *[F.col(f"_row.{c}").alias(c) for c in (*label_cols, *_OTHER)])


def clean_labels_report(raw: DataFrame, label_cols=LABEL_COLUMNS) -> DataFrame:
    """Counts of label rows dropped by cause, in one aggregate over the raw table."""
    df = _prepared(raw, label_cols)
    no_id = F.col("series_uid").isNull()
    known = _labels_known(label_cols)
    counts = df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(no_id).alias("dropped_no_id"),
        F.count_if(~no_id & ~known).alias("dropped_missing_label"),
    )
    kept = clean_labels(raw, label_cols).agg(F.count(F.lit(1)).alias("rows_out"))
    return side_by_side(counts, kept).withColumn(
        "dropped_repeat_or_conflict",
        F.col("rows_in") - F.col("dropped_no_id") - F.col("dropped_missing_label") - F.col("rows_out"),
    )


def labels_long(usable: DataFrame, catalog: list[tuple[int, str, str | None]]) -> DataFrame:
    """One row per (series, label) in catalogue order: series_uid, label_idx, label, y.

    ``catalog`` is the 14-row (label_idx, column_name, mirror_column) list.
    Built as a narrow ``inline`` of a literal-keyed array, no shuffle.
    """
    items = F.array(*[
        F.struct(F.lit(idx).cast("int").alias("label_idx"), F.lit(name).alias("label"),
                 F.col(name).cast("double").alias("y"))
        for idx, name, _ in catalog
    ])
    return usable.select("series_uid", F.inline(items))


def mirror_partners(catalog: list[tuple[int, str, str | None]]) -> dict[str, str]:
    """Partner of every paired label; a pair named on either of its two rows counts both ways."""
    partner: dict[str, str] = {}
    for _, name, mirror in catalog:
        if not mirror:
            continue
        for a, b in ((name, mirror), (mirror, name)):
            if partner.setdefault(a, b) != b:
                raise ValueError(f"label {a} has two mirror partners")
    return partner


def swap_lr_labels(usable: DataFrame, catalog: list[tuple[int, str, str | None]],
                   flag: str | None = None) -> DataFrame:
    """Swap every left label with its right partner (only where ``flag`` is true, if given).

    Returns series_uid and the label columns in catalogue order. Swapping twice
    gives the input back.
    """
    partner = mirror_partners(catalog)
    cols = [F.col("series_uid")]
    for _, name, _ in catalog:
        mirror = partner.get(name)
        if mirror:
            val = F.col(mirror) if flag is None else F.when(F.col(flag), F.col(mirror)).otherwise(F.col(name))
        else:
            val = F.col(name)
        cols.append(val.alias(name))
    return usable.select(*cols)


def pos_weights(usable: DataFrame, catalog: list[tuple[int, str, str | None]],
                lo: float = 1.0, hi: float = 20.0) -> DataFrame:
    """Positive-class weight per label: (1 - m) / (m + 1e-6) clipped to [lo, hi], as float.

    ``m`` is the label's mean over the usable rows. One global aggregate with
    partial aggregation per task, then 14 rows.
    """
    means = usable.agg(*[F.avg(F.col(name)).alias(name) for _, name, _ in catalog])
    long = means.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("label"), F.lit(idx).cast("int").alias("label_idx"),
                 F.col(name).alias("prevalence"))
        for idx, name, _ in catalog
    ])))
    m = F.col("prevalence")
    w = F.least(F.greatest((F.lit(1.0) - m) / (m + F.lit(1e-6)), F.lit(lo)), F.lit(hi))
    return long.withColumn("pos_weight", w.cast("float"))
