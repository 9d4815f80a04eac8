"""Class-weighted per-label linear classifiers on pooled volume features.

One logistic model per label, with rows of the positive class weighted by the
label's positive weight (the same weighting as a positive-weighted log loss).
All labels are fitted together by ``voxspark.operators.logistic``: one Spark
aggregation per Newton iteration for every label at once, instead of one
optimiser (and its many small jobs) per label. Scoring does not run one pass per
label either: the fitted coefficients (labels x features numbers) form a literal
table that is exploded per row, so every label is scored in one narrow pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.functions.columns import sigmoid
from voxspark.operators.logistic import fit_logistic


def model_features(features: F.Column) -> F.Column:
    """Features as the models see them: an empty block (NaN mean) counts as 0.

    A partial cached volume has no voxels in its last depth blocks; 0 is the
    value that padding gives to a region outside the volume.
    """
    return F.transform(features, lambda x: F.when(F.isnan(x) | x.isNull(), F.lit(0.0)).otherwise(x))


def long_training_rows(train: DataFrame, label_cols: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """(keep..., x, label, y) per training row and label: a narrow ``inline``, no shuffle."""
    items = F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("y")) for c in label_cols])
    return train.select(*keep, model_features(F.col("features")).alias("x"), F.inline(items))


def fit_multilabel(train: DataFrame, label_cols: list[str], weights: dict[str, float],
                   reg: float = 0.01, max_iter: int = 100, model_dir: str | None = None) -> list[dict]:
    """Fit one weighted logistic model per label on ``features`` (array<double>).

    ``train`` has series_uid, features and one column per label. A label with a
    single class (or no row) is not fitted. Returns one dict per label, in
    ``label_cols`` order, with label, fitted, n_train, n_pos, pos_weight, coef,
    intercept and history (objective per iteration). With ``model_dir`` the
    coefficients are saved there as a table partitioned by label.
    """
    spark = train.sparkSession
    fits = fit_logistic(spark, long_training_rows(train, label_cols), ["label"],
                        {(c,): float(weights[c]) for c in label_cols}, reg=reg, max_iter=max_iter)
    n_train = train.count() if len(fits) < len(label_cols) else None
    models = []
    for c in label_cols:
        m = fits.get((c,))
        if m is None:
            m = {"fitted": False, "n_train": n_train, "n_pos": 0, "coef": None, "intercept": None, "history": []}
        models.append({"label": c, **m, "pos_weight": float(weights[c])})
    if model_dir:
        save_models(spark, models, model_dir)
    return models


def save_models(spark: SparkSession, models: list[dict], path: str) -> None:
    """Write fitted coefficients, intercept and positive weight, partitioned by label."""
    rows = [(m["label"], m["coef"], m["intercept"], m["pos_weight"]) for m in models if m["fitted"]]
    (spark.createDataFrame(rows, "label string, coef array<double>, intercept double, pos_weight double")
     .write.mode("errorifexists").partitionBy("label").parquet(path))


def load_models(spark: SparkSession, path: str) -> list[dict]:
    """The models that ``save_models`` wrote, ready for ``score_multilabel``."""
    rows = spark.read.schema("coef array<double>, intercept double, pos_weight double, label string").parquet(path).orderBy("label").collect()
    return [{**r.asDict(), "fitted": True} for r in rows]


def score_multilabel(features: DataFrame, models: list[dict]) -> DataFrame:
    """series_uid, label, logit, prob for every row and fitted label, in one pass."""
    fitted = [m for m in models if m["fitted"]]
    if not fitted:
        return features.select("series_uid", F.lit(None).cast("string").alias("label"),
                               F.lit(None).cast("double").alias("logit"),
                               F.lit(None).cast("double").alias("prob")).limit(0)
    heads = F.array(*[F.struct(F.lit(m["label"]).alias("label"),
                               F.array(*[F.lit(c) for c in m["coef"]]).alias("coef"),
                               F.lit(m["intercept"]).alias("b")) for m in fitted])
    s = features.select("series_uid", model_features(F.col("features")).alias("features"), F.explode(heads).alias("h"))
    logit = F.aggregate(F.zip_with("features", "h.coef", lambda x, c: x * c), F.col("h.b"), lambda a, v: a + v)
    return s.select("series_uid", F.col("h.label").alias("label"), logit.alias("logit")).withColumn(
        "prob", sigmoid(F.col("logit")))


def models_table(spark: SparkSession, models: list[dict]) -> DataFrame:
    """The per-label fit summary as a DataFrame (14 rows)."""
    rows = [(m["label"], m["fitted"], m["n_train"], m["n_pos"], m["pos_weight"]) for m in models]
    return spark.createDataFrame(rows, "label string, fitted boolean, n_train bigint, n_pos bigint, pos_weight float")
