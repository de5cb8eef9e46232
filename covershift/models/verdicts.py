"""Predict the probability that a flagged transition is a mapping error from past verdicts."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covershift.functions.area import sum_or_zero
from covershift.functions.labels import INVALID
from covershift.functions.text import normalize_verdict
from covershift.operators.legend import Legend
from covershift.schemas import DELIVERY_KEYS, NEW_EDITION
from covershift.session import materialize

ITEM_KEYS = [*DELIVERY_KEYS, "code"]
FEATURES = [
    "log_pixels",
    "log_class_share",
    "log_ruled_pixels",
    "n_ruled_codes",
    "is_invalid",
    "is_new_edition",
]


def flag_features(rows: DataFrame, legend: Legend) -> DataFrame:
    """Compute ``pixels`` and ``FEATURES`` for each rule-flagged code in each delivery.

    Errors tend to be large relative to their source class and to co-occur with other flagged
    transitions on the same tile. No feature depends on a verdict, which avoids label leakage.
    """
    codes = legend.codes.join(
        legend.ruled_codes.select("code", "severity"), "code", "left"
    )
    is_flagged = F.col("severity").isNotNull()
    pixels = F.col("pixels")
    # Aggregate a delivery's unflagged codes into one row, preserving their area per source class.
    keys = [
        F.when(is_flagged, F.col(name)).alias(name)
        for name in ("code", "from_ord", "severity")
    ]
    areas = {
        f"class_{position}": F.sum(
            F.when(F.col("from_ord") == position, F.col("pixel_count"))
        )
        for position in range(1, len(legend.axis) + 1)
    }
    delivery_window = Window.partitionBy(*DELIVERY_KEYS)
    class_areas = F.array(*[F.sum(name).over(delivery_window) for name in areas])
    features = [
        F.ln(pixels),
        F.ln(pixels / F.try_element_at(class_areas, "from_ord")),
        F.ln(F.sum(F.when(is_flagged, pixels)).over(delivery_window)),
        F.count("severity").over(delivery_window),
        F.col("severity") == INVALID,
        F.col("edition") == NEW_EDITION,
    ]
    return (
        rows.where(F.col("pixel_count") > 0)
        .join(legend.for_join(codes), "code")
        .groupBy(*DELIVERY_KEYS, *keys)
        .agg(
            F.sum("pixel_count").alias("pixels"),
            *[a.alias(name) for name, a in areas.items()],
        )
        .select(
            *ITEM_KEYS,
            "pixels",
            *[
                f.cast("double").alias(name)
                for name, f in zip(FEATURES, features, strict=True)
            ],
        )
        .where(F.col("code").isNotNull())
    )


def verdict_labels(
    reviews: DataFrame, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Count reviews as ``weight`` per item and ``label`` (1 for error, 0 for real).

    Only reviews between ``since`` (inclusive) and ``until`` (exclusive) are counted.
    """
    if since:
        reviews = reviews.where(F.col("reviewed_at") >= since)
    if until:
        reviews = reviews.where(F.col("reviewed_at") < until)
    return (
        reviews.where(normalize_verdict().isin("error", "real"))
        .groupBy(
            *ITEM_KEYS, (normalize_verdict() == "error").cast("double").alias("label")
        )
        .agg(F.count("*").cast("double").alias("weight"))
    )


def fit_verdict_model(features: DataFrame, labels: DataFrame) -> PipelineModel:
    """Fit a lightly regularised logistic regression. With no labels, it predicts 0.5."""
    # Two low-weight synthetic examples keep the fit well defined when a class has no labels.
    prior = features.sparkSession.range(2, numPartitions=1).select(
        *[F.lit(0.0).alias(name) for name in FEATURES],
        F.col("id").cast("double").alias("label"),
        F.lit(0.01).alias("weight"),
    )
    examples = (
        features.join(labels, ITEM_KEYS).select(*prior.columns).unionByName(prior)
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=0.01, maxIter=30, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(materialize(examples))


def score_flags(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each item's ``pixels`` and predicted error probability (``p_error``)."""
    p_error = vector_to_array(F.col("probability"))[1].alias("p_error")
    return model.transform(features).select(*ITEM_KEYS, "pixels", p_error)


def evaluate_model(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with label counts (``n_errors``, ``n_real``), ``brier_score`` and ``roc_auc``.

    ``roc_auc`` is null unless both classes are present.
    """
    weight, label = F.col("weight"), F.col("label")
    scored = materialize(
        scores.join(labels, ITEM_KEYS).select("p_error", label, weight)
    )
    squared_error = F.sum(weight * (F.col("p_error") - label) ** 2)
    metrics = scored.agg(
        sum_or_zero(weight * label).cast("bigint").alias("n_errors"),
        sum_or_zero(weight * (1 - label)).cast("bigint").alias("n_real"),
        F.try_divide(squared_error, F.sum(weight)).alias("brier_score"),
    )
    counts = metrics.first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="p_error", weightCol="weight"
    )
    roc_auc = evaluator.evaluate(scored) if counts.n_errors and counts.n_real else None
    return metrics.withColumn("roc_auc", F.lit(roc_auc).cast("double"))
