"""Anomaly scoring of deliveries by Mahalanobis distance from their edition's mean."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covershift.operators.legend import Legend, is_change
from covershift.operators.skew import broadcast_if_small
from covershift.operators.transitions import pair_pixels
from covershift.schemas import DELIVERY_KEYS, CLASS_PAIR_KEYS

FEATURES = ["log_counted", "log_changed", "log_largest_pair", "log_n_pairs"]
# Covariance eigenvalues below this threshold are floating-point summation noise.
_SINGULARITY_THRESHOLD = 1e-11


def tile_features(rows: DataFrame, legend: Legend) -> DataFrame:
    """Compute ``changed_pixels`` and ``FEATURES`` for each delivery with changed pixels."""
    # Unchanged area needs no class breakdown, so it is shuffled as a single row per delivery.
    codes = legend.codes.withColumns(
        {name: F.when(is_change(), F.col(name)) for name in CLASS_PAIR_KEYS}
    )
    changed = F.when(is_change(), F.col("pixels"))
    measures = [F.sum("pixels"), F.sum(changed), F.max(changed), F.count(changed)]
    return (
        pair_pixels(rows, codes, DELIVERY_KEYS)
        .groupBy(*DELIVERY_KEYS)
        .agg(
            F.sum(changed).alias("changed_pixels"),
            *[
                F.ln(measure).alias(name)
                for name, measure in zip(FEATURES, measures, strict=True)
            ],
        )
        .where(F.col("changed_pixels") > 0)
    )


def fit_moments(features: DataFrame) -> DataFrame:
    """Compute the feature ``mean`` vector and population ``covariance`` matrix per edition."""
    covariance = [
        F.array(*[F.covar_pop(*sorted((a, b))) for b in FEATURES]) for a in FEATURES
    ]
    return features.groupBy("edition").agg(
        F.count("*").alias("n_deliveries"),
        F.lit(FEATURES).alias("features"),
        F.array(*map(F.avg, FEATURES)).alias("mean"),
        F.array(*covariance).alias("covariance"),
    )


def _invert_covariances(covariances: pd.Series) -> pd.Series:
    def invert(rows: np.ndarray) -> np.ndarray | None:
        matrix = np.stack(rows)
        return (
            np.linalg.inv(matrix).ravel()
            if np.linalg.eigvalsh(matrix)[0] > _SINGULARITY_THRESHOLD
            else None
        )

    return covariances.map(invert)


def anomaly_scores(features: DataFrame, moments: DataFrame) -> DataFrame:
    """Score each delivery by squared Mahalanobis distance; null if the covariance is singular."""
    invert_udf = F.pandas_udf(_invert_covariances, "array<double>")
    models = moments.select(
        "edition", "mean", invert_udf("covariance").alias("precision")
    )
    deviations = [F.col(name) - F.col("mean")[i] for i, name in enumerate(FEATURES)]
    products = [a * b for a in deviations for b in deviations]
    score = sum(F.col("precision")[i] * product for i, product in enumerate(products))
    return features.join(broadcast_if_small(models), "edition").select(
        *DELIVERY_KEYS, "changed_pixels", score.alias("score")
    )
