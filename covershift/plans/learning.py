"""Machine learning jobs that fit models to the deliveries to help prioritize reviews."""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covershift.models import (
    anomalies,
    clusters,
    cooccurrence,
    peers,
    profiles,
    verdicts,
)
from covershift.models.edition_bias import edition_bias
from covershift.operators.skew import broadcast_if_small
from covershift.plans.inputs import Inputs
from covershift.plans.outputs import Outputs
from covershift.session import materialize

TRAINING_CUTOFF = datetime(2024, 6, 1, tzinfo=UTC)

log = logging.getLogger(__name__)


def flag_verdict_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the probability that each flagged transition is a mapping error.

    The model is trained on the verdicts before ``cutoff``, saved, and reloaded for scoring. Its
    evaluation metrics on the later verdicts are logged and appended to ``verdict_model_quality``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    reviews = inputs["flag_reviews"]
    features = materialize(verdicts.flag_features(inputs["rat_rows"], inputs.legend))
    path = f"{outputs.folder}/verdict_models/{uuid.uuid4().hex}"
    verdicts.fit_verdict_model(
        features, verdicts.verdict_labels(reviews, until=cutoff)
    ).save(path)
    scores = verdicts.score_flags(features, PipelineModel.load(path))
    metrics = verdicts.evaluate_model(
        scores, verdicts.verdict_labels(reviews, since=cutoff)
    )
    history = outputs["verdict_model_quality"].append(
        metrics.withColumn("model_path", F.lit(path))
    )
    log.info(
        "On later verdicts: %s",
        history.read().where(F.col("model_path") == path).first(),
    )
    return scores


def county_change_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group counties into five clusters by change profile, and store each cluster's mean profile."""
    inputs = Inputs(spark, data_dir)
    county_profiles = profiles.change_profiles(inputs["rat_rows"], inputs.legend)
    clustered = clusters.cluster_profiles(county_profiles)
    means = broadcast_if_small(clusters.cluster_means(clustered))
    labelled = clusters.labelled_means(means, inputs.legend.axis)
    Outputs(spark, out_dir)["cluster_means"].overwrite(labelled)
    return clusters.cluster_distances(clustered, means)


def tile_anomaly_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each edition's baseline tile statistics, and score every delivery against them."""
    inputs = Inputs(spark, data_dir)
    features = materialize(anomalies.tile_features(inputs["rat_rows"], inputs.legend))
    moments = Outputs(spark, out_dir)["tile_moments"].overwrite(
        anomalies.fit_moments(features)
    )
    return anomalies.anomaly_scores(features, moments.read())


def similar_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each county's five nearest neighbours by class mix, as peers for comparing matrices."""
    inputs = Inputs(spark, data_dir)
    return peers.nearest_counties(
        profiles.class_mixes(inputs["rat_rows"], inputs.legend)
    )


def edition_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model how each transition's per-tile area scales from the old edition to the new one."""
    inputs = Inputs(spark, data_dir)
    return edition_bias(inputs["rat_rows"], inputs.legend)


def flag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of flagged transitions that often co-occur on a tile and may have a common cause."""
    inputs = Inputs(spark, data_dir)
    return cooccurrence.flag_cooccurrence(inputs["rat_rows"], inputs.legend)
