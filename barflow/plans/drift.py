"""Queries that monitor feature and prediction drift."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barflow.models.direction import drift_by_classifier
from barflow.operators import drift
from barflow.operators.correlations import compute_correlations
from barflow.operators.features import feature_matrix
from barflow.operators.predictions import standing_predictions
from barflow.operators.sketches import feature_deciles
from barflow.plans.defaults import MID_YEAR, YEAR_START
from barflow.sources.readers import load
from barflow.sources.schemas import LABELED_BARS, PREDICTIONS
from barflow.sources.workspace import resolve_output_folder, materialize
from barflow.sources.writers import write_table
from barflow.spec import DEFAULT_SPEC

_FEATURES = DEFAULT_SPEC.names


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations across all features and labels."""
    return compute_correlations(
        _load_feature_matrix(spark, data_dir), [*_FEATURES, "next_day_return", "target"]
    )


def feature_drift_psi(
    spark: SparkSession, data_dir: str, baseline_end: dt.date = YEAR_START
) -> DataFrame:
    """Compute each feature's monthly population stability index against the baseline period."""
    features_df = materialize(
        _load_feature_matrix(spark, data_dir).select("date", *_FEATURES)
    )
    return drift.feature_drift_psi(features_df, _FEATURES, baseline_end)


def feature_drift_ks(
    spark: SparkSession, data_dir: str, split: dt.date = MID_YEAR
) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov distance, training vs. current period."""
    features_df = materialize(
        _load_feature_matrix(spark, data_dir).select("date", *_FEATURES)
    )
    return drift.feature_drift_ks(features_df, _FEATURES, split)


def feature_baseline_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each feature's approximate deciles as a baseline for drift monitoring."""
    deciles_df = feature_deciles(_load_feature_matrix(spark, data_dir), _FEATURES)
    return write_table(
        deciles_df, f"{resolve_output_folder(spark, output_dir)}/feature_baseline"
    )


def drift_classifier(
    spark: SparkSession, data_dir: str, split: dt.date = MID_YEAR
) -> DataFrame:
    """Measure multivariate drift by how well a classifier separates current from training data."""
    return drift_by_classifier(_load_feature_matrix(spark, data_dir), _FEATURES, split)


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's monthly distribution of predicted probabilities to its first month."""
    return drift.prediction_drift(
        standing_predictions(load(spark, data_dir, PREDICTIONS))
    )


def _load_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_matrix(load(spark, data_dir, LABELED_BARS))
