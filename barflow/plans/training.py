"""Queries that train direction models and evaluate them on out-of-time data."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barflow.jobs import training
from barflow.jobs.experiments import run_experiments
from barflow.models import direction
from barflow.models.linear import fit_logistic
from barflow.operators.folds import assign_folds, quarterly_folds
from barflow.plans.defaults import MID_YEAR, REVIEW_YEAR
from barflow.sources.readers import load, load_all
from barflow.sources.schemas import FEATURE_CONFIGS, LABELED_BARS
from barflow.sources.workspace import resolve_output_folder, materialize
from barflow.sources.writers import write_table
from barflow.spec import DEFAULT_SPEC


def walk_forward_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REVIEW_YEAR,
) -> DataFrame:
    """Write the train/test row assignments for each quarterly fold."""
    splits_df = assign_folds(load(spark, data_dir, LABELED_BARS), quarterly_folds(year))
    path = f"{resolve_output_folder(spark, output_dir)}/fold_assignments"
    return write_table(splits_df, path, partition_by=["fold_start"])


def direction_model_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: dt.date = MID_YEAR,
) -> DataFrame:
    """Train and save one logistic regression model for all symbols, and score the test period."""
    labeled_df = load(spark, data_dir, LABELED_BARS)
    return training.train_logistic(
        labeled_df, resolve_output_folder(spark, output_dir), split
    )


def direction_model_boosted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: dt.date = MID_YEAR,
) -> DataFrame:
    """Train and save one boosted tree model for all symbols, and score the test period."""
    labeled_df = load(spark, data_dir, LABELED_BARS)
    return training.train_boosted(
        labeled_df, resolve_output_folder(spark, output_dir), split
    )


def per_symbol_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: dt.date = MID_YEAR,
) -> DataFrame:
    """Train and save one model per symbol, and score its test period."""
    labeled_df = load(spark, data_dir, LABELED_BARS)
    return training.train_per_symbol(
        labeled_df, resolve_output_folder(spark, output_dir), split
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REVIEW_YEAR,
) -> DataFrame:
    """Retrain on the data available at the start of each quarter, and predict that quarter."""
    labeled_df = load(spark, data_dir, LABELED_BARS)
    return training.backtest(
        labeled_df, resolve_output_folder(spark, output_dir), quarterly_folds(year)
    )


def model_tuning(
    spark: SparkSession, data_dir: str, year: int = REVIEW_YEAR
) -> DataFrame:
    """Tune the logistic model's regularization penalty using walk-forward validation."""
    examples_df = materialize(
        direction.build_examples(load(spark, data_dir, LABELED_BARS))
    )
    return direction.tune_penalty(
        examples_df, DEFAULT_SPEC.names, quarterly_folds(year)
    )


def feature_set_experiments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REVIEW_YEAR,
) -> DataFrame:
    """Run walk-forward validation for each saved feature config on the same rows, and keep the best."""
    tables = load_all(spark, data_dir, LABELED_BARS, FEATURE_CONFIGS)
    return run_experiments(
        *tables, resolve_output_folder(spark, output_dir), quarterly_folds(year)
    )


def feature_importance(
    spark: SparkSession, data_dir: str, split: dt.date = MID_YEAR
) -> DataFrame:
    """Compute the logistic model's feature importance on the held-out test set."""
    examples_df = materialize(
        direction.build_examples(load(spark, data_dir, LABELED_BARS))
    )
    train_df, test_df = direction.split_train_test(examples_df, split)
    model = fit_logistic(train_df, DEFAULT_SPEC.names, col("target"))
    return direction.feature_importance(model, test_df)
