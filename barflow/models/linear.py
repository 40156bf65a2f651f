"""Fit many logistic regressions on standardized features in a few shared passes over the data.

The features are strongly collinear, so MLlib's L-BFGS scans the table about fifty times per model,
and walk-forward validation needs a model for every fold and penalty. Here all models share about
five scans and converge to the same optimum.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode

from barflow.functions.scores import sigmoid
from barflow.models.newton import (
    Coefficients,
    build_design_matrix,
    inverse_std,
    compute_loss_terms,
    minimize,
)
from barflow.sources.workspace import create_small_df
from barflow.sources.writers import write_table

DEFAULT_PENALTY = 0.01

_MODEL_SCHEMA = (
    "features array<string>, means array<double>, scales array<double>, weights array<double>, "
    "intercept double, train_rows bigint"
)


@dataclass(frozen=True)
class LinearModel:
    """A logistic model with log-odds ``intercept + sum(weight * (feature - mean) * scale)``."""

    features: Sequence[str]
    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    intercept: float
    train_rows: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model, with its scaling and ordered feature names, as a single-row table."""
        vectors = (
            vector.tolist() for vector in (self.means, self.scales, self.weights)
        )
        row = (list(self.features), *vectors, self.intercept, self.train_rows)
        write_table(create_small_df(spark, [row], _MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by :meth:`save`."""
        features, *vectors, intercept, train_rows = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        return cls(features, *map(np.array, vectors), intercept, train_rows)

    def contributions(self) -> dict[str, Column]:
        """Return each feature's contribution to the score, which is zero at its training mean."""
        return {name: expr(term) for name, term in zip(self.features, self._terms())}

    def score(self) -> Column:
        """Return the log-odds of class 1."""
        return expr(" + ".join(self._terms())) + self.intercept

    def probability(self) -> Column:
        """Return the probability of class 1."""
        return sigmoid(self.score())

    def unscaled(self) -> tuple[float, list[float]]:
        """Return the equivalent intercept and slopes for unstandardized features."""
        slopes = self.weights * self.scales
        return self.intercept - float(slopes @ self.means), slopes.tolist()

    def _terms(self) -> list[str]:
        params = zip(
            self.features, self.means.tolist(), (self.weights * self.scales).tolist()
        )
        return [
            f"(`{name}` - ({mean!r}D)) * ({slope!r}D)" for name, mean, slope in params
        ]


def fit_logistic_grid(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    subsets: Mapping[Hashable, Column],
    penalties: Sequence[float],
) -> dict[tuple[Hashable, float], LinearModel]:
    """Fit one model per subset of ``df`` and penalty, skipping subsets that lack either class.

    Each model minimizes the mean log loss plus ``penalty / 2`` times the sum of squared weights, on
    features standardized within its subset. ``df`` is scanned several times; materialize it first.
    """
    feature_sets = {"all": {name: index for index, name in enumerate(features)}}
    models = fit_logistic_sets(
        df, array(*features), feature_sets, label, subsets, penalties
    )
    return {(subset, penalty): model for (_, subset, penalty), model in models.items()}


def fit_logistic_sets(
    df: DataFrame,
    values: Column,
    feature_sets: Mapping[Hashable, Mapping[str, int]],
    label: Column,
    subsets: Mapping[Hashable, Column],
    penalties: Sequence[float],
) -> dict[tuple[Hashable, Hashable, float], LinearModel]:
    """Like :func:`fit_logistic_grid` for several feature sets, keyed by set, subset and penalty.

    Each set maps its feature names to their indices in the array column ``values``.
    """
    set_names = list(feature_sets)
    subset_names = list(subsets)
    train_df = df.select(
        values.alias("values"),
        label.cast("double").alias("label"),
        array(*subsets.values()).alias("member"),
    )
    scaling_stats = _compute_scaling_stats(train_df)
    design_specs = {}
    ridge_penalties = {}
    for set_index, features in enumerate(feature_sets.values()):
        indices = list(features.values())
        penalty_mask = np.array([0.0] + [1.0] * len(indices))
        for subset_index, (count, means, scales) in scaling_stats.items():
            design_specs[set_index, subset_index] = (
                indices,
                means[indices],
                scales[indices],
            )
            for penalty in penalties:
                ridge_penalties[set_index, subset_index, penalty] = (
                    count * penalty * penalty_mask
                )
    solutions = minimize(
        lambda candidates: _aggregate_loss_terms(train_df, design_specs, candidates),
        ridge_penalties,
    )
    return {
        (set_names[set_index], subset_names[subset_index], penalty): LinearModel(
            list(feature_sets[set_names[set_index]]),
            *design_specs[set_index, subset_index][1:],
            weights=coefficients[1:],
            intercept=float(coefficients[0]),
            train_rows=scaling_stats[subset_index][0],
        )
        for (set_index, subset_index, penalty), coefficients in sorted(
            solutions.items()
        )
    }


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    penalty: float = DEFAULT_PENALTY,
) -> LinearModel | None:
    """Fit a single model on all of ``df`` using :func:`fit_logistic_grid`."""
    models = fit_logistic_grid(df, features, label, {"all": lit(True)}, [penalty])
    return models.get(("all", penalty))


def _compute_scaling_stats(
    train_df: DataFrame,
) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Return the row count, feature means and scale factors of each subset with both classes."""
    exploded_df = train_df.select(
        array_to_vector("values").alias("vector"), "label", posexplode("member")
    ).filter("col")
    summary = Summarizer.metrics("count", "mean", "std").summary(col("vector"))
    stats_df = exploded_df.groupBy("pos").agg(summary, F.min("label") < F.max("label"))
    return {
        index: (
            stats["count"],
            stats["mean"].toArray(),
            inverse_std(stats["std"].toArray()),
        )
        for index, stats, has_both_classes in stats_df.collect()
        if has_both_classes
    }


def _aggregate_loss_terms(
    train_df: DataFrame,
    design_specs: Mapping[tuple[int, int], tuple],
    coefficients: Coefficients,
) -> Coefficients:
    """Sum the loss terms of all models in one pass, within each partition and then across them.

    ``design_specs`` holds the feature indices, means and scales, keyed by feature set and subset.
    """
    model_keys = list(coefficients)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in filter(len, batches):
            values, subset_masks = (
                batch[name]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), -1)
                for name in ("values", "member")
            )
            for design_key in {model_key[:2] for model_key in model_keys}:
                (indices, means, scales), row_mask = (
                    design_specs[design_key],
                    subset_masks[:, design_key[1]],
                )
                design_matrix = build_design_matrix(
                    values[row_mask][:, indices], means, scales
                )
                labels = batch["label"].to_numpy()[row_mask]
                for model_index, model_key in enumerate(model_keys):
                    if model_key[:2] == design_key:
                        terms = compute_loss_terms(
                            design_matrix, labels, coefficients[model_key]
                        )
                        totals[model_index] = totals.get(model_index, 0) + terms
        if totals:
            yield pa.record_batch(
                {"number": list(totals), "terms": list(totals.values())}
            )

    partial_sums_df = train_df.mapInArrow(
        sum_partition, "number bigint, terms array<double>"
    )
    totals_df = partial_sums_df.groupBy("number").agg(
        Summarizer.sum(array_to_vector("terms"))
    )
    return {
        model_keys[model_index]: terms.toArray()
        for model_index, terms in totals_df.collect()
    }
