"""Pairwise correlations for detecting redundant features and label leakage.

Hundreds of ``corr`` aggregates exceed code generation limits, and MLlib's correlation matrix needs
a cached table and three passes. Here each partition is reduced to a co-moment matrix in one pass.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from barflow.sources.workspace import create_small_df

_PAIR_KEYS = ["variable_a", "variable_b"]
_PAIR_SCHEMA = "variable_a string, variable_b string"
_MOMENT_SCHEMA = (
    "n bigint, mean_a double, mean_b double, aa double, bb double, ab double"
)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of non-null columns; null if one is constant."""
    names = sorted(columns)
    pair_window = Window.partitionBy(*_PAIR_KEYS)

    def overall_mean(side: str) -> Column:
        return F.sum(col("n") * col(f"mean_{side}")).over(pair_window) / F.sum(
            "n"
        ).over(pair_window)

    def co_moment(x: str, y: str) -> Column:
        """Sum the within-partition and between-partition co-moments."""
        return expr(f"sum({x}{y} + n * offset_{x} * offset_{y})")

    def has_variance(side: str) -> Column:
        return expr(f"max({side}{side}) > 0 OR min(mean_{side}) < max(mean_{side})")

    offsets = {
        f"offset_{side}": col(f"mean_{side}") - overall_mean(side) for side in "ab"
    }
    pearson = try_divide(
        co_moment("a", "b"), sqrt(co_moment("a", "a") * co_moment("b", "b"))
    )
    clamped = greatest(lit(-1.0), least(lit(1.0), pearson))
    correlations = (
        _compute_partition_moments(df, names)
        .withColumns(offsets)
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.sum("n").alias("row_count"),
            when(has_variance("a") & has_variance("b"), clamped).alias("correlation"),
        )
    )
    all_pairs = create_small_df(df.sparkSession, combinations(names, 2), _PAIR_SCHEMA)
    return all_pairs.join(correlations, _PAIR_KEYS, "left").fillna(0, ["row_count"])


def _compute_partition_moments(df: DataFrame, names: Sequence[str]) -> DataFrame:
    a, b = np.triu_indices(len(names), 1)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Shift by the first row to keep the sums small, and exactly zero for a constant column.
        origin, count, sums, products = None, 0, 0, 0
        for batch in filter(len, batches):
            values = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
            origin = values[0] if origin is None else origin
            shifted = values - origin
            count = count + len(batch)
            sums = sums + shifted.sum(axis=0)
            products = products + shifted.T @ shifted
        if count:
            means = origin + sums / count
            moments = products - np.outer(sums, sums) / count
            yield pa.record_batch(
                {
                    "variable_a": np.take(names, a),
                    "variable_b": np.take(names, b),
                    "n": np.full(len(a), count),
                    "mean_a": means[a],
                    "mean_b": means[b],
                    "aa": moments[a, a],
                    "bb": moments[b, b],
                    "ab": moments[a, b],
                }
            )

    vectors = df.select(array(*names).cast("array<double>").alias("values"))
    return vectors.mapInArrow(reduce_partition, f"{_PAIR_SCHEMA}, {_MOMENT_SCHEMA}")
