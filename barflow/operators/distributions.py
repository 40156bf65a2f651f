"""Exact order statistics for many columns at once, without a global sort.

Input is in long format, as ``feature`` and ``value``. The first pass counts values in narrow,
order-preserving buckets, reducing them to a small histogram before any shuffle. The histogram
identifies the few candidate buckets, and the second pass sorts only those. In the worst case,
such as two nearly identical distributions, all buckets are sorted, each in blocks of bounded size.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exists,
    expr,
    floor,
    greatest,
    lit,
    log,
    posexplode,
    signum,
)

from barflow.functions.numeric import named
from barflow.functions.rolling import expanding_window
from barflow.operators.long_series import TASK_ROWS, running_totals
from barflow.sources.workspace import broadcast_if_small, materialize

# Buckets per factor of e in magnitude, and the magnitude below which they stop getting narrower.
# With these settings, the full range of doubles maps to fewer than 200,000 buckets.
_BUCKET_RESOLUTION = 128
_MIN_SCALE = 1e-4


def exact_quantiles(
    values: DataFrame, num_bins: int = 10, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Compute the exact quantiles of each feature.

    For each ``k`` below ``num_bins``, ``edge`` is the value at rank ceil(k * n / num_bins).
    """
    counts = {"n": count("*")}
    ranks = expr(
        f"transform(sequence(1, {num_bins - 1}), k -> (k * n_total - 1) DIV {num_bins} + 1)"
    )

    def contains_rank(rank: Column) -> Column:
        return (rank > col("n_so_far") - col("n")) & (rank <= col("n_so_far"))

    buckets = _build_histogram(values, counts).filter(exists(ranks, contains_rank))
    value_counts = _refine_buckets(values, counts, buckets, task_rows).filter(
        exists(ranks, contains_rank)
    )
    ranked = value_counts.select("*", posexplode(ranks).alias("index", "rank"))
    return ranked.filter(contains_rank(col("rank"))).select(
        "feature", (col("index") + 1).alias("k"), col("value").alias("edge")
    )


def compute_ks_distances(
    values: DataFrame, in_sample_a: Column, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Compute each feature's two-sample Kolmogorov-Smirnov distance as ``gap`` / ``scale``.

    Both are integers, so that threshold comparisons are exact. A feature is omitted if either
    sample is empty.
    """
    counts = {"a": count_if(in_sample_a), "b": count_if(~in_sample_a)}
    a_total, b_total = (
        col(name).cast("decimal(18,0)") for name in ("a_total", "b_total")
    )
    cum_a = col("a_so_far")
    cum_b = col("b_so_far")

    def cdf_gap(a_count: Column, b_count: Column) -> Column:
        return F.abs(a_count * b_total - b_count * a_total)

    # The gap is exact at bucket boundaries. Within a bucket, it peaks if one sample sorts first.
    lower_bound = F.max(cdf_gap(cum_a, cum_b)).over(Window.partitionBy("feature"))
    upper_bound = greatest(
        cdf_gap(cum_a, cum_b - col("b")), cdf_gap(cum_a - col("a"), cum_b)
    )
    histogram = _build_histogram(values, counts).filter("a_total > 0 AND b_total > 0")
    buckets = histogram.withColumn("reached", lower_bound).filter(
        upper_bound >= col("reached")
    )
    value_counts = _refine_buckets(values, counts, buckets, task_rows)
    return value_counts.groupBy("feature").agg(
        F.max(cdf_gap(cum_a, cum_b)).alias("gap"),
        F.max(a_total * b_total).alias("scale"),
    )


def _bucket_index() -> Column:
    value = col("value")
    magnitude = log(F.abs(value) + _MIN_SCALE) - log(lit(_MIN_SCALE))
    return (
        floor(signum(value) * magnitude * _BUCKET_RESOLUTION)
        .cast("int")
        .alias("bucket")
    )


def _build_histogram(values: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
    """Aggregate ``counts`` by feature and bucket, adding cumulative sums and per-feature totals."""
    feature_window = Window.partitionBy("feature")
    cumulative_window = expanding_window(feature_window.orderBy("bucket"))
    return (
        values.groupBy("feature", _bucket_index())
        .agg(*named(counts))
        .withColumns(
            {f"{name}_so_far": F.sum(name).over(cumulative_window) for name in counts}
        )
        .withColumns(
            {f"{name}_total": F.sum(name).over(feature_window) for name in counts}
        )
    )


def _refine_buckets(
    values: DataFrame, counts: Mapping[str, Column], buckets: DataFrame, task_rows: int
) -> DataFrame:
    """Compute the histogram columns for each distinct value in the selected ``buckets``."""
    keys = ["feature", "bucket"]
    bucket_offsets = materialize(
        buckets.select(
            *keys,
            *(
                expr(f"{name}_so_far - {name}").alias(f"{name}_before")
                for name in counts
            ),
            *(f"{name}_total" for name in counts),
        )
    )
    candidates = values.select("*", _bucket_index()).join(
        broadcast_if_small(bucket_offsets), keys
    )
    value_counts = materialize(
        candidates.groupBy(*bucket_offsets.columns, "value").agg(*named(counts))
    )
    totals = running_totals(value_counts, keys, ["value"], list(counts), task_rows)
    return totals.withColumns(
        {f"{name}_so_far": expr(f"{name}_so_far + {name}_before") for name in counts}
    )
