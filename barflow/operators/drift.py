"""Feature drift and prediction drift relative to a baseline period."""

import datetime as dt
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    lit,
    log,
    posexplode,
    sort_array,
    when,
    zip_with,
)

from barflow.functions.bars import month_start
from barflow.functions.numeric import ratio_exceeds, to_decimals
from barflow.functions.scores import (
    PROBABILITY_BINS,
    is_predicted_up,
    probability_bin,
    share,
)
from barflow.operators.distributions import exact_quantiles, compute_ks_distances
from barflow.sources.workspace import materialize

PSI_THRESHOLD = 0.2
KS_THRESHOLD = Fraction(1, 10)

_NUM_BINS = 10
_MIN_BIN_SHARE = 1e-4
_DECIMALS = 8


def unpivot_features(
    matrix: DataFrame, features: Sequence[str], *id_cols: Column
) -> DataFrame:
    """Unpivot features to long format, rounding to 8 decimals so float noise cannot break ties.

    ``feature`` is the index into ``features``, which is much cheaper to group by than the name.
    """
    values = matrix.select(
        *id_cols, posexplode(array(*features)).alias("feature", "value")
    )
    return values.withColumn("value", to_decimals(col("value"), _DECIMALS))


def feature_drift_psi(
    matrix: DataFrame, features: Sequence[str], baseline_end: dt.date
) -> DataFrame:
    """Compute the monthly population stability index (PSI) against rows before ``baseline_end``.

    The bins are the baseline's exact deciles. ``matrix`` is read three times; materialize it first.
    """
    is_baseline = col("date") < baseline_end
    edges = compute_decile_edges(matrix.filter(is_baseline), features)
    monthly_psi = compute_psi(
        matrix, features, edges, when(~is_baseline, month_start())
    )
    return monthly_psi.withColumnRenamed("period", "month_start")


def compute_decile_edges(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per feature, with its index as ``feature`` and nine deciles as ``edges``."""
    deciles = exact_quantiles(unpivot_features(matrix, features), _NUM_BINS)
    return deciles.groupBy("feature").agg(
        sort_array(collect_list("edge")).alias("edges")
    )


def compute_bin_counts(
    matrix: DataFrame, features: Sequence[str], edges: DataFrame, period: Column
) -> DataFrame:
    """Count rows per feature, ``period`` and ``bin``, binning by :func:`compute_decile_edges`."""
    bin_index = expr(
        " + ".join(f"int(edges[{k}] < value)" for k in range(_NUM_BINS - 1))
    )
    return (
        unpivot_features(matrix, features, period.alias("period"))
        .join(broadcast(edges), "feature")
        .groupBy("feature", "period", bin_index.alias("bin"))
        .count()
    )


def compute_psi(
    matrix: DataFrame, features: Sequence[str], edges: DataFrame, period: Column
) -> DataFrame:
    """Compute PSI per feature and ``period``, using rows with a null period as the baseline."""
    shares = _compute_period_shares(compute_bin_counts(matrix, features, edges, period))
    psi_df = _compute_psi_against_first_period(shares, "feature", "period").filter(
        "period IS NOT NULL"
    )
    return _resolve_feature_names(psi_df, features)


def drift_baseline(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build the baseline: each feature's index, ``name``, nine ``edges`` and ten bin ``shares``.

    ``matrix`` is read three times; materialize it first.
    """
    edges = materialize(compute_decile_edges(matrix, features))
    shares = _compute_period_shares(
        compute_bin_counts(matrix, features, edges, lit("baseline"))
    )
    name = lit(list(features))[col("feature")].alias("name")
    return edges.join(shares, "feature").select("feature", name, "edges", "shares")


def compute_psi_against_baseline(
    bin_counts: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Compute each period's PSI from :func:`compute_bin_counts` and a :func:`drift_baseline`."""
    baseline_shares = baseline.select(
        "feature", "name", col("shares").alias("baseline")
    )
    psi_df = _add_psi(
        _compute_period_shares(bin_counts).join(broadcast(baseline_shares), "feature")
    )
    return psi_df.withColumn("feature", col("name")).drop("name")


def feature_drift_ks(
    matrix: DataFrame, features: Sequence[str], split_date: dt.date
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between rows before and from ``split_date``.

    ``matrix`` is read three times; materialize it first.
    """
    is_baseline = col("date") < split_date
    sample_sizes = matrix.agg(
        count_if(is_baseline).alias("baseline_rows"),
        count_if(~is_baseline).alias("current_rows"),
    ).select(explode(lit(list(features))).alias("feature"), "*")
    values = unpivot_features(matrix, features, is_baseline.alias("is_baseline"))
    gap, scale = col("gap"), col("scale")
    distances = _resolve_feature_names(
        compute_ks_distances(values, col("is_baseline")), features
    )
    return sample_sizes.join(distances, "feature", "left").select(
        *sample_sizes.columns,
        (gap.cast("double") / scale.cast("double")).alias("ks_distance"),
        ratio_exceeds(gap, scale, KS_THRESHOLD).alias("drifted"),
    )


def prediction_drift(predictions: DataFrame) -> DataFrame:
    """Compute each model's monthly probability PSI against its first month. Needs no labels."""
    monthly = (
        predictions.withColumn("bin", probability_bin())
        .groupBy("model_id", month_start())
        .agg(
            count("*").alias("prediction_count"),
            avg("probability").alias("mean_probability"),
            share(is_predicted_up()).alias("up_call_share"),
            _bin_shares(PROBABILITY_BINS),
        )
    )
    return _compute_psi_against_first_period(monthly, "model_id", "month_start")


def _resolve_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn("feature", lit(list(features))[col("feature")])


def _bin_shares(num_bins: int, weight: str = "1") -> Column:
    """Aggregate each bin's share of rows into ``shares``, floored to keep logarithms finite."""
    shares = (
        f"sum(if(bin = {k}, {weight}, 0)) / sum({weight})" for k in range(num_bins)
    )
    return array(*(greatest(expr(s), lit(_MIN_BIN_SHARE)) for s in shares)).alias(
        "shares"
    )


def _compute_period_shares(bin_counts: DataFrame) -> DataFrame:
    by_period = bin_counts.groupBy("feature", "period")
    return by_period.agg(
        F.sum("count").alias("row_count"), _bin_shares(_NUM_BINS, "count")
    )


def _compute_psi_against_first_period(
    df: DataFrame, key_col: str, period_col: str
) -> DataFrame:
    """Replace ``shares`` with ``psi`` and ``drifted``. A null period sorts first."""
    baseline = first("shares").over(Window.partitionBy(key_col).orderBy(period_col))
    return _add_psi(df.withColumn("baseline", baseline))


def _add_psi(df: DataFrame) -> DataFrame:
    terms = zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    return (
        df.withColumn("psi", aggregate(terms, lit(0.0), lambda acc, term: acc + term))
        .withColumn("drifted", col("psi") > PSI_THRESHOLD)
        .drop("shares", "baseline")
    )
