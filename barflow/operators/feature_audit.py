"""Feature generation audits. These run on bars with features, before any rows are dropped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnull,
    lit,
    map_from_arrays,
    sort_array,
    when,
)

from barflow.columns import LABELED_VALUES, SYMBOL
from barflow.functions.numeric import all_not_null
from barflow.functions.rolling import date_window
from barflow.spec import DEFAULT_SPEC, FeatureSpec


def add_row_index(bars: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Add ``row_index``, the zero-based position of each bar in its series."""
    row_number = F.row_number().over(date_window(bars, keys))
    return bars.withColumn("row_index", row_number.cast("bigint") - 1)


def is_complete(spec: FeatureSpec) -> Column:
    """Return whether every value required by the feature matrix is non-null."""
    return all_not_null([*LABELED_VALUES, *spec.names])


def first_non_null_indexes(spec: FeatureSpec) -> list[Column]:
    """Build aggregates for each feature's first non-null ``row_index``, aliased by feature name."""
    return [
        expr(f"min(nvl2({name}, row_index, NULL)) AS {name}") for name in spec.names
    ]


def audit_warmup(
    features_df: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
    keys: Sequence[str] = SYMBOL,
) -> DataFrame:
    """Check per series that each feature is null until it has enough history.

    An earlier value must have been computed from missing or future rows. ``warmup_ok`` checks a
    feature against its own warm-up period. ``null_through_max_window`` checks it against the
    longest window in the spec, a coarser test that shorter-window features are expected to fail.
    """
    first_indexes = add_row_index(features_df, keys).groupBy(*keys)
    first_indexes = first_indexes.agg(
        count("*").alias("row_count"), *first_non_null_indexes(spec)
    )
    unpivoted = first_indexes.unpivot(
        [*keys, "row_count"], spec.names, "feature", "first_index"
    )

    def has_leading_nulls(min_rows: Column | int) -> Column:
        return isnull("first_index") | (col("first_index") >= min_rows)

    warmup_by_feature = map_from_arrays(
        lit(spec.names), lit([f.warmup for f in spec.features])
    )
    expected_warmup = warmup_by_feature[col("feature")]
    return unpivoted.select(
        *keys,
        "feature",
        coalesce("first_index", "row_count").alias("leading_nulls"),
        expected_warmup.alias("expected_warmup"),
        has_leading_nulls(expected_warmup).alias("warmup_ok"),
        has_leading_nulls(spec.max_window - 1).alias("null_through_max_window"),
    )


def summarize_leakage(audit_df: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Summarize :func:`audit_warmup` per series: whether it passed and which features failed."""
    early_features = sort_array(collect_list(when(~col("warmup_ok"), col("feature"))))
    return audit_df.groupBy(*keys).agg(
        bool_and("warmup_ok").alias("warmup_ok"),
        array_join(early_features, ",").alias("early_features"),
    )


def summarize_feature_rows(
    features_df: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
    keys: Sequence[str] = SYMBOL,
) -> DataFrame:
    """Count the rows retained, dropped during warm-up and dropped for bad data in each series."""
    is_retained = col("kept")
    in_warmup = col("row_index") < spec.warmup
    retained_date = when(is_retained, col("date"))
    flagged = add_row_index(features_df, keys).withColumn("kept", is_complete(spec))
    return flagged.groupBy(*keys).agg(
        count("*").alias("rows_in"),
        count_if(is_retained).alias("rows_out"),
        count_if(~is_retained & in_warmup).alias("warmup_dropped"),
        count_if(~is_retained & ~in_warmup).alias("other_dropped"),
        F.min(retained_date).alias("first_date"),
        F.max(retained_date).alias("last_date"),
        lit(len(spec.names)).alias("feature_count"),
    )
