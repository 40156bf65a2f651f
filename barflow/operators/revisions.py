"""Compare two versions of a feature matrix, row by row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, lit, struct, when

from barflow.columns import BAR_KEY
from barflow.functions.numeric import values_differ


def diff_feature_matrices(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the change type for each symbol and date in either matrix.

    ``change`` is ``added``, ``removed``, ``relabeled`` if the target differs, ``revised`` if only
    other columns do, or ``unchanged``. ``changed_columns`` lists the differing columns in schema
    order, and is null for a row present on only one side. A column present on only one side counts
    as changed.
    """
    types = {
        n: dtype for n, dtype in (*new_df.dtypes, *old_df.dtypes) if n not in BAR_KEY
    }

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        missing_columns = {
            name: lit(None).cast(types[name]) for name in types.keys() - df.columns
        }
        return df.withColumns(missing_columns).select(
            *BAR_KEY, struct(*types).alias(side)
        )

    def has_changed(name: str) -> Column:
        return values_differ(col("new")[name], col("old")[name], types[name])

    in_both = isnotnull("old") & isnotnull("new")
    changed_columns = concat_ws(",", *(when(has_changed(name), name) for name in types))
    change_type = when(isnull("old"), "added").when(isnull("new"), "removed")
    change_type = change_type.when(has_changed("target"), "relabeled").when(
        col("names") != "", "revised"
    )
    joined_df = pack_values(old_df, "old").join(
        pack_values(new_df, "new"), list(BAR_KEY), "full"
    )
    return joined_df.withColumn("names", when(in_both, changed_columns)).select(
        *BAR_KEY,
        change_type.otherwise("unchanged").alias("change"),
        col("names").alias("changed_columns"),
        col("old.target").alias("old_target"),
        col("new.target").alias("new_target"),
    )
