"""Skew-tolerant joins against a lookup table with one row per join key.

Adaptive query execution splits a skewed join only if that adds no extra shuffle, and even then it
is not guaranteed to. These joins salt hot keys explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from barflow.sources.workspace import materialize

BROADCAST_ROWS = 500_000
MAX_HOT_KEYS = 100_000
ROWS_PER_SALT = 10_000


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Broadcast join a narrow, precomputed ``lookup_df`` if small enough, else use :func:`salted_join`."""
    if lookup_df.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, key, how, spread_by=spread_by, sizes=sizes)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, splitting hot keys (including null) across tasks.

    Rows with a hot key are salted by a hash of the ``spread_by`` columns, and the matching lookup
    row is replicated for each salt. ``sizes`` has two columns, the key and its row count, and may
    omit rare keys; it is computed from ``rows`` if not given. Only the hot keys are broadcast. The
    number of rows per salt scales with their total row count, so there are never more than
    ``MAX_HOT_KEYS`` hot keys.
    """
    sizes = rows.groupBy(key).count() if sizes is None else sizes
    frequent_keys = materialize(
        sizes.toDF("_hot_key", "_rows").filter(col("_rows") > ROWS_PER_SALT)
    )
    total_rows = frequent_keys.agg(F.sum("_rows")).first()[0]
    if not total_rows:
        return rows.join(lookup_df, key, how)
    rows_per_salt = max(ROWS_PER_SALT, total_rows / MAX_HOT_KEYS)
    hot_keys = frequent_keys.select(
        "_hot_key", ceil(col("_rows") / rows_per_salt).alias("_salts")
    )
    hot_keys = broadcast(hot_keys.filter("_salts > 1"))

    num_salts = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*spread_by), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_rows, replicated_lookup = (
        df.join(hot_keys, col(key).eqNullSafe(col("_hot_key")), "left")
        .withColumn("_salt", salt)
        .drop("_hot_key", "_salts")
        for df, salt in ((rows, row_salt), (lookup_df, all_salts))
    )
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
