"""Repartitioning sized for the downstream workload.

Adaptive query execution sizes partitions by compressed bytes and never creates more than
``spark.sql.shuffle.partitions``. It cannot anticipate that a step will replicate, widen or
repeatedly sort its rows, so that step's tasks grow with the table. This module scales the number
of partitions instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# With a few dozen features, this many rows use tens of megabytes per sort.
PARTITION_ROWS = 100_000
# Above this many tasks, scheduling overhead outweighs the cost of letting larger tasks spill.
MAX_PARTITIONS = 100_000


def spread(
    df: DataFrame,
    keys: Sequence[str],
    row_count: int | None = None,
    rows_per_partition: int = PARTITION_ROWS,
) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, targeting ``rows_per_partition`` rows per partition.

    Creates at least one partition per core, and replaces the shuffle of a downstream window or
    aggregation over the same keys. ``row_count`` is the number of rows that step will process, or
    an upper bound, and defaults to ``df.count()``. It only affects performance, never the result.
    Input that fits in one task is returned unchanged.
    """
    num_partitions = math.ceil(
        (df.count() if row_count is None else row_count) / rows_per_partition
    )
    if num_partitions <= 1:
        return df
    default_parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(min(num_partitions, MAX_PARTITIONS), default_parallelism), *keys
    )
