"""SparkSession builder with defaults tuned for these jobs. The library works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive query execution (AQE) resize the partitions of cached results too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for each expression dominates planning time on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Speed up codegen by avoiding per-session class loaders and caching more compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``local_cores`` threads, or on the ``spark-submit`` master if unset."""
    builder = SparkSession.builder.appName("barflow").config(map=_DEFAULT_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
        # Allow small partitions to preserve parallelism on tables of a few megabytes.
        builder = builder.config(
            "spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k"
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
