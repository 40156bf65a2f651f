"""Run a streaming query, storing its checkpoint next to its output tables."""

import threading
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct

from barflow.streaming.landing import StreamSource, LandingSource

PROGRESS_FOLDER = "stream_progress"
_MAINTENANCE_INTERVAL_SECONDS = 60


def run_stream(
    sources: StreamSource | tuple[StreamSource, ...],
    process_batch: Callable[..., None],
    output_dir: str,
    trigger_interval: str | None = None,
    upkeep: Callable[[], None] = lambda: None,
) -> None:
    """Pass each micro-batch of ``sources`` to ``process_batch``, resuming from the checkpoint.

    ``process_batch`` receives one DataFrame of new rows per source, followed by the batch id.
    Batch ids are also used as table versions, so every stream needs its own output directory.
    ``upkeep`` is a callback for maintenance that must run even if no batch arrives. It is called
    between batches, about once a minute, and when the stream ends.
    """
    lock = threading.Lock()
    sources_by_tag = {
        f"_{i}": source
        for i, source in enumerate(sources if isinstance(sources, tuple) else [sources])
    }
    tagged_streams = (
        _tag_source(source, tag) for tag, source in sources_by_tag.items()
    )
    stream_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        with lock:
            process_batch(
                *(
                    _extract_source_rows(batch_df, source, tag)
                    for tag, source in sources_by_tag.items()
                ),
                batch_id,
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(dispatch_batch)
        .option("checkpointLocation", f"{output_dir}/{PROGRESS_FOLDER}")
        .trigger(**trigger)
        .start()
    )
    try:
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(_MAINTENANCE_INTERVAL_SECONDS)
            with lock:
                upkeep()
    finally:
        query.stop()


def _tag_source(source: StreamSource, tag: str) -> DataFrame:
    """Pack a source's columns into a struct named ``tag``, so any schemas can be unioned."""
    stream_df = source.arrivals if isinstance(source, LandingSource) else source
    return stream_df.select(struct("*").alias(tag))


def _extract_source_rows(
    batch_df: DataFrame, source: StreamSource, tag: str
) -> DataFrame:
    source_df = batch_df.filter(isnotnull(tag)).select(f"{tag}.*")
    return source.rows_of(source_df) if isinstance(source, LandingSource) else source_df
