"""Incrementally update prediction outcomes and model health as predictions and labels arrive."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    isnull,
    lit,
    unix_millis,
    when,
)

from barflow.columns import BAR_KEY, PREDICTION_KEY
from barflow.functions.scores import is_correct
from barflow.operators.evaluation import HEALTH_WINDOW_WEEKS, sliding_window_health
from barflow.operators.predictions import get_latest_labels, standing_predictions
from barflow.sources.census import FileInventory
from barflow.sources.keyed_table import KeyedTable
from barflow.sources.lookup import KeyLookup
from barflow.sources.readers import load_files
from barflow.sources.schemas import LABELED_BARS, PREDICTION_KEY_COLUMNS, PREDICTIONS
from barflow.streaming.landing import StreamSource
from barflow.streaming.runner import run_stream

_LABEL_COLUMNS = (
    "symbol string, date date, target int, seq bigint, stored_at timestamp_ntz"
)
_OUTCOME_COLUMNS = (
    f"{PREDICTION_KEY_COLUMNS}, prediction_id bigint, probability double, target int, "
    "hit boolean, in_time boolean"
)
_HEALTH_COLUMNS = (
    "model_id bigint, window_start date, scored bigint, accuracy double, brier double, "
    "degraded boolean"
)


def maintain_outcomes(
    predictions: StreamSource,
    labels: StreamSource,
    output_dir: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Join a prediction stream with a label stream. Either side may arrive first, with any delay.

    An outcome is upserted in the first batch in which both sides are available, and overwritten
    if an earlier prediction for the same bar arrives late.
    """
    spark = predictions.sparkSession
    predictions_table = _effective_predictions_table(spark, output_dir)
    labels_table = KeyedTable(spark, f"{output_dir}/labels", _LABEL_COLUMNS, BAR_KEY)
    outcomes_table = KeyedTable(
        spark, f"{output_dir}/live_outcomes", _OUTCOME_COLUMNS, PREDICTION_KEY
    )

    def process_batch(
        new_predictions: DataFrame, new_labels: DataFrame, batch_id: int
    ) -> None:
        # Rewrite both the predictions and the label of every affected bar, so the join only has
        # to read this batch's writes.
        bar_keys_df = new_predictions.select(*BAR_KEY).union(
            new_labels.select(*BAR_KEY)
        )
        affected_keys = KeyLookup(bar_keys_df, *BAR_KEY)
        candidate_predictions = _union_with_stored(
            new_predictions, predictions_table, affected_keys
        )
        predictions_table.upsert(standing_predictions(candidate_predictions), batch_id)
        candidate_labels = _union_with_stored(new_labels, labels_table, affected_keys)
        labels_table.upsert(
            get_latest_labels(candidate_labels, "seq", "stored_at"), batch_id
        )

        matched_df = predictions_table.written_by(batch_id).join(
            labels_table.written_by(batch_id), list(BAR_KEY)
        )
        outcome_flags = {
            "hit": is_correct(),
            "in_time": col("predicted_at") < col("stored_at"),
        }
        outcomes_table.upsert(matched_df.withColumns(outcome_flags), batch_id)

    run_stream((predictions, labels), process_batch, output_dir, trigger_interval)
    return outcomes_table.read()


def maintain_model_health(
    predictions: StreamSource,
    labeled_path: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain per-model four-week sliding metrics from a prediction stream and a label table.

    Each batch recomputes the windows that contain its dates and reads only the dates in those
    windows. A new label file triggers the same recomputation, whether or not predictions arrive
    with it. If a label file was rewritten or removed, all windows are recomputed.
    """
    spark = predictions.sparkSession
    predictions_table = _effective_predictions_table(spark, output_dir)
    health_path = f"{output_dir}/model_health"
    health_table = KeyedTable(
        spark, health_path, _HEALTH_COLUMNS, ["model_id", "window_start"]
    )
    processed_files = KeyedTable(
        spark, f"{output_dir}/label_files", "file string, stamp string", ["file"]
    )
    window_span = dt.timedelta(weeks=HEALTH_WINDOW_WEEKS, days=-1)

    def recompute_windows(changed_df: DataFrame, labels_df: DataFrame) -> None:
        min_date, max_date = changed_df.agg(F.min("date"), F.max("date")).first()
        if min_date is not None:
            predictions_df = predictions_table.read(
                span=(min_date - window_span, max_date + window_span)
            )
            is_affected = col("window_start").between(min_date - window_span, max_date)
            metrics_df = sliding_window_health(
                predictions_df.join(get_latest_labels(labels_df), list(BAR_KEY))
            )
            health_table.replace(metrics_df.filter(is_affected), is_affected)

    def sync_label_files() -> None:
        current_files_df = _list_file_versions(spark, labeled_path)
        known_files_df = processed_files.read().withColumn("known", lit(True))
        file_diff_df = current_files_df.join(known_files_df, ["file", "stamp"], "full")
        min_new_mtime = F.min(when(isnull("known"), col("millis")))
        stale_count, since_millis = file_diff_df.agg(
            count_if(isnull("millis")), min_new_mtime
        ).first()
        if not stale_count and since_millis is None:
            return
        inventory = FileInventory(spark, labeled_path)
        labels_df = load_files(inventory, LABELED_BARS)
        if stale_count:
            recompute_windows(predictions_table.read(), labels_df)
        elif predictions_table.latest_version() is not None:
            recompute_windows(
                load_files(inventory.modified_since(since_millis), LABELED_BARS),
                labels_df,
            )
        processed_files.replace(current_files_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        labels_df = load_files(FileInventory(spark, labeled_path), LABELED_BARS)
        candidate_predictions = _union_with_stored(
            batch_df, predictions_table, KeyLookup(batch_df, *PREDICTION_KEY)
        )
        predictions_table.upsert(standing_predictions(candidate_predictions), batch_id)
        recompute_windows(predictions_table.written_by(batch_id), labels_df)

    sync_label_files()
    run_stream(
        predictions,
        process_batch,
        output_dir,
        trigger_interval,
        upkeep=sync_label_files,
    )
    return health_table.read()


def _list_file_versions(spark: SparkSession, path: str) -> DataFrame:
    """List each ``file`` with its modification time and a ``stamp`` that changes on rewrite."""
    mtime_millis = unix_millis("_metadata.file_modification_time")
    version_stamp = concat_ws("-", mtime_millis, "_metadata.file_size")
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select("_metadata.file_path", mtime_millis, version_stamp).toDF(
        "file", "millis", "stamp"
    )


def _effective_predictions_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    path = f"{output_dir}/standing_predictions"
    return KeyedTable(spark, path, PREDICTIONS.schema, PREDICTION_KEY)


def _union_with_stored(
    new_df: DataFrame, table: KeyedTable, lookup: KeyLookup
) -> DataFrame:
    """Union the new rows with the stored rows whose keys match ``lookup``."""
    return new_df.select(*table.schema.names).unionByName(table.matching(lookup))
