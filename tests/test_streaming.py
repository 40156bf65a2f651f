"""Test that streams match batch results for out-of-order micro-batches, crashes and restarts."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from barflow import FeatureSpec
from barflow.plans import streams, streams_sql
from barflow.sources import schemas
from barflow.sources.readers import read_stream
from barflow.streaming.bars import maintain_features
from barflow.streaming.runner import PROGRESS_FOLDER
from tests.compare import assert_same_rows, run_sql
from tests.market import write_market, write_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

STREAMED_TABLES = {
    "stream_daily_bars": [schemas.TRADES],
    "stream_file_ingest": [schemas.PROVIDER_FILES],
    "stream_labeled_bars": [schemas.PROVIDER_BARS],
    "stream_features": [schemas.PROVIDER_BARS],
    "stream_feature_drift": [schemas.PROVIDER_BARS],
    "stream_quality_monitor": [schemas.PROVIDER_BARS],
    "stream_prediction_outcomes": [schemas.PREDICTIONS, schemas.LABELED_BARS],
    "stream_model_health": [schemas.PREDICTIONS],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_result_across_micro_batches_and_restarts(
    spark, market, market_dir, tmp_path, out, crashes, name
):
    landing_dir = str(tmp_path / "landing")
    tables = STREAMED_TABLES[name]
    if schemas.LABELED_BARS not in tables:
        write_rows(
            market["labeled_bars"],
            schemas.LABELED_BARS,
            schemas.LABELED_BARS.path(landing_dir),
        )

    def write_input_part(part):
        for table in tables:
            rows = random.Random(3).sample(market[table.name], len(market[table.name]))
            write_rows(
                rows[part::3], table, f"{table.path(landing_dir)}/part-{part}.parquet"
            )

    def run_stream():
        return getattr(streams, name)(spark, landing_dir, out)

    write_input_part(0)
    run_stream()

    # Crash one micro-batch after its first write.
    write_input_part(1)
    crashes.add(out)
    with pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()

    # Delete that batch's commit log entry so Spark replays it in full, as if it never committed.
    for commit_file in Path(out, PROGRESS_FOLDER, "commits").glob("*1*"):
        commit_file.unlink()
    write_input_part(2)
    assert_same_rows(
        run_stream(), run_sql(getattr(streams_sql, name.upper()), market_dir)
    )


def test_correction_updates_and_deletes_only_affected_rows(spark, tmp_path, out):
    spec = FeatureSpec([], [2], [], [])

    def ingest_closes(name, first_seq, closes):
        rows = [
            {"seq": first_seq + day, "symbol": "A", "date": dt.datetime(2024, 1, day)}
            | {"high": 9.0, "low": 1.0, "close": close}
            for day, close in closes.items()
        ]
        write_rows(
            rows, schemas.PROVIDER_BARS, tmp_path / "landing" / f"{name}.parquet"
        )
        stream_df = read_stream(spark, str(tmp_path / "landing"), schemas.PROVIDER_BARS)
        features_df = maintain_features(stream_df, out, spec=spec)
        return {row.date.day: row.ma_2 for row in features_df.collect()}

    assert ingest_closes("first", 0, {1: 2.0, 2: 4.0, 3: 6.0, 4: 8.0}) == {
        2: 3.0,
        3: 5.0,
        4: 7.0,
    }
    assert ingest_closes("correction", 10, {2: 0.0}) == {3: 3.0, 4: 7.0}
    assert (
        spark.read.parquet(str(max(Path(out, "live_features").iterdir()))).count() == 2
    )


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, market, market_dir, tmp_path, out
):
    for part in range(3):
        path = f"{schemas.TRADES.path(str(tmp_path))}/{part}.parquet"
        write_rows(market["trades"][part::3], schemas.TRADES, path)
    bars_df = streams.stream_daily_bars(spark, str(tmp_path), out, files_per_batch=1)
    assert_same_rows(bars_df, run_sql(streams_sql.STREAM_DAILY_BARS, market_dir))
    assert len(list(Path(out, PROGRESS_FOLDER, "commits").glob("[0-9]"))) == 3


def test_model_health_picks_up_label_changes_without_new_predictions(
    spark, market, tmp_path, out
):
    landing_dir = write_market(
        {"predictions": market["predictions"]}, tmp_path / "landing"
    )
    labels_path = Path(schemas.LABELED_BARS.path(landing_dir))
    labels_path.unlink()

    def write_labels_and_check_health(name, months):
        rows = [row for row in market["labeled_bars"] if row["date"].month in months]
        write_rows(rows, schemas.LABELED_BARS, labels_path / f"{name}.parquet")
        health_df = streams.stream_model_health(spark, landing_dir, out)
        assert_same_rows(
            health_df, run_sql(streams_sql.STREAM_MODEL_HEALTH, landing_dir)
        )

    write_labels_and_check_health("early", range(1, 8))
    write_labels_and_check_health("late one", [8])
    write_labels_and_check_health("early", [3])
