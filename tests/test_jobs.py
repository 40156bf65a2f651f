"""Tests for batch job outputs, logging, input validation and idempotency."""

import datetime as dt
import json
import logging
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from barflow import FeatureSpec, cli
from barflow.jobs import daily, features, governance, ingest, refresh, serving
from barflow.jobs.validation import validate_labeled
from barflow.operators.conform import get_tracked_symbols
from barflow.operators.predictions import join_predictions_to_labels
from barflow.plans import bars_sql, evaluation_sql, features_sql
from barflow.plans.defaults import AS_OF
from barflow.sources.readers import load, load_all
from barflow.sources.schemas import (
    INSTRUMENTS,
    LABELED_BARS,
    MODELS,
    PREDICTIONS,
    PROVIDER_BARS,
    PROVIDER_FILES,
)
from tests.compare import assert_same_rows, run_sql
from tests.frames import column, jan, zigzag_closes
from tests.market import weekdays

pytestmark = pytest.mark.usefixtures("side_by_side")


def list_part_files(directory):
    return sorted(Path(directory).rglob("part-*"))


def test_refresh_logs_quality_checks_and_preserves_tables_on_failure(
    spark, market_dir, out, caplog
):
    source = PROVIDER_BARS.path(market_dir)
    with caplog.at_level(logging.INFO, "barflow"):
        labeled = refresh.refresh_bars(spark, source, out, ["BUSY", "SHORT"], AS_OF)
    for message in ("missing values", "share their date", "negative values", "up"):
        assert message in caplog.text
    assert spark.read.parquet(f"{out}/cleaned_bars").count() == labeled.count() + 2
    report = validate_labeled(spark, f"{out}/labeled_bars")
    assert [row.dates_ordered for row in report.collect()] == [True, True]

    files_before = list_part_files(out)
    for symbol, error_pattern in (("ABSENT", "no bars"), ("ONE", "two bars")):
        with pytest.raises(ValueError, match=error_pattern):
            daily.run_daily(spark, source, out, [symbol], AS_OF)
    assert list_part_files(out) == files_before


def test_scan_raises_when_no_bars_match(spark, market_dir):
    with pytest.raises(ValueError, match="no bars"):
        refresh.scan_bars(
            spark, PROVIDER_BARS.path(market_dir), end=dt.date(2020, 1, 1)
        )


def test_failed_daily_run_resumes_with_csv_output(spark, market_dir, out, monkeypatch):
    def run():
        source = PROVIDER_BARS.path(market_dir)
        symbols = get_tracked_symbols(load(spark, market_dir, INSTRUMENTS))
        return daily.run_daily(
            spark, source, out, symbols, AS_OF, output_format="csv", run_id="r1"
        )

    def raise_storage_error(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(daily, "validate_labeled", raise_storage_error)
        run()
    labeled_files = [
        path.name for path in list_part_files(out) if path.parent.name == "labeled_bars"
    ]
    assert labeled_files and not Path(out, "labeled_bars").exists()

    assert_same_rows(run(), run_sql(features_sql.DAILY_RUN, market_dir))
    assert [
        path.name for path in list_part_files(f"{out}/labeled_bars")
    ] == labeled_files
    assert list_part_files(f"{out}/validation_report")


def test_cli_processes_single_symbol_csv_with_feature_config(
    spark, tmp_path, out, caplog
):
    spec = FeatureSpec([1], [3], [2], [], range_features=False)
    config_path = tmp_path / "config.json"
    source = tmp_path / "prices.csv"
    config_path.write_text(json.dumps(spec.to_config()))
    lines = [
        f"{day},1,999,0,{close},10"
        for day, close in zip(weekdays(jan(2), 10), zigzag_closes(10))
    ]
    source.write_text("\n".join(["Date,Open,High,Low,Close,Volume", *lines]))

    command = (
        f"daily --source {source} --source-format csv --output-dir {out} --symbols ACME"
    )
    command += f" --as-of 2024-02-01 --spec {config_path}"
    args = cli.build_parser().parse_args(command.split())
    with caplog.at_level(logging.INFO, "barflow"):
        matrix = cli.run_command(spark, args)

    assert matrix.where("symbol = 'ACME'").count() == 7
    assert "9 rows in, 2 dropped, 7 out, with 4 features" in caplog.text
    assert (
        Path(out, features.NAMES_FILE).read_text().split()
        == matrix.columns[-4:]
        == spec.names
    )
    assert json.loads(Path(out, features.CONFIG_FILE).read_text()) == spec.to_config()
    manifest = (
        spark.read.json(f"{out}/{features.MANIFEST_FILE}").where("ordinal = 2").first()
    )
    assert (manifest.feature, manifest.parameter, manifest.input_column) == (
        "ma_3",
        3,
        "close",
    )


def test_validates_and_builds_features_from_labeled_pandas_csv(spark, tmp_path, out):
    pdf = pd.DataFrame(
        {"date": weekdays(jan(2), 40), "close": zigzag_closes(40), "volume": 100.0}
    )
    pdf = pdf.assign(
        open=100.0, high=200.0, low=50.0, daily_return=pdf.close.pct_change()
    )
    pdf["next_day_return"] = pdf.daily_return.shift(-1)
    pdf["target"] = (pdf.next_day_return > 0).astype(int)
    source = str(tmp_path / "labeled.csv")
    pdf.head(39).to_csv(source, index=False)

    report = validate_labeled(spark, source, AS_OF, "csv", symbol="ACME").first()
    assert (report.row_count, report.missing_cells, report.misaligned) == (39, 1, 0)
    assert (report.dates_ordered, report.fresh) == (True, False)

    matrix = features.refresh_features(
        spark, source, out, source_format="csv", symbol="ACME"
    )
    expected = pdf.daily_return.rolling(20).std()[20:39]
    assert column(matrix, "volatility_20") == pytest.approx(expected.tolist())


def test_feature_job_warns_on_values_during_warmup_without_failing(
    spark, market_dir, out, caplog
):
    # In this dataset, even the first bar of a series has a stored return.
    assert (
        features.refresh_features(spark, LABELED_BARS.path(market_dir), out).count() > 0
    )
    assert "values during warm-up in return_lag_1" in caplog.text


def test_ingest_quarantines_each_invalid_file_once(spark, market_dir, out):
    downloads = load(spark, market_dir, PROVIDER_FILES)
    for _ in range(2):
        bars = ingest.ingest_downloads(downloads, out)
    assert_same_rows(bars, run_sql(bars_sql.PROVIDER_FILE_INGEST, market_dir))
    rejected = spark.read.parquet(f"{out}/{ingest.QUARANTINE_TABLE}").collect()
    assert {row.reason for row in rejected} == {
        "empty",
        "missing_columns",
        "no_rows",
        "bad_date",
    }
    assert (
        len(rejected) + bars.select("file_id").distinct().count() == downloads.count()
    )


def test_merging_duplicate_deliveries_writes_no_rows(spark, market_dir, out):
    deliveries = load(spark, market_dir, PROVIDER_BARS)
    bars = ingest.MergedBars(spark, out)
    bars.merge(deliveries)
    version = bars.merge(deliveries.where("seq > 500"))
    assert bars.table.written_by(version).count() == 0
    unchanged = bars.compared_with(0).where("change = 'unchanged'").drop("change")
    assert_same_rows(unchanged, run_sql(bars_sql.CLEAN_BARS, market_dir))


def test_scoring_is_idempotent_and_logs_invalid_models(spark, market_dir, out, caplog):
    for _ in range(2):
        predictions = serving.score_latest(
            *load_all(spark, market_dir, PROVIDER_BARS, MODELS), out, AS_OF
        )
    assert_same_rows(predictions, run_sql(evaluation_sql.DAILY_SCORING, market_dir))
    assert "'MA_5' is unknown" in caplog.text


def test_pending_predictions_are_resolved_by_later_run(spark, market_dir, out):
    tables = load_all(spark, market_dir, PREDICTIONS, LABELED_BARS)
    initial_outcomes = serving.settle_predictions(*tables, out, dt.date(2024, 6, 1))
    assert initial_outcomes.where("status = 'pending'").count() > 0
    final_outcomes = serving.settle_predictions(*tables, out, AS_OF)
    assert_same_rows(
        final_outcomes, run_sql(evaluation_sql.PREDICTION_OUTCOMES, market_dir)
    )


def test_label_join_keeps_first_prediction_per_model_for_hot_key(spark):
    key_columns = lit("A").alias("symbol"), lit(jan(2)).alias("date")
    predictions = spark.range(3_000_000).select(
        *key_columns,
        col("id").alias("prediction_id"),
        expr("id % 2 AS model_id"),
        expr("1 / (id + 1) AS probability"),
        lit(None).alias("predicted_at"),
    )
    labeled = spark.range(1).select(
        *key_columns, col("id").alias("seq"), lit(1).alias("target")
    )
    assert column(
        join_predictions_to_labels(predictions, labeled), "probability", "model_id"
    ) == [1.0, 0.5]


def test_bar_rewritten_with_null_label_is_pending_in_snapshot(spark, market_dir, out):
    predictions, labeled = load_all(spark, market_dir, PREDICTIONS, LABELED_BARS)
    dimensions = load_all(spark, market_dir, MODELS, INSTRUMENTS)
    unlabeled = labeled.withColumns({"seq": col("seq") + 10**9, "target": lit(None)})
    snapshot = serving.publish_snapshot(
        predictions, labeled.union(unlabeled), *dimensions, out, AS_OF
    )
    recent_count, pending_count = snapshot.agg(
        F.sum("recent_rows"), F.sum("pending")
    ).first()
    assert recent_count == 0 < pending_count


def test_scorecard_overwrites_only_months_in_input(spark, market_dir, out):
    predictions, labeled = load_all(spark, market_dir, PREDICTIONS, LABELED_BARS)
    serving.publish_scorecard(predictions.where("date < '2024-06-15'"), labeled, out)
    scorecard = serving.publish_scorecard(
        predictions.where("date >= '2024-06-01'"), labeled, out
    )
    assert_same_rows(scorecard, run_sql(evaluation_sql.MODEL_SCORECARD, market_dir))


def test_promotion_updates_registry_and_is_recorded_once(spark, market_dir, out):
    tables = load_all(spark, market_dir, PREDICTIONS, LABELED_BARS, MODELS)
    for _ in range(2):
        governance.promote_best_challenger(*tables, out)
    registry_rows = sorted(governance.registry_table(spark, out).read().collect())
    assert len(registry_rows) == 10
    assert [model.stage for model in registry_rows[1:4]] == [
        "retired",
        "champion",
        "challenger",
    ]
    (promotion,) = governance.promotions_table(spark, out).read().collect()
    assert (promotion.promoted_id, promotion.retired_id) == (3, 2)


def test_no_promotion_without_champion(spark, market_dir, out):
    predictions, labeled, models = load_all(
        spark, market_dir, PREDICTIONS, LABELED_BARS, MODELS
    )
    challengers = models.where(col("stage") == "challenger")
    stages = governance.promote_best_challenger(
        predictions, labeled, challengers, out
    ).collect()
    assert {row[1:] for row in stages} == {("challenger", "challenger", None, None)}
