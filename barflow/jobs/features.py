"""Jobs that publish model inputs."""

import dataclasses
import datetime as dt
import json
import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from barflow.columns import BAR_KEY, LABELED_VALUES
from barflow.operators import causality, feature_configs
from barflow.operators.cleaning import clean_bars, dedupe_dates
from barflow.operators.drift import drift_baseline
from barflow.operators.feature_audit import (
    add_row_index,
    first_non_null_indexes,
    is_complete,
)
from barflow.operators.features import (
    add_features,
    drop_incomplete,
    feature_matrix,
    feature_matrix_between,
    latest_features,
    select_features,
)
from barflow.operators.labels import label_bars
from barflow.operators.trades import daily_bars
from barflow.sources import files
from barflow.sources.monthly import overwrite_date_range, write_by_month
from barflow.sources.readers import read_table
from barflow.sources.schemas import LABELED_BARS, TRADES
from barflow.sources.staging import staged
from barflow.sources.workspace import materialize
from barflow.sources.writers import read_with_schema_of, write_series, write_table
from barflow.spec import DEFAULT_SPEC, FeatureSpec

MATRIX_TABLE = "feature_matrix"
BASELINE_TABLE = "drift_baseline"
NAMES_FILE = "feature_names.txt"
CONFIG_FILE = "feature_config.json"
MANIFEST_FILE = "feature_manifest.jsonl"
INPUTS_TABLE = "model_inputs"
LATEST_TABLE = "latest_features"
MANIFEST_TABLE = "feature_manifest"
REJECTED_CONFIGS_TABLE = "rejected_configs"
CAUSALITY_TABLE = "causality_audit"

log = logging.getLogger(__name__)


def refresh_features(
    spark: SparkSession,
    source: str,
    output_dir: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    source_format: str = "parquet",
    output_format: str = "parquet",
    symbol: str | None = None,
) -> DataFrame:
    """Rebuild the feature matrix from a table of labeled bars and return the written table.

    ``symbol`` supplies the symbol for a file without a symbol column.
    """
    labeled = read_table(spark, source, LABELED_BARS, source_format, symbol)
    return write_features(labeled, output_dir, spec, output_format)


def features_from_trades(
    spark: SparkSession, source: str, output_dir: str, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Aggregate a trades table into daily bars, label them and publish their features."""
    bars = daily_bars(read_table(spark, source, TRADES))
    return write_features(label_bars(bars), output_dir, spec)


def write_features(
    labeled: DataFrame,
    output_dir: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    output_format: str = "parquet",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the feature matrix, its ordered feature names and its config in one commit.

    Incomplete rows are dropped. Warm-up audit metrics and row counts are collected with an
    ``Observation`` during the write, which avoids an extra pass. ``carry`` lists additional
    columns of ``labeled`` to pass through.
    """
    audit = Observation()
    features_df = add_features(add_row_index(labeled), spec).observe(
        audit,
        F.count("*").alias("rows_in"),
        count_if(is_complete(spec)).alias("rows_out"),
        *first_non_null_indexes(spec),
    )
    matrix = drop_incomplete(
        features_df.select(*BAR_KEY, *carry, *LABELED_VALUES, *spec.names)
    )
    with staged(labeled.sparkSession, output_dir) as staging_dir:
        write_series(matrix, f"{staging_dir}/{MATRIX_TABLE}", output_format)
        _describe_features(labeled.sparkSession, staging_dir, spec)
    _log_audit(audit, spec)
    return read_with_schema_of(matrix, f"{output_dir}/{MATRIX_TABLE}", output_format)


def write_model_inputs(
    labeled: DataFrame, output_dir: str, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Overwrite the table of features and targets that :func:`backfill_model_inputs` maintains."""
    inputs = select_features(feature_matrix(labeled, spec), spec, "target")
    return write_by_month(inputs, f"{output_dir}/{INPUTS_TABLE}")


def backfill_model_inputs(
    labeled: DataFrame,
    output_dir: str,
    start: dt.date,
    end: dt.date,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Recompute and overwrite the model inputs in ``[start, end)``, and return the full table."""
    inputs = select_features(
        feature_matrix_between(labeled, start, end, spec), spec, "target"
    )
    return overwrite_date_range(inputs, f"{output_dir}/{INPUTS_TABLE}", start, end)


def compute_latest_features(
    deliveries: DataFrame, as_of: dt.date, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the features for each symbol's latest bar before ``as_of``."""
    return latest_features(clean_bars(deliveries.filter(col("date") < as_of)), spec)


def publish_latest_features(
    deliveries: DataFrame,
    output_dir: str,
    as_of: dt.date,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Overwrite the daily inference inputs with the result of :func:`compute_latest_features`."""
    return write_table(
        compute_latest_features(deliveries, as_of, spec), f"{output_dir}/{LATEST_TABLE}"
    )


def publish_drift_baseline(
    labeled: DataFrame, output_dir: str, end: dt.date, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Overwrite the drift baseline with the feature distributions for dates before ``end``."""
    matrix = feature_matrix(dedupe_dates(labeled.filter(col("date") < end)), spec)
    baseline = drift_baseline(materialize(matrix.select(*spec.names)), spec.names)
    return write_table(baseline, f"{output_dir}/{BASELINE_TABLE}")


def audit_features(
    spark: SparkSession,
    source: str,
    output_dir: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    source_format: str = "parquet",
    symbol: str | None = None,
) -> DataFrame:
    """Audit a config's features for lookahead leakage, alongside three known-leaky controls."""

    def add_features_and_controls(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
        return causality.add_leaky_controls(add_features(bars, spec, keys), keys)

    labeled = read_table(spark, source, LABELED_BARS, source_format, symbol)
    return publish_causality_audit(labeled, output_dir, add_features_and_controls)


def publish_causality_audit(
    labeled: DataFrame,
    output_dir: str,
    feature_func: causality.Computation = add_features,
    cutoff_strategy: causality.CutoffStrategy = causality.period_end_cutoffs(),
) -> DataFrame:
    """Write the leakage audit for ``feature_func``. Leaks are logged but do not fail the job."""
    report = causality.causality_audit(labeled, feature_func, cutoff_strategy)
    written = write_table(report, f"{output_dir}/{CAUSALITY_TABLE}")
    for feature, count in (
        written.filter("verdict = 'leaks'").groupBy("feature").count().collect()
    ):
        log.warning("%s uses later rows in %d series", feature, count)
    return written


def publish_manifest(configs: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine invalid configs with a reason, and write the manifest for the valid ones."""
    write_table(
        feature_configs.rejected_configs(configs),
        f"{output_dir}/{REJECTED_CONFIGS_TABLE}",
    )
    return write_table(
        feature_configs.feature_manifest(configs), f"{output_dir}/{MANIFEST_TABLE}"
    )


def compare_configs(labeled: DataFrame, configs: DataFrame) -> DataFrame:
    """Compute the features for each valid saved config. Invalid configs are logged and skipped."""
    rejection_counts = (
        feature_configs.rejected_configs(configs).groupBy("reason").count()
    )
    for reason, count in rejection_counts.collect():
        log.warning("left out %d configs: %s", count, reason)
    feature_sets = feature_configs.collect_planned_features(
        feature_configs.feature_manifest(configs)
    )
    return feature_configs.compute_features_by_config(labeled, feature_sets)


def _describe_features(spark: SparkSession, output_dir: str, spec: FeatureSpec) -> None:
    manifest = (
        {"ordinal": ordinal, "feature": f.name, "feature_group": f.group}
        | dataclasses.asdict(f)
        for ordinal, f in enumerate(spec.features, start=1)
    )
    lines_by_file = {
        NAMES_FILE: spec.names,
        MANIFEST_FILE: map(json.dumps, manifest),
        CONFIG_FILE: [json.dumps(spec.to_config(), indent=2)],
    }
    for name, lines in lines_by_file.items():
        files.write_text(
            spark, f"{output_dir}/{name}", "".join(f"{line}\n" for line in lines)
        )


def _log_audit(audit: Observation, spec: FeatureSpec) -> None:
    try:
        metrics = audit.get
    except Py4JJavaError:
        # Spark prunes an empty input along with its observation, so fetching the metrics fails.
        metrics = {}
    first_indexes = ((feature, metrics.get(feature.name)) for feature in spec.features)
    violations = [
        f.name for f, index in first_indexes if index is not None and index < f.warmup
    ]
    if violations:
        log.warning(
            "some series have values during warm-up in %s", ", ".join(violations)
        )
    rows_in = metrics.get("rows_in", 0)
    rows_out = metrics.get("rows_out", 0)
    counts = (rows_in, rows_in - rows_out, rows_out, len(spec.names))
    log.info("%d rows in, %d dropped, %d out, with %d features", *counts)
