"""Incrementally update bars, labels, features and data quality counts as market data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    to_date,
    trunc,
    xxhash64,
)

from barflow.columns import BAR_KEY, OHLCV
from barflow.functions.bars import any_negative, has_invalid_range
from barflow.functions.checks import MAX_AGE_DAYS
from barflow.functions.numeric import all_not_null
from barflow.jobs.ingest import QUARANTINE_TABLE, MergedBars
from barflow.operators.downloads import (
    dedupe_parsed_bars,
    parse_downloads,
    get_rejected_downloads,
)
from barflow.operators.drift import compute_bin_counts, compute_psi_against_baseline
from barflow.operators.features import add_features
from barflow.operators.labels import add_daily_return, label_bars
from barflow.operators.trades import (
    finalize_bars,
    merge_partial_bars,
    build_partial_bars,
    filter_valid_trades,
)
from barflow.sources.keyed_table import KeyedTable
from barflow.sources.lookup import KeyLookup
from barflow.sources.monthly import append_by_month, read_matching_days
from barflow.sources.schemas import BAR_COLUMNS, LABEL_COLUMNS, feature_columns
from barflow.sources.workspace import cached
from barflow.spec import DEFAULT_SPEC, FeatureSpec
from barflow.streaming.landing import StreamSource, no_rows
from barflow.streaming.runner import run_stream

_BIN_KEY = ("feature", "period", "bin")
_DRIFT_KEY = ("feature", "week_start")
_BIN_COLUMNS = "feature int, period date, bin int, count bigint"
_DRIFT_COLUMNS = (
    "feature string, week_start date, row_count bigint, psi double, drifted boolean"
)


def maintain_daily_bars(
    trades: StreamSource, output_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain daily bars from a trade stream that may contain duplicate and late trades.

    Duplicates can only be detected from previously seen trade IDs, so those are stored in a
    journal. Each batch aggregates only its new trades and merges them into the stored bars.
    """
    journal_path = f"{output_dir}/trade_journal"
    bars_path = f"{output_dir}/daily_bars"
    schema = build_partial_bars(_prepare_trades(no_rows(trades)), "date").schema
    bars_table = KeyedTable(trades.sparkSession, bars_path, schema, BAR_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        trades_df = _prepare_trades(batch_df)
        entries_df = trades_df.select(
            "trade_id", *BAR_KEY, lit(batch_id).cast("bigint").alias("batch")
        )
        # Trade IDs tend to increase, so a range filter lets the scan skip most of the journal.
        id_stats_df = trades_df.agg(F.min("trade_id"), F.max("trade_id"), count("*"))
        min_id, max_id, trade_count = id_stats_df.first()
        journal_filter = (col("batch") < batch_id) & col("trade_id").between(
            min_id, max_id
        )
        new_df = trades_df.join(
            read_matching_days(journal_path, entries_df).filter(journal_filter),
            "trade_id",
            "left_anti",
        )
        with cached(build_partial_bars(new_df, "date", trade_count)) as partial_bars_df:
            existing_df = bars_table.matching(KeyLookup(partial_bars_df, *BAR_KEY))
            bars_table.upsert(
                merge_partial_bars(partial_bars_df.unionByName(existing_df), "date"),
                batch_id,
            )
        # A replayed batch appends its IDs to the journal again, which is harmless.
        append_by_month(entries_df, journal_path)

    run_stream(trades, process_batch, output_dir, every)
    return finalize_bars(bars_table.read())


def maintain_downloaded_bars(
    downloads: StreamSource, output_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain the latest downloaded bar per symbol and date, and quarantine invalid files."""
    spark = downloads.sparkSession
    schema = f"{BAR_COLUMNS}, file_id bigint, line_no int"
    bars_table = KeyedTable(spark, f"{output_dir}/newest_bars", schema, BAR_KEY)
    quarantine_schema = get_rejected_downloads(no_rows(downloads)).schema
    quarantine_table = KeyedTable(
        spark, f"{output_dir}/{QUARANTINE_TABLE}", quarantine_schema, ["file_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.upsert(get_rejected_downloads(batch_df), batch_id)
        with cached(dedupe_parsed_bars(parse_downloads(batch_df))) as parsed_df:
            existing_df = bars_table.matching(KeyLookup(parsed_df, *BAR_KEY))
            bars_table.upsert(
                dedupe_parsed_bars(parsed_df.unionByName(existing_df)), batch_id
            )

    run_stream(downloads, process_batch, output_dir, every)
    return bars_table.read()


def maintain_labeled_bars(
    provider_bars: StreamSource, output_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain cleaned bars, labeled once the next close is known and updated after corrections."""
    spark = provider_bars.sparkSession
    merged_bars = MergedBars(spark, output_dir)
    schema = f"{BAR_COLUMNS}, {LABEL_COLUMNS}"
    labeled_table = KeyedTable(
        spark, f"{output_dir}/live_labeled_bars", schema, BAR_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        series_df = merged_bars.take_in(batch_df, batch_id, lookback=1, lookahead=1)
        labeled_table.upsert(label_bars(series_df).filter("stale"), batch_id)

    run_stream(provider_bars, process_batch, output_dir, every)
    return labeled_table.read()


def maintain_features(
    provider_bars: StreamSource,
    output_dir: str,
    every: str | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Maintain features for bars with a complete feature set. Corrections may update or delete rows."""
    features = _IncrementalFeatures(provider_bars.sparkSession, output_dir, spec)
    run_stream(provider_bars, features.apply, output_dir, every)
    return features.table.read()


def monitor_feature_drift(
    provider_bars: StreamSource,
    baseline: DataFrame,
    output_dir: str,
    every: str | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Track each feature's weekly population stability index (PSI) against a stored baseline.

    Weekly bin counts are maintained incrementally. Each batch adds the feature rows it writes and
    subtracts the rows they replace, so it reads no others. The counts are specific to the
    baseline's bin edges; if the edges change, they are recomputed once from all stored rows.
    """
    spark = provider_bars.sparkSession
    features = _IncrementalFeatures(spark, output_dir, spec)
    edges_df = baseline.select("feature", "edges")
    edges_hash = edges_df.agg(F.hex(bit_xor(xxhash64("*")))).first()[0]
    counts_table = KeyedTable(
        spark, f"{output_dir}/bins/{edges_hash}", _BIN_COLUMNS, _BIN_KEY
    )
    drift_table = KeyedTable(
        spark, f"{output_dir}/feature_drift", _DRIFT_COLUMNS, _DRIFT_KEY
    )

    def count_weekly_bins(df: DataFrame) -> DataFrame:
        return compute_bin_counts(df, spec.names, edges_df, trunc("date", "week"))

    def refresh_drift() -> None:
        features_version = features.table.latest_version()
        counts_version = counts_table.latest_version()
        if counts_version != features_version:
            if counts_version == features.table.latest_version(before=features_version):
                added_df = features.table.written_by(features_version)
                removed_counts_df = count_weekly_bins(
                    features.table.displaced_by(features_version)
                )
            else:
                added_df = features.table.read()
                removed_counts_df = counts_table.read()
            deltas_df = count_weekly_bins(added_df).unionAll(
                removed_counts_df.withColumn("count", -col("count"))
            )
            grouped_by_bin = (
                counts_table.read().unionAll(deltas_df).groupBy(*counts_table.keys)
            )
            changed_counts_df = counts_table.differing(
                grouped_by_bin.agg(F.sum("count").alias("count"))
            )
            counts_table.upsert(
                changed_counts_df, features_version, remove_if=col("count") == 0
            )
        weekly_psi_df = compute_psi_against_baseline(counts_table.read(), baseline)
        drift_table.replace(weekly_psi_df.withColumnRenamed("period", "week_start"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        features.apply(batch_df, batch_id)
        refresh_drift()

    initial_version = features.table.latest_version()
    run_stream(provider_bars, process_batch, output_dir, every)
    if (
        initial_version is not None
        and initial_version == features.table.latest_version()
    ):
        # No new data arrived, but the baseline may have changed.
        refresh_drift()
    return drift_table.read()


def monitor_feed(
    provider_bars: StreamSource, output_dir: str, every: str | None = None
) -> DataFrame:
    """Track data quality counts per fetch date. Each batch is added to the totals exactly once."""

    def count_issues(batch_df: DataFrame) -> DataFrame:
        # Rows without a fetch timestamp have a null fetch date, which cannot be used as a key.
        return feed_faults(batch_df).withColumn("day_key", concat_ws("", "fetch_day"))

    schema = count_issues(no_rows(provider_bars)).schema
    group_columns = ("day_key", "fetch_day")
    table = KeyedTable(
        provider_bars.sparkSession, f"{output_dir}/feed_faults", schema, ["day_key"]
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in schema.names if name not in group_columns
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped_by_day = (
            count_issues(batch_df).unionByName(table.read()).groupBy(*group_columns)
        )
        table.upsert(table.differing(grouped_by_day.agg(*sum_exprs)), batch_id)

    run_stream(provider_bars, process_batch, output_dir, every)
    return table.read().drop("day_key")


def feed_faults(provider_bars: DataFrame) -> DataFrame:
    """Count the rows with each data quality issue per fetch date, for batch or streaming input."""
    fetch_day = to_date("fetched_at")
    issue_conditions = {
        "undated_rows": isnull("date"),
        "incomplete_rows": ~all_not_null(OHLCV),
        "negative_rows": any_negative(OHLCV),
        "broken_range_rows": has_invalid_range(),
        "zero_volume_rows": col("volume") == 0,
        "old_rows": datediff(fetch_day, to_date("date")) > MAX_AGE_DAYS,
    }
    return provider_bars.groupBy(fetch_day.alias("fetch_day")).agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )


def _prepare_trades(trades: DataFrame) -> DataFrame:
    return filter_valid_trades(trades).withColumn("date", to_date("traded_at"))


class _IncrementalFeatures:
    """Merged bars and the feature table that is incrementally derived from them."""

    def __init__(self, spark: SparkSession, output_dir: str, spec: FeatureSpec) -> None:
        self.bars = MergedBars(spark, output_dir)
        self.spec = spec
        path = f"{output_dir}/live_features"
        self.table = KeyedTable(spark, path, feature_columns(spec), BAR_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        series_df = self.bars.take_in(
            batch_df, batch_id, lookback=self.spec.warmup, lookahead=0
        )
        updates_df = add_features(add_daily_return(series_df), self.spec).filter(
            "stale"
        )
        self.table.upsert(
            updates_df, batch_id, remove_if=~all_not_null(self.spec.names)
        )
