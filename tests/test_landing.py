"""Streams and predefined queries validate every file, like the core jobs. All data is synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barflow.plans import streams, streams_sql
from barflow.sources.census import SMALL_FILE_COUNT
from barflow.sources.readers import load
from barflow.sources.schemas import (
    LABELED_BARS,
    PREDICTIONS,
    PROVIDER_BARS,
    PROVIDER_FILES,
    TRADES,
)
from tests.compare import assert_same_rows, run_sql
from tests.frames import column, jan, get_physical_plan
from tests.test_archives import make_download, late_evening_timestamps

pytestmark = pytest.mark.usefixtures("side_by_side")

# Maps each stream to its input tables and one required column per table.
REQUIRED_COLUMNS = {
    "stream_daily_bars": [(TRADES, "shares")],
    "stream_file_ingest": [(PROVIDER_FILES, "file_id")],
    "stream_quality_monitor": [(PROVIDER_BARS, "fetched_at")],
    "stream_prediction_outcomes": [(PREDICTIONS, "model_id"), (LABELED_BARS, "target")],
    "stream_model_health": [(PREDICTIONS, "probability"), (LABELED_BARS, "date")],
}


def write_landing_file(data_dir, name, table, table_spec=PROVIDER_BARS):
    path = Path(table_spec.path(str(data_dir)), name)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return path


def test_missing_close_column_fails_stream_until_file_is_fixed(spark, tmp_path, out):
    write_landing_file(tmp_path, "1.parquet", make_download([2, 3]))
    write_landing_file(tmp_path, "2.parquet", make_download([4, 5], close=None))
    with pytest.raises(
        StreamingQueryException, match=r"2\.parquet: missing columns close"
    ):
        streams.stream_labeled_bars(spark, str(tmp_path), out)
    assert not list(Path(out).rglob("*.parquet"))

    write_landing_file(tmp_path, "2.parquet", make_download([4, 5]))
    assert column(streams.stream_labeled_bars(spark, str(tmp_path), out), "target") == [
        1,
        1,
        1,
    ]


def test_missing_seq_column_fails_stream_until_file_is_removed(spark, tmp_path, out):
    invalid_file = write_landing_file(
        tmp_path, "1.parquet", make_download([2, 3], seq=None)
    )
    with pytest.raises(StreamingQueryException, match="missing columns seq"):
        streams.stream_labeled_bars(spark, str(tmp_path), out)
    invalid_file.unlink()
    assert streams.stream_labeled_bars(spark, str(tmp_path), out).isEmpty()


def test_stream_conforms_each_file_in_partitioned_directory(spark, tmp_path, out):
    landing_dir = tmp_path / "with space"
    write_landing_file(landing_dir, "symbol=07/plain", make_download([2], symbol=None))
    write_landing_file(
        landing_dir,
        "symbol=07/gap [1]",
        make_download([3, 4], symbol=None, volume=[30.0, float("nan")]),
    )
    write_landing_file(
        landing_dir,
        "symbol=07/renamed",
        make_download([5, 8], symbol=None, close=None, Close=[1, 2]),
    )
    labeled = streams.stream_labeled_bars(spark, str(landing_dir), out)
    assert sorted(labeled.select("symbol", "date", "close", "volume").collect()) == [
        ("07", jan(2), 2.0, 20),
        ("07", jan(3), 3.0, 30),
        ("07", jan(4), 4.0, 30),
        ("07", jan(5), 1.0, 50),
    ]


@pytest.mark.parametrize("name", REQUIRED_COLUMNS)
def test_schema_drift_does_not_change_results(spark, market_dir, tmp_path, out, name):
    for table_spec, required_col in REQUIRED_COLUMNS[name]:
        table = pq.read_table(table_spec.path(market_dir))
        drifted = table[1::2].drop_columns(required_col)
        drifted = drifted.append_column(
            required_col.upper(), table[1::2][required_col].cast(pa.string())
        )
        write_landing_file(tmp_path, "1.parquet", table[::2], table_spec)
        write_landing_file(tmp_path, "2.parquet", drifted, table_spec)
    result = getattr(streams, name)(spark, str(tmp_path), out)
    assert_same_rows(result, run_sql(getattr(streams_sql, name.upper()), market_dir))


@pytest.mark.parametrize(
    "name, lacking",
    [(name, col) for name, inputs in REQUIRED_COLUMNS.items() for _, col in inputs],
)
def test_streams_fail_on_missing_required_column(
    spark, market_dir, tmp_path, out, name, lacking
):
    for table_spec, col in REQUIRED_COLUMNS[name]:
        table = pq.read_table(table_spec.path(market_dir))
        write_landing_file(
            tmp_path,
            "1.parquet",
            table.drop_columns(col) if col == lacking else table,
            table_spec,
        )
    expected_errors = ValueError, StreamingQueryException
    with pytest.raises(
        expected_errors, match=rf"1\.parquet: missing columns {lacking}"
    ):
        getattr(streams, name)(spark, str(tmp_path), out)
    written_tables = {
        path.relative_to(out).parts[0] for path in Path(out).rglob("*.parquet")
    }
    # The model health stream records its valid label files before it reads any predictions.
    assert written_tables == ({"label_files"} if lacking == "probability" else set())


def test_monitor_counts_missing_price_as_incomplete_and_continues(spark, tmp_path, out):
    fetch_times = late_evening_timestamps([5, 5], "timestamp[ns]")
    write_landing_file(
        tmp_path,
        "1.parquet",
        make_download([2, 3], volume=[0.0, 1.0], fetched_at=fetch_times),
    )
    write_landing_file(
        tmp_path,
        "2.parquet",
        make_download([4, 5], close=None, seq=None, fetched_at=fetch_times),
    )
    (metrics,) = streams.stream_quality_monitor(
        spark, str(tmp_path), out, files_per_batch=1
    ).collect()
    assert (metrics.row_count, metrics.incomplete_rows, metrics.zero_volume_rows) == (
        4,
        2,
        1,
    )


def test_monitor_counts_rows_with_null_fetched_at_once(spark, tmp_path, out):
    for day in (2, 3, 4):
        write_landing_file(
            tmp_path, f"{day}.parquet", make_download([day], fetched_at=pa.nulls(1))
        )
    counts = streams.stream_quality_monitor(
        spark, str(tmp_path), out, files_per_batch=1
    )
    assert counts.select("fetch_day", "row_count").collect() == [(None, 3)]


@pytest.mark.parametrize("copies", [1, SMALL_FILE_COUNT])
def test_load_returns_declared_schema_for_mixed_file_schemas(spark, tmp_path, copies):
    for i in range(copies):
        write_landing_file(tmp_path, f"plain-{i}", make_download([2]))
    write_landing_file(
        tmp_path, "wide", make_download([3], volume=[30.0], adj_close=[2.5], note=["x"])
    )
    loaded_df = load(spark, str(tmp_path), PROVIDER_BARS)
    assert loaded_df.dtypes == list(PROVIDER_BARS.types.items())
    rows = loaded_df.select("volume", "adj_close", "fetched_at").collect()
    assert sorted(rows) == [*[(20, None, None)] * copies, (30, 2.5, None)]


def test_files_matching_declared_schema_use_single_scan_with_pushdown(spark, tmp_path):
    for day, extra_columns in ((2, {}), (3, {"note": ["x"]})):
        timestamps = dict.fromkeys(
            ("date", "fetched_at"), late_evening_timestamps([day], "timestamp[us]")
        )
        write_landing_file(
            tmp_path,
            str(day),
            make_download([day], adj_close=[1.0], **timestamps, **extra_columns),
        )
    plan = get_physical_plan(
        load(spark, str(tmp_path), PROVIDER_BARS).filter("seq > 2").select("seq")
    )
    assert "GreaterThan(seq,2)" in plan and "ReadSchema: struct<seq:bigint>" in plan
    assert "Union" not in plan
