"""Per-file validation, reading and reporting for directories with schema drift (synthetic data)."""

import datetime as dt
import gzip
import math
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barflow import cli
from barflow.columns import PRICES
from barflow.jobs import archive, refresh
from barflow.jobs.validation import COLUMNS_TABLE, validate_labeled
from barflow.plans.defaults import AS_OF
from barflow.sources.census import SMALL_FILE_COUNT, FileInventory
from barflow.sources.readers import read_table
from barflow.sources.schemas import ARCHIVED_BARS, PROVIDER_BARS
from tests.compare import assert_same_rows
from tests.frames import column, jan, get_physical_plan

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_download(days, **overrides):
    """Build one bar per given day of January. An override sets a column, or drops it if None."""
    days = list(days)
    columns = {"seq": days, "symbol": ["A"] * len(days), "date": [*map(jan, days)]}
    columns |= dict.fromkeys(PRICES, [*map(float, days)]) | {
        "volume": [10 * day for day in days]
    }
    return pa.table(
        {name: v for name, v in (columns | overrides).items() if v is not None}
    )


def write_download_folder(tmp_path, tables, **options):
    for name, table in tables.items():
        path = tmp_path / "down loads" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        if isinstance(table, bytes):
            path.write_bytes(table)
        else:
            pq.write_table(table, path, **options)
    return str(tmp_path / "down loads")


def late_evening_timestamps(days, arrow_type):
    return pa.array([dt.datetime(2024, 1, day, 23, 30) for day in days], arrow_type)


def test_refresh_error_names_later_file_missing_close_column(spark, tmp_path, out):
    tables = {
        "1.parquet": make_download([2, 3, 4]),
        "2.parquet": make_download([5, 8], close=None),
    }
    with pytest.raises(ValueError, match=r"2\.parquet: missing columns close"):
        refresh.refresh_bars(
            spark, write_download_folder(tmp_path, tables), out, as_of=AS_OF
        )
    assert not Path(out).exists()


def test_files_with_mixed_types_are_conformed_to_one_schema(spark, tmp_path):
    wide_table = make_download([8], adj_close=[7.5], dividends=[0.0])
    tables = {
        "plain": make_download([2]),
        "gap [1]": make_download([3, 4], volume=[30.0, math.nan], note=["x", "y"]),
        "narrow {a,b}": make_download(
            [5], volume=pa.array([50], "uint32"), low=pa.array([5], "int8")
        ),
        "shouting": wide_table.rename_columns(
            [n.upper().replace("_", " ") for n in wide_table.schema.names]
        ),
        "text": make_download([9], date=["2024-01-09 23:30:00-11:00"], volume=["90.0"]),
        "pandas": make_download(
            [10],
            date=late_evening_timestamps([10], "timestamp[ns]"),
            adj_close=pa.nulls(1),
        ),
        "coded": make_download([11], symbol=pa.array(["A"]).dictionary_encode()),
    }
    days = [2, 3, 4, 5, 8, 9, 10, 11]
    expected = make_download(
        days,
        volume=[None if day == 4 else 10 * day for day in days],
        adj_close=[7.5 if day == 8 else None for day in days],
    )
    assert_same_rows(
        read_table(spark, write_download_folder(tmp_path, tables), ARCHIVED_BARS),
        expected,
    )


def test_files_share_scan_unless_projected_schemas_differ(spark, tmp_path):
    reordered = make_download([3], note=["x"]).select([8, *reversed(range(8))])
    tables = {
        "a": make_download([2]),
        "b": reordered,
        "c": make_download([4], volume=[40.0]),
    }
    bars = read_table(spark, write_download_folder(tmp_path, tables), ARCHIVED_BARS)
    assert get_physical_plan(bars).count("FileScan") == 2
    assert column(bars, "volume") == [20, 30, 40]


def test_volume_cast_is_exact_and_null_on_int64_overflow(spark, tmp_path):
    doubles = [2.0**62 + 1024, 2.0**63, -(2.0**63), -1e19, math.inf]
    unsigned = pa.array([2**63 - 1, 2**63], "uint64")
    tables = {
        "a": make_download(range(1, 6), volume=doubles),
        "b": make_download([6, 7], volume=unsigned),
    }
    volumes = column(
        read_table(spark, write_download_folder(tmp_path, tables), ARCHIVED_BARS),
        "volume",
    )
    assert volumes == [2**62 + 1024, None, -(2**63), None, None, 2**63 - 1, None]


@pytest.mark.parametrize(
    "kind", [pa.date32(), pa.timestamp("us"), pa.timestamp("ms", "UTC")], ids=str
)
def test_date_range_filter_is_pushed_down(spark, tmp_path, kind):
    days = range(1, 9)
    source = write_download_folder(
        tmp_path, {"a": make_download(days, date=late_evening_timestamps(days, kind))}
    )
    bars = refresh.scan_bars(spark, source, start=jan(3), end=jan(6))
    pushdown_pattern = r"PushedFilters: \[IsNotNull\(date\), GreaterThanOrEqual\(date,2024-01-03.*LessThan\("
    assert re.search(pushdown_pattern, get_physical_plan(bars))
    assert column(bars, "date") == [jan(3), jan(4), jan(5)]


def test_partitions_outside_date_range_are_pruned(spark, tmp_path):
    tables = {
        f"symbol=07/date={jan(day)}/part": make_download(
            [day], symbol=None, date=None, volume=[volume]
        )
        for day, volume in {2: 20, 3: 30.0, 4: 40, 5: 50.0}.items()
    }
    source = write_download_folder(tmp_path, tables)
    bars = read_table(spark, source, PROVIDER_BARS, dates=(jan(3), jan(5)))
    for day in (2, 5):
        Path(source, f"symbol=07/date={jan(day)}/part").write_bytes(
            b"would fail if it were read"
        )
    assert (
        len(
            re.findall(
                r"PartitionFilters: \[isnotnull\(date#\d+\), \(date",
                get_physical_plan(bars),
            )
        )
        == 2
    )
    assert [(bar.symbol, bar.volume) for bar in sorted(bars.collect())] == [
        ("07", 30),
        ("07", 40),
    ]


def test_large_directory_footers_are_read_on_executors(spark, tmp_path):
    tables = {
        f"{n:02d}": make_download([2, 3], seq=None) for n in range(SMALL_FILE_COUNT + 5)
    }
    tables |= {
        "98": make_download([2], seq=None, volume=[7.0]),
        "99": make_download([3], close=None),
    }
    inventory = FileInventory(spark, write_download_folder(tmp_path, tables))
    layout_counts = [
        (layout.file_count, layout.row_count) for layout in inventory.layouts
    ]
    assert layout_counts == [
        (SMALL_FILE_COUNT + 5, 2 * SMALL_FILE_COUNT + 10),
        (1, 1),
        (1, 1),
    ]
    assert inventory.file_columns().count() == sum(
        table.num_columns for table in tables.values()
    )

    Path(inventory.path, "99").unlink()
    bars = read_table(spark, inventory.path, ARCHIVED_BARS)
    assert column(bars, "volume", order="seq") == [20, 30] * (SMALL_FILE_COUNT + 5) + [
        7
    ]


def test_reads_from_hadoop_only_filesystem(spark, tmp_path):
    write_download_folder(
        tmp_path, {"a": make_download([2]), "b": make_download([3], volume=[30.0])}
    )
    mount_key = "fs.viewfs.mounttable.archive.link./in"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    bars = read_table(spark, "viewfs://archive/in/down loads", ARCHIVED_BARS)
    assert column(bars, "volume") == [20, 30]


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path, out):
    reordered_csv = (
        b",VOLUME,Close,Adj Close,Low,High,Open,date\n0,9,8,7,6,5,4,2024-01-03"
    )
    tables = {
        "1.csv": b"\xef\xbb\xbfDate,Open,High,Low,Close,Volume\n2024-01-02,1,2,3,4,5\n",
        "2.csv.gz": gzip.compress(reordered_csv),
        "3.csv": b"Date,Open,High,Low,Volume\n2024-01-04,1,2,3,4\n",
    }
    source = write_download_folder(tmp_path, tables)
    bars = archive.load_archive(
        spark, source, out, end=AS_OF, source_format="csv", symbol="A"
    )
    assert [bar[1:] for bar in sorted(bars.collect())] == [
        ("A", jan(2), 1, 2, 3, 4, 5, None),
        ("A", jan(3), 4, 5, 6, 8, 9, 7),
    ]
    with pytest.raises(ValueError, match=r"3\.csv: missing columns close"):
        read_table(spark, source, PROVIDER_BARS, "csv", "A")


def test_invalid_files_are_reported_or_fail_strict_load(spark, tmp_path, out):
    tables = {
        "good": make_download([2, 3, 30], symbol=None),
        "thin": make_download([4], close=None, volume=None),
        "twice": make_download([5], Close=[1.0]),
        "nested": make_download([8], open=[[1.0]], date=[20240108]),
        "cut off": b"PAR1 and then the connection dropped",
    }
    command = [
        "load-archive",
        "--source",
        write_download_folder(tmp_path, tables),
        "--output-dir",
        out,
    ]
    command += ["--start", "2024-01-03", "--end", "2024-01-30"]
    with pytest.raises(ValueError, match="thin: missing columns close, volume"):
        cli.run_command(spark, cli.build_parser().parse_args([*command, "--strict"]))
    assert not Path(out).exists()

    for _ in range(2):
        bars = cli.run_command(spark, cli.build_parser().parse_args(command))
    assert bars.collect() == [(3, None, jan(3), 3, 3, 3, 3, 30, None)]
    rejected = spark.read.parquet(f"{out}/{archive.REJECTED_TABLE}").collect()
    assert {Path(row.file).name: row[1:] for row in rejected} == {
        "thin": (1, "missing_columns", "close,volume"),
        "twice": (1, "repeated_columns", "close"),
        "nested": (1, "mistyped_columns", "date,open"),
        "cut off": (None, "unreadable", ""),
    }


def test_inspect_archive_reports_date_range_of_each_schema_change(spark, tmp_path, out):
    def make_fetched_download(days, **overrides):
        return make_download(
            days,
            fetched_at=late_evening_timestamps(days, "timestamp[ns]"),
            low=None,
            **overrides,
        )

    tables = {
        "a": make_fetched_download([2, 3], volume=[None, 1]),
        "b": make_fetched_download(
            [4, 5, 8], volume=[math.inf, math.nan, 1.0], **{"Adj Close": [1.0, None, 2]}
        ),
        "c": make_fetched_download([9], close=None),
        "empty": make_fetched_download([2]).slice(0, 0),
    }
    column_stats = archive.inspect_archive(
        spark, write_download_folder(tmp_path, tables), out
    ).collect()
    report = {row[:2]: row[2:] for row in column_stats}
    assert report["volume", "bigint"] == (True, 3, 3, 1, jan(2), jan(9), "mixed")
    assert report["volume", "double"] == (True, 1, 3, 2, jan(4), jan(8), "mixed")
    assert report["close", "absent"] == (True, 1, 1, None, jan(9), jan(9), "missing")
    assert report["low", "absent"] == (True, 4, 6, None, jan(2), jan(9), "missing")
    assert report["adj_close", "double"] == (False, 1, 3, 1, jan(4), jan(8), "partial")
    assert report["fetched_at", "timestamp"] == (
        False,
        4,
        6,
        0,
        jan(2),
        jan(9),
        "uniform",
    )
    for name in {row.column_name for row in column_stats}:
        assert (
            sum(row.file_count for row in column_stats if row.column_name == name) == 4
        )


def test_validation_reports_schema_drift_across_files(spark, tmp_path, out):
    def make_labeled_download(day, **overrides):
        return make_download(
            [day], daily_return=[0.1], next_day_return=[0.1], target=[1], **overrides
        )

    tables = {
        "a": make_labeled_download(2),
        "b": make_labeled_download(3),
        "c": make_labeled_download(4, volume=[4.0], note=["late"]),
    }
    report = validate_labeled(
        spark, write_download_folder(tmp_path, tables), AS_OF, output_dir=out
    )
    assert report.first().row_count == 3
    drift_df = spark.read.parquet(f"{out}/{COLUMNS_TABLE}").where("status != 'uniform'")
    assert sorted(
        drift_df.select("column_name", "data_type", "file_count").collect()
    ) == [
        ("note", "absent", 2),
        ("note", "string", 1),
        ("volume", "bigint", 2),
        ("volume", "double", 1),
    ]


def test_directory_without_data_files_returns_empty_tables(spark, tmp_path, out):
    source = write_download_folder(tmp_path, {"_SUCCESS": b""})
    assert archive.load_archive(spark, source, out).dtypes == list(
        ARCHIVED_BARS.types.items()
    )
    assert archive.inspect_archive(spark, source, out).count() == 0
