"""Corrupt files and malformed values are reported and quarantined. All test data is synthetic."""

import gzip
import math
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from barflow.jobs import archive
from barflow.sources import footers
from barflow.sources.census import SMALL_FILE_COUNT, FileInventory
from barflow.sources.readers import read_permissive, read_table
from barflow.sources.schemas import ARCHIVED_BARS
from tests.frames import column, jan, get_physical_plan
from tests.test_archives import (
    make_download,
    write_download_folder,
    late_evening_timestamps,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def to_parquet_bytes(table):
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink)
    return sink.getvalue().to_pybytes()


def with_corrupt_footer(table):
    data = to_parquet_bytes(table)
    footer_length = int.from_bytes(data[-8:-4], "little")
    return data[: -8 - footer_length] + b"\xff" * footer_length + data[-8:]


def load_january(spark, source, out, **options):
    return archive.load_archive(spark, source, out, jan(1), jan(20), **options)


@pytest.mark.parametrize("sound", [1, SMALL_FILE_COUNT + 1])
def test_rejects_empty_and_corrupt_files_regardless_of_file_count(
    spark, tmp_path, out, sound
):
    corrupt_files = {
        "no bytes+%20": b"",
        "garbled": with_corrupt_footer(make_download([3])),
        "tiny": b"PAR1",
    }
    source = write_download_folder(
        tmp_path, {str(n): make_download([2]) for n in range(sound)} | corrupt_files
    )
    assert load_january(spark, source, out).count() == sound
    rejected_df = spark.read.parquet(f"{out}/{archive.REJECTED_TABLE}").select(
        "file", "reason"
    )
    assert dict(rejected_df.collect()) == {
        f"file:{source}/{name}": "unreadable" for name in corrupt_files
    }


def test_rejects_truncated_gzip_file(spark, tmp_path, out):
    compressed = gzip.compress(
        b"Date,Open,High,Low,Close,Volume\n2024-01-02,1,2,3,4,5\n"
    )
    source = write_download_folder(
        tmp_path, {"1.csv.gz": compressed, "2.csv.gz": compressed[:20]}
    )
    assert column(load_january(spark, source, out, source_format="csv"), "close") == [4]
    (rejected,) = spark.read.parquet(f"{out}/{archive.REJECTED_TABLE}").collect()
    assert (Path(rejected.file).name, rejected.reason) == ("2.csv.gz", "unreadable")


def test_storage_error_is_not_treated_as_corrupt_file(tmp_path, monkeypatch):
    monkeypatch.setattr(
        footers.ArrowFileSystems,
        "open",
        lambda *_: pa.OSFile(str(tmp_path / "a"), "wb"),
    )
    with pytest.raises(OSError):
        list(
            footers.describe_files([pa.record_batch({"path": ["file:/a"]})], "parquet")
        )


def test_reads_large_parquet_footer():
    wide_parquet = to_parquet_bytes(pa.table({f"c{n}": [n] for n in range(3000)}))
    file_batch = pa.record_batch({"path": ["file:/a"], "content": [wide_parquet]})
    (metadata,) = next(footers.describe_files([file_batch], "parquet")).to_pylist()
    assert metadata["row_count"] == 1 and "c2999" in metadata["layout"]


def test_malformed_value_error_includes_file_path(spark, tmp_path, out):
    source = write_download_folder(
        tmp_path, {"a": make_download([2]), "b+c": make_download([3], volume=[0.5])}
    )
    error_pattern = r"malformed volume: 0\.5 in file:.*down loads/b\+c"
    with pytest.raises(SparkRuntimeException, match=error_pattern):
        read_table(spark, source, ARCHIVED_BARS).collect()
    with pytest.raises(ValueError, match=error_pattern):
        load_january(spark, source, out, strict=True)
    assert not Path(out).exists()


def test_load_quarantines_only_rows_with_malformed_values(spark, tmp_path, out):
    days = ["2024-01-08", "0000-00-00", "2024-01-10", "2024-01-11", "2024-01-30"]
    tables = {
        "halves": make_download([2, 3, 4, 5], volume=[20.0, 30.5, math.nan, 1e19]),
        "exact": make_download([6, 7], volume=[Decimal("60.00"), Decimal("70.25")]),
        "text": make_download(
            [8, 9, 10, 11, 30],
            date=days,
            close=["", "9", "n/a", "inf", "out of range"],
            volume=["80.0", "90", "1,000", None, "1"],
        ),
    }
    source = write_download_folder(tmp_path, tables)
    bars = load_january(spark, source, out).select("seq", "close", "volume")
    assert sorted(bars.collect()) == [
        (2, 2, 20),
        (4, 4, None),
        (5, 5, None),
        (6, 6, 60),
        (8, None, 80),
        (11, None, None),
    ]
    assert sorted(archive.rejected_values(spark, out).collect()) == [
        (3, "A", jan(3), "volume", "double", "30.5", f"file:{source}/halves"),
        (7, "A", jan(7), "volume", "decimal(4,2)", "70.25", f"file:{source}/exact"),
        (9, "A", None, "date", "string", "0000-00-00", f"file:{source}/text"),
        (10, "A", jan(10), "close", "string", "n/a", f"file:{source}/text"),
        (10, "A", jan(10), "volume", "string", "1,000", f"file:{source}/text"),
    ]


def test_csv_line_order_is_preserved_around_malformed_row(spark, tmp_path, out):
    header = b"Date,Open,High,Low,Close,Volume\n,A,A,A,A,A\n"
    csv_files = {
        "9.csv": header
        + b"2024-01-02,1,1,1,1,1\n2024-01-02,1,1,1,?,1\n2024-01-02,1,1,1,3,1\n",
        "10.csv": header + b"2024-01-02,1,1,1,4,1\n",
    }
    bars = load_january(
        spark,
        write_download_folder(tmp_path, csv_files),
        out,
        source_format="csv",
        symbol="A",
    )
    rejected = archive.rejected_values(spark, out).select("seq", "value").collect()
    sorted_rows = sorted(
        bars.select("seq", "close").collect() + rejected, key=lambda row: row.seq
    )
    assert [value for _, value in sorted_rows] == [1, "?", 3, 4]


def test_malformed_value_check_scans_only_files_with_unsafe_casts(spark, tmp_path):
    tables = {
        "plain": make_download([2]),
        "safe": make_download(
            [3],
            date=late_evening_timestamps([3], "timestamp[us]"),
            low=pa.array([3], "int8"),
        ),
        "doubtful": make_download([4], volume=[40.0]),
    }
    df, malformed_df = read_permissive(
        FileInventory(spark, write_download_folder(tmp_path, tables)), ARCHIVED_BARS
    )
    plan = get_physical_plan(malformed_df.select("file", "value"))
    assert plan.count("FileScan") == 1 and "ReadSchema: struct<volume:double>" in plan
    assert "Exchange" not in plan + get_physical_plan(df)
    assert column(df, "volume") == [20, 30, 40] and malformed_df.isEmpty()
