import datetime as dt
import shutil
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql.functions import isnull, lit

from barflow.columns import OHLCV
from barflow.operators.cleaning import clean_bars
from barflow.sources import lookup, monthly, workspace
from barflow.sources.keyed_table import KeyedTable
from barflow.sources.readers import read_table
from barflow.sources.schemas import PROVIDER_BARS
from barflow.sources.workspace import create_small_df
from barflow.sources.writers import write_table
from tests.frames import make_bars, column, jan, get_physical_plan

CSV_HEADER = "Date,Open,High,Low,Close,Adj Close,Volume,Dividends\r\n"
KEY_VALUE_SCHEMA = "key int, value string"


def read_csv(spark, tmp_path, text):
    path = tmp_path / "bars.csv"
    path.write_bytes(text.encode())
    return read_table(spark, str(path), PROVIDER_BARS, "csv", symbol="A")


def test_single_symbol_csv_is_conformed_to_schema(spark, tmp_path):
    lines = "2024-01-03 23:30:00-11:00,inf,-inf,NaN,1.5,,100.0,0\r\n2024-01-02,1,2,3,4,5,inf,0\r\n"
    df = read_csv(spark, tmp_path, CSV_HEADER + lines)
    assert df.columns == [
        name for name in PROVIDER_BARS.schema.names if name != "fetched_at"
    ]
    assert df.collect() == [
        (0, "A", dt.datetime(2024, 1, 3), None, None, None, 1.5, 100, None),
        (1, "A", dt.datetime(2024, 1, 2), 1.0, 2.0, 3.0, 4.0, None, 5.0),
    ]


# These lines are intentionally malformed.
@pytest.mark.parametrize(
    "line",
    [
        "2024-01-02,1,2,3,four,5,6,0",
        "2024-01-02,1,2,3,4,5,6.5,0",
        "2024-02-30,1,2,3,4,5,6,0",
        "2024-01-02,1,2,3,4,5,6",
        ",A,A,A,B,A,A,A",
    ],
)
def test_malformed_csv_row_raises(spark, tmp_path, line):
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, tmp_path, CSV_HEADER + line).collect()


def test_missing_column_raises_instead_of_reading_nulls(spark, out):
    make_bars(spark, [1.0]).drop("volume").write.parquet(out)
    with pytest.raises(ValueError, match="volume"):
        read_table(spark, out, PROVIDER_BARS)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_later_file_takes_precedence_regardless_of_size(spark, tmp_path, file_format):
    input_dir = tmp_path / "new downloads"
    input_dir.mkdir()
    for name, close, num_days in (
        ("8 first", 1, 5),
        ("9 large", 2, 25),
        ("10 fix", 3, 1),
    ):
        pdf = pd.DataFrame(
            {"Date": map(jan, range(1, num_days + 1))} | dict.fromkeys(OHLCV, close)
        )
        getattr(pdf.astype({"volume": float}), f"to_{file_format}")(
            input_dir / name, index=False
        )
    bars_df = clean_bars(
        read_table(spark, str(input_dir), PROVIDER_BARS, file_format, symbol="A")
    )
    assert column(bars_df, "volume") == [3] + [2] * 24


def test_fractional_volume_in_parquet_raises(spark, out):
    make_bars(spark, [1.0]).withColumn("volume", lit(1.5)).write.parquet(out)
    with pytest.raises(Exception, match="malformed volume"):
        read_table(spark, out, PROVIDER_BARS).collect()


def test_row_order_is_preserved_across_file_splits(spark, tmp_path):
    path = tmp_path / "bars.csv"
    path.write_text(
        CSV_HEADER + "".join(f"2024-01-02,1,1,1,1,1,{n},0\n" for n in range(300))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    df = read_table(session, str(path), PROVIDER_BARS, "csv_lines", symbol="A")
    assert df.rdd.getNumPartitions() > 5
    assert column(df, "volume", order="seq") == list(range(300))


def test_snapshot_rewrites_only_changed_month_partitions(spark, out):
    schema = "symbol string, date date, value int"
    months = [dt.date(2024, n, 5) for n in (1, 2, 3)]
    table = KeyedTable(spark, out, schema, ["symbol", "date"], snapshot_every=2)
    for changes in ({0: 1, 1: 1, 2: 1}, {1: None}, {2: 2}, {2: 3}, {2: 4}, {2: 5}):
        rows = [("A", months[month], value) for month, value in changes.items()]
        table.upsert(create_small_df(spark, rows, schema), remove_if=isnull("value"))
    snapshots = sorted(Path(out).glob("*-snapshot"))
    assert [len(list(folder.glob("month_start=*"))) for folder in snapshots] == [2, 1]

    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    assert column(table.read(), "value") == [1, 5]
    assert column(table.read(before=5), "value") == [1, 4]


def test_date_range_read_prunes_other_month_partitions(spark, out):
    schema = "symbol string, date date, value int"
    months = [dt.date(2024, n, 5) for n in (1, 2, 3)]
    table = KeyedTable(spark, out, schema, ["symbol", "date"], snapshot_every=3)
    for value, dates in enumerate((months, *[months[1:]] * 3, months[:2], months[::2])):
        table.upsert(
            create_small_df(spark, [("A", day, value) for day in dates], schema)
        )
    assert column(table.read(), "value") == [5, 4, 5]

    # Corrupt the January and March files so that the read fails if it opens any of them.
    for file in Path(out).glob("*/month_start=2024-0[13]-01/*.parquet"):
        file.write_bytes(b"not Parquet")
    february_df = table.read(span=(months[1], months[1]))
    assert column(february_df, "value") == [4]
    assert "PartitionFilters: []" not in get_physical_plan(february_df)
    assert "PartitionFilters: [isnotnull(month_start" in get_physical_plan(february_df)


def test_incomplete_snapshot_is_ignored_and_rebuilt_on_next_upsert(spark, out):
    table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"], snapshot_every=2)
    for key in range(3):
        table.upsert(create_small_df(spark, [(key, "a")], KEY_VALUE_SCHEMA))
    for file in Path(out).glob("*-snapshot/*"):
        file.unlink()
    assert table.read().count() == 3
    table.upsert(create_small_df(spark, [(0, "b")], KEY_VALUE_SCHEMA))
    assert sorted(table.read().collect()) == [(0, "b"), (1, "a"), (2, "a")]
    assert all("3-snapshot" in path for path in table.read().inputFiles())


def test_upserts_update_and_delete_rows_across_snapshots(spark, out):
    table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"], snapshot_every=3)
    expected, history = {}, []
    for changes in (
        {1: "a", 2: "b"},
        {2: "c", 3: "d"},
        {1: None},
        {3: "e"},
        {1: "f", 2: None},
    ):
        history.append(dict(expected))
        table.upsert(
            create_small_df(spark, changes.items(), KEY_VALUE_SCHEMA),
            remove_if=isnull("value"),
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert dict(table.read(before=2).collect()) == history[2]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2

    superseded = table.superseded_folders()
    active_files = table.read().inputFiles() + table.read(before=4).inputFiles()
    assert len(superseded) == 4
    assert not any(folder in path for folder in superseded for path in active_files)


def test_upsert_is_atomic_and_idempotent(spark, out):
    table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"])
    table.upsert(create_small_df(spark, [(1, "a")], KEY_VALUE_SCHEMA), 0)
    table.upsert(
        create_small_df(spark, [(1, "half"), (2, "half")], KEY_VALUE_SCHEMA), 1
    )
    sorted(Path(out).glob("*/_SUCCESS"))[-1].unlink()
    assert table.read().collect() == [(1, "a")]

    table.upsert(create_small_df(spark, [(1, "b")], KEY_VALUE_SCHEMA), 1)
    table.upsert(create_small_df(spark, [(1, "replayed")], KEY_VALUE_SCHEMA), 1)
    assert table.read().collect() == [(1, "b")]


def test_lookup_pushes_down_date_range_and_short_symbol_list(spark, out, monkeypatch):
    stored_df = write_table(
        make_bars(spark, [1.0, 2.0, 3.0]).union(make_bars(spark, [4.0], "B")), out
    )
    batch_df = create_small_df(
        spark, [("A", jan(2)), ("A", jan(4))] * 2, "symbol string, date date"
    )

    matched_df = lookup.KeyLookup(batch_df, "symbol", "date").within(stored_df)
    assert "GreaterThanOrEqual(date,2024-01-02)" in get_physical_plan(matched_df)
    assert "EqualTo(symbol,A)" in get_physical_plan(
        lookup.KeyLookup(batch_df, "symbol").within(stored_df)
    )
    assert column(matched_df, "close") == [1.0, 3.0]

    monkeypatch.setattr(lookup, "MAX_LISTED_SYMBOLS", 0)
    assert column(lookup.KeyLookup(batch_df, "symbol").within(stored_df), "close") == [
        1.0,
        2.0,
        3.0,
    ]


def test_overwrite_date_range_rewrites_only_affected_months(spark, out):
    def make_df(value, *month_days):
        rows = [(dt.date(2024, *month_day), value) for month_day in month_days]
        return create_small_df(spark, rows, "date date, value string")

    monthly.write_by_month(
        make_df("old", (1, 5), (2, 5), (2, 20), (3, 5), (4, 5), (4, 10)), out
    )
    january_files = sorted(Path(out).glob("*2024-01-01/*"))
    for _ in range(2):
        new_df = make_df("new", (1, 6), (2, 10), (4, 9))
        result_df = monthly.overwrite_date_range(
            new_df, out, dt.date(2024, 2, 10), dt.date(2024, 4, 10)
        )
        assert [
            (f"{day:%m-%d}", value) for day, value in sorted(result_df.collect())
        ] == [
            ("01-05", "old"),
            ("02-05", "old"),
            ("02-10", "new"),
            ("04-09", "new"),
            ("04-10", "old"),
        ]
    assert sorted(Path(out).glob("*2024-01-01/*")) == january_files
    assert (
        monthly.overwrite_date_range(
            make_df("none"), out, jan(1), dt.date(2025, 1, 1)
        ).count()
        == 0
    )


def test_retry_after_failed_overwrite_preserves_rows_outside_date_range(
    spark, out, monkeypatch
):
    def truncate_partition_and_fail(df, path):
        write_table(
            df.drop("month_start").where("false"), f"{path}/month_start=2024-01-01"
        )
        raise OSError("lost the cluster")

    monthly.write_by_month(make_bars(spark, [1.0, 2.0, 3.0]), out)
    corrected_df = make_bars(spark, [7.0, 8.0, 9.0])
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(monthly, "replace_months", truncate_partition_and_fail)
        monthly.overwrite_date_range(corrected_df, out, jan(3), jan(4))
    assert column(
        monthly.overwrite_date_range(corrected_df, out, jan(3), jan(4)), "close"
    ) == [1, 8, 3]

    monthly.overwrite_date_range(corrected_df, out, jan(4), jan(5))
    assert column(
        monthly.overwrite_date_range(corrected_df, out, jan(3), jan(4)), "close"
    ) == [1, 8, 9]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.resolve_output_folder(spark).startswith(checkpoint_dir)
    assert workspace.materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
