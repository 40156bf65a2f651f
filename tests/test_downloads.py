"""End-to-end tests from each download format to the feature matrix, using synthetic data."""

from pathlib import Path

import pandas as pd
import pytest

from barflow.jobs.daily import run_daily, run_on_downloads
from barflow.jobs.ingest import PARSED_TABLE, ingest_downloads
from barflow.jobs.validation import COLUMNS_TABLE, validate_labeled
from barflow.operators.labels import label_bars
from barflow.plans.defaults import AS_OF
from barflow.plans.quality import dataset_profile
from barflow.sources.schemas import LABELED_BARS, PROVIDER_FILES
from barflow.sources.workspace import create_small_df
from tests.frames import make_bars, column, jan, zigzag_closes
from tests.market import after_close, weekdays

pytestmark = pytest.mark.usefixtures("side_by_side")

DAYS = weekdays(jan(2), 24)
CLOSES = zigzag_closes(24)
HEADER = "Date,Open,High,Low,Close,Volume\n,ACME,ACME,ACME,ACME,ACME\n"
BODY = HEADER + "".join(
    f"{day},1,999,0,{close},10.0\n" for day, close in zip(DAYS, CLOSES)
)
CORRECTION = f"{HEADER}{DAYS[21]},1,999,0,5,10\n{DAYS[21]},1,999,0,7,\n"


def make_downloads(spark, bodies):
    rows = [
        (file_id, "ACME", after_close(jan(1)), body) for file_id, body in bodies.items()
    ]
    return create_small_df(spark, rows, PROVIDER_FILES.schema)


def test_reads_csv_with_two_header_rows(spark, tmp_path, out):
    (tmp_path / "acme.csv").write_text(BODY)
    matrix = run_daily(
        spark, str(tmp_path / "acme.csv"), out, ["ACME"], AS_OF, source_format="csv"
    )
    assert column(matrix, "close") == CLOSES[20:23]


def test_reads_parquet_with_volume_stored_as_double(spark, tmp_path, out):
    bars_pdf = pd.DataFrame(
        {"Date": DAYS, "Open": 1, "High": 999, "Low": 0, "Close": CLOSES}
    )
    bars_pdf.assign(Volume=[10.0] * 21 + [None, 30.0, 40.0]).to_parquet(
        tmp_path / "acme.parquet"
    )
    matrix = run_daily(spark, str(tmp_path / "acme.parquet"), out, ["ACME"], AS_OF)
    assert column(matrix, "volume") == [10, 10, 30]


def test_ingest_preserves_file_and_line_order(spark, out):
    ingest_downloads(make_downloads(spark, {2**62: CORRECTION, 3: BODY}), out)
    matrix = run_daily(spark, f"{out}/{PARSED_TABLE}", out, as_of=AS_OF)
    assert column(matrix, "close") == [CLOSES[20], 7, CLOSES[22]]


def test_invalid_downloads_are_quarantined_and_do_not_overwrite_tables(spark, out):
    matrix = run_on_downloads(
        make_downloads(spark, {9: CORRECTION, 3: BODY, 4: "busy"}), out
    )
    assert column(matrix, "file_id") == [3, 9, 3]
    assert spark.read.parquet(f"{out}/quarantined_downloads").first().file_id == 4

    files_before = sorted(Path(out).rglob("part-*"))
    with pytest.raises(ValueError, match="two bars"):
        run_on_downloads(make_downloads(spark, {1: CORRECTION, 2: None}), out)
    assert sorted(Path(out).rglob("part-*")) == files_before


def test_reports_reflect_stored_schema(spark, tmp_path, out):
    source = LABELED_BARS.path(str(tmp_path))
    labeled = label_bars(make_bars(spark, CLOSES))
    drifted_columns = {
        "volume": labeled.volume * 1.0,
        "adj_close": labeled.close,
        "note": labeled.symbol,
    }
    labeled.withColumns(drifted_columns).write.parquet(source)

    validate_labeled(spark, source, AS_OF, output_dir=out)
    types = dict(
        row[:2] for row in spark.read.parquet(f"{out}/{COLUMNS_TABLE}").collect()
    )
    assert [types.get(name) for name in (*drifted_columns, "seq")] == [
        "double",
        "double",
        "string",
        None,
    ]
    profile = (
        dataset_profile(spark, str(tmp_path)).where("column_name = 'volume'").first()
    )
    assert (profile.data_type, profile.max_value) == ("double", 122)
