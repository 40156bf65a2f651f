"""Tests that outputs are published atomically, regardless of where a job is interrupted."""

import datetime as dt
import hashlib
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from barflow import FeatureSpec
from barflow.jobs import daily, features, release
from barflow.jobs.refresh import LABELED_TABLE, write_bars
from barflow.jobs.validation import validate_labeled
from barflow.operators.features import feature_matrix
from barflow.operators.labels import label_bars
from barflow.operators.revisions import diff_feature_matrices
from barflow.sources import files
from barflow.sources.readers import read_table
from barflow.sources.schemas import LABELED_BARS, PROVIDER_BARS
from barflow.sources.staging import REPLACED_FOLDER, commit_staged_output, staged
from barflow.sources.workspace import create_small_df
from barflow.sources.writers import write_series
from tests.compare import assert_same_rows
from tests.frames import (
    make_bars,
    make_deliveries,
    jan,
    get_physical_plan,
    zigzag_closes,
)
from tests.market import after_close, weekdays

pytestmark = pytest.mark.usefixtures("side_by_side")

SPEC = FeatureSpec([1], [2], [], [], range_features=False)
OTHER_SPEC = FeatureSpec([2], [], [], [3])


def hash_visible_files(folder):
    """Return the SHA-1 digest of each file visible to readers, keyed by relative path."""
    paths = (
        path.relative_to(folder) for path in Path(folder).rglob("*") if path.is_file()
    )
    visible = (path for path in paths if not path.parts[0].startswith(("_", ".")))
    return {
        path: hashlib.sha1(Path(folder, path).read_bytes()).digest() for path in visible
    }


def build_source_with_correction(spark, tmp_path):
    """Write synthetic bars fetched after each close, plus a Jan 16 correction to the Jan 9 close."""
    bars = [(day, 100.0 + day.day, after_close(day)) for day in weekdays(jan(2), 14)]
    bars.append((jan(9), 50.0, after_close(jan(16))))
    rows = [
        (n, "A", after_close(d), 1, 999, 0, c, 5, None, ts)
        for n, (d, c, ts) in enumerate(bars)
    ]
    create_small_df(spark, rows, PROVIDER_BARS.schema).write.parquet(
        str(tmp_path / "source")
    )
    return str(tmp_path / "source")


def fail(*_, **__):
    raise OSError("storage went away")


def test_failed_write_preserves_matrix_names_and_config(spark, out):
    labeled = label_bars(make_bars(spark, zigzag_closes(9)))
    features.write_features(labeled, out, SPEC)
    before = hash_visible_files(out)
    failing_col = when(col("date") < jan(9), col("open")).otherwise(
        raise_error("bad disk")
    )
    with pytest.raises(Exception, match="bad disk"):
        features.write_features(
            labeled.withColumn("open", failing_col), out, OTHER_SPEC
        )
    assert hash_visible_files(out) == before

    matrix = features.write_features(labeled, out, OTHER_SPEC)
    assert Path(out, features.NAMES_FILE).read_text().split() == matrix.columns[10:]
    (backup_dir,) = Path(out, REPLACED_FOLDER).iterdir()
    assert hash_visible_files(backup_dir) == before


@pytest.mark.parametrize(
    "options", [{}, {"file_format": "csv"}, {"buckets": 2}], ids=str
)
def test_table_survives_failed_write_and_supports_self_overwrite(spark, out, options):
    stored = write_series(make_bars(spark, zigzag_closes(5)), f"{out}/bars", **options)
    failing = stored.withColumn("open", raise_error("bad disk").cast("double"))
    with pytest.raises(Exception, match="bad disk"):
        write_series(failing, f"{out}/bars", **options)
    assert (
        write_series(
            stored.filter(col("date") > jan(3)), f"{out}/bars", **options
        ).count()
        == 3
    )


def test_daily_run_failing_at_last_step_leaves_output_unchanged(
    spark, tmp_path, out, monkeypatch
):
    source = build_source_with_correction(spark, tmp_path)
    daily.run_daily(spark, source, out, as_of=jan(15), spec=SPEC)
    before = hash_visible_files(out)
    monkeypatch.setattr(features, "_describe_features", fail)
    with pytest.raises(OSError):
        daily.run_daily(spark, source, out, as_of=jan(22), spec=OTHER_SPEC)
    assert hash_visible_files(out) == before


@pytest.mark.parametrize("renames", range(4))
def test_commit_interrupted_between_renames_is_recoverable(
    spark, out, monkeypatch, renames
):
    def publish(text):
        with staged(spark, out) as folder:
            for name in ("a", "b"):
                files.write_text(spark, f"{folder}/{name}", text)

    publish("old")
    allowed_renames = iter([files.rename] * renames)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(
            files, "rename", lambda *args: next(allowed_renames, fail)(*args)
        )
        publish("new")
    for _ in range(2):
        commit_staged_output(spark, out)
    assert [Path(out, name).read_text() for name in ("a", "b")] == ["new", "new"]


def test_current_release_survives_failed_publish_at_any_step(
    spark, tmp_path, out, monkeypatch
):
    def publish(day):
        return release.publish_release(spark, source, out, as_of=jan(day), spec=SPEC)

    source = build_source_with_correction(spark, tmp_path)
    publish(15)
    first_release = release.get_current_release(spark, out)
    before = hash_visible_files(first_release.folder)
    steps = [
        (release, "validate_labeled"),
        (features, "_describe_features"),
        (files, "rename"),
    ]
    for module, step in steps:
        with monkeypatch.context() as patched, pytest.raises(OSError):
            patched.setattr(module, step, fail)
            publish(18)
        assert release.releases(spark, out) == [first_release]

    for _ in range(2):
        log = publish(18)
    assert [(row.as_of, *row[2:]) for row in log.collect()] == [
        (jan(15), 9, 8, 1, 6),
        (jan(18), 12, 11, 1, 9),
    ]
    assert hash_visible_files(first_release.folder) == before
    assert release.get_current_release(spark, out).spec(spark) == SPEC
    assert release.get_current_release(spark, out, jan(17)) == first_release
    assert len(release.find_orphaned_folders(spark, out)) == len(steps)

    changes = {
        row.date.day: row[2:] for row in release.release_changes(spark, out).collect()
    }
    assert changes[5] == ("unchanged", "", 1, 1)
    assert changes[8] == ("relabeled", "next_day_return,target", 1, 0)
    assert changes[11] == ("revised", "return_lag_1", 1, 1)
    assert changes[12] == ("added", None, None, 1)


def test_empty_input_publishes_nothing(spark, tmp_path, out):
    source = build_source_with_correction(spark, tmp_path)
    with pytest.raises(ValueError, match="no bars"):
        release.publish_release(spark, source, out, as_of=dt.date(2020, 1, 1))
    with pytest.raises(LookupError):
        release.get_current_release(spark, out)
    assert not Path(out).exists()


def test_diff_ignores_differences_within_float_tolerance(spark):
    schema = "symbol string, date date, close double, volume bigint, target int"
    old_rows = [(1e6, 2**60), (1e6, 2**60), (0.0, 2**60), (1.0, 1)]
    new_rows = [(1e6 + 9e-4, 2**60), (1e6 + 2e-3, 2**60 + 1), (2e-9, 2**60)]
    matrices = (
        create_small_df(
            spark, [("A", jan(day), *row, 1) for day, row in enumerate(rows, 1)], schema
        )
        for rows in (old_rows, new_rows)
    )
    assert [row[2:4] for row in sorted(diff_feature_matrices(*matrices).collect())] == [
        ("unchanged", ""),
        ("revised", "close,volume"),
        ("revised", "close"),
        ("removed", None),
    ]


def test_bucketed_refresh_avoids_shuffle_in_validation_and_features(spark, tmp_path):
    days = list(zip(weekdays(jan(2), 8), zigzag_closes(8)))
    deliveries = make_deliveries(
        spark, [(f"S{n}", *day, 1) for n in range(12) for day in days]
    )
    bucketed, unbucketed = (
        str(tmp_path / name) for name in ("it's bucketed 100%", "plain")
    )
    write_bars(deliveries, bucketed, buckets=3)
    write_bars(deliveries, unbucketed, buckets=0)

    def run_downstream(folder):
        source = f"{folder}/{LABELED_TABLE}"
        matrix = feature_matrix(read_table(spark, source, LABELED_BARS), SPEC)
        return validate_labeled(spark, source, jan(15)), matrix

    for result, expected in zip(run_downstream(bucketed), run_downstream(unbucketed)):
        assert "Exchange" not in get_physical_plan(
            result
        ) and "Exchange" in get_physical_plan(expected)
        assert_same_rows(result, expected)
    table_dir = Path(bucketed, LABELED_TABLE)
    assert len(list(table_dir.glob("part-*"))) == 3

    # A file from an external writer has no bucket ID, so the table must be read as unbucketed.
    external_bars = label_bars(make_bars(spark, zigzag_closes(3), "LATE"))
    external_bars.write.parquet(str(tmp_path / "stranger"))
    shutil.copy(next((tmp_path / "stranger").glob("part-*")), table_dir)
    assert run_downstream(bucketed)[0].count() == 13
