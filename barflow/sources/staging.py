"""Write a job's outputs to a staging directory and commit them only once all are complete.

Spark's overwrite mode empties a directory before computing the first row, and a job with several
tables replaces them minutes or hours apart. Staging leaves the previous outputs untouched during
that time. The commit then takes two renames per output. A commit marker is written first, so if the
job crashes between renames, :func:`commit_staged_output` or the next job on that directory
completes the commit.

Some object stores implement renames as copies. On those, or whenever readers must never see a mix
of old and new outputs, publish with :mod:`barflow.jobs.release`, which moves no files.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import SparkSession

from barflow.sources import files

STAGED_FOLDER = "_staged"
REPLACED_FOLDER = "_replaced"
NOTE_FILE = "_publishing.json"


class StagingPath(str):
    """The path of a staging directory. It has no readers yet, so jobs write to it directly."""


@contextmanager
def staged(
    spark: SparkSession, output_dir: str, run_id: str | None = None
) -> Iterator[str]:
    """Yield a staging directory whose entries replace those in ``output_dir`` on success.

    Attempts with the same ``run_id`` share a directory. Replaced outputs move to ``_replaced``,
    and a failed job's output stays in ``_staged``; both are safe to delete between runs.
    """
    if isinstance(output_dir, StagingPath):
        yield output_dir
        return
    commit_staged_output(spark, output_dir)
    attempt_id = uuid.uuid4().hex
    run_name = attempt_id if run_id is None else f"run-{quote(run_id, safe='')}"
    marker = {
        "from": f"{STAGED_FOLDER}/{run_name}",
        "aside": f"{REPLACED_FOLDER}/{attempt_id}",
    }
    yield StagingPath(f"{output_dir}/{marker['from']}")
    files.write_text(spark, f"{output_dir}/{NOTE_FILE}", json.dumps(marker))
    commit_staged_output(spark, output_dir)


@contextmanager
def replacement_for(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a write path for one table, so an existing table at ``path`` survives a failed write."""
    if not files.exists(spark, path):
        yield path
        return
    parent_dir, _, name = files.qualify_path(spark, path).rpartition("/")
    with staged(spark, parent_dir) as staging_dir:
        yield f"{staging_dir}/{name}"


def commit_staged_output(spark: SparkSession, output_dir: str) -> None:
    """Move a completed job's staged outputs into place. Idempotent and safe to retry at any point."""
    marker = files.read_json(spark, f"{output_dir}/{NOTE_FILE}")
    if marker is None:
        return
    names = files.child_names(spark, f"{output_dir}/{marker['from']}")
    for name in (
        n for n in names if n not in (STAGED_FOLDER, REPLACED_FOLDER, NOTE_FILE)
    ):
        target_path = f"{output_dir}/{name}"
        if files.exists(spark, target_path):
            files.rename(spark, target_path, f"{output_dir}/{marker['aside']}/{name}")
        files.rename(spark, f"{output_dir}/{marker['from']}/{name}", target_path)
        spark.catalog.refreshByPath(target_path)
    files.write_text(spark, f"{output_dir}/{NOTE_FILE}", json.dumps(None))
