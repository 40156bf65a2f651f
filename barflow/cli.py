"""Command-line interface, run with ``python -m barflow <command>`` or ``spark-submit``."""

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs.archive import inspect_archive, load_archive, rejected_values
from barflow.jobs.daily import run_daily
from barflow.jobs.features import audit_features, refresh_features
from barflow.jobs.refresh import refresh_bars
from barflow.jobs.release import publish_release, release_changes, release_log
from barflow.jobs.validation import validate_labeled
from barflow.operators.conform import get_tracked_symbols
from barflow.plans.catalog import named_queries
from barflow.session import build_session
from barflow.sources.formats import FORMATS
from barflow.sources.readers import read_table
from barflow.sources.schemas import INSTRUMENTS
from barflow.spec import FeatureSpec

_JOBS = {
    "refresh": refresh_bars,
    "validate": validate_labeled,
    "features": refresh_features,
    "daily": run_daily,
    "audit": audit_features,
    "release": publish_release,
    "releases": release_log,
    "release-changes": release_changes,
    "load-archive": load_archive,
    "rejected-values": rejected_values,
    "inspect-archive": inspect_archive,
}


def _read_spec(path: str) -> FeatureSpec:
    try:
        return FeatureSpec.from_config(
            json.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _date_option(help_text: str) -> dict:
    return {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD", "help": help_text}


# Each subcommand exposes the options that match its function's parameter names.
_OPTIONS = {
    "source": {"help": "the input table"},
    "data_dir": {"help": "the folder that holds the input tables"},
    "output_dir": {"help": "the folder for the output tables"},
    "source_format": {"choices": FORMATS},
    "output_format": {"choices": FORMATS},
    "symbols": {"nargs": "+", "help": "the symbols to take; all by default"},
    "symbol": {"help": "the name of the series, for a file without a symbol column"},
    "spec": {"type": _read_spec, "metavar": "FILE", "help": "a feature config in JSON"},
    "run_id": {"help": "repeat it on a restart to skip the stages that had finished"},
    "strict": {
        "action": "store_true",
        "help": "fail on an unusable file instead of listing it",
    },
    "buckets": {
        "type": int,
        "help": "the files to deal the symbols over; 0 for a plain table",
    },
    "every": {
        "help": "keep running, and look for new files this often, such as '1 minute'"
    },
    "files_per_batch": {
        "type": int,
        "help": "the most files in one batch; by default all",
    },
    "year": {"type": int, "help": "the year whose quarters are the folds"},
    "as_of": _date_option("the day to treat as today"),
    "since": _date_option("the day of the earlier release"),
    "start": _date_option("the first day"),
    "end": _date_option("the day after the last"),
    "split": _date_option("the first day after the training period"),
    "baseline_end": _date_option("the first day after the baseline period"),
    "first_load_end": _date_option("the first day after the initial load"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each core job and named query."""
    parser = argparse.ArgumentParser(
        prog="barflow", description="Market bars on Spark."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, with so many threads"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in (_JOBS | named_queries()).items():
        summary = inspect.getdoc(function).splitlines()[0]
        command = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        command.set_defaults(function=function)
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter.name],
            )
            if parameter.name == "symbols":
                command.add_argument(
                    "--instruments", help="take this table's tracked symbols"
                )
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a parsed command and return its result."""
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    if getattr(args, "instruments", None):
        options["symbols"] = get_tracked_symbols(
            read_table(spark, args.instruments, INSTRUMENTS)
        )
    return args.function(spark, **options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barflow").setLevel(logging.INFO)
    with build_session(args.local_cores) as spark:
        run_command(spark, args).show(truncate=False)
