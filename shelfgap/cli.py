"""Command-line interface: `shelfgap JOB INPUT_FOLDER [options]`.

Each job is a subcommand, with its keyword arguments exposed as options. The exit code is 0 on success, 1 if the
result contains a failed check, and 2 if the arguments or the input are invalid.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfgap.jobs import discover_jobs
from shelfgap.plans.extracts.rejects import BadFeedError
from shelfgap.plans.marts import releases, star
from shelfgap.plans.quality import acceptance
from shelfgap.plans.quality.documents import (
    FULL_REPORT_KEYS,
    RequiredKeys,
    check_documents,
)
from shelfgap.plans.reports import document, pages
from shelfgap.session import build_session, materialize
from shelfgap.sources.json_files import read_documents
from shelfgap.sources.store import Table
from shelfgap.sources.tables import BUILT_IN, CODE_LISTS_SETTING

log = logging.getLogger(__name__)

OK, CHECK_FAILED, BAD_INPUT = 0, 1, 2


def publish_report(
    spark: SparkSession, data_dir: str, report_path: str, run_instant: datetime
) -> DataFrame:
    """Publish the JSON report from a folder of stored marts."""
    return document.flatten_report_summary(
        document.publish(spark, data_dir, run_instant, report_path)
    )


def publish_dashboard(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the data for all dashboard pages from a folder of stored marts."""
    return pages.write_pages(spark, data_dir, out_dir)


def release_marts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Build a one-off release of the marts from all raw data, as sorted tables for external consumers."""
    return releases.release(spark, star.read_inputs(spark, data_dir), out_dir)


def check_stored_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the acceptance checks on a folder of stored marts, without rebuilding them."""
    return acceptance.check_mart_folder(spark, data_dir)


def check_report(
    spark: SparkSession, data_dir: str, required: RequiredKeys = FULL_REPORT_KEYS
) -> DataFrame:
    """Check that the published report at the given path has the required keys and charts for all benchmarks."""
    return check_documents(read_documents(spark, data_dir), required).drop(
        "item_count", "incomplete_count"
    )


def compact_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Compact a table's change sets into plain Parquet at the table path, and list the superseded folders."""
    stored_table = Table(spark, data_dir, table)
    stored_table.publish(stored_table.read(), stored_table.note())
    return spark.createDataFrame(
        [(folder,) for folder in stored_table.superseded()], "superseded string"
    )


TOOLS = (
    publish_report,
    publish_dashboard,
    release_marts,
    check_stored_marts,
    check_report,
    compact_table,
)


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in `jobs`, defaulting to all jobs and tools."""
    parser = argparse.ArgumentParser(prog="shelfgap", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (
        jobs or discover_jobs() | {tool.__name__: tool for tool in TOOLS}
    ).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", metavar="INPUT", help="the folder to read")
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="also write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show", type=int, default=40, metavar="N", help="how many rows to print"
        )
        if not jobs:
            subparser.add_argument(
                "--code-lists",
                metavar="FOLDER",
                help=f"where the code lists are, or '{BUILT_IN}'",
            )
        _add_job_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> int:
    """Run one subcommand and return its exit code."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, save_path, show_rows = (options.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfgap").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if code_lists := options.pop("code_lists", None):
        spark.conf.set(CODE_LISTS_SETTING, code_lists)
    try:
        result = job(spark, **options)
    except (FileNotFoundError, BadFeedError) as error:
        log.error("%s", error)
        return BAD_INPUT
    is_check = "passed" in result.columns
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    elif is_check:
        result = materialize(result)
    (result.orderBy("passed") if is_check else result).show(show_rows, truncate=60)
    return (
        CHECK_FAILED if is_check and not result.where(~col("passed")).isEmpty() else OK
    )


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    now = datetime.now(timezone.utc)
    kwargs_by_name = {
        "out_dir": {"required": True, "help": "the folder to write"},
        "report_path": {"required": True, "help": "the JSON file to write"},
        "table": {"required": True, "help": "the name of the table"},
        "run_date": {"type": date.fromisoformat, "default": now.date()},
        "run_instant": {"type": datetime.fromisoformat, "default": now},
        "run_dates": {
            "type": date.fromisoformat,
            "nargs": "+",
            "required": True,
            "help": "days as yyyy-mm-dd",
        },
        "shocks": {
            "type": json.loads,
            "help": 'percent by commodity, such as {"Cocoa": 30}',
        },
        "required": {
            "type": RequiredKeys.parse,
            "help": "keys such as page,meta.source,products[]._id",
        },
    }
    kwargs_by_type = {
        bool: {"action": "store_true"},
        int: {"type": int},
        float: {"type": float},
        date: {"type": date.fromisoformat},
    }
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        kwargs |= kwargs_by_name.get(parameter.name) or kwargs_by_type.get(
            parameter.annotation, {}
        )
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
