"""Weekly pipeline: ingest the landed feeds, build the marts, run quality checks and publish the report."""

import json
import logging
from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfgap.defaults import COUNTRY, RUN_DATE, RUN_TIME_UTC
from shelfgap.plans.extracts.jobs import (
    ingest_cpi,
    ingest_fx,
    ingest_prices,
    ingest_products,
)
from shelfgap.plans.marts import star
from shelfgap.plans.quality.acceptance import check_mart_folder, check_raw_folder
from shelfgap.plans.reports.document import REPORT_FILE, publish
from shelfgap.session import resolve_output_folder, run_concurrently
from shelfgap.sources import files, schemas
from shelfgap.sources.feeds import feed_exists
from shelfgap.sources.store import Table
from shelfgap.sources.tables import CODE_LISTS_SETTING, get_parquet_paths, read_table

log = logging.getLogger(__name__)

PROGRESS_FOLDER = "_progress"
REQUEST_FILE = "request.json"


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    country: str = COUNTRY,
    force: bool = False,
) -> DataFrame:
    """Ingest the feeds, rebuild and validate the marts, publish the report, and return the pressure mart.

    All output goes to `out_dir`. A missing code list fails the job before any write. Failed checks are logged and
    recorded in `check_results` but do not fail the job. A rerun with the same arguments and unchanged input files
    (same path, size and modification time) skips completed stages, unless `force` is set.
    """
    for name in schemas.CODE_LISTS:
        read_table(spark, data_dir, name)
    out_dir = resolve_output_folder(spark, out_dir)
    progress_dir = files.join(out_dir, PROGRESS_FOLDER)
    request = {
        "run_date": str(run_date),
        "country": country,
        "input": _fingerprint_inputs(spark, data_dir),
    }
    run_stages = partial(
        _run_stages,
        spark,
        _resolve_run_folder(spark, progress_dir, json.dumps(request), force),
    )

    ingest_stages = {
        "fx_rates": partial(ingest_fx, spark, data_dir, out_dir, run_date),
        "cpi_indices": partial(ingest_cpi, spark, data_dir, out_dir, run_date),
        "commodity_prices": partial(ingest_prices, spark, data_dir, out_dir, run_date),
    }
    if not feed_exists(spark, data_dir, "product_responses"):
        log.warning("No product feed has landed in %s; going on without it.", data_dir)
    else:
        ingest_stages["food_products"] = partial(
            ingest_products, spark, data_dir, out_dir, country
        )
    run_stages(ingest_stages)

    inputs = star.read_inputs(spark, out_dir)
    for layer in star.get_buildable_layers(inputs):
        run_stages(
            {name: partial(star.write, spark, inputs, out_dir, name) for name in layer}
        )

    run_timestamp = datetime.combine(run_date, RUN_TIME_UTC)
    publish_report = partial(
        publish, spark, out_dir, run_timestamp, files.join(out_dir, REPORT_FILE)
    )
    run_stages(
        {
            "check_results": partial(_record_checks, spark, out_dir),
            "report": publish_report,
        }
    )
    return read_table(spark, out_dir, "mart_category_pressure")


def _fingerprint_inputs(spark: SparkSession, data_dir: str) -> str:
    folders = dict.fromkeys(schemas.FEEDS, data_dir)
    folders |= dict.fromkeys(
        schemas.CODE_LISTS, spark.conf.get(CODE_LISTS_SETTING, str(data_dir))
    )
    paths = [
        path
        for name, folder in folders.items()
        for path in get_parquet_paths(spark, folder, name)
    ]
    return files.fingerprint(spark, paths)


def _resolve_run_folder(
    spark: SparkSession, progress_dir: str, request_json: str, force: bool
) -> str:
    """Return the stage marker folder, reusing the latest run's if the request matches and `force` is not set."""
    if not force and files.exists(spark, files.join(progress_dir, files.LATEST)):
        latest_folder = files.find_latest_version(spark, progress_dir)
        if (
            files.read_text(spark, files.join(latest_folder, REQUEST_FILE))
            == request_json
        ):
            return latest_folder
    with files.new_edition(spark, progress_dir) as folder:
        files.write_text(spark, files.join(folder, REQUEST_FILE), request_json)
    return folder


def _run_stages(
    spark: SparkSession, run_folder: str, stages: Mapping[str, Callable]
) -> None:
    """Run independent stages concurrently, skipping those already completed."""

    def run_stage(name: str) -> None:
        marker_path = files.join(run_folder, f"{name}.done")
        if files.exists(spark, marker_path):
            log.info("Stage %s is already done.", name)
            return
        stages[name]()
        files.write_text(spark, marker_path, "")
        log.info("Stage %s is done.", name)

    run_concurrently(spark, run_stage, stages)


def _record_checks(spark: SparkSession, folder: str) -> None:
    checks_df = check_raw_folder(spark, folder).unionByName(
        check_mart_folder(spark, folder)
    )
    for failure in (
        Table(spark, folder, "check_results")
        .publish(checks_df)
        .where(~col("passed"))
        .collect()
    ):
        log.warning(
            "Check %s of %s failed with %s.",
            failure.check_name,
            failure.table_name,
            failure.observed,
        )
