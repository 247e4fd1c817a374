import json
from datetime import date, datetime, timezone
from pathlib import Path

import pytest

from shelfgap import cli
from shelfgap.defaults import BENCHMARKS
from shelfgap.sources.tables import CODE_LISTS_SETTING
from tests.compare import assert_rows_equal
from tests.tables import (
    make_monthly_indices,
    make_responses,
    week,
    make_weekly_prices,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_job_keyword_arguments_become_cli_options(capsys):
    parse = cli.build_parser().parse_args
    options = parse(["ingest_cpi", "in", "--out-dir", "out", "--strict"])
    assert (
        options.strict
        and abs((options.run_date - datetime.now(timezone.utc).date()).days) <= 1
    )
    assert parse(["top_products", "in", "--count", "3"]).count == 3
    backfill = parse(
        ["pressure_as_known", "in", "--out-dir", "out", "--run-dates", "2025-01-01"]
    )
    assert backfill.run_dates == [date(2025, 1, 1)]
    with pytest.raises(SystemExit):
        parse(["--help"])
    assert "weekly_refresh" in capsys.readouterr().out


def test_job_respects_run_date_and_saves_result(spark, tmp_path, out_dir):
    feeds_dir = write_tables(
        tmp_path,
        fx_responses=make_responses(
            "TIME_PERIOD,OBS_VALUE\n2024-01-01,1.1\n2024-01-08,1.2"
        ),
    )
    save_path = str(tmp_path / "saved")
    assert (
        cli.main(
            [
                "ingest_fx",
                feeds_dir,
                "--out-dir",
                out_dir,
                "--run-date",
                "2024-01-07",
                "--save",
                save_path,
            ]
        )
        == cli.OK
    )
    assert_rows_equal(spark.read.parquet(save_path), [(week(0), 1.1)])
    assert cli.main(["compact_table", out_dir, "--table", "fx_rates"]) == cli.OK


@pytest.mark.parametrize(("rate", "status"), [(1.1, cli.OK), (1.31, cli.CHECK_FAILED)])
def test_exit_status_reflects_check_results(tmp_path, rate, status):
    raw_dir = write_tables(
        tmp_path,
        commodity_prices=[
            row for name in BENCHMARKS for row in make_weekly_prices(name, [1])
        ],
        cpi_indices=[
            row for name in "abcde" for row in make_monthly_indices(name, [100])
        ],
        fx_rates=[(week(0), rate)],
    )
    assert cli.main(["check_raw_tables", raw_dir]) == status


def test_missing_input_is_reported_without_a_traceback(tmp_path, out_dir, caplog):
    assert (
        cli.main(["build_all_marts", str(tmp_path), "--out-dir", out_dir])
        == cli.BAD_INPUT
    )
    assert "lacks commodity_prices" in caplog.text
    assert cli.main(["check_stored_marts", out_dir]) == cli.CHECK_FAILED
    (tmp_path / "empty.json").touch()
    for filename in ("empty.json", "absent.json"):
        assert cli.main(["check_report", str(tmp_path / filename)]) == cli.BAD_INPUT


def test_build_check_and_publish_commands_run_end_to_end(small_dir, tmp_path, out_dir):
    report_path = str(tmp_path / "site" / "latest.json")
    assert cli.main(["build_all_marts", small_dir, "--out-dir", out_dir]) == cli.OK
    assert cli.main(["check_stored_marts", out_dir]) == cli.OK
    run_instant = "2026-02-03T04:05:06Z"
    assert (
        cli.main(
            [
                "publish_report",
                out_dir,
                "--report-path",
                report_path,
                "--run-instant",
                run_instant,
            ]
        )
        == cli.OK
    )
    assert cli.main(["check_report", report_path]) == cli.OK
    assert (
        cli.main(["check_report", report_path, "--required", "kpis.sugar"])
        == cli.CHECK_FAILED
    )
    assert (
        json.loads(Path(report_path).read_text("utf-8"))["metadata"]["last_updated"]
        == run_instant
    )


@pytest.mark.usefixtures("built_in_code_lists")
def test_missing_code_list_fails_unless_code_lists_dir_is_given(
    spark, tmp_path, out_dir, caplog
):
    spark.conf.unset(CODE_LISTS_SETTING)
    tables = {
        "commodity_prices": make_weekly_prices("Oats", [1]),
        "cpi_indices": make_monthly_indices("Muesli", [100]),
    }
    command = [
        "category_pressure",
        write_tables(tmp_path / "raw", fx_rates=[], **tables),
        "--out-dir",
        out_dir,
    ]
    assert cli.main(command) == cli.BAD_INPUT
    assert "code list category_bridge is missing" in caplog.text
    code_lists_dir = write_tables(
        tmp_path / "codes", category_bridge=[("Muesli", "Oats")]
    )
    assert cli.main([*command, "--code-lists", code_lists_dir]) == cli.OK
    assert spark.read.parquet(f"{out_dir}/mart_category_pressure").count() == 1
