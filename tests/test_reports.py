import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pandas as pd
import pyarrow.compute as pc
import pytest

from shelfgap import defaults
from shelfgap.plans.analytics.jobs import brand_risk
from shelfgap.plans.marts import star
from shelfgap.plans.marts.dimensions import brand_exposures
from shelfgap.plans.marts.facts import fact_commodities
from shelfgap.plans.marts.jobs import build_all_marts
from shelfgap.plans.quality.documents import RequiredKeys
from shelfgap.plans.reports import dashboard, document, findings, jobs, pages
from shelfgap.sources import files
from shelfgap.sources.store import MissingTableError
from tests.compare import assert_matches_sql, assert_rows_equal, same, run_reference_sql
from tests.tables import (
    FETCHED_AT,
    make_df,
    mart,
    month,
    week,
    make_weekly_prices,
    write_tables,
)

REPORT_TIMESTAMP = datetime(2026, 1, 5, 7, tzinfo=timezone(timedelta(hours=1)))
SCORE_SCHEMA = """date date, inflation_category string, commodity string, commodity_yoy_pct double,
    yoy_inflation_pct double, cost_squeeze_score double"""


@pytest.fixture(scope="module")
def mart_dir(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("marts"))
    build_all_marts(spark, small_dir, output_dir)
    return output_dir


def publish(spark, mart_dir, path: Path) -> dict:
    document.publish(spark, mart_dir, REPORT_TIMESTAMP, str(path))
    return json.loads(path.read_text("utf-8"), parse_constant=pytest.fail)


def records(json_dir: Path) -> list[dict]:
    return [
        json.loads(line)
        for part in json_dir.glob("*.json")
        for line in part.read_text("utf-8").splitlines()
    ]


def test_report_contains_benchmark_and_fx_charts(spark, mart_dir, small_dir, tmp_path):
    (tmp_path / "report.json").write_text("last week's report")
    report = publish(spark, mart_dir, tmp_path / "report.json")
    charts = report["charts"]
    assert report["metadata"]["last_updated"] == "2026-01-05T06:00:00Z"
    for chart, query_name in (
        ("commodities", "monthly_price_series"),
        ("momentum", "momentum_series"),
    ):
        series = {
            row.pop("commodity"): row
            for row in run_reference_sql(small_dir, query_name).to_pylist()
        }
        assert same(charts[chart], {name: series[name] for name in defaults.BENCHMARKS})

    rates = run_reference_sql(small_dir, "fact_fx").sort_by("date").to_pydict()
    assert same(
        charts["fx"],
        {"dates": [str(day) for day in rates["date"]], "values": rates["fx_eur_usd"]},
    )


@pytest.mark.parametrize("tables", ["small_dir", "sample_dir"])
def test_all_series_charts_are_written_to_sidecar_files_regardless_of_size(
    spark, request, out_dir, tables
):
    data_dir = request.getfixturevalue(tables)
    jobs.report_export(spark, data_dir, out_dir)
    charts = json.loads(Path(out_dir, "report.json").read_text("utf-8"))["charts"]
    ranking = run_reference_sql(data_dir, "yoy_ranking")
    expected = {
        "yoy_commodity": ranking.filter(pc.field("kind") == "commodity").select(
            ["label", "yoy_pct"]
        ),
        "yoy_inflation": ranking.filter(pc.field("kind") == "category").select(
            ["label", "yoy_pct"]
        ),
        "inflation_timeseries": run_reference_sql(
            data_dir, "inflation_series"
        ).rename_columns({"yoy_values": "values"}),
        "squeeze_matrix": run_reference_sql(
            data_dir, "squeeze_matrix_mean"
        ).drop_columns(["x_index", "y_index"]),
    }
    assert (len(expected["yoy_commodity"]) > 100) == (tables == "sample_dir")
    for name, table in expected.items():
        assert charts[name] == {
            "folder": charts[name]["folder"],
            "record_count": len(table),
        }
        written_records = records(Path(out_dir, charts[name]["folder"]))
        actual = [
            [record[key] for key in table.column_names] for record in written_records
        ]
        assert same(
            sorted(actual), sorted(list(row.values()) for row in table.to_pylist())
        )


def test_incomplete_report_does_not_overwrite_previous_report(
    spark, mart_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(document, "REPORT_KEYS", RequiredKeys(("kpis.sugar",)))
    (tmp_path / "report.json").write_text("last week's report")
    with pytest.raises(document.IncompleteReportError, match="kpis.sugar"):
        publish(spark, mart_dir, tmp_path / "report.json")
    assert (tmp_path / "report.json").read_text() == "last week's report"


@pytest.mark.parametrize(
    "job",
    [
        jobs.summary,
        jobs.overview_kpis,
        jobs.category_drilldown,
        jobs.risk_table,
        brand_risk,
    ],
)
def test_reports_require_only_stored_marts(spark, mart_dir, small_dir, job):
    assert_matches_sql(job(spark, mart_dir), small_dir, job.__name__)


def test_dashboard_pages_are_built_only_from_marts(spark, mart_dir, small_dir, out_dir):
    assert_matches_sql(
        pages.write_pages(spark, mart_dir, out_dir), small_dir, "dashboard_refresh"
    )
    assert_matches_sql(
        spark.read.parquet(f"{out_dir}/risk/risk_table"), small_dir, "risk_table"
    )
    points = pd.read_parquet(f"{out_dir}/inflation/category_drilldown").sort_values(
        ["date", "commodity"]
    )
    assert (
        points.point_no == points.groupby("inflation_category").cumcount() + 1
    ).all()
    with pytest.raises(MissingTableError, match="fact_commodities"):
        pages.write_pages(spark, small_dir, out_dir)


def test_drilldown_filters_to_selected_category(spark, mart_dir, small_dir):
    categories = run_reference_sql(small_dir, "category_pressure")[
        "inflation_category"
    ].to_pylist()
    category = max(categories)
    points = jobs.category_drilldown(spark, mart_dir, category).select(
        "point_no", "inflation_category"
    )
    assert_rows_equal(
        points, [(i + 1, category) for i in range(categories.count(category))]
    )
    assert jobs.category_drilldown(spark, mart_dir, "Unknown").isEmpty()


def test_missing_momentum_table_produces_null_finding(
    spark, small_dir, out_dir, tmp_path
):
    for name in document.REQUIRED_MARTS:
        star.write(spark, star.read_inputs(spark, small_dir), out_dir, name)
    report = publish(spark, out_dir, tmp_path / "report.json")
    assert (report["summary"]["momentum"], report["charts"]["momentum"]) == (None, {})
    assert report["summary"]["top_pressure"] is not None


def test_series_records_are_written_with_explicit_nulls(spark, tmp_path, out_dir):
    jobs.momentum_series(
        spark,
        write_tables(tmp_path, commodity_prices=make_weekly_prices("A", [1, None])),
        out_dir,
    )
    [record] = records(
        Path(files.find_latest_version(spark, f"{out_dir}/momentum_series"))
    )
    assert (record["prices"], record["wow_pct"], record["change_4w"]) == (
        [1, None],
        [None, None],
        None,
    )


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        ([-1, -5], [("top_pressure", "c0"), ("top_relief", "c1")]),
        ([0, 2, 2], [("top_pressure", "c1")]),
        ([-3, -3], [("top_pressure", "c0"), ("top_relief", "c0")]),
    ],
)
def test_top_pressure_allows_and_top_relief_requires_negative_score(
    spark, scores, expected
):
    pressure = make_df(
        spark,
        SCORE_SCHEMA,
        [
            (month(0), "Bread", f"c{n}", None, None, score)
            for n, score in enumerate(scores)
        ],
    )
    assert_rows_equal(
        findings.get_pressure_findings(pressure).select("finding", "commodity"),
        expected,
    )


def test_three_month_change_requires_four_months_of_rates(spark):
    rates = [
        (month(n), rate)
        for n, rate in enumerate([1.182395, 1.155832, 1.17064, 1.17227])
    ]
    for rows, expected_change in ((rates, -0.8563128227030866), (rates[1:], None)):
        assert_rows_equal(
            findings.fx_context(make_df(spark, "date date, fx_eur_usd double", rows)),
            [(1.17227, expected_change)],
        )


def test_sample_brands_are_first_five_in_ingestion_order(spark):
    rows = [
        (n, "1", "Bar", brand, "Cacao", None, None, FETCHED_AT)
        for n, brand in enumerate("BABCDEF")
    ]
    empty_prices = fact_commodities(make_df(spark, "commodity_prices", []))
    actual = dashboard.risk_table(
        brand_exposures(make_df(spark, "food_products", rows[::-1])), empty_prices
    )
    assert_rows_equal(actual, [("Cocoa", 7, "B, A, C, D, E", 0, "Low", 1)])


def test_report_derives_coverage_from_charts_and_skips_invalid_changes(
    spark, tmp_path, monkeypatch
):
    commodity_rows = [
        ("A", week(0), 1),
        ("A", week(3), math.inf),
        ("A", week(4), None),
        (None, week(1), 2),
        ("B", None, 3),
    ]
    inflation_rows = [
        ("Meat", month(1), 1),
        ("Meat", month(1), 1),
        ("Meat", month(2), math.nan),
        ("Fish", month(0), 2),
    ]
    data_dir = write_tables(
        tmp_path,
        fact_commodities=mart(
            "fact_commodities", "commodity date yoy_change_pct", commodity_rows
        ),
        fact_inflation=mart(
            "fact_inflation", "category date yoy_inflation_pct", inflation_rows
        ),
        fact_fx=mart("fact_fx", "date", []),
        mart_category_pressure=mart("mart_category_pressure", "date", []),
    )
    original_source_coverage = findings.source_coverage
    input_files = []

    def spy_source_coverage(*dfs):
        input_files.extend(file for df in dfs for file in df.inputFiles())
        return original_source_coverage(*dfs)

    monkeypatch.setattr(findings, "source_coverage", spy_source_coverage)
    document.publish(spark, data_dir, FETCHED_AT, f"{data_dir}/report.json")
    assert json.loads((tmp_path / "report.json").read_text())["metadata"][
        "sources"
    ] == {
        "commodities_as_of": str(week(1)),
        "inflation_as_of": str(month(1)),
        "fx_as_of": None,
        "fx_points": 0,
    }
    assert [Path(file).name for file in input_files if file.endswith(".parquet")] == [
        "fact_fx.parquet"
    ]
