import math
from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from shelfgap.plans.marts import facts, jobs, releases, star
from shelfgap.plans.marts.pressure import momentum
from shelfgap.plans.reports import charts
from shelfgap.sources.store import MissingTableError
from shelfgap.sources.tables import find_table, read_table
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.conftest import Stopped
from tests.tables import (
    FETCHED_AT,
    make_df,
    month,
    make_monthly_indices,
    week,
    make_weekly_prices,
    write_tables,
)

# Weekly cocoa futures closing prices from 2 February to 18 May 2026, in USD per tonne.
COCOA_2026 = [
    4197,
    3581,
    3080,
    2798,
    3138,
    3205,
    3255,
    3165,
    3245,
    3246,
    3186,
    3349,
    3521,
    4113,
    4002,
    3827,
]


def make_price_facts(spark, rows):
    return facts.fact_commodities(make_df(spark, "commodity_prices", rows))


def test_price_changes_use_row_offsets_not_calendar_weeks(spark):
    rows = make_weekly_prices("A", [100, 110]) + make_weekly_prices(
        "A", [121, 0, 5], first_week=3, first_id=2
    )
    assert_rows_equal(
        make_price_facts(spark, rows).select(
            "date", "wow_change_pct", "rolling_13w_avg"
        ),
        [
            (week(0), None, 100),
            (week(1), 10, 105),
            (week(3), 10, 331 / 3),
            (week(4), -100, 82.75),
            (week(5), None, 67.2),
        ],
    )


def test_deduplication_keeps_latest_fetch_even_with_invalid_price(spark):
    later = FETCHED_AT + timedelta(microseconds=1)
    rows = [
        (9, "A", week(0), 1, FETCHED_AT),
        (1, "A", week(0), 2, later),
        (2, "A", week(0), math.inf, later),
    ]
    assert_rows_equal(make_price_facts(spark, rows).select("price_usd"), [(None,)])


def test_momentum_lookback_is_limited_to_sixteen_week_window(spark):
    rows = (
        momentum(make_price_facts(spark, make_weekly_prices("A", range(1, 21))))
        .orderBy("date")
        .collect()
    )
    assert [row.price_usd for row in rows] == list(range(5, 21))
    assert [row.change_4w_pct is None for row in rows] == [True] * 4 + [False] * 12
    assert [row.change_12w_pct is None for row in rows] == [True] * 12 + [False] * 4
    assert (
        rows[0].wow_change_pct,
        rows[-1].change_4w_pct,
        rows[-1].change_12w_pct,
    ) == (25, 25, 150)


def test_cocoa_metrics_match_known_market_values(spark):
    cocoa = make_price_facts(
        spark, make_weekly_prices("Cocoa", COCOA_2026, first_week=109)
    )
    latest = momentum(cocoa).orderBy("date").collect()[-1]
    assert latest.date == date(2026, 5, 18)
    assert (latest.change_4w_pct, latest.change_12w_pct) == (
        14.272917288742908,
        36.77626876340243,
    )
    chart = charts.momentum_series(momentum(cocoa)).first()
    assert (chart.wow_pct[:5], chart.change_4w, chart.change_12w) == (
        [None, -14.68, -13.99, -9.16, 12.15],
        14.3,
        36.8,
    )
    assert charts.monthly_price_series(cocoa).first().prices == [2798, 3245, 3521, 3827]


@pytest.mark.usefixtures("built_in_code_lists")
def test_category_pressure_requires_month_end_price_but_not_fx_rate(spark, tmp_path):
    raw_dir = write_tables(
        tmp_path,
        commodity_prices=make_weekly_prices("Wheat", [1, 1, 1, 1, 5, 6, 6, 6, None]),
        cpi_indices=make_monthly_indices(
            "Bread & Cereals", [100] * 12 + [103, 104], first_month=-12
        ),
        fx_rates=[],
    )
    expected = [(month(0), "Bread & Cereals", 103, 3, "Wheat", 5, None, None, None, -3)]
    assert_rows_equal(jobs.category_pressure(spark, raw_dir), expected)


@pytest.mark.usefixtures("built_in_code_lists")
def test_missing_catalogue_skips_only_product_dimension(spark, tmp_path, out_dir):
    raw_dir = write_tables(
        tmp_path,
        commodity_prices=make_weekly_prices("A", [1]),
        cpi_indices=[],
        fx_rates=[],
    )
    assert jobs.dim_product(spark, raw_dir, out_dir).isEmpty()
    built_tables = {
        row.table_name
        for row in jobs.build_all_marts(spark, raw_dir, out_dir).collect()
    }
    assert built_tables == set(star.TABLES) - {"dim_product"}
    assert find_table(spark, out_dir, "dim_product") is None


def test_missing_required_tables_are_reported_before_any_write(
    spark, tmp_path, out_dir
):
    with pytest.raises(MissingTableError, match="cpi_indices, fx_rates"):
        jobs.build_all_marts(
            spark, write_tables(tmp_path, commodity_prices=[]), out_dir
        )
    assert find_table(spark, out_dir, "fact_commodities") is None


def test_rerun_completes_interrupted_build_without_duplicates(
    spark, small_dir, out_dir, stop_before_commit
):
    stop_before_commit("fact_inflation", 1)
    with pytest.raises(Stopped):
        jobs.build_all_marts(spark, small_dir, out_dir)
    jobs.build_all_marts(spark, small_dir, out_dir)
    for name, definition in star.TABLES.items():
        stored = read_table(spark, out_dir, name)
        assert tuple(stored.columns) == definition.columns
        assert_matches_sql(stored, small_dir, name.removeprefix("mart_"))
    assert (
        star.load(spark, out_dir, "fact_fx").inputFiles()
        == read_table(spark, out_dir, "fact_fx").inputFiles()
    )


def test_rerun_completes_interrupted_release_with_sorted_output(
    spark, small_dir, out_dir, stop_before_commit
):
    stop_before_commit("fact_inflation", 1)
    with pytest.raises(Stopped):
        jobs.publish_marts(spark, small_dir, out_dir)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "100")
    assert_matches_sql(
        jobs.publish_marts(session, small_dir, out_dir), small_dir, "publish_marts"
    )
    for name, definition in star.TABLES.items():
        stored = pd.read_parquet(f"{out_dir}/{name}")
        sort_keys = stored[list(definition.order)].values.tolist()
        assert tuple(stored.columns) == definition.columns and sort_keys == sorted(
            sort_keys
        )


def test_sorted_fact_write_uses_one_shuffle_and_produces_ordered_files(
    spark, tmp_path, out_dir, written_plans
):
    names = [f"{letter}{number}" for letter in "bÄA" for number in range(4)]
    prices = [
        row
        for n, name in enumerate(names)
        for row in make_weekly_prices(name, range(9), first_id=10 * n)
    ]
    indices = [
        row
        for n, name in enumerate(names)
        for row in make_monthly_indices(name, range(9), first_id=10 * n)
    ]
    raw_dir = write_tables(
        tmp_path, commodity_prices=prices[::-1], cpi_indices=indices[::-1]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    inputs = {
        name: read_table(session, raw_dir, name)
        for name in ("commodity_prices", "cpi_indices")
    }
    for name in ("fact_commodities", "fact_inflation"):
        assert (
            len(star.write(session, inputs, out_dir, name, sort=True).inputFiles()) > 1
        )
        assert written_plans[name].count("Exchange") == 1
        sort_keys = pd.read_parquet(f"{out_dir}/{name}")[
            list(star.TABLES[name].order)
        ].values.tolist()
        assert len(sort_keys) == 9 * len(names) and sort_keys == sorted(sort_keys)


def test_both_releases_reuse_one_shuffle_and_date_list(
    spark, small_dir, out_dir, written_plans
):
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    jobs.publish_marts(spark, small_dir, out_dir)
    for name in star.SERIES_KEYS:
        downstream_plan, cache_scan, cached_plan = written_plans[name].partition(
            "InMemoryTableScan"
        )
        assert cache_scan and "Exchange" not in downstream_plan
        assert "StorageLevel(disk, 1 replicas)" in cached_plan
    assert (
        "InMemoryTableScan" not in written_plans["dim_date"]
        and small_dir not in written_plans["dim_date"]
    )
    assert (
        "ReadSchema: struct<date:date>" not in written_plans["mart_category_pressure"]
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


@pytest.mark.usefixtures("built_in_code_lists")
def test_shared_and_raw_inputs_produce_same_rows_for_both_releases(spark, tmp_path):
    cutoff = date(2025, 11, 1)
    midnight = datetime(2025, 11, 1)
    before_cutoff = midnight - timedelta(microseconds=1)
    polled_rows = [
        (100 + n, "Cocoa", week(n % 6), n, midnight + timedelta(minutes=n - 9_000))
        for n in range(18_000)
    ]
    edge_case_rows = [
        (1, "Wheat", month(0), 1, before_cutoff),
        (2, "Wheat", month(0), None, midnight),
        (3, "Wheat", month(1), 3, before_cutoff),
        (4, "Wheat", month(1), 4, None),
        (5, "Wheat", month(2), 5, None),
        (6, "Wheat", month(3), 6, midnight),
        (7, "Wheat", None, 7, before_cutoff),
        (8, None, month(4), 8, before_cutoff),
    ] * 2
    indices = [
        (row_id, name and "Bread & Cereals", "001", *rest)
        for row_id, name, *rest in edge_case_rows
    ]
    raw_dir = write_tables(
        tmp_path / "raw",
        commodity_prices=polled_rows + edge_case_rows,
        cpi_indices=indices,
        fx_rates=[],
    )
    inputs = star.read_inputs(spark, raw_dir)
    with releases.shared_by_releases(inputs, cutoff) as shared:
        as_of_inputs = releases.filter_inputs_as_of(
            inputs, cutoff
        ), releases.filter_inputs_as_of(shared, cutoff)
        for raw_inputs, shared_inputs in (as_of_inputs, (inputs, shared)):
            expected = star.write_all(
                spark, raw_inputs, str(tmp_path / "own"), sort=True
            )
            actual = star.write_all(
                spark,
                shared_inputs,
                str(tmp_path / "shared"),
                sort=True,
                gathered=star.OBSERVATION_DATE_TABLES,
            )
            for name, expected_df in expected.items():
                assert_rows_equal(actual[name], expected_df)
