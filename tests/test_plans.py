"""Test the physical plans Spark generates when tables are too large to be broadcast automatically."""

import re

import pytest

from shelfgap.defaults import BACKFILL_DATES, RUN_DATE
from shelfgap.jobs import discover_jobs
from shelfgap.models import shares
from shelfgap.plans.extracts import indices, products, rates
from shelfgap.plans.history import backfill
from shelfgap.plans.marts import star
from shelfgap.plans.reports import dashboard
from shelfgap.sources.feeds import read_feed
from shelfgap.sources.tables import read_table

# These jobs need no further shuffle once the price facts are partitioned by commodity.
JOBS_REUSING_FACT_SHUFFLE = (
    "shock_heatmap",
    "yoy_base_drift",
    "price_spikes",
    "price_rebase_100",
    "price_seasonality",
    "price_volatility",
    "risk_band_transitions",
    "price_regime_breaks",
)
# These jobs add one shuffle, by (category, commodity) pair, on top of the pressure mart's shuffles.
JOBS_WITH_ONE_PAIR_SHUFFLE = (
    "cost_cpi_correlation",
    "rolling_cost_cpi_correlation",
    "pass_through_lag",
    "squeeze_episodes",
    "squeeze_attribution",
)


@pytest.fixture(scope="module")
def large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def get_physical_plan(df) -> str:
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def get_shuffle_keys(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", get_physical_plan(df))


def test_refetches_are_deduplicated_before_repartitioning_by_commodity(
    large, small_dir
):
    facts = star.derive(large, small_dir, "fact_commodities")
    assert get_shuffle_keys(facts) == get_shuffle_keys(
        star.derive(large, small_dir, "mart_momentum")
    )
    assert get_shuffle_keys(facts) == ["commodity", "commodity, date"]
    assert "partial_max_by" in get_physical_plan(facts).rsplit("Exchange", 1)[1]
    assert get_physical_plan(facts).count("Window [") == 1


def test_pressure_mart_avoids_skewed_join_keys_and_broadcasts_only_rates_and_hot_keys(
    large, small_dir
):
    plan = get_physical_plan(star.derive(large, small_dir, "mart_category_pressure"))
    assert sorted(re.findall(r"(\w+Join) \[(.*?)\]", plan)) == [
        ("BroadcastHashJoin", "date"),
        ("BroadcastHashJoin", "inflation_category"),
        ("BroadcastHashJoin", "inflation_category"),
        ("SortMergeJoin", "category"),
        ("SortMergeJoin", "commodity"),
        ("SortMergeJoin", "commodity, date"),
        ("SortMergeJoin", "inflation_category, _salt"),
    ]


def test_unpaired_series_are_filtered_out_before_window_functions(large, small_dir):
    plan = get_physical_plan(star.derive(large, small_dir, "mart_category_pressure"))
    for key in ("commodity", "category"):
        operators = re.findall(
            rf"(Window) .*\], \[{key}\], |Join \[{key}\].*(LeftSemi)", plan
        )
        assert operators[0] == ("Window", "") and operators[-1] == ("", "LeftSemi")


def test_drilldown_pushes_category_filter_down_to_scan(
    large, small_dir, out_dir, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(dashboard, "all_drilldowns", captured_dfs.append)
    dashboard.category_drilldown(
        discover_jobs()["category_pressure"](large, small_dir, out_dir)
    )
    assert "EqualTo(inflation_category," in get_physical_plan(*captured_dfs)


@pytest.mark.parametrize("name", JOBS_REUSING_FACT_SHUFFLE)
def test_price_analyses_reuse_fact_table_partitioning(large, small_dir, name):
    assert get_shuffle_keys(discover_jobs()[name](large, small_dir)) == [
        "commodity",
        "commodity, date",
    ]


def test_drift_audit_adds_no_sorts_to_fact_table_plan(large, small_dir):
    drift = discover_jobs()["yoy_base_drift"](large, small_dir)
    facts = star.derive(large, small_dir, "fact_commodities")
    assert get_physical_plan(drift).count("Sort [") == get_physical_plan(facts).count(
        "Sort ["
    )


@pytest.mark.parametrize("name", JOBS_WITH_ONE_PAIR_SHUFFLE)
def test_pair_analyses_add_one_shuffle_and_do_not_scan_fx_rates(large, small_dir, name):
    result, points = (
        discover_jobs()[job](large, small_dir) for job in (name, "pass_through_points")
    )
    assert get_shuffle_keys(result) == [
        "inflation_category, commodity",
        *get_shuffle_keys(points),
    ]
    assert "fx_rates" not in get_physical_plan(result)


def test_backfill_shuffles_only_paired_series_and_never_by_run_date(large, small_dir):
    inputs = [
        read_table(large, small_dir, name)
        for name in ("commodity_prices", "cpi_indices", "category_bridge")
    ]
    scores = backfill.pressure_as_known(*inputs, BACKFILL_DATES)
    assert not [keys for keys in get_shuffle_keys(scores) if "run_date" in keys]
    for name in ("commodity_prices", "cpi_indices"):
        plan_above_scan, _ = get_physical_plan(scores).split(f"{name}.parquet")
        before_first_shuffle = plan_above_scan.rsplit("Exchange hashpartitioning", 1)[1]
        assert (
            "LeftSemi" in before_first_shuffle
            and before_first_shuffle.count("partial_max_by") == 1
        )


def test_risk_table_pushes_down_exposure_filter_and_limits_brands_before_shuffle(
    large, small_dir
):
    plan = get_physical_plan(discover_jobs()["risk_table"](large, small_dir))
    assert "PushedFilters: [In(commodity, [Cocoa,Coffee,Other,Sugar,Wheat])" in plan
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_date_dimension_scans_only_date_column(large, small_dir):
    columns = re.findall(
        r"ReadSchema: struct<(.*?)>",
        get_physical_plan(star.derive(large, small_dir, "dim_date")),
    )
    assert columns == ["obs_date:date"] * 2


def test_payloads_are_parsed_once_in_jvm_and_only_for_successful_responses(
    large, small_dir
):
    csv_plan = get_physical_plan(
        rates.extract_daily_rates(read_feed(large, small_dir, "fx_responses"), RUN_DATE)
    )
    xml_plan = get_physical_plan(
        indices.get_latest_observations(
            read_feed(large, small_dir, "cpi_responses"), RUN_DATE
        )
    )
    json_plan = get_physical_plan(
        products.extract_catalogue(
            read_feed(large, small_dir, "product_responses"), "france"
        )
    )
    xml_parse_count = xml_plan.count("from_xml(StructField(unused")
    parse_counts = (
        csv_plan.count("regexp_extract_all(payload"),
        xml_parse_count,
        json_plan.count("from_json("),
    )
    assert parse_counts == (1, 1, 2)
    for plan in (csv_plan, xml_plan, json_plan):
        assert "EqualNullSafe(http_status,200)" in plan
        assert "Python" not in plan


def test_large_category_is_limited_to_working_set_before_shuffle(large):
    candidates = large.range(10 * shares.WORKING_SET_SIZE).selectExpr(
        "string(id % 2) AS inflation_category",
        "string(id) AS commodity",
        "map('', 1d) AS shares",
        "array(id) AS costs",
        "array(id) AS residual",
    )
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(
            shares._select_working_set(candidates, shares.WORKING_SET_SIZE)
        ),
    )
