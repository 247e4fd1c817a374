"""Test the analytics transforms on small cases that can be verified by hand."""

import math
import random
from datetime import timedelta

import pytest

from shelfgap.plans.analytics import catalogue, network, pass_through, prices, squeeze
from shelfgap.plans.marts.facts import fact_commodities, fact_inflation
from tests.compare import assert_rows_equal
from tests.tables import (
    FETCHED_AT,
    make_df,
    month,
    make_monthly_indices,
    week,
    make_weekly_prices,
)

SAMPLE_PAIR = ("Bread", "Wheat")


@pytest.fixture
def pair(spark):
    """Return a factory for the pressure rows of one category-commodity pair.

    The factory takes a list of values per column and omits the rows for `missing_months`.
    """

    def make_pressure_df(missing_months=(), **columns):
        fields = ", ".join(f"{name} double" for name in columns)
        rows = [
            (month(n), *SAMPLE_PAIR, *values)
            for n, values in enumerate(zip(*columns.values()))
            if n not in missing_months
        ]
        return make_df(
            spark,
            f"date date, inflation_category string, commodity string, {fields}",
            rows,
        )

    return make_pressure_df


def make_price_facts(spark, rows):
    return fact_commodities(make_df(spark, "commodity_prices", rows))


def test_pass_through_lag_is_measured_in_calendar_months_across_gaps(pair):
    rng = random.Random(0)
    costs = [rng.uniform(-20, 40) for _ in range(30)]
    inflation = [None] * 4 + [1 + cost / 4 for cost in costs[:-4]]
    lags = pass_through.pass_through_lag(
        pair(missing_months=[10], commodity_yoy_pct=costs, yoy_inflation_pct=inflation)
    )
    assert_rows_equal(lags, [(*SAMPLE_PAIR, 4, 24, 1, 0.25)])


def test_pass_through_lag_breaks_ties_by_shortest_lag(pair):
    rising = [n / 10 for n in range(30)]
    assert (
        pass_through.pass_through_lag(
            pair(commodity_yoy_pct=rising, yoy_inflation_pct=rising)
        ).first()[2]
        == 0
    )


def test_shock_requires_known_prior_month_below_threshold(spark, pair):
    pressure_df = pair(
        missing_months=[4], commodity_yoy_pct=[30, 40, 50, 10, 10, 60, None, 70]
    )
    indices = make_monthly_indices("Bread", [100] + [1] * 17 + [110], first_month=-11)
    shocks = pass_through.shock_absorption(
        pressure_df, fact_inflation(make_df(spark, "cpi_indices", indices))
    )
    assert_rows_equal(shocks, [(month(1), *SAMPLE_PAIR, 40, 10, 0.75)])


def test_squeeze_episode_ends_at_zero_score_or_missing_month(pair):
    episodes = squeeze.squeeze_episodes(
        pair(missing_months=[5], cost_squeeze_score=[1, 4, 4, 0, 2, 9, 3])
    )
    assert_rows_equal(
        episodes.drop("inflation_category", "commodity"),
        [
            (month(0), month(2), 3, 4, month(1), 3, False),
            (month(4), month(4), 1, 2, month(4), 2, False),
            (month(6), month(6), 1, 3, month(6), 3, True),
        ],
    )


def test_score_change_at_constant_price_is_attributed_to_base_effect(pair):
    pressure_df = pair(
        commodity_price_usd=[150, 150, 180],
        commodity_yoy_pct=[50, 25, 50],
        yoy_inflation_pct=[2, 3, 3],
    )
    expected = [
        (month(1), *SAMPLE_PAIR, -26, 0, -25, -1),
        (month(2), *SAMPLE_PAIR, 25, 25, 0, 0),
    ]
    assert_rows_equal(squeeze.squeeze_attribution(pressure_df), expected)


def test_euro_appreciation_offsets_equal_price_increase(pair):
    pressure_df = pair(
        commodity_yoy_pct=[10, 10],
        fx_yoy_pct=[10, -100],
        yoy_inflation_pct=[2, 2],
        cost_squeeze_score=[8, 8],
    )
    assert_rows_equal(
        squeeze.fx_adjusted_squeeze(pressure_df),
        [(month(0), *SAMPLE_PAIR, 8, 0, -10, -2)],
    )


def test_fx_rate_is_forward_filled_for_seven_days_and_never_backfilled(spark):
    rates = make_df(
        spark,
        "fx_rates",
        [(week(1), 2.0), (week(2) - timedelta(1), 0.0), (week(2), math.nan)],
    )
    converted = prices.prices_in_eur(
        make_price_facts(spark, make_weekly_prices("A", [8] * 4)), rates
    )
    assert_rows_equal(
        converted.select("date", "price_eur"),
        [(week(0), None), (week(1), 4), (week(2), 4), (week(3), None)],
    )


def test_max_rise_and_fall_use_positive_prices_in_date_order(spark):
    volatility = prices.price_volatility(
        make_price_facts(spark, make_weekly_prices("A", [200, 50, 0, -1, 75]))
    )
    assert_rows_equal(volatility.select("max_rise_pct", "max_fall_pct"), [(50, 75)])


def test_brand_cost_change_counts_each_current_product_once(spark):
    fetches = [
        ("1", "Pains"),
        ("1", "Cacao"),
        ("2", "Cacao"),
        ("3", "Pains"),
        ("4", "Waters"),
        ("5", "Cafés"),
    ]
    rows = [
        (n, code, "Bar", "A", category, None, None, FETCHED_AT)
        for n, (code, category) in enumerate(fetches)
    ]
    changes = [
        ("Cocoa", week(0), 99),
        ("Cocoa", week(4), 30),
        ("Wheat", week(1), 0),
        ("Coffee", week(1), None),
    ]
    result = catalogue.catalogue_weighted_pressure(
        make_df(spark, "food_products", rows),
        make_df(spark, "commodity string, date date, yoy_change_pct double", changes),
        make_df(
            spark,
            "category string, date date, yoy_inflation_pct double",
            [("Food Products", month(0), 5)],
        ),
    )
    assert_rows_equal(result, [("A", month(0), 3, 20, 15)])


def test_category_and_commodity_with_same_name_are_distinct_nodes(spark):
    components = network.bridge_components(
        make_df(
            spark, "category_bridge", [("Tea", "Z"), ("Tea", "Y"), ("Drinks", "Tea")]
        )
    )
    first = [("category", "Tea"), ("commodity", "Y"), ("commodity", "Z")]
    second = [("category", "Drinks"), ("commodity", "Tea")]
    assert_rows_equal(
        components,
        [(*node, "Y", 1, 2) for node in first]
        + [(*node, "Tea", 1, 1) for node in second],
    )
