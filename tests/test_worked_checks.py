"""Tests for data quality checks, audits and reject counts, using synthetic rows and hand-computed results."""

import json
import math
from datetime import date, timedelta

from tests.compare import assert_rows_equal
from tests.tables import (
    FETCHED_AT,
    make_bars,
    month,
    make_monthly_indices,
    product,
    make_responses,
    week,
    make_weekly_prices,
)

NEXT_FETCHED_AT = FETCHED_AT + timedelta(1)


def make_ticker_rows(*names: str, low=None, high=None) -> list[tuple]:
    return [(name, f"{name}=F", False, low, high) for name in names]


def test_profile_counts_duplicates_and_excludes_non_finite_values(run):
    prices = make_weekly_prices("A", [0.0, -0.0, 2.5, None, math.nan, math.inf])
    products = [product(1, ""), product(1, ""), product(2, None)]
    profile_df = run(
        "table_profile",
        commodity_prices=prices,
        cpi_indices=[],
        fx_rates=[],
        food_products=products,
    )
    assert profile_df.count() == 21
    assert_rows_equal(
        profile_df.where("column_name in ('price_usd', 'product_id', 'cpi_index')"),
        [
            ("commodity_prices", "price_usd", 6, 3, 2, 0, 2.5),
            ("food_products", "product_id", 3, 2, 1, None, None),
            ("cpi_indices", "cpi_index", 0, 0, 0, None, None),
        ],
    )


def test_required_series_passes_with_any_finite_value_even_if_superseded(run):
    prices = make_weekly_prices("A", [0, -1]) + make_weekly_prices(
        "A", [5, None], first_id=2
    )
    prices += make_weekly_prices(
        "B", [math.nan, None], first_id=4
    ) + make_weekly_prices("b", [1], first_id=6)
    lookups = {
        "commodity_tickers": make_ticker_rows("A", "B"),
        "cpi_series": [("001", "Meat"), ("1", "Meat")],
    }
    assert_rows_equal(
        run(
            "check_required_series",
            commodity_prices=prices,
            cpi_indices=make_monthly_indices("Meat", [100]),
            **lookups,
        ),
        [
            ("commodity", "A", 2, True),
            ("commodity", "B", 0, False),
            ("cpi", "001", 1, True),
            ("cpi", "1", 0, False),
        ],
    )


def test_accepted_values_require_exact_match_and_ignore_nulls(run):
    violations_df = run(
        "check_accepted_values",
        commodity_tickers=make_ticker_rows("A"),
        cpi_series=[("1", "Meat")],
        category_bridge=[("Meat", "A"), ("Meat ", "a")],
        price_bars=make_bars(("A=F", None, None), ("a=f", None, None)) * 2,
        commodity_prices=make_weekly_prices("A", [1]),
        cpi_indices=make_monthly_indices("Meat", [None]),
        food_products=[
            product(n, "1", grade=grade) for n, grade in enumerate(["E", "F", "", None])
        ],
    )
    assert_rows_equal(
        violations_df,
        [
            ("price_bars.ticker", "a=f", 2),
            ("category_bridge.commodity", "a", 1),
            ("category_bridge.inflation_category", "Meat ", 1),
            ("cpi_indices.idbank", "001", 1),
            ("food_products.nutriscore", "F", 1),
            ("food_products.nutriscore", "", 1),
        ],
    )


def test_monotonic_date_check_compares_with_previous_row_only(run):
    rows = [
        (n, "A", week(offset), None, FETCHED_AT)
        for n, offset in enumerate([5, 5, 2, 3, 1])
    ]
    rows += make_weekly_prices("B", [1], first_id=9)
    expected = [("A", 5, 2, 2, False), ("B", 1, 0, None, True)]
    assert_rows_equal(
        run("check_monotonic_dates", commodity_prices=rows[::-1] * 2), expected
    )


def test_range_check_is_inclusive_and_ignores_missing_bounds(run):
    series = {
        "A": [9, 1, None],
        "B": [2],
        "C": [0.99],
        "D": [2.01],
        "E": [None],
        "F": [-1e9],
        "G": [1],
    }
    prices = [
        row
        for name, values in series.items()
        for row in make_weekly_prices(name, values)
    ]
    tickers = make_ticker_rows(*"ABCDE", low=1, high=2) + make_ticker_rows(
        "F", low=math.nan
    )
    expected = {
        "A": (1, "within"),
        "B": (2, "within"),
        "C": (0.99, "below"),
        "D": (2.01, "above"),
        "F": (-1e9, "within"),
    }
    assert_rows_equal(
        run(
            "check_latest_in_range", commodity_prices=prices, commodity_tickers=tickers
        ),
        [
            (name, week(name == "A"), price, status, status == "within")
            for name, (price, status) in expected.items()
        ],
    )


def test_exposure_audit_reports_matched_keyword(run):
    categories = ["Spain", "Spain", "Chocolate biscuits", "CAFÉ", "cafe"]
    assert_rows_equal(
        run(
            "classify_exposure",
            food_products=[
                product(n, "1", category=text) for n, text in enumerate(categories)
            ],
        ),
        [
            ("Spain", 2, "Wheat", "pain", True, []),
            ("Chocolate biscuits", 1, "Cocoa", "chocolate", False, ["Wheat"]),
            ("CAFÉ", 1, "Coffee", "café", False, []),
            ("cafe", 1, "Other", None, None, []),
        ],
    )


def test_series_gaps_group_consecutive_missing_weeks_and_months(run):
    days = [week(0), week(1) + timedelta(6), week(4), week(4), week(6)]
    prices = [
        (n, "A", day, None, FETCHED_AT) for n, day in enumerate(days)
    ] + make_weekly_prices("B", [1, 2])
    indices = make_monthly_indices("Meat", [None], -2) + make_monthly_indices(
        "Meat", [100], 1
    )
    assert_rows_equal(
        run("series_gaps", commodity_prices=prices, cpi_indices=indices),
        [
            ("commodity", "A", week(2), week(3), 2),
            ("commodity", "A", week(5), week(5), 1),
            ("category", "Meat", date(2023, 12, 1), date(2024, 1, 1), 2),
        ],
    )


def test_missing_week_shifts_yoy_base(run):
    prices = make_weekly_prices("A", [100, 125]) + make_weekly_prices(
        "A", [150] * 53, first_week=3, first_id=2
    )
    expected = [
        ("A", week(53), week(0), 7, 50, 20),
        ("A", week(54), week(1), 7, 20, None),
    ]
    assert_rows_equal(run("yoy_base_drift", commodity_prices=prices), expected)


def test_revisions_are_ordered_by_fetch_time_then_id(run):
    # Ordered by fetch time and row ID, the values for the first date are 100, 100, null and 110.
    fetches = [
        (9, 0, 100, FETCHED_AT),
        (1, 0, 100, NEXT_FETCHED_AT),
        (2, 0, math.nan, NEXT_FETCHED_AT),
        (3, 0, 110, NEXT_FETCHED_AT),
        (3, 0, 110, NEXT_FETCHED_AT),
    ]
    fetches += [
        (4, 1, 0, FETCHED_AT),
        (5, 1, 7, FETCHED_AT),
        (6, 1, 7, NEXT_FETCHED_AT),
        (7, 2, None, FETCHED_AT),
        (8, 2, math.inf, NEXT_FETCHED_AT),
    ]
    expected = [
        ("A", month(0), 4, 2, 100, 110, 10, NEXT_FETCHED_AT),
        ("A", month(1), 3, 1, 0, 7, None, FETCHED_AT),
    ]
    prices = [
        (row_id, "A", month(offset), value, fetched_at)
        for row_id, offset, value, fetched_at in fetches
    ]
    assert_rows_equal(run("price_revisions", commodity_prices=prices), expected)
    assert_rows_equal(
        run(
            "cpi_revisions", cpi_indices=[(*row[:2], "001", *row[2:]) for row in prices]
        ),
        expected,
    )


def test_series_is_stale_one_day_past_max_age(run):
    prices = [
        (1, "A", date(2025, 11, 5), 1),
        (2, "B", date(2025, 11, 4), 1),
        (3, "B", date(2025, 12, 1), None),
    ]
    indices = make_monthly_indices("Meat", [None])
    assert_rows_equal(
        run(
            "stale_series",
            commodity_prices=[(*row, FETCHED_AT) for row in prices],
            cpi_indices=indices,
        ),
        [
            ("commodity", "B", date(2025, 11, 4), 57, FETCHED_AT),
            ("category", "Meat", None, None, FETCHED_AT),
        ],
    )


def test_bridge_coverage_reports_first_failed_check_per_pair(run):
    prices = (
        make_weekly_prices("A", [1] * 53)
        + make_weekly_prices("B", [1])
        + make_weekly_prices("C", [None])
    )
    statuses = {
        "A": (12, 11, "scored"),
        "B": (1, 1, "only_assumed"),
        "C": (0, 0, "no_common_month"),
    }
    expected = [("Meat", name, *status) for name, status in statuses.items()]
    expected += [
        ("Meat", "D", 0, 0, "unknown_commodity"),
        ("meat", "D", 0, 0, "unknown_category"),
    ]
    tables = {
        "cpi_indices": make_monthly_indices("Meat", [100] * 24, -12),
        "category_bridge": [row[:2] for row in expected] * 2,
    }
    assert_rows_equal(
        run("bridge_coverage", commodity_prices=prices, fx_rates=[], **tables), expected
    )


def test_fx_rejects_assigns_one_outcome_per_line(run):
    lines = (
        "2023-01-01,1\n2023-01-01,1\n2022-12-31,1\n2024-01,x\n2024-01-02,\n2024-01-03"
    )
    responses = make_responses(f"TIME_PERIOD,OBS_VALUE\n{lines}", None) * 2 + [
        (2, FETCHED_AT, None, None)
    ]
    counts = {
        "accepted": 2,
        "out_of_range": 1,
        "bad_period": 1,
        "bad_value": 1,
        "missing_field": 1,
    }
    expected = [(0, *count) for count in counts.items()] + [
        (1, "no_data", 1),
        (2, "http_error", 1),
    ]
    assert_rows_equal(run("fx_rejects", fx_responses=responses), expected)


def test_price_bar_rejects_assigns_one_outcome_per_bar(run):
    timestamps = [
        "2025-12-31 23:00:00-05:00",
        "2025-12-31",
        "2026-01-01",
        "2025-02-30",
        None,
    ]
    bars = make_bars(
        *[("A=F", ts, 0) for ts in timestamps],
        ("A=F", week(0), math.nan),
        ("a=f", None, None),
    )
    counts = {"accepted": 2, "out_of_range": 1, "bad_time": 2, "bad_close": 1}
    expected = [("A=F", *count) for count in counts.items()] + [
        ("a=f", "unknown_ticker", 1)
    ]
    assert_rows_equal(
        run(
            "price_bar_rejects",
            price_bars=bars * 2,
            commodity_tickers=make_ticker_rows("A"),
        ),
        expected,
    )


def test_product_rejects_assigns_one_outcome_per_entry(run):
    valid_product = {"product_name": "", "brands": "", "countries": ["france"]}
    overrides = [{}, {}, {"countries": ["France"]}, {"countries": None}]
    overrides += [{"brands": None}, {"brands": None, "product_name": None}]
    responses = make_responses(
        json.dumps({"products": [valid_product | fields for fields in overrides]}),
        "{",
        "{}",
    )
    counts = {"accepted": 2, "other_country": 2, "no_brand": 1, "no_name": 1}
    expected = [(0, *count) for count in counts.items()] + [
        (1, "malformed", 1),
        (2, "no_data", 1),
    ]
    assert_rows_equal(run("product_rejects", product_responses=responses * 2), expected)
