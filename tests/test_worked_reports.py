"""Tests for dashboard tables, findings and analyses, using synthetic marts and hand-computed results."""

from datetime import date
from functools import partial

from tests.compare import assert_rows_equal
from tests.tables import (
    mart,
    month,
    make_monthly_indices,
    product,
    week,
    make_weekly_prices,
)

scores = partial(
    mart,
    "mart_category_pressure",
    "inflation_category commodity date cost_squeeze_score",
)
make_yoy_changes = partial(mart, "fact_commodities", "commodity date yoy_change_pct")
prices = partial(mart, "fact_commodities", "commodity date price_usd")

FACTS = {
    "fact_commodities": mart(
        "fact_commodities",
        "commodity date price_usd yoy_change_pct",
        [
            ("a", week(3), 9, 5),
            ("a", week(4), 2.25, -0.04),
            ("a", week(5), None, None),
            ("B", week(5), 1234.35, -0.04),
            ("C", week(6), 3, 0),
            ("D", week(9), -0.01, None),
        ],
    ),
    "fact_inflation": mart(
        "fact_inflation",
        "category date cpi_index yoy_inflation_pct",
        [
            ("All Items", month(n), 100 + n, rate)
            for n, rate in [(3, None), (2, 1.5), (1, None), (0, -1)]
        ]
        + [("Meat", month(0), 100, None)],
    ),
    "fact_fx": mart(
        "fact_fx",
        "date fx_eur_usd yoy_change_pct",
        [(month(0), 1.2, 3), (month(1), 1.10005, None)],
    ),
}


def changes(rows):
    """The pressure mart from each month's category, commodity, number, cost change and inflation."""
    columns = "inflation_category commodity date commodity_yoy_pct yoy_inflation_pct cost_squeeze_score"
    scored = [
        (category, name, month(n), cost, cpi, (cost or 0) - (cpi or 0))
        for category, name, n, cost, cpi in rows
    ]
    return mart("mart_category_pressure", columns, scored)


def test_dim_date_has_one_row_per_observed_date(run):
    dim_date_df = run(
        "dim_date",
        commodity_prices=make_weekly_prices("A", [None, 1], 12),
        cpi_indices=make_monthly_indices("A", [1], 3),
    )
    assert_rows_equal(
        dim_date_df,
        [
            (date(2024, 3, 25), 2024, 3, 1, "March"),
            (date(2024, 4, 1), 2024, 4, 2, "April"),
        ],
    )


def test_each_kpi_uses_a_single_row_and_rounds_half_to_even(run):
    assert_rows_equal(
        run("overview_kpis", **FACTS),
        [
            ("fx", "EUR / USD", month(1), 1.10005, None, None, "1.1000", None),
            ("cpi", "France CPI (All Items)", month(2), 102, 1.5, "up", "102.0", "1.5"),
            ("commodity", "a (USD)", week(4), 2.25, -0.04, "down", "2.2", "0.0"),
            ("commodity", "B (USD)", week(5), 1234.35, -0.04, "down", "1234.4", "0.0"),
            ("commodity", "C (USD)", week(6), 3, 0, "down", "3.0", "0.0"),
            ("commodity", "D (USD)", week(9), -0.01, None, None, "0.0", None),
        ],
    )


def test_heatmap_sums_weekly_rows_by_calendar_month(run):
    expected = [
        ("2024-01", "a", 4.96, 2),
        ("2024-02", "B", -0.04, 1),
        ("2024-02", "C", 0, 1),
    ]
    assert_rows_equal(run("shock_heatmap", **FACTS), expected)


def test_rankings_use_latest_non_null_change_and_break_ties_by_code_point(run):
    assert_rows_equal(
        run("yoy_ranking", **FACTS),
        [
            ("commodity", "B", week(5), -0.04, "down", 1),
            ("commodity", "a", week(4), -0.04, "down", 2),
            ("commodity", "C", week(6), 0, "down", 3),
            ("category", "All Items", month(2), 1.5, "up", 1),
        ],
    )
    assert_rows_equal(run("commodity_regime", **FACTS), [("C", 0, "B", -0.04)])


def test_series_and_coverage_skip_null_changes(run):
    assert_rows_equal(
        run("inflation_series", **FACTS),
        [("All Items", ["2024-01-01", "2024-03-01"], [-1, 1.5])],
    )
    assert_rows_equal(
        run("source_coverage", **FACTS), [(week(6), month(2), month(1), 2)]
    )


def test_momentum_leaders_select_each_metric_independently_and_rank_nulls_last(run):
    rows = [("A", week(0), 9, None), ("B", week(0), 1, 5), ("B", week(1), 2, None)]
    rows += [("C", week(0), 0, 5), ("D", week(0), None, 0)]
    table = mart("mart_momentum", "commodity date change_4w_pct change_12w_pct", rows)
    assert_rows_equal(
        run("momentum_leaders", mart_momentum=table), [("B", 2, 5, "D", None, 0)]
    )


def test_pass_through_is_neutral_only_when_cost_change_equals_inflation(run):
    table = changes(
        ("Meat", "A", n, 2, rate) for n, rate in enumerate([2.0001, 2, 1.9999, None])
    )
    actual_df = run("pass_through_points", mart_category_pressure=table).select(
        "date", "side"
    )
    assert_rows_equal(
        actual_df,
        [(month(0), "pass_through"), (month(1), "neutral"), (month(2), "squeeze")],
    )


def test_squeeze_matrices_retain_cells_with_zero_score(run):
    cells = [
        ("b", "Cocoa", 0, -4),
        ("b", "Cocoa", 1, 4),
        ("b", "cocoa", 0, 1),
        ("b", "Oats", 5, 2),
        ("C", "Oats", 0, 0),
    ]
    table = scores(
        (category, commodity, month(n), score)
        for category, commodity, n, score in cells
    )
    assert_rows_equal(
        run("squeeze_matrix_mean", mart_category_pressure=table),
        [
            ("b", "Cocoa", 1, 0, 2, 0),
            ("b", "Oats", 1, 1, 1, 2),
            ("b", "cocoa", 1, 2, 1, 1),
            ("C", "Oats", 0, 1, 1, 0),
        ],
    )
    assert_rows_equal(
        run("squeeze_matrix_latest", mart_category_pressure=table),
        [("b", 4, 0, 0, 0, 1.5), ("C", 0, 0, 0, 0, 0)],
    )


def test_correlation_requires_twelve_points_and_nonzero_cost_variance(run):
    point_fns = {"line": lambda n: (n, 1 - n / 2), "short": lambda n: (n, n or None)}
    point_fns |= {"flat": lambda n: (n, 3), "still": lambda n: (3, n)}
    table = changes(
        ("Meat", name, n, *point_fn(n))
        for name, point_fn in point_fns.items()
        for n in range(12)
    )
    assert_rows_equal(
        run("cost_cpi_correlation", mart_category_pressure=table).drop(
            "inflation_category"
        ),
        [
            ("line", 12, -1, -0.5, 1),
            ("short", 11, None, None, None),
            ("flat", 12, None, 0, 3),
            ("still", 12, None, None, None),
        ],
    )


def test_rolling_correlation_uses_calendar_month_window_and_requires_six_points(run):
    table = changes(
        [("Meat", "A", n, n, 2 * n) for n in range(6)]
        + [("Meat", "A", n, None, 1) for n in (11, 12, 30)]
    )
    expected = [(n, n + 1, None) for n in range(5)] + [
        (5, 6, 1),
        (11, 6, 1),
        (12, 5, None),
        (30, 0, None),
    ]
    actual_df = run("rolling_cost_cpi_correlation", mart_category_pressure=table).drop(
        "inflation_category", "commodity"
    )
    assert_rows_equal(actual_df, [(month(n), *metrics) for n, *metrics in expected])


def test_zero_score_is_not_a_squeeze_and_ties_break_by_name(run):
    rows = [
        ("b", "Y", 0, 4, 0),
        ("b", "X", 0, 5, 1),
        ("b", "X", 1, 1, 1),
        ("b", "X", 2, 99, None),
    ]
    table = changes([*rows, ("a", "X", 0, 4, 0), ("a", "X", 1, 0, 2)])
    assert_rows_equal(
        run("category_vulnerability", mart_category_pressure=table),
        [("a", 2, 1, 0.5, 1, 4, "X", 1), ("b", 2, 1, 0.5, 2, 4, "X", 2)],
    )
    assert_rows_equal(
        run("squeeze_breadth", mart_category_pressure=table),
        [
            ("X", month(0), 2, 2, 4, 4, "a"),
            ("X", month(1), 2, 0, -1, 0, "b"),
            ("Y", month(0), 1, 1, 4, 4, "b"),
        ],
    )


def test_prices_are_rebased_to_last_non_null_price_of_first_month(run):
    table = prices(
        [
            ("A", week(0), 9),
            ("A", week(3), 4),
            ("A", week(4), None),
            ("A", week(9), 5),
            ("B", week(0), 0),
        ]
    )
    expected = [
        ("A", month(0), 4, month(0), 100),
        ("A", month(2), 5, month(0), 125),
        ("B", month(0), 0, month(0), None),
    ]
    assert_rows_equal(run("price_rebase_100", fact_commodities=table), expected)


def test_seasonality_compares_consecutive_months_only(run):
    closes = {0: 100, 1: 110, 12: 50, 13: 50, 24: 10, 25: 90, 26: None, 27: 5, 28: 0}
    table = prices(("A", month(n), close) for n, close in closes.items())
    assert_rows_equal(
        run("price_seasonality", fact_commodities=table), [("A", 2, 3, 2, 10)]
    )


def test_comovement_requires_twenty_six_overlapping_weeks(run):
    change_fns = {
        "Cocoa": lambda n: n,
        "Wheat": lambda n: 1,
        "twice": lambda n: -2 * n,
        "short": lambda n: n or None,
    }
    rows = [
        (name, week(n), change_fn(n))
        for name, change_fn in change_fns.items()
        for n in range(26)
    ]
    assert_rows_equal(
        run(
            "benchmark_comovement",
            fact_commodities=mart(
                "fact_commodities", "commodity date wow_change_pct", rows
            ),
        ),
        [
            ("twice", "Cocoa", 26, -1, -2),
            ("Wheat", "Cocoa", 26, None, 0),
            ("twice", "Wheat", 26, None, None),
            ("Cocoa", "Wheat", 26, None, None),
        ],
    )


def test_risk_band_uses_rounded_yoy_change(run):
    table = make_yoy_changes(
        ("A", week(n), change)
        for n, change in enumerate([30.05, None, 10.06, 30.06, 0.05, 0.15])
    )
    assert_rows_equal(
        run("risk_band_transitions", fact_commodities=table).drop("commodity"),
        [
            (week(0), 30.0, "High", None, 2),
            (week(3), 30.1, "Critical", "High", 1),
            (week(4), 0.0, "Low", "Critical", 1),
            (week(5), 0.2, "Moderate", "Low", 1),
        ],
    )


def test_brand_risk_counts_rows_by_band_and_breaks_main_exposure_ties(run):
    rows = [
        product(n, "1", category=category)
        for n, category in enumerate(["Pain", "Cacao", None, None])
    ]
    rows += [product(4, "2", brand=""), product(5, None, brand="a")]
    table = make_yoy_changes([("Cocoa", week(0), 30.04), ("Wheat", week(0), 10)])
    expected = [("A", 4, 0, 1, 1, 2, 10, "Cocoa"), ("", 1, 0, 0, 0, 1, 0, None)]
    assert_rows_equal(
        run("brand_risk", food_products=rows, fact_commodities=table), expected
    )


def test_exposure_breakdown_counts_current_products_and_distinguishes_nulls_from_subtotals(
    run,
):
    rows = [
        product(1, "1", category="Pain"),
        product(2, "1", category="Cacao", origin=""),
        product(3, None),
    ]
    rows.append(product(4, "2", category="Cacao", grade="E", origin=""))
    expected = [
        (
            4 * (exposure == "(all)") + 2 * (grade == "(all)") + (origin == "(all)"),
            exposure,
            grade,
            origin,
            count,
            1,
        )
        for exposure in ("Cocoa", "(all)")
        for grade, count in (("(none)", 1), ("E", 1), ("(all)", 2))
        for origin in ("", "(all)")
    ]
    assert_rows_equal(run("exposure_breakdown", food_products=rows), expected)
