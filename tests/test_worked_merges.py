"""Tests for merges and history tables, using synthetic rows and hand-computed results."""

import json
import math
from datetime import date, datetime, timedelta

from tests.compare import assert_rows_equal
from tests.tables import (
    FETCHED_AT,
    make_bars,
    month,
    product,
    make_responses,
    week,
    make_weekly_prices,
)

TICKERS = [("A", "A=F", True, None, None), ("B", "B=F", False, None, None)]


def test_upsert_prices_inserts_and_updates_but_never_deletes(run):
    closes = [(0, 100), (1, 900), (1, 250), (2, 0), (3, None), (4, 500)]
    bars = make_bars(*[("A=F", week(n), close) for n, close in closes])
    existing = make_weekly_prices("A", [1, 2, math.nan, 4])
    assert_rows_equal(
        run(
            "upsert_prices",
            commodity_prices=existing,
            price_bars=bars,
            commodity_tickers=TICKERS,
        ),
        [
            ("A", week(0), 1, 1, "unchanged"),
            ("A", week(1), 2.5, 2, "updated"),
            ("A", week(2), 0, None, "updated"),
            ("A", week(3), 4, 4, "kept"),
            ("A", week(4), 5, None, "inserted"),
        ],
    )


def test_price_snapshot_overwrites_entire_refetched_date_range(run):
    existing = make_weekly_prices("A", [1, 1, 1, 1, None]) + make_weekly_prices(
        "B", [7], first_id=5
    )
    bars = make_bars(
        ("A=F", week(1), 200),
        ("A=F", week(3), 200),
        ("A=F", week(3), 300),
        ("B=F", week(0), None),
    )
    assert_rows_equal(
        run(
            "replace_price_snapshots",
            commodity_prices=existing,
            price_bars=bars,
            commodity_tickers=TICKERS,
        ),
        [
            ("A", True, 3, 2, 4, week(0), week(4), None),
            ("B", False, 0, 0, 1, week(0), week(0), 7),
        ],
    )


def test_upsert_products_overwrites_all_attributes_even_with_nulls(run):
    defaults = {
        "product_name": "Bar",
        "brands": "A",
        "countries": ["france"],
        "origins": None,
    }
    incoming = [
        {"_id": "1"},
        {"_id": "2"},
        {"_id": "4", "categories": "Sucre"},
        {"_id": "4", "categories": "Pain"},
        {},
    ]
    existing = [
        product(1, "1"),
        product(2, "2", category="Cacao"),
        product(3, "03"),
        product(4, None),
    ]
    page = json.dumps({"products": [defaults | entry for entry in incoming]})
    merged_df = run(
        "upsert_products",
        food_products=existing,
        product_responses=make_responses(page),
    )
    assert_rows_equal(
        merged_df.select(
            "product_id",
            "category",
            "primary_commodity_exposure",
            "previous_exposure",
            "outcome",
        ),
        [
            ("1", None, "Other", "Other", "unchanged"),
            ("2", None, "Other", "Cocoa", "updated"),
            ("03", None, "Other", "Other", "kept"),
            ("4", "Pain", "Wheat", None, "inserted"),
        ],
    )


def test_point_in_time_score_excludes_rows_fetched_at_or_after_midnight_cutoff(run):
    year_end = datetime(2024, 12, 31, 23, 59, 59)
    april = datetime(2025, 4, 1)
    july = datetime(2025, 7, 1)
    indices = [
        (n, "Meat", "001", month(n - 12), 100 + 2 * (n == 12), year_end)
        for n in range(13)
    ]
    indices += [
        (13, "Meat", "001", month(0), 109, april),
        (14, "Meat", "001", month(0), 105, april),
    ]
    prices = [
        (1, "A", week(0), 1, year_end),
        (2, "B", week(0), 1, april),
        (3, "B", week(0), None, july),
    ]
    bridge = [("Meat", "A"), ("Meat", "B")]
    expected = {
        (1, "A"): (-2, -5),
        (4, "A"): (-2, -5),
        (7, "A"): (-5, -5),
        (10, "A"): (-5, -5),
        (7, "B"): (-5, None),
    }
    assert_rows_equal(
        run(
            "pressure_as_known",
            commodity_prices=prices,
            cpi_indices=indices,
            category_bridge=bridge,
        ),
        [
            (date(2025, month_num, 1), "Meat", name, month(0), *scores)
            for (month_num, name), scores in expected.items()
        ],
    )


def test_product_history_adds_version_for_each_change_including_reverts(run):
    updates = [
        (0, "Pain"),
        (0, "Cacao"),
        (1, "Cacao"),
        (2, None),
        (3, None),
        (4, "Cacao"),
    ]
    rows = [
        product(n, "1", category=category, day=day)
        for n, (day, category) in enumerate(updates)
    ] + [product(9, None)]
    history_df = run("product_history", food_products=rows)
    days = [FETCHED_AT + timedelta(day) for day in range(5)]
    assert_rows_equal(
        history_df.select(
            "version_no", "primary_commodity_exposure", "valid_from", "valid_to"
        ),
        [
            (1, "Cocoa", days[0], days[2]),
            (2, "Other", days[2], days[4]),
            (3, "Cocoa", days[4], None),
        ],
    )
