import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import bround, col, lit, timestamp_seconds

from shelfgap.functions import dates, json_text, numbers, rules, text
from shelfgap.functions.regression import LinearFit
from tests.compare import assert_rows_equal
from tests.tables import make_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Assert that an expression maps each input to its expected output, whether or not ANSI mode is on."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def check_cases(expression, data_type: str, cases: dict) -> None:
        inputs = make_df(session, f"value {data_type}", [(value,) for value in cases])
        actual = [row[0] for row in inputs.select(expression(col("value"))).collect()]
        assert dict(zip(cases, actual)) == cases

    return check_cases


def test_only_finite_decimal_numbers_are_parsed(check):
    valid = {"1.5": 1.5, " -2 ": -2.0, ".5": 0.5, "+3.": 3.0, "1e2": 100.0}
    invalid = dict.fromkeys(
        [None, "", "-", "1,5", "NaN", "inf", "1e999", "1.5d", "0x1p3", "1 2", "١"]
    )
    check(numbers.parse_decimal, "string", valid | invalid)


def test_pct_change_is_null_for_null_or_zero_base(check):
    check(
        lambda base: numbers.pct_change(lit(5.0), base),
        "double",
        {4.0: 25.0, -5.0: -200.0, 0.0: None, None: None},
    )


def test_format_decimal_rounds_half_even_without_float_noise_negative_zero_or_exponent(
    check,
):
    cases = {
        0.25: "0.2",
        0.35: "0.4",
        0.25 + 1e-12: "0.2",
        -0.04: "0.0",
        1e21: "1" + "0" * 21 + ".0",
        None: None,
    }
    check(lambda value: numbers.format_decimal(value, 1), "double", cases)


def test_day_and_period_parsers_require_valid_iso_dates(check):
    invalid = dict.fromkeys(
        [
            None,
            "",
            "2023-02-29",
            "2024-13",
            "2024-Q1",
            "2024",
            "2024-3-5",
            " 2024-03-05",
            "2024-03-05\n",
        ]
    )
    check(
        dates.parse_day,
        "string",
        invalid | {"2024-02-29": date(2024, 2, 29), "2024-03": None},
    )
    check(
        dates.parse_period,
        "string",
        invalid | {"2024-02-29": date(2024, 2, 29), "2024-03": date(2024, 3, 1)},
    )


def test_bar_date_uses_market_local_time(check):
    day = date(2024, 1, 1)
    check(
        dates.wall_clock_day,
        "string",
        {"2024-01-01 23:00:00-05:00": day, "2024-01-01T00:00+09:00": day, "NaT": None},
    )


def test_utc_conversion_ignores_session_time_zone(check):
    check(
        lambda seconds: dates.to_utc_timestamp_ntz(timestamp_seconds(seconds)),
        "long",
        {1735689600: datetime(2025, 1, 1)},
    )


def test_first_item_strips_unicode_whitespace(check):
    cases = {"\t A b\u00a0 , C": "A b", ",A": "", "": "", "\u202fA\n": "A", None: None}
    check(text.first_item, "string", cases)


def test_exposure_uses_first_rule_with_substring_match(check):
    matches = {
        "Chocolate biscuits": "Cocoa",
        "CAFÉ": "Coffee",
        "Pain au sucre": "Sugar",
        "Spain": "Wheat",
    }
    check(
        rules.exposure,
        "string",
        matches
        | dict.fromkeys(["cafe", "cafe\u0301", "Chocolat noir", "", None], "Other"),
    )


def test_exposure_rules_can_be_overridden(check):
    check(
        lambda category: rules.exposure(category, {"Milk": ["lait"]}),
        "string",
        {"Laits": "Milk", "Cacao": "Other"},
    )


def test_risk_level_classifies_rounded_value(check):
    cases = {
        30.06: "Critical",
        30.04: "High",
        10.0: "Moderate",
        0.04: "Low",
        -50.0: "Low",
        None: "Low",
    }
    check(lambda yoy: rules.risk_level(bround(yoy, 1)), "double", cases)


def test_direction_treats_zero_change_as_down(check):
    check(rules.direction, "double", {0.1: "up", 0.0: "down", -1.0: "down", None: None})


def test_squeeze_score_treats_null_change_as_zero(check):
    check(
        lambda cost: rules.squeeze_score(cost, lit(3.0)),
        "double",
        {10.0: 7.0, None: -3.0},
    )


def test_range_bounds_are_inclusive_and_nan_means_unbounded(check):
    cases = {0.5: "below", 1.0: "within", 1e9: "within"}
    check(
        lambda value: rules.classify_range(value, lit(1.0), lit(math.nan)),
        "double",
        cases,
    )


@pytest.mark.parametrize("fields", [None, "a: string"])
def test_parse_json_object_requires_exactly_one_valid_object(check, fields):
    # The malformed documents are synthetic.
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    not_single_object = [None, "", "null", "[{}]", "3", "{} x", "{}{}", "{},{}", "{}]"]
    invalid = ['{"a":', "{'a': 1}", '{"a": NaN}', '{"a": 1,}']
    cases = dict.fromkeys(valid, True) | dict.fromkeys(
        not_single_object + invalid, False
    )
    check(
        lambda value: json_text.parse_json_object(value, fields).isNotNull(),
        "string",
        cases,
    )


def test_linear_fit_returns_null_for_undefined_statistics(spark):
    points = {
        "line": [(1, 3), (2, 5), (4, 9), (9, None), (None, 9)],
        "level": [(1, 0.1), (2, 0.1), (3, 0.1)],
        "upright": [(0.1, 1), (0.1, 2), (0.1, 3), (5, None)],
        "short": [(1, 1), (2, 2)],
    }
    df = make_df(
        spark,
        "name string, x double, y double",
        [(name, *p) for name in points for p in points[name]],
    )
    fit = LinearFit(col("x"), col("y"), min_points=3)
    assert_rows_equal(
        df.groupBy("name").agg(
            fit.point_count, fit.correlation, fit.slope, fit.intercept
        ),
        [
            ("line", 3, 1, 2, 1),
            ("level", 3, None, 0, 0.1),
            ("upright", 3, *[None] * 3),
            ("short", 2, *[None] * 3),
        ],
    )
