"""Generate a full set of synthetic input tables covering the edge cases that the schemas allow."""

import json
import math
import random
from datetime import date, datetime, time, timedelta

from tests.tables import FETCHED_AT, month, week

# The last two values sort differently by code point than by UTF-16 code unit.
COMMODITIES = [
    "Cocoa",
    "Coffee",
    "Sugar",
    "Wheat",
    "Other",
    "cocoa",
    "Flat",
    "Short",
    "",
    "a:b",
    "Ｒice",
    "🌾",
]
CATEGORIES = [
    "All Items",
    "Food Products",
    "Bread & Cereals",
    "Cocoa",
    "Flat",
    "Short",
    "",
    "Ｔea",
    "🍞",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5]
PRODUCT_CATEGORIES = [
    "Chocolate biscuits",
    "CAFÉ",
    "cafe",
    "cafe\u0301",
    "Spain",
    "Bonbons",
    "Waters",
    "",
    None,
]
BRANDS = ["Alpha", "alpha", "", "Béta, Co", "(all)", "Gamma", "Delta", "🍫"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    dice = random.Random(seed)
    weeks = [week(n) for n in range(-60, 100)]
    months = [month(n) for n in range(-30, 22)]
    bands = [
        (50.0, 150.0),
        (None, 110.0),
        (math.nan, math.nan),
        (120.0, 80.0),
        (math.inf, None),
        (0.0, -math.inf),
    ]
    bridge = [(dice.choice(CATEGORIES), dice.choice(COMMODITIES)) for _ in range(24)]
    indices = _generate_fetches(dice, CATEGORIES, months, 0.01)
    return {
        "commodity_prices": _add_ids_and_duplicates(
            dice, _generate_fetches(dice, COMMODITIES, weeks, 0.06)
        ),
        "cpi_indices": _add_ids_and_duplicates(
            dice,
            [(name, f"00{CATEGORIES.index(name)}", *rest) for name, *rest in indices],
        ),
        "fx_rates": _generate_rates(dice),
        "food_products": _add_ids_and_duplicates(
            dice, [_generate_product_row(dice) for _ in range(200)]
        ),
        "price_bars": _add_ids_and_duplicates(
            dice, [_generate_bar(dice) for _ in range(1500)]
        ),
        "fx_responses": _responses(dice, _generate_csv_payload),
        "cpi_responses": _responses(dice, _generate_xml_payload),
        "product_responses": _responses(dice, _generate_json_payload),
        # Some commodities share a ticker, and the last commodity has no ticker entry.
        "commodity_tickers": [
            (name, f"T{n % 9}", n % 2 == 0, *bands[n % len(bands)])
            for n, name in enumerate([*COMMODITIES[:-1], "Idle"])
        ],
        "cpi_series": [(f"00{n}", name) for n, name in enumerate(CATEGORIES[:-1])]
        + [("099", "Idle")],
        "category_bridge": bridge
        + bridge[:3]
        + [("All Items ", "Cocoa"), ("Alone", "Alone"), ("Flat", "Cocoa")],
    }


def _add_ids_and_duplicates(dice: random.Random, rows: list[tuple]) -> list[tuple]:
    """Assign random unique IDs, some of them negative, and duplicate 10% of the rows."""
    rows_with_ids = [
        (row_id, *row)
        for row_id, row in zip(dice.sample(range(-9999, 9999), len(rows)), rows)
    ]
    return rows_with_ids + dice.sample(rows_with_ids, len(rows_with_ids) // 10)


def _generate_fetches(
    dice: random.Random, names: list[str], days: list[date], volatility: float
) -> list[tuple]:
    rows = []
    for name in names:
        level = 100.0
        for day in days[-3:] if name == "Short" else days:
            level *= 1 if name == "Flat" else math.exp(dice.gauss(0.002, volatility))
            day += timedelta(days=dice.random() < 0.02)
            for _ in range(dice.choices([0, 1, 3], [3, 87, 10])[0]):
                revised = (
                    level
                    if name == "Flat"
                    else level * dice.choices([1, 1.01, 100], [80, 19, 1])[0]
                )
                value = (
                    dice.choice(EDGE_CASE_NUMBERS)
                    if name != "Flat" and dice.random() < 0.05
                    else round(revised, 3)
                )
                fetched_at = datetime.combine(day, time()) + timedelta(
                    days=dice.choice([0, 2, 2, 200])
                )
                rows.append((name, day, value, fetched_at))
    return rows


def _generate_rates(dice: random.Random) -> list[tuple]:
    days = [date(2023, 2, 1) + timedelta(days=n) for n in range(0, 1000, 3)]
    rates = {
        day: (
            dice.choice(EDGE_CASE_NUMBERS[1:])
            if dice.random() < 0.1
            else dice.uniform(1, 1.2)
        )
        for day in days
    }
    return [
        (day, 0.0 if day.month == 3 and day.year == 2024 else rate)
        for day, rate in rates.items()
        if day.month != 8
    ]


def _generate_fetch_time(dice: random.Random) -> datetime:
    return FETCHED_AT + timedelta(hours=dice.randrange(0, 80, 8))


def _generate_product_row(dice: random.Random) -> tuple:
    return (
        dice.choice([None, "", "1", "01", *map(str, range(10, 40))]),
        dice.choice(["Bar", "BAR", ""]),
        dice.choice(BRANDS),
        dice.choice(PRODUCT_CATEGORIES),
        dice.choice(["A", "a", "", "UNKNOWN", None]),
        dice.choice(["France", "(none)", "", None]),
        _generate_fetch_time(dice),
    )


def _generate_bar(dice: random.Random) -> tuple:
    valid_timestamp = f"{week(dice.randrange(-56, 108))} {dice.choice(['23:00:00-05:00', '00:00:00+09:00'])}"
    edge_case_timestamp = dice.choice(
        [None, "", "NaT", "2024-02-30 00:00", "2024-1-8", "2023-01-01"]
    )
    timestamp = valid_timestamp if dice.random() < 0.9 else edge_case_timestamp
    close = (
        dice.choice(EDGE_CASE_NUMBERS)
        if dice.random() < 0.1
        else round(dice.uniform(80, 120), 2)
    )
    return (
        dice.choice(["t0", *[f"T{n}" for n in range(8)]]),
        timestamp,
        None,
        None,
        None,
        close,
        0,
        _generate_fetch_time(dice),
    )


def _responses(dice: random.Random, generate_payload) -> list[tuple]:
    rows = [
        (
            _generate_fetch_time(dice),
            dice.choices([200, 206, None], [8, 1, 1])[0],
            generate_payload(dice),
        )
        for _ in range(30)
    ]
    rows += [
        (_generate_fetch_time(dice), 200, payload)
        for payload in (None, "", "<html><br></html>", generate_payload(dice)[:-3])
    ]
    return _add_ids_and_duplicates(
        dice, [*rows, (FETCHED_AT + timedelta(days=9), 503, "Try again later")]
    )


def _generate_number_text(dice: random.Random, low: float, high: float) -> str:
    edge_cases = ["", "NaN", "inf", "n/a", "1,5", " 1.25 ", "-1", "0", "1e999"]
    return (
        dice.choice(edge_cases)
        if dice.random() < 0.2
        else f"{dice.uniform(low, high):.3f}"
    )


def _generate_csv_payload(dice: random.Random) -> str:
    headers = dice.sample(
        ["TIME_PERIOD", "OBS_VALUE", "TITLE", "obs_value"], dice.choice([3, 4, 4])
    )
    lines = [",".join(headers), ""]
    for _ in range(60):
        day = date(2022, 12, 25) + timedelta(days=dice.randrange(0, 1120, 7))
        period = (
            dice.choice(["", "2024-03", "2023-02-29"])
            if dice.random() < 0.1
            else str(day)
        )
        fields = {
            "TIME_PERIOD": period,
            "OBS_VALUE": f'"{_generate_number_text(dice, 1, 1.2)}"',
            "TITLE": '"a, ""b"""',
        }
        lines.append(",".join(fields.get(header, "9") for header in headers))
    return dice.choice(["\n", "\r\n"]).join([*lines, "end of file"])


def _generate_xml_payload(dice: random.Random) -> str:
    prefix, series = dice.choice(["", "s:"]), []
    for idbank_attr in dice.sample(
        [f' IDBANK="00{n}"' for n in range(9)] + [' IDBANK="1"', ""], 4
    ):
        periods = [
            f"{month(dice.randrange(-52, 26)):%Y-%m}"
            for _ in range(dice.choice([0, 30, 30]))
        ]
        periods += dice.sample(
            ["2024-13", "2024-Q1", "2024-03-15", "", " 2024-01"], len(periods) // 15
        )
        tags = [
            f'<{prefix}Obs TIME_PERIOD="{period}" OBS_VALUE="{_generate_number_text(dice, 90, 130)}"/>'
            for period in periods
        ]
        series.append(f"<{prefix}Series{idbank_attr}>{''.join(tags)}</{prefix}Series>")
    dataset = f"<m:DataSet>{''.join(series)}</m:DataSet>"
    return f'<m:StructureSpecificData xmlns:m="m" xmlns:s="s">{dataset}</m:StructureSpecificData>'


def _generate_json_payload(dice: random.Random) -> str:
    def generate_product() -> dict:
        fields = {
            "_id": dice.choice([None, 17, "01", *map(str, range(30, 60))]),
            "product_name": dice.choice(
                ['Bar "XL"', '{"a", "[b]"}', "", None, "Thé\n🍵"]
            ),
            "brands": dice.choice([*BRANDS, "\t Alpha\u00a0, Other", ",Alpha", None]),
            "categories": dice.choice(PRODUCT_CATEGORIES),
            "nutriscore_grade": dice.choice(["a", "unknown", None]),
            "origins": dice.choice(["Peru, Ghana", "", None]),
            "countries": dice.choice(
                [["france"], ["spain", None, "france"], ["France"], [], None, "france"]
            ),
            "popularity_key": dice.choice([None, 1, 1, 2, 2**40]),
            "packaging": {"origins": "nested", "_id": "nested"},
        }
        return {key: value for key, value in fields.items() if dice.random() < 0.95}

    products = [generate_product() for _ in range(dice.choice([0, 2, 90]))]
    page = {
        "count": None,
        "page": 1,
        "products": [None, 3, [], json.dumps(generate_product()), *products],
    }
    return json.dumps(
        {key: value for key, value in page.items() if dice.random() < 0.9},
        indent=dice.choice([None, 1]),
    )
