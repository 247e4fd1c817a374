"""Default business settings, which can be overridden through job arguments."""

from datetime import date, time

# Fixed default dates keep library calls reproducible.
# The CLI defaults the run date to today instead.
RUN_DATE = date(2025, 12, 31)
RUN_TIME_UTC = time(6, 0)
BACKFILL_DATES = (
    date(2025, 1, 1),
    date(2025, 4, 1),
    date(2025, 7, 1),
    date(2025, 10, 1),
)
INCREMENTAL_START = date(2025, 11, 1)

# Models are trained on outcomes before this month and evaluated on examples from this month onwards.
HOLDOUT_START = date(2025, 1, 1)
# The last Monday of the 52-week window used to compare commodities.
PROFILE_END = date(2025, 11, 24)

# Price shocks for the default scenario, in percent: per-commodity values and a fallback for all others.
SHOCKS = {"Cocoa": 30.0, "Wheat": -10.0}
OTHER_SHOCK = 10.0

# Extract windows: a lookback in days for rates and prices, and a fixed start month for indices.
LOOKBACK_DAYS = 1095
CPI_START = date(2020, 1, 1)

COUNTRY = "france"
TOP_PRODUCT_COUNT = 500

HEADLINE_CATEGORY = "All Items"
FOOD_CATEGORY = "Food Products"

# Keywords that map a product category to a benchmark commodity. The first matching entry takes precedence.
EXPOSURE_KEYWORDS = {
    "Cocoa": ("chocolate", "cacao", "cocoa"),
    "Coffee": ("coffee", "café"),
    "Sugar": ("sugar", "sucre", "confiture", "bonbon", "candy"),
    "Wheat": (
        "bread",
        "pain",
        "cereal",
        "céréal",
        "flour",
        "farine",
        "wheat",
        "biscuit",
    ),
}
NO_EXPOSURE = "Other"
BENCHMARKS = tuple(EXPOSURE_KEYWORDS)
EXPOSURES = (*BENCHMARKS, NO_EXPOSURE)

# The year-over-year price change, in percent, that must be exceeded for each risk level.
RISK_THRESHOLDS = {"Critical": 30.0, "High": 10.0, "Moderate": 0.0}
LOWEST_RISK = "Low"
RISK_LEVELS = (*RISK_THRESHOLDS, LOWEST_RISK)

NUTRITION_GRADES = ("A", "B", "C", "D", "E")
PLAUSIBLE_FX_RATE = (0.85, 1.30)

# Built-in code lists (opt-in). Columns follow the schemas in `sources.schemas`.
CODE_LISTS = {
    # Commodity, futures ticker, whether it is quoted in cents, and the plausible price range in dollars.
    "commodity_tickers": (
        ("Cocoa", "CC=F", False, 1500.0, 15000.0),
        ("Coffee", "KC=F", True, 1.0, 6.0),
        ("Sugar", "SB=F", True, 0.08, 0.35),
        ("Wheat", "ZW=F", True, 3.5, 9.0),
    ),
    # Series code and label of the French consumer price indices.
    "cpi_series": (
        ("001763852", "All Items"),
        ("001764565", "Food Products"),
        ("001764217", "Bread & Cereals"),
        ("001764229", "Meat"),
        ("001764241", "Dairy, Cheese & Eggs"),
        ("001764253", "Oils & Fats"),
        ("001764277", "Sugar, Jam, Honey, Chocolate"),
        ("001764289", "Coffee, Tea, Cocoa"),
    ),
    # CPI category and one of its input commodities.
    "category_bridge": (
        ("Coffee, Tea, Cocoa", "Cocoa"),
        ("Coffee, Tea, Cocoa", "Coffee"),
        ("Sugar, Jam, Honey, Chocolate", "Sugar"),
        ("Sugar, Jam, Honey, Chocolate", "Cocoa"),
        ("Bread & Cereals", "Wheat"),
    ),
}
