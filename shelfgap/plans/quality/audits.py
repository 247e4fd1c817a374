"""Time series audits: gaps, year-over-year base drift, spikes, revisions, arrival order, staleness and coverage."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    col,
    count,
    count_if,
    datediff,
    expr,
    get,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    shiftright,
    size,
    sort_array,
    struct,
    trunc,
    when,
)

from shelfgap.functions.dates import month_index
from shelfgap.functions.evaluation import evaluate_once
from shelfgap.functions.numbers import finite_or_null, pct_change
from shelfgap.functions.rules import first_matching_label
from shelfgap.operators.ordered import with_previous
from shelfgap.operators.series import date_window
from shelfgap.operators.skew import salted_join
from shelfgap.plans.marts.facts import WEEKS_PER_YEAR
from shelfgap.plans.marts.pressure import PAIR_KEY
from shelfgap.sources.schemas import ARRIVAL_ORDER

DAYS_PER_WEEK = 7
YEAR_IN_DAYS = WEEKS_PER_YEAR * DAYS_PER_WEEK

SPIKE_FACTOR = 10
SPIKE_WINDOW_RADIUS = 6
SPIKE_MIN_NEIGHBOURS = 3


def find_gaps(df: DataFrame, key: str, period: str) -> DataFrame:
    """Return each range of missing weeks or months (`period`) between a series' first and last observation."""
    periods_df = df.select(
        col(key).alias("label"), trunc("obs_date", period).alias("date")
    ).distinct()
    previous, current = col("before"), col("date")
    if period == "week":
        gap_start = previous + DAYS_PER_WEEK
        gap_end = current - DAYS_PER_WEEK
        period_diff = datediff(current, previous) / DAYS_PER_WEEK
    else:
        gap_start = add_months(previous, 1)
        gap_end = add_months(current, -1)
        period_diff = month_index(current) - month_index(previous)
    return (
        periods_df.withColumn("before", lag("date").over(date_window(["label"])))
        .where(period_diff > 1)
        .select(
            "label",
            gap_start.alias("gap_start"),
            gap_end.alias("gap_end"),
            (period_diff - 1).cast("long").alias("missing_periods"),
        )
    )


def yoy_base_drift(commodities: DataFrame) -> DataFrame:
    """Find rows whose year-over-year base (a 52-row lag) is not 52 weeks old, and add the calendar-based change.

    Both base windows use the fact table's sort order, so each task buffers and sorts its rows only once. The frame
    is written in SQL because `rangeBetween` rejects date columns, and ordering by a day number would add a sort.
    """
    prior_year_frame = (
        f"RANGE BETWEEN {YEAR_IN_DAYS} PRECEDING AND {YEAR_IN_DAYS} PRECEDING"
    )
    base_cols = {
        "base_date": lag("date", WEEKS_PER_YEAR).over(date_window(["commodity"])),
        "true_base": expr(
            f"max(price_usd) OVER (PARTITION BY commodity ORDER BY date {prior_year_frame})"
        ),
    }
    drift_days = (datediff("date", "base_date") - YEAR_IN_DAYS).cast("long")
    calendar_yoy = pct_change(col("price_usd"), col("true_base")).alias(
        "calendar_yoy_pct"
    )
    return (
        commodities.withColumns(base_cols)
        .where(drift_days != 0)
        .select(
            "commodity",
            "date",
            "base_date",
            drift_days.alias("drift_days"),
            "yoy_change_pct",
            calendar_yoy,
        )
    )


def with_spike_reason(commodities: DataFrame) -> DataFrame:
    """Return all non-null prices, flagging outliers with a `reason` and their `neighbour_median`."""
    price = col("price_usd")
    median = col("neighbour_median")
    neighbour_count = size("neighbours")
    offsets = [
        offset
        for offset in range(-SPIKE_WINDOW_RADIUS, SPIKE_WINDOW_RADIUS + 1)
        if offset
    ]
    neighbour_cols = {
        f"_{index}": lag(price, offset).over(date_window(["commodity"]))
        for index, offset in enumerate(offsets)
    }
    # The median lies between the min and max, so this cheap pre-check skips the array sort for nearly all rows.
    is_candidate = (
        (price <= 0)
        | (price >= SPIKE_FACTOR * least(*neighbour_cols))
        | (SPIKE_FACTOR * price <= greatest(*neighbour_cols))
    )
    median_low, median_high = (
        get("neighbours", shiftright(n, 1))
        for n in (neighbour_count - 1, neighbour_count)
    )
    has_valid_median = (neighbour_count >= SPIKE_MIN_NEIGHBOURS) & (median > 0)
    reasons = {
        "not_positive": price <= 0,
        "too_high": has_valid_median & (price >= SPIKE_FACTOR * median),
        "too_low": has_valid_median & (SPIKE_FACTOR * price <= median),
    }
    return (
        commodities.where(price.isNotNull())
        .withColumns(neighbour_cols)
        .withColumn(
            "neighbours",
            evaluate_once(
                when(is_candidate, sort_array(array_compact(array(*neighbour_cols))))
            ),
        )
        .withColumn("neighbour_median", median_low / 2 + median_high / 2)
        .select(
            "commodity",
            "date",
            price,
            median,
            first_matching_label(reasons).alias("reason"),
        )
    )


def price_spikes(commodities: DataFrame) -> DataFrame:
    """Return prices that are non-positive or differ from their neighbours' median by a factor of ten or more."""
    return with_spike_reason(commodities).where(col("reason").isNotNull())


def summarize_revisions(
    fetches: DataFrame, key: str, column: str, suffix: str
) -> DataFrame:
    """Summarize the count and size of revisions per series and date. A date may have any number of refetches.

    The first and last values are returned as `first_<suffix>` and `final_<suffix>`.
    """
    observation_key = [key, "date"]
    value = col(column)
    versions = fetches.select(*observation_key, value, *ARRIVAL_ORDER).distinct()
    previous_value = col("before")[column]
    is_revision = ~value.eqNullSafe(previous_value)
    first_value = min_by(previous_value, struct(*ARRIVAL_ORDER))
    final_value = max_by(value, struct(*ARRIVAL_ORDER))
    # Each refetch carries the previous value, so initial fetches (most rows) can be dropped before the next shuffle.
    return (
        with_previous(
            versions, observation_key, ARRIVAL_ORDER, {"before": struct(value)}
        )
        .where(col("before").isNotNull())
        .groupBy(*observation_key)
        .agg(
            (count("*") + 1).alias("version_count"),
            count_if(is_revision).alias("revision_count"),
            first_value.alias(f"first_{suffix}"),
            final_value.alias(f"final_{suffix}"),
            pct_change(final_value, first_value).alias("revision_pct"),
            F.max(when(is_revision, col("fetched_at"))).alias("last_revised_at"),
        )
        .where(col("revision_count") > 0)
    )


def date_decreases(prices: DataFrame) -> DataFrame:
    """Count out-of-order prices per commodity: rows dated earlier than the previous row in arrival order."""
    arrivals = prices.select("commodity", "row_id", "obs_date").distinct()
    is_out_of_order = col("obs_date") < col("before")
    return (
        with_previous(arrivals, ["commodity"], ["row_id"], {"before": col("obs_date")})
        .groupBy("commodity")
        .agg(
            count("*").alias("row_count"),
            count_if(is_out_of_order).alias("decrease_count"),
            F.min(when(is_out_of_order, col("row_id"))).alias("first_bad_row_id"),
        )
        .withColumn("passed", col("decrease_count") == 0)
    )


def find_stale_series(
    df: DataFrame, key: str, value_column: str, run_date: date, max_age_days: int
) -> DataFrame:
    """Return series whose latest finite value is missing or older than `max_age_days` as of `run_date`."""
    last_date = F.max(
        when(finite_or_null(col(value_column)).isNotNull(), col("obs_date"))
    )
    age_days = datediff(lit(run_date), last_date).cast("long")
    freshness_df = df.groupBy(col(key).alias("label")).agg(
        last_date.alias("last_date"),
        age_days.alias("age_days"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return freshness_df.where(
        col("age_days").isNull() | (col("age_days") > max_age_days)
    )


def bridge_coverage(
    bridge: DataFrame, indices: DataFrame, prices: DataFrame, pressure: DataFrame
) -> DataFrame:
    """Report each bridge pair's scored month count, how many of those impute a null change as 0, and its status."""
    is_imputed = col("commodity_yoy_pct").isNull() | col("yoy_inflation_pct").isNull()
    month_counts = pressure.groupBy(*PAIR_KEY).agg(
        count("*").alias("month_count"), count_if(is_imputed).alias("assumed_count")
    )
    pairs = (
        bridge.select(*PAIR_KEY)
        .distinct()
        .join(month_counts, list(PAIR_KEY), "left")
        .fillna(0)
    )
    for join_key, keys_df in zip(
        PAIR_KEY, (indices.select("category"), prices.select("commodity"))
    ):
        known_keys_df = (
            keys_df.toDF(join_key).distinct().withColumn(f"known_{join_key}", lit(True))
        )
        pairs = salted_join(
            pairs,
            known_keys_df,
            [join_key],
            spread_by=PAIR_KEY,
            how="left",
            measured_on=bridge,
        )
    status_rules = {
        "unknown_category": col("known_inflation_category").isNull(),
        "unknown_commodity": col("known_commodity").isNull(),
        "no_common_month": col("month_count") == 0,
        "only_assumed": col("assumed_count") == col("month_count"),
    }
    return pairs.select(
        *PAIR_KEY,
        "month_count",
        "assumed_count",
        first_matching_label(status_rules, "scored").alias("status"),
    )
