"""Test profiles, proxies, clusters and regimes against brute-force results and synthetic data with known structure."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from shelfgap.defaults import PROFILE_END
from shelfgap.models import jobs, proxies, solvers
from tests.compare import run_reference_sql
from tests.tables import make_df, week, make_weekly_prices, write_tables


def standardize_rows(changes: pd.DataFrame) -> pd.DataFrame:
    centred = changes.sub(changes.mean(axis=1), axis=0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def load_profiles(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    week_starts = [
        PROFILE_END - timedelta(weeks=offset) for offset in reversed(range(52))
    ]
    facts = run_reference_sql(data_dir, "fact_commodities").to_pandas()
    changes = facts.pivot(
        index="commodity", columns="date", values="wow_change_pct"
    ).reindex(columns=week_starts)
    changes = changes[
        (changes.count(axis=1) >= 40) & (changes.fillna(0).nunique(axis=1) > 1)
    ]
    return standardize_rows(changes.fillna(0)), changes.count(axis=1)


def assert_good_proxies(actual: list, profiles: pd.DataFrame) -> None:
    exact_corr = profiles @ profiles.T - 9 * np.eye(len(profiles))
    max_corr = exact_corr.max()
    assert len({row.commodity for row in actual}) == len(actual)
    for row in actual:
        assert (
            0.9
            <= row.correlation
            == pytest.approx(exact_corr.loc[row.commodity, row.proxy])
        )
    assert (
        sum(row.correlation >= max_corr[row.commodity] - 0.01 for row in actual)
        >= 0.97 * (max_corr >= 0.9).sum()
        > 0
    )


def test_approximate_proxies_have_high_recall(spark, sample_dir):
    assert_good_proxies(
        jobs.approx_proxy_commodity(spark, sample_dir).collect(),
        load_profiles(sample_dir)[0],
    )


def test_proxy_recall_holds_with_duplicate_profiles_and_tiled_buckets(spark):
    rng = np.random.default_rng(0)
    base_series = rng.normal(size=(200, 52))
    groups = [
        (np.zeros(150, int), 0.0),
        (np.zeros(100, int), 0.05),
        (np.ones(100, int), 0.3),
        (np.arange(400) // 2, 0.3),
    ]
    changes = np.vstack(
        [
            base_series[indices] + noise * rng.normal(size=(len(indices), 52))
            for indices, noise in groups
        ]
    )
    profiles = standardize_rows(pd.DataFrame(changes).rename(index=str))
    df = make_df(
        spark,
        "commodity string, profile array<double>",
        zip(profiles.index, profiles.to_numpy().tolist()),
    )
    assert_good_proxies(
        proxies.find_closest_proxies(df, tile_rows=40).collect(), profiles
    )


def test_clusters_converge_and_centres_are_written(spark, sample_dir, out_dir):
    actual = (
        jobs.commodity_clusters(spark, sample_dir, out_dir)
        .toArrow()
        .to_pandas()
        .set_index("commodity")
    )
    profiles, change_counts = load_profiles(sample_dir)
    assert actual.change_count.to_dict() == change_counts.to_dict()
    assert set(actual.cluster_id) <= set(range(8))
    centres = profiles.groupby(actual.cluster_id).mean()
    distances = centres.apply(
        lambda centre: ((profiles - centre) ** 2).sum(axis=1), axis=1
    )[actual.index]
    assigned_distances = np.array(
        [distances.loc[cluster, name] for name, cluster in actual.cluster_id.items()]
    )
    assert actual.squared_distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min() + 1e-9).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= 0.8 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    written_centres = (
        jobs.load(spark, out_dir, "cluster_centres").orderBy("cluster_id").collect()
    )
    assert np.array([row.centre for row in written_centres]) == pytest.approx(
        centres.to_numpy()
    )


def test_similarity_is_invariant_to_price_level_and_unit(spark, tmp_path):
    prices = 100 + np.sin(np.arange(60))
    series = {
        "dollars": prices,
        "cents": prices * 100,
        "flat": [5] * 60,
        "young": prices[:20],
    }
    rows = [
        row
        for name, values in series.items()
        for row in make_weekly_prices(name, values, first_week=40)
    ]
    data_dir = write_tables(tmp_path, commodity_prices=rows)
    actual = jobs.approx_proxy_commodity(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        ("cents", "dollars"),
        ("dollars", "cents"),
    ]
    distances = {
        row.commodity: row.squared_distance
        for row in jobs.commodity_clusters(spark, data_dir).collect()
    }
    assert distances == pytest.approx({"cents": 0, "dollars": 0})


@pytest.mark.parametrize(
    "job",
    [jobs.approx_proxy_commodity, jobs.commodity_clusters, jobs.price_regime_breaks],
)
def test_empty_tables_produce_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_regime_starts_match_brute_force_segmentation():
    def generate_segmentations(start: int, end: int):
        yield []
        for split in range(start + 3, end - 2):
            yield from ([split, *rest] for rest in generate_segmentations(split, end))

    rng = np.random.default_rng(0)
    series = [
        (rng.normal(size=18) * rng.choice([0.01, 0.3], 6).repeat(3))[:length]
        for length in range(1, 19)
    ]
    for returns, starts in zip(
        series, solvers.find_regime_starts(series, 3, 1.0, 1e-3), strict=True
    ):
        penalty = np.log(len(returns))
        costs = {
            tuple(splits): sum(
                len(segment) * np.log(segment.var() + 1e-6) + penalty
                for segment in np.split(returns, splits)
            )
            for splits in generate_segmentations(0, len(returns))
        }
        assert tuple(starts) == min(costs, key=costs.get)


def test_regime_breaks_locate_injected_shock_and_ignore_price_spikes(spark, tmp_path):
    rng = np.random.default_rng(1)
    shocked_prices = 100 * np.exp(
        (np.repeat([0, 0.05, 0], [60, 20, 60]) + rng.normal(0, 0.01, 140)).cumsum()
    )
    calm_prices = 100 * np.exp(rng.normal(0, 0.01, 140).cumsum())
    calm_prices[[30, 90]] = calm_prices[30] * 100, 0
    rows = (
        make_weekly_prices("shocked", shocked_prices)
        + make_weekly_prices("calm", calm_prices)
        + make_weekly_prices("single", [1, None])
    )
    regimes = jobs.price_regime_breaks(
        spark, write_tables(tmp_path, commodity_prices=rows)
    )
    calm, pre_shock, shock, post_shock, single = regimes.orderBy(
        "commodity", "regime_no"
    ).collect()
    assert (calm.week_count, single.week_count, single.trend) == (137, 0, "flat")
    assert [row.is_shock for row in (calm, pre_shock, shock, post_shock)] == [
        False,
        False,
        True,
        False,
    ]
    assert (
        abs((shock.start_date - week(59)).days) <= 7
        and abs((shock.end_date - week(79)).days) <= 7
    )
    assert shock.volatility_pct == pytest.approx(np.sqrt(52), rel=0.4)


def test_regimes_cover_each_history_without_gaps(spark, awkward_dir):
    regimes = (
        jobs.price_regime_breaks(spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .sort_values("regime_no")
    )
    prices = (
        run_reference_sql(awkward_dir, "fact_commodities")
        .select(["commodity", "date", "price_usd"])
        .drop_null()
    )
    valid_prices = prices.join(
        run_reference_sql(awkward_dir, "price_spikes"),
        ["commodity", "date"],
        join_type="left anti",
    )
    for commodity, history in valid_prices.to_pandas().groupby("commodity"):
        commodity_regimes = regimes[regimes.commodity == commodity]
        assert [history.date.min(), *commodity_regimes.end_date] == [
            *commodity_regimes.start_date,
            history.date.max(),
        ]
        assert commodity_regimes.week_count.sum() == len(history) - 1
        assert list(commodity_regimes.ongoing) == [
            n == len(commodity_regimes) for n in commodity_regimes.regime_no
        ]
