"""Test regression and cost share fits against their optimality conditions.

The problems are convex, so meeting these conditions proves that a fit is a global optimum.
"""

import itertools

import numpy as np
import pandas as pd
import pytest

from shelfgap.models import robust, scenarios, shares, solvers
from tests.compare import assert_rows_equal, run_reference_sql
from tests.tables import mart, month


@pytest.fixture(scope="module")
def pressures(spark, sample_dir, awkward_dir, empty_dir):
    dataset_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    return {
        name: spark.createDataFrame(run_reference_sql(path, "category_pressure"))
        for name, path in dataset_dirs.items()
    }


def points(pressure_df) -> pd.DataFrame:
    renamed = pressure_df.withColumnsRenamed(
        {"commodity_yoy_pct": "x", "yoy_inflation_pct": "y"}
    )
    return renamed.toArrow().to_pandas().dropna(subset=["x", "y"])


def assert_huber_optimal(x, y, slope, intercept, mean_loss):
    residual = y - intercept - slope * x
    losses = np.where(abs(residual) <= 1, residual**2 / 2, abs(residual) - 0.5)
    assert mean_loss == pytest.approx(losses.mean(), rel=1e-9, abs=1e-9)
    clipped_residual = np.clip(residual, -1, 1)
    assert abs(clipped_residual.mean()) < 1e-6
    assert abs((clipped_residual * (x - x.mean()) / x.std()).mean()) < 1e-6


def assert_shares_optimal(features, residual, weights):
    negative_gradient = (
        features.T @ residual / np.maximum(np.linalg.norm(features, axis=0), 1e-9)
    )
    tolerance = 1e-7 * (1 + np.linalg.norm(residual))
    assert (weights >= 0).all()
    assert (negative_gradient < tolerance).all()
    assert (negative_gradient[weights > 0] > -tolerance).all()


def test_huber_fit_is_optimal_across_noise_levels():
    rng = np.random.default_rng(0)
    for n_points, noise, _ in itertools.product(
        [12, 13, 200], [0, 0.1, 3, 1e3], range(25)
    ):
        x = rng.standard_cauchy(n_points)
        x = (x - x.mean()) / np.ptp(x)
        y = 5 * x + 2 + noise * rng.standard_cauchy(n_points)
        coefficients, loss = solvers.huber_line(x, y)
        assert_huber_optimal(x, y, *coefficients, loss / n_points)


def test_nnls_is_optimal_with_wide_matrices_and_duplicate_or_zero_columns():
    rng = np.random.default_rng(0)
    for n_rows, n_features, _ in itertools.product([12, 40], [1, 5, 60], range(25)):
        features = rng.normal(size=(n_rows, n_features)).cumsum(
            axis=0
        ) * 10 ** rng.uniform(-3, 4, n_features)
        features = np.column_stack([features, features[:, 0], np.zeros(n_rows)])
        target = rng.normal(size=n_rows)
        weights = solvers.nonnegative_least_squares(features, target)
        assert_shares_optimal(features, target - features @ weights, weights)


@pytest.mark.parametrize(
    ("tables", "block_points"),
    [("sample", 200), ("awkward", 50_000), ("empty", 50_000)],
)
def test_robust_fit_is_optimal_per_commodity_for_any_block_size(
    pressures, monkeypatch, tables, block_points
):
    monkeypatch.setattr(robust, "MAX_BROADCAST_COMMODITIES", 2)
    fits = {
        row.commodity: row
        for row in robust.robust_pass_through(pressures[tables], block_points).collect()
    }
    commodities = points(pressures[tables]).groupby("commodity")
    groups = {
        name: rows
        for name, rows in commodities
        if len(rows) >= 12 and rows.x.nunique() > 1
    }
    assert {name: row.point_count for name, row in fits.items()} == {
        name: len(rows) for name, rows in groups.items()
    }
    for name, rows in groups.items():
        assert_huber_optimal(
            rows.x, rows.y, fits[name].slope, fits[name].intercept, fits[name].mean_loss
        )


@pytest.mark.parametrize(
    ("tables", "working_set"), [("sample", 1), ("awkward", 200), ("empty", 200)]
)
def test_cost_shares_are_optimal_per_category_for_any_working_set_size(
    pressures, tables, working_set
):
    fits = shares.cost_share_fit(pressures[tables], working_set).toArrow().to_pandas()
    expected_pairs = set()
    for name, rows in points(pressures[tables]).groupby("inflation_category"):
        costs = rows.pivot(index="date", columns="commodity", values="x").dropna()
        if len(costs) < 12:
            continue
        expected_pairs |= {(name, commodity) for commodity in costs.columns}
        fit = (
            fits[fits.inflation_category == name]
            .set_index("commodity")
            .loc[costs.columns]
        )
        residual = (
            rows.groupby("date").y.first()[costs.index]
            - costs @ fit.cost_share
            - fit.intercept.iloc[0]
        )
        assert set(fit.month_count) == {len(costs)}
        assert fit.mean_squared_error.to_numpy() == pytest.approx(
            (residual**2).mean(), rel=1e-9, abs=1e-9
        )
        assert residual.mean() == pytest.approx(0, abs=1e-7)
        assert_shares_optimal(
            (costs - costs.mean()).to_numpy(),
            residual.to_numpy(),
            fit.cost_share.to_numpy(),
        )
    assert sorted(zip(fits.inflation_category, fits.commodity)) == sorted(
        expected_pairs
    )


def solve_nnls_brute_force(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the minimum-norm non-negative least squares solution by trying every feature subset."""
    fits = []
    for mask in itertools.product([False, True], repeat=features.shape[1]):
        weights = np.linalg.pinv(features * mask) @ target
        if (weights > -1e-12).all():
            fits.append((np.linalg.norm(target - features @ weights), weights))
    min_error = min(error for error, _ in fits)
    return min(
        (weights for error, weights in fits if error < min_error + 1e-9),
        key=np.linalg.norm,
    )


def test_dual_solver_gives_min_norm_weights_for_underdetermined_system():
    rng = np.random.default_rng(0)
    for _ in range(60):
        features = rng.normal(size=(4, 8)).cumsum(axis=0) * 10 ** rng.uniform(-1, 2, 8)
        features -= features.mean(axis=0)
        target = features @ (rng.random(8) * (rng.random(8) < 0.4))
        weights = np.maximum(
            solvers.solve_min_norm_dual(features, target) @ features, 0
        )
        assert weights == pytest.approx(
            solve_nnls_brute_force(features, target), abs=1e-7
        )


@pytest.mark.parametrize("block_size", [2, 100])
def test_cost_shock_is_split_across_collinear_commodities(spark, block_size):
    # Inflation moves at half the rate of cocoa and oats at twice that of cocoa,
    # so the minimum-norm shares are 0.1 (cocoa) and 0.2 (oats).
    yoy_funcs = {
        "Cocoa": lambda n: n - 1,
        "oats": lambda n: 2 * n - 2,
        "Wheat": lambda n: n % 2,
        "still": lambda n: 7,
    }
    rows = [
        (category, name, month(n), yoy_func(n), rate)
        for name, yoy_func in yoy_funcs.items()
        for n in range(12)
        for category, rate in (("rising", n / 2), ("flat", 3), ("short", n or None))
    ]
    table = mart(
        "mart_category_pressure",
        "inflation_category commodity date commodity_yoy_pct yoy_inflation_pct",
        rows,
    )
    effect = 0.1 * 30 * 1.1 + 0.2 * 10 * 1.2
    assert_rows_equal(
        scenarios.cost_shock_scenario(
            spark.createDataFrame(table), {"Cocoa": 30, "Oats": 99}, 10, block_size
        ),
        [
            ("rising", month(11), 4, 5.5, effect, 5.5 + effect),
            ("flat", month(11), 4, 3, 0, 3),
        ],
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_scenario_shares_are_optimal_with_minimum_norm(pressures, tables):
    fits = scenarios.fit_min_norm_shares(pressures[tables]).toArrow().to_pandas()
    for _, fit in fits.groupby("inflation_category"):
        features = np.column_stack(fit.costs.tolist())
        weights = fit.cost_share.to_numpy()
        target = fit.shelf.iloc[0] - fit.shelf.iloc[0].mean()
        assert_shares_optimal(features, target - features @ weights, weights)
        assert (
            np.linalg.norm(weights)
            <= np.linalg.norm(solvers.nonnegative_least_squares(features, target))
            + 1e-9
        )
        if len(fit) <= 8:
            assert weights == pytest.approx(
                solve_nnls_brute_force(features, target), abs=1e-7
            )
