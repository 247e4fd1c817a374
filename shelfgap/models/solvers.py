"""The numerical steps that run inside tasks, each on one bounded block of data."""

import sys

import numpy as np
from pyspark import cloudpickle

# Tasks get these functions by value, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A fit has converged when a step lowers its loss by no more than this share.
TOLERANCE = 1e-13

# How much curvature a step credits to outliers: from 1, which always descends, to almost 0, a Newton step.
DAMPINGS = np.append(0.25 ** np.arange(12), 1e-12)
HUBER_SUM_COUNT = 9

# The shares of a Newton step that a search for least weights tries, ending with none of it.
STEP_SIZES = np.append(0.5 ** np.arange(48), 0)

QUERY_BATCH_SIZE = 64


def huber_sums(x: np.ndarray, y: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Nine sums per (slope, intercept) line, which add up over blocks of points.

    They are the Huber loss, its two descent components, and the three second moments of the inliers and of
    the down-weighted outliers.
    """
    residual = y - lines[:, :1] * x - lines[:, 1:]
    pull = np.clip(residual, -1, 1)
    inlier = residual == pull
    outlier_weight = ~inlier / np.maximum(np.abs(residual), 1)
    moments = np.column_stack([x * x, x, np.ones_like(x)])
    loss = (pull * (residual - pull / 2)).sum(axis=1)
    return np.column_stack(
        [loss, pull @ moments[:, 1:], inlier @ moments, outlier_weight @ moments]
    )


def huber_candidates(line: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The line itself, and where one step with each damping leads from it."""
    xx, x, n = (sums[3:6] + DAMPINGS[:, None] * sums[6:9]).T
    determinant = xx * n - x * x
    steps = np.column_stack([n * sums[1] - x * sums[2], xx * sums[2] - x * sums[1]])
    solvable = determinant > 1e-15 * xx * n
    return np.vstack([line, line + steps[solvable] / determinant[solvable, None]])


def huber_line(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """The (slope, intercept) line with the least Huber loss, and that loss."""
    lines = np.array([[0.0, np.median(y)]])
    loss = np.inf
    while True:
        sums = huber_sums(x, y, lines)
        best = sums[:, 0].argmin()
        if not sums[best, 0] < loss * (1 - TOLERANCE):
            return lines[best], sums[best, 0]
        lines = huber_candidates(lines[best], sums[best])
        loss = sums[best, 0]


def nonnegative_least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Least-squares weights of the columns that are all at least 0, by Lawson and Hanson's active set."""
    norms = np.linalg.norm(columns, axis=0)
    norms[norms == 0] = 1
    columns = columns / norms
    weights, residual = np.zeros(len(norms)), target
    while True:
        gain = np.where(weights > 0, 0, columns.T @ residual)
        if not gain.max() > TOLERANCE * np.linalg.norm(target):
            return weights / norms
        active, moved = weights > 0, weights
        active[gain.argmax()] = True
        while True:
            free = np.zeros_like(weights)
            free[active] = np.linalg.lstsq(columns[:, active], target, rcond=None)[0]
            if (free >= 0).all():
                break
            reach = np.divide(
                moved, moved - free, out=np.ones_like(free), where=free < 0
            )
            moved = np.maximum(moved + reach.min() * (free - moved), 0)
            active[np.where(free < 0, reach, np.inf).argmin()] = False
        left = target - columns @ free
        if not left @ left < residual @ residual:
            return weights / norms
        weights, residual = free, left


def dual_sums(columns: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Sums for `dual_step`, which add up over blocks of columns.

    They are the squared weights that each trial implies, and the Gram matrix of the columns that the first uses.
    """
    weights = trials @ columns
    used = columns[:, weights[0] >= 0]
    return np.append((np.maximum(weights, 0) ** 2).sum(axis=1), used @ used.T)


def dual_step(
    trials: np.ndarray, sums: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, bool]:
    """One Newton step towards the least non-negative weights that reproduce `target`: the next trials, or the answer.

    Those weights are the positive parts of the columns' products with one vector, the dual, which has the length
    of a column. So the search does not grow with the number of columns.
    """
    values = sums[: len(trials)] / 2 - trials @ target
    best = values.argmin()
    is_solved = len(trials) > 1 and not values[best] < values[-1] - 1e-15 * abs(
        values[-1]
    )
    if is_solved or best:
        return trials[[best]], is_solved
    gram = sums[len(trials) :].reshape(len(target), -1)
    damped = gram + (TOLERANCE * gram.trace() or 1) * np.eye(len(target))
    return (
        trials[0]
        + np.outer(STEP_SIZES, np.linalg.solve(damped, target - gram @ trials[0])),
        False,
    )


def solve_min_norm_dual(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The dual that `dual_step` ends at, for columns that are all at hand."""
    trials = np.zeros((1, len(target)))
    is_solved = False
    while not is_solved:
        trials, is_solved = dual_step(trials, dual_sums(columns, trials), target)
    return trials[0]


def find_nearest_neighbours(
    vectors: np.ndarray, seekers: np.ndarray, offered: np.ndarray
) -> np.ndarray:
    """For each row in `seekers`: the sorted `offered` row with the greatest dot product, if possible not itself.

    Single precision is enough to pick a partner, and a few seekers at a time keep the products in the cache.
    """
    vectors = vectors.astype(np.float32)
    candidates = np.ascontiguousarray(vectors[offered].T)
    partners = []
    for some in np.array_split(seekers, len(seekers) // QUERY_BATCH_SIZE + 1):
        products = vectors[some] @ candidates
        own = np.searchsorted(offered, some).clip(max=len(offered) - 1)
        is_offered = offered[own] == some
        products[is_offered, own[is_offered]] = -np.inf
        partners.append(offered[products.argmax(axis=1)])
    return np.concatenate(partners)


def find_regime_starts(
    series: list[np.ndarray], shortest: int, penalty_per_log: float, calmest: float
) -> list[list[int]]:
    """Where to split each series of returns into runs of constant mean and variance, by optimal partitioning.

    A run has at least `shortest` returns, counts as at least `calmest` in standard deviation, and costs
    `penalty_per_log` times the logarithm of its series' length. The series are padded and solved side by side;
    the best split of a series' own length does not depend on what follows it.
    """
    lengths = np.array([len(returns) for returns in series])
    padded = np.stack(
        [np.pad(returns, (1, lengths.max() - len(returns))) for returns in series]
    )
    sums = padded.cumsum(axis=1)
    squares = (padded**2).cumsum(axis=1)
    places = np.arange(padded.shape[1])
    penalty = penalty_per_log * np.log(np.maximum(lengths, 1))
    cost = np.full(padded.shape, np.inf)
    start = np.zeros(padded.shape, int)
    cost[:, 0] = 0
    for end in places[shortest:]:
        options = slice(end - shortest + 1)
        length = end - places[options]
        mean, square = (
            (totals[:, [end]] - totals[:, options]) / length
            for totals in (sums, squares)
        )
        offers = cost[:, options] + length * np.log(square - mean**2 + calmest**2)
        start[:, end], cost[:, end] = (
            offers.argmin(axis=1),
            offers.min(axis=1) + penalty,
        )
    return [_backtrack_starts(best, end) for best, end in zip(start, lengths)]


def _backtrack_starts(best_start: np.ndarray, end: int) -> list[int]:
    starts = []
    while end := int(best_start[end]):
        starts.append(end)
    return starts[::-1]
