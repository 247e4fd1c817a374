"""Estimate the effect of a hypothetical commodity price shock on each category's inflation.

When commodities are collinear or outnumber the months, many sets of cost shares fit equally well but give different
estimates. The minimum-norm solution is used, which gives similar commodities similar shares. It is derived from one
short dual vector per category, so even a category with many commodities only needs sums aggregated over blocks.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    first,
    greatest,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from shelfgap.functions.evaluation import evaluate_once
from shelfgap.functions.vectors import dot, vector_sum
from shelfgap.models.shares import CATEGORY_KEYS, fit_pair_shares
from shelfgap.models.solvers import dual_step, dual_sums, solve_min_norm_dual
from shelfgap.operators.merge import union_all
from shelfgap.operators.skew import salted_join
from shelfgap.session import materialize

BLOCK_COMMODITIES = 2_000
# A commodity can replace others in an optimal fit only if it is orthogonal to the residual within this tolerance.
ORTHOGONALITY_TOLERANCE = 1e-9
EFFECT_TOLERANCE = 1e-6


def cost_shock_scenario(
    pressure: DataFrame,
    shocks: Mapping[str, float],
    default_shock: float,
    block_size: int = BLOCK_COMMODITIES,
) -> DataFrame:
    """Return each fitted category's latest inflation rate, before and after that month's prices move by `shocks` percent."""
    shock_map = create_map(
        *[lit(item) for name, shock in shocks.items() for item in (name, float(shock))]
    )
    shock = coalesce(
        shock_map.cast("map<string,double>")[col("commodity")],
        lit(float(default_shock)),
    )
    effect = F.sum(
        col("cost_share") * shock * (100 + col("newest.commodity_yoy_pct")) / 100
    )
    return (
        fit_min_norm_shares(pressure, block_size)
        .groupBy(*CATEGORY_KEYS, "newest.date")
        .agg(
            count("*").alias("commodity_count"),
            F.max("newest.yoy_inflation_pct").alias("yoy_inflation_pct"),
            when(F.abs(effect) > EFFECT_TOLERANCE, effect)
            .otherwise(0.0)
            .alias("inflation_effect"),
        )
        .withColumn(
            "scenario_inflation_pct", col("yoy_inflation_pct") + col("inflation_effect")
        )
    )


def fit_min_norm_shares(
    pressure: DataFrame, block_size: int = BLOCK_COMMODITIES
) -> DataFrame:
    """Return the rows of `fit_pair_shares` with `cost_share` taken from the minimum-norm optimal fit."""

    @pandas_udf("array<double>")
    def solve_dual(blocks: pd.Series, targets: pd.Series) -> pd.Series:
        return pd.Series(
            [
                solve_min_norm_dual(np.column_stack(block), target)
                for block, target in zip(blocks, targets)
            ]
        )

    pairs = materialize(_with_targets(fit_pair_shares(pressure)))
    blocks = materialize(_ambiguous_blocks(pairs.where("is_eligible"), block_size))
    single_block_duals = blocks.where(col("blocks") == 1).select(
        *CATEGORY_KEYS, solve_dual("columns", "target").alias("dual")
    )
    duals = union_all(
        [single_block_duals, *_solve_across_blocks(blocks.where(col("blocks") > 1))]
    )
    uses_dual = col("is_eligible") & col("dual").isNotNull()
    share = when(
        uses_dual, greatest(dot(col("costs"), col("dual")), lit(0.0))
    ).otherwise(col("cost_share"))
    return salted_join(
        pairs, duals, CATEGORY_KEYS, spread_by=["commodity"], how="left"
    ).withColumn("cost_share", share)


def _with_targets(pairs: DataFrame) -> DataFrame:
    """Add `target`, the centred fitted values of every optimal fit, and `is_eligible`, whether a pair can be in one."""
    costs = col("costs")
    inflation = col("shelf")
    residual = col("residual")
    is_orthogonal = F.abs(dot(costs, residual)) < ORTHOGONALITY_TOLERANCE * sqrt(
        dot(costs, costs) * dot(inflation, inflation)
    )
    return pairs.withColumn(
        "mean_shelf", evaluate_once(vector_sum(inflation) / size(inflation))
    ).withColumns(
        {
            "target": zip_with(
                inflation,
                residual,
                lambda rate, error: rate - col("mean_shelf") - error,
            ),
            "is_eligible": (col("cost_share") > 0) | is_orthogonal,
        }
    )


def _ambiguous_blocks(eligible_pairs: DataFrame, block_size: int) -> DataFrame:
    """Group eligible `columns` into blocks of bounded size, for categories whose fit uses some but not all of them."""
    block_counts = (
        eligible_pairs.groupBy(*CATEGORY_KEYS)
        .agg(
            count("*").alias("eligible"), count_if(col("cost_share") > 0).alias("used")
        )
        .where(col("used").between(1, col("eligible") - 1))
        .select(*CATEGORY_KEYS, ceil(col("eligible") / block_size).alias("blocks"))
    )
    return (
        salted_join(
            eligible_pairs, block_counts, CATEGORY_KEYS, spread_by=["commodity"]
        )
        .groupBy(
            *CATEGORY_KEYS,
            "blocks",
            pmod(xxhash64("commodity"), "blocks").alias("block"),
        )
        .agg(
            sort_array(collect_list("costs")).alias("columns"),
            first("target").alias("target"),
        )
    )


def _solve_across_blocks(blocks: DataFrame) -> list[DataFrame]:
    """Solve for the `dual` of each multi-block category and return the results in order of convergence."""

    @pandas_udf("array<double>")
    def compute_partial_sums(column_blocks: pd.Series, trials: pd.Series) -> pd.Series:
        return pd.Series(
            [
                dual_sums(np.column_stack(block), np.stack(duals))
                for block, duals in zip(column_blocks, trials)
            ]
        )

    @pandas_udf("trials array<array<double>>, is_solved boolean")
    def take_newton_step(
        trials: pd.Series, sums: pd.Series, targets: pd.Series
    ) -> pd.DataFrame:
        steps = map(dual_step, map(np.stack, trials), sums, targets)
        return pd.DataFrame(
            [(duals.tolist(), is_solved) for duals, is_solved in steps],
            columns=["trials", "is_solved"],
        )

    initial_trials = array(array_repeat(lit(0.0), size("target")))
    pending = (
        blocks.groupBy(*CATEGORY_KEYS)
        .agg(first("target").alias("target"))
        .withColumn("trials", initial_trials)
    )
    converged = []
    while not pending.isEmpty():
        sums = (
            salted_join(
                blocks.drop("target"),
                pending,
                CATEGORY_KEYS,
                spread_by=["block"],
                piece_rows=1,
            )
            .select(
                *CATEGORY_KEYS,
                posexplode(compute_partial_sums("columns", "trials")).alias(
                    "place", "part"
                ),
            )
            .groupBy(*CATEGORY_KEYS, "place")
            .agg(F.sum("part").alias("sum"))
            .groupBy(*CATEGORY_KEYS)
            .agg(sort_array(collect_list(struct("place", "sum")))["sum"].alias("sums"))
        )
        updated = materialize(
            pending.join(sums, CATEGORY_KEYS).withColumn(
                "next", take_newton_step("trials", "sums", "target")
            )
        )
        converged.append(
            updated.where("next.is_solved").select(
                *CATEGORY_KEYS, col("next.trials")[0].alias("dual")
            )
        )
        pending = updated.where("not next.is_solved").select(
            *CATEGORY_KEYS, "target", "next.trials"
        )
    return converged
