"""Estimate each commodity's pass-through rate across all its categories using Huber regression.

A commodity's points are hash-partitioned into blocks of bounded size, and each block is fitted exactly within a
task. Most commodities have a single block, whose fit is final. Commodities that map to many categories are
initialized from their mean block coefficients and refined iteratively using sums aggregated across blocks.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    first,
    lit,
    nanvl,
    pandas_udf,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfgap.models.solvers import (
    HUBER_SUM_COUNT,
    TOLERANCE,
    huber_candidates,
    huber_line,
    huber_sums,
)
from shelfgap.models.training import snap_loss_to_zero
from shelfgap.operators.latest import top_row_per_key
from shelfgap.operators.merge import union_all
from shelfgap.operators.skew import salted_join
from shelfgap.plans.marts.pressure import filter_finite_changes
from shelfgap.session import materialize

MIN_POINTS = 12
BLOCK_POINTS = 50_000
MAX_BROADCAST_COMMODITIES = 10_000


def robust_pass_through(
    pressure_df: DataFrame, points_per_block: int = BLOCK_POINTS
) -> DataFrame:
    """Regress inflation on cost change for each commodity, minimizing the mean Huber loss."""

    @pandas_udf("line array<double>, loss double")
    def fit_block(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(huber_line, xs, ys), columns=["line", "loss"])

    stats_df, blocks_df = _build_point_blocks(pressure_df, points_per_block)
    # Retain points only for multi-block commodities, which need further iterations.
    point_cols = [
        when(col("blocks") > 1, col(name)).alias(name) for name in ("xs", "ys")
    ]
    blocks_df = materialize(
        blocks_df.select(
            "commodity",
            "block",
            "blocks",
            fit_block("xs", "ys").alias("fit"),
            *point_cols,
        )
    )
    single_block_df = blocks_df.where(col("blocks") == 1).select("commodity", "fit.*")
    slope = col("line")[0] / col("scale")
    return (
        union_all(
            [single_block_df, *_fit_across_blocks(blocks_df.where(col("blocks") > 1))]
        )
        .join(stats_df, "commodity")
        .select(
            "commodity",
            "point_count",
            slope.alias("slope"),
            (col("line")[1] - slope * col("centre")).alias("intercept"),
            snap_loss_to_zero(col("loss") / col("point_count")).alias("mean_loss"),
        )
    )


def _build_point_blocks(
    pressure_df: DataFrame, points_per_block: int
) -> tuple[DataFrame, DataFrame]:
    """Return statistics for commodities that can be fitted, and their point blocks with x centred and scaled."""
    x = col("commodity_yoy_pct")
    point_keys = ["inflation_category", "date"]
    points_df = materialize(
        filter_finite_changes(pressure_df).select(
            "commodity", *point_keys, x, "yoy_inflation_pct"
        )
    )
    stats_df = materialize(
        points_df.groupBy("commodity")
        .agg(
            F.count("*").alias("point_count"),
            avg(x).alias("centre"),
            (F.max(x) - F.min(x)).alias("scale"),
        )
        .where((col("point_count") >= MIN_POINTS) & (col("scale") > 0))
        .withColumn("blocks", ceil(col("point_count") / points_per_block))
    )
    scaled_point = struct(
        ((x - col("centre")) / col("scale")).alias("xs"),
        col("yoy_inflation_pct").alias("ys"),
    )
    blocks_df = (
        salted_join(points_df, stats_df, ["commodity"], spread_by=point_keys)
        .groupBy(
            "commodity", "blocks", pmod(xxhash64(*point_keys), "blocks").alias("block")
        )
        .agg(collect_list(scaled_point).alias("points"))
    )
    return stats_df, blocks_df.select(
        "commodity", "block", "blocks", "points.xs", "points.ys"
    )


def _fit_across_blocks(blocks_df: DataFrame) -> list[DataFrame]:
    """Return the fitted `line` and `loss` of multi-block commodities, in order of convergence.

    Each iteration evaluates a commodity's candidate `lines` and keeps the best, until its loss stops decreasing.
    """

    @pandas_udf("array<array<double>>")
    def generate_candidates(lines: pd.Series, sums: pd.Series) -> pd.Series:
        return pd.Series(
            [
                huber_candidates(line, line_sums).tolist()
                for line, line_sums in zip(lines, sums)
            ]
        )

    initial_line = array(*[avg(col("fit.line")[i]) for i in range(2)])
    candidates_df = blocks_df.groupBy("commodity", "blocks").agg(
        array(initial_line).alias("lines"), lit(np.inf).alias("loss")
    )
    is_improving = col("loss") < col("loss_before") * (1 - TOLERANCE)
    converged_dfs = []
    while count := candidates_df.count():
        best_df = _select_best_lines(
            _join_point_blocks(candidates_df, count, blocks_df.drop("fit"))
        )
        best_df = materialize(
            best_df.withColumn("lines", generate_candidates("line", "sums"))
        )
        converged_dfs.append(
            best_df.where(~is_improving).select("commodity", "line", "loss")
        )
        candidates_df = best_df.where(is_improving).select(*candidates_df.columns)
    return converged_dfs


def _join_point_blocks(
    candidates_df: DataFrame, count: int, blocks_df: DataFrame
) -> DataFrame:
    """Join candidate lines to their commodity's blocks: broadcast for few commodities, else shuffle hash join by block."""
    if count <= MAX_BROADCAST_COMMODITIES:
        return blocks_df.join(broadcast(candidates_df), ["commodity", "blocks"])
    per_block_df = candidates_df.withColumn(
        "block", explode(sequence(lit(0).cast("long"), col("blocks") - 1))
    )
    return blocks_df.join(
        per_block_df.hint("shuffle_hash"), ["commodity", "blocks", "block"]
    )


def _select_best_lines(candidates_df: DataFrame) -> DataFrame:
    """Return each commodity's candidate `line` with the lowest total `loss` across blocks, along with its `sums`."""

    @pandas_udf("array<array<double>>")
    def evaluate_candidates(
        xs: pd.Series, ys: pd.Series, lines: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                huber_sums(x, y, np.stack(candidates)).tolist()
                for x, y, candidates in zip(xs, ys, lines)
            ]
        )

    exploded_candidates = posexplode(arrays_zip("lines", "sums")).alias(
        "place", "tried"
    )
    totals = array(*[F.sum(col("tried.sums")[i]) for i in range(HUBER_SUM_COUNT)])
    scored_df = (
        candidates_df.withColumn("sums", evaluate_candidates("xs", "ys", "lines"))
        .select(
            "commodity", "blocks", col("loss").alias("loss_before"), exploded_candidates
        )
        .groupBy("commodity", "blocks", "loss_before", "place")
        .agg(totals.alias("sums"), first("tried.lines").alias("line"))
        .withColumn("loss", nanvl(col("sums")[0], lit(np.inf)))
    )
    return top_row_per_key(scored_df, ["commodity"], [-col("loss"), -col("place")])
