"""`lag`, `lead` and `row_number` for groups that may be too large for one task.

A standard window sends a whole group to one task. Here a few rows, sampled by hash, act as boundaries that split
their group into consecutive chunks, and the window runs per chunk. Large groups get many boundaries and small
ones usually none, regardless of the sort values. Boundaries only affect how the work is distributed: every
row is kept, and the results match those of a standard window.

`keys` must not be null, and `order_by`, which sorts ascending, must be unique within a key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    inline,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfgap.operators.skew import CHUNK_ROWS, sample_one_in
from shelfgap.session import materialize

# At most 2 ** CUT_BITS - 1 boundaries are sampled, which bounds the size of every broadcast in this module.
CUT_BITS = 14
# Candidate boundaries are first limited in this many tasks, which bounds the input to the final selection task.
_SHORTLISTS = 256

_OPENS, _INSIDE, _CLOSES = range(3)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    values: Mapping[str, Column],
    piece_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add a column for each entry in `values` with its value from the previous row, or null in a group's first row."""
    return (
        _pieces(rows, keys, order_by, piece_rows)
        .withColumns(
            {
                name: lag(value).over(_chunk_window(keys))
                for name, value in values.items()
            }
        )
        .where(col("_role") != _OPENS)
        .select(*rows.columns, *values)
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_column: str,
    following: Mapping[str, Column] | None = None,
    piece_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add a 1-based row number per group as `output_column`, and the `following` values from the next row.

    Without keys, all rows form one group. The input is materialized first, because boundary sampling, counting and
    numbering must all see the same rows.
    """
    materialized = materialize(rows if keys else rows.withColumn("_all", lit(0)))
    keys = list(keys) or ["_all"]
    chunks = _pieces(materialized, keys, order_by, piece_rows)
    window = _chunk_window(keys)
    leads = {
        column: lead(value).over(window) for column, value in (following or {}).items()
    }
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_counted = col("_role") != _CLOSES
    offsets = (
        chunks.where(col("_is_split") & is_counted)
        .groupBy(*keys, "_piece")
        .count()
        .select(*keys, "_piece", F.sum("count").over(preceding_chunks).alias("_offset"))
    )
    return (
        chunks.withColumns({output_column: row_number().over(window), **leads})
        .where(is_counted)
        .join(broadcast(offsets), [*keys, "_piece"], "left")
        .select(
            *rows.columns,
            (coalesce("_offset", lit(0)) + col(output_column)).alias(output_column),
            *leads,
        )
    )


def _chunk_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "_piece").orderBy("_order")


def _cuts(rows: DataFrame, keys: Sequence[str], piece_rows: int) -> DataFrame:
    """Sample each group's chunk boundaries as sorted `_order` values, omitting groups that have none."""
    row_hash = xxhash64(*keys, "_order")
    return (
        rows.select(*keys, "_order")
        .where(sample_one_in(piece_rows, row_hash))
        .repartition(pmod(row_hash, _SHORTLISTS))
        .orderBy(row_hash, *keys, "_order")
        .limit(2**CUT_BITS - 1)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_order")).alias("_cuts"))
    )


def _pieces(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    piece_rows: int,
) -> DataFrame:
    """Add each row's chunk index (`_piece`) and its `_role` in that chunk.

    Boundary rows are duplicated to close one chunk and open the next, so any two adjacent rows share a chunk.
    """
    sort_fields = [
        (col(column) if isinstance(column, str) else column).alias(f"by{i}")
        for i, column in enumerate(order_by)
    ]
    rows = rows.withColumn("_order", struct(*sort_fields))
    chunks = rows.join(
        broadcast(_cuts(rows, keys, piece_rows)), list(keys), "left"
    ).withColumn("_piece", lit(0))
    # Binary search with one projection per step, which supports codegen, unlike a higher-order function.
    for step in (2**bit for bit in reversed(range(CUT_BITS))):
        chunk_index_sql = (
            f"if(get(_cuts, _piece + {step - 1}) < _order, _piece + {step}, _piece)"
        )
        chunks = chunks.withColumn("_piece", expr(chunk_index_sql))

    def assign_chunk(role: int, offset: int = 0) -> Column:
        return struct(
            (col("_piece") + offset).alias("_piece"), lit(role).alias("_role")
        )

    is_boundary = get("_cuts", "_piece") == col("_order")
    assignments = when(
        is_boundary, array(assign_chunk(_CLOSES), assign_chunk(_OPENS, offset=1))
    ).otherwise(array(assign_chunk(_INSIDE)))
    return chunks.select(
        *rows.columns, col("_cuts").isNotNull().alias("_is_split"), inline(assignments)
    )
