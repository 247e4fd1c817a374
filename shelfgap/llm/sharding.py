"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

Each shard owns many virtual nodes on a hash ring, and a row maps to the first node clockwise from its key's hash. If
that shard is full, the row overflows clockwise to the first shard with spare capacity. All rows in an arc follow the
same probe sequence, so overflow is planned from per-arc counts and rows are assigned in one pass of built-in functions.
"""

import json
import math
from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from shelfgap.llm.frames import create_literal_df
from shelfgap.operators.ordered import with_row_number

# Limits the per-arc counts collected to the driver and the broadcast routes, of which there are at most twice as many.
MAX_RING_NODES = 1 << 18


def assign_shards(
    df: DataFrame,
    shard_count: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous zero-based `slot` within it, replacing those columns if present.

    No shard gets more than (1 + `slack`) times the mean row count, rounded up. With no slack, shard sizes differ by at
    most one. More slack or more virtual nodes mean fewer rows are reassigned when rows or shards are added.

    Every row is assigned, regardless of its other columns. Null is treated as a regular key. Rows sharing a key,
    including exact duplicates, overflow like any others, ordered by their content. Empty input returns no rows.
    """
    if (
        min(shard_count, virtual_nodes) < 1
        or shard_count * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"The ring takes 1 to {MAX_RING_NODES} virtual nodes, and the slack must not be negative."
        )
    positions, owners = build_hash_ring(shard_count, virtual_nodes)
    hashed_df = df.select(
        struct("*").dropFields("shard", "slot").alias("row"),
        xxhash64(key).alias("position"),
    )
    arc_df = _with_arc(hashed_df, positions).withColumns(
        {
            "content": xxhash64(col("row").cast("string")),
            "copy": monotonically_increasing_id(),
        }
    )
    ranked_df = with_row_number(
        arc_df, ["arc"], ["position", "content", "copy"], "rank"
    )
    arc_counts = dict(ranked_df.groupBy("arc").count().collect())
    routes = plan_shard_routes(
        [arc_counts.get(arc, 0) for arc in range(len(owners))], owners, slack
    )
    routes_df = create_literal_df(
        df.sparkSession,
        routes,
        "arc: int, first: long, last: long, shard: int, first_slot: long",
    )
    return (
        ranked_df.join(broadcast(routes_df), "arc")
        .where(col("rank").between(col("first"), col("last")))
        .select(
            "row.*",
            "shard",
            (col("first_slot") + col("rank") - col("first")).alias("slot"),
        )
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write `assign_shards` output to a new directory as Parquet partitioned by `shard`.

    Large shards are split across multiple tasks.
    """
    sorted_df = sharded_df.repartition(
        "shard", floor(col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def build_hash_ring(
    shard_count: int, virtual_nodes: int
) -> tuple[list[int], list[int]]:
    """Return the sorted virtual node positions and their owning shards. Adding shards does not move existing nodes."""
    nodes = sorted(
        (xxhash.xxh3_64_intdigest(f"{shard}/{node}".encode()) - 2**63, shard)
        for shard in range(shard_count)
        for node in range(virtual_nodes)
    )
    return [position for position, _ in nodes], [shard for _, shard in nodes]


def plan_shard_routes(
    arc_counts: Sequence[int], owners: Sequence[int], slack: float
) -> list[dict]:
    """Return routes that each map an `arc`'s rows ranked `first` to `last` to a `shard`, starting at `first_slot`.

    Each shard is filled from its own arcs first, so a row overflows only if its primary shard is full.
    """
    capacities = _shard_capacities(arc_counts, owners, slack)
    loads = [0] * len(capacities)
    assigned_counts = [0] * len(arc_counts)
    routes = []

    def assign_rows(arc: int, shard: int) -> None:
        if num_rows := min(
            arc_counts[arc] - assigned_counts[arc], capacities[shard] - loads[shard]
        ):
            rank_range = {
                "first": assigned_counts[arc] + 1,
                "last": assigned_counts[arc] + num_rows,
            }
            routes.append(
                {"arc": arc, **rank_range, "shard": shard, "first_slot": loads[shard]}
            )
            assigned_counts[arc] += num_rows
            loads[shard] += num_rows

    for arc, shard in enumerate(owners):
        assign_rows(arc, shard)
    for arc, count in enumerate(arc_counts):
        node = arc
        while assigned_counts[arc] < count:
            node = (node + 1) % len(owners)
            assign_rows(arc, owners[node])
    return routes


def _shard_capacities(
    arc_counts: Sequence[int], owners: Sequence[int], slack: float
) -> list[int]:
    shard_count = max(owners) + 1
    total_rows = sum(arc_counts)
    if slack:
        return [math.ceil((1 + slack) * total_rows / shard_count)] * shard_count
    return [
        total_rows // shard_count + (shard < total_rows % shard_count)
        for shard in range(shard_count)
    ]


def _with_arc(df: DataFrame, positions: list[int]) -> DataFrame:
    """Add `arc`, the index of the first node at or after each `position`, using a binary search in generated code."""
    nodes = from_json(lit(json.dumps(positions)), "array<long>")
    df = df.withColumn("arc", lit(0))
    for step in (1 << bit for bit in reversed(range(len(positions).bit_length()))):
        is_past_node = get(nodes, col("arc") + step - 1) < col("position")
        df = df.withColumn(
            "arc", when(is_past_node, col("arc") + step).otherwise(col("arc"))
        )
    return df.withColumn("arc", col("arc") % len(positions))
