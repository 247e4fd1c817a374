"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the lowest hash among itself and its neighbours. This removes
a constant fraction of the nodes on average, so even a long chain needs only O(log n) iterations, each on a
smaller graph than the last. A node's neighbours are never collected into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfgap.operators.skew import salted_join
from shelfgap.session import materialize

EDGE_COLUMNS = ("a", "b")
# Up to this many edges, a high-degree node cannot overload a task, so joins do not need salting.
SMALL_GRAPH_THRESHOLD = 50_000


def connected_components(
    edges: DataFrame, small_graph: int = SMALL_GRAPH_THRESHOLD
) -> DataFrame:
    """Return the `component` of each `node` that is connected to another node in `edges(a, b)`.

    Each component is identified by an arbitrary member node.
    """
    edges = _deduplicate_edges(edges)
    contractions = []
    labels = edges.toDF("node", "component").limit(0)
    while edge_count := edges.count():
        merge_targets = _choose_merge_targets(edges, seed=len(contractions))
        use_salting = edge_count > small_graph
        edges = _deduplicate_edges(
            _relabel_nodes(edges, EDGE_COLUMNS, merge_targets, use_salting)
        )
        contractions.append((merge_targets, use_salting))
    for merge_targets, use_salting in reversed(contractions):
        labels = _relabel_nodes(merge_targets, ["component"], labels, use_salting)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = (
        edges.where(col("a") != col("b"))
        .select(least(*EDGE_COLUMNS), greatest(*EDGE_COLUMNS))
        .toDF(*EDGE_COLUMNS)
    )
    return materialize(canonical_edges.distinct())


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = [
        struct(xxhash64(lit(seed), column).alias("draw"), col(column).alias("name"))
        for column in EDGE_COLUMNS
    ]
    candidates = edges.select(
        explode(array(*EDGE_COLUMNS)).alias("node"), least(*hashed_nodes).alias("offer")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["name"].alias("component"))
    )


def _relabel_nodes(
    df: DataFrame, columns: Sequence[str], labels: DataFrame, use_salting: bool
) -> DataFrame:
    """Replace the nodes in `columns` with their labels, leaving unlabelled nodes unchanged."""
    joined = df
    for column in columns:
        label_lookup = labels.toDF(column, f"_{column}")
        if use_salting:
            joined = salted_join(
                joined,
                label_lookup,
                [column],
                spread_by=df.columns,
                how="left",
                measured_on=df,
            )
        else:
            joined = joined.join(label_lookup, column, "left")
    return joined.withColumns(
        {column: coalesce(f"_{column}", column) for column in columns}
    ).select(*df.columns)
