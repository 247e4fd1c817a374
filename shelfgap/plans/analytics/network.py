"""Connected components of categories and commodities that share cost risk through common inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, split, when

from shelfgap.operators.graph import connected_components
from shelfgap.operators.skew import salted_join
from shelfgap.session import materialize


def bridge_components(bridge: DataFrame) -> DataFrame:
    """Return each category and commodity in the bridge table with the label and size of its connected component.

    The label is the alphabetically first commodity. Most nodes tend to be in one component, so the join is salted.
    """
    edges = bridge.select(
        concat(lit("category:"), "inflation_category").alias("a"),
        concat(lit("commodity:"), "commodity").alias("b"),
    )
    node_parts = split("node", ":", 2)
    nodes = materialize(
        connected_components(edges).select(
            node_parts[0].alias("kind"), node_parts[1].alias("label"), "component"
        )
    )
    is_commodity = col("kind") == "commodity"
    components = nodes.groupBy("component").agg(
        F.min(when(is_commodity, col("label"))).alias("group_label"),
        count_if(~is_commodity).alias("category_count"),
        count_if(is_commodity).alias("commodity_count"),
    )
    return salted_join(
        nodes, components, ["component"], spread_by=["kind", "label"]
    ).drop("component")
