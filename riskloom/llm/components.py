"""Connected components by repeated graph contraction, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least

from riskloom.llm.staging import Stage


def with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Set ``component`` by looking up ``node_col`` in ``components``, defaulting to the node id."""
    lookup = components.select(
        col("node").alias(node_col), col("component").alias("listed")
    )
    joined = df.join(lookup, node_col, "left")
    return joined.withColumn("component", coalesce("listed", node_col)).drop("listed")


def compose_components(finer: DataFrame, coarser: DataFrame) -> DataFrame:
    """Merge the components in ``finer`` according to the mapping in ``coarser``."""
    relabelled = with_component(finer, coarser, "component")
    return relabelled.unionByName(coarser.join(finer, "node", "left_anti"))


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by a representative node.

    ``edges`` must be materialized and have endpoint columns ``a`` and ``b``. Each node is mapped to
    the minimum of itself and its neighbours, the edges are relabelled, and the contracted graph is
    solved recursively. Node ids must be hashes: with random ordering, even a long chain loses a
    constant fraction of its nodes at each level. Minima are aggregated before the shuffle, and
    ``stage`` splits skewed joins on high-degree nodes.
    """
    symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
    labels = symmetric_edges.groupBy(col("a").alias("node")).agg(
        F.min(least("a", "b")).alias("component")
    )
    labels = stage(labels)
    src_relabelled = with_component(edges, labels, "a").selectExpr(
        "component AS a", "b"
    )
    relabelled = with_component(src_relabelled, labels, "b").filter("a != component")
    canonical_edges = relabelled.selectExpr(
        "least(a, component) AS a", "greatest(a, component) AS b"
    )
    contracted_edges = stage(canonical_edges.distinct())
    if contracted_edges.isEmpty():
        return labels
    return with_component(
        labels, connected_components(contracted_edges, stage), "component"
    )
