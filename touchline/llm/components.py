"""Connected components using iterative joins and min aggregations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step collects a
node's adjacency list, so components can be arbitrarily large.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from touchline.llm.tables import settle


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``.

    A component is identified by its smallest node, which is omitted from the output.
    """
    endpoint_cols = pairs.columns
    edges = pairs.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    edges = settle(
        edges.filter("node != parent").withColumn("moved", lit(True)), "edges"
    )
    while not edges.filter("moved").isEmpty():
        edges = settle(_contract_edges(edges), "edges")
    return edges.select("node", col("parent").alias("component"))


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one round of edge contraction.

    Each node is relinked to its smallest parent's own smallest parent, if there is one (pointer
    jumping). Its other parents are linked to its smallest parent.
    """
    min_parents = settle(
        edges.groupBy("node").agg(F.min("parent").alias("lowest")), "lowest"
    )
    joined = edges.join(min_parents, "node").join(
        min_parents.toDF("parent", "above"), "parent", "left"
    )
    is_min_parent = col("parent") == col("lowest")
    node = when(is_min_parent, col("node")).otherwise(col("parent"))
    parent = when(is_min_parent, coalesce("above", "parent")).otherwise(col("lowest"))
    has_changed = bool_or(~is_min_parent | col("above").isNotNull())
    return joined.groupBy(node.alias("node"), parent.alias("parent")).agg(
        has_changed.alias("moved")
    )
