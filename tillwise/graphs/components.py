"""Connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.runtime.scratch import materialize


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum ID in its connected component.

    Edges connect a ``low`` ID to a ``high`` ID. Roots have no output row of their own.

    In each iteration a node's parent is its minimum neighbour. The edge to the parent is redirected
    to the grandparent, and every other edge is replaced by one between its endpoints' parents.
    Paths halve each time, so the iteration count is logarithmic in the path length, and the edge
    count never grows (Liu and Tarjan, "Simple Concurrent Connected Components Algorithms").
    """
    edges_df = materialize(edges_df.select("low", "high"))
    while True:
        parents_df = materialize(
            edges_df.groupBy("high").agg(F.min("low").alias("parent"))
        )
        new_high = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("parent")
        )
        new_low = F.coalesce("low_parent", "low")
        has_moved = (new_high != F.col("high")) | (new_low != F.col("low"))
        updated_edges_df = materialize(
            edges_df.join(parents_df, "high")
            .join(parents_df.toDF("low", "low_parent"), "low", "left")
            .groupBy(
                F.least(new_high, new_low).alias("low"),
                F.greatest(new_high, new_low).alias("high"),
            )
            .agg(F.some(has_moved).alias("has_moved"))
        )
        edges_df = updated_edges_df.filter(F.col("low") != F.col("high")).select(
            "low", "high"
        )
        if updated_edges_df.filter("has_moved").isEmpty():
            return edges_df.select(
                F.col("high").alias("node"), F.col("low").alias("root")
            )
