"""Distributed connected components, computed with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.joins import skew_join
from footfall.runtime.shared import materialize, staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest node reachable from it.

    ``edges`` holds the two endpoints of each undirected edge. In each iteration, every node takes
    its smallest neighbour as its parent. An edge to a parent is then redirected to the grandparent,
    and any other edge to the parents of its endpoints. This preserves components, never adds edges,
    and halves long paths. Each iteration is materialized, so losing an executor reruns only its
    in-flight tasks.
    """
    edges = _materialize_edges(edges)
    while True:
        endpoints = F.array(
            F.struct(F.col("high").alias("node"), F.col("low").alias("parent")),
            F.struct(F.col("low").alias("node"), F.col("low").alias("parent")),
        )
        by_node = edges.select(F.inline(endpoints)).groupBy("node")
        with staged(
            by_node.agg(F.min("parent").alias("parent"), F.count("*").alias("n"))
        ) as nodes:
            if (
                nodes.where(
                    (F.col("parent") != F.col("node")) & (F.col("n") > 1)
                ).count()
                == 0
            ):
                return edges.toDF("node", "component")
            joined_edges = edges
            for endpoint, opposite in (("high", "low"), ("low", "high")):
                parents = nodes.toDF(
                    endpoint, f"{endpoint}_parent", f"{endpoint}_links"
                )
                joined_edges = skew_join(
                    joined_edges,
                    parents,
                    [endpoint],
                    load=f"{endpoint}_links",
                    spread_by=opposite,
                )
            is_parent_edge = F.col("low") == F.col("high_parent")
            new_high = F.when(is_parent_edge, F.col("high")).otherwise(
                F.col("high_parent")
            )
            edges = _materialize_edges(joined_edges.select(new_high, "low_parent"))


def _materialize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("one", "other").where(F.col("one") != F.col("other"))
    canonical_edges = non_loop_edges.select(
        F.greatest(*non_loop_edges.columns), F.least(*non_loop_edges.columns)
    ).toDF("high", "low")
    return materialize(canonical_edges.distinct())
