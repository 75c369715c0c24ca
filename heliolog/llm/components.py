"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliolog.workspace import Scratch


def connected_components(links_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Given (`node`, `other`) edges, label each `node` with the smallest node in its component.

    The label is `component_id`; the smallest node itself gets no row. Edges point from a child to
    a smaller parent. Each iteration hooks a node's other parents to its minimum parent, then
    applies pointer jumping, which halves path lengths. The edge count never grows, every iteration
    is materialized, and the loop ends once each component is a star.
    """
    directed_df = links_df.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("parent"),
    )
    edges_df = scratch.table(directed_df.distinct(), "links")
    while True:
        children_df = scratch.table(_summarize_child_nodes(edges_df), "children")
        if children_df.filter("unsettled").isEmpty():
            return children_df.select("node", F.col("least").alias("component_id"))
        min_parent_df = children_df.select("node", "least")
        child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
            F.col("parent")
        )
        hooked_df = edges_df.join(min_parent_df, "node").select(
            child.alias("node"), F.col("least").alias("via")
        )
        compressed_df = hooked_df.join(
            min_parent_df.toDF("via", "beyond"), "via", "left"
        ).select("node", F.coalesce("beyond", "via").alias("parent"))
        edges_df = scratch.table(compressed_df.distinct(), "links")


def _summarize_child_nodes(edges_df: DataFrame) -> DataFrame:
    """Return each child's minimum parent, and whether it has other parents or its own children."""
    parents_df = edges_df.select(
        F.col("parent").alias("node"), F.lit(None).alias("parent")
    )
    return (
        edges_df.unionByName(parents_df)
        .groupBy("node")
        .agg(F.min("parent").alias("least"), (F.count("*") > 1).alias("unsettled"))
        .filter(F.col("least").isNotNull())
    )
