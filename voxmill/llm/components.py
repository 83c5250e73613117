"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmill.scratch import materialize


def _normalize_edges(
    df: DataFrame, src: Column, dst: Column, *extra_cols: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("smaller")
    return df.filter(src != dst).select(*endpoints, *extra_cols)


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return ``node, root`` for the edges ``left, right``. The root is a component's smallest node and has no row.

    In each iteration, every node takes its smallest neighbor as its parent. Parent edges are then shortcut to the
    grandparent, and other edges move to the parents of their endpoints, until only stars remain. The iteration count
    is polylogarithmic (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components").

    Parents are aggregated and materialized before the join, so Spark can split the skewed partition of a huge star.
    """
    edges_df = materialize(
        _normalize_edges(links_df, F.col("left"), F.col("right")), "edges"
    )
    while True:
        parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("smaller").alias("parent")), "parents"
        )
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("smaller", "above"), "smaller", "left"
        )
        is_parent_edge = F.col("smaller") == F.col("parent")
        updated_df = _normalize_edges(
            joined_df,
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            F.coalesce("above", "smaller"),
            (~is_parent_edge | F.col("above").isNotNull()).alias("has_moved"),
        )
        edges_df = materialize(
            updated_df.groupBy("node", "smaller").agg(
                F.max("has_moved").alias("has_moved")
            ),
            "edges",
        )
        if not edges_df.filter("has_moved").count():
            return edges_df.select("node", F.col("smaller").alias("root"))
