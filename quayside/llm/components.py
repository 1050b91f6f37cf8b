"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from quayside.operators.joining import join_lookup
from quayside.workspace import stage_as_parquet


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's component, for an in-memory graph with 0-based node ids."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _get_min_parents(edges_df: DataFrame, node_alias: str) -> DataFrame:
    return edges_df.groupBy(col("node").alias(node_alias)).agg(
        F.min("parent").alias("least")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    joined_df = join_lookup(
        edges_df,
        _get_min_parents(edges_df, "parent"),
        "parent",
        spread_by="node",
        how="left",
    )
    return joined_df.select(
        "node", coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    joined_df = join_lookup(
        edges_df, _get_min_parents(edges_df, "node"), "node", spread_by="parent"
    )
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined_df.select(
        child.alias("node"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    nodes_df = edges_df.select(posexplode(array("node", "parent")).alias("side", "end"))
    degrees_df = nodes_df.groupBy("end").agg(
        count("*").alias("edges"), bool_or(col("side") == 0).alias("has_parent")
    )
    return degrees_df.filter(col("has_parent") & (col("edges") > 1)).count() == 0


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its connected component.

    Roots have no output row of their own. The edge count never increases, and every step is staged as Parquet,
    so losing an executor only requires recomputing part of one step.
    """
    directed_df = df.select(
        greatest(*df.columns).alias("node"), least(*df.columns).alias("parent")
    )
    edges_df = stage_as_parquet(
        directed_df.filter(col("node") != col("parent")).distinct(), "links"
    )
    while not _is_star_forest(edges_df):
        edges_df = stage_as_parquet(_small_star(edges_df), "small-star")
        edges_df = stage_as_parquet(_large_star(edges_df), "large-star")
    return edges_df.withColumnRenamed("parent", "root")
