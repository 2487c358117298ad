"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Paths shorten
geometrically and the edge count never grows. Neighbourhoods are only ever aggregated to their
minimum, so the neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import lookup_join
from starmill.workspace import materialize, scratch_tables


def connected_components(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (node, component) for each linked node except the component's smallest, which is the component id."""
    with scratch_tables(raw_edges.sparkSession) as checkpoint:
        edges = checkpoint(_normalize_edges(raw_edges, src_col, dst_col))
        while not _is_star_forest(edges):
            edges = checkpoint(_small_star(_large_star(edges), edges))
        return materialize(
            edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        )


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return (
        edges.where(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = lookup_join(
        edges, "low", _find_min_neighbours(edges), "node", sample_from=edges
    )
    return joined_df.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame, sample_from: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(
        edges, "high", _find_min_neighbours(edges), "node", "inner", sample_from
    )
    relinked_node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _normalize_edges(
        joined_df.withColumn("moved", relinked_node), "moved", "smallest"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.where((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
