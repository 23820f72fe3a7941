"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from candlemill.operators.lookups import look_up
from candlemill.workspace import checkpoint_dataframe


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. The number of iterations is logarithmic in component size, regardless of
    path length, and no iteration increases the edge count.
    """
    src_col, dst_col = edges.columns
    directed_edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    current_edges = checkpoint_dataframe(
        directed_edges.where(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpoint_dataframe(_small_star(_large_star(current_edges)))
    return current_edges


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbour, if it has a smaller one."""
    with_min_root = look_up(
        edges, _get_min_roots(edges).withColumnRenamed("node", "root"), ["root"], "left"
    )
    return with_min_root.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    with_min_root = look_up(edges, _get_min_roots(edges), ["node"])
    return with_min_root.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    violation_flags = endpoints.groupBy("end").agg(
        ((F.max("points") == 1) & (count("*") > 1)).alias("tangled")
    )
    return violation_flags.where("tangled").isEmpty()
