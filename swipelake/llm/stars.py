"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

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

from swipelake.llm.frames import totals
from swipelake.sources.scratch import stored


def star_components(undirected_edges: DataFrame, folder: str) -> DataFrame:
    """Return `(node, component)` rows for `undirected_edges`, given as `(node, other)`.

    A component is identified by its minimum node, which is omitted from the output. Adjacency lists
    are never collected: the minimum neighbor is aggregated map-side and joined back. Each iteration
    is materialized in `folder`, which must outlive the result.
    """
    directed_edges = undirected_edges.where(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = stored(directed_edges.distinct(), folder)
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)), folder)
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    min_neighbors = totals(edges, "node", lowest=F.min("other")).toDF("other", "lowest")
    joined = edges.join(min_neighbors, "other", "left")
    return joined.select("node", coalesce("lowest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    joined = edges.join(totals(edges, "node", lowest=F.min("other")), "node")
    source = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    return joined.select(source.alias("node"), col("lowest").alias("other")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("other", "node")).alias("is_upper", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("n")
    )
    return degrees.where((col("is_upper") == 1) & (col("n") > 1)).count() == 0
