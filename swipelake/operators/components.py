"""Connected components by random contraction, based on Lacki, Mirrokni and Wlodarczyk (2018)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from swipelake.operators.skew import fits_broadcast, join_dimension
from swipelake.sources.scratch import stored


def connected_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Return `(node, component)` for each node of the undirected `edges`, given as `(node, other)`.

    Each iteration ranks the nodes randomly and merges each into a low-ranked node at most two hops
    away. A star collapses in one iteration and a path roughly halves, so the expected number of
    iterations is logarithmic and each runs on a smaller graph. Every iteration is materialized in
    `scratch_dir`, which must outlive the result.
    """
    iterations: list[tuple[DataFrame, bool]] = []
    can_broadcast = False
    while not iterations or not edges.isEmpty():
        seed = len(iterations)
        neighbours = stored(_lowest_neighbours(edges, seed), scratch_dir)
        # The graph only shrinks, so once its nodes are small enough to broadcast they stay so.
        can_broadcast = can_broadcast or fits_broadcast(neighbours)
        two_hops = join_dimension(
            neighbours, neighbours.toDF("near", "far"), "near", fits=can_broadcast
        )
        leader = least(_random_rank("near", seed), _random_rank("far", seed))["id"]
        leaders = stored(
            two_hops.select("node", leader.alias("component")), scratch_dir
        )
        edges = stored(_contract_edges(edges, leaders, can_broadcast), scratch_dir)
        iterations.append((leaders, can_broadcast))

    components, can_broadcast = iterations.pop()
    for leaders, can_broadcast_leaders in reversed(iterations):
        merged = join_dimension(
            leaders,
            components.toDF("component", "final"),
            "component",
            fits=can_broadcast,
        )
        components = merged.select(
            "node", coalesce("final", "component").alias("component")
        )
        can_broadcast = can_broadcast_leaders
    return stored(components, scratch_dir)


def _random_rank(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(node_col, lit(seed)).alias("rank"), col(node_col).alias("id")
    )


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.select("node", "other").union(edges.select("other", "node"))
    # Ignore self-loops unless the node has no other edge.
    neighbour = F.min(when(col("other") != col("node"), _random_rank("other", seed)))[
        "id"
    ]
    return symmetric_edges.groupBy("node").agg(
        coalesce(neighbour, col("node")).alias("near")
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Map edge endpoints to their leaders, dropping self-loops and duplicate edges."""
    edges = join_dimension(
        edges, leaders.toDF("node", "first"), "node", fits=can_broadcast
    )
    edges = join_dimension(
        edges, leaders.toDF("other", "second"), "other", fits=can_broadcast
    )
    cross_edges = edges.where(col("first") != col("second"))
    return cross_edges.select(
        least("first", "second").alias("node"),
        greatest("first", "second").alias("other"),
    ).distinct()
