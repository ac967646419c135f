"""Fraud ring detection and risk propagation on the card-merchant graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from swipelake.operators.components import connected_components
from swipelake.operators.disputes import fraud_cards
from swipelake.operators.skew import HotKeys, join_dimension
from swipelake.operators.velocity import DEFAULT_RULE, VelocityRule, alerted_payments
from swipelake.sources.scratch import stored, temporary_folder

_HOPS_PER_JOB = 10
_RISKS = ("risk", "next_risk")


def fraud_rings(payments: DataFrame, rule: VelocityRule = DEFAULT_RULE) -> DataFrame:
    """Group cards into connected components, linked by the merchants of their alerted payments."""
    alerted = alerted_payments(
        payments.select("card_id", "merchant_id", "kafka_timestamp"), rule
    )
    with temporary_folder(payments.sparkSession, "rings") as workspace:
        card_merchants = stored(
            alerted.select("card_id", "merchant_id").distinct(), workspace
        )
        # Represent each merchant by its minimum card ID to get a card-only graph.
        min_cards = card_merchants.groupBy("merchant_id").agg(
            F.min("card_id").alias("node")
        )
        edges = join_dimension(card_merchants, min_cards, "merchant_id").selectExpr(
            "node", "card_id AS other"
        )
        components = connected_components(
            stored(edges.distinct(), workspace), workspace
        )

        rings = (
            components.join(min_cards.groupBy("node").count(), "node", "left")
            .groupBy("component")
            .agg(
                F.min("node").alias("ring_id"),
                count("*").alias("ring_cards"),
                F.sum("count").alias("ring_merchants"),
            )
        )
        members = HotKeys.find(components, "component").join(components, rings)
        return stored(members.withColumnRenamed("node", "card_id").drop("component"))


def propagate_risk(
    payments: DataFrame, disputes: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute personalised PageRank for cards and merchants, seeded by cards with reported fraud.

    The graph is bipartite, so instead of propagating risk in both directions at each step, each
    hop propagates two consecutive steps in one direction, which halves the number of joins.
    After n hops, one side holds its `risk` at step n and its `next_risk` at step n + 1.
    """
    if steps < 1:
        raise ValueError("risk needs at least one step to spread")
    with temporary_folder(payments.sparkSession, "risk") as workspace:
        edges = stored(payments.select("card_id", "merchant_id").distinct(), workspace)
        seeds = stored(fraud_cards(payments, disputes), workspace)
        initial_risk = 1 / max(seeds.count(), 1)
        restart_risk = (1 - damping) * initial_risk
        hot_keys = {id_col: HotKeys.find(edges, id_col) for id_col in edges.columns}

        def scatter(id_col: str, nodes: DataFrame) -> DataFrame:
            """Distribute each node's damped risk evenly across its edges."""
            contributions = [
                (damping * col(name) / col("degree")).alias(name) for name in _RISKS
            ]
            return hot_keys[id_col].join(
                edges, nodes.select(id_col, *contributions), "inner"
            )

        def gather(
            id_col: str, contributions: DataFrame, seed_risk: float
        ) -> DataFrame:
            """Sum the incoming contributions per node and add the restart term for seed cards."""
            incoming = contributions.select(id_col, *_RISKS, lit(1).alias("degree"))
            if id_col == "card_id":
                incoming = incoming.union(
                    seeds.select(id_col, *map(lit, (seed_risk, restart_risk, 0)))
                )
            return incoming.groupBy(id_col).agg(
                *(F.sum(n).alias(n) for n in (*_RISKS, "degree"))
            )

        def format_scores(id_col: str, nodes: DataFrame, risk_col: str) -> DataFrame:
            scores = nodes.select(lit(id_col.removesuffix("_id")), id_col, risk_col)
            return scores.toDF("node_type", "node_id", "risk")

        src_col, dst_col = "card_id", "merchant_id"
        nodes = gather(
            src_col, edges.withColumns(dict.fromkeys(_RISKS, lit(0.0))), initial_risk
        )
        for hop in range(1, steps):
            nodes = gather(dst_col, scatter(src_col, nodes), restart_risk)
            src_col, dst_col = dst_col, src_col
            if hop % _HOPS_PER_JOB == 0 or hop == steps - 1:
                nodes = stored(nodes, workspace)
        dst_nodes = gather(dst_col, scatter(src_col, nodes), restart_risk)
        return stored(
            format_scores(src_col, nodes, "next_risk").union(
                format_scores(dst_col, dst_nodes, "risk")
            )
        )
