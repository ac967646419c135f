import random

import pytest

from swipelake.operators.components import connected_components
from swipelake.operators.networks import propagate_risk
from swipelake.schemas import DISPUTE, LONG, columns
from tests.rows import make_bronze_df, make_df, values

EDGE_SCHEMA = columns(node=LONG, other=LONG)


def find_components_brute_force(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if not nodes & edge] + [
            edge.union(*overlapping)
        ]
    return {frozenset(nodes) for nodes in components}


def test_connected_components_on_path_star_and_random_graphs(
    spark, tmp_path, either_plan
):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(150)]
    edges += [(1_000, leaf) for leaf in range(1_001, 1_200)]
    edges += [
        (rng.randrange(2_000, 2_100), rng.randrange(2_000, 2_100)) for _ in range(60)
    ]
    edges += [(9_000, 9_000), (0, 1)]
    edges_df = make_df(
        spark,
        EDGE_SCHEMA,
        [dict(zip(EDGE_SCHEMA.names, edge, strict=True)) for edge in edges],
    )

    labels = values(connected_components(edges_df, str(tmp_path)), "node", "component")
    components = {
        frozenset(n for n, c in labels if c == component) for _, component in labels
    }
    assert components == find_components_brute_force(edges)
    assert len(labels) == sum(map(len, components))


def test_one_step_propagates_risk_from_fraud_card_to_merchants(spark):
    edges = [("victim", "a"), ("victim", "a"), ("victim", "b"), ("other", "b")]
    payments_df = make_bronze_df(
        spark, *({"card_id": c, "merchant_id": m} for c, m in edges)
    )
    claims_df = make_df(
        spark, DISPUTE, [{"transaction_id": "t0000", "reason": "fraud"}] * 2
    )
    risks = dict(
        values(propagate_risk(payments_df, claims_df, steps=1), "node_id", "risk")
    )
    assert risks == pytest.approx({"victim": 0.15, "other": 0, "a": 0.425, "b": 0.425})
