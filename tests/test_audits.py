"""Tests for audits and backtests against hand-calculated results."""

import pytest

from swipelake.operators import backtests, drift, log_health, resends
from swipelake.operators.cleaning import to_silver
from swipelake.schemas import BOOLEAN, DISPUTE, DOUBLE, columns
from tests.rows import NAN, at, make_bronze_df, make_df, values

A = {"transaction_id": "a"}
B = {"transaction_id": "b"}


def test_delivery_outcomes_match_before_and_after_merge(spark):
    silver_df = make_bronze_df(spark, A | {"kafka_offset": 99})
    bronze_df = make_bronze_df(
        spark, A, B | {"amount": 0.0}, B, B, B | {"kafka_offset": 3}
    )
    inserted_df = (
        to_silver(bronze_df).where("transaction_id = 'b'").select(*silver_df.columns)
    )
    for snapshot_df in (silver_df, silver_df.union(inserted_df)):
        outcomes_df = resends.delivery_outcomes(bronze_df, snapshot_df)
        assert values(outcomes_df, "kafka_offset", "outcome", "kept_offset") == [
            (0, "resend", 99),
            (1, "rejected", None),
            (2, "kept", 2),
            (3, "resend", 2),
        ]


def test_only_valid_resends_that_change_sale_value_are_amendments(spark):
    unamended_rows = [
        {"transaction_id": "c", "amount": amount} for amount in (NAN, NAN, -1.0)
    ]
    bronze_df = make_bronze_df(
        spark, A, A | {"status": "REVERSED"}, B, B | {"amount": 4.0}, *unamended_rows
    )
    impact_df = resends.amendment_impact(bronze_df).drop("payment_date")
    assert values(impact_df, *impact_df.columns) == [(3, 2, 1, 20.0, 4.0)]


def test_ingestion_stalls_exclude_idle_periods_and_late_events(spark):
    kafka_and_ingest_minutes = [(0, 0), (60, 60), (30, 120), (125, 180), (179, 180)]
    rows = [
        {
            "kafka_timestamp": at(minutes=kafka_minute),
            "ingested_at": at(minutes=ingest_minute),
        }
        for kafka_minute, ingest_minute in kafka_and_ingest_minutes
    ]
    stalls_df = log_health.ingestion_stalls(make_bronze_df(spark, *rows))
    assert values(stalls_df, *stalls_df.columns) == [
        (at(minutes=120), at(minutes=180), 2, 55 * 60)
    ]


def test_traffic_drift_reports_shifted_field_and_value(spark):
    history_df = make_bronze_df(spark, {}, {}, {"country": "US"}, {"country": "GB"})
    bronze_df = make_bronze_df(
        spark, {}, *[{"country": None}] * 3, {"amount": 0.0, "channel": "ATM"}
    )
    drift_df = (
        drift.traffic_drift(bronze_df, history_df)
        .where("shift > 0")
        .drop("payment_date")
    )
    assert values(drift_df, *drift_df.columns) == [
        ("country", 4, 0.75, drift.MISSING, 3)
    ]


def test_delayed_card_block_stops_less_fraud_and_expires_later(spark):
    minutes = [0] * 5 + [1, 11, 1441]
    payments_df = make_bronze_df(
        spark, *({"kafka_timestamp": at(minutes=m)} for m in minutes)
    )
    claims = [{"transaction_id": f"t000{i}", "reason": "fraud"} for i in (0, 5, 6, 6)]
    blocks_df = backtests.card_blocks(
        payments_df, make_df(spark, DISPUTE, claims), (0, 10)
    )
    outcomes = values(blocks_df, "reaction_minutes", "fraud_stopped", "honest_refused")
    assert outcomes == [(0, 2, 0), (10, 1, 1)]


def test_flags_scores_at_or_above_threshold(spark):
    labels = {0.1: False, 0.3: True, 0.5: False, 0.7: True}
    rows = [{"score": score, "is_fraud": label} for score, label in labels.items()]
    scored_df = make_df(spark, columns(score=DOUBLE, is_fraud=BOOLEAN), rows)
    metrics_df = backtests.evaluate_thresholds(scored_df, (0.3, 0.6, 0.9))
    assert values(metrics_df, *metrics_df.columns) == [
        (0.3, 3, 2, pytest.approx(2 / 3), 1.0),
        (0.6, 1, 1, 1.0, 0.5),
        (0.9, 0, 0, None, 0.0),
    ]
