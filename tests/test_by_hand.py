"""Tests for audits and analyses on small inputs with hand-calculated results."""

import math
from datetime import date

import pytest

from swipelake import schemas
from swipelake.operators import (
    audits,
    disputes,
    drift,
    lateness,
    log_health,
    merchants,
    reconcile,
    resends,
    revenue,
    summaries,
)
from swipelake.plans.late_data import merchant_metrics_restated
from swipelake.session import STATE_ROWS_PER_CORE, overriding
from tests.awkward import write_folder
from tests.rows import NAN, at, make_bronze_df, make_df, collect_records, values


def make_payment(txn_id=None, minutes=0, **overrides):
    id_override = {"transaction_id": txn_id} if txn_id else {}
    return {"kafka_timestamp": at(minutes=minutes), **id_override, **overrides}


def table(spark, schema, *rows):
    return make_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])


def collect_all_columns(df):
    return values(df, *df.columns)


def test_claim_delays_counts_disputed_payments_as_covered_missed_or_predated(spark):
    payments_df = make_bronze_df(
        spark,
        *(make_payment(txn_id, 600) for txn_id in ("edge", "past", "dated", "both")),
    )
    claims_df = table(
        spark,
        schemas.DISPUTE,
        (1, "edge", at(days=1, minutes=600)),
        (2, "past", at(days=1, minutes=600, milliseconds=1)),
        (3, "dated", at()),
        (4, "both", at()),
        (5, "both", at(days=9)),
        (6, None, at()),
    )
    delays_df = disputes.claim_delays(payments_df, claims_df, [1, 60])
    assert collect_all_columns(delays_df) == [(1, 1, 2, 20.0, 1), (60, 3, 0, 0.0, 1)]


def test_sale_with_upheld_claims_is_charged_back_once(spark):
    payments_df = make_bronze_df(
        spark,
        make_payment("dated", 600),
        make_payment("twice", 600, amount=20.0),
        make_payment("refused", 600, amount=40.0),
        make_payment("declined", 600, status="DECLINED"),
    )
    disputed_ids = ["dated", "twice", "twice", "refused", "declined", "refused"]
    claims_df = table(
        spark,
        schemas.DISPUTE,
        *[(i, txn_id, at()) for i, txn_id in enumerate(disputed_ids)] * 2,
    )
    outcomes = [
        ("upheld", -30),
        ("upheld", 20),
        ("upheld", 25),
        ("refused", 1),
        ("upheld", 1),
    ]
    outcome_rows = (
        (i, outcome, at(days=day)) for i, (outcome, day) in enumerate(outcomes)
    )
    settlement_df = revenue.settlement(
        payments_df, claims_df, table(spark, schemas.DISPUTE_OUTCOME, *outcome_rows)
    )
    assert collect_all_columns(settlement_df) == [
        ("shop", date(2026, 10, 1), 3, 70.0, 1, 10.0, 60.0),
        ("shop", date(2026, 10, 21), 0, 0.0, 1, 20.0, 40.0),
    ]


def test_decline_recovery_window_is_zero_to_ten_minutes_inclusive(spark):
    approval_delays = {"tie": 0, "edge": 10, "past": 10.001, "before": -1}
    declines = [
        make_payment(card_id=card, status="DECLINED") for card in approval_delays
    ]
    approvals = [
        make_payment(minutes=delay, card_id=card)
        for card, delay in approval_delays.items()
    ]
    other_merchant_approval = make_payment(
        minutes=1, card_id="past", merchant_id="other"
    )
    recovery_df = revenue.decline_recovery(
        make_bronze_df(spark, *declines, *approvals, other_merchant_approval)
    )
    assert collect_all_columns(recovery_df) == [("shop", 4, 2, 0.5, 20.0)]


def test_compromise_points_use_one_week_lookback_from_first_fraud(spark):
    week_minutes = 7 * 24 * 60
    payments_df = make_bronze_df(
        spark,
        make_payment(minutes=0, merchant_id="leaky"),
        make_payment(minutes=-1, merchant_id="earlier"),
        make_payment("fraud", week_minutes, merchant_id="abused"),
    )
    claims_df = table(spark, schemas.DISPUTE, (1, "fraud", at(days=9), "fraud"))
    result_df = disputes.compromise_points(payments_df, claims_df)
    assert values(result_df.where("defrauded_cards = 1"), "merchant_id") == ["leaky"]
    assert values(result_df, "z_score") == pytest.approx(
        [-math.sqrt(0.5)] * 2 + [math.sqrt(2)]
    )


def test_misspelled_id_maps_to_most_frequent_spelling(spark):
    card_ids = ["card_1", "card_1", " CARD_1", "card_2"]
    (record,) = collect_records(
        drift.misspelled_ids(make_bronze_df(spark, *({"card_id": c} for c in card_ids)))
    )
    assert [value for value in record.values() if value in card_ids] == [
        " CARD_1",
        "card_1",
    ]


@pytest.fixture
def stragglers(spark):
    """Return Bronze rows with two late payments for the windows ending at 00:05 and 00:10.

    Both are ingested a day after the stream reached 00:15.
    """
    late = {"ingested_at": at(days=1)}
    on_time_rows = make_payment(minutes=1), make_payment(minutes=15)
    next_day_rows = (
        make_payment(minutes=4, **late),
        make_payment(minutes=5, **late),
        make_payment(minutes=60, **late),
    )
    return make_bronze_df(spark, *on_time_rows, *next_day_rows)


def test_window_closes_when_watermark_reaches_window_end(stragglers):
    losses_df = lateness.watermark_losses(stragglers, [5, 10, 11])
    assert collect_all_columns(losses_df) == [
        (5, 2, 20.0, 0.4),
        (10, 1, 10.0, 0.2),
        (11, 0, 0.0, 0.0),
    ]
    corrections_df = lateness.late_corrections(stragglers)
    assert collect_all_columns(corrections_df) == [
        (at(), at(minutes=5), "shop", 2, 20.0, 1.0, 1)
    ]


@pytest.mark.parametrize("state_rows", ["1", "250000"])
def test_restated_metrics_are_independent_of_batch_size(
    spark, stragglers, tmp_path, state_rows
):
    data_dir = write_folder(tmp_path, {"silver_payments": collect_records(stragglers)})
    with overriding(spark, {STATE_ROWS_PER_CORE.key: state_rows}):
        metrics_df = merchant_metrics_restated(spark, data_dir)
    expected = [(at(), 2, True), (at(minutes=5), 1, False), (at(minutes=15), 1, False)]
    assert (
        values(metrics_df, "window_start", "transaction_count", "corrected") == expected
    )


def test_lateness_profile_uses_nearest_rank_percentiles(spark):
    delays = [{"kafka_timestamp": at(seconds=seconds)} for seconds in (-1, 0, 120, 121)]
    rows = [row | {"channel": None} for row in [*delays, {"event_time": "soon"}]]
    profile_df = lateness.lateness_profile(make_bronze_df(spark, *rows), [50, 75, 76])
    assert collect_all_columns(profile_df) == [(None, 5, 1, 1, 1, 0, 120, 121, 121)]


def test_audits_treat_null_ids_as_one_key_and_count_findings_independently(spark):
    null_ids = {"transaction_id": None, "card_id": None}
    bronze_df = make_bronze_df(
        spark,
        make_payment("a"),
        make_payment("a", currency=None),
        make_payment("a", amount=-1.0, currency="inr"),
        make_payment("zero", amount=0.0),
        null_ids,
        null_ids,
    )
    assert collect_all_columns(audits.audit_totals(bronze_df)) == [
        (6, 3, 2, 3, 2, 1, 1, 2)
    ]
    assert collect_all_columns(audits.duplicate_keys(bronze_df)) == [
        (None, 2),
        ("a", 3),
    ]
    assert collect_all_columns(audits.cleaning_funnel(bronze_df)) == [(6, 4, 2, 1, 1)]
    assert values(audits.audit_findings(bronze_df), "kafka_offset", "finding") == [
        (2, "bad_currency"),
        (2, "negative_amount"),
        *(
            (offset, finding)
            for offset in (4, 5)
            for finding in ("missing_card", "unparsed")
        ),
    ]


def test_compare_by_key_is_null_safe_and_nan_safe(spark):
    edge_case = make_payment("equal", amount=NAN, country=None)
    bronze_df = make_bronze_df(
        spark,
        edge_case,
        make_payment("equal", 1),
        make_payment("different"),
        make_payment("only_bronze"),
    )
    silver_df = make_bronze_df(
        spark,
        edge_case,
        make_payment("different", country=None),
        make_payment("only_silver"),
    )
    verdicts = values(
        reconcile.compare_by_key(bronze_df, silver_df), "transaction_id", "verdict"
    )
    assert verdicts == [
        (v, v) for v in ("different", "equal", "only_bronze", "only_silver")
    ]


def test_conflicting_duplicates_flags_null_mismatches_but_not_identical_rows(spark):
    bronze_df = make_bronze_df(
        spark,
        *[make_payment("same", amount=NAN)] * 2,
        *[make_payment("changed", kafka_offset=7)] * 2,
        make_payment("changed", status=None, amount=11.0),
    )
    assert collect_all_columns(resends.conflicting_duplicates(bronze_df)) == [
        ("changed", 2, 2, "amount,status")
    ]


def test_detects_gaps_between_observed_offsets_per_partition(spark):
    positions = [(0, 5), (0, 5), (0, 63), (0, 64), (0, 66), (1, 900)]
    bronze_df = make_bronze_df(
        spark, *(dict(zip(schemas.POSITION, position)) for position in positions)
    )
    assert collect_all_columns(log_health.offset_gaps(bronze_df)) == [
        (0, 6, 62, 57),
        (0, 65, 65, 1),
    ]


def test_card_order_audit_allows_timestamp_ties_but_not_multiple_partitions(spark):
    bronze_df = make_bronze_df(
        spark,
        *(make_payment(minutes=minute, card_id="tied") for minute in (1, 1)),
        *(make_payment(minutes=minute, card_id="behind") for minute in (5, 1, 2)),
        *(
            make_payment(card_id="split", kafka_partition=partition)
            for partition in (0, 1)
        ),
        make_payment(card_id=None),
    )
    expected = [
        ("behind", 3, 1, 2, False),
        ("split", 2, 2, 0, False),
        ("tied", 2, 1, 0, True),
    ]
    assert collect_all_columns(log_health.card_order_audit(bronze_df)) == expected


def test_last_merchant_update_wins_ties_and_valid_from_is_inclusive(spark):
    merchants_df = table(spark, schemas.MERCHANT, ("shop", "First"))
    updates_df = table(
        spark,
        schemas.MERCHANT_UPDATE,
        (1, "shop", at(minutes=1), "upsert", "First"),
        (2, "shop", at(minutes=2), "upsert", "Overruled"),
        (3, "shop", at(minutes=2), "upsert", "Second"),
        (4, "shop", at(minutes=3), "delete"),
    )
    history_df = merchants.merchant_history(merchants_df, updates_df)
    assert values(history_df, "merchant_name", "valid_from", "valid_to") == [
        ("First", None, at(minutes=2)),
        ("Second", at(minutes=2), at(minutes=3)),
    ]
    payments_df = make_bronze_df(
        spark, *(make_payment(minutes=minute) for minute in (1.999, 2, 3))
    )
    enriched_df = merchants.enrich_as_of(payments_df, merchants_df, updates_df)
    expected = [(0, "First", True), (1, "Second", True), (2, None, False)]
    assert (
        values(enriched_df, "kafka_offset", "merchant_name", "merchant_known")
        == expected
    )


def test_approval_rate_at_exactly_half_of_baseline_is_not_flagged(spark):
    def make_window_rows(merchant_id, minutes, approved_count):
        statuses = ["APPROVED"] * approved_count + [None] * (6 - approved_count)
        return [
            make_payment(minutes=minutes, merchant_id=merchant_id, status=status)
            for status in statuses
        ]

    week_minutes = 7 * 24 * 60
    later_windows = {
        "half": (5, 3),
        "below": (week_minutes, 2),
        "forgotten": (week_minutes + 5, 0),
    }
    rows = [
        row
        for merchant_id, window in later_windows.items()
        for row in make_window_rows(merchant_id, 0, 6)
        + make_window_rows(merchant_id, *window)
    ]
    drops_df = summaries.approval_drops(make_bronze_df(spark, *rows))
    assert collect_all_columns(drops_df) == [(at(days=7), "below", 6, 2 / 6, 6, 1.0)]
