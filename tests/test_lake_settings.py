"""Tests that CLI commands honour the lake's watermark delay and validation rules."""

import pytest

from swipelake import schemas
from swipelake.cli import main
from swipelake.jobs.followers import read_consumer_output
from swipelake.operators.cleaning import compare_rule_sets, to_bronze, validate
from swipelake.operators.drift import schema_drift
from swipelake.streaming.claims import get_or_create_hot_ids
from swipelake.streaming.replay import ephemeral_stream_conf
from tests.rows import (
    NAN,
    at,
    make_bronze_df,
    make_df,
    make_kafka_df,
    make_payload,
    collect_records,
    values,
)


@pytest.fixture
def run(spark, lake):
    with ephemeral_stream_conf(spark):
        yield lambda *args: main([*map(str, args), "--lake", lake.root])


def append_silver_rows(lake, *payments):
    """Append (id, minute, status) rows. The "clock" id advances the watermark on another card."""
    rows = [
        {
            "transaction_id": txn_id,
            "kafka_timestamp": at(minutes=minute),
            "status": status,
        }
        | ({"card_id": "other"} if txn_id == "clock" else {})
        for txn_id, minute, status in payments
    ]
    lake.silver.append(validate(make_bronze_df(lake.spark, *rows)))


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("early_alerts", "txn_count_in_window", [5]),
        ("card_sessions", "payment_count", [1, 5]),
        ("card_testing", "transaction_id", ["late"]),
    ],
)
def test_late_payment_within_watermark_reaches_consumers(
    lake, run, name, column, expected
):
    declines = [(f"d{minute}", minute, "DECLINED") for minute in range(4)]
    for batch in (
        [*declines, ("clock", 120, "APPROVED")],
        [("late", 4, "APPROVED"), ("end", 9_000, "APPROVED")],
    ):
        append_silver_rows(lake, *batch)
        run("publish", name, "--once", "--delay", 180)
    assert values(read_consumer_output(lake, name), column) == expected


def test_late_payment_with_hot_key_matches_all_claims(
    spark, lake, run, tmp_path, cluster_plans
):
    def append_and_match_claims(dispute_ids, txn_id, minute):
        base_claim = {"transaction_id": txn_id, "reported_at": at(minutes=minute)}
        claims_df = make_df(
            spark,
            schemas.DISPUTE,
            [base_claim | {"dispute_id": n} for n in dispute_ids],
        )
        claims_df.write.mode("append").parquet(str(tmp_path / "disputes"))
        run(
            "match-claims",
            "--once",
            "--disputes",
            tmp_path / "disputes",
            "--delay",
            180,
        )
        return claims_df

    append_silver_rows(lake, ("clock", 120, "APPROVED"))
    append_and_match_claims(range(50), "late", 120)
    append_silver_rows(lake, ("late", 60, "APPROVED"))
    single_claim_df = append_and_match_claims([50], "clock", 121)
    assert values(spark.read.parquet(lake.path("claim_matches")), "dispute_id") == list(
        range(51)
    )
    hot_ids = get_or_create_hot_ids(single_claim_df, lake.checkpoint("claim_matches"))
    assert list(hot_ids.ways_by_hash.values()) == [7]


@pytest.mark.parametrize(
    ("settings", "kept"),
    [
        (["--currencies", "INR,USD"], ["dollars", "plain", "timeless", "unnamed"]),
        (["--require-currency"], ["plain", "timeless"]),
        (["--strict"], ["plain"]),
    ],
)
def test_reconciliation_uses_configured_validation_rules(
    spark, lake, run, settings, kept
):
    overrides = {
        "plain": {},
        "dollars": {"currency": "USD"},
        "unnamed": {"currency": None},
        "timeless": {"event_time": "soon"},
    }
    kafka_df = make_kafka_df(
        spark,
        *(
            make_payload(transaction_id=txn_id, **fields)
            for txn_id, fields in overrides.items()
        ),
    )
    to_bronze(kafka_df).write.parquet(lake.bronze.path)
    run("clean", "--once", *settings)
    assert values(lake.silver.read(), "transaction_id") == kept
    assert [run("reconcile", flag, *settings) for flag in ("--exact", "--running")] == [
        0,
        0,
    ]
    assert (
        run("reconcile", "--exact"),
        run("reclean"),
        run("reconcile", "--exact"),
    ) == (1, 0, 0)


def test_audit_accepts_configured_currencies(spark, lake, run, tmp_path):
    rows = ({"currency": currency} for currency in ("INR", "USD", "XXX", None))
    make_bronze_df(spark, *rows).write.parquet(lake.bronze.path)
    run(
        "audit",
        "findings",
        "--currencies",
        "INR,USD",
        "--output",
        tmp_path / "findings",
    )
    assert values(spark.read.parquet(str(tmp_path / "findings")), "currency") == ["XXX"]


@pytest.mark.parametrize("extra", [{}, {"device": {"note": "}", "level": NAN}}])
def test_only_whitespace_is_allowed_after_json_object(spark, extra):
    # Build intentionally malformed payloads.
    payload = make_payload(**extra)
    suffixes = (" trailing", "}", "]", ",", ",0]", payload, f",{payload}", "\x00")
    malformed_df = make_kafka_df(spark, *(payload + suffix for suffix in suffixes))
    null_record = dict.fromkeys(schemas.EVENT.names)
    assert collect_records(to_bronze(malformed_df).select(*null_record).distinct()) == [
        null_record
    ]
    assert set(values(compare_rule_sets(malformed_df), "strict_reason")) == {
        "unparseable_json"
    }
    assert schema_drift(malformed_df).isEmpty()
    padded_df = make_kafka_df(spark, payload, f" {payload}\r\n\t ")
    assert values(compare_rule_sets(padded_df), "strict_reason") == [None, None]
