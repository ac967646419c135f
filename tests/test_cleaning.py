"""Tests for parsing, validation and repair. All malformed payloads are synthetic."""

import math

from swipelake.functions.rules import DEFAULT_RULES, Rule
from swipelake.operators import cleaning, drift
from swipelake.schemas import EVENT
from tests.rows import (
    INFINITY,
    NAN,
    at,
    make_bronze_df,
    make_event,
    make_kafka_df,
    make_payload,
    collect_records,
    values,
)

MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "null",
    "17",
    "busy",
    f"[{make_payload()}]",
    make_payload()[:-1],
    "{'amount': 1}",
]


def parse_payloads(spark, *payloads):
    return collect_records(
        cleaning.to_bronze(make_kafka_df(spark, *payloads)).orderBy("kafka_offset")
    )


def test_malformed_payload_yields_null_fields_and_preserves_raw_json(spark):
    rows = parse_payloads(spark, *MALFORMED_PAYLOADS)
    assert [row["raw_json"] for row in rows] == MALFORMED_PAYLOADS
    assert {row[name] for row in rows for name in EVENT.names} == {None}


def test_type_mismatch_nulls_only_the_affected_field(spark):
    type_mismatches = [
        ("amount", "12.5"),
        ("amount", "NaN"),
        ("amount", "Infinity"),
        ("amount", {"value": 1}),
        ("amount", True),
        ("schema_version", "1"),
        ("schema_version", 1.5),
        ("schema_version", 2**40),
    ]
    rows = parse_payloads(
        spark, *(make_payload(**{name: value}) for name, value in type_mismatches)
    )
    assert [{name: row[name] for name in EVENT.names} for row in rows] == [
        make_event(**{name: None}) for name, _ in type_mismatches
    ]


def test_parsing_matches_keys_exactly_and_preserves_strings(spark):
    nested, wrong_case, non_string, unquoted_nan = parse_payloads(
        spark,
        make_payload(card_id=" cärd\n", device={"card_id": "inner"}, memo="✓" * 70_000),
        make_payload().replace('"status"', '"Status"'),
        make_payload(card_id=17, status=True, channel=["POS"]),
        make_payload(amount=NAN),
    )
    assert nested["card_id"] == " cärd\n"
    assert wrong_case["status"] is None
    assert (non_string["card_id"], non_string["status"], non_string["channel"]) == (
        "17",
        "true",
        '["POS"]',
    )
    assert math.isnan(unquoted_nan["amount"])


def test_first_failed_rule_sets_rejection_reason(spark):
    cases = [
        (make_payload(), None, None),
        (make_payload(card_id="", transaction_id=""), None, None),
        (make_payload(card_id=None, amount=0), "missing_card_id", "missing_card_id"),
        (make_payload(merchant_id=None), "missing_merchant_id", "missing_merchant_id"),
        (
            make_payload(transaction_id=None),
            "unparseable_json",
            "missing_transaction_id",
        ),
        (make_payload(amount=None), "missing_amount", "missing_amount"),
        (make_payload(amount="12.5"), "missing_amount", "unparseable_json"),
        (make_payload(amount=0), "non_positive_amount", "non_positive_amount"),
        (
            make_payload(amount=-5, currency="XXX"),
            "non_positive_amount",
            "non_positive_amount",
        ),
        (make_payload(amount=NAN), None, "non_finite_amount"),
        (make_payload(amount=-INFINITY), "non_positive_amount", "non_finite_amount"),
        (make_payload(currency="inr"), "invalid_currency", "invalid_currency"),
        (make_payload(currency=None), None, "invalid_currency"),
        (make_payload(schema_version="1"), None, "unparseable_json"),
        (make_payload(event_time="soon"), None, "invalid_event_time"),
        ("{}", "missing_card_id", "missing_card_id"),
        *(
            (payload, "missing_card_id", "unparseable_json")
            for payload in MALFORMED_PAYLOADS
        ),
    ]
    comparison_df = cleaning.compare_rule_sets(
        make_kafka_df(spark, *(case[0] for case in cases))
    )
    reasons = values(comparison_df, "kafka_offset", "default_reason", "strict_reason")
    assert [row[1:] for row in reasons] == [case[1:] for case in cases]


def test_rules_can_be_extended(spark):
    rules = (*DEFAULT_RULES, Rule("over_limit", "amount > 100"))
    bronze_df = make_bronze_df(
        spark, {}, {"amount": 101.0}, {"amount": 101.0, "card_id": None}
    )
    reasons = values(
        cleaning.validate(bronze_df, rules), "kafka_offset", "rejection_reason"
    )
    assert reasons == [(0, None), (1, "over_limit"), (2, "missing_card_id")]


def test_lateness_compares_whole_seconds(spark):
    cases = [
        (at(), at(seconds=120.999), False),
        (at(seconds=0.999), at(seconds=121), True),
        (at(minutes=5), at(), False),
    ]
    rows = [
        {"event_time": event_time.isoformat(), "kafka_timestamp": kafka_time}
        for event_time, kafka_time, _ in cases
    ]
    validated_df = cleaning.validate(
        make_bronze_df(spark, *rows, {"event_time": "soon"})
    )
    assert values(validated_df, "kafka_offset", "is_late") == [
        *enumerate([False, True, False, None])
    ]


def test_silver_deduplicates_to_first_valid_record(spark):
    duplicates = [
        {"amount": -1.0, "kafka_timestamp": at()},
        {"amount": 2.0, "kafka_timestamp": at(seconds=2)},
        {"amount": 3.0, "kafka_timestamp": at(seconds=1), "kafka_partition": 1},
        {"amount": 4.0, "kafka_timestamp": at(seconds=1)},
        {"amount": 5.0, "kafka_timestamp": at(seconds=1)},
    ]
    bronze_df = make_bronze_df(
        spark, *(row | {"transaction_id": "t"} for row in duplicates)
    )
    assert values(cleaning.to_silver(bronze_df), "amount") == [4.0]
    assert values(cleaning.to_quarantine(bronze_df), "amount") == [-1.0]


def test_repair_fixes_only_formatting_errors(spark):
    def make_quoted_amount_row(amount, **overrides):
        return {"amount": None, "raw_json": make_payload(amount=amount), **overrides}

    bronze_df = make_bronze_df(
        spark,
        {"currency": " inr "},
        make_quoted_amount_row("12.50", currency="inr"),
        {"currency": "usd"},
        make_quoted_amount_row("1e3"),
        make_quoted_amount_row("0"),
        make_quoted_amount_row(
            None, raw_json=make_payload(amount=None, device={"amount": "9"})
        ),
    )
    repaired_df = cleaning.repair(cleaning.to_quarantine(bronze_df))
    assert values(
        repaired_df, "kafka_offset", "amount", "currency", "rejection_reason"
    ) == [
        (0, 10.0, "INR", None),
        (1, 12.5, "INR", None),
        (2, 10.0, "usd", "invalid_currency"),
        (3, None, "INR", "missing_amount"),
        (4, None, "INR", "non_positive_amount"),
        (5, None, "INR", "missing_amount"),
    ]


def test_schema_drift_distinguishes_quoted_values_from_native_json_types(spark):
    messages_df = make_kafka_df(
        spark,
        '{"a": 1, "b": "1", "c": null, "d": {"x": 1, "x": 2}, "a": 2}',
        '{"a": "true", "b": false, "c": "[1]", "q\\"": [1]}',
        *MALFORMED_PAYLOADS,
    )
    assert values(
        drift.schema_drift(messages_df), "field_name", "json_kind", "message_count"
    ) == [
        ("a", "number", 1),
        ("a", "string", 1),
        ("b", "boolean", 1),
        ("b", "string", 1),
        ("c", "null", 1),
        ("c", "string", 1),
        ("d", "object", 1),
        ('q"', "array", 1),
    ]
