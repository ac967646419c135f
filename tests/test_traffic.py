"""Statistical and round-trip tests for payment generation, fault injection and the keyed log."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, expr

from swipelake.functions.rules import is_valid
from swipelake.jobs import drills
from swipelake.operators import faults, synthetic
from swipelake.operators.cleaning import to_bronze
from swipelake.operators.messages import encode
from swipelake.plans import traffic
from swipelake.schemas import EVENT
from swipelake.sources.datasets import load
from swipelake.sources.message_log import FolderLog
from tests.rows import at, make_bronze_df, collect_records, values

UUID_PATTERN = r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
EXPECTED_PROPORTIONS = {"clean": 0.87, "duplicate": 0.05, "late": 0.05, "corrupt": 0.03}


def assert_proportions(counts, proportions, total):
    assert set(counts) == set(proportions)
    for value, p in proportions.items():
        assert abs(counts[value] - total * p) <= 5 * math.sqrt(total * p * (1 - p))


def make_uniform_distribution(choices):
    return dict.fromkeys(choices, 1 / len(choices))


def have_same_rows(left_df, right_df):
    return (
        left_df.exceptAll(right_df).isEmpty() and right_df.exceptAll(left_df).isEmpty()
    )


def index_by_transaction_id(df):
    return {row["transaction_id"]: row for row in collect_records(df)}


def test_generated_payments_are_valid_and_match_expected_distributions(spark):
    payments = synthetic.generate_payments(spark, 20_000)
    rows = collect_records(payments)
    assert payments.columns == EVENT.names
    assert (
        payments.dropna().where(is_valid()).count()
        == len(index_by_transaction_id(payments))
        == 20_000
    )
    assert all(re.fullmatch(UUID_PATTERN, row["transaction_id"]) for row in rows)
    assert all(row["event_time"].endswith("+00:00") for row in rows)

    amounts = [row["amount"] for row in rows]
    assert all(
        10 <= amount <= 25_000 and round(amount, 2) == amount for amount in amounts
    )
    assert abs(sum(amounts) / len(rows) - 12_505) < 5 * 24_990 / math.sqrt(
        12 * len(rows)
    )
    distributions = {
        "card_id": make_uniform_distribution(
            [f"card_{number:05}" for number in range(1, 501)]
        ),
        "merchant_id": make_uniform_distribution(
            [f"m_{number:04}" for number in range(1, 101)]
        ),
        "status": {"APPROVED": 0.92, "DECLINED": 0.08},
    }
    for column, proportions in distributions.items():
        assert_proportions(Counter(row[column] for row in rows), proportions, len(rows))
    channel_country_pairs = list(product(synthetic.CHANNELS, synthetic.COUNTRIES))
    assert_proportions(
        Counter((r["channel"], r["country"]) for r in rows),
        make_uniform_distribution(channel_country_pairs),
        len(rows),
    )


def test_faults_depend_on_seed_and_not_on_partitioning(sample_payments):
    def build_ledger(payments, seed):
        return faults.inject_faults(payments, seed=seed)[1]

    repartitioned_df = sample_payments.repartition(7).sortWithinPartitions("amount")
    assert have_same_rows(
        build_ledger(sample_payments, 1), build_ledger(repartitioned_df, 1)
    )
    assert not have_same_rows(
        build_ledger(sample_payments, 1), build_ledger(sample_payments, 2)
    )


def test_payments_round_trip_through_message_log(spark, data_dir, tmp_path):
    payments = load(spark, data_dir, "silver_payments")
    log = FolderLog(spark, str(tmp_path / "log"))
    log.publish(encode(payments))
    columns = [*EVENT.names, "kafka_timestamp"]
    assert have_same_rows(
        to_bronze(log.read()).select(*columns), payments.select(*columns)
    )


def test_payloads_are_plain_json_keyed_by_card(spark, sample_dir, sample_payments):
    payments = index_by_transaction_id(sample_payments.select(*EVENT.names))
    for transaction_id, message in index_by_transaction_id(
        traffic.encode_messages(spark, sample_dir)
    ).items():
        payment = payments.pop(transaction_id)
        assert message["message_key"] == payment["card_id"]
        assert dict.fromkeys(EVENT.names) | json.loads(message["payload"]) == payment
    assert not payments


def test_log_partitions_by_card_and_preserves_order(spark, data_dir):
    published_rows = collect_records(traffic.publish_keyed_log(spark, data_dir))
    partition_by_key = {}
    offsets = Counter()
    sequences = Counter()
    for row in sorted(
        published_rows, key=lambda row: (row["sent_at"], row["transaction_id"])
    ):
        key = row["message_key"]
        partition = row["log_partition"]
        sequences[key] += 1
        assert partition_by_key.setdefault(key, partition) == partition
        assert (row["log_offset"], row["key_sequence"]) == (
            offsets[partition],
            sequences[key],
        )
        offsets[partition] += 1
    assert_proportions(
        Counter(partition_by_key.values()),
        make_uniform_distribution(range(3)),
        len(partition_by_key),
    )
    assert len(published_rows) == load(spark, data_dir, "silver_payments").count()


def test_offsets_continue_from_previous_publish(spark, tmp_path):
    log = FolderLog(spark, str(tmp_path / "log"), partitions=1)
    for day in (1, 0):
        log.publish(
            encode(make_bronze_df(spark, *[{"kafka_timestamp": at(days=day)}] * 2))
        )
    assert values(log.read(), "kafka_offset", "kafka_timestamp") == [
        (offset, at(days=day)) for offset, day in enumerate([1, 1, 0, 0])
    ]


def test_duplicates_are_exact_copies_sent_thirty_seconds_later(
    spark, sample_dir, sample_payments
):
    delivered_df = traffic.inject_duplicates(spark, sample_dir)
    original_df = sample_payments.select(
        *EVENT.names, col("kafka_timestamp").alias("sent_at")
    )
    first_sent_at = expr("sent_at - INTERVAL 30 SECOND")
    duplicates_df = delivered_df.where("copy_no = 1").withColumn(
        "sent_at", first_sent_at
    )
    assert have_same_rows(
        delivered_df.where("copy_no = 0").drop("copy_no"), original_df
    )
    assert duplicates_df.drop("copy_no").exceptAll(original_df).isEmpty()
    assert_proportions(
        {"copies": duplicates_df.count()}, {"copies": 0.05}, original_df.count()
    )


def test_late_payments_are_backdated_by_whole_minutes(
    spark, sample_dir, sample_payments
):
    payments = index_by_transaction_id(sample_payments)
    rows = collect_records(traffic.inject_late(spark, sample_dir))
    for row in rows:
        backdated_time = row["kafka_timestamp"] - timedelta(minutes=row["minutes_back"])
        original_time = payments[row["transaction_id"]]["event_time"]
        expected = (
            backdated_time.isoformat(timespec="microseconds")
            if row["minutes_back"]
            else original_time
        )
        assert row["event_time"] == expected
    proportions = {0: 0.95} | dict.fromkeys(range(2, 16), 0.05 / 14)
    assert_proportions(
        Counter(row["minutes_back"] for row in rows), proportions, len(payments)
    )


def test_each_corruption_type_produces_expected_payload(
    spark, sample_dir, sample_payments
):
    payments = index_by_transaction_id(sample_payments.select(*EVENT.names))
    rows = collect_records(traffic.inject_corruption(spark, sample_dir))
    for row in rows:
        corruption_type = row["corruption"]
        payment = payments[row["transaction_id"]]
        tagged_payment = payment | {"__corruption_type__": corruption_type}
        expected = {
            None: payment,
            "negative_amount": tagged_payment | {"amount": -payment["amount"]},
            "bad_currency": tagged_payment | {"currency": "XXX"},
            "missing_field": tagged_payment | {"card_id": None},
            "broken_json": {
                "transaction_id": row["transaction_id"],
                "__broken_json__": True,
            },
        }[corruption_type]
        assert json.loads(row["payload"]) == {
            k: v for k, v in expected.items() if v is not None
        }
        assert (
            row["message_key"]
            == payment["transaction_id" if corruption_type else "card_id"]
        )
    proportions = {None: 0.97} | dict.fromkeys(faults.CORRUPTIONS, 0.03 / 4)
    assert_proportions(
        Counter(row["corruption"] for row in rows), proportions, len(payments)
    )


def test_ledger_has_one_entry_per_fault(spark, sample_dir, sample_payments):
    rows = collect_records(traffic.fault_mix(spark, sample_dir))
    details = defaultdict(set)
    for row in rows:
        assert row["message_count"] == (2 if row["fault"] == "duplicate" else 1)
        assert row["ledger_lines"] == (row["fault"] != "clean")
        details[row["fault"]].add(row["detail"])
    assert (details["clean"], details["corrupt"]) == ({None}, set(faults.CORRUPTIONS))
    assert all(detail.endswith("+00:00") for detail in details["late"])
    assert_proportions(
        Counter(row["fault"] for row in rows),
        EXPECTED_PROPORTIONS,
        sample_payments.count(),
    )


def test_fault_drill_reconciles_row_counts_for_every_fault(spark, data_dir):
    rows = collect_records(traffic.fault_drill(spark, data_dir))
    for row in rows:
        fault = row["fault"]
        payment_count = row["payments"]
        expected_counts = (
            (0, payment_count) if fault == "corrupt" else (payment_count, 0)
        )
        assert row["bronze_rows"] == payment_count * (2 if fault == "duplicate" else 1)
        assert (row["silver_rows"], row["quarantine_rows"], row["gate_passed"]) == (
            *expected_counts,
            True,
        )
    total = load(spark, data_dir, "silver_payments").count()
    assert sum(row["payments"] for row in rows) == total
    assert_proportions(
        {row["fault"]: row["payments"] for row in rows}, EXPECTED_PROPORTIONS, total
    )


def test_fault_type_with_no_occurrences_is_reported_as_zero(spark, lake):
    report = drills.run_fault_drill(
        make_bronze_df(spark, {}, {}), lake, faults.FaultRates(0, 0, 1)
    )
    assert values(report, "fault", "quarantine_rows") == [
        ("clean", 0),
        ("corrupt", 2),
        ("duplicate", 0),
        ("late", 0),
    ]


def test_rates_must_be_probabilities():
    with pytest.raises(ValueError):
        faults.FaultRates(duplicate=0.6, late=0.6)
