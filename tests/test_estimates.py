"""Tests that approximate queries stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql.functions import col, lit, timestamp_seconds

from swipelake.operators import bloom, sketches
from swipelake.plans import estimates, silver, sql
from swipelake.sources.datasets import load
from swipelake.sources.tables import BatchTable
from tests.comparing import query_rows
from tests.rows import collect_records, values


def test_distinct_card_estimates_are_within_five_percent(spark, data_dir):
    cards = defaultdict(list)
    for *group_key, card_id in query_rows(
        f"SELECT {sql.utc_date()}, country, card_id FROM silver_payments", data_dir
    ):
        cards[tuple(group_key)].append(card_id)
    rows = collect_records(estimates.approx_distinct_cards(spark, data_dir))
    assert len(rows) == len(cards)
    for row in rows:
        daily_cards = [
            cards[row["payment_date"] - timedelta(lag), row["country"]]
            for lag in range(7)
        ]
        assert row["payments"] == len(daily_cards[0])
        for column, exact in {
            "day_cards": set(daily_cards[0]),
            "week_cards": set().union(*daily_cards),
        }.items():
            assert abs(row[column] - len(exact)) <= max(2, 0.05 * len(exact))


def test_card_sketch_size_is_bounded_at_high_cardinality(spark):
    payments_df = spark.range(500_000).select(
        col("id").cast("string").alias("card_id"),
        lit("IN").alias("country"),
        timestamp_seconds(lit(0)).alias("kafka_timestamp"),
    )
    sketches_df = sketches.build_card_sketches(payments_df)
    assert len(sketches_df.first().cards) < 33_000
    assert (
        abs(sketches.estimate_active_cards(sketches_df).first().week_cards - 500_000)
        < 10_000
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    def rank_key(amount):
        return (1, 0) if math.isnan(amount) else (0, amount)

    amounts_sql = "SELECT merchant_id, list(amount) FROM silver_payments GROUP BY ALL"
    amounts = dict(query_rows(amounts_sql, data_dir))
    for row in collect_records(estimates.approx_amount_quantiles(spark, data_dir)):
        ranked = sorted(map(rank_key, amounts.pop(row["merchant_id"])))
        assert row["payments"] == len(ranked)
        for percentile in (50, 95, 99):
            estimate = rank_key(row[f"p{percentile}"])
            min_rank = bisect_left(ranked, estimate) + 1
            max_rank = bisect_right(ranked, estimate)
            tolerance = 0.005 * len(ranked) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(ranked)
                <= max_rank + tolerance
            )
    assert not amounts


def test_heavy_hitters_include_frequent_and_exclude_rare_merchants(spark, data_dir):
    exact_counts = Counter(
        values(load(spark, data_dir, "silver_payments"), "merchant_id")
    )
    total = exact_counts.total()
    rows = collect_records(estimates.heavy_merchants_stream(spark, data_dir))
    assert {row["merchant_id"] for row in rows} >= {
        m for m, n in exact_counts.items() if n >= total / 500
    }
    for row in rows:
        assert row["total_rows"] == total
        assert exact_counts[row["merchant_id"]] >= total / 1_000
        assert (
            abs(row["estimated_count"] - exact_counts[row["merchant_id"]])
            <= total / 2_000
        )


def test_bloom_filter_has_no_false_negatives(spark, data_dir):
    stored_ids = set(values(load(spark, data_dir, "silver_payments"), "transaction_id"))
    incoming_ids = set(
        values(load(spark, data_dir, "bronze_deliveries"), "transaction_id")
    ) - {None}
    results = values(
        estimates.seen_id_filter(spark, data_dir), "transaction_id", "maybe_stored"
    )
    flagged_ids = {
        transaction_id for transaction_id, maybe_stored in results if maybe_stored
    }
    assert [transaction_id for transaction_id, _ in results] == sorted(incoming_ids)
    assert flagged_ids >= incoming_ids & stored_ids
    assert len(flagged_ids - stored_ids) <= 0.01 * len(incoming_ids - stored_ids) + 5


def test_bloom_filter_uses_about_two_bytes_per_id(spark, tmp_path):
    def make_ids_df(start):
        return spark.range(start, start + 100_000).selectExpr(
            "md5(string(id)) AS transaction_id"
        )

    table = BatchTable(spark, str(tmp_path / "filter"), bloom.FILTER_SCHEMA)
    table.replace(sketches.build_id_filter(make_ids_df(0)))
    assert table.size() < 3 * 100_000
    assert (
        sketches.probe_id_filter(table.read(), make_ids_df(100_000))
        .where("maybe_stored")
        .count()
        < 500
    )


def test_bounded_dedup_emits_every_id_and_drops_duplicates_within_watermark(
    spark, data_dir
):
    emitted_df = silver.dedup_bounded_stream(spark, data_dir)
    emit_counts = dict(values(emitted_df, "transaction_id", "times_emitted"))
    max_counts_sql = f"""
        SELECT transaction_id, if(
            max(kafka_timestamp) < min(kafka_timestamp) + INTERVAL 10 MINUTE,
            1,
            count(DISTINCT (kafka_partition, kafka_offset))
        )
        FROM bronze_deliveries WHERE {sql.IS_VALID} GROUP BY transaction_id
    """
    for transaction_id, max_count in query_rows(max_counts_sql, data_dir):
        assert 1 <= emit_counts.pop(transaction_id) <= max_count
    assert not emit_counts
