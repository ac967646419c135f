"""Scalability tests for skew handling, broadcast size checks and scan pushdown."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    repeat,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from swipelake.operators.keyed import (
    first_per_key,
    first_per_new_key,
    prefilter_by_keys,
)
from swipelake.operators.messages import (
    assign_positions,
    encode,
    extract_transaction_id,
)
from swipelake.operators.patterns import country_hops, double_charges
from swipelake.operators.skew import SALT, HotKeys, fits_broadcast, join_dimension
from swipelake.operators.trailing import trailing_velocity
from swipelake.plans.catalog import QUERIES
from swipelake.plans.fraud import TRAILING_VELOCITY_SQL
from swipelake.session import (
    BROADCAST_BYTES,
    SHUFFLE_PARTITIONS,
    job_defaults,
    overriding,
    planned_cores,
)
from tests.comparing import assert_matches_sql
from tests.rows import get_physical_plan, values

NUM_ROWS = 90_000
NUM_PARTITIONS = 16


@pytest.fixture
def skewed(spark):
    """Yield payments with a third on one card, using fixed shuffle partitions and no broadcast."""
    row_id = col("id")
    card_id = when(row_id % 3 == 0, "hot").otherwise((row_id % 3_000).cast("string"))
    payments = spark.range(NUM_ROWS).select(
        row_id.cast("string").alias("transaction_id"),
        card_id.alias("card_id"),
        timestamp_seconds(row_id * 2).alias("kafka_timestamp"),
        lit(1.0).alias("amount"),
        lit("POS").alias("channel"),
        (row_id % 2).cast("string").alias("country"),
    )
    settings = {
        BROADCAST_BYTES.key: "0",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
    }
    with overriding(spark, settings):
        yield payments


def count_rows_per_partition(df, *required_columns):
    """Count the rows in each non-empty partition, forcing evaluation of `required_columns`."""
    partition_stats = df.groupBy(spark_partition_id()).agg(
        count("*"), *map(F.max, required_columns)
    )
    return [row[1] for row in partition_stats.collect()]


def test_only_frequent_keys_are_detected_as_hot(skewed):
    hot_keys = HotKeys.find(skewed, "card_id")
    assert values(hot_keys.only(skewed).select("card_id").distinct(), "card_id") == [
        "hot"
    ]
    assert hot_keys.without(skewed).count() == NUM_ROWS * 2 // 3


def test_dimension_join_spreads_hot_key_across_partitions(skewed):
    cards = skewed.groupBy("card_id").agg(count("*").alias("payments"))
    partition_sizes = count_rows_per_partition(
        join_dimension(skewed, cards, "card_id"), "payments"
    )
    assert sum(partition_sizes) == NUM_ROWS
    assert max(partition_sizes) < NUM_ROWS / 6


def with_timestamp_skew(payments):
    hot_timestamp = when(col("card_id") == "hot", timestamp_seconds(lit(0)))
    return payments.withColumn(
        "kafka_timestamp", coalesce(hot_timestamp, "kafka_timestamp")
    )


def test_window_operators_spread_hot_key_with_identical_timestamps(skewed):
    payments = with_timestamp_skew(skewed).withColumn("merchant_id", lit("shop"))
    assert (
        max(count_rows_per_partition(trailing_velocity(payments), "count_24h"))
        < NUM_ROWS / 6
    )
    assert (
        max(count_rows_per_partition(country_hops(payments), "gap_seconds"))
        < NUM_ROWS / 6
    )
    partition_sizes = count_rows_per_partition(
        double_charges(payments.withColumn("status", lit("APPROVED")))
    )
    assert sum(partition_sizes) == NUM_ROWS // 3 - 1
    assert max(partition_sizes) < NUM_ROWS / 6


def test_window_operators_spread_hot_key_across_partitions(skewed):
    assert (
        max(count_rows_per_partition(trailing_velocity(skewed), "count_24h"))
        < NUM_ROWS / 10
    )
    partition_sizes = count_rows_per_partition(country_hops(skewed), "gap_seconds")
    assert sum(partition_sizes) == NUM_ROWS // 3 - 1
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_trailing_velocity_matches_sql_when_hot_keys_exceed_limit(
    spark, awkward_dir, cluster_plans, monkeypatch
):
    monkeypatch.setattr("swipelake.operators.skew.MAX_HOT_KEYS", 2)
    result_df = QUERIES["trailing_velocity"](spark, awkward_dir)
    assert_matches_sql(result_df, TRAILING_VELOCITY_SQL, awkward_dir)


def test_offsets_for_single_log_partition_are_assigned_in_parallel(skewed):
    blank_columns = dict.fromkeys(
        ["schema_version", "merchant_id", "currency", "status", "event_time"]
    )
    messages = encode(skewed.withColumns({name: lit("") for name in blank_columns}))
    log = assign_positions(messages, partitions=1)
    assert max(count_rows_per_partition(log, "kafka_offset")) < NUM_ROWS / 10
    assert values(log, "kafka_offset") == list(range(NUM_ROWS))

    same_time_log = assign_positions(
        messages.withColumn("sent_at", timestamp_seconds(lit(0))), 1
    )
    assert max(count_rows_per_partition(same_time_log, "kafka_offset")) < NUM_ROWS / 2
    offset_id_pairs = values(
        same_time_log.withColumn("id", extract_transaction_id()), "kafka_offset", "id"
    )
    assert offset_id_pairs == list(enumerate(sorted(map(str, range(NUM_ROWS)))))


@pytest.mark.parametrize(("master", "cores"), [("local[2]", 2), ("yarn", 4_000)])
def test_planned_cores_use_full_cluster_size_before_scale_up(master, cores):
    context = SimpleNamespace(master=master, defaultParallelism=2)
    session = SimpleNamespace(conf={SHUFFLE_PARTITIONS: "4000"}, sparkContext=context)
    assert (
        planned_cores(session)
        == int(job_defaults(session)[SHUFFLE_PARTITIONS])
        == cores
    )


def test_partial_deduplication_runs_before_shuffle(skewed):
    plan = get_physical_plan(first_per_key(skewed, ["card_id"], ["kafka_timestamp"]))
    assert "row_number(), 1, Partial" in plan


def test_broadcast_check_uses_measured_size(spark):
    df = spark.range(100).select("id", repeat(lit("x"), 1_000).alias("text"))
    with overriding(spark, {BROADCAST_BYTES.key: "50000"}):
        assert fits_broadcast(df.select("id"))
        assert not fits_broadcast(df)
        assert not fits_broadcast(df.select(array("text").alias("texts")))


def test_small_batch_does_not_shuffle_existing_keys(spark):
    incoming_df = spark.range(995, 1_005)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        new_df = first_per_new_key(incoming_df, spark.range(1_000), ["id"], ["id"])
        assert "SortMergeJoin" not in get_physical_plan(new_df)
        assert values(new_df, "id") == list(range(1_000, 1_005))


def test_large_batch_prefilters_existing_keys_before_shuffle(spark):
    hot_key_df = spark.range(5_000).select(lit(7).cast("long").alias("id"))
    incoming_df = spark.range(195_000, 205_000).union(hot_key_df)
    settings = {
        BROADCAST_BYTES.key: "100000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, settings):
        assert not fits_broadcast(incoming_df)
        assert (
            5_001
            <= prefilter_by_keys(spark.range(200_000), incoming_df).count()
            < 5_500
        )
        new_df = first_per_new_key(incoming_df, spark.range(200_000), ["id"], ["id"])
        assert values(new_df, "id") == list(range(200_000, 205_000))


def test_salt_is_stable_under_floating_point_noise(skewed):
    hot_keys = HotKeys.find(skewed, "card_id")
    noisy_df = skewed.withColumn("amount", col("amount") + 1e-15)
    original_salts, noisy_salts = (
        hot_keys.salt(df).select("transaction_id", SALT) for df in (skewed, noisy_df)
    )
    assert original_salts.exceptAll(noisy_salts).isEmpty()


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("card_timeline", "EqualTo(card_id,card_00022)"),
        ("top_cards_since", "GreaterThanOrEqual(kafka_timestamp"),
        ("double_charges", "EqualNullSafe(status,APPROVED)"),
        (
            "merchant_metrics",
            "struct<merchant_id:string,amount:double,status:string,kafka_t",
        ),
        ("duplicate_keys", "struct<transaction_id:string>"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, name, pushed
):
    assert pushed in get_physical_plan(QUERIES[name](spark, sample_dir))


def test_log_is_parsed_once_without_python_udfs(spark, sample_dir):
    plan = get_physical_plan(QUERIES["merchant_metrics_from_log"](spark, sample_dir))
    assert plan.count("from_json(StructField(schema_version") == 1
    assert "Python" not in plan
