"""Reconciliation checks between layers and against the producer's fault ledger."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from swipelake.functions.clock import DAY, floor_timestamp, shift_timestamp
from swipelake.functions.measures import has_multiple_log_positions, sum_or_zero
from swipelake.functions.rules import DEFAULT_RULES, Rule, is_valid
from swipelake.operators.cleaning import to_silver, validate
from swipelake.operators.metrics import METRIC_WINDOW, WATERMARK_DELAY, final_watermark
from swipelake.operators.skew import join_dimension
from swipelake.schemas import ARRIVAL_ORDER, EVENT, PAYMENT, POSITION

COMPARED_FIELDS = [
    n for n in EVENT.names if n not in ("schema_version", "transaction_id")
]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine single-row aggregates with distinct columns into one row, computed concurrently."""
    unioned = union_by_name(*aggregates)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def _count_rows(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(count("*").alias(alias))


def _count_bronze_rows_and_ids(bronze: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count Bronze rows and distinct ids in one pass. All null ids count as one id."""
    per_id = bronze.groupBy("transaction_id").agg(
        count("*").alias("copies"), count_if(is_valid(rules)).alias("valid")
    )
    return per_id.agg(
        sum_or_zero("copies").alias("bronze_rows"),
        count("*").alias("distinct_ids"),
        count_if(col("valid") > 0).alias("valid_ids"),
        sum_or_zero(col("copies") - col("valid")).alias("invalid_rows"),
    )


def layer_counts(
    bronze: DataFrame, silver: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Count the rows in each layer and the Silver rows flagged as late."""
    counts = _combine_aggregates(
        _count_rows(bronze, "bronze_rows"),
        silver.agg(
            count("*").alias("silver_rows"), count_if("is_late").alias("late_rows")
        ),
        _count_rows(quarantine, "quarantine_rows"),
    )
    return counts.select("bronze_rows", "silver_rows", "quarantine_rows", "late_rows")


def layer_totals(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return each layer's row count, payment count and, for cleaned layers, total amount."""

    def aggregate_layer(layer: str, df: DataFrame) -> DataFrame:
        count_cols = {"transaction_count", "txn_count_in_window"}.intersection(
            df.columns
        )
        amount_col = "amount" if layer == "silver" else "total_amount"
        total = (
            sum_or_zero(amount_col)
            if amount_col in df.columns
            else lit(None).cast("double")
        )
        return df.agg(
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
            (sum_or_zero(*count_cols) if count_cols else count("*")).alias(
                "counted_payments"
            ),
            total.alias("total_amount"),
        )

    return union_by_name(*(aggregate_layer(layer, df) for layer, df in layers.items()))


def by_count(
    bronze: DataFrame,
    silver: DataFrame,
    quarantine: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Check that distinct Bronze ids minus Quarantine rows equals Silver rows.

    This check is cheap, but null ids, resent invalid ids and ids that are both valid and invalid
    fail it on correct layers, and offsetting errors pass it. `by_ownership` has neither limitation.
    """
    counts = _combine_aggregates(
        _count_bronze_rows_and_ids(bronze, rules).select("bronze_rows", "distinct_ids"),
        _count_rows(quarantine, "quarantined_rows"),
        _count_rows(silver, "actual_silver"),
    )
    expected = col("distinct_ids") - col("quarantined_rows")
    return counts.select(
        "bronze_rows",
        "distinct_ids",
        (col("bronze_rows") - col("distinct_ids")).alias("duplicate_rows"),
        "quarantined_rows",
        expected.alias("expected_silver"),
        "actual_silver",
        (expected == col("actual_silver")).alias("passed"),
    )


def by_ownership(
    bronze: DataFrame,
    silver: DataFrame,
    quarantine: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Check that each valid id is in Silver exactly once and each invalid row is in Quarantine.

    Valid rows are counted by id and invalid rows by log position. `mismatches` is the number of
    ids and positions whose counts differ, so errors cannot offset each other.
    """
    valid = is_valid(rules)
    bronze_keys = bronze.select(
        when(valid, col("transaction_id")).alias("transaction_id"),
        *(when(~valid, col(name)).alias(name) for name in POSITION),
        when(valid, "valid").otherwise("invalid").alias("side"),
    )
    unioned = union_by_name(
        bronze_keys,
        silver.select("transaction_id", lit("silver").alias("side")),
        quarantine.select(*POSITION, lit("quarantine").alias("side")),
    )

    def count_rows_from(*sides: str) -> Column:
        return count_if(col("side").isin(*sides))

    counts = {
        "bronze_rows": count_rows_from("valid", "invalid"),
        "expected_silver": least(count_rows_from("valid"), lit(1)),
        "actual_silver": count_rows_from("silver"),
        "expected_quarantine": count_rows_from("invalid"),
        "actual_quarantine": count_rows_from("quarantine"),
    }
    is_mismatch = F.expr(
        "expected_silver <> actual_silver OR expected_quarantine <> actual_quarantine"
    )
    return (
        unioned.groupBy("transaction_id", *POSITION)
        .agg(*(expr.alias(name) for name, expr in counts.items()))
        .agg(
            *(sum_or_zero(n).alias(n) for n in counts),
            count_if(is_mismatch).alias("mismatches"),
        )
        .withColumn("passed", col("mismatches") == 0)
    )


def reconcile_with_log(messages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Check that each message is in Bronze exactly once, with its payload and timestamp unchanged.

    The other checks assume Bronze is correct. Positions found only in Bronze are not errors, since
    log retention removes old messages.
    """

    def hash_messages(df: DataFrame, payload_col: str, in_log: bool) -> DataFrame:
        digest = xxhash64(col(payload_col).cast("binary"), "kafka_timestamp")
        return df.select(*POSITION, digest.alias("digest"), lit(in_log).alias("in_log"))

    per_position = (
        union_by_name(
            hash_messages(messages, "kafka_value", True),
            hash_messages(bronze, "raw_json", False),
        )
        .groupBy(*POSITION)
        .agg(
            bool_or("in_log").alias("sent"),
            count_if(~col("in_log")).alias("copies"),
            (F.min("digest") != F.max("digest")).alias("altered"),
        )
    )
    return per_position.agg(
        count_if("sent").alias("messages"),
        sum_or_zero("copies").alias("bronze_rows"),
        count_if(col("copies") == 0).alias("missing"),
        count_if(col("copies") > 1).alias("repeated"),
        count_if("altered").alias("altered"),
    ).withColumn("passed", col("missing") + col("repeated") + col("altered") == 0)


def filter_to_offsets(df: DataFrame, last_offsets: DataFrame) -> DataFrame:
    """Keep the rows at or below their Kafka partition's `last_offset` in `last_offsets`."""
    joined = join_dimension(df, last_offsets, "kafka_partition", how="inner")
    return joined.where(col("kafka_offset") <= col("last_offset")).drop("last_offset")


def compare_by_key(
    bronze: DataFrame, silver: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Report whether each id is in both cleaned Bronze and stored Silver with the same content."""

    def pack_fields(df: DataFrame, alias: str) -> DataFrame:
        return df.select("transaction_id", struct(*COMPARED_FIELDS).alias(alias))

    expected = col("expected")
    actual = col("actual")
    match_status = (
        when(actual.isNull(), "only_bronze")
        .when(expected.isNull(), "only_silver")
        .when(expected == actual, "equal")
        .otherwise("different")
    )
    cleaned = pack_fields(to_silver(bronze, rules), "expected")
    return cleaned.join(pack_fields(silver, "actual"), "transaction_id", "full").select(
        "transaction_id",
        match_status.alias("verdict"),
        expected["amount"].alias("bronze_amount"),
        actual["amount"].alias("silver_amount"),
    )


def diff_silver_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two Silver snapshots, returning each payment's latest version and its `change` type.

    The type is `added`, `removed`, `unchanged`, or `replaced` if the log position has changed.
    """

    def pack_fields(df: DataFrame, alias: str) -> DataFrame:
        return df.select("transaction_id", struct(*PAYMENT.names).alias(alias))

    old, new = col("old"), col("new")
    same_position = struct(*(old[n] for n in POSITION)) == struct(
        *(new[n] for n in POSITION)
    )
    change = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(same_position, "unchanged")
    )
    return (
        pack_fields(before, "old")
        .join(pack_fields(after, "new"), "transaction_id", "full")
        .select(
            coalesce(new, old).alias("payment"),
            change.otherwise("replaced").alias("change"),
        )
        .select("payment.*", "change")
    )


def quality_report(
    bronze: DataFrame,
    silver: DataFrame,
    quarantine: DataFrame,
    merchant_metrics: DataFrame,
    daily_summary: DataFrame,
    watermark_delay: timedelta = WATERMARK_DELAY,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Run six data quality checks across all layers, as `(check_name, expected, actual, passed)`.

    Gold is compared on closed windows only, so a shortfall means rows were dropped as late data.
    """
    watermarked = silver.select(
        "kafka_timestamp",
        final_watermark(silver, watermark_delay).alias("closed_until"),
    )
    closed_conditions = {
        name: shift_timestamp(floor_timestamp("kafka_timestamp", size), size)
        <= col("closed_until")
        for name, size in {
            "in_closed_windows": METRIC_WINDOW,
            "in_closed_days": DAY,
        }.items()
    }
    counts = _combine_aggregates(
        _count_bronze_rows_and_ids(bronze, rules),
        _count_rows(bronze.select(*POSITION).distinct(), "positions"),
        _count_rows(quarantine, "quarantine_rows"),
        watermarked.agg(
            count("*").alias("silver_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in closed_conditions.items()
            ),
        ),
        merchant_metrics.agg(
            sum_or_zero("transaction_count").alias("in_merchant_metrics")
        ),
        daily_summary.agg(sum_or_zero("transaction_count").alias("in_daily_summary")),
    )
    checks = counts.selectExpr("""stack(6,
            'positions_unique',       positions,                      bronze_rows,
            'quarantine_complete',    invalid_rows,                   quarantine_rows,
            'silver_by_key',          valid_ids,                      silver_rows,
            'silver_by_count',        distinct_ids - quarantine_rows, silver_rows,
            'merchant_metrics_total', in_closed_windows,              in_merchant_metrics,
            'daily_summary_total',    in_closed_days,                 in_daily_summary
        ) AS (check_name, expected, actual)""")
    return checks.withColumn("passed", col("expected") == col("actual"))


def count_copies_by_position(messages: DataFrame, **layers: DataFrame) -> DataFrame:
    """Return the id and `<layer>_copies` counts of each log position in `messages` or any layer."""
    unioned = union_by_name(
        messages.select(*POSITION),
        *(
            df.select(*POSITION, "transaction_id", lit(name).alias("layer"))
            for name, df in layers.items()
        ),
    )
    return unioned.groupBy(*POSITION).agg(
        F.max("transaction_id").alias("transaction_id"),
        *(count_if(col("layer") == name).alias(f"{name}_copies") for name in layers),
    )


def summarize_id_outcomes(
    bronze: DataFrame, silver: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return each id's row count per layer, with its `resent` and `flagged_late` flags."""
    unioned = union_by_name(
        bronze.select("transaction_id", *POSITION, lit("bronze").alias("layer")),
        silver.select("transaction_id", "is_late", lit("silver").alias("layer")),
        quarantine.select("transaction_id", lit("quarantine").alias("layer")),
    )
    return unioned.groupBy("transaction_id").agg(
        *(
            count_if(col("layer") == layer).alias(f"{layer}_rows")
            for layer in ("bronze", "silver", "quarantine")
        ),
        has_multiple_log_positions().alias("resent"),
        bool_or("is_late").alias("flagged_late"),
    )


def compute_expected_outcomes(
    bronze: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Derive the expected `summarize_id_outcomes` from `bronze` in one pass, writing no layers."""
    valid = col("rejection_reason").isNull()
    silver_row = F.min(when(valid, struct(*ARRIVAL_ORDER, "is_late")))
    return (
        validate(bronze, rules)
        .groupBy("transaction_id")
        .agg(
            count("*").alias("bronze_rows"),
            silver_row.isNotNull().cast("long").alias("silver_rows"),
            count_if(~valid).alias("quarantine_rows"),
            has_multiple_log_positions().alias("resent"),
            silver_row["is_late"].alias("flagged_late"),
        )
    )


def score_ledger(ledger: DataFrame, id_outcomes: DataFrame) -> DataFrame:
    """Count the undelivered, detected and missed ids for each fault type in the ledger."""
    fault_type = col("event_type")
    is_delivered = zeroifnull("bronze_rows") > 0
    is_detected = (
        when(fault_type == "duplicate", col("resent") & (col("silver_rows") > 0))
        .when(fault_type == "late", col("flagged_late"))
        .when(fault_type == "corrupt", col("quarantine_rows") > 0)
    )
    return (
        ledger.groupBy("event_type", "transaction_id")
        .count()
        .join(id_outcomes, "transaction_id", "left")
        .groupBy("event_type")
        .agg(
            F.sum("count").alias("ledger_lines"),
            count("*").alias("injected"),
            count_if(~is_delivered).alias("undelivered"),
            count_if(is_delivered & is_detected).alias("detected"),
        )
        .withColumn("missed", col("injected") - col("undelivered") - col("detected"))
    )
