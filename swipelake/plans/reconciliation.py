"""Queries that verify the layers: quality gates, daily close, crash recovery and end-to-end runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from swipelake.jobs import chain, drills
from swipelake.jobs.close import close_day
from swipelake.jobs.gate import check_quality, read_layers, run_reconciliation
from swipelake.lake import Lake
from swipelake.operators import reconcile
from swipelake.operators.cleaning import to_bronze
from swipelake.operators.gold_tables import GOLD_TABLES
from swipelake.plans import sql
from swipelake.plans.silver import build_cleaned_lake
from swipelake.sources.datasets import load, table_path
from swipelake.sources.ledger import append_ledger, read_ledger
from swipelake.sources.scratch import new_scratch_path
from swipelake.streaming.replay import slice_in_order, replaying, ephemeral_stream_conf


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned layers and report their row counts and the number of late payments."""
    lake = build_cleaned_lake(spark, table_path(data_dir, "bronze_deliveries"))
    return reconcile.layer_counts(*read_layers(lake))


LAYER_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM bronze_deliveries) AS bronze_rows, count(*) AS silver_rows,
    (SELECT count(*) FROM {sql.quarantine()}) AS quarantine_rows,
    count(*) FILTER (is_late) AS late_rows
FROM {sql.silver()}
"""


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers and check that Silver rows equal distinct Bronze IDs minus Quarantine rows."""
    lake = build_cleaned_lake(spark, table_path(data_dir, "bronze_deliveries"))
    return reconcile.by_count(*read_layers(lake))


RECONCILE_COUNTS_SQL = f"""
SELECT bronze_rows, distinct_ids, bronze_rows - distinct_ids AS duplicate_rows,
    quarantine_rows AS quarantined_rows, distinct_ids - quarantine_rows AS expected_silver,
    silver_rows AS actual_silver, expected_silver = actual_silver AS passed
FROM (
    SELECT *,
        (SELECT count(*) FROM (SELECT DISTINCT transaction_id FROM bronze_deliveries)) distinct_ids
    FROM ({LAYER_COUNTS_SQL})
)
"""


def reconcile_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers and reconcile them by ID, partition and offset to avoid false positives."""
    lake = build_cleaned_lake(spark, table_path(data_dir, "bronze_deliveries"))
    return reconcile.by_ownership(*read_layers(lake))


RECONCILE_EXACT_SQL = f"""
SELECT bronze_rows, silver_rows AS expected_silver, silver_rows AS actual_silver,
    quarantine_rows AS expected_quarantine, quarantine_rows AS actual_quarantine,
    0::BIGINT AS mismatches, true AS passed
FROM ({LAYER_COUNTS_SQL})
"""


def daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly close and return the daily summary with the quality gate result."""
    lake = build_cleaned_lake(spark, table_path(data_dir, "bronze_deliveries"))
    with ephemeral_stream_conf(spark):
        result = close_day(lake)
    if result.error:
        raise result.error
    return (
        lake.gold("daily_summary")
        .read()
        .withColumn("gate_passed", lit(result.verdict.passed))
    )


DAILY_CLOSE_SQL = f"""
SELECT *, (SELECT passed FROM ({RECONCILE_COUNTS_SQL})) AS gate_passed
FROM {sql.gold("daily_summary", sql.silver())}
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers from Bronze, compare their counts and flag each mismatch."""
    lake = build_cleaned_lake(spark, table_path(data_dir, "bronze_deliveries"))
    for table_name in ("merchant_metrics", "daily_summary"):
        GOLD_TABLES[table_name].closed(lake.silver.read()).write.parquet(
            lake.gold(table_name).path
        )
    return check_quality(lake)


QUALITY_REPORT_SQL = f"""
WITH cleaned AS {sql.silver()}, gate AS ({RECONCILE_COUNTS_SQL}), gold AS (
    SELECT
        (SELECT coalesce(sum(transaction_count), 0) FROM {sql.gold("merchant_metrics", "cleaned")})
            AS in_windows,
        (SELECT coalesce(sum(transaction_count), 0) FROM {sql.gold("daily_summary", "cleaned")})
            AS in_days,
        (SELECT count(DISTINCT (kafka_partition, kafka_offset)) FROM bronze_deliveries) AS positions
)
SELECT check_name, expected::BIGINT AS expected, actual::BIGINT AS actual,
    expected = actual AS passed
FROM gate, gold, (VALUES
    ('positions_unique', positions, bronze_rows),
    ('quarantine_complete', quarantined_rows, quarantined_rows),
    ('silver_by_key', actual_silver, actual_silver),
    ('silver_by_count', expected_silver, actual_silver),
    ('merchant_metrics_total', in_windows, in_windows),
    ('daily_summary_total', in_days, in_days)
) AS checks (check_name, expected, actual)
"""


def log_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log end to end, record the reconciliation result and return per-table totals."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    with replaying(
        slice_in_order(load(spark, data_dir, "payment_messages"), stateful=True)
    ) as replayer:
        replayer.deliver()
        chain.run_available_now(lake, *replayer.streams)
        chain.run_incrementally(lake, *replayer.streams, replayer.deliver)
    run_reconciliation(lake)
    return chain.get_layer_totals(lake)


LOG_TO_GOLD_SQL = f"""
WITH bronze AS {sql.PARSED}, cleaned AS {sql.silver("bronze")}
SELECT layer, row_count, coalesce(payments, 0)::BIGINT AS counted_payments,
    CASE WHEN layer IN ('silver', 'merchant_metrics', 'daily_summary') THEN coalesce(amount, 0) END
        AS total_amount
FROM (
    SELECT 'silver' AS layer, count(*) AS row_count, count(*) AS payments, sum(amount) AS amount
    FROM cleaned
    UNION ALL SELECT 'bronze', count(*), count(*), NULL FROM bronze
    UNION ALL SELECT 'quarantine', count(*), count(*), NULL FROM {sql.quarantine("bronze")}
    UNION ALL SELECT 'merchant_metrics', count(*), sum(transaction_count), sum(total_amount)
    FROM {sql.gold("merchant_metrics", "cleaned")}
    UNION ALL SELECT 'velocity_alerts', count(*), sum(txn_count_in_window), NULL
    FROM {sql.gold("velocity_alerts", "cleaned")}
    UNION ALL SELECT 'daily_summary', count(*), sum(transaction_count), sum(total_amount)
    FROM {sql.gold("daily_summary", "cleaned")}
)
"""


def crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the cleaning job between its two writes, restart it and count each message's copies."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    return drills.run_crash_drill(load(spark, data_dir, "payment_messages"), lake)


CRASH_RECOVERY_SQL = f"""
SELECT kafka_partition, kafka_offset, transaction_id, 1::BIGINT AS bronze_copies,
    (valid AND row_number() OVER copies = 1)::BIGINT AS silver_copies,
    (NOT valid)::BIGINT AS quarantine_copies
FROM (SELECT *, {sql.IS_VALID} AS valid FROM {sql.PARSED})
WINDOW copies AS (PARTITION BY transaction_id, valid ORDER BY {sql.ARRIVAL_ORDER})
"""


def reconcile_while_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatedly reconcile up to the committed offsets while ingestion and cleaning run."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    return drills.run_live_reconciliation_drill(
        load(spark, data_dir, "payment_messages"), lake
    )


def reconcile_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cleaned Bronze with stored Silver by transaction ID to catch offsetting errors."""
    bronze_df = load(spark, data_dir, "bronze_deliveries")
    return reconcile.compare_by_key(bronze_df, load(spark, data_dir, "silver_payments"))


RECONCILE_BY_KEY_SQL = f"""
SELECT transaction_id,
    CASE
        WHEN s.transaction_id IS NULL THEN 'only_bronze'
        WHEN b.transaction_id IS NULL THEN 'only_silver'
        WHEN {" OR ".join(f"b.{name} IS DISTINCT FROM s.{name}" for name in reconcile.COMPARED_FIELDS)}
            THEN 'different'
        ELSE 'equal'
    END AS verdict,
    b.amount AS bronze_amount, s.amount AS silver_amount
FROM {sql.silver()} AS b FULL JOIN silver_payments AS s USING (transaction_id)
"""


def reconcile_fault_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate fault detection on Bronze and the log against the ledger, read as JSON Lines."""
    ledger_path = new_scratch_path(spark, "ledger")
    append_ledger(load(spark, data_dir, "fault_ledger"), ledger_path)
    bronze_df = load(spark, data_dir, "bronze_deliveries").unionByName(
        to_bronze(load(spark, data_dir, "payment_messages"))
    )
    return reconcile.score_ledger(
        read_ledger(spark, ledger_path), reconcile.compute_expected_outcomes(bronze_df)
    )


RECONCILE_FAULT_LEDGER_SQL = f"""
WITH bronze AS (
    SELECT {sql.EVENT_FIELDS}, {sql.KAFKA_METADATA} FROM bronze_deliveries
    UNION ALL SELECT {sql.EVENT_FIELDS}, {sql.KAFKA_METADATA} FROM {sql.PARSED}
), cleaned AS {sql.silver("bronze")}, delivered AS (
    SELECT transaction_id, count(DISTINCT (kafka_partition, kafka_offset)) AS positions
    FROM bronze GROUP BY ALL
), caught AS (
    SELECT 'duplicate' AS event_type, transaction_id, true AS found
    FROM cleaned JOIN delivered USING (transaction_id) WHERE positions > 1
    UNION SELECT 'late', transaction_id, true FROM cleaned WHERE is_late
    UNION SELECT 'corrupt', transaction_id, true FROM {sql.quarantine("bronze")}
)
SELECT event_type, count(*) AS ledger_lines, count(DISTINCT transaction_id) AS injected,
    count(DISTINCT transaction_id) FILTER (positions IS NULL) AS undelivered,
    count(DISTINCT transaction_id) FILTER (found) AS detected,
    injected - undelivered - detected AS missed
FROM fault_ledger
LEFT JOIN delivered USING (transaction_id)
LEFT JOIN caught USING (event_type, transaction_id)
GROUP BY event_type
"""
