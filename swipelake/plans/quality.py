"""Queries that audit the quality of incoming data."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import audits, drift
from swipelake.plans import sql
from swipelake.schemas import EVENT
from swipelake.sources.datasets import load
from swipelake.sources.scratch import new_scratch_path
from swipelake.sources.tables import Table
from swipelake.streaming.monitors import REJECT_RATE, start_reject_rates
from swipelake.streaming.replay import slice_in_order, replay


def bronze_audit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates and each type of corrupt record in Bronze."""
    return audits.audit_totals(load(spark, data_dir, "bronze_deliveries"))


BRONZE_AUDIT_TOTALS_SQL = """
WITH ids AS (SELECT count(*) AS copies FROM bronze_deliveries GROUP BY transaction_id)
SELECT count(*) AS total_rows, (SELECT count(*) FROM ids) AS distinct_ids,
    (SELECT count(*) FROM ids WHERE copies > 1) AS duplicated_ids,
    count(*) - (SELECT count(*) FROM ids) AS surplus_rows,
    count(*) FILTER (card_id IS NULL) AS missing_card,
    count(*) FILTER (amount < 0) AS negative_amount,
    count(*) FILTER (currency <> 'INR') AS bad_currency,
    count(*) FILTER (transaction_id IS NULL) AS unparsed
FROM bronze_deliveries
"""


def bronze_audit_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List Bronze rows with a null card or transaction ID, negative amount or invalid currency."""
    return audits.audit_findings(load(spark, data_dir, "bronze_deliveries"))


BRONZE_AUDIT_FINDINGS_SQL = """
SELECT finding, kafka_partition, kafka_offset, transaction_id, amount, currency, raw_json
FROM (
    SELECT 'missing_card' AS finding, * FROM bronze_deliveries WHERE card_id IS NULL
    UNION ALL SELECT 'negative_amount', * FROM bronze_deliveries WHERE amount < 0
    UNION ALL SELECT 'bad_currency', * FROM bronze_deliveries WHERE currency <> 'INR'
    UNION ALL SELECT 'unparsed', * FROM bronze_deliveries WHERE transaction_id IS NULL
)
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transaction IDs that appear more than once in Bronze."""
    return audits.duplicate_keys(load(spark, data_dir, "bronze_deliveries"))


DUPLICATE_KEYS_SQL = """
SELECT transaction_id, count(*) AS delivery_count
FROM bronze_deliveries GROUP BY ALL HAVING count(*) > 1
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the cleaning pipeline and count the rows each stage would keep or remove."""
    return audits.cleaning_funnel(load(spark, data_dir, "bronze_deliveries"))


CLEANING_FUNNEL_SQL = f"""
SELECT count(*) AS bronze_rows, count(*) FILTER (NOT {sql.IS_VALID}) AS rejected_rows,
    count(*) FILTER ({sql.IS_VALID}) AS valid_rows,
    count(DISTINCT transaction_id) FILTER ({sql.IS_VALID}) AS silver_rows,
    valid_rows - silver_rows AS duplicates_removed
FROM bronze_deliveries
"""


def rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected Bronze rows for each reason."""
    return audits.rejection_breakdown(load(spark, data_dir, "bronze_deliveries"))


REJECTION_BREAKDOWN_SQL = f"""
SELECT rejection_reason, count(*) AS rejected_rows FROM {sql.quarantine()} GROUP BY ALL
"""


def reject_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the Bronze stream into hourly counts of rejected and late deliveries."""
    table = Table(spark, new_scratch_path(spark, "reject-rates"), REJECT_RATE)
    bronze_df = load(spark, data_dir, "bronze_deliveries").select(
        *EVENT.names, "kafka_timestamp"
    )
    replay(start_reject_rates, slice_in_order(bronze_df), table=table)
    return table.read()


REJECT_RATE_STREAM_SQL = f"""
SELECT {sql.floor_timestamp("kafka_timestamp", 3600)} AS hour_start, count(*) AS deliveries,
    count(*) FILTER (NOT {sql.IS_VALID}) AS rejected,
    count(*) FILTER ({sql.IS_VALID} AND {sql.DELAY_SECONDS} > 120) AS late,
    rejected / deliveries AS reject_rate
FROM bronze_deliveries
WHERE hour_start + INTERVAL 1 HOUR <= {sql.final_watermark("bronze_deliveries")}
GROUP BY hour_start
"""


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every event field by day to detect upstream producer issues."""
    return drift.column_profile(load(spark, data_dir, "bronze_deliveries"))


BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT {sql.utc_date()} AS payment_date, '{name}' AS field_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count,
        count(*) FILTER ({name}::VARCHAR = '') AS empty_count,
        count(DISTINCT {name}) AS distinct_count
    FROM bronze_deliveries GROUP BY payment_date
    """ for name in EVENT.names)


def misspelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card and merchant IDs that differ from a more frequent ID only in case or padding."""
    return drift.misspelled_ids(load(spark, data_dir, "silver_payments"))


MISSPELLED_IDS_SQL = """
SELECT id_kind, spelling, count(*) AS payments, first(spelling) OVER alike AS usual_spelling,
    first(count(*)) OVER alike AS usual_payments
FROM (
    SELECT 'card' AS id_kind, card_id AS spelling FROM silver_payments
    UNION ALL SELECT 'merchant', merchant_id FROM silver_payments
)
GROUP BY id_kind, spelling
WINDOW alike AS (PARTITION BY id_kind, lower(trim(spelling, ' ')) ORDER BY count(*) DESC, spelling)
QUALIFY spelling <> usual_spelling
"""


def traffic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in Bronze's amount, channel and country distributions against Silver."""
    bronze_df = load(spark, data_dir, "bronze_deliveries")
    return drift.traffic_drift(bronze_df, load(spark, data_dir, "silver_payments"))


_CELLS_SQL = """
    unnest(['channel', 'country', 'status', 'schema_version', 'amount']) AS field_name,
    unnest(list_transform([channel, country, status, schema_version::VARCHAR, CASE
        WHEN amount < 10 THEN 'under 10' WHEN amount < 100 THEN 'under 100'
        WHEN amount < 1000 THEN 'under 1000' WHEN amount < 10000 THEN 'under 10000'
        WHEN amount < 100000 THEN 'under 100000' ELSE 'from 100000'
    END], lambda text: coalesce(text, '(missing)'))) AS content
"""
TRAFFIC_DRIFT_SQL = f"""
WITH usual AS (
    SELECT field_name, content, count(*) / (SELECT count(*) FROM silver_payments) AS usual_share
    FROM (SELECT {_CELLS_SQL} FROM silver_payments) GROUP BY field_name, content
), recent AS (
    SELECT payment_date, field_name, content, count(*) AS n,
        n / sum(n) OVER (PARTITION BY payment_date, field_name) AS day_share
    FROM (
        SELECT {sql.utc_date()} AS payment_date, {_CELLS_SQL}
        FROM bronze_deliveries WHERE {sql.IS_VALID}
    )
    GROUP BY payment_date, field_name, content
)
SELECT payment_date, field_name, sum(n)::BIGINT AS deliveries, sum(greatest(gain, 0)) AS shift,
    last(content ORDER BY gain, content) AS rising_value,
    coalesce(sum(n) FILTER (usual_share IS NULL), 0)::BIGINT AS unseen_count
FROM (
    SELECT *, day_share - coalesce(usual_share, 0) AS gain
    FROM recent LEFT JOIN usual USING (field_name, content)
)
GROUP BY ALL
"""
