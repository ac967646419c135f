"""Analytical queries over the Silver layer."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import revenue, summaries
from swipelake.plans import sql
from swipelake.sources.datasets import load


def merchant_metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up merchant metrics hourly and daily by category, weighting rates by payment count."""
    payments = load(spark, data_dir, "silver_payments")
    return summaries.category_rollup(payments, load(spark, data_dir, "merchants"))


MERCHANT_METRICS_ROLLUP_SQL = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain, {sql.floor_timestamp("kafka_timestamp", seconds)} AS period_start, category,
        {sql.MEASURES}, count(DISTINCT merchant_id) AS active_merchants,
        max(in_window) AS peak_window_count
    FROM (
        SELECT *, count(*) OVER (PARTITION BY merchant_id, {sql.floor_timestamp("kafka_timestamp", 300)})
            AS in_window
        FROM silver_payments LEFT JOIN merchants USING (merchant_id)
    )
    GROUP BY period_start, category
    """ for grain, seconds in (("hour", 3600), ("day", 86400)))


def daily_summary_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube over day, country and channel, with exact distinct card counts."""
    return summaries.subtotals(load(spark, data_dir, "silver_payments"))


DAILY_SUMMARY_SUBTOTALS_SQL = f"""
SELECT grouping(payment_date) = 0 AS by_date, grouping(country) = 0 AS by_country,
    grouping(channel) = 0 AS by_channel, payment_date, country, channel, {sql.MEASURES},
    count(DISTINCT card_id) AS distinct_cards
FROM (SELECT *, {sql.utc_date()} AS payment_date FROM silver_payments)
GROUP BY CUBE (payment_date, country, channel) HAVING count(*) > 0
"""


def top_merchants_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten merchants by payment count, with daily share and prior-day count."""
    return summaries.top_merchants(load(spark, data_dir, "silver_payments"))


TOP_MERCHANTS_DAILY_SQL = f"""
WITH days AS (
    SELECT {sql.utc_date()} AS payment_date, merchant_id, count(*) AS payments,
        sum(amount) AS total_amount
    FROM silver_payments GROUP BY ALL
)
SELECT payment_date,
    (row_number() OVER (PARTITION BY payment_date ORDER BY payments DESC, merchant_id))::INT place,
    merchant_id, payments AS transaction_count, total_amount,
    payments / sum(payments) OVER (PARTITION BY payment_date) AS share_of_day,
    coalesce((
        SELECT payments FROM days AS earlier
        WHERE earlier.merchant_id = days.merchant_id
            AND earlier.payment_date + 1 = days.payment_date
    ), 0) AS previous_day_count
FROM days QUALIFY place <= 10
"""


def merchant_approval_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages: windows with an approval rate below half the merchant's 7-day baseline."""
    return summaries.approval_drops(load(spark, data_dir, "silver_payments"))


MERCHANT_APPROVAL_DROPS_SQL = f"""
WITH windows AS (
    SELECT {sql.floor_timestamp("kafka_timestamp", 300)} AS window_start, merchant_id, count(*) AS payments,
        count(*) FILTER (status = 'APPROVED') AS approved
    FROM silver_payments GROUP BY ALL
)
SELECT window_start, merchant_id, payments AS transaction_count,
    approved / payments AS approval_rate, (sum(payments) OVER week)::BIGINT AS baseline_count,
    sum(approved) OVER week / baseline_count AS baseline_rate
FROM windows
WINDOW week AS (
    PARTITION BY merchant_id ORDER BY epoch(window_start)
    RANGE BETWEEN 7 * 86400 PRECEDING AND 1 PRECEDING
)
QUALIFY payments >= 5 AND baseline_count >= 5
    AND 2 * approved * baseline_count < payments * sum(approved) OVER week
"""


def event_time_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate daily totals by event time, alongside the published totals by broker time."""
    return summaries.restate_by_event_time(load(spark, data_dir, "silver_payments"))


EVENT_TIME_RESTATEMENT_SQL = f"""
WITH dated AS (
    SELECT amount, {sql.utc_date()} AS broker_day,
        coalesce({sql.utc_date(sql.EVENT_AT)}, broker_day) AS event_day
    FROM silver_payments
), dates AS (SELECT broker_day AS payment_date FROM dated UNION SELECT event_day FROM dated)
SELECT payment_date, count(*) FILTER (broker_day = payment_date) AS broker_count,
    coalesce(sum(amount) FILTER (broker_day = payment_date), 0) AS broker_amount,
    count(*) FILTER (event_day = payment_date) AS event_count,
    coalesce(sum(amount) FILTER (event_day = payment_date), 0) AS event_amount,
    count(*) FILTER (broker_day <> payment_date) AS moved_in,
    count(*) FILTER (event_day <> payment_date) AS moved_out
FROM dates JOIN dated ON payment_date IN (broker_day, event_day)
GROUP BY ALL
"""


def merchant_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each merchant's daily statement of sales, chargebacks and running balance."""
    table_names = ("silver_payments", "disputes", "dispute_outcomes")
    return revenue.settlement(*(load(spark, data_dir, name) for name in table_names))


MERCHANT_SETTLEMENT_SQL = f"""
WITH sales AS (SELECT * FROM silver_payments WHERE status = 'APPROVED'), entries AS (
    SELECT merchant_id, kafka_timestamp AS booked_at, amount AS sale, NULL AS chargeback FROM sales
    UNION ALL
    SELECT merchant_id, min(greatest(decided_at, reported_at, kafka_timestamp)), NULL, amount
    FROM sales JOIN disputes USING (transaction_id) JOIN dispute_outcomes USING (dispute_id)
    WHERE outcome = 'upheld'
    GROUP BY transaction_id, merchant_id, amount
)
SELECT *, round(sum(sales_amount - chargeback_amount) OVER (
    PARTITION BY merchant_id ORDER BY settlement_date
), 2) AS balance
FROM (
    SELECT merchant_id, {sql.utc_date("booked_at")} AS settlement_date, count(sale) AS sales,
        coalesce(sum(sale), 0) AS sales_amount, count(chargeback) AS chargebacks,
        coalesce(sum(chargeback), 0) AS chargeback_amount
    FROM entries GROUP BY ALL
)
"""


def decline_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's share of declines followed by a same-card approval in ten minutes."""
    return revenue.decline_recovery(load(spark, data_dir, "silver_payments"))


DECLINE_RECOVERY_SQL = """
SELECT merchant_id, count(*) AS declines, count(*) FILTER (made_good) AS recovered,
    recovered / declines AS recovery_rate,
    coalesce(sum(amount) FILTER (NOT made_good), 0) AS lost_amount
FROM (
    SELECT *, count(*) FILTER (status = 'APPROVED') OVER (
        PARTITION BY card_id, merchant_id ORDER BY epoch_us(kafka_timestamp)
        RANGE BETWEEN CURRENT ROW AND 600000000 FOLLOWING
    ) > 0 AS made_good
    FROM silver_payments
)
WHERE status = 'DECLINED' GROUP BY merchant_id
"""
