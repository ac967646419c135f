"""Fraud investigation queries: velocity, payment patterns, disputes and graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import (
    backtests,
    disputes,
    networks,
    patterns,
    trailing,
    velocity,
)
from swipelake.operators.skew import HotKeys, join_dimension
from swipelake.plans import sql
from swipelake.sources.datasets import load
from swipelake.sources.scratch import new_scratch_path
from swipelake.sources.tables import Table
from swipelake.streaming.claims import CLAIM_MATCH, start_claim_matching
from swipelake.streaming.replay import (
    compute_slice_boundaries,
    replay,
    assign_slices,
    state_store_conf_for,
)

_ALERTED_SQL = f"""(
    SELECT payment.*, window_start
    FROM silver_payments AS payment JOIN {sql.velocity_alerts()} AS alert
        ON payment.card_id = alert.card_id
        AND kafka_timestamp >= window_start AND kafka_timestamp < window_end
)"""
_FRAUD_CARDS_SQL = """(
    SELECT DISTINCT card_id FROM silver_payments JOIN disputes USING (transaction_id)
    WHERE reason = 'fraud'
)"""


def velocity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each card's overlapping alerts into one episode per burst of payments."""
    return velocity.velocity_episodes(load(spark, data_dir, "silver_payments"))


VELOCITY_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(window_start > lag(window_end) OVER by_start, true) AS opens
    FROM {sql.velocity_alerts()} WINDOW by_start AS (PARTITION BY card_id ORDER BY window_start)
), episodes AS (
    SELECT card_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
        count(*) AS alert_count, max(txn_count_in_window) AS peak_count
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY card_id ORDER BY window_start) n FROM marked)
    GROUP BY card_id, n
)
SELECT episodes.*, count(*) AS payment_count, sum(amount) AS total_amount
FROM episodes JOIN silver_payments USING (card_id)
WHERE kafka_timestamp >= episode_start AND kafka_timestamp < episode_end
GROUP BY ALL
"""


def alert_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments in velocity alert windows, enriched with merchant category."""
    id_cols = ("transaction_id", "card_id", "merchant_id")
    detail_cols = ("amount", "status", "kafka_timestamp")
    payments = load(spark, data_dir, "silver_payments").select(*id_cols, *detail_cols)
    categories_df = load(spark, data_dir, "merchants").select("merchant_id", "category")
    alerted_df = join_dimension(
        velocity.alerted_payments(payments), categories_df, "merchant_id"
    )
    return alerted_df.select(
        *id_cols, "category", *detail_cols, "alert_count", "first_window_start"
    )


ALERT_PAYMENTS_SQL = f"""
SELECT transaction_id, card_id, merchant_id, category, amount, status, kafka_timestamp,
    count(*) AS alert_count, min(window_start) AS first_window_start
FROM {_ALERTED_SQL} LEFT JOIN merchants USING (merchant_id)
GROUP BY ALL
"""


def trailing_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trailing five-minute and 24-hour card velocity metrics for each payment."""
    payments = load(spark, data_dir, "silver_payments")
    projected_df = payments.select(
        "transaction_id", "card_id", "amount", "kafka_timestamp"
    )
    return trailing.trailing_velocity(projected_df).drop("amount", "kafka_timestamp")


TRAILING_VELOCITY_SQL = """
SELECT transaction_id, card_id,
    count(*) OVER (card RANGE 299999999 PRECEDING) AS count_5m,
    count(*) OVER (card RANGE 86399999999 PRECEDING) AS count_24h,
    sum(amount) OVER (card RANGE 86399999999 PRECEDING) AS amount_24h,
    (micros - max(micros) OVER (card RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 1e6
        AS seconds_since_previous
FROM (SELECT *, epoch_us(kafka_timestamp) AS micros FROM silver_payments)
WINDOW card AS (PARTITION BY card_id ORDER BY micros)
"""


def velocity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest velocity thresholds from 3 to 10 against reported fraud."""
    payments = load(spark, data_dir, "silver_payments")
    return backtests.threshold_sweep(payments, load(spark, data_dir, "disputes"))


VELOCITY_THRESHOLD_SWEEP_SQL = f"""
WITH frauds AS {_FRAUD_CARDS_SQL}
SELECT min_count::INT AS min_count, count(card_id) AS alerts,
    count(DISTINCT card_id) AS alerted_cards,
    count(DISTINCT frauds.card_id) AS fraud_cards_alerted,
    fraud_cards_alerted / nullif(alerted_cards, 0) AS card_precision,
    fraud_cards_alerted / nullif((SELECT count(*) FROM frauds), 0) AS card_recall
FROM range(3, 11) AS thresholds (min_count)
LEFT JOIN {sql.velocity_alerts(min_count=3)} ON txn_count_in_window >= min_count
LEFT JOIN frauds USING (card_id)
GROUP BY min_count
"""


def card_block_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest blocking alerted cards, comparing fraud prevented with legitimate sales lost."""
    payments = load(spark, data_dir, "silver_payments")
    return backtests.card_blocks(payments, load(spark, data_dir, "disputes"))


CARD_BLOCK_BACKTEST_SQL = f"""
WITH sales AS (
    SELECT amount, {sql.seconds_between("alerted_at", "kafka_timestamp")} AS elapsed,
        (transaction_id IN (SELECT transaction_id FROM disputes WHERE reason = 'fraud')) IS TRUE
            AS fraud
    FROM silver_payments
    JOIN (SELECT card_id, min(window_end) AS alerted_at FROM {sql.velocity_alerts()} GROUP BY ALL)
        USING (card_id)
    WHERE status = 'APPROVED'
)
SELECT reaction_minutes, count(*) FILTER (fraud) AS fraud_stopped,
    coalesce(sum(amount) FILTER (fraud), 0) AS fraud_amount,
    count(*) FILTER (NOT fraud) AS honest_refused,
    coalesce(sum(amount) FILTER (NOT fraud), 0) AS honest_amount
FROM (SELECT unnest([0, 10, 60, 360]) AS reaction_minutes)
LEFT JOIN sales ON elapsed >= 60 * reaction_minutes AND elapsed < 60 * reaction_minutes + 86400
GROUP BY ALL
"""


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges within one minute caused by retries with a new transaction ID."""
    return patterns.double_charges(load(spark, data_dir, "silver_payments"))


DOUBLE_CHARGES_SQL = f"""
SELECT transaction_id, lag(transaction_id) OVER same AS previous_transaction_id, card_id,
    merchant_id, amount,
    {sql.seconds_between("lag(kafka_timestamp) OVER same", "kafka_timestamp")} AS gap_seconds
FROM silver_payments WHERE status = 'APPROVED'
WINDOW same AS (PARTITION BY card_id, merchant_id, amount ORDER BY kafka_timestamp, transaction_id)
QUALIFY gap_seconds <= 60
"""


def country_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect impossible travel: card-present use of one card in two countries within an hour."""
    return patterns.country_hops(load(spark, data_dir, "silver_payments"))


COUNTRY_HOPS_SQL = f"""
SELECT transaction_id, card_id, country, lag(transaction_id) OVER card AS previous_transaction_id,
    lag(country) OVER card AS previous_country,
    {sql.seconds_between("lag(kafka_timestamp) OVER card", "kafka_timestamp")} AS gap_seconds
FROM (SELECT * REPLACE (upper(country) AS country) FROM silver_payments)
WHERE channel IN ('POS', 'ATM') AND country <> ''
WINDOW card AS (PARTITION BY card_id ORDER BY kafka_timestamp, transaction_id)
QUALIFY country <> previous_country AND gap_seconds <= 3600
"""


def merchant_dispute_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's dispute rate and fraud totals."""
    input_dfs = (
        load(spark, data_dir, name)
        for name in ("silver_payments", "disputes", "merchants")
    )
    return disputes.dispute_rates(*input_dfs)


MERCHANT_DISPUTE_RATES_SQL = """
SELECT merchant_id, category, count(*) AS payments, count(*) FILTER (claimed) AS disputed,
    count(*) FILTER (fraud) AS fraud_payments,
    coalesce(sum(amount) FILTER (fraud), 0) AS fraud_amount, disputed / payments AS dispute_rate
FROM (
    SELECT *, transaction_id IN (SELECT transaction_id FROM disputes) AS claimed,
        transaction_id IN (SELECT transaction_id FROM disputes WHERE reason = 'fraud') AS fraud
    FROM silver_payments LEFT JOIN merchants USING (merchant_id)
)
GROUP BY merchant_id, category
"""


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score merchants by how many cards had their first fraud within a week after paying there."""
    payments = load(spark, data_dir, "silver_payments")
    return disputes.compromise_points(payments, load(spark, data_dir, "disputes"))


COMPROMISED_MERCHANTS_SQL = """
WITH first_frauds AS (
    SELECT card_id, min(kafka_timestamp) AS fraud_at
    FROM silver_payments JOIN disputes USING (transaction_id) WHERE reason = 'fraud' GROUP BY ALL
), counts AS (
    SELECT merchant_id, count(DISTINCT card_id) AS cards,
        count(DISTINCT card_id) FILTER (
            kafka_timestamp < fraud_at AND fraud_at <= kafka_timestamp + to_hours(7 * 24)
        ) AS defrauded_cards
    FROM silver_payments LEFT JOIN first_frauds USING (card_id) GROUP BY ALL
)
SELECT *, cards * (sum(defrauded_cards) OVER () / sum(cards) OVER ()) AS expected_cards,
    (defrauded_cards - expected_cards)
        / nullif(sqrt(expected_cards * (1 - expected_cards / cards)), 0) AS z_score
FROM counts
"""


def claim_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure dispute reporting delays to choose how long the join retains payments in state."""
    payments = load(spark, data_dir, "silver_payments")
    return disputes.claim_delays(payments, load(spark, data_dir, "disputes"))


CLAIM_DELAYS_SQL = f"""
WITH disputed AS (
    SELECT amount, min({sql.seconds_between("kafka_timestamp", "reported_at")})
        FILTER (reported_at >= kafka_timestamp) / 86400 AS waited
    FROM silver_payments JOIN disputes USING (transaction_id) GROUP BY transaction_id, amount
)
SELECT period_days, count(*) FILTER (waited <= period_days) AS covered,
    count(*) FILTER (waited > period_days) AS missed,
    coalesce(sum(amount) FILTER (waited > period_days), 0) AS missed_amount,
    count(amount) - count(waited) AS predated
FROM (SELECT unnest([1, 3, 7, 14, 30, 60]) AS period_days) LEFT JOIN disputed ON true
GROUP BY ALL
"""


def dispute_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match disputes to payments within 14 days using a stream-stream join.

    Both streams are replayed with the same slice boundaries so that they advance together.
    """
    matches_table = Table(spark, new_scratch_path(spark, "matches"), CLAIM_MATCH)
    payments = load(spark, data_dir, "silver_payments").select(
        *disputes.MATCHED_PAYMENT
    )
    disputes_df = load(spark, data_dir, "disputes")
    timestamps_df = payments.select("kafka_timestamp").union(
        disputes_df.select("reported_at")
    )
    boundaries = compute_slice_boundaries(
        timestamps_df, "kafka_timestamp", stateful=True
    )
    replay_dfs = (
        assign_slices(payments, "kafka_timestamp", boundaries),
        assign_slices(disputes_df, "reported_at", boundaries),
    )
    hot_keys = HotKeys.find(
        disputes_df.dropna(subset="transaction_id"), "transaction_id"
    )
    with state_store_conf_for(payments):
        replay(start_claim_matching, *replay_dfs, table=matches_table, flooded=hot_keys)
    return matches_table.read()


DISPUTE_MATCH_STREAM_SQL = """
SELECT DISTINCT dispute_id, transaction_id, card_id, merchant_id, amount, kafka_timestamp,
    reported_at, reason
FROM disputes JOIN silver_payments USING (transaction_id)
WHERE reported_at BETWEEN kafka_timestamp AND kafka_timestamp + to_hours(14 * 24)
"""


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fraud rings as connected components of the card-merchant graph of alerted payments."""
    return networks.fraud_rings(load(spark, data_dir, "silver_payments"))


FRAUD_RINGS_SQL = f"""
WITH RECURSIVE links AS (SELECT DISTINCT card_id, merchant_id FROM {_ALERTED_SQL}),
neighbours AS (
    SELECT DISTINCT one.card_id, other.card_id AS neighbour
    FROM links AS one JOIN links AS other USING (merchant_id)
), reachable (card_id, reached) AS (
    SELECT card_id, card_id FROM links
    UNION
    SELECT reachable.card_id, neighbour
    FROM reachable JOIN neighbours ON reached = neighbours.card_id
), members AS (SELECT card_id, min(reached) AS ring_id FROM reachable GROUP BY card_id),
rings AS (
    SELECT ring_id, count(DISTINCT card_id) AS ring_cards,
        count(DISTINCT merchant_id) AS ring_merchants
    FROM members JOIN links USING (card_id) GROUP BY ring_id
)
SELECT * FROM members JOIN rings USING (ring_id)
"""


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cards and merchants for review with personalized PageRank seeded by reported fraud."""
    payments = load(spark, data_dir, "silver_payments")
    return networks.propagate_risk(payments, load(spark, data_dir, "disputes"))


FRAUD_RISK_PROPAGATION_SQL = f"""
WITH RECURSIVE frauds AS {_FRAUD_CARDS_SQL}, arcs AS (
    SELECT *, count(*) OVER (PARTITION BY origin) AS neighbours
    FROM (
        SELECT ['card', card_id] AS origin, ['merchant', merchant_id] AS node FROM silver_payments
        UNION SELECT ['merchant', merchant_id], ['card', card_id] FROM silver_payments
    )
), bases AS (
    SELECT DISTINCT node, if(card_id IS NULL, 0, 1 / (SELECT count(*) FROM frauds)) AS base
    FROM arcs LEFT JOIN frauds ON node = ['card', card_id]
), risks (step, holder, risk) AS (
    SELECT 0, node, base FROM bases
    UNION ALL
    SELECT step + 1, node, 0.15 * base + 0.85 * sum(risk / neighbours)
    FROM risks JOIN arcs ON holder = origin JOIN bases USING (node)
    WHERE step < 10 GROUP BY step, node, base
)
SELECT holder[1] AS node_type, holder[2] AS node_id, risk FROM risks WHERE step = 10
"""
