"""Queries that reprocess a populated lake after its validation rules change."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from swipelake.functions.rules import payment_rules
from swipelake.jobs.gate import run_reconciliation
from swipelake.jobs.restate import diff_gold_table, restate_gold_table, read_restated
from swipelake.jobs.upkeep import reprocess_bronze
from swipelake.lake import Lake
from swipelake.operators.gold_tables import GOLD_TABLES
from swipelake.operators.reconcile import diff_silver_snapshots, union_by_name
from swipelake.plans import sql
from swipelake.plans.silver import build_cleaned_lake
from swipelake.schemas import ORIGIN
from swipelake.sources.datasets import table_path

NEW_CURRENCIES = ("INR", "USD", "AED")
NEW_RULES = payment_rules(NEW_CURRENCIES, currency_required=True)

_NEW_SILVER_SQL = f"""(
    SELECT * FROM bronze_deliveries
    WHERE transaction_id IS NOT NULL AND card_id IS NOT NULL AND merchant_id IS NOT NULL
        AND amount > 0 AND currency IN {NEW_CURRENCIES}
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {sql.ARRIVAL_ORDER}) = 1
)"""


def rule_change_reclean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess Bronze with new currency rules and diff Silver before and after the change."""
    lake = build_cleaned_lake(spark, table_path(data_dir, "bronze_deliveries"))
    _require_reconciled(lake)
    old_silver_df = lake.silver.read()
    lake = replace(lake, rules=NEW_RULES)
    reprocess_bronze(lake)
    _require_reconciled(lake)
    return diff_silver_snapshots(old_silver_df, lake.silver.read()).select(
        "transaction_id",
        "change",
        "card_id",
        "merchant_id",
        "amount",
        "currency",
        *ORIGIN.names,
    )


RULE_CHANGE_RECLEAN_SQL = f"""
WITH was AS {sql.silver()}, now AS {_NEW_SILVER_SQL}
SELECT transaction_id, change, card_id, merchant_id, amount, currency, {sql.KAFKA_METADATA}
FROM (
    SELECT now.*, CASE
        WHEN was.transaction_id IS NULL THEN 'added'
        WHEN was.kafka_partition = now.kafka_partition AND was.kafka_offset = now.kafka_offset
            THEN 'unchanged'
        ELSE 'replaced' END AS change
    FROM now LEFT JOIN was ON was.transaction_id = now.transaction_id
    UNION ALL BY NAME
    SELECT *, 'removed' AS change FROM was ANTI JOIN now USING (transaction_id)
)
"""


def gold_rebuild_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate all Gold tables after new rules add and remove Silver rows, and return the diff."""
    lake = build_cleaned_lake(spark, table_path(data_dir, "bronze_deliveries"))
    for table_name, spec in GOLD_TABLES.items():
        spec.compute(lake.silver.read()).write.parquet(lake.gold(table_name).path)
    lake = replace(lake, rules=NEW_RULES)
    reprocess_bronze(lake)

    def restate_and_diff(table_name: str) -> DataFrame:
        restate_gold_table(lake.silver.read(), lake, table_name, open_windows=True)
        spec = GOLD_TABLES[table_name]
        restated_df = read_restated(lake, table_name)
        return diff_gold_table(
            lake.gold(table_name).read(), restated_df, table_name
        ).select(
            lit(table_name).alias("gold_table"),
            F.col("key")[spec.start].alias("window_start"),
            *(f"key.{group_col}" for group_col in spec.groups),
            "change",
            *(
                zeroifnull(F.col(v)[spec.count]).alias(f"{v}_count")
                for v in ("old", "new")
            ),
            *(
                f"new.{col}"
                for col in ("total_amount", "approval_rate")
                if col in restated_df.columns
            ),
        )

    key_cols = (
        "gold_table",
        "window_start",
        "merchant_id",
        "card_id",
        "country",
        "channel",
    )
    metric_cols = ("old_count", "new_count", "total_amount", "approval_rate")
    return union_by_name(*map(restate_and_diff, GOLD_TABLES)).select(
        *key_cols, "change", *metric_cols
    )


def _all_gold_sql(payments: str) -> str:
    return f"""(
        SELECT 'merchant_metrics' AS gold_table, * FROM {sql.merchant_metrics(payments)}
        UNION ALL BY NAME
        SELECT 'velocity_alerts' AS gold_table, *, txn_count_in_window AS transaction_count
        FROM {sql.velocity_alerts(payments)}
        UNION ALL BY NAME
        SELECT 'daily_summary' AS gold_table, *, day_start AS window_start
        FROM {sql.daily_summary(payments)}
    )"""


GOLD_REBUILD_CORRECTIONS_SQL = f"""
WITH was AS {sql.silver()}, now AS {_NEW_SILVER_SQL}, versions AS (
    SELECT gold_table, window_start, merchant_id, card_id, country, channel,
        any_value(figures) FILTER (NOT is_new) AS a, any_value(figures) FILTER (is_new) AS b
    FROM (
        SELECT *, {{n: transaction_count, amount: total_amount, rate: approval_rate}} AS figures
        FROM (
            SELECT *, false AS is_new FROM {_all_gold_sql("was")}
            UNION ALL SELECT *, true FROM {_all_gold_sql("now")}
        )
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (a, b),
    CASE WHEN a IS NULL THEN 'added' WHEN b IS NULL THEN 'retracted'
        WHEN a.n <> b.n OR a.rate <> b.rate
            OR a.amount <> b.amount AND abs(a.amount - b.amount) > 0.005 THEN 'revised'
        ELSE 'unchanged' END AS change,
    coalesce(a.n, 0) AS old_count, coalesce(b.n, 0) AS new_count, b.amount AS total_amount,
    b.rate AS approval_rate
FROM versions
"""


def _require_reconciled(lake: Lake) -> None:
    result = run_reconciliation(lake, exact=True)
    if not result.passed:
        raise RuntimeError(f"the layers of {lake.root} do not add up: {result}")
