"""Data quality audits for Bronze: duplicates, invalid values and expected cleaning results."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    when,
)

from swipelake.functions.measures import sum_or_zero
from swipelake.functions.rules import DEFAULT_RULES, Rule, is_valid
from swipelake.operators.cleaning import to_quarantine
from swipelake.schemas import POSITION


def _audit_conditions(rules: Sequence[Rule]) -> dict[str, Column]:
    """Return the audit checks. Unlike validation rules, a row counts under every one it matches."""
    is_known_currency = is_valid(
        [rule for rule in rules if rule.reason == "invalid_currency"]
    )
    return {
        "missing_card": isnull("card_id"),
        "negative_amount": col("amount") < 0,
        "bad_currency": isnotnull("currency") & ~is_known_currency,
        "unparsed": isnull("transaction_id"),
    }


def audit_totals(bronze: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return one row of duplicate and finding counts. All null ids count as one id."""
    checks = _audit_conditions(rules)
    counts_by_id = bronze.groupBy("transaction_id").agg(
        count("*").alias("copies"),
        *(count_if(condition).alias(name) for name, condition in checks.items()),
    )
    copies = col("copies")
    return counts_by_id.agg(
        sum_or_zero(copies).alias("total_rows"),
        count("*").alias("distinct_ids"),
        count_if(copies > 1).alias("duplicated_ids"),
        sum_or_zero(copies - 1).alias("surplus_rows"),
        *(sum_or_zero(name).alias(name) for name in checks),
    )


def audit_findings(
    bronze: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return one row per record and finding, including the raw JSON."""
    checks = _audit_conditions(rules)
    flagged = bronze.where(reduce(or_, checks.values()))
    findings = array(*(when(condition, name) for name, condition in checks.items()))
    detail_cols = [*POSITION, "transaction_id", "amount", "currency", "raw_json"]
    return flagged.select(explode(findings).alias("finding"), *detail_cols).dropna(
        subset="finding"
    )


def duplicate_keys(bronze: DataFrame) -> DataFrame:
    """Return the transaction ids with more than one row. All null ids form one group."""
    counts = bronze.groupBy("transaction_id").agg(count("*").alias("delivery_count"))
    return counts.where(col("delivery_count") > 1)


def cleaning_funnel(
    bronze: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Count the rows that each cleaning stage would keep or remove."""
    valid_ids = bronze.select(when(is_valid(rules), col("transaction_id")).alias("id"))
    return valid_ids.agg(
        count("*").alias("bronze_rows"),
        (count("*") - count("id")).alias("rejected_rows"),
        count("id").alias("valid_rows"),
        count_distinct("id").alias("silver_rows"),
    ).withColumn("duplicates_removed", col("valid_rows") - col("silver_rows"))


def rejection_breakdown(
    bronze: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    rejected = to_quarantine(bronze, rules)
    return rejected.groupBy("rejection_reason").agg(count("*").alias("rejected_rows"))
