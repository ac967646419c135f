"""Commands that run an audit or an analysis over a lake."""

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from swipelake.cli.common import (
    CommandGroup,
    output_result,
    lake_options,
    open_lake,
    option,
    output_options,
)
from swipelake.models import anomaly, segments
from swipelake.operators import (
    audits,
    backtests,
    disputes,
    drift,
    lateness,
    log_health,
    merchants,
    networks,
    patterns,
    resends,
    revenue,
    sketches,
    summaries,
    trailing,
    velocity,
)
from swipelake.schemas import (
    DISPUTE,
    DISPUTE_OUTCOME,
    MERCHANT,
    MERCHANT_UPDATE,
    PAYMENT,
)
from swipelake.sources.tables import Table

commands = CommandGroup()

# Schemas of tables stored outside the lake. Each table's path is passed as a CLI option.
OUTSIDE_TABLES = {
    "disputes": DISPUTE,
    "outcomes": DISPUTE_OUTCOME,
    "merchants": MERCHANT,
    "updates": MERCHANT_UPDATE,
}

# Each topic maps to an operator followed by the names of its input tables.
AUDITS = {
    "totals": (audits.audit_totals, "bronze"),
    "findings": (audits.audit_findings, "bronze"),
    "duplicates": (audits.duplicate_keys, "bronze"),
    "funnel": (audits.cleaning_funnel, "bronze"),
    "rejections": (audits.rejection_breakdown, "bronze"),
    "conflicts": (resends.conflicting_duplicates, "bronze"),
    "resends": (resends.redelivery_delays, "bronze"),
    "amendments": (resends.amendment_impact, "bronze"),
    "outcomes": (resends.delivery_outcomes, "bronze", "silver"),
    "columns": (drift.column_profile, "bronze"),
    "drift": (drift.traffic_drift, "bronze", "silver"),
    "spellings": (drift.misspelled_ids, "silver"),
    "gaps": (log_health.offset_gaps, "bronze"),
    "partitions": (log_health.partition_health, "bronze"),
    "ordering": (log_health.card_order_audit, "bronze"),
    "stalls": (log_health.ingestion_stalls, "bronze"),
    "lateness": (lateness.lateness_profile, "silver"),
    "watermarks": (lateness.watermark_losses, "silver"),
}
ANALYSES = {
    "episodes": (velocity.velocity_episodes, "silver"),
    "alerted-payments": (velocity.alerted_payments, "silver"),
    "trailing-velocity": (trailing.trailing_velocity, "silver"),
    "double-charges": (patterns.double_charges, "silver"),
    "country-hops": (patterns.country_hops, "silver"),
    "anomalies": (anomaly.anomaly_scores, "silver"),
    "rings": (networks.fraud_rings, "silver"),
    "risk": (networks.propagate_risk, "silver", "disputes"),
    "thresholds": (backtests.threshold_sweep, "silver", "disputes"),
    "card-blocks": (backtests.card_blocks, "silver", "disputes"),
    "leaks": (disputes.compromise_points, "silver", "disputes"),
    "dispute-rates": (disputes.dispute_rates, "silver", "disputes", "merchants"),
    "claim-delays": (disputes.claim_delays, "silver", "disputes"),
    "settlement": (revenue.settlement, "silver", "disputes", "outcomes"),
    "decline-recovery": (revenue.decline_recovery, "silver"),
    "subtotals": (summaries.subtotals, "silver"),
    "categories": (summaries.category_rollup, "silver", "merchants"),
    "top-merchants": (summaries.top_merchants, "silver"),
    "approval-drops": (summaries.approval_drops, "silver"),
    "business-days": (summaries.restate_by_event_time, "silver"),
    "amount-limits": (sketches.amount_quantiles, "silver"),
    "segments": (segments.segment_merchants, "silver"),
    "merchant-history": (merchants.merchant_history, "merchants", "updates"),
    "merchants-as-of": (merchants.enrich_as_of, "silver", "merchants", "updates"),
}


@commands.add(option("topic", choices=AUDITS), lake_options, output_options)
def audit(spark: SparkSession, args: Namespace) -> None:
    """Audit source data quality and message delivery."""
    _run_analysis(spark, args, *AUDITS[args.topic])


@commands.add(
    option("topic", choices=ANALYSES),
    *(
        option(f"--{name}", metavar="PATH", help="if the topic needs it")
        for name in OUTSIDE_TABLES
    ),
    lake_options,
    output_options,
)
def analyse(spark: SparkSession, args: Namespace) -> None:
    """Run a fraud or merchant analysis over all of Silver."""
    _run_analysis(spark, args, *ANALYSES[args.topic])


def _run_analysis(
    spark: SparkSession,
    args: Namespace,
    operator: Callable[..., DataFrame],
    *tables: str,
) -> None:
    accepts_rules = "rules" in inspect.signature(operator).parameters
    kwargs = {"rules": open_lake(spark, args).rules} if accepts_rules else {}
    output_result(
        operator(*(_read_input_table(spark, args, name) for name in tables), **kwargs),
        args,
    )


def _read_input_table(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    if name not in OUTSIDE_TABLES:
        df = open_lake(spark, args).layer(name).read_existing()
        return df.select(*PAYMENT.names) if name == "silver" else df
    if not (path := getattr(args, name)):
        raise SystemExit(f"{args.topic} needs --{name}")
    return Table(spark, path, OUTSIDE_TABLES[name]).read_existing()
