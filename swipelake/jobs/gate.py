"""Reconciliation of a lake's stored layers."""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from swipelake.jobs.restate import read_restated
from swipelake.lake import Lake
from swipelake.operators import reconcile
from swipelake.operators.cleaning import apply_repairs
from swipelake.sources.scratch import stored

log = logging.getLogger(__name__)


def read_layers(lake: Lake) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read Bronze (with repairs applied), Silver and Quarantine.

    Bronze must exist; otherwise a mistyped path would pass reconciliation with empty tables.
    """
    bronze = lake.bronze.read_existing()
    if lake.repairs.exists():
        bronze = apply_repairs(bronze, lake.repairs.read())
    return bronze, lake.silver.read(), lake.quarantine.read()


def run_reconciliation(lake: Lake, exact: bool = False) -> Row:
    """Reconcile fully processed layers by count, or row by row if `exact` is set.

    Returns a row with the reconciliation metrics and a `passed` flag.
    """
    check_fn = reconcile.by_ownership if exact else reconcile.by_count
    return evaluate_check(check_fn(*read_layers(lake), lake.rules))


def evaluate_check(check_df: DataFrame) -> Row:
    """Collect, log and return the result of a single-row check."""
    (result,) = check_df.collect()
    summary = ", ".join(f"{name}={value}" for name, value in result.asDict().items())
    log.log(
        logging.INFO if result.passed else logging.WARNING,
        "reconciliation: %s",
        summary,
    )
    return result


def get_committed_offsets(lake: Lake) -> DataFrame:
    """Snapshot each log partition's `last_offset` committed across Bronze, Silver and Quarantine."""
    last_offset = F.max("last_offset").alias("last_offset")
    return stored(lake.progress.read().groupBy("kafka_partition").agg(last_offset))


def check_committed(lake: Lake, committed_offsets: DataFrame) -> DataFrame:
    """Reconcile row by row up to the offsets from `get_committed_offsets` while jobs keep writing.

    The log is consumed in offset order, so anything written after the snapshot has a higher
    offset. The three tables therefore do not need to be read at the same instant.

    `unchecked_rows` counts the remaining Bronze rows. The check fails if Bronze has rows but none
    could be checked.
    """
    layers = read_layers(lake)
    committed_layers = (
        reconcile.filter_to_offsets(df, committed_offsets) for df in layers
    )
    checked_rows = col("bronze_rows")
    unchecked_rows = col("unchecked_rows")
    return (
        reconcile.by_ownership(*committed_layers, lake.rules)
        .withColumn("unchecked_rows", layers[0].agg(count("*")).scalar() - checked_rows)
        .withColumn(
            "passed", col("passed") & ((checked_rows > 0) | (unchecked_rows == 0))
        )
    )


def check_quality(lake: Lake) -> DataFrame:
    """Compare counts across all layers, including Gold with its corrections applied."""
    gold_dfs = [
        read_restated(lake, name) for name in ("merchant_metrics", "daily_summary")
    ]
    return reconcile.quality_report(
        *read_layers(lake), *gold_dfs, lake.delay, lake.rules
    )
