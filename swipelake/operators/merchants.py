"""Merchant dimension history, and payment enrichment from a snapshot or as of a point in time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from swipelake.operators.keyed import first_per_key
from swipelake.operators.ordered import minute_block, add_preceding_aggregates
from swipelake.operators.skew import HotKeys, join_dimension
from swipelake.schemas import MERCHANT, MERCHANT_ATTRIBUTES, MERCHANT_UPDATE

ATTRIBUTES = MERCHANT_ATTRIBUTES.names
# Sentinel block for baseline rows, which have no timestamp and sort before every update.
_INITIAL_BLOCK = -(2**62)


def enrich_with_merchants(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add merchant attributes and `merchant_known` without dropping or duplicating payments."""
    merchant_dim = merchants.select(*MERCHANT.names, lit(True).alias("merchant_known"))
    is_known = col("merchant_known").isNotNull().alias("merchant_known")
    return join_dimension(payments, merchant_dim, "merchant_id").select(
        *payments.columns, *ATTRIBUTES, is_known
    )


def to_baseline_updates(merchants: DataFrame) -> DataFrame:
    """Convert merchants to upserts with a null ID and timestamp, superseded by any real update."""
    defaults = {
        "update_id": lit(None).cast("long"),
        "changed_at": lit(None).cast("timestamp"),
        "change_type": lit("upsert"),
    }
    return merchants.withColumns(defaults).select(*MERCHANT_UPDATE.names)


def latest_update_order() -> list[Column]:
    """Return the sort order that puts a merchant's latest update first."""
    return [desc_nulls_last("changed_at"), desc_nulls_last("update_id")]


def is_delete() -> Column:
    return col("change_type") == "delete"


def _build_state_history(merchants: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per merchant and `changed_at`, with attributes in `state` (null if deleted)."""
    changes = to_baseline_updates(merchants).unionByName(
        updates.select(*MERCHANT_UPDATE.names)
    )
    deduplicated = first_per_key(
        changes, ["merchant_id", "changed_at"], latest_update_order()
    )
    state = when(~is_delete(), struct(*ATTRIBUTES))
    return deduplicated.select("merchant_id", "changed_at", state.alias("state"))


def _time_block(time: str) -> Column:
    return coalesce(minute_block(time), lit(_INITIAL_BLOCK))


def merchant_history(merchants: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 merchant history, merging consecutive versions with equal attributes.

    `valid_from` is inclusive and `valid_to` is exclusive. A null bound is open-ended.
    """
    hot_keys = HotKeys.find(updates, "merchant_id")
    with_previous = add_preceding_aggregates(
        _build_state_history(merchants, updates),
        hot_keys,
        [asc_nulls_first("changed_at")],
        _time_block("changed_at"),
        bounded=True,
        previous=(F.max, struct("changed_at", "state")),
    )
    state_changes = with_previous.where(~col("state").eqNullSafe(col("previous.state")))
    periods = add_preceding_aggregates(
        state_changes.drop("previous"),
        hot_keys,
        [desc_nulls_last("changed_at")],
        -_time_block("changed_at"),
        bounded=True,
        valid_to=(F.min, col("changed_at")),
    )
    return periods.where(col("state").isNotNull()).select(
        "merchant_id", col("changed_at").alias("valid_from"), "valid_to", "state.*"
    )


def enrich_as_of(
    payments: DataFrame, merchants: DataFrame, updates: DataFrame
) -> DataFrame:
    """Like `enrich_with_merchants`, but use the attributes as of each payment's broker timestamp.

    Payments and changes are unioned into one timeline per merchant, so the cost scales with the
    sum of their row counts. A range join would scale with their product.
    """
    changes = _build_state_history(merchants, updates).select(
        "merchant_id",
        col("changed_at").alias("kafka_timestamp"),
        struct("changed_at", "state").alias("_change"),
        lit(False).alias("_is_payment"),
    )
    timeline = payments.withColumn("_is_payment", lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    forward_filled = add_preceding_aggregates(
        timeline,
        HotKeys.find(timeline, "merchant_id"),
        [asc_nulls_first("kafka_timestamp"), "_is_payment"],
        _time_block("kafka_timestamp"),
        _change=(F.max, col("_change")),
    )
    is_known = col("_change.state").isNotNull().alias("merchant_known")
    return forward_filled.where("_is_payment").select(
        *payments.columns, "_change.state.*", is_known
    )
