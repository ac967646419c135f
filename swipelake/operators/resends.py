"""Analysis of duplicate payment deliveries: delays, content conflicts and downstream impact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    struct,
    when,
)

from swipelake.functions.clock import seconds_between, utc_date
from swipelake.functions.measures import (
    is_approved,
    has_multiple_log_positions,
    sum_or_zero,
)
from swipelake.functions.rules import (
    DEFAULT_RULES,
    Rule,
    first_rejection_reason,
    is_valid,
)
from swipelake.operators.cleaning import PAYMENT_KEY, filter_valid
from swipelake.operators.keyed import first_per_key
from swipelake.operators.skew import HotKeys
from swipelake.operators.sweeps import sweep_parameter
from swipelake.schemas import ARRIVAL_ORDER, EVENT, POSITION

CONTENT_FIELDS = sorted(set(EVENT.names) - {"transaction_id"})


def conflicting_duplicates(bronze: DataFrame) -> DataFrame:
    """Find the ids delivered with conflicting content and list the fields that differ."""
    # Few ids are resent. Finding them from a narrow projection avoids most work on full rows.
    resend_flags = bronze.groupBy("transaction_id").agg(
        has_multiple_log_positions().alias("resent")
    )
    deliveries = bronze.select("transaction_id", *CONTENT_FIELDS, *POSITION).distinct()
    hot_keys = HotKeys.find(bronze.dropna(subset="transaction_id"), "transaction_id")
    duplicates = hot_keys.join(deliveries, resend_flags.where("resent"), "inner")
    versions = duplicates.groupBy("transaction_id", *CONTENT_FIELDS).count()

    def name_if_conflicting(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    per_id = versions.groupBy("transaction_id").agg(
        F.sum("count").alias("deliveries"),
        count("*").alias("versions"),
        concat_ws(",", *map(name_if_conflicting, CONTENT_FIELDS)).alias(
            "differing_fields"
        ),
    )
    return per_id.where(col("versions") > 1)


def redelivery_delays(
    bronze: DataFrame,
    horizons_minutes: Sequence[int] = (1, 10, 60, 1440),
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Count the resends that streaming deduplication would catch at each state retention horizon."""
    valid = bronze.where(is_valid(rules)).select("transaction_id", *ARRIVAL_ORDER)
    first_arrivals = valid.groupBy("transaction_id").agg(
        F.min("kafka_timestamp").alias("first_at"),
        has_multiple_log_positions().alias("resent"),
    )
    hot_keys = HotKeys.find(valid, "transaction_id")
    deliveries = hot_keys.join(
        valid.distinct(), first_arrivals.where("resent"), "inner"
    )

    delay = seconds_between("first_at", "kafka_timestamp")
    per_id = deliveries.groupBy("transaction_id").agg(
        (count("*") - 1).alias("resends"),
        *(
            count_if(delay > 60 * horizon).alias(f"after_{horizon}")
            for horizon in horizons_minutes
        ),
    )

    def build_aggregates(horizon: int) -> dict[str, Column]:
        missed_resends = col(f"after_{horizon}")
        return {
            "caught": sum_or_zero(col("resends") - missed_resends),
            "escaped": sum_or_zero(missed_resends),
            "escaped_ids": count_if(missed_resends > 0),
        }

    return sweep_parameter(
        per_id, "horizon_minutes", horizons_minutes, build_aggregates
    )


def amendment_impact(
    bronze: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Compare sales per UTC date when keeping each payment's last valid delivery versus its first.

    A payment is amended if the two differ in amount or approval, and it is always attributed to
    the date of its first delivery. The amounts sum the approved versions of amended payments.
    """
    version = struct(
        *ARRIVAL_ORDER, struct(is_approved().alias("approved"), "amount").alias("sale")
    )
    payments = (
        bronze.where(is_valid(rules))
        .groupBy("transaction_id")
        .agg(
            utc_date(F.min("kafka_timestamp")).alias("payment_date"),
            F.min(version)["sale"].alias("stored"),
            F.max(version)["sale"].alias("latest"),
        )
    )
    stored, latest = col("stored"), col("latest")
    is_amended = stored != latest
    return payments.groupBy("payment_date").agg(
        count("*").alias("payments"),
        count_if(is_amended).alias("amended"),
        count_if(stored["approved"] & ~latest["approved"]).alias("reversed"),
        sum_or_zero(when(is_amended & stored["approved"], stored["amount"])).alias(
            "stored_amount"
        ),
        sum_or_zero(when(is_amended & latest["approved"], latest["amount"])).alias(
            "latest_amount"
        ),
    )


def delivery_outcomes(
    bronze: DataFrame, silver: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Classify each log position of `bronze` by the outcome of merging it into `silver`.

    The `outcome` is `rejected` (with a reason), `kept` or `resend`. For the last two,
    `kept_partition` and `kept_offset` identify the delivery that Silver retains for the payment.
    The result is the same before and after the merge.
    """
    validated = bronze.select(
        *PAYMENT_KEY,
        *ARRIVAL_ORDER,
        first_rejection_reason(rules).alias("rejection_reason"),
    )
    position = struct(*POSITION)
    first_deliveries = first_per_key(
        filter_valid(validated), PAYMENT_KEY, ARRIVAL_ORDER
    )
    retained_positions = first_deliveries.join(
        silver.select(*PAYMENT_KEY, position.alias("stored")), "transaction_id", "left"
    ).select(*PAYMENT_KEY, coalesce("stored", position).alias("keeper"))

    retained_position = when(col("rejection_reason").isNull(), col("keeper"))
    outcome = when(retained_position.isNull(), "rejected").when(
        retained_position == position, "kept"
    )
    joined = HotKeys.find(validated, *PAYMENT_KEY).join(
        validated.distinct(), retained_positions
    )
    return joined.select(
        *POSITION,
        "transaction_id",
        outcome.otherwise("resend").alias("outcome"),
        "rejection_reason",
        retained_position["kafka_partition"].alias("kept_partition"),
        retained_position["kafka_offset"].alias("kept_offset"),
    )
