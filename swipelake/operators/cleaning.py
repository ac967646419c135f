"""Parse messages into Bronze, then clean Bronze into Silver and Quarantine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    explode,
    lit,
    regexp_substr,
    struct,
    trim,
    upper,
    when,
)

from swipelake.functions.payload import has_quoted_amount, parse_event, get_string_field
from swipelake.functions.rules import (
    DEFAULT_RULES,
    STRICT_RULES,
    Rule,
    first_rejection_reason,
    is_late,
    is_valid,
)
from swipelake.operators.keyed import first_per_key
from swipelake.operators.skew import join_dimension
from swipelake.schemas import ARRIVAL_ORDER, BRONZE, EVENT, ORIGIN, POSITION

PAYMENT_KEY = ("transaction_id",)
_PLAIN_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"


def parse(messages: DataFrame) -> DataFrame:
    """Extract event fields, raw JSON and Kafka metadata. Bad payloads never raise or drop a row."""
    raw = col("kafka_value").cast("string")
    # `explode` blocks predicate pushdown, so downstream filters never trigger a second parse.
    event = explode(array(parse_event(raw)))
    parsed = messages.select(raw.alias("raw_json"), *ORIGIN.names, event.alias("event"))

    is_quoted = has_quoted_amount(col("raw_json"), col("event"))
    fields = {name: col("event")[name] for name in EVENT.names}
    fields["amount"] = when(~is_quoted, fields["amount"])
    return parsed.withColumns(fields).drop("event")


def to_bronze(messages: DataFrame) -> DataFrame:
    """Return one Bronze row per message, even if malformed, with an ingestion timestamp."""
    return (
        parse(messages)
        .withColumn("ingested_at", current_timestamp())
        .select(*BRONZE.names)
    )


def validate(bronze: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add `rejection_reason` and `is_late` to every record."""
    return bronze.withColumns(
        {"rejection_reason": first_rejection_reason(rules), "is_late": is_late()}
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    return validated.where(col("rejection_reason").isNull())


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.where(col("rejection_reason").isNotNull())


def to_silver(bronze: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Deduplicate to the first valid record per transaction, ignoring earlier invalid copies."""
    return first_per_key(
        filter_valid(validate(bronze, rules)), PAYMENT_KEY, ARRIVAL_ORDER
    )


def to_quarantine(
    bronze: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return every invalid record, including duplicates, with the first rule it fails."""
    return filter_rejected(validate(bronze, rules))


def compare_rule_sets(
    messages: DataFrame, strict_rules: Sequence[Rule] = STRICT_RULES
) -> DataFrame:
    """Return each message's rejection reason under the default rules and under `strict_rules`."""
    return parse(messages).select(
        *POSITION,
        "transaction_id",
        first_rejection_reason().alias("default_reason"),
        first_rejection_reason(strict_rules).alias("strict_reason"),
    )


def repair(quarantine: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Trim and uppercase currencies, parse quoted amounts, then revalidate.

    Rows that are still invalid keep their original values and get the remaining rejection reason.
    """
    amount_text = get_string_field(col("raw_json"), "amount")
    parsed_amount = regexp_substr(amount_text, lit(_PLAIN_DECIMAL)).cast("double")
    repairs = {
        "currency": upper(trim("currency")),
        "amount": coalesce("amount", parsed_amount),
    }
    repaired = quarantine.withColumn("_before", struct(*repairs)).withColumns(repairs)
    values = {
        n: when(is_valid(rules), col(n)).otherwise(col("_before")[n]) for n in repairs
    }
    return repaired.withColumns(
        {**values, "rejection_reason": first_rejection_reason(rules)}
    ).drop("_before")


def apply_repairs(bronze: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return `bronze` updated from `repairs`, which must have one row per log position."""
    fields = [name for name in repairs.columns if name not in POSITION]
    patches = repairs.select(*POSITION, struct(*fields).alias("_mended"))
    patch = col("_mended")
    values = {
        name: when(patch.isNull(), col(name)).otherwise(patch[name]) for name in fields
    }
    return (
        join_dimension(bronze, patches, *POSITION)
        .withColumns(values)
        .select(*bronze.columns)
    )


def dead_letters(quarantine: DataFrame) -> DataFrame:
    """Convert rejected records to dead-letter messages with their reason and source position."""
    return quarantine.select(
        col("kafka_partition").alias("source_partition"),
        col("kafka_offset").alias("source_offset"),
        col("transaction_id").cast("binary").alias("message_key"),
        col("raw_json").cast("binary").alias("message_value"),
        "rejection_reason",
    )
