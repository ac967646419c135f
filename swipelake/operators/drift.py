"""Detect upstream schema and data drift that validation does not catch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    greatest,
    inline,
    inline_outer,
    isnull,
    lit,
    lower,
    max_by,
    nvl,
    struct,
    trim,
    when,
    zeroifnull,
)

from swipelake.functions.clock import utc_date
from swipelake.functions.measures import sum_or_zero
from swipelake.functions.payload import get_field_types
from swipelake.functions.rules import DEFAULT_RULES, Rule, is_valid
from swipelake.operators.skew import join_dimension
from swipelake.schemas import EVENT, TEXT
from swipelake.sources.scratch import stored

# Fields monitored for distribution drift. Amounts are bucketed with these exclusive upper bounds.
MONITORED_FIELDS = ("channel", "country", "status", "schema_version")
AMOUNT_BANDS = (10, 100, 1_000, 10_000, 100_000)
MISSING = "(missing)"


def column_profile(bronze: DataFrame) -> DataFrame:
    """Count nulls, empty strings and exact distinct values per event field and UTC date."""

    def to_field_struct(name: str) -> Column:
        is_text = EVENT[name].dataType == TEXT
        return struct(
            lit(name).alias("field_name"),
            (col(name) if is_text else lit(None)).cast("string").alias("text"),
            (lit(None) if is_text else col(name)).cast("double").alias("number"),
        )

    unpivoted = bronze.select(
        utc_date("kafka_timestamp").alias("payment_date"),
        inline(array(*map(to_field_struct, EVENT.names))),
    )
    is_null = col("text").isNull() & col("number").isNull()
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("payment_date", "field_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_or_zero(when(is_null, col("count"))).alias("null_count"),
            sum_or_zero(when(col("text") == "", col("count"))).alias("empty_count"),
            count_if(~is_null).alias("distinct_count"),
        )
    )


def misspelled_ids(payments: DataFrame) -> DataFrame:
    """Find card and merchant ids that differ from a more frequent id only by case or space padding.

    Ids are matched exactly elsewhere, so a variant splits a card's velocity counts or misses the
    merchant lookup. On a frequency tie, the spelling that sorts first is treated as canonical.
    """
    ids = payments.select(
        col("card_id").alias("card"), col("merchant_id").alias("merchant")
    )
    spellings = (
        ids.unpivot([], ids.columns, "id_kind", "spelling")
        .groupBy("id_kind", "spelling")
        .agg(count("*").alias("payments"))
    )
    by_frequency = Window.partitionBy("id_kind", lower(trim("spelling"))).orderBy(
        desc("payments"), "spelling"
    )
    canonical = {
        f"usual_{n}": first(n).over(by_frequency) for n in ("spelling", "payments")
    }
    return spellings.withColumns(canonical).where(
        col("spelling") != col("usual_spelling")
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per top-level field and JSON type, with first and last seen timestamps."""
    types = get_field_types(col("kafka_value").cast("string"))
    # A plain `inline` would make Spark parse the JSON again just to filter out empty results early.
    fields = messages.select("kafka_timestamp", inline_outer(types)).dropna(
        subset="field_name"
    )
    return fields.groupBy("field_name", "json_kind").agg(
        col("field_name").isin(EVENT.names).alias("declared"),
        count("*").alias("message_count"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )


def traffic_drift(
    bronze: DataFrame, history: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Measure the distribution drift of valid records from `history`, per UTC date and field.

    `shift` is the total variation distance: the share of records that would have to change value
    for the distributions to match. `rising_value` is the value whose share grew most, and
    `unseen_count` counts records with a value absent from `history`.
    """
    valid = bronze.where(is_valid(rules)).withColumn(
        "payment_date", utc_date("kafka_timestamp")
    )
    recent_counts = stored(_value_counts(valid, "payment_date"))
    baseline_share = col("count") / history.agg(count("*")).scalar()
    baseline = _value_counts(history).select(
        "field_name", "value", baseline_share.alias("usual_share")
    )

    group_cols = ("payment_date", "field_name")
    totals = recent_counts.groupBy(*group_cols).agg(F.sum("count").alias("deliveries"))
    share_delta = col("count") / col("deliveries") - zeroifnull("usual_share")
    return (
        join_dimension(recent_counts, totals, *group_cols)
        .join(baseline, ["field_name", "value"], "left")
        .groupBy(*group_cols, "deliveries")
        .agg(
            F.sum(greatest(share_delta, lit(0.0))).alias("shift"),
            max_by("value", struct(share_delta, "value")).alias("rising_value"),
            sum_or_zero(when(isnull("usual_share"), col("count"))).alias(
                "unseen_count"
            ),
        )
    )


def _value_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    buckets = [when(col("amount") < bound, f"under {bound}") for bound in AMOUNT_BANDS]
    values = {
        name: nvl(col(name).cast("string"), lit(MISSING)) for name in MONITORED_FIELDS
    }
    values["amount"] = coalesce(*buckets, lit(f"from {AMOUNT_BANDS[-1]}"))
    unpivoted = df.withColumns(values).unpivot(
        list(group_cols), list(values), "field_name", "value"
    )
    return unpivoted.groupBy(*unpivoted.columns).count()
