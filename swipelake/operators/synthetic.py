"""Generate any number of valid synthetic payments for load tests."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    repeat,
    timestamp_micros,
    unix_micros,
)

from swipelake.functions.clock import DAY, format_iso, timestamp_literal, to_micros
from swipelake.functions.draws import DEFAULT_SEED, RandomDraws
from swipelake.functions.rules import CURRENCY

# Value domains for generated payments.
CHANNELS = ("ECOM", "POS", "ATM")
COUNTRIES = ("IN", "US", "GB", "AE")
MIN_AMOUNT, MAX_AMOUNT = 10, 25_000
APPROVED_SHARE = 0.92


def generate_payments(
    spark: SparkSession,
    num_rows: int,
    seed: int = DEFAULT_SEED,
    num_cards: int = 500,
    num_merchants: int = 100,
    start: datetime = datetime(2026, 1, 1, tzinfo=UTC),
    duration: timedelta = DAY,
) -> DataFrame:
    """Generate `num_rows` events evenly spaced over `duration`, reproducible by seed on any cluster."""
    draws = RandomDraws(seed, key="id")
    elapsed_micros = (col("id") / max(num_rows, 1) * to_micros(duration)).cast("long")
    fields = {
        "schema_version": lit(1),
        "transaction_id": draws.uuid(),
        "card_id": _format_id("card_", draws.between("card", 1, num_cards), digits=5),
        "merchant_id": _format_id(
            "m_", draws.between("merchant", 1, num_merchants), digits=4
        ),
        "amount": draws.between("amount", 100 * MIN_AMOUNT, 100 * MAX_AMOUNT) / 100,
        "currency": lit(CURRENCY),
        "channel": draws.one_of("channel", CHANNELS),
        "country": draws.one_of("country", COUNTRIES),
        "status": draws.weighted("status", {"APPROVED": APPROVED_SHARE}, "DECLINED"),
        "event_time": format_iso(
            timestamp_micros(unix_micros(timestamp_literal(start)) + elapsed_micros)
        ),
    }
    return spark.range(num_rows).withColumns(fields).drop("id")


def _format_id(prefix: str, number: Column, digits: int) -> Column:
    """Concatenate `prefix` with `number`, zero-padded to a minimum width of `digits`."""
    number_str = number.cast("string")
    return concat(
        lit(prefix), repeat(lit("0"), digits - length(number_str)), number_str
    )
