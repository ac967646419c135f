"""Inject simulated network and producer faults into clean payments to test the cleaning logic.

Injection is deterministic: every choice depends only on the seed and the transaction id.
"""

from dataclasses import asdict, astuple, dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    isnan,
    lit,
    sequence,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from swipelake.functions.clock import MINUTE, format_iso, to_micros, shift_timestamp
from swipelake.functions.draws import DEFAULT_SEED, RandomDraws
from swipelake.functions.payload import event_json

RESEND_DELAY = timedelta(seconds=30)
BACKDATE_MINUTES = (2, 15)
# Corruption types, the code used by `bad_currency`, and the JSON keys that tag corrupted payloads.
CORRUPTIONS = ("negative_amount", "bad_currency", "missing_field", "broken_json")
UNKNOWN_CURRENCY = "XXX"
CORRUPTION_TAG = "__corruption_type__"
BROKEN_TAG = "__broken_json__"


@dataclass(frozen=True)
class FaultRates:
    """The probability of each fault. The rest of the payments stay clean."""

    duplicate: float = 0.05
    late: float = 0.05
    corrupt: float = 0.03

    def __post_init__(self):
        if min(astuple(self)) < 0 or sum(astuple(self)) > 1:
            raise ValueError(
                "fault rates must not be negative or add up to more than 1"
            )


DEFAULT_RATES = FaultRates()
FAULTS = ("clean", *asdict(DEFAULT_RATES))


def inject_duplicates(
    payments: DataFrame, rate: float = DEFAULT_RATES.duplicate, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Duplicate a fraction of the payments. Adds `copy_no` and `sent_at`."""
    return _resend(payments, RandomDraws(seed).uniform("duplicate") < rate)


def inject_late(
    payments: DataFrame, rate: float = DEFAULT_RATES.late, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Backdate the `event_time` of a fraction of the payments. Adds `minutes_back`."""
    draws = RandomDraws(seed)
    return _backdate(payments, draws.uniform("late") < rate, draws)


def inject_corruption(
    payments: DataFrame, rate: float = DEFAULT_RATES.corrupt, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Encode payments, corrupting a fraction. Adds `corruption`, `message_key` and `payload`."""
    draws = RandomDraws(seed)
    corruption = when(
        draws.uniform("corrupt") < rate, draws.one_of("corruption", CORRUPTIONS)
    )
    return _encode(payments, corruption)


def inject_faults(
    payments: DataFrame, rates: FaultRates = DEFAULT_RATES, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Inject at most one fault per payment. Returns the outgoing messages and the fault log."""
    draws = RandomDraws(seed)
    fault = col("fault")
    corruption = draws.one_of("corruption", CORRUPTIONS)
    # A negated NaN still passes validation, and the fault log must only record real faults.
    is_noop = (corruption == "negative_amount") & isnan("amount")
    corruption = when(is_noop, "bad_currency").otherwise(corruption)

    assigned = payments.withColumn(
        "fault", draws.weighted("fault", asdict(rates), "clean")
    )
    encoded = _encode(
        _backdate(assigned, fault == "late", draws),
        when(fault == "corrupt", corruption),
    )
    messages = _resend(encoded, fault == "duplicate")

    detail = (
        when(fault == "corrupt", col("corruption"))
        .when(fault == "late", concat(lit("event_time set to "), "event_time"))
        .otherwise("delivered twice")
    )
    fault_log = encoded.where(fault != "clean").select(
        format_iso("kafka_timestamp").alias("logged_at"),
        fault.alias("event_type"),
        "transaction_id",
        detail.alias("detail"),
    )
    return (
        messages.select("transaction_id", "message_key", "payload", "sent_at"),
        fault_log,
    )


def _resend(payments: DataFrame, condition: Column) -> DataFrame:
    copies = payments.withColumn(
        "copy_no", explode(sequence(lit(0), condition.cast("int")))
    )
    resent_at = when(
        col("copy_no") == 1, shift_timestamp("kafka_timestamp", RESEND_DELAY)
    )
    return copies.withColumn("sent_at", resent_at.otherwise(col("kafka_timestamp")))


def _backdate(payments: DataFrame, condition: Column, draws: RandomDraws) -> DataFrame:
    minutes = when(condition, draws.between("minutes", *BACKDATE_MINUTES)).otherwise(0)
    backdated = timestamp_micros(
        unix_micros("kafka_timestamp") - minutes * to_micros(MINUTE)
    )
    event_time = when(condition, format_iso(backdated)).otherwise(col("event_time"))
    return payments.withColumns(
        {"minutes_back": minutes.cast("int"), "event_time": event_time}
    )


def _encode(payments: DataFrame, corruption: Column) -> DataFrame:
    kind = col("corruption")
    payload = event_json(
        card_id=when(kind == "missing_field", None).otherwise(col("card_id")),
        amount=when(kind == "negative_amount", -col("amount")).otherwise(col("amount")),
        currency=when(kind == "bad_currency", UNKNOWN_CURRENCY).otherwise(
            col("currency")
        ),
        **{CORRUPTION_TAG: kind},
    )
    stub = to_json(struct("transaction_id", lit(True).alias(BROKEN_TAG)))
    key = when(kind.isNull(), col("card_id")).otherwise(col("transaction_id"))
    return payments.withColumn("corruption", corruption).withColumns(
        {
            "message_key": key,
            "payload": when(kind == "broken_json", stub).otherwise(payload),
        }
    )
