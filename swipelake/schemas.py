"""Explicit schemas for the payment event and related tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()


def columns(*base_schemas: StructType, **types: DataType) -> StructType:
    """Concatenate `base_schemas` and append nullable fields of the given types."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in types.items()]
    )


EVENT = columns(
    schema_version=INT,
    transaction_id=TEXT,
    card_id=TEXT,
    merchant_id=TEXT,
    amount=DOUBLE,
    currency=TEXT,
    channel=TEXT,
    country=TEXT,
    status=TEXT,
    event_time=TEXT,
)

# Partition and offset uniquely identify a delivery. Arrival order ranks duplicates of a payment.
POSITION = ("kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("kafka_timestamp", *POSITION)
ORIGIN = columns(kafka_partition=INT, kafka_offset=LONG, kafka_timestamp=TIME)

MESSAGE = columns(columns(kafka_key=BINARY, kafka_value=BINARY), ORIGIN)
BRONZE = columns(EVENT, columns(raw_json=TEXT), ORIGIN, ingested_at=TIME)
CLEANED = columns(BRONZE, rejection_reason=TEXT, is_late=BOOLEAN)
PAYMENT = columns(EVENT, ORIGIN, ingested_at=TIME)

WINDOW = columns(window_start=TIME, window_end=TIME)
TOTALS = columns(transaction_count=LONG, total_amount=DOUBLE, approved_count=LONG)
MEASURES = columns(transaction_count=LONG, total_amount=DOUBLE, approval_rate=DOUBLE)
MERCHANT_METRICS = columns(WINDOW, columns(merchant_id=TEXT), MEASURES)
VELOCITY_ALERTS = columns(WINDOW, card_id=TEXT, txn_count_in_window=LONG)
DAILY_SUMMARY = columns(
    columns(day_start=TIME, day_end=TIME, country=TEXT, channel=TEXT), MEASURES
)

MERCHANT_ATTRIBUTES = columns(merchant_name=TEXT, category=TEXT, home_country=TEXT)
MERCHANT = columns(columns(merchant_id=TEXT), MERCHANT_ATTRIBUTES)
MERCHANT_UPDATE = columns(
    columns(update_id=LONG, merchant_id=TEXT, changed_at=TIME, change_type=TEXT),
    MERCHANT_ATTRIBUTES,
)
ENRICHED = columns(CLEANED, MERCHANT_ATTRIBUTES, merchant_known=BOOLEAN)

DISPUTE = columns(dispute_id=LONG, transaction_id=TEXT, reported_at=TIME, reason=TEXT)
DISPUTE_OUTCOME = columns(dispute_id=LONG, outcome=TEXT, decided_at=TIME)
LEDGER_LINE = columns(logged_at=TEXT, event_type=TEXT, transaction_id=TEXT, detail=TEXT)
DEAD_LETTER = columns(
    source_partition=INT,
    source_offset=LONG,
    message_key=BINARY,
    message_value=BINARY,
    rejection_reason=TEXT,
)
