"""Building blocks for the DuckDB statements that the queries are tested against."""

from swipelake.schemas import EVENT

EVENT_FIELDS = ", ".join(EVENT.names)
ARRIVAL_ORDER = "kafka_timestamp, kafka_partition, kafka_offset"
KAFKA_METADATA = "kafka_partition, kafka_offset, kafka_timestamp"

REJECTION_REASON = """CASE
    WHEN card_id IS NULL THEN 'missing_card_id'
    WHEN merchant_id IS NULL THEN 'missing_merchant_id'
    WHEN transaction_id IS NULL THEN 'unparseable_json'
    WHEN amount IS NULL THEN 'missing_amount'
    WHEN amount <= 0 THEN 'non_positive_amount'
    WHEN currency <> 'INR' THEN 'invalid_currency'
END"""
IS_VALID = f"({REJECTION_REASON} IS NULL)"

_DATE_AND_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
EVENT_AT = rf"""TRY_CAST(CASE
    WHEN regexp_full_match(event_time, '{_DATE_AND_TIME}') THEN event_time || 'Z'
    WHEN regexp_full_match(event_time, '{_DATE_AND_TIME}(Z|[+-]\d\d:\d\d)') THEN event_time
END AS TIMESTAMPTZ)"""
DELAY_SECONDS = (
    f"(epoch_us(kafka_timestamp) // 1000000 - epoch_us({EVENT_AT}) // 1000000)"
)

MEASURES = """count(*) AS transaction_count, sum(amount) AS total_amount,
    count(*) FILTER (status = 'APPROVED') / count(*) AS approval_rate"""


def floor_timestamp(time: str, seconds: int) -> str:
    return f"make_timestamptz(epoch_us({time}) // {seconds}000000 * {seconds}000000)"


def utc_date(time: str = "kafka_timestamp") -> str:
    return f"make_timestamp(epoch_us({time}))::DATE"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def final_watermark(relation: str) -> str:
    return f"(SELECT max(kafka_timestamp) - INTERVAL 10 MINUTE FROM {relation})"


def json_object(expr: str) -> str:
    """Return SQL that evaluates to `expr` if it is a JSON object, and to null otherwise."""
    return f"CASE WHEN json_valid({expr}) AND regexp_matches({expr}, '^\\s*{{') THEN {expr} END"


def _event_field(name: str) -> str:
    numeric_fields = {
        "schema_version": ("'BIGINT', 'UBIGINT'", "INT"),
        "amount": ("'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE"),
    }
    if name not in numeric_fields:
        return f"(doc ->> '{name}') AS {name}"
    json_types, sql_type = numeric_fields[name]
    value = f"TRY_CAST(doc ->> '{name}' AS {sql_type})"
    return f"CASE WHEN json_type(doc, '{name}') IN ({json_types}) THEN {value} END AS {name}"


PARSED = f"""(
    SELECT {", ".join(map(_event_field, EVENT.names))}, raw_json, {KAFKA_METADATA}, doc
    FROM (
        SELECT decode(kafka_value) AS raw_json, {json_object("raw_json")} AS doc, {KAFKA_METADATA}
        FROM payment_messages
    )
)"""


def silver(bronze: str = "bronze_deliveries") -> str:
    return f"""(
        SELECT *, NULL::VARCHAR AS rejection_reason, {DELAY_SECONDS} > 120 AS is_late
        FROM {bronze} WHERE {IS_VALID}
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {ARRIVAL_ORDER}) = 1
    )"""


def quarantine(bronze: str = "bronze_deliveries") -> str:
    return f"""(
        SELECT *, {REJECTION_REASON} AS rejection_reason, {DELAY_SECONDS} > 120 AS is_late
        FROM {bronze} WHERE NOT {IS_VALID}
    )"""


def merchant_metrics(
    payments: str = "silver_payments", time: str = "kafka_timestamp"
) -> str:
    return f"""(
        SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, merchant_id, {MEASURES}
        FROM (SELECT *, {floor_timestamp(time, 300)} AS window_start FROM {payments})
        GROUP BY window_start, merchant_id
    )"""


def daily_summary(payments: str = "silver_payments") -> str:
    return f"""(
        SELECT day_start, day_start + INTERVAL 24 HOUR AS day_end, country, channel, {MEASURES}
        FROM (SELECT *, {floor_timestamp("kafka_timestamp", 86400)} AS day_start FROM {payments})
        GROUP BY day_start, country, channel
    )"""


def velocity_alerts(payments: str = "silver_payments", min_count: int = 5) -> str:
    return f"""(
        SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, card_id,
            count(*) AS txn_count_in_window
        FROM (
            SELECT card_id,
                {floor_timestamp("kafka_timestamp", 60)} - to_minutes(unnest(range(5))) AS window_start
            FROM {payments}
        )
        GROUP BY window_start, card_id HAVING count(*) >= {min_count}
    )"""


def gold(name: str, payments: str = "silver_payments") -> str:
    """Return SQL for Gold table `name` after streaming `payments` (closed windows only)."""
    build_query, end_col = {
        "merchant_metrics": (merchant_metrics, "window_end"),
        "velocity_alerts": (velocity_alerts, "window_end"),
        "daily_summary": (daily_summary, "day_end"),
    }[name]
    return f"(SELECT * FROM {build_query(payments)} WHERE {end_col} <= {final_watermark(payments)})"
