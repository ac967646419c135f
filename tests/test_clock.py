from datetime import UTC, date, datetime

from pyspark.sql.functions import col

from swipelake.functions.clock import (
    HOUR,
    floor_timestamp,
    format_iso,
    parse_iso,
    utc_date,
)
from swipelake.schemas import TEXT, TIME, columns
from tests.rows import make_df, collect_records

NOON = datetime(2026, 10, 1, 12, tzinfo=UTC)
VALID_TIMESTAMPS = {
    "2026-10-01T12:00:00Z": NOON,
    "2026-10-01T12:00:00.000+00:00": NOON,
    "2026-10-01T17:30:00+05:30": NOON,
    "2026-10-01T08:00:00-0400": NOON,
    "2026-10-01T12:00:00": NOON,
    "2026-10-01T12:00": NOON,
    "20261001T120000Z": NOON,
    "2026-10-01T12:00:00,25": NOON.replace(microsecond=250_000),
    "2026-10-01T12:00:00.123456789Z": NOON.replace(microsecond=123_456),
    "2028-02-29T12:00:00Z": NOON.replace(2028, 2, 29),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2026",
    "2026-10-01",
    "12:00:00",
    "01/10/2026 12:00",
    "2026-09-31T12:00:00Z",
    "2026-02-29T12:00:00Z",
    "2026-10-01T25:00:00Z",
    "2026-10-01T12:00:00+99:00",
    "2026-10-01T12:00:00Z\n",
]


def test_parse_iso_accepts_only_valid_timestamps(spark):
    expected = VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    input_df = make_df(spark, columns(text=TEXT), [{"text": text} for text in expected])
    parsed_rows = collect_records(input_df.withColumn("time", parse_iso(col("text"))))
    assert {row["text"]: row["time"] for row in parsed_rows} == expected


def test_truncation_and_formatting_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        NOON.replace(day=3, hour=16),
    ]
    input_df = make_df(spark, columns(time=TIME), [{"time": ts} for ts in timestamps])
    result_df = input_df.select(
        floor_timestamp("time", HOUR).alias("hour"),
        utc_date("time").alias("date"),
        format_iso("time").alias("text"),
    )
    assert collect_records(result_df) == [
        {
            "hour": ts.replace(minute=0, second=0, microsecond=0),
            "date": date(ts.year, ts.month, ts.day),
            "text": ts.isoformat(timespec="microseconds"),
        }
        for ts in timestamps
    ]
