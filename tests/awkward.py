"""A small synthetic dataset with a high density of edge cases that are rare in real data.

A third of the rows share a card, a merchant or an id. Timestamps align to 30-second intervals, so
ties, window boundaries and gaps exactly at a threshold are common. Amounts include NaN and
infinity, ids include empty, padded and non-ASCII text, and many payloads are deliberately corrupt.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from swipelake.sources.datasets import TABLES, table_path
from tests.rows import INFINITY, NAN, make_arrow_table

CARDS = ["card_00022"] * 5 + [
    "",
    " card_00022",
    "CARD_00022",
    "m_1",
    "Ａ",
    "\U0001f4b3",
]
CARDS += [f"card_{number}" for number in range(4)]
MERCHANTS = ["m_1"] * 4 + ["", "M_1", "m_é", "card_0"] + [f"m_{n}" for n in range(2, 6)]
BASE_TIMES = [
    datetime(2026, 9, 26, 23, 50, tzinfo=UTC) + timedelta(days)
    for days in (0, 1, 6, 7, 8)
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "17",
    "<p>busy</p>",
    "{}",
    '{"transaction_id": "cut',
]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    silver = _with_kafka_metadata(
        rng, [_valid_event(rng, f"s{number}") for number in range(900)]
    )
    bronze = _with_kafka_metadata(
        rng, [_random_event(rng, "b", silver) for _ in range(500)]
    )
    for row in bronze:
        row["raw_json"] = _payload(rng, row)
    messages = _with_kafka_metadata(
        rng, [_random_event(rng, "b", silver) for _ in range(500)]
    )
    for row in messages:
        payload = (
            rng.choice(MALFORMED_PAYLOADS)
            if rng.random() < 0.08
            else _payload(rng, row)
        )
        row["kafka_key"] = row["card_id"] and row["card_id"].encode()
        row["kafka_value"] = payload and payload.encode()
    return {
        "silver_payments": silver,
        "bronze_deliveries": _with_duplicates(rng, bronze),
        "payment_messages": messages,
        "fault_ledger": _with_duplicates(rng, [_ledger_line(rng) for _ in range(200)]),
        "merchants": [
            {"merchant_id": m} | _attributes(rng) for m in sorted(set(MERCHANTS))[:6]
        ],
        "merchant_updates": _with_duplicates(
            rng, [_update(rng, number) for number in range(120)]
        ),
        "disputes": _with_duplicates(
            rng, [_dispute(rng, number, silver) for number in range(150)]
        ),
        "dispute_outcomes": _with_duplicates(
            rng, [_outcome(rng, number) for number in range(9, 160)]
        ),
    }


def skewed_tables() -> dict[str, list[dict]]:
    """Like `tables`, but a third of the payments share one card, merchant and timestamp."""
    rows_by_table = tables()
    timestamp = BASE_TIMES[2] + timedelta(minutes=10)
    for payment in rows_by_table["silver_payments"][::3]:
        payment |= {
            "card_id": CARDS[0],
            "merchant_id": MERCHANTS[0],
            "kafka_timestamp": timestamp,
        }
    return rows_by_table


def write_folder(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def _random_time(rng: random.Random) -> datetime:
    minutes = rng.choice([0, 0, 0, 0, 40, 70]) + rng.randrange(41) / 2
    return rng.choice(BASE_TIMES) + timedelta(
        minutes=minutes, milliseconds=rng.choice([0, 0, 0, -1])
    )


def _valid_event(rng: random.Random, transaction_id: str | None) -> dict:
    sent_at = _random_time(rng)
    event_time = sent_at - timedelta(
        seconds=rng.choice([0, 1, 120, 120.5, 121, 900, 90_000, -300])
    )
    valid_times = [
        event_time.isoformat(),
        event_time.isoformat(timespec="milliseconds").replace("+00:00", "Z"),
        event_time.astimezone(timezone(timedelta(hours=-4))).isoformat(),
        event_time.replace(tzinfo=None).isoformat(),
    ]
    invalid_times = [None, "", "soon", "2026-09-31T10:15:00Z", "2026-10-01"]
    rare_card = f"card_rare_{rng.randrange(30)}"
    return {
        "schema_version": rng.choice([1, 1, 1, 2, None]),
        "transaction_id": transaction_id,
        "card_id": rare_card if rng.random() < 0.1 else rng.choice(CARDS),
        "merchant_id": rng.choice(MERCHANTS),
        "amount": rng.choices(
            [10.0, 0.01, 3_000_000.25, NAN, INFINITY], [150, 30, 20, 2, 1]
        )[0],
        "currency": rng.choice(["INR"] * 9 + [None]),
        "channel": rng.choice(["POS", "POS", "ATM", "ECOM", "pos", None]),
        "country": rng.choice(["IN", "IN", "in", "US", "", None]),
        "status": rng.choice(["APPROVED"] * 5 + ["DECLINED"] * 6 + ["approved", None]),
        "event_time": rng.choice(valid_times * 5 + invalid_times),
        "kafka_timestamp": sent_at,
    }


def _random_event(rng: random.Random, prefix: str, existing_events: list[dict]) -> dict:
    if rng.random() < 0.1:
        return rng.choice(existing_events) | rng.choice(
            [{}, {}, {"amount": 5.0}, {"status": None}]
        )
    transaction_id = rng.choices(
        ["hot", None, "", f"{prefix}{rng.randrange(300)}"], [33, 3, 1, 63]
    )
    faults = [
        {"card_id": None},
        {"merchant_id": None},
        *({"amount": amount} for amount in (None, None, 0.0, -5.0)),
        *({"currency": currency} for currency in ("XXX", "inr", " INR ", "\tINR", "")),
    ]
    event = _valid_event(rng, *transaction_id)
    while rng.random() < 0.25:
        event |= rng.choice(faults)
    return event


def _with_kafka_metadata(rng: random.Random, events: list[dict]) -> list[dict]:
    offsets = [0, 60, 2**40]
    for event in events:
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1] * 20 + [2, 64, 5_000_000])
        lag = timedelta(seconds=rng.choice([0, 0, 0, 10, -1, 3_600, 100_000]))
        event["kafka_partition"], event["kafka_offset"] = partition, offsets[partition]
        event["ingested_at"] = event["kafka_timestamp"] + lag
    return events


def _payload(rng: random.Random, event: dict) -> str:
    fields = {name: event[name] for name in TABLES["silver_payments"].names[:10]}
    if event["amount"] is None:
        fields["amount"] = rng.choice(
            [None, "12.50", "7", "0", "1e3", "5.", "NaN", "٣", [1]]
        )
    extras = [
        {"Status": "APPROVED"},
        {"schema_version": "1"},
        {"device": {"amount": "9", "note": 'a "quoted" \\ memo ✓'}},
        {"tags": [], "contactless": False, "": 1},
    ]
    fields |= rng.choice(extras + [{}] * 8)
    return json.dumps(
        fields, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(all_rows)
    return all_rows


def _ledger_line(rng: random.Random) -> dict:
    return {
        "logged_at": _random_time(rng).isoformat(),
        "event_type": rng.choice(["duplicate", "late", "corrupt", "other"]),
        "transaction_id": rng.choice(
            ["hot", "", *(f"b{rng.randrange(330)}" for _ in range(8))]
        ),
        "detail": "two\nlines",
    }


def _attributes(rng: random.Random) -> dict:
    return {
        "merchant_name": rng.choice(['Café "A", Ltd', None]),
        "category": rng.choice(["food", "food", None]),
        "home_country": None,
    }


def _update(rng: random.Random, update_id: int) -> dict:
    update = {
        "update_id": update_id,
        "merchant_id": rng.choice([*MERCHANTS[:-1], "m_new"]),
        "changed_at": rng.choice(BASE_TIMES)
        + timedelta(minutes=5 * rng.randrange(1, 4)),
        "change_type": rng.choice(["upsert", "upsert", "upsert", "delete", "DELETE"]),
    }
    return update if update["change_type"] == "delete" else update | _attributes(rng)


def _dispute(rng: random.Random, dispute_id: int, payments: list[dict]) -> dict:
    payment = rng.choice([payments[0], *rng.sample(payments, 2)])
    delay = timedelta(
        days=rng.choice([0, 1, 14, 14, 20]), milliseconds=rng.choice([0, 0, -1, 1])
    )
    return {
        "dispute_id": dispute_id,
        "transaction_id": rng.choice(
            [payment["transaction_id"]] * 8 + [None, "unknown"]
        ),
        "reported_at": payment["kafka_timestamp"] + delay,
        "reason": rng.choice(["fraud", "Fraud", "other", "other", None]),
    }


def _outcome(rng: random.Random, dispute_id: int) -> dict:
    return {
        "dispute_id": dispute_id,
        "outcome": rng.choice(["upheld", "upheld", "Upheld", "refused", None]),
        "decided_at": _random_time(rng) + timedelta(days=rng.choice([-30, 0, 20])),
    }
