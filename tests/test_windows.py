from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swipelake.operators.metrics import daily_summary, merchant_metrics
from swipelake.operators.velocity import (
    VelocityRule,
    velocity_alerts,
    velocity_episodes,
)
from swipelake.schemas import MEASURES
from tests.rows import at, make_bronze_df, values


def make_payments_at(spark, *timestamps):
    return make_bronze_df(
        spark, *({"kafka_timestamp": timestamp} for timestamp in timestamps)
    )


def test_totals_include_all_statuses_and_approval_rate_counts_only_approved(spark):
    amount_by_status = {
        "APPROVED": 100.0,
        "DECLINED": 50.0,
        "approved": 5.0,
        None: 20.0,
    }
    payments = make_bronze_df(
        spark, *({"status": s, "amount": a} for s, a in amount_by_status.items())
    )
    assert values(merchant_metrics(payments), *MEASURES.names) == [(4, 175.0, 0.25)]


def test_daily_windows_are_utc_and_end_exclusive(spark):
    summary = daily_summary(
        make_payments_at(spark, at(microseconds=-1), at(), at(days=3))
    )
    assert values(summary, "day_start", "day_end") == [
        (at(days=day), at(days=day + 1)) for day in (-1, 0, 3)
    ]


@pytest.mark.parametrize(
    ("seconds", "starting_minutes"),
    [
        ([180, 220, 260, 300, 340], [1, 2, 3]),
        ([0, 0, 0, 30, 59], [-4, -3, -2, -1, 0]),
        ([0, 10, 20, 30], []),
        ([0, 60, 120, 180, 300], []),
    ],
)
def test_five_payments_in_five_minutes_raise_alerts(spark, seconds, starting_minutes):
    alerts = velocity_alerts(
        make_payments_at(spark, *(at(seconds=second) for second in seconds))
    )
    assert values(alerts, "window_start") == [
        at(minutes=minute) for minute in starting_minutes
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    seconds=st.lists(st.integers(-3_000, 3_000), min_size=5, max_size=60),
    overlap=st.integers(1, 25),
    min_count=st.integers(1, 4),
)
def test_velocity_alerts_match_brute_force_counts(spark, seconds, overlap, min_count):
    slide = timedelta(seconds=30)
    counts = Counter(
        second // 30 - offset for second in seconds for offset in range(overlap)
    )
    payments = make_payments_at(spark, *(at(seconds=second) for second in seconds))
    alerts = velocity_alerts(payments, VelocityRule(min_count, overlap * slide, slide))
    assert values(alerts, "window_start", "txn_count_in_window") == [
        (at() + step * slide, count)
        for step, count in sorted(counts.items())
        if count >= min_count
    ]


def test_window_size_must_be_multiple_of_slide():
    with pytest.raises(ValueError):
        VelocityRule(size=timedelta(seconds=90))


def test_adjacent_alert_windows_merge_into_one_episode(spark):
    burst_timestamps = [at(minutes=minute) for minute in (0, 9, 19) for _ in range(5)]
    episodes = velocity_episodes(make_payments_at(spark, *burst_timestamps))
    assert values(
        episodes, "episode_start", "episode_end", "alert_count", "payment_count"
    ) == [
        (at(minutes=-4), at(minutes=14), 10, 10),
        (at(minutes=15), at(minutes=24), 5, 5),
    ]
