"""Tests for streaming jobs covering restarts, reprocessed micro-batches and late data."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, when

from swipelake import schemas
from swipelake.operators.sketches import HEAVY_HITTER_SUMMARY
from swipelake.session import STATE_PROVIDER, STATE_ROWS_PER_CORE, overriding
from swipelake.sources.tables import BatchTable, StateTable, Table
from swipelake.streaming import cards, claims, clean, gold, ingest, merchants, monitors
from swipelake.streaming.progress import log_batch
from swipelake.streaming.replay import slice_in_order, replay, state_store_conf_for
from swipelake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    await_all,
    running,
    start_appending,
    start_foreach_batch,
)
from tests.rows import (
    StreamingJobRunner,
    at,
    list_data_files,
    make_bronze_df,
    make_df,
    make_kafka_df,
    make_payload,
    state_rows,
    values,
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def sent(minutes, **changes):
    return {"kafka_timestamp": at(minutes=minutes), **changes}


def test_ingestion_resumes_without_loss_or_duplicates(spark, tmp_path, lake):
    runner = StreamingJobRunner(ingest.start_ingestion, tmp_path, table=lake.bronze)
    runner.run(make_kafka_df(spark, make_payload(), None))
    runner.repeat_last_batch()
    runner.run(make_kafka_df(spark, make_payload(), "made-up junk", first_offset=2))
    runner.run()
    assert values(lake.bronze.read(), "kafka_offset") == [0, 1, 2, 3]


def test_cleaning_keeps_existing_rows_and_is_idempotent(spark, tmp_path, lake):
    runner = StreamingJobRunner(
        clean.start_cleaning, tmp_path, silver=lake.silver, quarantine=lake.quarantine
    )
    runner.run(
        make_bronze_df(
            spark, {"transaction_id": "a"}, {"transaction_id": "b", "amount": 0.0}
        )
    )
    runner.repeat_last_batch()
    resends = [
        sent(-9, transaction_id="a", amount=7.0),
        sent(9e4, transaction_id="b", amount=7.0),
    ]
    runner.run(make_bronze_df(spark, *resends))
    assert values(lake.silver.read(), "transaction_id", "amount") == [
        ("a", 10.0),
        ("b", 7.0),
    ]
    assert values(lake.quarantine.read(), "rejection_reason") == ["non_positive_amount"]


@pytest.mark.parametrize("broken", ["silver", "quarantine"])
def test_cleaning_fails_when_either_sink_fails(spark, tmp_path, lake, broken):
    tables = {"silver": lake.silver, "quarantine": lake.quarantine}
    tables[broken] = lake.batch_table(broken, schemas.DISPUTE)
    with pytest.raises(StreamingQueryException):
        StreamingJobRunner(clean.start_cleaning, tmp_path, **tables).run(
            make_bronze_df(spark, {}, {"amount": 0.0})
        )


def test_enrichment_uses_latest_merchant_dimension(spark, tmp_path, lake, out):
    merchant_table = merchants.merchant_table(spark, out)
    silver = lake.batch_table("enriched", schemas.ENRICHED)
    tables = {"silver": silver, "quarantine": lake.quarantine}
    load_merchants = partial(merchants.current_merchants, merchant_table)
    runner = StreamingJobRunner(
        clean.start_enriched_cleaning, tmp_path, merchants=load_merchants, **tables
    )
    for index, category in enumerate(["old", "new"]):
        update = {"update_id": index, "merchant_id": "shop", "changed_at": at()}
        update |= {"change_type": "upsert", "category": category}
        merchants.apply_updates(
            merchant_table, make_df(spark, schemas.MERCHANT_UPDATE, [update])
        )
        runner.run(
            make_kafka_df(
                spark, make_payload(transaction_id=str(index)), first_offset=index
            )
        )
    assert values(silver.read(), "transaction_id", "category") == [
        ("0", "old"),
        ("1", "new"),
    ]


def test_quarantine_writes_nothing_for_batch_without_rejects(spark, tmp_path, lake):
    runner = StreamingJobRunner(clean.start_quarantine, tmp_path, table=lake.quarantine)
    runner.run(make_bronze_df(spark, {}))
    assert not list_data_files(lake.root)
    runner.run(make_bronze_df(spark, {"card_id": None}))
    runner.repeat_last_batch()
    assert lake.quarantine.read().count() == 1


def test_window_is_emitted_once_and_evicted_from_state(spark, tmp_path, lake):
    table = lake.gold("merchant_metrics")
    runner = StreamingJobRunner(gold.start_merchant_metrics, tmp_path, table=table)
    runs = [
        ({"a": 1, "b": 6, "c": 15}, "a"),
        ({"d": 18}, "a"),
        ({"too_late": 2, "y": 7, "e": 40}, "abcdy"),
        ({"a": 41}, "abcdy"),
    ]
    for minute_by_merchant, expected_merchants in runs:
        query = runner.run(
            make_bronze_df(
                spark, *(sent(t, merchant_id=m) for m, t in minute_by_merchant.items())
            )
        )
        assert values(table.read(), "merchant_id") == list(expected_merchants)
    assert state_rows(query) == 2


def test_rows_dropped_by_watermark_are_logged(spark, tmp_path, lake, caplog):
    runner = StreamingJobRunner(
        gold.start_merchant_metrics, tmp_path, table=lake.gold("merchant_metrics")
    )
    for minutes, expected_warnings in ((60, 0), (1, 1)):
        for progress in runner.run(make_bronze_df(spark, sent(minutes))).recentProgress:
            log_batch(progress)
        assert caplog.text.count("dropped 1 updates") == expected_warnings


def test_velocity_alert_counts_payments_across_runs(spark, tmp_path, lake):
    table = lake.gold("velocity_alerts")
    runner = StreamingJobRunner(gold.start_velocity_alerts, tmp_path, table=table)
    runner.run(make_bronze_df(spark, sent(0), sent(1), sent(2)))
    query = runner.run(make_bronze_df(spark, sent(3), sent(4), sent(60)))
    runner.repeat_last_batch()
    assert values(table.read(), "window_start", "txn_count_in_window") == [(at(), 5)]
    assert state_rows(query) == 5


def test_early_alert_fires_on_fifth_payment_and_updates_count(spark, tmp_path, out):
    table = gold.early_alerts_table(spark, out)
    runner = StreamingJobRunner(gold.start_early_alerts, tmp_path, table=table)
    for minutes, expected_counts in (([0, 0, 2, 4], []), ([4], [5]), ([2, 60], [6])):
        query = runner.run(make_bronze_df(spark, *map(sent, minutes)))
        assert values(table.read(), "txn_count_in_window") == expected_counts
        assert bool(list_data_files(out)) == bool(expected_counts)
    assert state_rows(query) == 5


def test_daily_summary_is_emitted_only_after_watermark_closes_day(
    spark, tmp_path, lake
):
    table = lake.gold("daily_summary")
    runner = StreamingJobRunner(gold.start_daily_summary, tmp_path, table=table)
    runner.run(make_bronze_df(spark, sent(5), sent(1449)))
    assert table.read().isEmpty()
    runner.run(make_bronze_df(spark, sent(1439), sent(1450)))
    runner.run()
    assert values(table.read(), "day_start", "transaction_count") == [(at(), 2)]


@pytest.mark.parametrize(
    ("job", "pace"), [("merchant_metrics", "30000"), ("velocity_alerts", "60000")]
)
def test_gold_jobs_use_their_own_trigger_intervals(lake, job, pace):
    lake.silver.create()
    checkpoint = lake.checkpoint(job)
    with running() as queries:
        query = gold.GOLD_JOBS[job](
            lake.silver.stream(checkpoint), lake.gold(job), checkpoint
        )
        queries.append(query)
        assert (
            query._jsq.streamingQuery().trigger().toString()
            == f"ProcessingTimeTrigger({pace})"
        )


def test_bounded_dedup_evicts_id_after_ten_minutes(spark, tmp_path, out):
    table = Table(spark, out, schemas.BRONZE)
    runner = StreamingJobRunner(clean.start_bounded_dedup, tmp_path, table=table)
    for minute_by_id in ({"a": 0, "b": 1}, {"a": 9.9}, {"c": 60}, {"a": 61}):
        rows = [
            sent(minute, transaction_id=txn_id)
            for txn_id, minute in minute_by_id.items()
        ]
        query = runner.run(make_bronze_df(spark, *rows))
    assert values(table.read(), "transaction_id") == ["a", "a", "b", "c"]
    assert {
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    } == {2}


def test_live_metrics_are_updated_by_late_payments(spark, tmp_path, out):
    table = gold.live_metrics_table(spark, out)
    runner = StreamingJobRunner(gold.start_live_metrics, tmp_path, table=table)
    runner.run(make_bronze_df(spark, {}, sent(9_000, event_time="soon")))
    runner.run(make_bronze_df(spark, sent(9_001, status="DECLINED")))
    runner.repeat_last_batch()
    metrics = gold.read_live_metrics(table)
    assert values(metrics, "window_start", "transaction_count", "approval_rate") == [
        (at(), 2, 0.5),
        (at(minutes=9_000), 1, 1.0),
    ]


def test_session_includes_payment_exactly_at_gap_boundary(spark, tmp_path, out):
    table = Table(spark, out, cards.SESSION)
    runner = StreamingJobRunner(cards.start_sessions, tmp_path, table=table)
    runner.run(make_bronze_df(spark, sent(0)))
    query = runner.run(
        make_bronze_df(spark, sent(30), sent(60.01), sent(100.01, card_id="other"))
    )
    assert values(table.read(), "first_at", "payment_count") == [
        (at(), 2),
        (at(minutes=60.01), 1),
    ]
    assert state_rows(query) == 1


def test_profile_counts_out_of_order_payment_without_replacing_latest(
    spark, tmp_path, out
):
    table = cards.profile_table(spark, out)
    runner = StreamingJobRunner(cards.start_profiles, tmp_path, table=table)
    runner.run(make_bronze_df(spark, sent(10, merchant_id="newer", country=None)))
    runner.run(make_bronze_df(spark, sent(-9_000, merchant_id="older")))
    runner.repeat_last_batch()
    profile = values(table.read(), "payment_count", "last_merchant_id", "last_country")
    assert profile == [(2, "newer", None)]


def test_card_testing_is_detected_across_batches_with_three_state_rows(
    spark, tmp_path, out
):
    table = BatchTable(spark, out, cards.CARD_TESTING_ALERT)
    runner = StreamingJobRunner(cards.start_card_testing, tmp_path, table=table)
    declines = [sent(step / 10, status="DECLINED") for step in range(20)]
    runner.run(make_bronze_df(spark, *declines, sent(-60, card_id="idle")))
    assert cards.recent_payments_table(spark, runner.checkpoint).read().count() == 3
    runner.run(make_bronze_df(spark, sent(3, transaction_id="hit"), sent(4)))
    runner.repeat_last_batch()
    assert values(table.read(), "transaction_id", "first_decline_at") == [
        ("hit", at(minutes=1.7))
    ]


def test_payments_are_evicted_from_join_state_after_claim_period(spark, tmp_path, out):
    def make_disputes_df(*days):
        rows = [
            {"dispute_id": day, "transaction_id": "t0000", "reported_at": at(days=day)}
            for day in days
        ]
        return make_df(spark, schemas.DISPUTE, rows)

    table = Table(spark, out, claims.CLAIM_MATCH)
    runner = StreamingJobRunner(claims.start_claim_matching, tmp_path, table=table)
    runner.run(make_bronze_df(spark, {}), make_disputes_df(0, 0))
    query = runner.run(
        make_bronze_df(spark, sent(30 * 1440, transaction_id="new")),
        make_disputes_df(14, 15, 30),
    )
    assert values(table.read(), "dispute_id") == [0, 14]
    (join_state,) = [
        op for op in query.lastProgress.stateOperators if "Join" in op.operatorName
    ]
    assert join_state.numRowsTotal == 2


def test_stale_update_does_not_override_newer_upsert_or_delete(spark, tmp_path, out):
    def make_updates_df(*changes):
        column_names = (
            "update_id",
            "merchant_id",
            "changed_at",
            "change_type",
            "category",
        )
        rows = [dict(zip(column_names, change, strict=True)) for change in changes]
        return make_df(spark, schemas.MERCHANT_UPDATE, rows)

    table = merchants.merchant_table(spark, out)
    runner = StreamingJobRunner(merchants.start_merchant_sync, tmp_path, table=table)
    runner.run(
        make_updates_df((1, "a", at(), "upsert", "new"), (2, "b", at(), "delete", None))
    )
    runner.run(
        make_updates_df(
            *((3 + n, m, at(days=-1), "upsert", "old") for n, m in enumerate("abc"))
        )
    )
    runner.repeat_last_batch()
    current_rows = values(merchants.current_merchants(table), "merchant_id", "category")
    assert current_rows == [("a", "new"), ("c", "old")]


def test_heavy_hitter_summary_respects_counter_limit(spark, tmp_path, out):
    table = StateTable(spark, out, HEAVY_HITTER_SUMMARY)
    runner = StreamingJobRunner(
        monitors.start_heavy_merchants, tmp_path, table=table, counters=10
    )
    for start in (0, 300):
        merchant_id = when(col("id") % 3 == 0, "hot").otherwise(
            col("id").cast("string")
        )
        runner.run(
            spark.range(start, start + 300).select(merchant_id.alias("merchant_id"))
        )
    runner.repeat_last_batch()
    summary = values(table.read(), "estimated_count", "merchant_id", "total_rows")
    estimate, *top_entry = summary[-1]
    assert len(summary) <= 10
    assert top_entry == ["hot", 600]
    assert 200 - 600 / 10 <= estimate <= 200


def test_replay_delivers_every_row_once_and_in_order(spark):
    batches = []

    def start_query(stream_df, checkpoint, trigger):
        return start_foreach_batch(
            stream_df,
            lambda df, _: batches.append(values(df, "n")),
            checkpoint,
            trigger,
        )

    unordered_df = spark.range(200).select((col("id") * 37 % 100).alias("n"))
    replay(start_query, slice_in_order(unordered_df, "n", at_least=4))
    assert len(batches) == 4
    assert [n for batch in batches for n in batch] == sorted([*range(100)] * 2)
    assert all(
        batch[-1] < next_batch[0]
        for batch, next_batch in zip(batches, batches[1:], strict=False)
    )


def test_large_stateful_replay_uses_rocksdb_state_store(spark, out):
    providers = set()

    def start_query(payments, **kwargs):
        providers.add(spark.conf.get(STATE_PROVIDER).rpartition(".")[2])
        return cards.start_profiles(payments, **kwargs)

    table = cards.profile_table(spark, out)
    with overriding(spark, {STATE_ROWS_PER_CORE.key: "1"}):
        history = slice_in_order(
            make_bronze_df(spark, *map(sent, range(20))), stateful=True
        )
        with state_store_conf_for(history):
            replay(start_query, history, table=table)
    assert providers == {"RocksDBStateStoreProvider"}
    assert values(table.read(), "payment_count") == [20]


def test_one_failing_stream_stops_the_others(spark, tmp_path, out):
    source = Table(spark, str(tmp_path / "numbers"), schemas.columns(id=schemas.LONG))
    spark.range(1).write.parquet(source.path)
    healthy_checkpoint, failing_checkpoint = (
        str(tmp_path / name) for name in ("healthy", "failing")
    )
    sink = Table(spark, out, source.schema)
    with pytest.raises(StreamingQueryException):
        await_all(
            start_appending(
                source.stream(healthy_checkpoint),
                sink,
                healthy_checkpoint,
                gold.ALERTS_TRIGGER,
            ),
            start_foreach_batch(
                source.stream(failing_checkpoint),
                lambda *_: 1 / 0,
                failing_checkpoint,
                AVAILABLE_NOW_TRIGGER,
            ),
        )
    assert not spark.streams.active
