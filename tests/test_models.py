"""Tests for the ML jobs, covering held-out accuracy and data leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, desc, lit, when

from swipelake.models import anomaly, forecast, fraud, segments
from swipelake.operators.cleaning import to_silver
from swipelake.operators.disputes import with_claims
from swipelake.plans import learning
from swipelake.plans.learning import TRAINING_END
from swipelake.sources.datasets import load
from swipelake.sources.tables import BatchTable
from swipelake.streaming.scoring import SCORE, start_scoring
from tests.rows import (
    NAN,
    StreamingJobRunner,
    at,
    make_bronze_df,
    collect_records,
    values,
)


def area_under_curve(scores: pd.Series, is_fraud: pd.Series) -> float:
    return (scores.rank()[is_fraud].mean() - (is_fraud.sum() + 1) / 2) / (
        ~is_fraud
    ).sum()


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_fraud_model_meets_auc_threshold_on_holdout(spark, sample_dir, sample_payments):
    scored_pdf = to_pandas(learning.fraud_score_model(spark, sample_dir))
    assert (
        len(scored_pdf)
        == sample_payments.where(col("kafka_timestamp") >= TRAINING_END).count()
    )
    assert area_under_curve(scored_pdf.score, scored_pdf.is_fraud) > 0.85


def test_backtest_does_not_leak_future_payments_or_claims(
    spark, awkward_dir, cluster_plans
):
    payments_df, disputes_df = (
        load(spark, awkward_dir, n) for n in ("silver_payments", "disputes")
    )
    timestamp = col("kafka_timestamp")
    train_disputes_df = disputes_df.join(
        payments_df.where(timestamp < TRAINING_END), "transaction_id", "semi"
    )
    earlier_payments_df = payments_df.where(
        timestamp < TRAINING_END + timedelta(days=6)
    )

    full_pdf, truncated_pdf = (
        to_pandas(fraud.backtest(*inputs, TRAINING_END)).set_index("transaction_id")
        for inputs in (
            (payments_df, disputes_df),
            (earlier_payments_df, train_disputes_df),
        )
    )
    assert full_pdf.score.between(0, 1).all()
    assert 0 < len(truncated_pdf) < len(full_pdf)
    assert np.allclose(truncated_pdf.score, full_pdf.score[truncated_pdf.index])


def test_streaming_scores_are_calibrated(spark, sample_dir, sample_payments):
    scored_pdf = to_pandas(learning.fraud_score_stream(spark, sample_dir))
    labelled_df = with_claims(sample_payments, load(spark, sample_dir, "disputes"))
    fraud_rate = labelled_df.where("is_fraud").count() / labelled_df.count()
    silver_df = to_silver(load(spark, sample_dir, "bronze_deliveries"))
    assert sorted(
        zip(scored_pdf.transaction_id, scored_pdf.card_id, strict=True)
    ) == values(silver_df, "transaction_id", "card_id")
    assert scored_pdf.score.between(0, 1).all()
    assert fraud_rate / 2 < scored_pdf.score.mean() < fraud_rate * 2


def test_saved_model_streaming_scores_match_batch(spark, sample_payments, tmp_path):
    model = fraud.train(sample_payments.withColumn("is_fraud", col("amount") > 5_000))
    model.save(str(tmp_path / "model"))
    edge_cases = [
        {"amount": NAN},
        {"channel": None, "country": "unseen", "status": None},
        {},
    ]
    bronze_df = make_bronze_df(spark, *edge_cases)

    table = BatchTable(spark, str(tmp_path / "scores"), SCORE)
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    runner = StreamingJobRunner(
        start_scoring, tmp_path, model=loaded_model, table=table
    )
    runner.run(bronze_df.where("kafka_offset = 0"))
    runner.run(bronze_df)
    runner.repeat_last_batch()
    batch_scores_df = fraud.with_score(bronze_df, model)
    assert values(table.read(), *SCORE.names) == values(batch_scores_df, *SCORE.names)
    assert table.read().where("score BETWEEN 0 AND 1").count() == 3


def test_training_raises_on_empty_input(sample_payments):
    with pytest.raises(ValueError):
        fraud.train(sample_payments.withColumn("is_fraud", lit(False)).limit(0))


def test_merchant_clusters_are_compact_and_converged(spark, sample_dir):
    merchants_pdf = to_pandas(learning.merchant_segments(spark, sample_dir))
    features = merchants_pdf[
        ["payments", "mean_amount", "approval_rate", "online_share"]
    ].astype(float)
    features[["payments", "mean_amount"]] = np.log(
        features[["payments", "mean_amount"]]
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(merchants_pdf.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == merchants_pdf.segment).mean() >= 0.95
    within_cluster_distances = distances[
        np.arange(len(merchants_pdf)), merchants_pdf.segment
    ]
    assert within_cluster_distances.sum() <= 0.6 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("amounts", [[10.0], [10.0, 10.0], [10.0, NAN, 99.0]])
def test_segmentation_handles_degenerate_inputs(spark, amounts):
    rows = [
        {"merchant_id": str(i), "amount": amount} for i, amount in enumerate(amounts)
    ]
    segment_ids = values(
        segments.segment_merchants(make_bronze_df(spark, *rows)), "segment"
    )
    assert len(segment_ids) == len(amounts)
    assert set(segment_ids) <= set(range(5))


def test_forecast_beats_mean_baseline_without_leakage(
    spark, sample_dir, sample_payments
):
    train_df = sample_payments.where(col("kafka_timestamp") < TRAINING_END)
    forecast_pdf = to_pandas(
        learning.volume_forecast(spark, sample_dir).orderBy("hour_start", "channel")
    )
    train_only_pdf = to_pandas(
        forecast.forecast_volume(train_df, TRAINING_END).orderBy(
            "hour_start", "channel"
        )
    )
    baseline = forecast_pdf.channel.map(to_pandas(train_df).channel.value_counts()) / (
        14 * 24
    )

    assert len(forecast_pdf) == 3 * 168
    assert np.allclose(forecast_pdf.forecast_count, train_only_pdf.forecast_count)
    squared_error = (
        (forecast_pdf.forecast_count - forecast_pdf.actual_count) ** 2
    ).sum()
    assert squared_error <= 0.8 * ((baseline - forecast_pdf.actual_count) ** 2).sum()


def test_main_anomaly_signal_is_identified_during_bursts(spark, either_plan):
    anomalies = {
        "amount": {"amount": 90_000.0},
        "hour": {"kafka_timestamp": at(hours=13)},
        "country": {"country": "GB"},
        "merchant": {"merchant_id": "new"},
    }
    bursts = [
        overrides | {"transaction_id": signal}
        for signal, overrides in anomalies.items()
    ] * 50
    history = [{"kafka_timestamp": at(days=day)} for day in range(1, 31)]
    payments_df = make_bronze_df(
        spark, *bursts, *history, {"card_id": "no history", "amount": NAN}
    )
    ranked = collect_records(
        anomaly.anomaly_scores(payments_df).orderBy(desc("anomaly_score"))
    )
    assert all(
        row["transaction_id"] == row["main_sign"] for row in ranked[: len(bursts)]
    )
    assert (ranked[-1]["anomaly_score"], ranked[-1]["main_sign"]) == (0, None)


def test_anomaly_scores_predict_fraud_without_labels(spark, sample_dir):
    scores_df = learning.card_anomaly_scores(spark, sample_dir)
    labelled_pdf = to_pandas(
        with_claims(scores_df, load(spark, sample_dir, "disputes"))
    )
    assert area_under_curve(labelled_pdf.anomaly_score, labelled_pdf.is_fraud) > 0.75


def test_most_frequent_category_affects_score_at_high_cardinality(spark):
    is_fraud = col("id") >= 12_000
    country = when(is_fraud, "busiest").otherwise((col("id") % 1_200).cast("string"))
    constants = {
        "amount": 10.0,
        "channel": "POS",
        "status": "APPROVED",
        "kafka_timestamp": at(),
    }
    payments_df = spark.range(62_000).select(
        country.alias("country"), is_fraud.alias("is_fraud")
    )
    payments_df = payments_df.withColumns(
        {name: lit(value) for name, value in constants.items()}
    )
    scored_df = fraud.with_score(payments_df.distinct(), fraud.train(payments_df))
    assert values(scored_df.where("score > 0.5"), "country") == ["busiest"]
