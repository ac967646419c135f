"""Queries that train and apply machine learning models on payment history."""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from swipelake.models import anomaly, forecast, fraud, segments
from swipelake.operators.backtests import evaluate_thresholds
from swipelake.operators.disputes import with_claims
from swipelake.sources.datasets import load
from swipelake.sources.scratch import new_scratch_path
from swipelake.sources.tables import BatchTable
from swipelake.streaming.replay import slice_in_order, replay
from swipelake.streaming.scoring import SCORE, start_scoring

TRAINING_END = datetime(2026, 9, 28, tzinfo=UTC)


def fraud_score_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Train a fraud model on payments, velocity and claims, and score payments after `cutoff`."""
    payments_df = load(spark, data_dir, "silver_payments")
    return fraud.backtest(payments_df, load(spark, data_dir, "disputes"), cutoff)


def fraud_score_cutoffs(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Compute review volume, precision and recall per score threshold on held-out payments."""
    return evaluate_thresholds(fraud_score_model(spark, data_dir, cutoff))


def fraud_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud model on Silver, save it, then use it to score the Bronze stream."""
    output_dir = new_scratch_path(spark, "scoring")
    payments_df = load(spark, data_dir, "silver_payments")
    fraud.train(with_claims(payments_df, load(spark, data_dir, "disputes"))).save(
        f"{output_dir}/model"
    )

    scores_table = BatchTable(spark, f"{output_dir}/scores", SCORE)
    bronze_df = load(spark, data_dir, "bronze_deliveries").drop(
        "raw_json", "event_time"
    )
    model = PipelineModel.load(f"{output_dir}/model")
    replay(start_scoring, slice_in_order(bronze_df), model=model, table=scores_table)
    return scores_table.read()


def merchant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchants into five segments by volume, ticket size, approval rate and online share."""
    return segments.segment_merchants(load(spark, data_dir, "silver_payments"))


def volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Forecast one week of hourly volume per channel and return it alongside the actuals."""
    return forecast.forecast_volume(load(spark, data_dir, "silver_payments"), cutoff)


def card_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment against its card's baseline amounts, hours, countries and merchants."""
    return anomaly.anomaly_scores(load(spark, data_dir, "silver_payments"))
