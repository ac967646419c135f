"""Fraud scoring with logistic regression on bucketed payment features.

Bucketing lets a linear model capture that both very small and very large amounts are suspicious,
and handles nulls, NaN and unseen values. It also keeps training cheap at any scale: payments with
identical features are counted in one pass, and a few Newton iterations then run on the weighted
counts, which gives the same solution as fitting on every payment.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, upper

from swipelake.functions.clock import timestamp_literal, seconds_between
from swipelake.operators.disputes import with_claims
from swipelake.operators.skew import HotKeys
from swipelake.operators.trailing import trailing_velocity
from swipelake.sources.scratch import stored, temporary_folder

MODEL_INPUTS = ("amount", "channel", "country", "status", "kafka_timestamp")
# Number of slots for feature hashing. Each slot in use gets a coefficient. Spark's Newton solver
# supports at most 4,096 features.
BAND_SLOTS = 4_000


def _log2_bucket_sql(value: str, low: int, high: int) -> str:
    """Return SQL for the log2 bucket of `value`. Null maps to `low` and NaN to `high`."""
    return f"floor(least(greatest(log2({value}), {low}), {high}))"


# Features are SQL expressions so that a saved model includes their definitions.
PAYMENT_FEATURES = {
    "amount_band": _log2_bucket_sql("amount", 2, 17),
    "ticket": f"concat_ws('/', channel, {_log2_bucket_sql('cbrt(amount)', 0, 5)})",
    "place": "concat_ws('/', channel, country)",
    "outcome": "concat_ws('/', channel, status)",
    "time_of_day": "pmod(unix_seconds(kafka_timestamp), 86400) div 10800",
}
# These features require the columns added by `with_card_history`.
HISTORY_FEATURES = {
    "burst": "least(count_5m, 6)",
    "busy_day": _log2_bucket_sql("count_24h", 0, 5),
    "pause": _log2_bucket_sql("sqrt(seconds_since_previous + 1)", -1, 8),
    "new_country": (
        f"concat(isnull(seconds_since_previous), {_log2_bucket_sql('cbrt(seconds_in_country)', 0, 6)})"
    ),
}


def with_card_history(payments: DataFrame) -> DataFrame:
    """Add the card's `trailing_velocity` and the seconds since its first payment in that country.

    The features are point-in-time correct: none depends on a later payment.
    """
    normalized = payments.withColumn("_country", coalesce(upper("country"), lit("")))
    keys = ("card_id", "_country")
    first_seen = normalized.groupBy(*keys).agg(
        F.min("kafka_timestamp").alias("_arrived_at")
    )
    history = HotKeys.find(normalized, *keys).join(
        trailing_velocity(normalized), first_seen
    )
    elapsed = seconds_between("_arrived_at", "kafka_timestamp")
    return history.withColumn("seconds_in_country", elapsed).drop(
        "_country", "_arrived_at"
    )


def train(
    labelled: DataFrame, features: Mapping[str, str] = PAYMENT_FEATURES
) -> PipelineModel:
    """Fit a model that predicts the probability of `is_fraud`."""
    slots = (
        f"string(pmod(hash('{name}', {sql}), {BAND_SLOTS}))"
        for name, sql in features.items()
    )
    slots_sql = ", ".join(slots)
    bucketizer = SQLTransformer(
        statement=f"SELECT *, array({slots_sql}) AS bands FROM __THIS__"
    )
    vectorizer = CountVectorizer(
        inputCol="bands", outputCol="features", vocabSize=BAND_SLOTS
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="count",
        predictionCol="score",
        regParam=1e-3,
        tol=1e-3,
    )

    label = col("is_fraud").cast("double").alias("label")
    with temporary_folder(labelled.sparkSession, "training") as scratch_dir:
        counts = stored(
            bucketizer.transform(labelled).groupBy("bands", label).count(), scratch_dir
        )
        if counts.isEmpty():
            raise ValueError("there are no payments to learn from")
        fitted = Pipeline(stages=[vectorizer, regression]).fit(counts)
    return PipelineModel([bucketizer, *fitted.stages])


def with_score(payments: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `score`, the estimated probability of fraud."""
    return model.transform(payments).select(*payments.columns, "score")


def backtest(payments: DataFrame, disputes: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on payments before `cutoff` and return scores and true labels for the rest.

    To avoid leakage, features use only past data and claims on scored payments affect only labels.
    """
    history = with_card_history(
        payments.select("transaction_id", "card_id", *MODEL_INPUTS)
    )
    labelled = stored(with_claims(history.drop("card_id", "amount_24h"), disputes))
    is_training = col("kafka_timestamp") < timestamp_literal(cutoff)
    model = train(labelled.where(is_training), PAYMENT_FEATURES | HISTORY_FEATURES)
    return with_score(labelled.where(~is_training), model).select(
        "transaction_id", "is_fraud", "score"
    )
