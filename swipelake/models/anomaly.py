"""Unsupervised anomaly scoring of payments against each card's behavioral profile.

Profiles count sessions (the `outings` column), each one day of a card's activity in one country.
A burst of fifty payments is therefore a single session and cannot dominate the baseline. The score
is the sum of four signals, each a surprisal in nats: roughly the log of how much less likely the
payment is than a typical one on that card. New cards are not treated as anomalous.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_distinct,
    greatest,
    lit,
    log,
    log1p,
    map_from_entries,
    pmod,
    struct,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from swipelake.functions.clock import DAY, period_number
from swipelake.functions.payload import is_finite
from swipelake.operators.skew import HotKeys

_DAY_PART = timedelta(hours=4)
# Smooth each card's variance with this many pseudo-sessions whose log amounts have variance 1.
_PRIOR_SESSIONS = 3
# Log amounts follow a heavy-tailed Student's t, so one large purchase does not score too highly.
_DEGREES_OF_FREEDOM = 4
# Downweighted because a new merchant is far more common than a new country or time of day.
_MERCHANT_WEIGHT = 0.25


def anomaly_scores(payments: DataFrame) -> DataFrame:
    """Return one row per payment with the four signals, their sum and the strongest signal."""
    features = _extract_features(payments)
    visits = features.groupBy("card_id", "merchant_id").agg(
        count_distinct("day").alias("visits")
    )
    enriched = HotKeys.find(features, "card_id", "merchant_id").join(
        features.drop("day"), visits
    )
    enriched = HotKeys.find(features, "card_id").join(
        enriched.drop("merchant_id"), _build_card_profiles(features)
    )

    signals = {
        "amount": _amount_surprisal(),
        "hour": _category_surprisal(col("by_day_part")[col("day_part")]),
        "country": _category_surprisal(col("by_country")[col("country")]),
        "merchant": _MERCHANT_WEIGHT * _category_surprisal(col("visits")),
    }
    scored = enriched.select(
        "transaction_id",
        "card_id",
        *(
            surprisal.alias(f"{signal}_surprise")
            for signal, surprisal in signals.items()
        ),
    )
    total = sum(col(f"{signal}_surprise") for signal in signals)
    top_signal = greatest(
        *(
            struct(col(f"{s}_surprise").alias("size"), lit(s).alias("sign"))
            for s in signals
        )
    )
    return scored.withColumns(
        {"anomaly_score": total, "main_sign": when(total > 0, top_signal["sign"])}
    )


def _extract_features(payments: DataFrame) -> DataFrame:
    country = upper("country")
    log_amount = log("amount")
    return payments.select(
        "transaction_id",
        "card_id",
        "merchant_id",
        when(is_finite(log_amount), log_amount).alias("log_amount"),
        period_number("kafka_timestamp", DAY).alias("day"),
        pmod(period_number("kafka_timestamp", _DAY_PART), DAY // _DAY_PART).alias(
            "day_part"
        ),
        # Map anything but a two-letter code to a single unknown country to bound profile size.
        when(country.rlike(r"\A[A-Z]{2}\z"), country).otherwise("").alias("country"),
    )


def _build_card_profiles(features: DataFrame) -> DataFrame:
    """Compute per-card session counts (total, by country, by day part) and log-amount stats."""
    day_parts = [f"part_{index}" for index in range(DAY // _DAY_PART)]
    log_amount = col("log_amount")
    sessions = features.groupBy("card_id", "country", "day").agg(
        avg(log_amount).alias("level"),
        avg(log_amount * log_amount).alias("square"),
        *(
            F.max((col("day_part") == n).cast("int")).alias(name)
            for n, name in enumerate(day_parts)
        ),
    )
    sum_columns = ["level", "square", *day_parts]
    country_stats = sessions.groupBy("card_id", "country").agg(
        F.count("*").alias("outings"),
        F.count("level").alias("priced"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    n_with_amount = F.sum("priced")
    mean = try_divide(F.sum("level"), n_with_amount)
    sum_sq_dev = greatest(F.sum("square") - n_with_amount * mean * mean, lit(0.0))
    return country_stats.groupBy("card_id").agg(
        F.sum("outings").alias("outings"),
        mean.alias("mean"),
        ((sum_sq_dev + _PRIOR_SESSIONS) / (n_with_amount + _PRIOR_SESSIONS)).alias(
            "variance"
        ),
        array(*map(F.sum, day_parts)).alias("by_day_part"),
        map_from_entries(collect_list(struct("country", "outings"))).alias(
            "by_country"
        ),
    )


def _category_surprisal(count: Column) -> Column:
    """Return the surprisal of a value seen in `count` of a card's sessions, including this one."""
    return log(col("outings") / count)


def _amount_surprisal() -> Column:
    z_squared = (col("log_amount") - col("mean")) ** 2 / col("variance")
    return zeroifnull(
        (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(z_squared / _DEGREES_OF_FREEDOM)
    )
