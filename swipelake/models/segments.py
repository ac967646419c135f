"""Merchant segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from swipelake.functions.draws import DEFAULT_SEED
from swipelake.functions.measures import is_approved
from swipelake.functions.payload import is_finite
from swipelake.sources.scratch import stored

# A standard deviation below this is floating-point noise in a constant feature.
_SPREAD_EPSILON = 1e-12


def merchant_features(payments: DataFrame) -> DataFrame:
    """Compute each merchant's payment count, mean amount, approval rate and online share."""
    return payments.groupBy("merchant_id").agg(
        count("*").alias("payments"),
        avg("amount").alias("mean_amount"),
        (count_if(is_approved()) / count("*")).alias("approval_rate"),
        (count_if(col("channel") == "ECOM") / count("*")).alias("online_share"),
    )


def segment_merchants(
    payments: DataFrame, segments: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return `merchant_features` with each merchant's cluster id in `segment`.

    Payment count and mean amount are log-transformed, and all four features are standardised.
    Constant features and non-finite values are set to zero, the standardised mean.
    """
    merchants = stored(merchant_features(payments))
    features = [
        log("payments"),
        log("mean_amount"),
        col("approval_rate"),
        col("online_share"),
    ]
    features = [when(is_finite(feature), feature) for feature in features]
    moments = [struct(avg(feature), stddev_pop(feature)) for feature in features]
    stats = merchants.agg(*moments).collect()[0]
    scaled_features = array(
        *(
            (
                zeroifnull((feature - mean) / std)
                if std and std > _SPREAD_EPSILON
                else lit(0.0)
            )
            for feature, (mean, std) in zip(features, stats, strict=True)
        )
    )

    # Spark's k-means fails unless initialisation finds at least k distinct points.
    k = merchants.select(scaled_features).distinct().limit(segments).count()
    if k < 2:
        return merchants.withColumn("segment", lit(0))
    kmeans = KMeans(
        k=k, initSteps=k, seed=seed, maxIter=100, tol=1e-2, predictionCol="segment"
    )
    vectors = merchants.withColumn("features", array_to_vector(scaled_features))
    return kmeans.fit(vectors).transform(vectors).drop("features")
