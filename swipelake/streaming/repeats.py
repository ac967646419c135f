"""Streaming deduplication that tolerates key skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

_SOURCE_PARTITION = "_reader"


def deduplicate_within_watermark(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key within the watermark delay of `stream_df`.

    Spark does not deduplicate before the shuffle, so all rows for a hot key would go to one task.
    Deduplicating per source partition first leaves only one row per key and partition.
    """
    return (
        stream_df.withColumn(_SOURCE_PARTITION, spark_partition_id())
        .dropDuplicatesWithinWatermark([*keys, _SOURCE_PARTITION])
        .drop(_SOURCE_PARTITION)
        .dropDuplicatesWithinWatermark(list(keys))
    )
