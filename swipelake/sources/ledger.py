"""The producer's fault ledger, stored as JSON Lines with one record per injected fault."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.schemas import LEDGER_LINE


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger at `path`. Fail on malformed records, which would invalidate the score."""
    return spark.read.schema(LEDGER_LINE).option("mode", "FAILFAST").json(path)


def append_ledger(entries_df: DataFrame, path: str) -> None:
    entries_df.select(*LEDGER_LINE.names).write.mode("append").json(path)
