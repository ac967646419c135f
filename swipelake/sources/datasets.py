"""Load tables from a data directory with one `<table>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from swipelake import schemas

TABLES = {
    "payment_messages": schemas.MESSAGE,
    "bronze_deliveries": schemas.BRONZE,
    "silver_payments": schemas.PAYMENT,
    "fault_ledger": schemas.LEDGER_LINE,
    "merchants": schemas.MERCHANT,
    "merchant_updates": schemas.MERCHANT_UPDATE,
    "disputes": schemas.DISPUTE,
    "dispute_outcomes": schemas.DISPUTE_OUTCOME,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )
