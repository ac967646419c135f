"""Delta Lake table backend. Requires the Delta connector on the classpath."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from swipelake.sources.tables import BYTE_LIMIT, Batch, Table


class DeltaTable(Table):
    """A replacement for `Table` and `BatchTable` that uses the Delta log for atomic writes."""

    format = "delta"
    order_by = None

    def exists(self) -> bool:
        return self.files.count(f"{self.path}/_delta_log/*.json") > 0

    def create(self) -> None:
        if not self.exists():
            self._writer(self.read()).mode("ignore").save(self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return super().read()
        return (
            self.spark.read.format(self.format)
            .load(self.path)
            .select(*self.schema.names)
        )

    def stream(
        self,
        checkpoint: str,
        options: Mapping[str, str] | None = None,
        across_rebuilds: bool = False,
    ) -> DataFrame:
        """Stream all appended rows. Ignores the byte limit, as a commit's files are unordered."""
        self._require()
        read_options = {
            key: value for key, value in (options or {}).items() if key != BYTE_LIMIT
        }
        reader = self.spark.readStream.format(self.format)
        reader = reader.options(skipChangeCommits=across_rebuilds, **read_options)
        return reader.load(self.path).select(*self.schema.names)

    def append(
        self, df: DataFrame, batch: Batch | None = None, keep_empty: bool = True
    ) -> None:
        """Append `df`. Delta skips a `batch` number already committed by the same writer."""
        txn_options = (
            {"txnAppId": batch.writer, "txnVersion": batch.number} if batch else {}
        )
        if keep_empty or not df.isEmpty():
            self._writer(df).mode("append").options(**txn_options).save(self.path)

    def merge_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Run an idempotent, insert-only merge on `keys`. `df` must have one row per key."""
        self.create()
        merge_condition = " AND ".join(f"stored.{key} = new.{key}" for key in keys)
        df.sparkSession.sql(
            f"MERGE INTO delta.`{self.path}` AS stored USING {{new}} AS new ON {merge_condition}"
            " WHEN NOT MATCHED THEN INSERT *",
            new=df.select(*self.schema.names),
        )

    def replace(self, df: DataFrame) -> None:
        """Rewrite the table from `df`, which must hold the same rows. Streams skip this commit."""
        self._writer(df).mode("overwrite").options(dataChange=False).save(self.path)

    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. Delta retains the previous version's files."""
        self._writer(df).mode("overwrite").save(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(*self.schema.names).write.format(self.format)
