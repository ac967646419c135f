"""Tables that support upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit
from pyspark.sql.types import StructType

from swipelake.operators.keyed import first_per_key
from swipelake.operators.skew import fits_broadcast
from swipelake.schemas import LONG, columns
from swipelake.sources.scratch import cached
from swipelake.sources.tables import Batch, BatchTable


class KeyedTable:
    """A merge-on-read table with one current row per key. Key comparisons are null-safe.

    An upsert appends only the changed rows with a higher revision, so its cost scales with the
    batch rather than the table. Reads return the latest revision per key, and `compact` removes
    older revisions. `partition_by` must be a low-cardinality key column, such as a date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition_by: str | None = None,
    ):
        self.schema = schema
        self.keys = list(keys)
        self.revisions = BatchTable(
            spark, path, columns(schema, revision=LONG), partition_by
        )

    def exists(self) -> bool:
        return self.revisions.exists()

    def read(self) -> DataFrame:
        return self._newest(self.revisions.read())

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `df`, pruning unrelated partitions."""
        stored_df = self.revisions.read()
        if not self.exists():
            return self._newest(stored_df)
        if partition_col := self.revisions.partition_by:
            partition_values = [
                value for (value,) in df.select(partition_col).distinct().collect()
            ]
            stored_df = stored_df.where(
                col(partition_col).isin(partition_values) | col(partition_col).isNull()
            )
        keys_df = df.select(*(col(key).alias(f"_{key}") for key in self.keys))
        if fits_broadcast(keys_df):
            keys_df = broadcast(keys_df)
        join_conditions = [col(key).eqNullSafe(col(f"_{key}")) for key in self.keys]
        return self._newest(stored_df.join(keys_df, join_conditions, "left_semi"))

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Upsert `df`, which must have unique keys. An already committed `batch` is skipped."""
        revision = lit(self.revisions.batch_count()).cast("long")
        self.revisions.append(
            df.withColumn("revision", revision), batch, keep_empty=False
        )

    def accumulate(self, deltas: DataFrame, batch: Batch) -> None:
        """Add `deltas` to the stored totals for each key. Idempotent per `batch`."""
        if self.revisions.holds(batch):
            return
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        with cached(deltas):
            combined_df = deltas.unionByName(self.matching(deltas))
            self.upsert(combined_df.groupBy(*self.keys).agg(*sum_exprs), batch)

    def compact(self) -> None:
        """Rewrite the table, keeping only the latest revision per key."""
        self.revisions.replace(self.read().withColumn("revision", lit(0).cast("long")))

    def _newest(self, revisions: DataFrame) -> DataFrame:
        return first_per_key(revisions, self.keys, [desc("revision")]).select(
            *self.schema.names
        )
