"""Insert-only merges that add the first row for each key not already in the target table.

Small batches are broadcast and joined to the table's keys. For larger ones, a `BatchTable` keeps a
bucketed key index so that only the batch is shuffled. The index is derived from the table and
updated just before each use. Updates are crash-safe, and each key is indexed only once.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipelake.operators.keyed import first_per_key, first_per_new_key
from swipelake.session import planned_cores
from swipelake.sources.delta import DeltaTable
from swipelake.sources.tables import Batch, BatchTable

_BUCKETS_PER_CORE = 4
_INDEXED_MARKER_PREFIX = "_covers-"


def insert_new(
    table: BatchTable | DeltaTable,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    batch: Batch | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Insert each new key's first row by `order_by`, after `transform`. Keys must not be null."""
    if isinstance(table, DeltaTable):
        table.merge_new(transform(first_per_key(df, keys, order_by)), keys)
    elif not (batch and table.holds(batch)):
        key_lookup = partial(indexed_matches, table) if table.exists() else None
        table.append(
            transform(first_per_new_key(df, table.read(), keys, order_by, key_lookup)),
            batch,
        )


def indexed_matches(table: BatchTable, wanted: DataFrame) -> DataFrame:
    """Return the `wanted` keys that exist in `table`, without shuffling or sorting its history."""
    keys = wanted.columns
    index_root = table.side_folder("-".join(["keys", *keys]))
    existing_buckets = table.files.last_name(f"{index_root}/*")
    num_buckets = (
        int(existing_buckets)
        if existing_buckets
        else _BUCKETS_PER_CORE * planned_cores(table.spark)
    )
    index_dir = table.files.qualified(f"{index_root}/{num_buckets}")
    _update_key_index(table, keys, index_dir, num_buckets)

    with _temporary_table_name(table.spark) as table_name:
        table.spark.sql(
            f"CREATE TABLE {table_name} ({wanted.schema.toNullable().toDDL()}) USING parquet"
            f" OPTIONS (recursiveFileLookup true) CLUSTERED BY ({', '.join(keys)})"
            f" INTO {num_buckets} BUCKETS LOCATION :folder",
            args={"folder": index_dir},
        )
        index_df = table.spark.table(table_name)
    lookup_keys_df = (
        wanted.distinct().repartition(num_buckets, *keys).hint("shuffle_hash")
    )
    return index_df.join(lookup_keys_df, keys, "left_semi")


def _update_key_index(
    table: BatchTable, keys: Sequence[str], index_dir: str, num_buckets: int
) -> None:
    """Index batches missing from `index_dir`. One rename commits their keys and batch markers."""
    indexed_labels = {
        name.removeprefix(_INDEXED_MARKER_PREFIX)
        for name in table.files.names(f"{index_dir}/*/{_INDEXED_MARKER_PREFIX}*")
    }
    if not (missing_labels := sorted(set(table.labels()) - indexed_labels)):
        return
    new_keys_df = (
        table.read_labelled().where(col("batch").isin(missing_labels)).select(*keys)
    )
    with table.files.temporary(
        table.files.qualified(f"{table.path}/_staging-")
    ) as staging_dir:
        with _temporary_table_name(table.spark) as table_name:
            writer = new_keys_df.repartition(num_buckets, *keys).write.bucketBy(
                num_buckets, *keys
            )
            writer.saveAsTable(table_name, "parquet", path=staging_dir)
        for label in missing_labels:
            table.files.make(f"{staging_dir}/{_INDEXED_MARKER_PREFIX}{label}")
        table.files.rename(staging_dir, f"{index_dir}/{uuid4().hex}")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table, dropped on exit. Bucketing requires a catalog table."""
    table_name = f"swipelake_keys_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
