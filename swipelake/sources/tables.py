"""Tables stored as plain Parquet.

Spark's file sink gives streams exactly-once appends, but `foreachBatch` and batch writes have no
such guarantee. `BatchTable` provides it by writing to a hidden staging directory, then renaming it
to the batch's path. This requires atomic renames and a single writer per table; on object stores
without atomic renames, use `sources.delta`.
"""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from swipelake.schemas import LONG, TEXT, columns
from swipelake.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

BYTE_LIMIT = "maxBytesPerTrigger"
_REWRITE = "rewrite"
_REBUILD = "rebuild"
_ORDERED = "_ordered"


@dataclass(frozen=True)
class Batch:
    """An idempotency key used to detect duplicate writes. Defaults to a new, unique key."""

    writer: str = field(default_factory=lambda: uuid4().hex)
    number: int = 0

    def __post_init__(self):
        if not re.fullmatch(r"[\w.-]+", self.writer, re.ASCII):
            raise ValueError(
                f"use only letters, digits, '_', '.' and '-' in {self.writer!r}"
            )

    @property
    def label(self) -> str:
        return f"{self.writer}-{self.number}"


class Table:
    """A path-based Parquet table: an external input or the output of a streaming file sink."""

    format = "parquet"

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.files = HadoopFileSystem(spark, path)

    def exists(self) -> bool:
        return self.files.exists(self.path)

    def create(self) -> None:
        """Create the table directory so that a stream can start before any rows are written."""
        self.files.make(self.path)

    def size(self) -> int:
        """Return the size on disk in bytes."""
        return self.files.size(self.path) if self.exists() else 0

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table does not exist."""
        if not self.exists():
            return _empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_existing(self) -> DataFrame:
        """Like `read`, but raise on a missing path so a typo is not mistaken for an empty input."""
        self._require()
        return self.read()

    def edition(self) -> int:
        """Return a counter that increases when a rebuild replaces rows a stream may have read."""
        return 0

    def read_rebuilt(self) -> DataFrame | None:
        """Return the rebuilt rows if the table starts with an identifiable rebuild, else None."""
        return None

    def stream(
        self, checkpoint: str, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Stream existing and newly appended rows for the query that owns `checkpoint`."""
        self._require()
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        parent, sep, name = self.path.rpartition("/")
        path = f"{parent}{sep}{{{name}}}" if name.endswith(".parquet") else self.path
        return (
            self.spark.readStream.schema(self.schema)
            .options(**options or {})
            .parquet(path)
        )

    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends `df` with exactly-once semantics."""
        writer = df.select(*self.schema.names).writeStream
        return writer.format(self.format).option("path", self.path)

    def _require(self) -> None:
        if not self.files.exists(self.path):
            raise FileNotFoundError(self.path)


class BatchTable(Table):
    """A table with atomic, idempotent batch writes.

    Rows are stored in `generation=<n>/batch=<label>/`, and the highest generation is current.
    Replacing the contents starts a new generation and retains the old files for active readers.

    With `order_by`, each write is range-partitioned on that column and streams read its files in
    that order. A stream can then limit its micro-batch size without causing late data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        order_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.partition_by = partition_by
        self.order_by = order_by

    def exists(self) -> bool:
        return self._generation() > 0

    def size(self) -> int:
        return self.files.size(self._folder(self._generation())) if self.exists() else 0

    def holds(self, batch: Batch) -> bool:
        return self.files.count(f"{self.path}/generation=*/batch={batch.label}") > 0

    def batch_count(self) -> int:
        """Return the number of batches in the current generation."""
        return self.files.count(f"{self._folder(self._generation())}/batch=*")

    def labels(self) -> list[str]:
        """Return the batch labels in the current generation."""
        dir_names = self.files.names(f"{self._folder(self._generation())}/batch=*")
        return [name.removeprefix("batch=") for name in dir_names]

    def side_folder(self, name: str) -> str:
        """Return a path, hidden from readers, for data derived from the current generation."""
        return f"{self._folder(self._generation())}/_{name}"

    def edition(self) -> int:
        return self._rebuilds_after(1)

    def read_rebuilt(self) -> DataFrame | None:
        path = f"{self._folder(self._generation())}/batch={_REBUILD}"
        return (
            Table(self.spark, path, self.schema).read()
            if self.files.exists(path)
            else None
        )

    def read(self) -> DataFrame:
        return self.read_labelled().select(*self.schema.names)

    def read_labelled(self) -> DataFrame:
        """Read the current rows, with each row's batch label in the `batch` column."""
        schema = columns(self.schema, batch=TEXT)
        generation = self._generation()
        if not generation:
            return _empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self._folder(generation))

    def stream(
        self,
        checkpoint: str,
        options: Mapping[str, str] | None = None,
        across_rebuilds: bool = False,
    ) -> DataFrame:
        """Stream a snapshot of the table as of the query's first start, then every appended batch.

        The starting generation is recorded in `checkpoint` and later rewrites are skipped, so
        compaction sends no duplicates downstream. A later rebuild fails the query, which would
        otherwise miss its changes. Set `across_rebuilds` to continue if the query's output is
        corrected by other means.
        """
        self._require()
        checkpoint_fs = HadoopFileSystem(self.spark, checkpoint)
        start_gen = _parse_partition_number(
            checkpoint_fs.last_name(f"{checkpoint}/first-generation=*")
        )
        if not start_gen:
            start_gen = max(self._generation(), 1)
            checkpoint_fs.make(f"{checkpoint}/first-generation={start_gen}")
        generation = col("generation")
        label = col("batch")
        predicate = (generation == start_gen) | (generation > start_gen) & ~label.isin(
            _REWRITE, _REBUILD
        )
        if not across_rebuilds:
            error_msg = f"{self.path} has been rebuilt, so the stream {checkpoint} must start anew"
            if self._rebuilds_after(start_gen):
                raise RuntimeError(error_msg)
            is_rebuild = (generation > start_gen) & (label == _REBUILD)
            predicate = when(is_rebuild, raise_error(error_msg)).otherwise(predicate)

        options = dict(options or {})
        if BYTE_LIMIT in options and not (
            self.order_by and self._is_in_order(start_gen)
        ):
            log.warning(
                "%s is not stored in order, so its backlog is taken at once", self.path
            )
            del options[BYTE_LIMIT]
        schema = columns(self.schema, generation=LONG, batch=TEXT)
        df = self.spark.readStream.schema(schema).options(**options).parquet(self.path)
        return df.where(predicate).select(*self.schema.names)

    def append(
        self, df: DataFrame, batch: Batch | None = None, keep_empty: bool = True
    ) -> None:
        """Append `df` unless `batch` is already committed. Skip empty input unless `keep_empty`."""
        batch = batch or Batch()
        if self.holds(batch):
            return
        with self.files.temporary(f"{self.path}/_staging-") as staging_dir:
            self._write(df, staging_dir)
            if (
                not keep_empty
                and self.spark.read.schema(self.schema).parquet(staging_dir).isEmpty()
            ):
                return
            generation = max(self._generation(), 1)
            self.files.rename(
                staging_dir, f"{self._folder(generation)}/batch={batch.label}"
            )

    def replace(self, df: DataFrame, num_files: int | None = None) -> None:
        """Replace the table's contents with `df`, which may be read from the table itself.

        Streams skip this rewrite. If `order_by` is set, `num_files` sets the output file count.
        """
        self._start_generation(df, _REWRITE, num_files)

    def rebuild(self, df: DataFrame) -> None:
        """Like `replace`, but for data that differs from what streams have already read."""
        self._start_generation(df, _REBUILD)

    def _start_generation(
        self, df: DataFrame, label: str, num_files: int | None = None
    ) -> int:
        base_version = (self._generation(), self.batch_count())
        with self.files.temporary(f"{self.path}/_staging-") as staging_dir:
            self._write(df, f"{staging_dir}/batch={label}", num_files)
            if (self._generation(), self.batch_count()) != base_version:
                raise RuntimeError(
                    f"{self.path} was written while it was being replaced"
                )
            self.files.rename(staging_dir, self._folder(base_version[0] + 1))
        return base_version[0] + 1

    def _write(
        self, df: DataFrame, output_dir: str, num_files: int | None = None
    ) -> None:
        df = df.select(*self.schema.names)
        if self.order_by:
            repartition_args = (
                (num_files, self.order_by) if num_files else (self.order_by,)
            )
            df = df.repartitionByRange(*repartition_args).sortWithinPartitions(
                self.order_by
            )
        df.write.mode("append").parquet(output_dir, partitionBy=self.partition_by)
        if self.order_by:
            self.files.date_in_order(f"{output_dir}/part-*")
            self.files.make(f"{output_dir}/{_ORDERED}")

    def _is_in_order(self, start_gen: int) -> bool:
        patterns = (
            f"{self._folder(gen)}/batch=*"
            for gen in range(start_gen, self._generation() + 1)
        )
        return all(
            self.files.count(p) <= self.files.count(f"{p}/{_ORDERED}") for p in patterns
        )

    def _rebuilds_after(self, generation: int) -> int:
        later_gens = range(generation + 1, self._generation() + 1)
        return sum(
            self.files.exists(f"{self._folder(gen)}/batch={_REBUILD}")
            for gen in later_gens
        )

    def _generation(self) -> int:
        return _parse_partition_number(
            self.files.last_name(f"{self.path}/generation=*")
        )

    def _folder(self, generation: int) -> str:
        return f"{self.path}/generation={generation:010d}"


class StateTable(BatchTable):
    """A table that persists a stream's state between micro-batches."""

    KEPT_GENERATIONS = 3

    def hand_over(self, df: DataFrame, batch: Batch) -> None:
        """Replace the state once per `batch`, deleting expired generations written by this run."""
        if not self.holds(batch):
            generation = self._start_generation(df, batch.label)
            self.files.discard(self._folder(generation - self.KEPT_GENERATIONS))


def _parse_partition_number(dir_name: str | None) -> int:
    return int(dir_name.partition("=")[2]) if dir_name else 0


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = [
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(*null_cols).limit(0)
