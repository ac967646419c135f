"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from swipelake.session import is_local, overriding
from swipelake.sources.files import HadoopFileSystem

# For files that are read only once or twice. Dictionary encoding would double the write time, and
# small row groups let all cores read in parallel even when only a few tasks wrote the files.
FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
}
_UNCOMPRESSED_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
_SCRATCH_DIR_KEY = "spark.swipelake.scratch"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`. Only local mode may do without one."""
    if override_dir := spark.conf.get(_SCRATCH_DIR_KEY, None):
        return override_dir
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_root().name


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="swipelake-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for results that must remain readable after the caller returns."""
    return f"{scratch_root(spark)}/{prefix}-{uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager that creates a scratch directory and deletes it on exit."""
    root = scratch_root(spark)
    return HadoopFileSystem(spark, root).temporary(f"{root}/{prefix}-")


@contextmanager
def confined_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect the block's scratch data to a temporary directory that is deleted on exit."""
    with temporary_folder(spark, "command") as path, overriding(
        spark, {_SCRATCH_DIR_KEY: path}
    ):
        yield


def stored(rows: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Write `rows` to scratch storage and read them back.

    This computes them once, truncates their lineage and gives the optimizer their actual size.
    """
    spark = rows.sparkSession
    path = f"{parent_dir or scratch_root(spark)}/rows-{uuid4().hex}"
    rows.write.options(**FAST_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the block exits. Partitions lost with an executor are recomputed."""
    with overriding(rows.sparkSession, _UNCOMPRESSED_CACHE_CONF):
        try:
            yield rows.persist()
        finally:
            rows.unpersist()
