"""Default Spark session configuration and library-specific tuning settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import SparkConf
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_CONF = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default timestamp encoding has no statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# These must be set before the session starts. They matter for streams, which replan every batch.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The pipeline's plans generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@dataclass(frozen=True)
class Setting:
    """An integer setting configurable with `--conf`. It affects query plans, never results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Broadcast threshold, applied to the measured size of a join side.
BROADCAST_BYTES = Setting("spark.swipelake.broadcastBytes", 64 * 2**20)
# Keys with more rows than this are treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.swipelake.hotKeyRows", 2_000)
# Maximum rows of on-heap streaming state per core during a replay.
STATE_ROWS_PER_CORE = Setting("spark.swipelake.stateRowsPerCore", 250_000)
# Rows per core in each batch when replaying history through a stateless job.
BATCH_ROWS_PER_CORE = Setting("spark.swipelake.batchRowsPerCore", 4_000_000)


def build_session(app_name: str = "swipelake") -> SparkSession:
    """Return the active session, or create one with `job_defaults` for keys the user left unset."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = (
            SparkSession.builder.appName(app_name)
            .config(map=STARTUP_CONF)
            .getOrCreate()
        )
        user_conf = SparkConf()
        for key, value in job_defaults(spark).items():
            if not user_conf.contains(key):
                spark.conf.set(key, value)
    return spark


def job_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default Spark configuration for jobs.

    Live streams use the RocksDB state store because their batch sizes have no known upper bound.
    Every batch commits one state store per shuffle partition, so Spark's default of 200 partitions
    would overload a single machine.
    """
    return (
        RUNTIME_CONF
        | ROCKSDB_STATE_CONF
        | {SHUFFLE_PARTITIONS: str(planned_cores(spark))}
    )


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def planned_cores(spark: SparkSession) -> int:
    """Return the expected number of concurrent tasks.

    With dynamic allocation a cluster starts with few executors, so outside local mode the shuffle
    partition count is also used to estimate its target size.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`. A stream started in the block keeps them for its lifetime.

    Overrides are session-wide, so jobs in parallel threads should use separate sessions.
    """
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
