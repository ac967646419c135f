"""Hot key detection, and salted and broadcast joins for skewed data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from swipelake.session import BROADCAST_BYTES, HOT_KEY_ROWS

SALT = "_salt"
SALT_BUCKETS = "_ways"
_HASH = "_key_hash"

# Only the most frequent keys are tracked, so any other has at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 50_000
MAX_SALT_BUCKETS = 50_000
# Number of sampled rows needed to classify a key as hot.
_MIN_SAMPLE_HITS = 40
_EXACT_TYPES = (
    StringType,
    BinaryType,
    IntegralType,
    BooleanType,
    TimestampType,
    DateType,
)


@dataclass(frozen=True)
class HotKeys:
    """The hot values of `keys`, each with its number of salt buckets.

    Values are stored as hashes, which keeps the lookup under 1 MB and safe to broadcast.
    It only affects partitioning: a hash collision or a stale lookup cannot change a result.
    """

    keys: Sequence[str]
    ways_by_hash: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, *keys: str, min_share: float = 0) -> "HotKeys":
        """Detect hot keys by estimating row counts from a sample of the key columns.

        With `min_share`, a key is hot only if it also exceeds that share of all rows.
        """
        rows_per_bucket = HOT_KEY_ROWS.of(df.sparkSession)
        fraction = min(1.0, _MIN_SAMPLE_HITS / rows_per_bucket)
        sample = df.select(*keys).sample(fraction, seed=0)
        num_buckets = (count("*") / (fraction * rows_per_bucket)).alias("ways")
        per_key = sample.groupBy(xxhash64(*keys)).agg(num_buckets)
        hot_keys = per_key.where(col("ways") > 1)
        if min_share:
            hot_keys = hot_keys.where(
                col("ways") > min_share * per_key.agg(F.sum("ways")).scalar()
            )
        top_keys = hot_keys.orderBy(desc("ways")).limit(MAX_HOT_KEYS).collect()
        return cls(
            keys,
            {key_hash: min(math.ceil(n), MAX_SALT_BUCKETS) for key_hash, n in top_keys},
        )

    def __bool__(self) -> bool:
        return bool(self.ways_by_hash)

    @property
    def is_complete(self) -> bool:
        """Whether all hot keys fit below the `MAX_HOT_KEYS` limit."""
        return len(self.ways_by_hash) < MAX_HOT_KEYS

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the `SALT_BUCKETS` column, which is null for keys that are not hot."""
        return (
            self._match(df, "left")
            if self
            else df.withColumn(SALT_BUCKETS, lit(None).cast("int"))
        )

    def only(self, df: DataFrame) -> DataFrame:
        return self._match(df, "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        return self._match(df, "left_anti")

    def salt(self, df: DataFrame) -> DataFrame:
        """Add the `SALT` column, which spreads a hot key's rows across buckets by content hash."""
        salt = pmod(content_hash(df), coalesce(SALT_BUCKETS, lit(1)))
        return self.mark(df).withColumn(SALT, salt).drop(SALT_BUCKETS)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every possible `SALT` value of its key."""
        salts = sequence(lit(0), coalesce(SALT_BUCKETS, lit(1)) - 1)
        return self.mark(df).withColumn(SALT, explode(salts)).drop(SALT_BUCKETS)

    def join(
        self, facts: DataFrame, dimension: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Perform a salted left or inner join with a `dimension` that has one row per key.

        Stream-stream joins also work, as long as the hot keys stay the same for a given checkpoint.
        """
        if not self:
            return facts.join(dimension, list(self.keys), how)
        return (
            self.salt(facts)
            .join(self.replicate(dimension), [*self.keys, SALT], how)
            .drop(SALT)
        )

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        lookup_table = pa.table(
            {
                _HASH: pa.array(self.ways_by_hash.keys(), pa.int64()),
                SALT_BUCKETS: pa.array(self.ways_by_hash.values(), pa.int32()),
            }
        )
        hot_keys = broadcast(df.sparkSession.createDataFrame(lookup_table))
        return (
            df.withColumn(_HASH, xxhash64(*self.keys))
            .join(hot_keys, _HASH, how)
            .drop(_HASH)
        )


def content_hash(df: DataFrame) -> Column:
    """Return a hash for distributing the rows of `df` that is deterministic across task retries.

    Floating-point columns are excluded because the rounding of a sum depends on summation order.
    """
    return F.hash(
        *(
            column.name
            for column in df.schema
            if isinstance(column.dataType, _EXACT_TYPES)
        )
    )


class SizeEstimate(NamedTuple):
    rows: int
    bytes: int


def estimate_size(df: DataFrame) -> SizeEstimate:
    """Estimate the size of `df` in a join's hash table. File sizes would underestimate it."""
    row_bytes = sum(map(_variable_bytes, df.schema), lit(fixed_row_bytes(df.schema)))
    return SizeEstimate(*df.agg(count("*"), zeroifnull(F.sum(row_bytes))).collect()[0])


def fits_broadcast(df: DataFrame) -> bool:
    return estimate_size(df).bytes < BROADCAST_BYTES.of(df.sparkSession)


def fixed_row_bytes(schema: StructType) -> int:
    return 32 + 8 * len(schema)


def _variable_bytes(column: StructField) -> Column:
    value = col(column.name)
    if isinstance(column.dataType, ArrayType | MapType | StructType):
        value = to_json(value)
    elif not isinstance(column.dataType, StringType | BinaryType):
        return lit(0)
    return coalesce(octet_length(value), lit(0)).cast("long")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    *keys: str,
    how: str = "left",
    fits: bool | None = None,
) -> DataFrame:
    """Join a `dimension` with one row per key, using a broadcast join if it fits, else a salted join.

    Pass `fits` to reuse a `fits_broadcast` result for a DataFrame of the same size.
    """
    if fits_broadcast(dimension) if fits is None else fits:
        return facts.join(broadcast(dimension), list(keys), how)
    return HotKeys.find(facts, *keys).join(facts, dimension, how)
