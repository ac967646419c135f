"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike `rand()`, results are reproducible across clusters, row orderings and task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    element_at,
    floor,
    lit,
    md5,
    overlay,
    shiftrightunsigned,
    when,
    xxhash64,
)

DEFAULT_SEED = 7


@dataclass(frozen=True)
class RandomDraws:
    """Generate random values keyed by column `key`. Different salts give independent draws."""

    seed: int
    key: str = "transaction_id"

    def uniform(self, salt: str) -> Column:
        """Return a uniformly distributed value in [0, 1)."""
        hash_value = xxhash64(lit(f"{self.seed}:{salt}"), col(self.key))
        return shiftrightunsigned(hash_value, 11) / float(2**53)

    def between(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer from `low` to `high` inclusive."""
        return floor(self.uniform(salt) * (high - low + 1)) + low

    def one_of(self, salt: str, values: Sequence[str]) -> Column:
        index = self.between(salt, 1, len(values)).cast("int")
        return element_at(lit(list(values)), index)

    def weighted(
        self, salt: str, probabilities: Mapping[str, float], default: str
    ) -> Column:
        """Sample a key from `probabilities`, assigning any remaining probability to `default`."""
        draw = self.uniform(salt)
        bounds = zip(probabilities, accumulate(probabilities.values()), strict=True)
        cases = [when(draw < bound, value) for value, bound in bounds]
        return coalesce(*cases, lit(default))

    def uuid(self) -> Column:
        """Return a deterministic string in UUID version 4 format."""
        digest = md5(concat(lit(f"{self.seed}:"), col(self.key).cast("string")))
        uuid_str = overlay(overlay(digest, lit("4"), 13), lit("a"), 17)
        for position in (9, 14, 19, 24):
            uuid_str = overlay(uuid_str, lit("-"), position, 0)
        return uuid_str
