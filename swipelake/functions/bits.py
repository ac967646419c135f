"""Bitset helpers that store sets of the integers 0 to 63 in a single long."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, getbit, lit, pmod

WORD_BITS = 64


def bit_mask(index: Column) -> Column:
    """Return a mask with only bit `index` modulo 64 set."""
    position = pmod(index, WORD_BITS).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), position)


def set_bit_positions(bitset: Column) -> Column:
    """Return the positions of the set bits in `bitset`, in ascending order."""
    return F.filter(
        lit(list(range(WORD_BITS))), lambda index: getbit(bitset, index) == 1
    )
