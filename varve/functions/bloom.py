"""Blocked Bloom filters stored as one row per 64-bit word.

All bits for a key fall in the same word, so a filter can be built with a ``bit_or`` aggregation
and probed with an equi-join. String arguments are column names.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, zeroifnull


def word_no(hash_col: str, scale: str | int) -> Column:
    """Return a key's word index in a filter of ``2**scale`` words."""
    return expr(f"pmod({hash_col}, shiftleft(1L, {scale}))")


def key_bitmask(hash_col: str, num_hashes: int) -> Column:
    """Return a 64-bit mask with only the given key's bits set."""
    bit_exprs = (
        f"shiftleft(1L, hash({hash_col}, {n}) & 63)" for n in range(num_hashes)
    )
    return expr(" | ".join(bit_exprs))


def might_contain(word_col: str, bitmask: Column) -> Column:
    """Check whether all bits in a key's mask are set in a word. A null word is treated as zero."""
    return zeroifnull(word_col).bitwiseAND(bitmask) == bitmask
