"""Reproducible pseudo-random values derived from a seed, a name and a row key.

A value depends only on its inputs, never on partitioning or on which task
computes it, so re-running a lost task gives the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashed_unsigned32(seed: int, name: str, key: Column) -> Column:
    """First 8 hex digits of MD5('<seed>:<name>:<key>') read as an unsigned integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{name}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform_int(seed: int, name: str, key: Column, low: int, high: int) -> Column:
    """An integer in ``low..high`` (inclusive): ``low + N mod (high - low + 1)``."""
    return (F.lit(low) + F.pmod(hashed_unsigned32(seed, name, key), F.lit(high - low + 1))).cast("bigint")


def uniform_unit(seed: int, *keys: Column) -> Column:
    """A double in [0, 1) from a 64-bit hash of the seed and the keys."""
    h = F.xxhash64(F.lit(seed), *keys)
    # Keep 53 bits so the quotient is exact in a double.
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
