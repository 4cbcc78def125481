"""Deterministic pseudo-random values derived from a seed and a row key.

Unlike `F.rand`, they are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def uniform(key: str, seed: int, salt: str) -> Column:
    """Sample uniformly from `[0, 1)`. Different salts give independent samples."""
    hashed = F.xxhash64(F.lit(f"{salt}:{seed}"), key)
    return F.shiftrightunsigned(hashed, 11) / 2.0**53


def uniform_index(key: str, seed: int, salt: str, size: int) -> Column:
    """Sample an integer uniformly from 0 to `size - 1`."""
    return F.floor(uniform(key, seed, salt) * size)
