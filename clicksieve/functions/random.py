"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand()``, they do not depend on partitioning or row order, so a task that is retried after an
executor failure produces the same values.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_MANTISSA_BITS = 53


def random_bits(seed: int | str, *key_cols: Column | str) -> Column:
    """Return a uniform 64-bit integer. Distinct values of a single BIGINT key never collide."""
    return F.xxhash64(F.lit(str(seed)), *key_cols)


def uniform(seed: int | str, *key_cols: Column | str) -> Column:
    """Sample uniformly from ``[0, 1)``."""
    return F.shiftrightunsigned(
        random_bits(seed, *key_cols), 64 - _MANTISSA_BITS
    ) / float(2**_MANTISSA_BITS)


def standard_normal(seed: int | str, *key_cols: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log1p(-uniform(f"{seed}/radius", *key_cols)))
    return radius * F.cos(2.0 * math.pi * uniform(f"{seed}/angle", *key_cols))
