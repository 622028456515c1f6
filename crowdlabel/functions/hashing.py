"""Seeded, partitioning-independent hashing for reproducible sampling.

``seeded_hash(salt, key)`` is the first 13 hex digits (52 bits) of
``md5(salt || ':' || key)`` as a bigint. It depends only on the salt and the
key, never on partitioning or row order, so every sample, split and shuffle
built on it is reproducible on any cluster, and the same value can be computed
in plain SQL engines for testing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 52


def seeded_hash(salt, key) -> Column:
    """52-bit hash of ``salt:key``; ``salt`` and ``key`` are columns or literals."""
    salt_c = salt if isinstance(salt, Column) else F.lit(str(salt))
    key_c = key if isinstance(key, Column) else F.col(key)
    digest = F.md5(F.concat(salt_c, F.lit(":"), key_c.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")


def seeded_uniform(salt, key) -> Column:
    """A uniform draw in (0, 1) from ``seeded_hash``: (h + 0.5) / 2^52."""
    return (seeded_hash(salt, key).cast("double") + F.lit(0.5)) / F.lit(float(2 ** HASH_BITS))


def salt_for(operator: str, seed) -> str:
    """Salt string that keeps draws of different operators and seeds independent."""
    return f"{operator}:{seed}"
