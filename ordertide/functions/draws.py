"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand()``, the results are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_int_below(
    bound: Column | int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a uniform integer in ``[0, bound)``. Different salts give independent samples."""
    return F.pmod(F.xxhash64(F.lit(f"{seed}/{salt}"), *key_cols), bound)


def random_int_between(
    low: int, high: int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a uniform integer from ``low`` to ``high``, inclusive."""
    return random_int_below(high - low + 1, seed, salt, *key_cols) + low


def random_exponential(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a sample from the exponential distribution with mean 1."""
    steps = 2**52
    return -F.log((random_int_below(steps, seed, salt, *key_cols) + 0.5) / steps)


def random_uuid(seed: int, *key_cols: Column | str) -> Column:
    """Return a UUIDv4-formatted string using 120 bits of the MD5 digest of the seed and key."""
    digest = F.md5(F.concat_ws("/", F.lit(seed), *key_cols))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
    )
