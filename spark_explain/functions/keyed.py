"""Deterministic pseudorandom values derived from a row's key and a salt.

Unlike ``rand()``, these do not depend on partitioning or row order, so they are stable after an executor failure.
The MD5 variants can be reproduced in any SQL engine; the xxHash variants are several times cheaper.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from spark_explain.functions.columns import ColumnOrName, col

MD5_DIGITS = 13


def md5_hex(key: ColumnOrName, salt: str) -> Column:
    """Return the MD5 hash of ``<salt>:<key>`` as 32 hex digits."""
    return F.md5(F.concat(F.lit(f"{salt}:"), col(key).cast("string")))


def md5_int(key: ColumnOrName, salt: str) -> Column:
    """Return the first 13 digits of :func:`md5_hex` as a 52-bit integer."""
    return F.conv(F.substring(md5_hex(key, salt), 1, MD5_DIGITS), 16, 10).cast("long")


def in_md5_sample(key: ColumnOrName, salt: str, fraction: float) -> Column:
    """Check whether the key's :func:`md5_hex` falls in the lowest ``fraction`` of the hash range."""
    return md5_hex(key, salt) < f"{int(fraction * 16**MD5_DIGITS):0{MD5_DIGITS}x}"


def hash64(key: ColumnOrName, salt: str) -> Column:
    """Hash the key to a uniformly distributed signed 64-bit integer. Distinct BIGINT keys never collide."""
    return F.xxhash64(F.lit(salt), col(key))


def uniform(key: ColumnOrName, salt: str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (F.shiftrightunsigned(hash64(key, salt), 12) + 0.5) / 2.0**52


def uniform_int(key: ColumnOrName, salt: str, bound: int) -> Column:
    """Sample a BIGINT uniformly from 0 to ``bound - 1``."""
    return F.pmod(hash64(key, salt), F.lit(bound))


def normal(key: ColumnOrName, salt: str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(key, f"{salt}/radius")))
    return radius * F.cos(math.tau * uniform(key, f"{salt}/angle"))
