"""Seeded sampling hashes that depend only on row values, not on partitioning or task retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(keys: Sequence[Column], seed: int, num_buckets: int) -> Column:
    """Hash the keys to a bucket in ``[0, num_buckets)``, reproducible on any system with MD5.

    The bucket is the first eight hex digits of the MD5 of ``<seed>-<key>-...``, modulo
    ``num_buckets``.
    """
    hash_input = F.concat_ws(
        "-", F.lit(str(seed)), *[key.cast("string") for key in keys]
    )
    hash_value = F.conv(F.substring(F.md5(hash_input), 1, 8), 16, 10).cast("bigint")
    return (hash_value % num_buckets).cast("int")


def hash_to_uniform(values: Sequence[Column], seed: int) -> Column:
    """Map the values to a uniform double in [0, 1) using the top 53 bits of their hash."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(2**53)
