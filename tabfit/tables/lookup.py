"""Skew-aware joins against lookup tables that grow with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.tables.columns import unique_column_name
from tabfit.tables.workspace import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 1_000_000
MAX_HOT_KEYS = 100_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_id_col: str,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, choosing the strategy by estimated size.

    A small lookup table is broadcast to avoid shuffling ``df``; a larger one uses ``salted_join``.
    ``lookup_df`` should have few rows per key and be cheap to scan, as it is measured first.
    """
    _check_join_type(how)
    if _estimate_size_bytes(lookup_df) <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, row_id_col, how, rows_per_salt)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_id_col: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup_df`` of any size that has few rows per key.

    The join keys of ``df`` are counted first, so it should be cheap to scan. Rows with a hot key,
    including null, are hashed by ``row_id_col`` across as many salts as that key needs, and only
    the lookup rows for hot keys are replicated. Falls back to a plain join if no key is hot.
    """
    _check_join_type(how)
    key_col, n_salts_col, salt_col = (
        unique_column_name(df, name) for name in ("_key", "_salts", "_salt")
    )
    hot_keys = _find_hot_keys(
        df.select(F.struct(*join_keys).alias("key")), rows_per_salt
    )
    if hot_keys.isEmpty():
        return df.join(lookup_df, list(join_keys), how)

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        keyed_df = input_df.withColumn(key_col, F.struct(*join_keys))
        return keyed_df.join(
            F.broadcast(hot_keys.toDF(key_col, n_salts_col)), key_col, "left"
        )

    n_salts = F.coalesce(n_salts_col, F.lit(1))
    salted_df = with_salt_count(df).withColumn(
        salt_col, F.pmod(F.xxhash64(row_id_col), n_salts)
    )
    salted_lookup_df = with_salt_count(lookup_df).withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, salt_col], how).drop(
        key_col, n_salts_col, salt_col
    )


def _check_join_type(how: str) -> None:
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an inner or a left join, not {how!r}")


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the size of ``df`` as JSON, which approximates memory use and works for any type."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def _find_hot_keys(keys_df: DataFrame, rows_per_salt: int) -> DataFrame:
    """Return the most frequent keys that need multiple salts. All other keys use a single salt."""
    salt_counts = keys_df.groupBy("key").agg(
        F.ceil(F.count("*") / rows_per_salt).alias("salts")
    )
    hot_keys = (
        salt_counts.filter(F.col("salts") > 1)
        .orderBy(F.desc("salts"))
        .limit(MAX_HOT_KEYS)
    )
    return materialize(hot_keys, "hot-keys")
