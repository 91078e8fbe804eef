"""Join results back to documents on a hashed row key, regardless of their ids or other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.tables.columns import unique_column_name

ROW_KEY = ["id_hash", "text_hash"]


def row_key() -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns, which match for rows with the same id and text."""
    return [
        F.xxhash64(column).alias(name)
        for column, name in zip(("doc_id", "text"), ROW_KEY)
    ]


def join_on_row_key(
    docs: DataFrame, results: DataFrame, how: str, once: bool = False
) -> DataFrame:
    """Join documents to ``results``, which must have at most one row per ``ROW_KEY``.

    The join key is unique except for duplicate rows, which avoids skew by spreading copies of a
    text across tasks. If ``once`` is true, the output is deduplicated on the join key.
    """
    docs = docs.drop(*(name for name in results.columns if name not in ROW_KEY))
    join_keys = [unique_column_name(docs, name) for name in ROW_KEY]
    keyed_docs = docs.withColumns(dict(zip(join_keys, row_key())))
    joined = keyed_docs.join(
        results.withColumnsRenamed(dict(zip(ROW_KEY, join_keys))), join_keys, how
    )
    return (joined.dropDuplicates(join_keys) if once else joined).drop(*join_keys)


def id_hash_bucket(n_buckets: int) -> Column:
    """Return the CRC-32 of ``doc_id`` modulo ``n_buckets``, for assigning held-out folds.

    The id is hashed as a string, with null treated as the empty string.
    """
    id_string = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.crc32(id_string.cast("binary")) % n_buckets
