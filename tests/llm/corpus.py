"""Small synthetic corpora with edge-case rows for the tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.tables.bounded import create_local_df

# Names that the operators use for their output and temporary columns.
COLLIDING_COLUMNS = (
    "score size target copies copy count key node root row rank position id_hash text_hash "
    "fingerprint held_out removed_spans kept_text source_key document length"
).split()

# Use multiple partitions and tiny Arrow batches so that even small groups cross their boundaries.
SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    "spark.sql.shuffle.partitions": "4",
}


def random_text(seed: int, n_words: int, alphabet: str = "abcdeéfghij") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and long texts, a duplicate row, a duplicate id and a null id."""
    texts = [
        None,
        "",
        " \t\r\n",
        "One",
        "no break\x1fÄÖ 日本語 😀\x00",
        random_text(-1, 30_000),
    ]
    duplicate = (first_id + len(texts), random_text(-2, 120))
    id_cases = [
        duplicate,
        duplicate,
        (duplicate[0], random_text(-3, 90)),
        (None, random_text(-4, 100)),
    ]
    return [*enumerate(texts, first_id), *id_cases]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with extra columns that expose name collisions and quoting bugs."""
    extra_columns = [
        F.lit(name).alias(name) for name in [*COLLIDING_COLUMNS, "dotted.name"]
    ]
    return create_local_df(spark, rows, schema).select("*", *extra_columns)


def min_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((ids[r] for r in members if ids[r] is not None), default=None)
        for members in components
    ]
