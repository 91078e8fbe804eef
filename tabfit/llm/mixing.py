"""Resample the sources of a corpus to target weights using only built-in DataFrame functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.llm.texts import WORD_PATTERN
from tabfit.tables.columns import unique_column_name
from tabfit.tables.lookup import lookup_join
from tabfit.tables.numbering import with_row_index

type Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row of ``docs`` (``doc_id``, ``source``).

    Adds ``source_size``, ``target`` and ``copies``. A budget of ``fraction`` times the total
    ``size`` is allocated to the sources by weight. Each ``target`` is capped at ``max_repeats``
    times its ``source_size``, and the excess is redistributed to the other sources by weight.
    ``copies`` is the source's sampling rate (``target / source_size``), stochastically rounded
    using a hash of the seed and ``doc_id``. Rows with the same ID get the same random draw.

    ``weights`` is either a mapping from source to weight (default 0) or a sequence that is cycled
    over the sources in code point order, nulls last. A null source is treated as a regular source,
    and a null size counts as 0. A source with a total size of 0 yields no copies.
    """
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("Give at least one weight, and none below 0")
    sources = docs.groupBy("source").agg(
        F.sum(F.coalesce(size, F.lit(0))).alias("source_size")
    )
    sources = with_row_index(sources, [F.asc_nulls_last("source")], "position")
    sources = sources.withColumn("weight", _source_weight(weights))
    cap = F.col("source_size").cast("double") * max_repeats
    target = F.least(
        cap, F.col("weight") * _compute_size_per_weight(sources, cap, fraction)
    )

    join_key = unique_column_name(docs, "source_key")
    plan = lookup_join(
        docs.drop("source_size", "target").withColumn(join_key, F.struct("source")),
        sources.select(
            F.struct("source").alias(join_key), "source_size", target.alias("target")
        ),
        [join_key],
        "doc_id",
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53
    copies = F.floor(rate) + (uniform_draw < rate % 1).cast("int")
    return plan.drop(join_key).withColumn("copies", copies.cast("int"))


def explode_copies(plan: DataFrame, keep_untaken: bool = False) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index.

    If ``keep_untaken`` is set, a row with zero copies is kept once with a null ``copy``.
    """
    indices = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
    return plan.withColumn(
        "copy", (F.explode_outer if keep_untaken else F.explode)(indices)
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        source = F.col("source")
        cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    return F.lit([float(weight) for weight in weights])[
        F.col("position") % len(weights)
    ]


def _compute_size_per_weight(sources: DataFrame, cap: Column, fraction: float) -> float:
    """Compute the size per unit of weight after redistributing the excess of capped sources."""
    size_per_weight, n_capped = 0.0, None
    while True:
        is_capped = cap <= F.col("weight") * size_per_weight
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)).alias("held"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            return size_per_weight
        n_capped = totals.n_full
        size_per_weight = max(
            size_per_weight, (fraction * totals.size - totals.held) / totals.open_weight
        )
