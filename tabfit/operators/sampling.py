"""Stratified sampling and downsampling for class balancing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.operators.splits import SEED
from tabfit.tables.bounded import collect_bounded, create_local_df
from tabfit.tables.workspace import materialize

MAX_STRATA = 10_000


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    size: Column | int,
    seed: int = SEED,
    oversampling: float = 2.0,
) -> DataFrame:
    """Sample exactly ``size`` rows per stratum without replacement, or all rows if it has fewer.

    ``size`` may be an expression over the stratum columns. Rows are ranked by a random key, and
    ``draw_no`` is the 1-based rank within each stratum. To avoid sorting a large stratum in one
    task, only about ``oversampling * size`` candidates are shuffled. If that yields too few rows,
    sampling is retried with a higher threshold, so ``oversampling`` never affects the result.
    """
    keyed_df = df.withColumns({"_stratum": F.struct(*strata), "_quota": F.lit(size)})
    counts_df = keyed_df.groupBy("_stratum", "_quota").agg(
        F.count("*").alias("_available")
    )
    counts = collect_bounded(counts_df, MAX_STRATA, "strata to sample from")
    expected_count = sum(min(quota, available) for _, quota, available in counts)

    candidates_df = keyed_df.withColumn("_draw", F.rand(seed)).join(
        F.broadcast(create_local_df(df.sparkSession, counts, counts_df.schema)),
        ["_stratum", "_quota"],
    )
    draw_no = F.row_number().over(Window.partitionBy("_stratum").orderBy("_draw"))
    while True:
        threshold = oversampling * F.col("_quota") / F.col("_available")
        ranked_df = candidates_df.filter(F.col("_draw") < threshold).withColumn(
            "draw_no", draw_no
        )
        selected_df = ranked_df.filter(F.col("draw_no") <= F.col("_quota"))
        sample_df = materialize(
            selected_df.drop("_stratum", "_quota", "_available", "_draw"), "sample"
        )
        if sample_df.count() >= expected_count:
            return sample_df
        oversampling *= 4


def with_shuffle_no(
    sample_df: DataFrame, strata: Sequence[str], within: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add ``shuffle_no``, a 1-based random ordering across strata, to a stratified sample.

    Numbering restarts in each ``within`` partition, whose size is bounded by the sample quotas.
    """
    window = Window.partitionBy(*within).orderBy(
        F.xxhash64(F.lit(seed), *strata, "draw_no")
    )
    return sample_df.withColumn("shuffle_no", F.row_number().over(window))


def downsample_to_minority(
    df: DataFrame, label_col: str, classes: Sequence[int | str], seed: int = SEED
) -> DataFrame:
    """Keep all minority class rows and randomly downsample each other class to about that size.

    Uses one counting pass and one filter. No rows are shuffled, regardless of the sample size.
    """
    counts = df.agg(
        *[F.count_if(F.col(label_col) == value) for value in classes]
    ).first()
    fractions = {
        value: min(counts) / n for value, n in zip(classes, counts, strict=True) if n
    }
    return df.sampleBy(label_col, fractions, seed)
