"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns, including extra ones. Null and duplicate
row handling follows the underlying operators, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.llm import queries
from tabfit.llm.mixing import explode_copies, plan_mix, word_count
from tabfit.llm.repeats.removal import remove_repeats
from tabfit.llm.simhash_dedup import drop_near_duplicates
from tabfit.tables.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    scored = queries.train_toxicity_model(spark, sf_dir).score(_wrap_rows(docs, "text"))
    return scored.filter(F.col("score") < queries.TOXICITY_THRESHOLD).select(
        "document.*"
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans, recompute ``n_chars``, and drop documents emptied by the removal.

    A duplicate span must be at least 400 bytes or over 50 words long. Both thresholds are
    evaluated on the original text.
    """
    without_text = F.col("document").withField("text", F.lit(""))
    wrapped = _wrap_rows(docs, "doc_id", "text").withColumn("document", without_text)
    deduped = remove_repeats(
        wrapped, queries.MIN_REPEAT_BYTES, queries.MIN_PASSAGE_WORDS
    )
    is_unchanged = F.size("removed_spans") == 0
    document = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("document.n_chars")).otherwise(
            F.length("kept_text")
        )
        document = document.withField("n_chars", n_chars)
    first_span = F.get("removed_spans", 0)
    should_keep = is_unchanged | (
        first_span["end"] - first_span["start"] < F.octet_length("text")
    )
    return (
        deduped.filter(should_keep)
        .select(document.alias("document"))
        .select("document.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Upsampled copies keep the original id."""
    wrapped = _wrap_rows(docs, "doc_id", "source", "text")
    mix_plan = plan_mix(
        wrapped, word_count(), queries.SOURCE_WEIGHTS, max_repeats=queries.MAX_REPEATS
    )
    return explode_copies(mix_plan).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into training sequences, treating each copy as a separate document."""
    return queries.build_packing_layout(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_copy),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, so operator outputs cannot overwrite it."""
    return docs.select(*columns, F.struct("*").alias("document"))
