"""Report queries that run each operator with production settings on a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.llm.embedding_dedup import find_near_duplicate_vectors
from tabfit.llm.fingerprints import as_hex
from tabfit.llm.language_id import fit_language_identifier
from tabfit.llm.language_model.scoring import score_documents
from tabfit.llm.mixing import explode_copies, plan_mix, word_count
from tabfit.llm.packing.islands import pack
from tabfit.llm.packing.pieces import tokenize_into_pieces
from tabfit.llm.repeats.removal import remove_repeats
from tabfit.llm.rows import id_hash_bucket
from tabfit.llm.simhash_dedup import group_near_duplicates
from tabfit.llm.texts import to_utf8_bytes
from tabfit.llm.toxicity.model import ToxicityModel, fit_toxicity
from tabfit.llm.url_filter import ALLOW, BLOCK, filter_urls
from tabfit.tables.bounded import create_local_df
from tabfit.tables.workspace import materialize

MIN_REPEAT_BYTES = 400
MIN_PASSAGE_WORDS = 51
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
TOXICITY_THRESHOLD = 0.5
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_COSINE = 0.93
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Each rule is (action, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's duplicate substrings of 400+ bytes and hash the remaining text.

    The last two columns measure repeated passages of over 50 words, including those that are kept
    because they fall below the 400-byte threshold.
    """
    docs = read_table(spark, data_dir, "documents")
    return remove_repeats(
        docs, MIN_REPEAT_BYTES, MIN_PASSAGE_WORDS, cut_passages=False
    ).select(
        "doc_id",
        F.length(to_utf8_bytes()).cast("bigint").alias("n_bytes"),
        _total_span_bytes("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        _total_span_bytes("passage_spans").alias("n_passage_bytes"),
        F.size("passage_spans").cast("bigint").alias("n_passages"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each row for a mix the same size as the corpus.

    Duplicate rows are reported separately.
    """
    docs = read_table(spark, data_dir, "documents")
    row_id = F.monotonically_increasing_id().alias("row")
    doc_sizes = materialize(
        docs.select(row_id, "doc_id", "source", word_count().alias("size")), "sizes"
    )
    plan = plan_mix(doc_sizes, F.col("size"), SOURCE_WEIGHTS, max_repeats=MAX_REPEATS)
    return (
        explode_copies(plan, keep_untaken=True)
        .groupBy("row", "doc_id", "size", "source_size", "target", "source")
        .agg(
            (F.count("copy") * F.col("size")).alias("taken"),
            F.count("copy").alias("copies"),
        )
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out 1/5 from training."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out(5, 0), "score", predicted, "toxic_spans"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and neural log probability, holding out 1/7 from training."""
    return score_documents(read_table(spark, data_dir, "documents"), _is_held_out(7, 2))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate component."""
    docs = read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.select("doc_id", as_hex("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's training sequence and offset in the best packing found."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and, unless it came from an alias, the rule."""
    rules = create_local_df(spark, URL_RULES, "action string, host string, path string")
    return filter_urls(read_table(spark, data_dir, "pages"), rules).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 1/3 from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    predictions = fit_language_identifier(docs.filter(~held_out)).predict(docs)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate embeddings within each label and flag the ones to keep."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, holding out 1/5."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs, labels.filter(~_is_held_out(5, 0)))


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token IDs with a CRC32 checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _total_span_bytes(spans_col: str) -> Column:
    return F.expr(f"aggregate({spans_col}, 0L, (n, span) -> n + span.end - span.start)")


def _is_held_out(n_buckets: int, holdout_bucket: int) -> Column:
    return (id_hash_bucket(n_buckets) == holdout_bucket).alias("held_out")
