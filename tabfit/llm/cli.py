"""Clean, deduplicate, mix and pack a text corpus on Spark.

Every job reads Parquet, writes its tables under OUTPUT and prints their first rows. Rerunning a
job replaces its results. An input may also be a table written by another job, such as
OUTPUT/documents, in which case its latest version is read.
"""

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.cli import main as command_line
from tabfit.cli.commands import Commands, Tables, option
from tabfit.llm import queries
from tabfit.llm.embedding_dedup import find_near_duplicate_vectors
from tabfit.llm.fingerprints import fingerprint_texts, find_similar_fingerprints
from tabfit.llm.language_id import fit_language_identifier
from tabfit.llm.language_model.scoring import score_documents
from tabfit.llm.mixing import explode_copies, plan_mix, word_count
from tabfit.llm.packing.islands import assemble_sequences, pack
from tabfit.llm.packing.pieces import tokenize_into_pieces
from tabfit.llm.repeats.removal import remove_repeats
from tabfit.llm.rows import ROW_KEY, row_key
from tabfit.llm.simhash_dedup import drop_near_duplicates
from tabfit.llm.toxicity.model import fit_toxicity
from tabfit.llm.url_filter import filter_urls
from tabfit.plans.results import JobResult
from tabfit.tables.versions import VersionedTable

commands = Commands()

_BITS_OPTION = option(
    "--bits", type=int, default=queries.MAX_BIT_DISTANCE, help="how many may differ"
)
_TRAIN_OPTION = option(
    "--train", help="the documents to learn from; by default the input"
)


@commands.job(option("--min-bytes", type=int, default=queries.MIN_REPEAT_BYTES))
def cut_repeats(spark: SparkSession, args: Namespace) -> Tables:
    """Remove long duplicate substrings from the documents and record the removed spans."""
    deduped = remove_repeats(_read(spark, args.input), args.min_bytes)
    documents = deduped.withColumn("text", F.col("kept_text")).drop(
        "kept_text", "kept_bytes"
    )
    return _publish(spark, args, documents=documents)


@commands.job(
    option("--shingle-words", type=int, default=queries.SHINGLE_WORDS), _BITS_OPTION
)
def drop_copies(spark: SparkSession, args: Namespace) -> Tables:
    """Deduplicate documents, keeping one per near-duplicate cluster."""
    deduped = drop_near_duplicates(
        _read(spark, args.input), args.shingle_words, args.bits
    )
    return _publish(spark, args, documents=deduped)


@commands.job(_BITS_OPTION)
def fingerprint(spark: SparkSession, args: Namespace) -> Tables:
    """Fingerprint each document and find pairs within the Hamming distance threshold."""
    docs = _read(spark, args.input).select("doc_id", *row_key(), "text")
    fingerprints = fingerprint_texts(docs, ["doc_id", *ROW_KEY]).drop(*ROW_KEY)
    published = _publish(spark, args, fingerprints=fingerprints)
    pairs = find_similar_fingerprints(published["fingerprints"], args.bits)
    return {**published, **_publish(spark, args, pairs=pairs)}


@commands.job(option("--min-cosine", type=float, default=queries.MIN_COSINE))
def group_vectors(spark: SparkSession, args: Namespace) -> Tables:
    """Cluster near-duplicate embeddings within each label."""
    groups = find_near_duplicate_vectors(_read(spark, args.input), args.min_cosine)
    return _publish(spark, args, groups=groups)


@commands.job(
    option("--labels", required=True, help="a table of doc_id and toxic"), _TRAIN_OPTION
)
def tag_toxicity(spark: SparkSession, args: Namespace) -> Tables:
    """Annotate each document with a toxicity score and its toxic spans."""
    model = fit_toxicity(
        _read(spark, args.train or args.input), _read(spark, args.labels)
    )
    return _publish(spark, args, documents=model.score(_read(spark, args.input)))


@commands.job(_TRAIN_OPTION)
def tag_languages(spark: SparkSession, args: Namespace) -> Tables:
    """Train on documents with a lang label and predict the language of every document."""
    model = fit_language_identifier(_read(spark, args.train or args.input))
    return _publish(spark, args, documents=model.predict(_read(spark, args.input)))


@commands.job(
    option("--held-out", default="false", help="SQL for the rows not to learn from")
)
def score_texts(spark: SparkSession, args: Namespace) -> Tables:
    """Train a language model on the documents and compute each document's log probability."""
    scores = score_documents(_read(spark, args.input), F.expr(args.held_out))
    return _publish(spark, args, scores=scores)


@commands.job(
    option("--rules", required=True, help="a table of action, host and path"),
    option("--redirects", help="a table of url and target"),
)
def filter_pages(spark: SparkSession, args: Namespace) -> Tables:
    """Allow or block each page based on its URL and its alias URLs."""
    redirects = _read(spark, args.redirects) if args.redirects else None
    verdicts = filter_urls(
        _read(spark, args.input), _read(spark, args.rules), redirects
    )
    return _publish(spark, args, verdicts=verdicts)


@commands.job(
    option(
        "--weight",
        nargs=2,
        action="append",
        required=True,
        metavar=("SOURCE", "WEIGHT"),
    ),
    option(
        "--share",
        type=float,
        default=1.0,
        help="the mix's words as a share of the input's",
    ),
    option("--max-repeats", type=int, default=queries.MAX_REPEATS),
    option("--seed", type=int, default=0),
)
def mix_sources(spark: SparkSession, args: Namespace) -> Tables:
    """Resample documents to match the given source weights, excluding unlisted sources."""
    docs = _read(spark, args.input)
    weights = {name: float(weight) for name, weight in args.weight}
    mix_plan = plan_mix(
        docs, word_count(), weights, args.share, args.max_repeats, args.seed
    )
    return _publish(spark, args, documents=explode_copies(mix_plan))


@commands.job(
    option("--tokenizer", required=True, help="a JSON file of the tokenizers library"),
    option(
        "--end-id", type=int, required=True, help="the token that closes each document"
    ),
    option("--capacity", type=int, default=queries.SEQUENCE_TOKENS),
)
def pack_sequences(spark: SparkSession, args: Namespace) -> Tables:
    """Tokenize the documents and pack them into training sequences."""
    chunks = tokenize_into_pieces(
        _read(spark, args.input), args.tokenizer, args.capacity, args.end_id
    )
    published = _publish(spark, args, pieces=pack(chunks, args.capacity))
    return {
        **_publish(spark, args, sequences=assemble_sequences(published["pieces"])),
        **published,
    }


def main(argv: Sequence[str] | None = None) -> None:
    command_line.main(
        argv, command_line.build_parser("tabfit.llm", __doc__, [commands])
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    table = VersionedTable(spark, path)
    return table.latest() if table.latest_version() >= 0 else spark.read.parquet(path)


def _publish(spark: SparkSession, args: Namespace, **tables: DataFrame) -> Tables:
    return JobResult(tables).publish(spark, args.output)
