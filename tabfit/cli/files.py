"""Subcommands that validate, load, profile or split files."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tabfit.cli.commands import (
    DATASET_OPTION,
    DATASET_INPUT_OPTIONS,
    DATASETS,
    LINE_INPUT_OPTION,
    STRICT_OPTION,
    TABLE_INPUT_OPTIONS,
    WEIGHTS_OPTION,
    Commands,
    Tables,
    to_output_tables,
    read_input_lines,
    read_input_table,
    option,
)
from tabfit.functions.parsing import NON_FINITE_LITERALS
from tabfit.operators.profiling import describe_table
from tabfit.operators.splits import SEED, split_by_key_hash
from tabfit.plans.findocs.jobs import extract_document_numbers
from tabfit.plans.results import JobResult
from tabfit.sources.exports import audit_field_counts, infer_types, load_export

commands = Commands()


@commands.job(LINE_INPUT_OPTION)
def audit_files(spark: SparkSession, args: Namespace) -> Tables:
    """Check CSV field counts against each file's header and infer column types."""
    lines = read_input_lines(spark, args)
    file_key = [name for name in ("file_id", "file_path") if name in lines.columns]
    tables = {
        "widths": audit_field_counts(lines, file_key),
        "types": infer_types(lines.withColumn("input", F.lit(args.input)), "input"),
    }
    return JobResult(tables).publish(spark, args.output)


@commands.job(LINE_INPUT_OPTION, DATASET_OPTION, STRICT_OPTION)
def load_files(spark: SparkSession, args: Namespace) -> Tables:
    """Load comma- and semicolon-separated files into a typed table, quarantining invalid rows."""
    lines = read_input_lines(spark, args)
    types = DATASETS[args.dataset].types
    return to_output_tables(
        load_export(lines, types, args.output, NON_FINITE_LITERALS, args.strict)
    )


@commands.job(LINE_INPUT_OPTION)
def findoc_numbers(spark: SparkSession, args: Namespace) -> Tables:
    """Extract document numbers verbatim from financial document files."""
    return extract_document_numbers(read_input_lines(spark, args)).publish(
        spark, args.output
    )


@commands.job(*TABLE_INPUT_OPTIONS)
def describe(spark: SparkSession, args: Namespace) -> Tables:
    """Profile the columns of any table and report the impact of dropping incomplete rows."""
    return JobResult(describe_table(read_input_table(spark, args))).publish(
        spark, args.output
    )


@commands.job(
    *DATASET_INPUT_OPTIONS,
    DATASET_OPTION,
    option("--keys", nargs="+", help="by default the data set's id"),
    WEIGHTS_OPTION,
    option("--seed", type=int, default=SEED),
)
def split(spark: SparkSession, args: Namespace) -> Tables:
    """Split a dataset into train and test tables by key hash."""
    dataset = DATASETS[args.dataset]
    df = read_input_table(spark, args, dataset)
    keys = args.keys or [dataset.key]
    weights = dict(zip(("train", "test"), args.weights, strict=True))
    return JobResult(split_by_key_hash(df, keys, weights, args.seed)).publish(
        spark, args.output
    )
