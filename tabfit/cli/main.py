"""Train, evaluate and apply tabular models on Spark.

Every job writes its tables and any fitted model under OUTPUT and prints the first rows of each
table. Rerunning a batch job replaces its results; rerunning a streaming job resumes it.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tabfit.cli import files, streams, training
from tabfit.cli.commands import Commands

_COMMAND_GROUPS = (training.commands, files.commands, streams.commands)


def build_parser(
    name: str = "tabfit",
    description: str = __doc__,
    groups: Sequence[Commands] = _COMMAND_GROUPS,
) -> ArgumentParser:
    parser = ArgumentParser(prog=name, description=description)
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for commands in groups:
        commands.add_to(subparsers.add_parser)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: ArgumentParser | None = None
) -> None:
    args = (parser or build_parser()).parse_args(argv)
    builder = SparkSession.builder.appName("tabfit").config(
        "spark.ui.enabled", args.spark_ui
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    for name, table in args.job(spark, args).items():
        print(name)
        table.show(truncate=60)
