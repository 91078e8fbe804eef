"""Subcommand registration, shared options and input readers."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabfit.plans.catalog import TYPED_DATASETS
from tabfit.sources.datasets import Dataset
from tabfit.sources.lines import read_lines
from tabfit.sources.quarantine import Screened
from tabfit.sources.readers import read_csv
from tabfit.tables.workspace import materialize

Tables = Mapping[str, DataFrame]
Job = Callable[[SparkSession, Namespace], Tables]
Option = tuple[str, dict]


class Commands:
    """Subcommand registry. Each function's name and docstring become its command name and help."""

    def __init__(self) -> None:
        self._jobs: dict[Job, Sequence[Option]] = {}

    def job(self, *options: Option) -> Callable[[Job], Job]:
        """Register the decorated function as a subcommand with the given options."""

        def register(function: Job) -> Job:
            self._jobs[function] = options
            return function

        return register

    def add_to(self, add_parser: Callable[..., ArgumentParser]) -> None:
        for function, options in self._jobs.items():
            name = function.__name__.replace("_", "-")
            subparser = add_parser(
                name, help=function.__doc__, description=function.__doc__
            )
            subparser.add_argument("input", help="a file or a folder of files")
            subparser.add_argument("output", help="the folder for the results")
            for flag, kwargs in options:
                subparser.add_argument(flag, **kwargs)
            subparser.set_defaults(job=function)


def option(flag: str, **kwargs) -> Option:
    """Pair a flag with its ``add_argument`` keyword arguments."""
    return flag, kwargs


DATASETS = {dataset.name: dataset for dataset in TYPED_DATASETS}

TABLE_INPUT_OPTIONS = (
    option("--format", choices=["csv", "parquet"], default="csv"),
    option(
        "--mode",
        choices=["FAILFAST", "DROPMALFORMED", "PERMISSIVE"],
        default="FAILFAST",
    ),
    option("--sep", default=",", help="the CSV separator"),
)
DATASET_INPUT_OPTIONS = (
    *TABLE_INPUT_OPTIONS,
    option(
        "--infer-types",
        action="store_true",
        help="infer CSV types instead of declaring them",
    ),
)
LINE_INPUT_OPTION = option("--format", choices=["text", "parquet"], default="text")
DATASET_OPTION = option("--dataset", choices=DATASETS, required=True)
MODEL_OPTION = option(
    "--model", required=True, help="the model folder that a training job wrote"
)
WEIGHTS_OPTION = option(
    "--weights", type=float, nargs=2, default=[70, 30], metavar=("TRAIN", "TEST")
)
STRICT_OPTION = option("--strict", action="store_true", help="fail on a bad line")


def read_input_table(
    spark: SparkSession, args: Namespace, dataset: Dataset | None = None
) -> DataFrame:
    """Read the typed input table. CSV is materialized as Parquet because jobs scan it repeatedly.

    Without a ``dataset``, column names come from the header and types are inferred.
    """
    if args.format == "parquet":
        return spark.read.parquet(args.input)
    if dataset:
        parsed = dataset.from_csv(
            spark, args.input, args.infer_types, args.sep, args.mode
        )
    else:
        parsed = read_csv(
            spark, args.input, infer_types=True, sep=args.sep, mode=args.mode
        )
    return materialize(parsed, "input")


def read_input_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the input as a DataFrame of numbered lines."""
    if args.format == "parquet":
        return spark.read.parquet(args.input)
    return read_lines(spark, args.input)


def to_output_tables(result: Screened) -> Tables:
    return {"accepted": result.accepted, "quarantined": result.quarantined}
