"""Subcommands that train a model or score a table with a saved model."""

from argparse import Namespace
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from tabfit.cli.commands import (
    DATASET_INPUT_OPTIONS,
    LINE_INPUT_OPTION,
    MODEL_OPTION,
    STRICT_OPTION,
    TABLE_INPUT_OPTIONS,
    WEIGHTS_OPTION,
    Commands,
    Option,
    Tables,
    to_output_tables,
    read_input_lines,
    read_input_table,
    option,
)
from tabfit.models.logistic import fit_logistic
from tabfit.models.perceptron import SHALLOW_NETWORK, Network, fit_perceptron
from tabfit.models.problem import Problem
from tabfit.models.store import load_model
from tabfit.operators.encoding import FeatureColumns
from tabfit.operators.splits import SEED
from tabfit.plans import catalog
from tabfit.plans.bank import keyless, logistic, perceptron
from tabfit.plans.bank.problem import FEATURES, SHORT_FEATURES
from tabfit.plans.cells.jobs import N_COMPONENTS, reduce_cell_files
from tabfit.plans.holdout import classify_holdout, regress_holdout
from tabfit.plans.home_prices.jobs import evaluate_price_model
from tabfit.plans.housing.problem import HOME_VALUE_PROBLEM
from tabfit.plans.housing.valuation import evaluate_valuation
from tabfit.plans.members import jobs as members
from tabfit.plans.passengers.survival import evaluate_survival
from tabfit.plans.passengers.travel import regress_fares_on_cabins
from tabfit.plans.results import JobResult
from tabfit.plans.sparse.jobs import score_lines, tune_on_lines

commands = Commands()

SPLIT_OPTIONS = (WEIGHTS_OPTION, option("--split-seed", type=int, default=SEED))
COLUMN_OPTIONS = (
    *SPLIT_OPTIONS,
    option(
        "--key",
        help="the column by which rows are split; by default each row on its own",
    ),
    option("--label", required=True, help="the column to predict"),
    option(
        "--categorical", nargs="+", default=(), help="the features to one-hot encode"
    ),
    option("--numeric", nargs="+", default=(), help="the numeric and boolean features"),
)
CLASSES_OPTION = option(
    "--classes", type=int, nargs="+", default=(0, 1), help="the valid labels"
)


def _network_options(default: Network) -> Iterator[Option]:
    yield option("--hidden-layers", type=int, nargs="+", default=default.hidden_layers)
    yield option("--seed", type=int, default=default.seed)
    yield option("--max-iterations", type=int, default=default.max_iterations)
    yield option("--tolerance", type=float, default=default.tolerance)


@commands.job(*TABLE_INPUT_OPTIONS, *COLUMN_OPTIONS)
def train_linear(spark: SparkSession, args: Namespace) -> Tables:
    """Train and evaluate a least-squares regression model on any table."""
    return regress_holdout(read_input_table(spark, args), _build_problem(args)).publish(
        spark, args.output
    )


@commands.job(*TABLE_INPUT_OPTIONS, *COLUMN_OPTIONS, CLASSES_OPTION)
def train_logistic(spark: SparkSession, args: Namespace) -> Tables:
    """Train and evaluate a logistic regression model on any table."""
    problem = replace(_build_problem(args), classes=tuple(args.classes))
    result = classify_holdout(read_input_table(spark, args), problem, fit_logistic)
    return result.publish(spark, args.output)


@commands.job(
    *TABLE_INPUT_OPTIONS,
    *COLUMN_OPTIONS,
    CLASSES_OPTION,
    *_network_options(SHALLOW_NETWORK),
)
def train_perceptron(spark: SparkSession, args: Namespace) -> Tables:
    """Train and evaluate a perceptron on the standardized features of any table."""
    problem = replace(_build_problem(args), classes=tuple(args.classes))
    fit = partial(fit_perceptron, network=_build_network(args), standardize=True)
    return classify_holdout(read_input_table(spark, args), problem, fit).publish(
        spark, args.output
    )


@commands.job(*TABLE_INPUT_OPTIONS, MODEL_OPTION)
def score(spark: SparkSession, args: Namespace) -> Tables:
    """Score every row of any table with a saved classification or regression model."""
    scores = load_model(spark, args.model).score(read_input_table(spark, args))
    return JobResult({"scores": scores}).publish(spark, args.output)


@commands.job(
    *DATASET_INPUT_OPTIONS,
    option("--short", action="store_true", help="use the short form's features"),
)
def bank_logistic(spark: SparkSession, args: Namespace) -> Tables:
    """Train and evaluate a logistic regression model of subscription after a marketing call."""
    contacts = read_input_table(spark, args, catalog.BANK_CONTACTS)
    features = SHORT_FEATURES if args.short else FEATURES
    return logistic.evaluate_logistic(contacts, features).publish(spark, args.output)


@commands.job(*DATASET_INPUT_OPTIONS, *SPLIT_OPTIONS)
def bank_keyless(spark: SparkSession, args: Namespace) -> Tables:
    """Train and evaluate the short-form model on contacts without ids, using a row-level split."""
    contacts = read_input_table(spark, args, catalog.BANK_CONTACTS)
    problem = _with_split(keyless.KEYLESS_SUBSCRIPTION_PROBLEM, args)
    return keyless.evaluate_with_random_split(contacts, problem).publish(
        spark, args.output
    )


@commands.job(
    *DATASET_INPUT_OPTIONS,
    *_network_options(perceptron.DEEP_NETWORK),
    option("--standardize", action="store_true", help="center and scale the inputs"),
)
def bank_perceptron(spark: SparkSession, args: Namespace) -> Tables:
    """Train and evaluate a perceptron on marketing contacts (18 hidden layers by default)."""
    contacts = read_input_table(spark, args, catalog.BANK_CONTACTS)
    result = perceptron.evaluate_perceptron(
        contacts, _build_network(args), args.standardize
    )
    return result.publish(spark, args.output)


@commands.job(
    *DATASET_INPUT_OPTIONS,
    option("--depths", type=int, nargs="+", default=perceptron.DEPTHS),
)
def bank_depth_search(spark: SparkSession, args: Namespace) -> Tables:
    """Tune the perceptron's number of hidden layers on a validation set of contacts."""
    contacts = read_input_table(spark, args, catalog.BANK_CONTACTS)
    return perceptron.search_depth(contacts, args.depths).publish(spark, args.output)


@commands.job(*DATASET_INPUT_OPTIONS)
def bank_open_contacts(spark: SparkSession, args: Namespace) -> Tables:
    """Train on labelled contacts and score the unlabelled ones."""
    contacts = read_input_table(spark, args, catalog.BANK_CONTACTS)
    return {"scores": logistic.score_open_contacts(contacts, args.output)}


@commands.job(*DATASET_INPUT_OPTIONS)
def passenger_survival(spark: SparkSession, args: Namespace) -> Tables:
    """Train and evaluate a logistic regression model of passenger survival."""
    passengers = read_input_table(spark, args, catalog.PASSENGERS)
    return evaluate_survival(passengers).publish(spark, args.output)


@commands.job(*DATASET_INPUT_OPTIONS)
def cabin_fares(spark: SparkSession, args: Namespace) -> Tables:
    """Train and evaluate a regularized fare model with one feature per cabin."""
    coefficients = regress_fares_on_cabins(
        read_input_table(spark, args, catalog.PASSENGERS)
    )
    return JobResult({"coefficients": coefficients}).publish(spark, args.output)


@commands.job(
    *DATASET_INPUT_OPTIONS,
    option("--features", nargs="+", default=HOME_VALUE_PROBLEM.features.numeric),
)
def housing_regression(spark: SparkSession, args: Namespace) -> Tables:
    """Profile census tracts, then train and evaluate a linear model of home value."""
    tracts = read_input_table(spark, args, catalog.HOUSING_TRACTS)
    problem = replace(
        HOME_VALUE_PROBLEM, features=FeatureColumns(numeric=tuple(args.features))
    )
    return evaluate_valuation(tracts, problem).publish(spark, args.output)


@commands.job(*DATASET_INPUT_OPTIONS)
def home_price_residuals(spark: SparkSession, args: Namespace) -> Tables:
    """Regress listing prices on area features and compute each listing's residual."""
    return evaluate_price_model(
        read_input_table(spark, args, catalog.HOME_PRICES)
    ).publish(spark, args.output)


@commands.job(
    *DATASET_INPUT_OPTIONS,
    option("--leak-label", action="store_true", help="add the label as a feature"),
)
def member_spend(spark: SparkSession, args: Namespace) -> Tables:
    """Fit and explain a linear model of shop members' yearly spending."""
    problem = members.SPENDING_PROBLEM
    if args.leak_label:
        problem = members.with_label_as_feature(problem, allow_leakage=True)
    result = members.evaluate_spending_model(
        read_input_table(spark, args, catalog.SHOP_MEMBERS), problem
    )
    return result.publish(spark, args.output)


@commands.job(LINE_INPUT_OPTION, MODEL_OPTION)
def member_scores(spark: SparkSession, args: Namespace) -> Tables:
    """Score exported member files with a saved spending model."""
    lines = read_input_lines(spark, args)
    return to_output_tables(
        members.score_member_exports(lines, args.model, args.output)
    )


@commands.job(LINE_INPUT_OPTION)
def member_features(spark: SparkSession, args: Namespace) -> Tables:
    """Assemble feature vectors from exported member files, selecting columns by header name."""
    result = members.assemble_member_exports(read_input_lines(spark, args), args.output)
    return result.publish(spark, args.output)


@commands.job(
    LINE_INPUT_OPTION,
    STRICT_OPTION,
    option("--components", type=int, default=N_COMPONENTS),
)
def cell_pca(spark: SparkSession, args: Namespace) -> Tables:
    """Run PCA on tissue sample files."""
    result = reduce_cell_files(
        read_input_lines(spark, args), args.output, args.components, args.strict
    )
    return result.publish(spark, args.output)


@commands.job(LINE_INPUT_OPTION)
def sparse_tuning(spark: SparkSession, args: Namespace) -> Tables:
    """Tune a regularized linear model on sparse example files and score a 10 percent holdout."""
    return tune_on_lines(read_input_lines(spark, args), args.output).publish(
        spark, args.output
    )


@commands.job(LINE_INPUT_OPTION, MODEL_OPTION)
def sparse_scores(spark: SparkSession, args: Namespace) -> Tables:
    """Score sparse example files with the model saved by sparse-tuning."""
    return to_output_tables(
        score_lines(read_input_lines(spark, args), args.model, args.output)
    )


def _build_problem(args: Namespace) -> Problem:
    features = FeatureColumns(tuple(args.categorical), tuple(args.numeric))
    return _with_split(Problem(args.key, args.label, features), args)


def _with_split(problem: Problem, args: Namespace) -> Problem:
    return replace(problem, weights=tuple(args.weights), seed=args.split_seed)


def _build_network(args: Namespace) -> Network:
    return Network(args.hidden_layers, args.seed, args.max_iterations, args.tolerance)
