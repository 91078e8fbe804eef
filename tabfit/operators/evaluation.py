"""Evaluation metrics computed as plain aggregations over ``label`` and ``prediction``."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.tables.bounded import collect_bounded, create_local_df

MAX_CLASSES = 1000
# Keeps the log loss finite when the true class has a predicted probability of 0.
MIN_PROBABILITY = 1e-15


def is_correct() -> Column:
    return F.col("label") == F.col("prediction")


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return F.avg(is_correct().cast("double"))


class ClassificationMetrics(NamedTuple):
    """Classifier metrics over ``n`` rows. ``log_loss`` is the mean negative log-likelihood."""

    n: int
    accuracy: float | None
    log_loss: float | None


def evaluate_classifier(
    model: ProbabilisticClassificationModel, encoded_df: DataFrame
) -> ClassificationMetrics:
    """Evaluate a Spark ML classifier on already encoded rows in one pass."""
    likelihood = F.get(vector_to_array("probability"), F.col("label").cast("int"))
    log_loss = F.avg(-F.log(F.greatest(likelihood, F.lit(MIN_PROBABILITY))))
    metrics_df = model.transform(encoded_df).agg(F.count("*"), accuracy(), log_loss)
    return ClassificationMetrics(*metrics_df.first())


def confusion_matrix(scored_df: DataFrame, classes: Sequence[int] = ()) -> DataFrame:
    """Compute one row per (label, prediction) pair, including empty cells, in one pass.

    The matrix covers ``classes`` and every observed class, even one that is only predicted.
    ``n`` is the cell count, ``n_label`` the label total, and ``accuracy`` the fraction of all rows
    on the diagonal. Rows with a null label or prediction are excluded.
    """
    return complete_confusion(count_confusion_cells(scored_df), classes)


def count_confusion_cells(scored_df: DataFrame) -> DataFrame:
    """Count rows per observed (label, prediction) pair in a batch or streaming DataFrame.

    Nulls are counted too, as filtering on the prediction would run the model twice for each row.
    """
    return scored_df.groupBy("label", "prediction").count()


def complete_confusion(cells: DataFrame, classes: Sequence[int] = ()) -> DataFrame:
    """Drop nulls from the output of ``count_confusion_cells`` and add empty cells and totals."""
    cell_rows = collect_bounded(
        cells, (MAX_CLASSES + 1) ** 2, "cells in a confusion matrix"
    )
    counts = {
        (int(label), int(prediction)): n
        for label, prediction, n in cell_rows
        if None not in (label, prediction)
    }
    classes = sorted(set(classes).union(*counts))
    if len(classes) > MAX_CLASSES:
        raise ValueError(f"Found more than {MAX_CLASSES} classes in a confusion matrix")

    total = sum(counts.values())
    overall_accuracy = (
        sum(counts.get((c, c), 0) for c in classes) / total if total else None
    )
    n_label = {
        label: sum(counts.get((label, c), 0) for c in classes) for label in classes
    }
    return create_local_df(
        cells.sparkSession,
        (
            (
                label,
                prediction,
                counts.get((label, prediction), 0),
                n_label[label],
                overall_accuracy,
            )
            for label in classes
            for prediction in classes
        ),
        "label int, prediction int, n bigint, n_label bigint, accuracy double",
    )


def with_residual(scored_df: DataFrame) -> DataFrame:
    """Add ``residual``, the label minus the prediction."""
    return scored_df.withColumn("residual", F.col("label") - F.col("prediction"))


def regression_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``mean_residual``, ``mae``, ``mse``, ``rmse``, ``r2``, overall or per group.

    ``r2`` compares ``mse`` with the label's population variance; it is null for a constant label.
    """
    residual = F.col("residual")
    mse = F.avg(residual * residual)
    r2 = F.when(
        F.min("label") < F.max("label"), 1 - F.try_divide(mse, F.var_pop("label"))
    )
    return (
        with_residual(scored_df)
        .groupBy(*by)
        .agg(
            F.count(residual).alias("n"),
            F.avg(residual).alias("mean_residual"),
            F.avg(F.abs(residual)).alias("mae"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            r2.alias("r2"),
        )
    )


def residual_percentiles(
    scored_df: DataFrame, percentiles: Sequence[int], relative_error: float = 1e-4
) -> DataFrame:
    """Compute approximate residual percentiles using a mergeable sketch instead of a sort.

    Each ``residual`` is an observed value with a rank error of at most ``relative_error * n``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    summary_df = with_residual(scored_df).agg(
        F.count("residual").alias("n"),
        F.percentile_approx("residual", fractions, int(1 / relative_error)).alias(
            "residuals"
        ),
    )
    exploded_df = summary_df.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("position", "pct")
    )
    return exploded_df.select(
        "pct", "n", F.get("residuals", "position").alias("residual")
    )
