"""Unregularized logistic regression for tabular data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.models.classification import Classifier, PipelineClassifier, TrainingSet
from tabfit.operators.encoding import FeatureColumns
from tabfit.operators.frames import is_usable

# Clip log-odds to this magnitude so a row's weight in a Newton step is not lost to rounding.
_MAX_LOG_ODDS = 30.0
# One-hot slots are collinear with the intercept, so the Newton step needs damping to be unique.
_DAMPING = 1e-8


@dataclass(frozen=True)
class BinaryLogistic(Classifier):
    """A binary logistic model of the higher class's log-odds: a weight per slot plus an intercept.

    ``log_loss`` is the mean negative log-likelihood on the training data, and ``iterations`` is
    the number of solver iterations.
    """

    weights: Sequence[float]
    intercept: float
    log_loss: float
    iterations: int

    def coefficients(self) -> dict[str, float]:
        """Return the log-odds coefficients by term, including the intercept.

        Each feature's rarest category is the reference level and therefore has no term.
        """
        weights = dict(zip(self.encoder.slots, self.weights, strict=True))
        baselines = {
            slot.feature: weights.pop(slot, 0.0) for slot in self.encoder.rarest
        }
        terms = {
            slot.term: w - baselines.get(slot.feature, 0.0)
            for slot, w in weights.items()
        }
        return {**terms, "intercept": self.intercept + sum(baselines.values())}

    def _apply(self, indexed: DataFrame) -> DataFrame:
        log_odds = self.encoder.dot(self.weights) + self.intercept
        negative, positive = map(F.lit, self.classes)
        probability = F.col("_chance")
        return indexed.withColumn("_chance", 1 / (1 + F.exp(-log_odds))).withColumns(
            {
                "prediction": F.when(probability > 0.5, positive).otherwise(negative),
                "probabilities": F.create_map(
                    negative, 1 - probability, positive, probability
                ),
            }
        )


def fit_logistic(
    train: DataFrame,
    features: FeatureColumns,
    max_iterations: int = 1000,
    tolerance: float = 1e-6,
) -> BinaryLogistic | PipelineClassifier:
    """Fit the encoder and a logistic model with intercept (multinomial for three or more classes).

    The rarest category keeps its one-hot slot. Dropping it would leave the remaining slots nearly
    collinear with the intercept, and the solver would need about a third more passes to converge.
    The predicted probabilities are the same either way.
    """
    with TrainingSet(train, features, drop_rarest=False, redeal=False) as training_set:
        model = fit_until_converged(training_set, max_iterations, tolerance)
    if len(model.classes) != 2:
        return model
    predictor = model.predictor
    return BinaryLogistic(
        model.encoder,
        model.classes,
        weights=predictor.coefficients.toArray().tolist(),
        intercept=predictor.intercept,
        log_loss=predictor.summary.objectiveHistory[-1],
        iterations=predictor.summary.totalIterations,
    )


def newton_step(model: BinaryLogistic, train: DataFrame) -> BinaryLogistic:
    """Refine a model fitted on ``train`` with one Newton step, in a single extra pass.

    This roughly doubles the number of correct digits. A lower tolerance cannot achieve that,
    because line search compares losses whose differences near the optimum are lost to rounding.
    The step runs Spark ML's weighted least squares on the working residuals, which supports up to
    4,096 slots.
    """
    encoder = model.encoder
    encoded = encoder.transform(
        train.filter(is_usable(train, [*encoder.features.names, "label"]))
    )
    sign = F.when(F.col("label") == model.classes[1], 1.0).otherwise(-1.0)
    margin = sign * (encoder.dot(model.weights) + model.intercept)
    clipped_margin = F.greatest(
        F.least(margin, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
    )
    residuals = encoded.select(
        "features", sign.alias("sign"), F.exp(-clipped_margin).alias("odds")
    ).selectExpr(
        "features", "sign * (1 + odds) AS label", "odds / pow(1 + odds, 2) AS weight"
    )
    step = GeneralizedLinearRegression(weightCol="weight", regParam=_DAMPING).fit(
        residuals
    )
    weights = (step.coefficients.toArray() + model.weights).tolist()
    return replace(model, weights=weights, intercept=model.intercept + step.intercept)


def fit_until_converged(
    training_set: TrainingSet, max_iterations: int = 1000, tolerance: float = 1e-6
) -> PipelineClassifier:
    """Fit a maximum-likelihood logistic model, raising an error if it does not converge."""
    model = training_set.fit(LogisticRegression(maxIter=max_iterations, tol=tolerance))
    if model.predictor.summary.totalIterations >= max_iterations:
        raise ArithmeticError(
            f"The logistic fit did not converge in {max_iterations} iterations"
        )
    return model
