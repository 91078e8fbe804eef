"""Sufficient statistics (count, means and covariances) for scaling, PCA and linear regression.

Their size depends only on the number of columns, and partial results can be merged exactly
(Chan, Golub and LeVeque, 1979), so one pass over the data is enough to fit a whole grid of models.

In SQL, 30 columns would need 465 aggregates, far beyond what whole-stage code generation handles.
Instead, each task computes matrix products on its Arrow batches, followed by a tree aggregation.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.tables.summaries import tree_aggregate

# The covariance matrix for this many columns takes 32 MB.
MAX_MOMENT_COLUMNS = 2048
# A variance this small relative to its summed terms is treated as floating-point noise.
_NOISE_TOLERANCE = 1e-15


@dataclass(frozen=True)
class Moments:
    """The mean and population covariance of ``n`` rows."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of_block(cls, block: np.ndarray) -> Self:
        """Compute a matrix's moments, shifting by row 0 so constants have exactly zero variance."""
        centered = block - block[0]
        offset = centered.mean(axis=0)
        centered -= offset
        return cls(len(block), block[0] + offset, centered.T @ centered / len(block))

    def __add__(self, other: Self) -> Self:
        """Merge the moments of two sets of rows."""
        weight = other.n / (self.n + other.n)
        delta = other.mean - self.mean
        within_covariance = (1 - weight) * self.covariance + weight * other.covariance
        covariance = within_covariance + weight * (1 - weight) * np.outer(delta, delta)
        return type(self)(self.n + other.n, self.mean + weight * delta, covariance)

    @property
    def deviations(self) -> np.ndarray:
        """Each column's sample standard deviation; 0 for a single row."""
        return np.sqrt(np.diag(self.covariance) * self.n / max(self.n - 1, 1))

    def times(self, matrix: np.ndarray) -> Self:
        """Return the moments of the rows after right-multiplication by ``matrix``.

        Output columns that are constant up to rounding error get exactly zero variance.
        """
        covariance = matrix.T @ self.covariance @ matrix
        magnitude = np.abs(matrix.T) @ np.sqrt(np.diag(self.covariance))
        has_variance = np.diag(covariance) > _NOISE_TOLERANCE * magnitude**2
        return type(self)(
            self.n,
            self.mean @ matrix,
            covariance * np.outer(has_variance, has_variance),
        )

    def mean_squared_error(self, coefficients: np.ndarray, intercept: float) -> float:
        """Return the MSE of a linear model that predicts the last column from the others."""
        residual_moments = self.times(np.append(-coefficients, 1.0)[:, np.newaxis])
        return (
            residual_moments.covariance.item()
            + (residual_moments.mean.item() - intercept) ** 2
        )


def compute_dense_moments(df: DataFrame, values: Column, n_columns: int) -> Moments:
    """Compute the moments of an array column with ``n_columns`` finite values in every row."""

    def to_block(batch: pa.RecordBatch) -> np.ndarray:
        return (
            batch["values"]
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(len(batch), n_columns)
        )

    input_df = df.select(F.lit("all").alias("part"), values.alias("values"))
    empty_moments = Moments(0, np.zeros(n_columns), np.zeros((n_columns, n_columns)))
    return _aggregate_moments(input_df, to_block, n_columns).get("all", empty_moments)


def compute_sparse_moments(
    examples_df: DataFrame, n_features: int, group_col: str
) -> dict[str, Moments]:
    """Compute moments of sparse examples (label last), grouped by a low-cardinality string key."""

    def to_block(batch: pa.RecordBatch) -> np.ndarray:
        col_indices = batch["feature_indices"]
        row_indices = np.repeat(np.arange(len(batch)), col_indices.value_lengths())
        block = np.zeros((len(batch), n_features + 1))
        block[row_indices, col_indices.flatten().to_numpy()] = batch[
            "feature_values"
        ].flatten()
        block[:, -1] = batch["label"]
        return block

    input_df = examples_df.select(
        F.col(group_col).alias("part"), "feature_indices", "feature_values", "label"
    )
    return _aggregate_moments(input_df, to_block, n_features + 1)


def _aggregate_moments(
    df: DataFrame, to_block: Callable[[pa.RecordBatch], np.ndarray], n_columns: int
) -> dict[str, Moments]:
    if n_columns > MAX_MOMENT_COLUMNS:
        raise ValueError(
            f"Moments are kept for at most {MAX_MOMENT_COLUMNS} columns, not {n_columns}"
        )

    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[dict[str, Moments]]:
        for batch in batches:
            block = to_block(batch)
            group_keys = batch["part"].dictionary_encode()
            for code, key in enumerate(group_keys.dictionary.to_pylist()):
                yield {
                    key: Moments.of_block(block[group_keys.indices.to_numpy() == code])
                }

    def merge(
        left: dict[str, Moments], right: dict[str, Moments]
    ) -> dict[str, Moments]:
        return (
            left
            | right
            | {key: left[key] + right[key] for key in left.keys() & right.keys()}
        )

    return tree_aggregate(df, summarize_batches, merge) or {}
