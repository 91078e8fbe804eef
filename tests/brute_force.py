"""Reference implementations in plain Python and NumPy, independent of Spark and tabfit."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import numpy as np


def hash_bucket(key: int) -> int:
    return int(hashlib.md5(f"12345-{key}".encode()).hexdigest()[:8], 16) % 100


def filter_by_bucket(rows: Iterable[dict], key: str, low: int, high: int) -> list[dict]:
    return [row for row in rows if low <= hash_bucket(row[key]) < high]


def train_test(rows: Sequence[dict], key: str) -> tuple[list[dict], list[dict]]:
    return filter_by_bucket(rows, key, 0, 70), filter_by_bucket(rows, key, 70, 100)


def is_complete(row: Mapping, names: Iterable[str]) -> bool:
    values = [row[name] for name in names]
    return all(
        v is not None and (not isinstance(v, float) or math.isfinite(v)) for v in values
    )


def filter_complete(rows: Iterable[dict], names: Sequence[str]) -> list[dict]:
    return [row for row in rows if is_complete(row, names)]


def to_matrix(rows: Sequence[Mapping], names: Sequence[str]) -> np.ndarray:
    values = [[row[name] for name in names] for row in rows]
    return np.array(values, dtype=float).reshape(len(rows), len(names))


def to_vector(rows: Iterable[Mapping], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def parse(text: str, data_type: str) -> object:
    """Parse ``text`` as ``data_type``, returning None if it is empty, invalid or out of range."""
    if data_type in ("int", "bigint"):
        limit = 2**31 if data_type == "int" else 2**63
        is_valid = re.fullmatch(r"[+-]?[0-9]+", text) and -limit <= int(text) < limit
        return int(text) if is_valid else None
    if data_type == "double":
        is_valid = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        )
        return float(text) if is_valid and math.isfinite(float(text)) else None
    if data_type == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    return text or None


def parse_request(line: str | None, types: Mapping[str, str]) -> dict | None:
    """Parse a request into typed fields, or return None if it is malformed."""
    fields = [] if line is None else line.split(";")
    values = {name: parse(field, types[name]) for name, field in zip(types, fields)}
    return values if len(values) == len(types) and None not in values.values() else None


def split_csv(line: str, sep: str = ",") -> list[str]:
    """Split a CSV line using a character-by-character state machine."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            if char == '"':
                state = "after quote"
            else:
                fields[-1] += char
        elif char == sep:
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "after quote"):
            fields[-1] += '"' if state == "after quote" else ""
            state = "quoted"
        elif state in ("start", "plain"):
            fields[-1] += char
            state = "plain"
        else:
            state = "closed"
    return fields


def parse_sparse(line: str) -> tuple[float, dict[int, float]] | None:
    """Parse a LIBSVM line into its label and values by one-based index, or None if malformed."""
    label, *pairs = [token for token in line.split(" ") if token] or [""]
    indices = [parse(pair.partition(":")[0], "int") for pair in pairs]
    values = [parse(pair.partition(":")[2], "double") for pair in pairs]
    if None in (parse(label, "double"), *indices, *values):
        return None
    if any(current <= previous for previous, current in zip([0, *indices], indices)):
        return None
    return float(label), dict(zip(indices, values, strict=True))


class DesignMatrix:
    """A design matrix of one-hot categories (rarest dropped), numeric features and an intercept."""

    def __init__(
        self, train: Sequence[dict], categorical: Sequence[str], numeric: Sequence[str]
    ):
        self.numeric = numeric
        self.categories = {}
        for name in categorical:
            counts = Counter(row[name] for row in train)
            self.categories[name] = sorted(sorted(counts), key=counts.get, reverse=True)
        self.one_hot = [
            (name, c) for name, levels in self.categories.items() for c in levels[:-1]
        ]
        self.terms = [
            *(f"{name}={c}" for name, c in self.one_hot),
            *numeric,
            "intercept",
        ]

    def knows(self, row: Mapping) -> bool:
        return all(row[name] in levels for name, levels in self.categories.items())

    def __call__(self, rows: Sequence[Mapping]) -> np.ndarray:
        values = [
            [
                *(row[n] == c for n, c in self.one_hot),
                *(row[n] for n in self.numeric),
                1,
            ]
            for row in rows
        ]
        return np.array(values, dtype=float).reshape(len(rows), len(self.terms))


class LeastSquares:
    """Least squares via SVD of standardized features. Constant features get a coefficient of 0."""

    def __init__(
        self,
        train: Sequence[dict],
        label: str,
        numeric: Sequence[str],
        categorical: Sequence = (),
    ):
        self.label = label
        self.design = DesignMatrix(train, categorical, numeric)
        x = self.design(train)[:, :-1]
        y = to_vector(train, label)
        inv_std = 1 / np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
        slopes = (
            inv_std * np.linalg.lstsq((x - x.mean(axis=0)) * inv_std, y - y.mean())[0]
        )
        self.weights = np.append(slopes, y.mean() - x.mean(axis=0) @ slopes)
        self.coefficients = dict(zip(self.design.terms, self.weights, strict=True))

    def predict(self, rows: Sequence[Mapping]) -> np.ndarray:
        return self.design(rows) @ self.weights

    def residuals(self, rows: Sequence[Mapping]) -> np.ndarray:
        return to_vector(rows, self.label) - self.predict(rows)


def errors(residuals: np.ndarray) -> tuple[float, float, float]:
    """Return the mean absolute, mean squared and root mean squared error."""
    mse = np.mean(residuals**2)
    return np.abs(residuals).mean(), mse, math.sqrt(mse)


class Logistic:
    """Unregularized binary or multinomial logistic regression, fitted by damped Newton steps."""

    def __init__(
        self,
        train: Sequence[dict],
        label: str,
        categorical: Sequence[str],
        numeric: Sequence[str],
    ):
        self.label = label
        self.design = DesignMatrix(train, categorical, numeric)
        self.classes = np.unique(to_vector(train, label))
        x = self.design(train)
        scale = np.maximum(np.abs(x).max(axis=0), 1)
        x /= scale
        y = to_vector(train, label)[:, None] == self.classes
        non_reference = range(1, len(self.classes))

        def loss(weights: np.ndarray) -> float:
            return -np.log(np.maximum(_softmax(x @ weights)[y], 1e-300)).mean()

        weights = np.zeros((x.shape[1], len(self.classes)))
        for _ in range(40):
            p = _softmax(x @ weights)
            hessian = np.block(
                [
                    [
                        (x.T * (p[:, a] * ((a == b) - p[:, b]))) @ x
                        for b in non_reference
                    ]
                    for a in non_reference
                ]
            )
            gradient = (x.T @ (y - p))[:, 1:].T.ravel()
            step = np.zeros_like(weights)
            step[:, 1:] = (
                np.linalg.lstsq(hessian, gradient)[0].reshape(len(non_reference), -1).T
            )
            while loss(weights + step) > loss(weights) + 1e-15:
                step /= 2
            weights += step
        self.weights = weights / scale[:, None]
        self.loss = loss(weights)

    def probabilities(self, rows: Sequence[Mapping]) -> np.ndarray:
        return _softmax(self.design(rows) @ self.weights)

    def predict(self, rows: Sequence[Mapping]) -> np.ndarray:
        return self.classes[self.probabilities(rows).argmax(axis=1)]

    def known(self, rows: Iterable[dict]) -> list[dict]:
        return [row for row in rows if self.design.knows(row)]


class Components:
    """Top ``k`` principal components of the scaled features, with the largest loading positive."""

    def __init__(self, x: np.ndarray, k: int = 4):
        std = x.std(axis=0, ddof=1)
        self.factors = 1 / np.where(np.ptp(x, axis=0) > 0, std, np.inf)
        values, vectors = np.linalg.eigh(np.cov(x * self.factors, rowvar=False))
        self.eigenvalues = values[::-1]
        vectors = vectors[:, ::-1][:, :k]
        self.vectors = vectors * np.sign(
            vectors[np.abs(vectors).argmax(axis=0), range(k)]
        )

    def project(self, x: np.ndarray) -> np.ndarray:
        return x * self.factors @ self.vectors


class ElasticNet:
    """Elastic net regression, fitted by accelerated proximal gradient descent with restarts."""

    def __init__(
        self,
        x: np.ndarray,
        y: np.ndarray,
        reg_param: float,
        fit_intercept: bool,
        l1_ratio: float,
    ):
        self.deviations = x.std(axis=0)
        inv_std = 1 / np.where(np.ptp(x, axis=0) > 0, self.deviations, np.inf)
        x_mean, y_mean = (
            (x.mean(axis=0), y.mean()) if fit_intercept else (0 * x[0], 0.0)
        )
        z = (x - x_mean) * inv_std
        l1 = reg_param * l1_ratio
        l2 = reg_param * (1 - l1_ratio) / y.std()
        hessian = z.T @ z / len(y) + l2 * np.eye(x.shape[1])
        rhs = z.T @ (y - y_mean) / len(y)
        step_size = 1 / np.linalg.eigvalsh(hessian)[-1]
        v = lookahead = np.zeros(x.shape[1])
        momentum_steps = 0
        for _ in range(10_000):
            v_step = lookahead + step_size * (rhs - hessian @ lookahead)
            v_next = np.sign(v_step) * np.maximum(np.abs(v_step) - step_size * l1, 0)
            momentum_steps = (
                0 if (lookahead - v_next) @ (v_next - v) > 0 else momentum_steps + 1
            )
            v, lookahead = v_next, v_next + momentum_steps / (momentum_steps + 3) * (
                v_next - v
            )
        self.coefficients = v * inv_std
        self.intercept = y_mean - x_mean @ self.coefficients
        self.objective = (
            self.rmse(x, y) ** 2 / 2 + l1 * np.abs(v).sum() + l2 * (v @ v) / 2
        )

    def predict(self, x: np.ndarray) -> np.ndarray:
        return x @ self.coefficients + self.intercept

    def rmse(self, x: np.ndarray, y: np.ndarray) -> float:
        return errors(y - self.predict(x))[2]


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    negatives = np.sort(scores[labels == 0])
    n_below, n_at_or_below = (
        np.searchsorted(negatives, scores[labels == 1], s) for s in ("left", "right")
    )
    return (n_below + n_at_or_below).mean() / 2 / len(negatives)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
