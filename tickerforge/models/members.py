"""The logistic member of the ensemble.

It is fitted by Newton's method. Every step is one pass over the rows, in which
each task sums the loss, its gradient and its second derivatives; with a few
features these are some kilobytes. Labels that follow one feature almost
exactly need steep weights, which gradients alone reach only after hundreds of
passes. Newton's method takes about twenty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.models.scoring import with_probabilities
from tickerforge.session import ship_package


def _design(columns: list) -> np.ndarray:
    """Feature values with a last column of ones."""
    x = np.column_stack([*columns, np.ones(len(columns[0]))]).astype(float)
    if np.isnan(x).any():
        raise ValueError("a feature of the logistic regression is null or NaN")
    return x


def _log_softmax(margins: np.ndarray) -> np.ndarray:
    margins = margins - margins.max(axis=1, keepdims=True)
    return margins - np.log(np.exp(margins).sum(axis=1, keepdims=True))


@dataclass
class LogisticModel:
    """``weights[k]`` holds the coefficients of class k and then its intercept."""
    features: list[str]
    weights: np.ndarray

    @property
    def coefficients(self) -> np.ndarray:
        return self.weights[:, :-1]

    def table(self) -> list[tuple]:
        """(class_code, term, coefficient) rows; the intercepts sum to 0."""
        centred = self.weights - np.append(np.zeros(len(self.features)), self.weights[:, -1].mean())
        return [(k, term, float(value)) for k, row in enumerate(centred)
                for term, value in zip([*self.features, "intercept"], row)]

    def transform(self, df: DataFrame, out: str = "probability") -> DataFrame:
        """Append the class probabilities (array in class-code order)."""
        weights = self.weights
        return with_probabilities(df, self.features, out, lambda x: np.exp(_log_softmax(_design(list(x.T)) @ weights.T)))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.features, self.weights.tolist())],
                              "features array<string>, weights array<array<double>>").coalesce(1).write.mode(
            "overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> LogisticModel:
        row = spark.read.parquet(path).first()
        return LogisticModel(list(row["features"]), np.array(row["weights"], dtype=float))


def _derivatives(features: list[str], label: str, weights: np.ndarray):
    """Sums of the log loss, its gradient and its Hessian over the rows of a task."""
    n_classes, width = weights.shape

    def run(batches):
        loss, gradient = 0.0, np.zeros(weights.shape)
        hessian = np.zeros((n_classes * width,) * 2)
        for pdf in batches:
            x, y = _design([pdf[f].to_numpy(dtype=float) for f in features]), pdf[label].to_numpy(dtype=np.int64)
            log_p = _log_softmax(x @ weights.T)
            p = np.exp(log_p)
            loss -= log_p[np.arange(len(y)), y].sum()
            each = (p[:, :, None] * x[:, None, :]).reshape(len(x), -1)
            hessian -= each.T @ each
            own = (x.T @ each).reshape(width, n_classes, width)
            for k in range(n_classes):
                at = slice(k * width, (k + 1) * width)
                hessian[at, at] += own[:, k]
            p[np.arange(len(y)), y] -= 1
            gradient += p.T @ x
        yield pd.DataFrame({"sums": [np.concatenate([[loss], gradient.ravel(), hessian.ravel()])]})
    return run


def fit_logistic_regression(df: DataFrame, features: list[str], label: str, c: float = 1.0,
                            max_iter: int = 500, tol: float = 1e-10) -> LogisticModel:
    """Multinomial logistic regression minimising
    ``C * sum(log loss) + 0.5 * ||W||^2`` with unpenalised intercepts.

    Features are used as given. ``df`` is read once for each step, so it should
    be stored or cached. The fit ends with the first step that promises to lower
    the objective by no more than its part ``tol``.
    """
    ship_package(df.sparkSession)
    rows = df.select(*features, label)
    n_classes = int(rows.agg(F.max(label)).first()[0]) + 1
    penalty = np.tile(np.append(np.full(len(features), 1 / c), 0.0), (n_classes, 1))
    weights = np.zeros(penalty.shape)
    best, step = None, weights
    for _ in range(max_iter):
        tried = weights + step
        parts = rows.mapInPandas(_derivatives(features, label, tried), "sums array<double>").collect()
        sums = np.sum([r["sums"] for r in parts], axis=0)
        objective = sums[0] + 0.5 * (penalty * tried ** 2).sum()
        if best is not None and objective > best * (1 + 1e-12):
            step = step / 2
            continue
        weights, best = tried, objective
        gradient = sums[1:1 + weights.size] + (penalty * weights).ravel()
        hessian = sums[1 + weights.size:].reshape((weights.size,) * 2) + np.diag(penalty.ravel())
        # Adding a number to all intercepts changes nothing; this picks the shortest step.
        step = -np.linalg.lstsq(hessian, gradient, rcond=1e-13)[0].reshape(weights.shape)
        if -(gradient * step.ravel()).sum() <= 2 * tol * objective:
            weights = weights + step
            break
    return LogisticModel(list(features), weights)
