"""Cross-product aggregations over DataFrames and solvers for the resulting small linear systems."""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import wraps
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelmill.workspace import create_local_table

# Squared deviations below this fraction of the squared values are treated as floating-point error.
NOISE_FLOOR = 1e-22
# A correlation matrix with an eigenvalue below this threshold is treated as singular.
MIN_EIGENVALUE = 1e-12


class NotIdentifiedError(ArithmeticError):
    """Raised when an estimate is not identified due to too few rows or collinear variables."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit does not converge within the iteration limit."""


def estimator_table(
    schema: str,
) -> Callable[[Callable[..., Iterable[tuple]]], Callable[..., DataFrame]]:
    """Wrap a row-yielding estimator to return a DataFrame, empty if the model is not identified."""

    def decorator(
        estimator: Callable[..., Iterable[tuple]],
    ) -> Callable[..., DataFrame]:
        @wraps(estimator)
        def wrapper(panel_df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
            try:
                rows = list(estimator(panel_df, *args, **kwargs))
            except NotIdentifiedError:
                rows = []
            return create_local_table(panel_df.sparkSession, rows, schema)

        return wrapper

    return decorator


def require_identified(condition: bool, requirement: str) -> None:
    """Raise :class:`NotIdentifiedError` naming ``requirement`` if ``condition`` is false."""
    if not condition:
        raise NotIdentifiedError(f"The estimate needs {requirement}")


def number(value: float) -> str:
    """Format a finite number as an exact SQL double literal."""
    return f"({float(value)!r}D)"


def weighted_sum(weights: Iterable[float], terms: Iterable[str]) -> str:
    """Build a SQL expression for a linear combination of SQL ``terms``."""
    products = (
        f"{number(weight)} * ({term})"
        for weight, term in zip(weights, terms, strict=True)
    )
    return f"({' + '.join(products)})"


def sum_products(
    df: DataFrame, *blocks: tuple[Sequence[str], Sequence[str]]
) -> list[np.ndarray]:
    """Compute the matrix L'R for each block of SQL terms (L, R) in a single aggregation."""
    block_exprs = [
        "array("
        + ", ".join(f"coalesce(sum(({a}) * ({b})), 0D)" for a in left for b in right)
        + ")"
        for left, right in blocks
    ]
    totals = df.selectExpr(
        *[f"{expr} AS block{i}" for i, expr in enumerate(block_exprs)]
    ).first()
    return [
        np.reshape(total, (len(left), len(right)))
        for total, (left, right) in zip(totals, blocks, strict=True)
    ]


def totals_block(*terms: str) -> tuple[Sequence[str], Sequence[str]]:
    """Build a :func:`sum_products` block that produces one row with the sum of each term."""
    return ["1D"], terms


def invert_gram(gram: np.ndarray, magnitudes: np.ndarray | float = 0.0) -> np.ndarray:
    """Invert a Gram matrix, rescaling it so that the variables' units do not affect conditioning.

    ``magnitudes`` holds the variables' uncentred sums of squares, used to distinguish real
    variation from floating-point error left by demeaning.
    """
    diagonal = np.diag(gram)
    require_identified(
        np.isfinite(gram).all(), "sums of squares within the range of a double"
    )
    require_identified(
        (diagonal > NOISE_FLOOR * magnitudes).all(), "variation in every variable"
    )
    scale = np.outer(np.sqrt(diagonal), np.sqrt(diagonal))
    require_identified(
        np.linalg.eigvalsh(gram / scale)[0] > MIN_EIGENVALUE, "independent variables"
    )
    return np.linalg.inv(gram / scale) / scale


def ridge_slopes(scatter: np.ndarray, n_rows: float) -> np.ndarray:
    """Compute ridge regression slopes of the first variable on the others, for prediction.

    A solution always exists. The penalty has the weight of one row, so it stabilises small samples
    and becomes negligible in large ones.
    """
    if not n_rows or not np.isfinite(scatter).all():
        return np.zeros(len(scatter) - 1)
    gram = scatter[1:, 1:]
    penalty = np.diag(np.diag(gram) * max(1 / n_rows, 1e-9) + 1e-9)
    return np.linalg.solve(gram + penalty, scatter[1:, 0])


@dataclass(frozen=True)
class Moments:
    """Row count, means and centred cross products of a response and its regressors."""

    n_rows: int
    means: np.ndarray
    scatter: np.ndarray

    @staticmethod
    def aggregates(terms: Sequence[str]) -> list[Column]:
        """Build the aggregate expressions for the moments of ``terms``.

        Spark's covariance uses a running mean, so it is numerically stable far from zero.
        """
        pairs = [sorted([a, b]) for a in terms for b in terms]
        scatter_sql = ", ".join(f"covar_pop({a}, {b}) * count(*)" for a, b in pairs)
        means_sql = ", ".join(f"avg({term})" for term in terms)
        return [
            F.count("*").alias("n_rows"),
            F.expr(f"array({means_sql})").alias("means"),
            F.expr(f"array({scatter_sql})").alias("scatter"),
        ]

    @classmethod
    def from_row(cls, row: Row) -> Self:
        means = np.array(row.means, float)
        return cls(
            row.n_rows, means, np.array(row.scatter, float).reshape(len(means), -1)
        )

    @classmethod
    def of(cls, df: DataFrame, terms: Sequence[str]) -> Self:
        return cls.from_row(df.agg(*cls.aggregates(terms)).first())

    @property
    def magnitudes(self) -> np.ndarray:
        """Uncentred sum of squares of each variable."""
        return np.diag(self.scatter) + self.n_rows * self.means**2

    def intercept(self, slopes: np.ndarray) -> float:
        """Return the intercept for which a fit with ``slopes`` passes through the means."""
        return self.means[0] - slopes @ self.means[1:]

    def least_squares(self) -> tuple[np.ndarray, float]:
        """Fit OLS with an intercept and return the slopes and the sum of squared residuals."""
        slopes = (
            invert_gram(self.scatter[1:, 1:], self.magnitudes[1:]) @ self.scatter[1:, 0]
        )
        return slopes, max(self.scatter[0, 0] - slopes @ self.scatter[1:, 0], 0.0)


def normal_p_value(z: float) -> float:
    """Return the two-sided p-value of the standard normal statistic ``z``."""
    return math.erfc(abs(z) / math.sqrt(2))


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Return the upper-tail chi-square p-value, using the finite series for integer ``dof``."""
    if statistic <= 0:
        return 1.0
    half_stat = statistic / 2
    shapes = np.arange(dof % 2 / 2, dof / 2)
    series = sum(
        math.exp(a * math.log(half_stat) - half_stat - math.lgamma(a + 1))
        for a in shapes
    )
    return series + (math.erfc(math.sqrt(half_stat)) if dof % 2 else 0.0)
