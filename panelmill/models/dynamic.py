"""Arellano-Bond difference GMM for fixed-effects models with a lagged response.

OLS is biased for these models because removing the country effect correlates the lag with the
error. The model is therefore first-differenced, with response levels lagged two or more years as
instruments. Instruments are collapsed to one per lag (Roodman 2009), so matrix sizes are
independent of the number of years and countries. The other regressors are treated as strictly
exogenous and serve as their own instruments.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.functions.numbers import is_finite
from panelmill.models.algebra import (
    chi_square_p_value,
    estimator_table,
    invert_gram,
    normal_p_value,
    sum_products,
    totals_block,
    weighted_sum,
)
from panelmill.models.fixed_effects import INFLATION_MODEL, Model
from panelmill.operators.timeseries import shift_by_years
from panelmill.workspace import materialize


@dataclass(frozen=True)
class _DifferencedEquations:
    """First-differenced data with response ``dy``, plus regressor and instrument column names."""

    rows: DataFrame
    regressors: list[str]
    instruments: list[str]

    def with_residual(self, coefficients: np.ndarray) -> DataFrame:
        return self.rows.selectExpr(
            "*", f"dy - {weighted_sum(coefficients, self.regressors)} AS e"
        )


@dataclass(frozen=True)
class _GmmStep:
    """Result of one GMM step. ``influence`` maps the moment vector Z'e to the estimate."""

    weight: np.ndarray
    covariance: np.ndarray
    influence: np.ndarray
    coefficients: np.ndarray


@estimator_table(
    "term string, coefficient double, std_error double, p_value double, "
    "one_step_coefficient double, hansen double, hansen_p_value double, "
    "ar1 double, ar1_p_value double, ar2 double, ar2_p_value double, "
    "n_rows bigint, n_countries bigint, n_instruments bigint"
)
def difference_gmm(
    wide: DataFrame, model: Model = INFLATION_MODEL, max_lag: int = 5
) -> Iterator[tuple]:
    """Fit two-step GMM with Windmeijer-corrected standard errors and specification tests.

    A small ``hansen_p_value`` suggests invalid instruments. Differenced errors should show
    first-order (``ar1``) but not second-order (``ar2``) serial correlation. ``wide`` may have
    missing values: a year with a missing regressor still serves as an instrument. The result is
    empty with fewer countries than instruments, as the second-step weight matrix is undefined.
    """
    if max_lag < 3:
        raise ValueError(
            "max_lag must be at least 3, or no restriction is left to test"
        )
    equations = _build_differenced_equations(wide, model, max_lag)
    x, z = equations.regressors, equations.instruments
    instrument_products, zx, zy, ((n_rows,),) = sum_products(
        equations.rows,
        (z, [f"{name} - {name}_before" for name in z]),
        (z, x),
        (z, ["dy"]),
        totals_block("1"),
    )
    first_step = _fit_gmm_step(
        instrument_products + instrument_products.T, zx, zy[:, 0]
    )

    moments = {f"g_{name}": f"{name} * e" for name in z}
    country_sums_df = _sum_by_country(
        equations.with_residual(first_step.coefficients), moments
    )
    moment_cov, ((n_countries,),) = sum_products(
        country_sums_df, ([*moments], [*moments]), totals_block("1")
    )
    second_step = _fit_gmm_step(moment_cov, zx, zy[:, 0])

    moment_sums = zy[:, 0] - zx @ second_step.coefficients
    hansen = moment_sums @ second_step.weight @ moment_sums
    correction = second_step.influence @ _weight_derivative(
        equations, first_step, second_step.weight @ moment_sums
    )
    covariance = (
        second_step.covariance
        + correction @ second_step.covariance
        + second_step.covariance @ correction.T
        + correction
        @ first_step.influence
        @ moment_cov
        @ first_step.influence.T
        @ correction.T
    )
    test_results = [hansen, chi_square_p_value(hansen, len(z) - len(x))]
    for statistic in _serial_correlation_statistics(
        equations, second_step, covariance, (1, 2)
    ):
        test_results += [
            statistic,
            None if statistic is None else normal_p_value(statistic),
        ]

    counts = int(n_rows), int(n_countries), len(z)
    for i, term in enumerate((f"{model.response}_lag1", *model.regressors)):
        coefficient = second_step.coefficients[i]
        variance = covariance[i, i]
        std_error = math.sqrt(variance) if variance > 0 else None
        p_value = normal_p_value(coefficient / std_error) if std_error else None
        yield term, coefficient, std_error, p_value, first_step.coefficients[
            i
        ], *test_results, *counts


def _build_differenced_equations(
    wide: DataFrame, model: Model, max_lag: int
) -> _DifferencedEquations:
    country_window = Window.partitionBy("country").orderBy("year")
    response, *exog_cols = value_cols = model.terms("v")
    finite_values = {
        name: F.when(is_finite(F.col(name)), F.col(name)) for name in value_cols
    }
    lags = {
        lag: shift_by_years(response, lag, country_window)
        for lag in range(1, max_lag + 1)
    }
    diffs = [
        lags[1] - lags[2],
        *[F.col(name) - shift_by_years(name, 1, country_window) for name in exog_cols],
    ]
    regressors = dict(zip(model.terms("x"), diffs, strict=True))
    levels = {
        f"y{lag}": F.coalesce(lags[lag], F.lit(0.0)) for lag in range(2, max_lag + 1)
    }
    instruments = [*levels, *model.terms("x")[1:]]
    lagged_instruments = {
        f"{name}_before": F.zeroifnull(shift_by_years(name, 1, country_window))
        for name in instruments
    }
    differenced_df = (
        model.variables(wide)
        .withColumns(finite_values)
        .withColumns({"dy": F.col(response) - lags[1], **regressors, **levels})
        .dropna(subset=["dy", *regressors])
        .withColumns(lagged_instruments)
        .drop(*value_cols)
    )
    return _DifferencedEquations(
        materialize(differenced_df), [*regressors], instruments
    )


def _fit_gmm_step(
    moment_covariance: np.ndarray, zx: np.ndarray, zy: np.ndarray
) -> _GmmStep:
    weight = invert_gram(moment_covariance)
    covariance = invert_gram(zx.T @ weight @ zx)
    influence = covariance @ zx.T @ weight
    return _GmmStep(weight, covariance, influence, influence @ zy)


def _sum_by_country(df: DataFrame, terms: dict[str, str]) -> DataFrame:
    sum_exprs = [
        F.expr(f"coalesce(sum({term}), 0D) AS {name}") for name, term in terms.items()
    ]
    return df.groupBy("country").agg(*sum_exprs)


def _weight_derivative(
    equations: _DifferencedEquations, first_step: _GmmStep, direction: np.ndarray
) -> np.ndarray:
    """Compute the second-step weights' sensitivity to first-step estimates along ``direction``.

    Omitting this term biases two-step standard errors downward (Windmeijer 2005).
    """
    x, z = equations.regressors, equations.instruments
    projection_sql = weighted_sum(direction, z)
    sum_exprs = [
        f"sum({projection_sql} * {name}) OVER (PARTITION BY country) AS t_{name}"
        for name in ["e", *x]
    ]
    residuals_df = equations.with_residual(first_step.coefficients).selectExpr(
        "*", *sum_exprs
    )
    (derivative,) = sum_products(
        residuals_df, (z, [f"{name} * t_e + e * t_{name}" for name in x])
    )
    return derivative


def _serial_correlation_statistics(
    equations: _DifferencedEquations,
    step: _GmmStep,
    covariance: np.ndarray,
    orders: Sequence[int],
) -> Iterator[float | None]:
    """Yield the Arellano-Bond z-statistic for each order, or ``None`` with too few years."""
    x, z = equations.regressors, equations.instruments
    country_window = Window.partitionBy("country").orderBy("year")
    residuals_df = equations.with_residual(step.coefficients).withColumns(
        {f"e{order}": shift_by_years("e", order, country_window) for order in orders}
    )
    moments = {f"g_{name}": f"{name} * e" for name in z}
    products = {
        f"e{order}_{name}": f"e{order} * {name}"
        for order in orders
        for name in ["e", *x]
    }
    blocks = [
        block
        for order in orders
        for block in (
            totals_block(*[f"e{order}_{name}" for name in ["e", *x]]),
            ([f"e{order}_e"], [f"e{order}_e", *moments]),
        )
    ]
    sums = sum_products(_sum_by_country(residuals_df, moments | products), *blocks)
    for (totals,), (weighted,) in zip(sums[::2], sums[1::2], strict=True):
        ex = totals[1:]
        variance = (
            weighted[0] - 2 * ex @ step.influence @ weighted[1:] + ex @ covariance @ ex
        )
        yield totals[0] / math.sqrt(variance) if variance > 0 else None
