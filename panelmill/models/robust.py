"""Within-country regression with Huber loss to limit the influence of outlier years."""

import math
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from panelmill.models.algebra import (
    NOISE_FLOOR,
    ConvergenceError,
    NotIdentifiedError,
    estimator_table,
    invert_gram,
    number,
    require_identified,
    sum_products,
    totals_block,
)
from panelmill.models.fixed_effects import INFLATION_MODEL, Model, WithinFit

# The conventional Huber threshold in standard deviations, giving 95% efficiency on normal errors.
HUBER_TUNING = 1.345


class _LossEvaluation(NamedTuple):
    """The loss at the given slopes and the terms needed to compute the next solver step."""

    slopes: np.ndarray
    loss: float
    descent: np.ndarray
    curvature: np.ndarray
    weighted_gram: np.ndarray


@estimator_table(
    "term string, coefficient double, threshold double, loss double, n_rows bigint"
)
def regress_huber(
    sample: DataFrame,
    model: Model = INFLATION_MODEL,
    tolerance: float = 1e-9,
    max_iterations: int = 200,
) -> Iterator[tuple]:
    """Estimate the slopes that minimise total Huber loss, with the threshold set by the OLS fit.

    The loss is piecewise quadratic, so Newton's method converges in a few passes over the sample.
    If a Newton step does not reduce the loss, the solver falls back to an iteratively reweighted
    least squares (IRLS) step, which is slower but always reduces it.

    Raises:
        ConvergenceError: If a step still changes the fitted values by more than ``tolerance`` times
            the threshold after ``max_iterations``.
    """
    fit = WithinFit.of(sample, model)
    (((ssr,),),) = sum_products(fit.with_residual(), totals_block("e * e"))
    require_identified(
        ssr > NOISE_FLOOR * fit.magnitudes[0], "residuals that are not all zero"
    )
    threshold = HUBER_TUNING * math.sqrt(ssr / fit.n_rows)

    # For a near-perfect fit, floating-point error puts a lower bound on the step size.
    step_tolerance = max(
        fit.n_rows * (tolerance * threshold) ** 2,
        1e-6 * NOISE_FLOOR * fit.magnitudes[0],
    )
    best = _evaluate_loss(fit, fit.slopes, threshold)
    for _ in range(max_iterations):
        irls_step = np.linalg.solve(best.weighted_gram, best.descent)
        if irls_step @ fit.gram[1:, 1:] @ irls_step <= step_tolerance:
            break
        best = _newton_step(fit, best, threshold) or _evaluate_loss(
            fit, best.slopes + irls_step, threshold
        )
    else:
        raise ConvergenceError(
            f"The Huber fit did not settle in {max_iterations} iterations"
        )
    for estimate in zip(model.regressors, best.slopes, strict=True):
        yield *estimate, threshold, best.loss, fit.n_rows


def _newton_step(
    fit: WithinFit, current: _LossEvaluation, threshold: float
) -> _LossEvaluation | None:
    with suppress(NotIdentifiedError):
        trial = _evaluate_loss(
            fit,
            current.slopes + invert_gram(current.curvature) @ current.descent,
            threshold,
        )
        if trial.loss <= current.loss * (1 + 1e-13):
            return trial
    return None


def _evaluate_loss(
    fit: WithinFit, slopes: np.ndarray, threshold: float
) -> _LossEvaluation:
    delta = number(threshold)
    regressors = fit.model.terms("d")[1:]
    df = fit.with_residual(slopes).selectExpr(
        "*", f"{delta} / greatest(abs(e), {delta}) AS w"
    )
    ((loss,),), (neg_gradient,), hessian, weighted_gram = sum_products(
        df,
        totals_block("w * e * (e - w * e / 2)"),
        (["w * e"], regressors),
        ([f"int(w = 1) * {regressor}" for regressor in regressors], regressors),
        ([f"w * {regressor}" for regressor in regressors], regressors),
    )
    return _LossEvaluation(slopes, loss, neg_gradient, hessian, weighted_gram)
