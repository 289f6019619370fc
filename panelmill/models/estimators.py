"""Alternatives to fixed effects: pooled, between, first-difference and random-effects estimators."""

from collections.abc import Iterator
from contextlib import suppress

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.models.algebra import (
    NOISE_FLOOR,
    Moments,
    NotIdentifiedError,
    estimator_table,
    invert_gram,
    number,
    require_identified,
    sum_products,
    totals_block,
)
from panelmill.models.fixed_effects import (
    INFLATION_MODEL,
    Model,
    WithinFit,
    with_country_means,
)
from panelmill.operators.timeseries import shift_by_years


@estimator_table(
    "estimator string, term string, coefficient double, n_rows bigint, r2 double"
)
def compare_estimators(
    sample: DataFrame, model: Model = INFLATION_MODEL
) -> Iterator[tuple]:
    """Fit pooled, between and first-difference OLS, each with an intercept.

    All three are computed in a single pass. Estimators that are not identified are omitted.
    """
    value_cols = model.terms("v")
    country_window = Window.partitionBy("country").orderBy("year")
    diffs = {
        f"c{i}": F.col(name) - shift_by_years(name, 1, country_window)
        for i, name in enumerate(value_cols)
    }
    designs = {
        "pooled": ["true", *value_cols],
        "between": ["is_first", *model.terms("m")],
        "first_difference": ["c0 IS NOT NULL", *diffs],
    }
    stack_args = ", ".join(
        f"'{name}', {', '.join(terms)}" for name, terms in designs.items()
    )
    stacked_df = (
        with_country_means(model.variables(sample).withColumns(diffs), model)
        .selectExpr(
            f"stack({len(designs)}, {stack_args}) AS (estimator, used, {', '.join(value_cols)})"
        )
        .where("used")
    )
    for row in (
        stacked_df.groupBy("estimator").agg(*Moments.aggregates(value_cols)).collect()
    ):
        moments = Moments.from_row(row)
        with suppress(NotIdentifiedError):
            slopes, ssr = moments.least_squares()
            tss = moments.scatter[0, 0]
            r2 = 1 - ssr / tss if tss > NOISE_FLOOR * moments.magnitudes[0] else None
            coefficients = (moments.intercept(slopes), *slopes)
            for estimate in zip(
                ("intercept", *model.regressors), coefficients, strict=True
            ):
                yield row.estimator, *estimate, moments.n_rows, r2


@estimator_table(
    "term string, coefficient double, var_error double, var_country double, hausman double"
)
def random_effects(
    sample: DataFrame, model: Model = INFLATION_MODEL
) -> Iterator[tuple]:
    """Fit feasible GLS with Swamy-Arora variance components and run the Hausman test.

    ``hausman`` is chi-square with one degree of freedom per regressor. A large value indicates that
    the country effects are correlated with the regressors and fixed effects should be preferred.
    """
    fit = WithinFit.of(sample, model)
    var_error, var_country = _variance_components(fit)

    variance_ratio = number(var_country / var_error)
    weighted_df = fit.rows.selectExpr(
        "*", f"1 / sqrt(1 + n_years * {variance_ratio}) AS kept"
    )
    response, *regressors = [f"d{i} + kept * m{i}" for i in range(len(fit.gram))]
    design = ["kept", *regressors]
    gram, xy = sum_products(weighted_df, (design, design), (design, [response]))
    covariance = invert_gram(gram)
    coefficients = covariance @ xy[:, 0]

    slope_diff = fit.slopes - coefficients[1:]
    hausman = (
        slope_diff
        @ invert_gram(fit.bread - covariance[1:, 1:])
        @ slope_diff
        / var_error
    )
    for estimate in zip(("intercept", *model.regressors), coefficients, strict=True):
        yield *estimate, var_error, var_country, hausman


def _variance_components(fit: WithinFit) -> tuple[float, float]:
    """Estimate the error variance (within fit) and the country-effect variance (between fit)."""
    between_dof = fit.n_countries - len(fit.gram)
    require_identified(
        fit.degrees_of_freedom > 0 and between_dof > 0, "more rows and countries"
    )
    (((ssr, sum_inverse_years),),) = sum_products(
        fit.with_residual(), totals_block("e * e", "int(is_first) / n_years")
    )
    require_identified(
        ssr > NOISE_FLOOR * fit.magnitudes[0], "residuals that are not all zero"
    )
    _, between_ssr = Moments.of(
        fit.rows.where("is_first"), fit.model.terms("m")
    ).least_squares()
    var_error = ssr / fit.degrees_of_freedom
    var_country = (
        between_ssr / between_dof - var_error * sum_inverse_years / fit.n_countries
    )
    return var_error, max(var_country, 0.0)
