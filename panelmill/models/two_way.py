"""Two-way (country and year) fixed effects regression for balanced or unbalanced panels.

Demeaning by country and then by year is exact only for a balanced panel. Instead, Spark aggregates
the sample into a sparse year-by-year matrix, which is used to solve for each variable's year
effects. These are subtracted, and the result is demeaned by country.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.models.algebra import (
    NOISE_FLOOR,
    ConvergenceError,
    estimator_table,
    invert_gram,
    sum_products,
)
from panelmill.models.fixed_effects import (
    INFLATION_MODEL,
    Model,
    WithinFit,
    with_country_means,
    with_deviations,
)
from panelmill.workspace import (
    broadcast_if_small,
    collect_bounded,
    create_lookup_table,
    materialize,
)

# In exact arithmetic, conjugate gradients would need at most one step per year.
STEPS_PER_YEAR = 10
# Maximum entries in the in-memory year-by-year matrix: enough for a dense matrix of 4,000 years.
MAX_YEAR_PAIRS = 16_000_000


@estimator_table(
    "term string, coefficient double, ssr double, n_rows bigint, n_countries bigint, n_years bigint"
)
def regress_two_way(
    sample: DataFrame,
    model: Model = INFLATION_MODEL,
    steps_per_year: float = STEPS_PER_YEAR,
) -> Iterator[tuple]:
    """Estimate the least-squares slopes with country and year fixed effects.

    Raises:
        ConvergenceError: If the year effects do not converge within the ``steps_per_year`` limit.
        ValueError: If more than ``MAX_YEAR_PAIRS`` pairs of years share a country.
    """
    fit = WithinFit.of(sample, model)
    deviations = model.terms("d")
    year_counts_df = materialize(fit.rows.groupBy("year").count())
    # Drop singleton years: they are fitted exactly and affect neither slopes nor residuals.
    shared_years_df = broadcast_if_small(
        year_counts_df.where("count > 1").select("year")
    )
    demeaned_df = materialize(
        _demean_by_country(fit.rows.join(shared_years_df, "year"), deviations, model)
    )

    effects_df = _solve_year_effects(demeaned_df, fit, steps_per_year)
    adjusted_terms = [f"{name} - effects[{i}]" for i, name in enumerate(deviations)]
    residuals_df = _demean_by_country(
        demeaned_df.join(effects_df, "year"), adjusted_terms, model
    )
    (gram,) = sum_products(residuals_df, (deviations, deviations))
    # A variable fully absorbed by the fixed effects leaves only solver error as its residual.
    slopes = invert_gram(gram[1:, 1:], 1e4 * fit.magnitudes[1:]) @ gram[1:, 0]
    ssr = max(gram[0, 0] - slopes @ gram[1:, 0], 0.0)
    n_years = year_counts_df.count()
    for term, slope in zip(model.regressors, slopes, strict=True):
        yield term, slope, ssr, fit.n_rows, fit.n_countries, n_years


def _demean_by_country(df: DataFrame, exprs: Sequence[str], model: Model) -> DataFrame:
    """Subtract the country means from ``exprs``, which holds one SQL expression per variable."""
    aliased = [
        f"{expr} AS {name}" for expr, name in zip(exprs, model.terms("v"), strict=True)
    ]
    means_df = with_country_means(df.selectExpr("country", "year", *aliased), model)
    return with_deviations(means_df, model).select("country", "year", *model.terms("d"))


def _solve_year_effects(
    df: DataFrame, fit: WithinFit, steps_per_year: float
) -> DataFrame:
    """Solve the normal equations for the year dummies after demeaning them by country.

    The system is singular, losing one rank per connected component (a set of countries that shares
    no year with the others). All solutions give the same residuals.
    """
    yearly_df = df.groupBy("year").agg(F.count("*"), *map(F.sum, fit.model.terms("d")))
    years, counts, *sums = (
        column.to_numpy() for column in yearly_df.toArrow().sort_by("year")
    )
    pairs = collect_bounded(_year_overlap(df), "pairs of years", MAX_YEAR_PAIRS)
    *pair_years, overlap = (column.to_numpy() for column in pairs)
    row_idx, col_idx = np.searchsorted(years, pair_years)

    def matvec(effects: np.ndarray) -> np.ndarray:
        return np.bincount(
            row_idx, overlap * (effects[row_idx] - effects[col_idx]), len(years)
        )

    max_steps = int(steps_per_year * len(years))
    effects = [
        _conjugate_gradients(
            matvec, rhs, counts, NOISE_FLOOR * magnitude / 100, max_steps
        )
        for rhs, magnitude in zip(sums, fit.magnitudes, strict=True)
    ]
    effect_rows = list(zip(years.tolist(), np.transpose(effects).tolist(), strict=True))
    return create_lookup_table(
        df.sparkSession, effect_rows, "year bigint, effects array<double>"
    )


def _year_overlap(df: DataFrame) -> DataFrame:
    """For each pair of years, sum 1 / n_years over the countries observed in both."""
    countries_df = df.groupBy("country").agg(
        F.sort_array(F.collect_list("year")).alias("years")
    )
    return (
        countries_df.groupBy("years")
        .agg((F.count("*") / F.size("years")).alias("weight"))
        .withColumn("one", F.explode("years"))
        .withColumn("other", F.explode("years"))
        .groupBy("one", "other")
        .sum("weight")
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
    max_steps: int,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradients with a diagonal preconditioner.

    ``tolerance`` applies to the squared, preconditioned norm of the residual.
    """
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / preconditioner
    sq_norm, n_steps = residual @ direction, 0
    while sq_norm > tolerance:
        if (n_steps := n_steps + 1) > max_steps:
            raise ConvergenceError(
                f"The year effects did not settle in {max_steps} steps"
            )
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = residual @ (residual / preconditioner), sq_norm
        direction = residual / preconditioner + sq_norm / prev_sq_norm * direction
    return solution
