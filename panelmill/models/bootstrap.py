"""Cluster bootstrap of the fixed-effects slopes, resampling by country."""

import math
from collections.abc import Iterator
from contextlib import suppress
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.models.algebra import NotIdentifiedError, estimator_table, invert_gram
from panelmill.models.fixed_effects import INFLATION_MODEL, Model, WithinFit
from panelmill.operators.selection import hash_to_uniform


@estimator_table(
    "term string, coefficient double, n_countries bigint, "
    "boot_std_error double, ci_low double, ci_high double"
)
def bootstrap_slopes(
    sample: DataFrame,
    model: Model = INFLATION_MODEL,
    n_resamples: int = 500,
    seed: int = 0,
) -> Iterator[tuple]:
    """Estimate standard errors and 95% percentile intervals by a Poisson bootstrap over countries.

    Each resample's cross products are a weighted sum of the per-country cross products, so all
    resamples are computed in a single pass over one row per country. Weights are deterministic
    given the country code, resample number and seed.
    """
    fit = WithinFit.of(sample, model)
    demeaned_cols = model.terms("d")
    product_exprs = {
        f"{a}_{b}": f"sum({a} * {b})" for a in demeaned_cols[1:] for b in demeaned_cols
    }
    weighted_sums_sql = ", ".join(f"sum(draws * {name})" for name in product_exprs)
    resamples_df = (
        fit.rows.groupBy("country")
        .agg(*[F.expr(expr).alias(name) for name, expr in product_exprs.items()])
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(n_resamples))))
        .withColumn(
            "draws", _sample_poisson(hash_to_uniform("country", "resample", seed=seed))
        )
        .groupBy("resample")
        .agg(F.expr(f"array({weighted_sums_sql})").alias("sums"))
    )
    resampled_slopes = []
    for _, sums in sorted(resamples_df.collect()):
        system = np.reshape(sums, (len(model.regressors), -1))
        with suppress(NotIdentifiedError):
            resampled_slopes.append(
                invert_gram(system[:, 1:], fit.magnitudes[1:]) @ system[:, 0]
            )

    for i, term in enumerate(model.regressors):
        estimates = [slopes[i] for slopes in resampled_slopes]
        bootstrap_stats = [None] * 3
        if len(estimates) > 1:
            bootstrap_stats = [
                np.std(estimates, ddof=1),
                *np.percentile(estimates, [2.5, 97.5]),
            ]
        yield term, fit.slopes[i], fit.n_countries, *bootstrap_stats


def _sample_poisson(uniform: Column) -> Column:
    """Convert a uniform value to a Poisson(1) count by inverse transform sampling.

    Counts are capped at 17, beyond which the probabilities are below double precision.
    """
    p_zero, *thresholds = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(17)
    )
    count_expr = F.when(uniform < p_zero, 0)
    for count, threshold in enumerate(thresholds, start=1):
        count_expr = count_expr.when(uniform < threshold, count)
    return count_expr.otherwise(17)
