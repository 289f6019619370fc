"""Residual diagnostics and Driscoll-Kraay standard errors for the fixed-effects model.

Classical standard errors assume no serial correlation, and clustered standard errors still assume
independence across countries. Neither test requires generating country pairs.
"""

import math
from collections.abc import Iterator
from contextlib import suppress

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.models.algebra import (
    NOISE_FLOOR,
    NotIdentifiedError,
    estimator_table,
    normal_p_value,
    require_identified,
    sum_products,
    totals_block,
)
from panelmill.models.fixed_effects import INFLATION_MODEL, Model, WithinFit
from panelmill.operators.timeseries import shift_by_years
from panelmill.workspace import materialize


@estimator_table("test string, correlation double, statistic double, p_value double")
def check_residuals(
    sample: DataFrame, model: Model = INFLATION_MODEL
) -> Iterator[tuple]:
    """Run two residual tests with standard normal statistics, omitting any with too little data.

    ``serial_correlation`` follows Wooldridge (2002): first differences of independent errors have
    a ``correlation`` of -0.5 with their one-year lag. ``cross_section_dependence`` follows
    Pesaran (2004): ``correlation`` is the mean over all country pairs in the same year.
    """
    fit = WithinFit.of(sample, model)
    checks = {
        "serial_correlation": _serial_correlation_test,
        "cross_section_dependence": _cross_sectional_dependence_test,
    }
    for name, check in checks.items():
        with suppress(NotIdentifiedError):
            correlation, statistic = check(fit)
            yield name, correlation, statistic, normal_p_value(statistic)


def _serial_correlation_test(fit: WithinFit) -> tuple[float, float]:
    country_window = Window.partitionBy("country").orderBy("year")
    country_sums_df = (
        fit.with_residual()
        .withColumn("change", F.col("e") - shift_by_years("e", 1, country_window))
        .withColumn("before", shift_by_years("change", 1, country_window))
        .dropna(subset=["change", "before"])
        .groupBy("country")
        .agg(F.expr("sum(change * before) AS xy"), F.expr("sum(before * before) AS xx"))
    )
    ((xy, xx, n_countries),), products = sum_products(
        country_sums_df, totals_block("xy", "xx", "1"), (["xy", "xx"], ["xy", "xx"])
    )
    require_identified(
        n_countries > 1 and xx > NOISE_FLOOR * fit.magnitudes[0],
        "residuals in consecutive years",
    )
    weights = np.array([1, -xy / xx])
    clustered_variance = (
        weights @ products @ weights / xx**2 * n_countries / (n_countries - 1)
    )
    require_identified(clustered_variance > 0, "countries that differ")
    return xy / xx, (xy / xx + 0.5) / math.sqrt(clustered_variance)


def _cross_sectional_dependence_test(fit: WithinFit) -> tuple[float, float]:
    """Return the mean pairwise residual correlation and Pesaran's CD statistic.

    Each year's pairwise products sum to (squared sum - sum of squares) / 2, avoiding a self-join.
    """
    country_window = Window.partitionBy("country")
    yearly_sums_df = (
        fit.with_residual()
        .withColumn("spread", F.avg(F.expr("e * e")).over(country_window))
        .where(F.col("spread") > NOISE_FLOOR * fit.magnitudes[0] / fit.n_rows)
        .groupBy("year")
        .agg(
            F.expr(
                "(pow(sum(e / sqrt(spread)), 2) - sum(e * e / spread)) / 2 AS products"
            ),
            F.expr("count(*) * (count(*) - 1D) / 2 AS n_pairs"),
        )
    )
    (((products, n_pairs),),) = sum_products(
        yearly_sums_df, totals_block("products", "n_pairs")
    )
    require_identified(n_pairs > 0, "countries that share a year")
    return products / n_pairs, products / math.sqrt(n_pairs)


@estimator_table(
    "term string, coefficient double, std_error double, n_years bigint, max_lag bigint"
)
def driscoll_kraay(
    sample: DataFrame, model: Model = INFLATION_MODEL, max_lag: int | None = None
) -> Iterator[tuple]:
    """Estimate fixed-effects slopes with standard errors robust to cross-sectional dependence.

    Scores are summed per year, and years up to ``max_lag`` apart are combined with Bartlett
    weights (Driscoll and Kraay 1998). The default lag applies the Newey-West rule to the year count.
    """
    fit = WithinFit.of(sample, model)
    yearly_scores_df = materialize(fit.scores("year"))
    n_years = yearly_scores_df.count()
    n_lags = math.floor(4 * (n_years / 100) ** (2 / 9)) if max_lag is None else max_lag
    # Two years share sliding windows of n_lags + 1 years in proportion to their Bartlett weight.
    score_cols = model.terms("s")[1:]
    window_sums_df = (
        yearly_scores_df.selectExpr("*", f"explode(sequence(0, {n_lags:d})) AS lag")
        .groupBy(F.expr("CAST(year AS DECIMAL(20, 0)) + lag"))
        .agg(*[F.sum(name).alias(name) for name in score_cols])
    )
    (meat,) = sum_products(window_sums_df, (score_cols, score_cols))
    variances = np.maximum(np.diag(fit.bread @ meat @ fit.bread), 0) / (n_lags + 1)
    for estimate in zip(model.regressors, fit.slopes, np.sqrt(variances), strict=True):
        yield *estimate, n_years, n_lags
