"""Country fixed-effects regression, the basis for the other panel estimators.

Demeaning by country removes the country intercepts, so the size of the Gram matrix depends only on
the number of variables, not the number of countries.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.functions.columns import named
from panelmill.models.algebra import (
    NOISE_FLOOR,
    NotIdentifiedError,
    estimator_table,
    invert_gram,
    require_identified,
    sum_products,
    totals_block,
    weighted_sum,
)
from panelmill.schema import COUNTRY_YEAR_KEY
from panelmill.workspace import create_local_table, materialize


@dataclass(frozen=True)
class Model:
    """Regression specification naming the response and regressor columns of a wide panel."""

    response: str
    regressors: Sequence[str]

    def terms(self, prefix: str) -> list[str]:
        """Return SQL-safe column aliases for the variables, response first."""
        return [f"{prefix}{i}" for i in range(1 + len(self.regressors))]

    def variables(self, wide_df: DataFrame) -> DataFrame:
        """Select the key columns and the model variables, aliased as ``terms("v")``."""
        aliases = zip((self.response, *self.regressors), self.terms("v"), strict=True)
        return wide_df.select(
            *COUNTRY_YEAR_KEY, *[named(name).alias(term) for name, term in aliases]
        )


INFLATION_MODEL = Model("CPI_YOY", ("UNEMPLOYMENT_RATE", "GDP_GROWTH_REAL", "RATE"))


def with_country_means(df: DataFrame, model: Model) -> DataFrame:
    """Add each variable's country mean ``m``, the country's ``n_years``, and ``is_first``."""
    country_window = Window.partitionBy("country")
    col_pairs = zip(model.terms("m"), model.terms("v"), strict=True)
    return df.withColumns(
        {
            **{
                mean_col: F.avg(value_col).over(country_window)
                for mean_col, value_col in col_pairs
            },
            "n_years": F.count("*").over(country_window),
            "is_first": F.col("year") == F.min("year").over(country_window),
        }
    )


def with_deviations(df: DataFrame, model: Model) -> DataFrame:
    """Add the demeaned columns ``d``: each variable minus its country mean."""
    indexed_cols = enumerate(model.terms("d"))
    return df.withColumns({name: F.expr(f"v{i} - m{i}") for i, name in indexed_cols})


@dataclass(frozen=True)
class WithinFit:
    """Within estimator: OLS on variables demeaned by country.

    Attributes:
        rows: The sample with its country means (materialized for reuse) and demeaned variables.
        gram: Gram matrix of the demeaned variables, response first.
        magnitudes: Uncentred sums of squares, over rows where the demeaned value is nonzero.
        bread: Inverse of the regressor block of ``gram``, used in sandwich covariance estimators.
    """

    model: Model
    rows: DataFrame
    n_rows: int
    n_countries: int
    gram: np.ndarray
    magnitudes: np.ndarray
    bread: np.ndarray

    @classmethod
    def of(cls, sample: DataFrame, model: Model) -> Self:
        """Fit ``model`` to a wide panel. All values in the model's columns must be finite."""
        means_df = materialize(with_country_means(model.variables(sample), model))
        demeaned_df = with_deviations(means_df, model)
        demeaned_cols = model.terms("d")
        gram, (magnitudes,), ((n_rows, n_countries),) = sum_products(
            demeaned_df,
            (demeaned_cols, demeaned_cols),
            totals_block(
                *[f"IF(d{i} = 0, 0, v{i} * v{i})" for i in range(len(demeaned_cols))]
            ),
            totals_block("1", "int(is_first)"),
        )
        bread = invert_gram(gram[1:, 1:], magnitudes[1:])
        require_identified(
            np.isfinite(gram).all(), "sums of squares within the range of a double"
        )
        return cls(
            model, demeaned_df, int(n_rows), int(n_countries), gram, magnitudes, bread
        )

    @property
    def slopes(self) -> np.ndarray:
        return self.bread @ self.gram[1:, 0]

    @property
    def degrees_of_freedom(self) -> int:
        return self.n_rows - self.n_countries - len(self.model.regressors)

    def with_residual(self, slopes: np.ndarray | None = None) -> DataFrame:
        """Return ``rows`` with the residual ``e`` for ``slopes`` (default: the fitted slopes)."""
        regressors = self.model.terms("d")[1:]
        fitted_sql = weighted_sum(self.slopes if slopes is None else slopes, regressors)
        return self.rows.selectExpr("*", f"d0 - {fitted_sql} AS e")

    def scores(self, group_col: str) -> DataFrame:
        """Sum the squared residuals (``s0``) and residual-regressor products by ``group_col``."""
        factors = ["e", *self.model.terms("d")[1:]]
        sum_exprs = [
            F.expr(f"sum(e * {factor}) AS s{i}") for i, factor in enumerate(factors)
        ]
        return self.with_residual().groupBy(group_col).agg(*sum_exprs)


@estimator_table(
    "term string, coefficient double, std_error double, cluster_std_error double, "
    "r2_within double, n_rows bigint, n_countries bigint"
)
def regress(sample: DataFrame, model: Model = INFLATION_MODEL) -> Iterator[tuple]:
    """Estimate fixed-effects slopes with classical and country-clustered standard errors."""
    fit = WithinFit.of(sample, model)
    n_countries = fit.n_countries
    within_tss = fit.gram[0, 0]
    require_identified(
        fit.degrees_of_freedom > 0 and n_countries > 1, "more rows and countries"
    )
    require_identified(
        within_tss > NOISE_FLOOR * fit.magnitudes[0],
        "a response that varies within countries",
    )

    score_cols = model.terms("s")[1:]
    meat, ((ssr,),) = sum_products(
        fit.scores("country"), (score_cols, score_cols), totals_block("s0")
    )
    classical_var = np.diag(fit.bread) * ssr / fit.degrees_of_freedom
    clustered_var = (
        np.diag(fit.bread @ meat @ fit.bread) * n_countries / (n_countries - 1)
    )
    std_errors = np.sqrt(classical_var), np.sqrt(np.maximum(clustered_var, 0))
    for estimate in zip(model.regressors, fit.slopes, *std_errors, strict=True):
        yield *estimate, 1 - ssr / within_tss, fit.n_rows, n_countries


def score(sample: DataFrame, model: Model = INFLATION_MODEL) -> DataFrame:
    """Return each row's country effect, fitted value and residual.

    The result is empty if the slopes are not identified.
    """
    try:
        fit = WithinFit.of(sample, model)
    except NotIdentifiedError:
        value_cols = ("actual", "demeaned", "country_effect", "fitted", "residual")
        schema = "country string, year bigint, " + ", ".join(
            f"{name} double" for name in value_cols
        )
        return create_local_table(sample.sparkSession, [], schema)
    return fit.with_residual().selectExpr(
        *COUNTRY_YEAR_KEY,
        "v0 AS actual",
        "d0 AS demeaned",
        f"m0 - {weighted_sum(fit.slopes, model.terms('m')[1:])} AS country_effect",
        "v0 - e AS fitted",
        "e AS residual",
    )
