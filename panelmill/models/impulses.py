"""Impulse responses from a panel vector autoregression (VAR) with country fixed effects."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window

from panelmill.functions.columns import named
from panelmill.models.algebra import estimator_table, invert_gram, require_identified
from panelmill.models.fixed_effects import Model, WithinFit
from panelmill.operators.timeseries import shift_by_years
from panelmill.schema import COUNTRY_YEAR_KEY

# Cholesky ordering: in the same year, a shock affects only its own indicator and those after it.
CAUSAL_ORDER = ("GDP_GROWTH_REAL", "UNEMPLOYMENT_RATE", "CPI_YOY", "RATE")


@estimator_table(
    "shock string, response string, horizon bigint, effect double, n_rows bigint, "
    "n_countries bigint"
)
def impulse_responses(
    sample: DataFrame,
    indicators: Sequence[str] = CAUSAL_ORDER,
    n_lags: int = 2,
    years: int = 10,
) -> Iterator[tuple]:
    """Compute each indicator's response to each orthogonalised shock at horizons 0 to ``years``.

    Each indicator is regressed on ``n_lags`` lags of all indicators, using rows where those exact
    lag years exist. The shocks are the columns of the Cholesky factor of the residual covariance.
    """
    n_vars = len(indicators)
    lagged_df = _with_lags(sample, indicators, n_lags)
    first_col, *other_cols = lagged_df.columns[len(COUNTRY_YEAR_KEY) :]
    fit = WithinFit.of(lagged_df, Model(first_col, other_cols))
    degrees_of_freedom = fit.n_rows - fit.n_countries - n_lags * n_vars
    require_identified(degrees_of_freedom > 0, "more rows")

    # The top-left block of the inverse Gram matrix is the inverse of the residual cross products.
    inverse_gram = invert_gram(fit.gram, fit.magnitudes)
    residual_products = np.linalg.inv(inverse_gram[:n_vars, :n_vars])
    slopes = -residual_products @ inverse_gram[:n_vars, n_vars:]

    effects = np.linalg.cholesky(residual_products / degrees_of_freedom)
    lagged_effects = np.zeros((n_lags * n_vars, n_vars))
    for horizon in range(years + 1):
        for (response, shock), effect in np.ndenumerate(effects):
            names = indicators[shock], indicators[response]
            yield *names, horizon, effect, fit.n_rows, fit.n_countries
        lagged_effects = np.vstack([effects, lagged_effects[:-n_vars]])
        effects = slopes @ lagged_effects


def _with_lags(sample: DataFrame, indicators: Sequence[str], n_lags: int) -> DataFrame:
    """Select the keys, then the indicators at lags 0 to ``n_lags``, and drop incomplete rows."""
    country_window = Window.partitionBy("country").orderBy("year")
    columns = [
        shift_by_years(named(name), lag, country_window) if lag else named(name)
        for lag in range(n_lags + 1)
        for name in indicators
    ]
    aliased_columns = [column.alias(f"x{i}") for i, column in enumerate(columns)]
    return sample.select(*COUNTRY_YEAR_KEY, *aliased_columns).dropna()
