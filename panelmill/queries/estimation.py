"""Regressions and other models of the panel.

The panel regressions model inflation as a function of unemployment, GDP growth and the interest rate.
"""

from pyspark.sql import DataFrame, SparkSession

from panelmill.models import cycles, diagnostics, estimators, fixed_effects, per_series
from panelmill.models.bootstrap import bootstrap_slopes
from panelmill.models.clusters import cluster_countries
from panelmill.models.dynamic import difference_gmm
from panelmill.models.forecast import backtest, forecast_cases
from panelmill.models.impulses import impulse_responses
from panelmill.models.imputation import impute
from panelmill.models.peers import PeerSearch
from panelmill.models.robust import regress_huber
from panelmill.models.two_way import regress_two_way
from panelmill.queries.shared_sql import ARCHIVE_CTES
from panelmill.schema import CORE_INDICATORS
from panelmill.sources.panel_folder import PanelFolder
from panelmill.sources.warehouse import Warehouse
from panelmill.workspace import allocate_scratch_folder

GROWTH = "GDP_GROWTH_REAL"
CYCLE_YEARS = range(2004, 2024)
LAST_TRAINING_YEAR = 2018


def fixed_effects_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a country fixed-effects model with classical and country-clustered standard errors."""
    return fixed_effects.regress(Warehouse(spark, data_dir).sample())


def fixed_effects_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's fixed effect and each row's fitted value and residual."""
    return fixed_effects.score(Warehouse(spark, data_dir).sample())


def fixed_effects_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the residuals for serial correlation and cross-sectional dependence."""
    return diagnostics.check_residuals(Warehouse(spark, data_dir).sample())


def fixed_effects_driscoll_kraay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fixed-effects model with Driscoll-Kraay standard errors, robust to common shocks."""
    return diagnostics.driscoll_kraay(Warehouse(spark, data_dir).sample())


def two_way_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model with country and year fixed effects, absorbing shocks common to all countries."""
    return regress_two_way(Warehouse(spark, data_dir).sample())


def panel_estimator_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pooled, between-country and first-difference estimates."""
    return estimators.compare_estimators(Warehouse(spark, data_dir).sample())


def random_effects_hausman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random-effects model and run the Hausman test against fixed effects."""
    return estimators.random_effects(Warehouse(spark, data_dir).sample())


def robust_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate within-country slopes with Huber loss to downweight crisis years and data errors."""
    return regress_huber(Warehouse(spark, data_dir).sample())


def fixed_effects_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncertainty of the fixed-effects slopes from 500 country-level resamples."""
    return bootstrap_slopes(Warehouse(spark, data_dir).sample())


def dynamic_panel_gmm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a difference GMM model with lagged inflation as a regressor and run specification tests."""
    return difference_gmm(Warehouse(spark, data_dir).wide_of(CORE_INDICATORS))


def panel_impulse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-year impulse responses from a joint model of the four core indicators."""
    return impulse_responses(Warehouse(spark, data_dir).sample())


def country_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the change in unemployment on GDP growth for each country in the stored panel."""
    return per_series.regress_change_by_country(Warehouse(spark, data_dir).stored())


COUNTRY_REGRESSIONS_SQL = f"""
    WITH {ARCHIVE_CTES},
    jobless AS (FROM stored WHERE indicator = 'UNEMPLOYMENT_RATE' AND isfinite(value)),
    points AS (
        SELECT g.country, g.value AS x, u.value - p.value AS y
        FROM stored g JOIN jobless u USING (country, year)
        JOIN jobless p ON p.country = g.country AND p.year = g.year::HUGEINT - 1
        WHERE g.indicator = 'GDP_GROWTH_REAL' AND isfinite(g.value)
    ),
    lines AS (
        SELECT country, count(*) AS n_points, regr_intercept(y, x) AS intercept,
               regr_slope(y, x) AS slope
        FROM points GROUP BY country HAVING count(*) >= 10 AND min(x) < max(x)
    )
    SELECT lines.*,
           sqrt(sum(pow(y - intercept - slope * x, 2)) / (count(*) - 2) / regr_sxx(y, x))
               AS slope_std_error
    FROM lines JOIN points USING (country) GROUP BY ALL
"""


def series_unit_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Dickey-Fuller unit root test on each series in the stored panel."""
    return per_series.dickey_fuller(Warehouse(spark, data_dir).stored())


SERIES_UNIT_ROOT_SQL = f"""
    WITH {ARCHIVE_CTES},
    points AS (
        SELECT country, indicator, a.value AS x, b.value - a.value AS y
        FROM stored a JOIN stored b USING (country, indicator)
        WHERE b.year::HUGEINT - a.year = 1 AND isfinite(a.value) AND isfinite(b.value)
    ),
    lines AS (
        SELECT country, indicator, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
        FROM points GROUP BY country, indicator HAVING count(*) >= 10 AND min(x) < max(x)
    ),
    fits AS (
        SELECT country, indicator, slope, count(*) AS n_pairs, regr_sxx(y, x) AS sxx,
               sum(pow(y - intercept - slope * x, 2)) AS ssr
        FROM lines JOIN points USING (country, indicator) GROUP BY ALL
    )
    SELECT country, indicator, n_pairs, 1 + slope AS rho,
           if(ssr >= 1e-9, slope / sqrt(ssr / (n_pairs - 2) / sxx), NULL) AS t_stat
    FROM fits
"""


def similar_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five nearest neighbors by similarity of GDP growth over time."""
    stored_panel = Warehouse(spark, data_dir).stored()
    return PeerSearch().run(cycles.country_profiles(stored_panel, GROWTH, CYCLE_YEARS))


def country_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries into five clusters by their long-run levels of the core indicators."""
    return cluster_countries(Warehouse(spark, data_dir).stored())


def common_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the common business cycle factor and return each country's factor loading."""
    result = cycles.extract_common_factor(
        Warehouse(spark, data_dir).stored(), GROWTH, CYCLE_YEARS
    )
    PanelFolder.temporary(spark).write_table(result.factor.coalesce(1), "common_factor")
    return result.loadings


def trend_cycle_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series in the stored panel into a smooth trend and a cyclical component."""
    return cycles.split_trend_cycle(Warehouse(spark, data_dir).stored())


def indicator_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a one-year-ahead unemployment forecast model, and backtest it from 2019 on."""
    stored_panel = Warehouse(spark, data_dir).stored()
    examples = forecast_cases(stored_panel, "UNEMPLOYMENT_RATE", CORE_INDICATORS)
    return backtest(
        examples,
        LAST_TRAINING_YEAR,
        allocate_scratch_folder(spark, "model") / "forecast.json",
    )


def missing_cell_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the interest rate for country-years where the other indicators are present."""
    return impute(Warehouse(spark, data_dir).wide_of(CORE_INDICATORS))
