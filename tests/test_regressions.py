"""Test the panel estimators against textbook computations with dummy variables and full matrices."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from panelmill import CORE_INDICATORS
from panelmill.models import algebra, diagnostics, estimators, fixed_effects
from panelmill.models.algebra import ConvergenceError
from panelmill.models.bootstrap import bootstrap_slopes
from panelmill.models.dynamic import difference_gmm
from panelmill.models.impulses import CAUSAL_ORDER, impulse_responses
from panelmill.models.robust import regress_huber
from panelmill.models.two_way import regress_two_way
from panelmill.workspace import create_local_table
from tests.compare import assert_rows, to_sorted_rows
from tests.samples import WIDE_SCHEMA, simulate_panel

Y, *X = CORE_INDICATORS


def to_spark(spark, panel):
    return create_local_table(
        spark, panel[["country", "year", Y, *X]].itertuples(index=False), WIDE_SCHEMA
    )


def least_squares(response, *blocks):
    design = np.column_stack(blocks).astype(float)
    coefficients = np.linalg.lstsq(design, response)[0]
    return coefficients, np.asarray(response - design @ coefficients)


def demeaned(panel):
    return panel[[Y, *X]] - panel.groupby("country")[[Y, *X]].transform("mean")


@pytest.fixture(scope="module")
def panel():
    """Build an unbalanced panel.

    Includes a singleton country with a blank code and two that share no year with the rest.
    """
    main = simulate_panel(n_countries=120, n_years=9)
    disconnected = simulate_panel(n_countries=2, n_years=5, seed=1)
    disconnected = disconnected.assign(
        country="far " + disconnected.country, year=disconnected.year + 7000
    )
    singleton = main.head(1).assign(country="", year=202)
    combined = pd.concat([main, disconnected, singleton], ignore_index=True)
    combined.loc[::97, Y] *= 10
    return combined


def test_fixed_effects_match_ols_with_country_dummies(scattered, panel):
    coefficients, residuals = least_squares(
        panel[Y], panel[X], pd.get_dummies(panel.country)
    )
    within = demeaned(panel)
    n_countries = panel.country.nunique()
    bread = np.linalg.inv(within[X].T @ within[X])
    scores = within[X].mul(residuals, axis=0).groupby(panel.country).sum().to_numpy()
    var_classical = (
        np.diag(bread) * (residuals @ residuals) / (len(panel) - n_countries - 3)
    )
    var_clustered = (
        np.diag(bread @ scores.T @ scores @ bread) * n_countries / (n_countries - 1)
    )
    r2 = 1 - residuals @ residuals / (within[Y] ** 2).sum()
    terms = zip(
        X, coefficients[:3], np.sqrt(var_classical), np.sqrt(var_clustered), strict=True
    )
    expected = [(*term, r2, len(panel), n_countries) for term in terms]
    assert_rows(fixed_effects.regress(to_spark(scattered, panel)), expected)

    scored = panel[["country", "year", Y]].assign(
        demeaned=within[Y],
        effect=pd.get_dummies(panel.country).to_numpy() @ coefficients[3:],
        fitted=panel[Y] - residuals,
        residual=residuals,
    )
    assert_rows(
        fixed_effects.score(to_spark(scattered, panel)), scored.itertuples(index=False)
    )


def test_perfect_fit_has_zero_standard_errors(spark, panel):
    exact = panel.assign(**{Y: panel[X] @ [0.1, 0.2, 0.3] + panel.country.str.len()})
    std_errors_df = fixed_effects.regress(to_spark(spark, exact)).select(
        "std_error", "cluster_std_error"
    )
    assert_rows(std_errors_df, [(0.0, 0.0)] * 3, tolerance=1e-12)
    assert regress_huber(to_spark(spark, exact)).collect() == []
    assert estimators.random_effects(to_spark(spark, exact)).collect() == []


@pytest.mark.parametrize(
    "estimator",
    [
        fixed_effects.regress,
        fixed_effects.score,
        regress_two_way,
        regress_huber,
        bootstrap_slopes,
        estimators.random_effects,
        difference_gmm,
    ],
)
def test_rank_deficient_design_returns_no_rows(spark, panel, estimator):
    constant_within = panel.assign(
        RATE=panel.groupby("country").RATE.transform("first")
    )
    collinear = panel.assign(RATE=0.1 * panel[X[0]] - 0.7 * panel[X[1]])
    assert estimator(to_spark(spark, constant_within)).collect() == []
    assert estimator(to_spark(spark, collinear)).collect() == []


def test_extreme_singleton_does_not_change_slopes(spark, panel):
    singleton = panel.head(1).assign(
        country="lone", **dict.fromkeys(CORE_INDICATORS, 1e300)
    )
    slopes = [
        fixed_effects.regress(to_spark(spark, sample)).select("term", "coefficient")
        for sample in (panel, pd.concat([panel, singleton]))
    ]
    assert_rows(slopes[1], to_sorted_rows(slopes[0]))


def test_huber_converges_on_near_perfect_fit(spark, panel):
    near_exact = panel.assign(**{Y: panel[X] @ [0.1, 0.2, 0.3] + 1e-10 * panel[Y]})
    slopes_df = regress_huber(to_spark(spark, near_exact)).select("term", "coefficient")
    assert_rows(slopes_df, zip(X, [0.1, 0.2, 0.3], strict=True))


def test_single_country_has_slopes_but_no_clustered_errors(spark):
    single_country_df = to_spark(spark, simulate_panel(n_countries=1, n_years=12))
    assert fixed_effects.regress(single_country_df).collect() == []
    assert fixed_effects.score(single_country_df).count() == single_country_df.count()


def test_residual_diagnostics_match_pairwise_definitions(scattered, panel):
    within = demeaned(panel)
    residuals = panel.assign(e=least_squares(within[Y], within[X])[1])
    pivoted = residuals.pivot(index="year", columns="country", values="e").drop(
        columns=""
    )

    diffs = pivoted.reindex(range(2000, 9010)).diff()
    xy = (diffs * diffs.shift()).sum(min_count=1).dropna()
    xx = (diffs.shift() ** 2).where(diffs.notna()).sum(min_count=1).dropna()
    slope = xy.sum() / xx.sum()
    std_error = (
        math.sqrt(((xy - slope * xx) ** 2).sum() * len(xy) / (len(xy) - 1)) / xx.sum()
    )

    scaled = pivoted / np.sqrt((pivoted**2).mean())
    products = [
        a * b for _, row in scaled.iterrows() for a, b in combinations(row.dropna(), 2)
    ]
    expected = [
        ("serial_correlation", slope, (slope + 0.5) / std_error),
        (
            "cross_section_dependence",
            np.mean(products),
            sum(products) / math.sqrt(len(products)),
        ),
    ]
    assert_rows(
        diagnostics.check_residuals(to_spark(scattered, panel)).drop("p_value"),
        expected,
    )


def test_residual_diagnostics_flag_persistent_common_shocks_but_not_baseline(spark):
    def compute_p_values(panel):
        rows = diagnostics.check_residuals(to_spark(spark, panel)).collect()
        return np.array([row.p_value for row in rows])

    baseline = simulate_panel(n_countries=300, n_years=15)
    shocked = baseline.assign(**{Y: baseline[Y] + 3 * np.sin(baseline.year / 2)})
    assert (
        list(compute_p_values(baseline) > 0.01)
        == list(compute_p_values(shocked) < 1e-6)
        == [True, True]
    )


def test_driscoll_kraay_errors_use_bartlett_weights_on_year_distance(scattered, panel):
    within = demeaned(panel)
    slopes, residuals = least_squares(within[Y], within[X])
    scores = within[X].mul(residuals, axis=0).groupby(panel.year).sum()
    years = scores.index.to_numpy()
    weights = np.maximum(1 - abs(years[:, None] - years) / 3, 0)
    influence = scores.to_numpy() @ np.linalg.inv(within[X].T @ within[X])
    terms = zip(
        X, slopes, np.sqrt(np.diag(influence.T @ weights @ influence)), strict=True
    )
    expected = [(*term, len(years), 2) for term in terms]
    assert_rows(diagnostics.driscoll_kraay(to_spark(scattered, panel)), expected)


def fit_reference_two_way(panel):
    dummies = pd.get_dummies(panel.country), pd.get_dummies(panel.year)
    slopes, residuals = least_squares(panel[Y], panel[X], *dummies)
    counts = len(panel), panel.country.nunique(), panel.year.nunique()
    return [
        (term, slopes[i], residuals @ residuals, *counts) for i, term in enumerate(X)
    ]


def test_two_way_effects_match_ols_with_country_and_year_dummies(scattered, panel):
    assert_rows(
        regress_two_way(to_spark(scattered, panel)), fit_reference_two_way(panel)
    )
    shocked = panel.assign(RATE=panel.RATE + 1e6 * (panel.year == 2003))
    assert_rows(
        regress_two_way(to_spark(scattered, shocked)),
        fit_reference_two_way(panel),
        1e-8,
    )


def test_two_way_converges_or_raises_on_weakly_connected_panel(spark):
    # 500 countries with four years each, overlapping by two.
    panel = simulate_panel(n_countries=500, n_years=4, missing=0)
    panel["year"] += 2 * panel.country.str[1:].astype(int)
    assert panel.year.nunique() == 1002
    assert_rows(regress_two_way(to_spark(spark, panel)), fit_reference_two_way(panel))
    with pytest.raises(ConvergenceError):
        regress_two_way(to_spark(spark, panel), steps_per_year=0.01)


def test_impulse_responses_match_ols_with_country_dummies(scattered):
    panel = simulate_panel(n_countries=40, n_years=12, persistence=0.5)
    indexed = panel.set_index(["country", "year"])
    order = list(CAUSAL_ORDER)
    lags = [
        indexed.rename(lambda year, lag=lag: year + lag, level="year")[order]
        for lag in range(3)
    ]
    cases = pd.concat(lags, axis=1).dropna()
    dummies = pd.get_dummies(cases.index.get_level_values("country"))
    slopes, residuals = least_squares(
        cases.iloc[:, :4].to_numpy(), cases.iloc[:, 4:], dummies
    )
    impact = np.linalg.cholesky(
        residuals.T @ residuals / (len(cases) - dummies.shape[1] - 8)
    )
    companion = np.vstack([slopes[:8].T, np.eye(4, 8)])
    expected = [
        (order[shock], order[response], horizon, effect, *dummies.shape)
        for horizon in range(11)
        for (response, shock), effect in np.ndenumerate(
            np.linalg.matrix_power(companion, horizon)[:4, :4] @ impact
        )
    ]
    assert_rows(impulse_responses(to_spark(scattered, panel)), expected)
    assert (
        impulse_responses(to_spark(scattered, panel.assign(RATE=panel.year))).collect()
        == []
    )


def test_thousands_of_singleton_years_change_only_counts(spark):
    panel = simulate_panel(n_countries=25, n_years=12, missing=0.03)
    singletons = simulate_panel(n_countries=3000, n_years=1, missing=0, seed=2)
    singletons = singletons.assign(country="C0", year=range(3000, 6000))
    # A year with a single row is fitted perfectly and changes neither slopes nor residuals.
    expected = [
        (*row[:3], len(panel) + 3000, 25, 3012) for row in fit_reference_two_way(panel)
    ]
    with_singletons_df = to_spark(spark, pd.concat([panel, singletons]))
    assert_rows(regress_two_way(with_singletons_df), expected)


def test_two_way_returns_no_rows_when_fixed_effects_absorb_regressor(spark, panel):
    absorbed = panel.assign(RATE=np.sin(panel.year) + panel.country.str.len() / 3)
    assert regress_two_way(to_spark(spark, absorbed)).collect() == []


def test_pooled_between_and_first_difference_fits(scattered, panel):
    indexed = panel.set_index(["country", "year"])
    lagged = panel.assign(year=panel.year + 1).set_index(["country", "year"])
    samples = {
        "pooled": panel,
        "between": panel.groupby("country").mean(),
        "first_difference": (indexed - lagged).dropna(),
    }
    expected = []
    for name, sample in samples.items():
        coefficients, residuals = least_squares(
            sample[Y], np.ones(len(sample)), sample[X]
        )
        r2 = 1 - residuals.var() / sample[Y].var(ddof=0)
        estimates = zip(["intercept", *X], coefficients, strict=True)
        expected += [(name, *estimate, len(sample), r2) for estimate in estimates]
    assert_rows(estimators.compare_estimators(to_spark(scattered, panel)), expected)


def test_estimator_with_too_few_rows_is_omitted(spark):
    constant_response = simulate_panel(n_countries=3, n_years=9).assign(**{Y: 0.1})
    rows = estimators.compare_estimators(to_spark(spark, constant_response)).collect()
    assert {row.estimator: row.r2 for row in rows} == {
        "pooled": None,
        "first_difference": None,
    }


def test_random_effects_match_ols_on_quasi_demeaned_data(scattered, panel):
    within = demeaned(panel)
    by_country = panel.groupby("country")
    means = by_country.mean()
    sizes = by_country.size()
    slopes, residuals = least_squares(within[Y], within[X])
    var_error = residuals @ residuals / (len(panel) - len(means) - 3)
    _, between_residuals = least_squares(means[Y], np.ones(len(means)), means[X])
    var_country = (
        between_residuals @ between_residuals / (len(means) - 4)
        - var_error * (1 / sizes).mean()
    )
    theta = 1 - np.sqrt(
        var_error / (var_error + panel.country.map(sizes) * var_country)
    )
    quasi_demeaned = panel[[Y, *X]] - by_country[[Y, *X]].transform("mean").mul(
        theta, axis=0
    )
    design = np.column_stack([1 - theta, quasi_demeaned[X]])
    coefficients, _ = least_squares(quasi_demeaned[Y], design)
    cov_diff = (
        np.linalg.inv(within[X].T @ within[X])
        - np.linalg.inv(design.T @ design)[1:, 1:]
    )
    slope_diff = slopes - coefficients[1:]
    hausman = slope_diff @ np.linalg.solve(cov_diff, slope_diff) / var_error
    estimates = zip(["intercept", *X], coefficients, strict=True)
    expected = [(*estimate, var_error, var_country, hausman) for estimate in estimates]
    assert var_country > 0
    assert_rows(estimators.random_effects(to_spark(scattered, panel)), expected)


def test_huber_slopes_match_reference_irls(scattered, panel):
    within = demeaned(panel)
    slopes, residuals = least_squares(within[Y], within[X])
    delta = 1.345 * math.sqrt((residuals**2).mean())
    for _ in range(200):
        sqrt_weights = np.sqrt(delta / np.maximum(abs(residuals), delta))
        slopes, _ = least_squares(
            within[Y] * sqrt_weights, within[X].mul(sqrt_weights, axis=0)
        )
        residuals = within[Y] - within[X] @ slopes
    loss = np.where(
        abs(residuals) <= delta, residuals**2 / 2, delta * (abs(residuals) - delta / 2)
    ).sum()
    expected = [(term, slopes[i], delta, loss, len(panel)) for i, term in enumerate(X)]
    assert_rows(regress_huber(to_spark(scattered, panel)), expected, 1e-8)
    with pytest.raises(ConvergenceError):
        regress_huber(to_spark(scattered, panel), max_iterations=1)


def test_bootstrap_matches_reference_resampling_and_is_deterministic(
    spark, scattered, panel
):
    grams = np.array(
        [group.T @ group for _, group in demeaned(panel).groupby(panel.country)]
    )
    weights = np.random.default_rng(0).multinomial(
        len(grams), [1 / len(grams)] * len(grams), 20_000
    )
    resampled_grams = np.einsum("rc,cij->rij", weights, grams)
    slopes = np.linalg.solve(resampled_grams[:, 1:, 1:], resampled_grams[:, 1:, :1])[
        :, :, 0
    ]

    result_df = bootstrap_slopes(to_spark(spark, panel))
    for row, draws in zip(result_df.collect(), slopes.T, strict=True):
        assert row.boot_std_error == pytest.approx(draws.std(), rel=0.15)
        assert 0.005 < (draws < row.ci_low).mean() < 0.05
        assert 0.005 < (draws > row.ci_high).mean() < 0.05
    assert_rows(
        bootstrap_slopes(to_spark(scattered, panel[::-1])), to_sorted_rows(result_df)
    )


def fit_reference_gmm(panel):
    """Fit two-step difference GMM using explicit per-country matrices."""
    blocks = []
    for _, group in panel.groupby("country"):
        levels = group.set_index("year")[[Y, *X]].reindex(range(1990, 2020))
        diffs = pd.concat(
            [levels[Y].diff(), levels[Y].diff().shift(), levels[X].diff()], axis=1
        )
        is_complete = diffs.notna().all(axis=1).to_numpy()[:, None]
        lags = [levels[Y].shift(lag) for lag in range(2, 6)]
        instruments = (
            np.nan_to_num(np.column_stack([*lags, levels[X].diff()])) * is_complete
        )
        data = np.nan_to_num(diffs.to_numpy()) * is_complete
        blocks.append((instruments, data[:, 1:], data[:, 0]))
    z, x, y = map(np.array, zip(*blocks, strict=True))
    zx = np.einsum("ctl,ctk->lk", z, x)
    zy = np.einsum("ctl,ct->l", z, y)

    def solve(weight):
        influence = np.linalg.solve(zx.T @ weight @ zx, zx.T @ weight)
        return influence @ zy, influence

    def moment_cov(coefficients):
        moments = np.einsum("ctl,ct->cl", z, y - x @ coefficients)
        return moments.T @ moments

    def refit(coefficients):
        return solve(np.linalg.inv(moment_cov(coefficients)))

    error_cov = 2 * np.eye(30) - np.eye(30, k=1) - np.eye(30, k=-1)
    one_step, one_step_influence = solve(
        np.linalg.inv(sum(block.T @ error_cov @ block for block in z))
    )
    two_step, influence = refit(one_step)
    jacobian = (
        np.array(
            [refit(one_step + h)[0] - refit(one_step - h)[0] for h in 1e-6 * np.eye(4)]
        ).T
        / 2e-6
    )
    two_step_cov = influence @ moment_cov(one_step) @ influence.T
    one_step_cov = one_step_influence @ moment_cov(one_step) @ one_step_influence.T
    covariance = (
        two_step_cov
        + jacobian @ two_step_cov
        + two_step_cov @ jacobian.T
        + jacobian @ one_step_cov @ jacobian.T
    )
    residuals = y - x @ two_step
    moment_sums = zy - zx @ two_step

    def ar_statistic(order):
        lagged = np.roll(residuals, order, axis=1)
        ee = (lagged * residuals).sum(axis=1)
        ex = np.einsum("ct,ctk->k", lagged, x)
        cross = np.einsum("ctl,ct,c->l", z, residuals, ee)
        return ee.sum() / math.sqrt(
            ee @ ee - 2 * ex @ influence @ cross + ex @ covariance @ ex
        )

    test_stats = (
        moment_sums @ np.linalg.solve(moment_cov(one_step), moment_sums),
        ar_statistic(1),
        ar_statistic(2),
    )
    terms = zip(
        [f"{Y}_lag1", *X], two_step, np.sqrt(np.diag(covariance)), one_step, strict=True
    )
    return [(*term, *test_stats) for term in terms]


def test_difference_gmm_matches_reference(scattered):
    panel = simulate_panel(n_countries=400, n_years=12, persistence=0.5)
    panel.loc[::41, "RATE"] = np.nan
    result_df = difference_gmm(to_spark(scattered, panel))
    columns = [
        "term",
        "coefficient",
        "std_error",
        "one_step_coefficient",
        "hansen",
        "ar1",
        "ar2",
    ]
    assert_rows(result_df.select(columns), fit_reference_gmm(panel), 1e-6)


def test_difference_gmm_recovers_persistence_and_passes_specification_tests(spark):
    panel = simulate_panel(n_countries=4000, n_years=12, persistence=0.5)
    lag_term = difference_gmm(to_spark(spark, panel)).first()
    assert abs(lag_term.coefficient - 0.5) < 3 * lag_term.std_error < 0.1
    assert (
        lag_term.ar1_p_value
        < 0.001
        < min(lag_term.ar2_p_value, lag_term.hansen_p_value)
    )


@pytest.mark.parametrize(
    ("point", "degrees"), [(3.841, 1), (5.991, 2), (7.815, 3), (18.307, 10)]
)
def test_chi_square_p_value_at_five_percent_critical_values(point, degrees):
    assert algebra.chi_square_p_value(point, degrees) == pytest.approx(0.05, abs=1e-4)
