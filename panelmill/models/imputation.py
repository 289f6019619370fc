"""Regression imputation of a missing indicator to recover incomplete country-years.

Each estimate is the sum of a common component (slopes and year effects) and a country component
(the country's residuals in other years). The common component is cross-fitted: countries are split
into folds, and each fold uses a model trained on the others. A row's own value never leaks into its
estimate, so the error on observed rows is an out-of-sample estimate of the error on missing rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmill.functions.numbers import is_finite
from panelmill.models.algebra import Moments, ridge_slopes
from panelmill.models.fixed_effects import Model
from panelmill.operators.reshape import filter_finite_cases
from panelmill.operators.selection import hash_to_uniform
from panelmill.operators.timeseries import shift_by_years
from panelmill.schema import COUNTRY_YEAR_KEY
from panelmill.workspace import broadcast_if_small, create_local_table, materialize

RATE_MODEL = Model("RATE", ("CPI_YOY", "UNEMPLOYMENT_RATE", "GDP_GROWTH_REAL"))
MIN_OBSERVED = 10


def impute(
    wide_df: DataFrame, model: Model = RATE_MODEL, n_folds: int = 5, seed: int = 0
) -> DataFrame:
    """Return the ``observed`` and ``predicted`` response for rows whose regressors are all finite.

    ``predicted`` is null if there are fewer than ``MIN_OBSERVED`` observed rows.
    """
    if n_folds < 2:
        raise ValueError("n_folds must be at least 2")
    observed = F.col("v0")
    cases_df = materialize(
        model.variables(filter_finite_cases(wide_df, model.regressors)).withColumns(
            {
                "v0": F.when(is_finite(observed), observed),
                "fold": (hash_to_uniform("country", seed=seed) * n_folds).cast("int"),
            }
        )
    )
    common_df, n_observed = _with_common_component(cases_df, model, n_folds)
    estimate = F.col("shared") + _country_component(observed - F.col("shared"))
    predicted = F.when(is_finite(F.col("estimate")), F.col("estimate")).otherwise(0.0)
    return common_df.withColumn("estimate", estimate).select(
        *COUNTRY_YEAR_KEY,
        observed.alias("observed"),
        observed.isNull().alias("is_imputed"),
        F.when(F.lit(n_observed >= MIN_OBSERVED), predicted).alias("predicted"),
    )


def _with_common_component(
    df: DataFrame, model: Model, n_folds: int
) -> tuple[DataFrame, int]:
    """Return the rows with their common component in ``shared``, and the observed row count.

    ``shared`` is the year's mean response plus the slopes times the regressors' deviations from
    their year means. A year missing from the training folds falls back to their overall means. If
    those folds have no observed rows, ``shared`` is the mean response of the other countries.
    """
    terms = model.terms("v")
    n_vars = len(model.regressors) + 1
    other_folds = F.expr(f"explode(array_remove(sequence(0, {n_folds - 1:d}), fold))")
    yearly_df = materialize(
        df.where("v0 IS NOT NULL")
        .withColumn("fold", other_folds)
        .groupBy("fold", "year")
        .agg(*Moments.aggregates(terms))
    )
    means_sql = ", ".join(
        f"sum(n_rows * means[{i}]) / sum(n_rows)" for i in range(n_vars)
    )
    scatter_sql = ", ".join(f"sum(scatter[{i}])" for i in range(n_vars * n_vars))
    pooled_df = yearly_df.groupBy("fold").agg(
        F.sum("n_rows").alias("n_rows"),
        F.expr(f"array({means_sql}) AS means"),
        F.expr(f"array({scatter_sql}) AS scatter"),
    )
    fits = {row.fold: Moments.from_row(row) for row in pooled_df.collect()}
    folds_df = create_local_table(
        df.sparkSession,
        [
            (fold, fit.means, ridge_slopes(fit.scatter, fit.n_rows))
            for fold, fit in fits.items()
        ],
        "fold int, overall array<double>, slopes array<double>",
    )
    corrections = " + ".join(
        f"slopes[{i - 1}] * (v{i} - centre[{i}])" for i in range(1, n_vars)
    )
    common_df = (
        df.join(F.broadcast(folds_df), "fold", "left")
        .join(
            broadcast_if_small(yearly_df.select("fold", "year", "means")),
            ["fold", "year"],
            "left",
        )
        .withColumn("centre", F.coalesce("means", "overall"))
        .selectExpr(*COUNTRY_YEAR_KEY, "v0", f"centre[0] + {corrections} AS shared")
    )
    if 0 < len(fits) < n_folds:
        overall_mean = next(iter(fits.values())).means[0]
        common_df = common_df.join(
            _mean_of_other_countries(df), "country", "left"
        ).withColumn(
            "shared", F.coalesce("shared", "others", F.lit(float(overall_mean)))
        )
    return common_df, sum(fit.n_rows for fit in fits.values()) // (n_folds - 1)


def _mean_of_other_countries(df: DataFrame) -> DataFrame:
    """Return the mean response of the other countries in each observed country's fold."""
    totals_df = (
        df.where("v0 IS NOT NULL")
        .groupBy("fold", "country")
        .agg(F.sum("v0").alias("total"), F.count("*").alias("n_rows"))
    )
    others_mean = _leave_one_out_mean(
        F.col("total"), F.col("n_rows"), "fold", "country"
    )
    return totals_df.select("country", others_mean.alias("others"))


def _country_component(residual: Column) -> Column:
    """Average the country's residuals in other years, with half the weight on adjacent years."""
    window = Window.partitionBy("country").orderBy("year")
    mean = _leave_one_out_mean(
        residual, residual.isNotNull().cast("int"), "country", "year"
    )
    adjacent_sum = sum(
        F.coalesce(shift_by_years(residual, lag, window), mean) for lag in (1, -1)
    )
    return mean / 2 + adjacent_sum / 4


def _leave_one_out_mean(
    total: Column, count: Column, group_col: str, order_col: str
) -> Column:
    """Return ``sum(total) / sum(count)`` over the group's other rows, or 0 if there are none.

    The window frames exclude the current row. Subtracting it from the group total instead would
    leak its value through floating-point error.
    """
    windows = [
        Window.partitionBy(group_col)
        .orderBy(direction)
        .rowsBetween(Window.unboundedPreceding, -1)
        for direction in (F.asc(order_col), F.desc(order_col))
    ]
    sums = [
        sum(F.zeroifnull(F.sum(col).over(w)) for w in windows) for col in (total, count)
    ]
    return F.zeroifnull(F.try_divide(*sums))
