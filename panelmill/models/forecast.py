"""Pooled model that forecasts an indicator one year ahead for all countries."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.functions.columns import named, quoted
from panelmill.functions.numbers import is_finite
from panelmill.models.algebra import Moments, number, ridge_slopes, weighted_sum
from panelmill.operators.reshape import complete_cases, filter_finite_values, pivot_max
from panelmill.operators.timeseries import shift_by_years
from panelmill.paths import SharedPath
from panelmill.workspace import materialize

_CASE_COLUMNS = ("country", "year", "actual", "baseline")


def forecast_cases(
    long_df: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Build one case per country-year whose previous year has the target and all predictors.

    The features are the previous year's values and the country's expanding means up to that year.
    They capture the deviation from the country's historical mean without leaking data from the
    forecast year or later. ``baseline`` is the previous year's target. ``actual`` is null if it has
    not been observed yet.
    """
    indicators = list(dict.fromkeys([*predictors, target]))
    finite_df = filter_finite_values(long_df.where(F.col("indicator").isin(indicators)))
    country_window = Window.partitionBy("country").orderBy("year")
    expanding_window = country_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    features = {
        **{f"last_{name}": named(name) for name in predictors},
        **{
            f"usual_{name}": F.avg(named(name)).over(expanding_window)
            for name in predictors
        },
    }
    cases_df = pivot_max(finite_df.repartition("country"), indicators).select(
        "country",
        F.try_add("year", F.lit(1)).alias("year"),
        shift_by_years(named(target), -1, country_window).alias("actual"),
        named(target).alias("baseline"),
        *[feature.alias(name) for name, feature in features.items()],
    )
    return complete_cases(cases_df, ["year", "baseline", *features])


@dataclass(frozen=True)
class ForecastModel:
    """Ridge regression of the target's year-over-year change on the forecast features."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def train(cls, cases_df: DataFrame) -> Self:
        """Fit on the labeled cases. If there are none, the model predicts no change."""
        features = [name for name in cases_df.columns if name not in _CASE_COLUMNS]
        terms = ["actual - baseline", *map(quoted, features)]
        moments = Moments.of(cases_df.where(F.col("actual").isNotNull()), terms)
        slopes = ridge_slopes(moments.scatter, moments.n_rows)
        intercept = moments.intercept(slopes)
        return cls(
            float(intercept) if np.isfinite(intercept) else 0.0,
            dict(zip(features, slopes.tolist(), strict=True)),
        )

    def predict(self, cases_df: DataFrame) -> DataFrame:
        """Add ``predicted`` to the result of :func:`forecast_cases`."""
        change = weighted_sum(self.weights.values(), map(quoted, self.weights))
        forecast = F.expr(f"baseline + {number(self.intercept)} + {change}")
        predicted = F.when(is_finite(forecast), forecast).otherwise(F.col("baseline"))
        return cases_df.select(*_CASE_COLUMNS, predicted.alias("predicted"))

    def save(self, path: SharedPath) -> None:
        """Write the model to a new JSON file."""
        path.create(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, path: SharedPath) -> Self:
        return cls(**json.loads(path.read_text()))


def backtest(
    cases_df: DataFrame, last_training_year: int, model_path: SharedPath
) -> DataFrame:
    """Train through ``last_training_year``, save the model, and score all later labeled cases."""
    labeled_df = materialize(cases_df.where(F.col("actual").isNotNull()))
    is_training = F.col("year") <= last_training_year
    ForecastModel.train(labeled_df.where(is_training)).save(model_path)
    return ForecastModel.load(model_path).predict(labeled_df.where(~is_training))
