"""Daily order forecasts per category, modelled as level * linear trend * weekday factor.

Per-category data is too noisy to estimate weekly seasonality, so it is fitted across all categories.
Category trends shrink towards the global trend, more so at low volume. Recent days get higher weights.
Fitting needs only two weighted sums per category, so one aggregation handles any number of categories.
"""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, explode, greatest, lit

from assaylake.functions.measures import total_orders
from assaylake.models.evaluation import EvaluationResult
from assaylake.workspace import materialize

_HALF_LIFE_DAYS = 28
# Precision of the trend prior: growth rates are expected to vary by 0.5% per day.
_TREND_PRIOR = 1 / 0.005**2


class _GlobalParams(NamedTuple):
    """Parameters shared by all categories. Days are offsets from the forecast start; weekdays are days modulo 7."""

    weekday_factors: list[float]
    last_day: int
    weighted_days: float
    middle_day: float
    day_variance: float
    growth: float


def forecast_demand(
    sales: DataFrame, start: date, horizon_days: int = 14
) -> EvaluationResult:
    """Forecast daily orders per category from `start`, training only on earlier days.

    Each row includes actual orders and a seasonal naive baseline: the same weekday in the week before `start`.
    """
    day = col("day")
    days_from_start = datediff("order_date", lit(start)).alias("day")
    demand = materialize(sales.groupBy("category", days_from_start).agg(total_orders()))

    def select_demand(target_day: Column, name: str) -> DataFrame:
        return demand.select("category", target_day, col("total_orders").alias(name))

    forecasts = (
        _forecast_by_category(demand.filter(day < 0), horizon_days)
        .withColumn("weekday", day % 7)
        .join(select_demand(day, "actual_orders"), ["category", "day"], "left")
        .join(
            select_demand((day + 7).alias("weekday"), "baseline_orders"),
            ["category", "weekday"],
            "left",
        )
        .fillna(0, ["actual_orders", "baseline_orders"])
        .withColumn("forecast_date", date_add(lit(start), day))
        .select(
            "category",
            "forecast_date",
            "actual_orders",
            "baseline_orders",
            "forecast_orders",
        )
    )
    errors = (
        F.sum(F.abs(col(name) - col("actual_orders")))
        for name in ("forecast_orders", "baseline_orders")
    )
    return EvaluationResult(
        forecasts, "summed absolute error", *forecasts.agg(*errors).first()
    )


def _forecast_by_category(history: DataFrame, horizon_days: int) -> DataFrame:
    """Compute `forecast_orders` for each category and `day` in the horizon."""
    # Safe to collect: the global fit needs only one total per calendar day.
    params = _fit_global_params(
        dict(history.groupBy("day").sum("total_orders").collect())
    )
    day, weighted_total = col("day"), col("mass")
    weighted_orders = col("total_orders") * F.pow(
        lit(2.0), (day - params.last_day) / _HALF_LIFE_DAYS
    )
    offset = day - params.middle_day
    growth = (col("moment") + params.growth * _TREND_PRIOR) / (
        weighted_total * params.day_variance + _TREND_PRIOR
    )
    trend = greatest(1 + growth * offset, lit(0.0))
    forecast = (
        weighted_total
        / params.weighted_days
        * trend
        * lit(params.weekday_factors)[day % 7]
    )
    return (
        history.groupBy("category")
        .agg(
            F.sum(weighted_orders).alias("mass"),
            F.sum(weighted_orders * offset).alias("moment"),
        )
        .withColumn("day", explode(lit(list(range(horizon_days)))))
        .select("category", day, forecast.alias("forecast_orders"))
    )


def _fit_global_params(orders_by_day: Mapping[int, int]) -> _GlobalParams:
    if not orders_by_day:
        return _GlobalParams(
            [1.0] * 7,
            last_day=-1,
            weighted_days=1.0,
            middle_day=-1.0,
            day_variance=0.0,
            growth=0.0,
        )
    days, orders = np.array(sorted(orders_by_day.items())).T
    weekdays = days % 7
    factors = np.ones(7)
    for weekday in np.unique(weekdays):
        factors[weekday] = orders[weekdays == weekday].mean() / orders.mean()

    weights = 2.0 ** ((days - days.max()) / _HALF_LIFE_DAYS)
    exposure = weights * factors[weekdays]
    mean_day = np.average(days, weights=exposure)
    variance = np.average((days - mean_day) ** 2, weights=exposure)
    growth = (
        (weights * orders)
        @ (days - mean_day)
        / (weights @ orders * variance + _TREND_PRIOR)
    )
    return _GlobalParams(
        factors.tolist(),
        int(days.max()),
        *map(float, (exposure.sum(), mean_day, variance, growth))
    )
