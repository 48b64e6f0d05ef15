"""Member churn prediction and revenue forecasting.

Both use the same gamma-Poisson model of a member's order rate. Order days are the events of a
Poisson process, the days since the first order are its exposure, and the rate has a gamma prior.
Events and exposure decay exponentially, so an inactive member's estimated rate falls over time.
Fitting does not require a complete earlier horizon, so it works with weeks or years of history.

With ``held_out_days=0`` the cut-off is the last day of data, and the predictions cover the
unobserved future.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import in_days_ending
from tillwise.functions.money import safe_divide, sum_or_zero
from tillwise.models.backtest import Backtest, hold_out, squared_error
from tillwise.operators.aggregates import global_aggregate, aggregate_revenue
from tillwise.operators.filters import filter_identified_member_orders
from tillwise.runtime.scratch import materialize

HORIZON_DAYS = 90
HALF_LIFE_DAYS = 90
# Residual gamma prior shape once all of a member's orders have fully decayed.
DORMANT_SHAPE = 0.2
# Pseudo-count of order days used to shrink a member's spend towards the mean across members.
PRIOR_ORDER_DAYS = 3


def member_churn(
    orders: DataFrame, horizon: int = HORIZON_DAYS, held_out_days: int = HORIZON_DAYS
) -> Backtest:
    """Predict each member's probability of not ordering in the ``horizon`` days after the cut-off."""
    exposure = F.col("exposure")
    return Backtest.of(
        "member churn",
        _estimate_order_rates(orders, horizon, held_out_days).select(
            "member_id",
            "recency_days",
            (F.col("later_order_days") == 0).alias("churned"),
            F.pow(exposure / (exposure + horizon), "shape").alias("churn_probability"),
        ),
        squared_error=squared_error("churn_probability", "churned"),
        best_constant_squared_error=F.var_pop(F.col("churned").cast("double")),
    )


def member_value_forecast(
    orders: DataFrame, horizon: int = HORIZON_DAYS, held_out_days: int = HORIZON_DAYS
) -> Backtest:
    """Forecast each member's revenue in the ``horizon`` days after the cut-off.

    The forecast is expected order days times smoothed spend per order day. The prior spend is
    averaged over members, not orders, so that a single shared loyalty card cannot dominate it.
    """
    members = _estimate_order_rates(orders, horizon, held_out_days)
    prior_spend = global_aggregate(
        members, F.avg(safe_divide("past_revenue", "order_days"))
    )
    smoothed_spend = safe_divide(
        F.col("past_revenue") + PRIOR_ORDER_DAYS * prior_spend,
        F.col("order_days") + PRIOR_ORDER_DAYS,
    )
    expected_order_days = horizon * F.col("shape") / F.col("exposure")
    return Backtest.of(
        "member value",
        members.select(
            "member_id",
            "past_revenue",
            F.col("later_revenue").alias("actual_revenue"),
            F.greatest(expected_order_days * smoothed_spend, F.lit(0.0)).alias(
                "predicted_revenue"
            ),
        ),
        squared_error=squared_error("predicted_revenue", "actual_revenue"),
        best_constant_squared_error=F.var_pop("actual_revenue"),
        predicted_total=F.sum("predicted_revenue"),
        actual_total=F.sum("actual_revenue").cast("double"),
    )


def _estimate_order_rates(
    orders: DataFrame, horizon: int, held_out_days: int
) -> DataFrame:
    """Estimate the posterior ``shape`` and ``exposure`` of each member's order rate at the cut-off.

    Only the ``later_`` columns use data after the cut-off.
    """
    order_days = aggregate_revenue(
        filter_identified_member_orders(orders), "member_id", "date"
    )
    member_days, cutoff = hold_out(order_days, held_out_days)
    in_history = F.col("date") <= cutoff
    in_horizon = in_days_ending(F.date_add(cutoff, horizon), horizon)
    age_days = F.when(in_history, F.datediff(cutoff, "date"))
    members = materialize(
        member_days.groupBy("member_id")
        .agg(
            F.min(age_days).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            (DORMANT_SHAPE + F.sum(_decay_weight(age_days))).alias("shape"),
            F.count_if(in_history).alias("order_days"),
            F.count_if(in_horizon).alias("later_order_days"),
            sum_or_zero("revenue", in_history).alias("past_revenue"),
            sum_or_zero("revenue", in_horizon).alias("later_revenue"),
        )
        .filter(F.col("order_days") > 0)
    )
    return members.withColumn(
        "exposure", _fit_prior_exposure(members) + _decayed_tenure_days()
    )


def _fit_prior_exposure(members: DataFrame) -> float:
    """Grid-search the prior exposure, in days, that maximizes the likelihood of repeat orders.

    The likelihood needs only two sums per distinct tenure, so at most one row per day of data is
    collected to the driver.
    """
    initial_shape = DORMANT_SHAPE + _decay_weight(F.col("tenure_days"))
    shape_sums = (
        members.groupBy(_decayed_tenure_days())
        .agg(F.sum(initial_shape), F.sum("shape"))
        .collect()
    )
    exposure, prior_shape, posterior_shape = (
        np.array(sorted(shape_sums)).reshape(-1, 3).T
    )
    grid = np.geomspace(1, 10 * HALF_LIFE_DAYS, 500)[:, None]
    log_likelihood = (
        prior_shape * np.log(grid) - posterior_shape * np.log(grid + exposure)
    ).sum(axis=1)
    # Regularize with a pseudo-member who orders once per half-life, in case the data is too sparse.
    log_likelihood += (np.log(grid) - 2 * np.log(grid + HALF_LIFE_DAYS))[:, 0]
    return float(grid[log_likelihood.argmax(), 0])


def _decayed_tenure_days() -> Column:
    """Return the decay-weighted number of days since the member's first order."""
    return (1 - _decay_weight(F.col("tenure_days"))) * HALF_LIFE_DAYS / math.log(2)


def _decay_weight(age_days: Column) -> Column:
    return F.pow(0.5, age_days / HALF_LIFE_DAYS)
