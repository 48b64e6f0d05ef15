"""Daily revenue forecasts per store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import in_days_ending
from tillwise.functions.money import amount_or_zero, share_of_total
from tillwise.metrics.revenue import store_revenue
from tillwise.models.backtest import Backtest, hold_out, squared_error
from tillwise.operators.aggregates import global_aggregate
from tillwise.operators.expansion import build_date_spine
from tillwise.reports.revenue import YEAR_AGO_DAYS
from tillwise.runtime.scratch import materialize

HORIZON_DAYS = 28
HALF_LIFE_DAYS = 28
SEASON_DAYS = 35
# Weighted medians require integer weights; this is the weight of the latest day.
WEIGHT_SCALE = 10**9


def store_revenue_forecast(
    orders: DataFrame, horizon: int = HORIZON_DAYS, held_out_days: int = HORIZON_DAYS
) -> Backtest:
    """Forecast each store's revenue for the ``horizon`` days after the cutoff.

    The forecast is the product of the chain-wide level, weekly and yearly seasonality, and the
    store's share. Level and seasonality are estimated across all stores, because estimates for a
    small store are mostly noise. They are medians of observed days, and shares are not weighted by
    daily volume, so a single bulk posting is not mistaken for seasonality or a trend. The naive
    baseline repeats the last week.
    """
    daily, cutoff = hold_out(store_revenue(orders), held_out_days)
    train = daily.filter(F.col("date") <= cutoff)
    end_date = F.date_add(cutoff, horizon)
    recency_weight = F.pow(0.5, F.datediff(cutoff, "date") / HALF_LIFE_DAYS)
    chain_totals = materialize(
        _with_seasonality(_aggregate_daily_chain_totals(train, cutoff), end_date)
    )
    level = F.percentile(
        share_of_total("sold", "rhythm"), 0.5, F.ceil(recency_weight * WEIGHT_SCALE)
    )
    chain_level = global_aggregate(chain_totals.filter(F.col("date") <= cutoff), level)
    expected = chain_level * F.col("rhythm") * F.col("share")
    last_week = train.filter(in_days_ending(cutoff, 7)).select(
        "store_id",
        F.weekday("date").alias("weekday"),
        F.col("revenue").alias("last_week"),
    )
    forecasts = (
        _compute_store_shares(train, chain_totals, recency_weight)
        .withColumn("date", F.explode(F.sequence(F.date_add(cutoff, 1), end_date)))
        .join(chain_totals, "date")
        .join(daily, ["store_id", "date"], "left")
        .join(last_week, ["store_id", "weekday"], "left")
        .select(
            "store_id",
            "date",
            amount_or_zero("revenue").alias("actual_revenue"),
            amount_or_zero("last_week").alias("naive_revenue"),
            F.greatest(expected, F.lit(0.0)).alias("forecast"),
        )
    )
    return Backtest.of(
        "store revenue",
        forecasts,
        squared_error=squared_error("forecast", "actual_revenue"),
        naive_squared_error=squared_error("naive_revenue", "actual_revenue"),
    )


def _aggregate_daily_chain_totals(train: DataFrame, cutoff: Column) -> DataFrame:
    """Sum daily net revenue (``sold``) and absolute revenue (``turnover``) across all stores."""
    revenue = F.col("revenue").cast("double")
    totals = train.groupBy("date").agg(
        F.sum(revenue).alias("sold"), F.sum(F.abs(revenue)).alias("turnover")
    )
    daily = build_date_spine(train, until=cutoff).join(totals, "date", "left")
    return materialize(
        daily.fillna({"sold": 0.0}).withColumn("weekday", F.weekday("date"))
    )


def _with_seasonality(chain_totals: DataFrame, end_date: Column) -> DataFrame:
    """Extend to ``end_date`` and add ``rhythm``: weekday index times prior-year seasonal index."""
    normalized = chain_totals.withColumn(
        "busy", share_of_total("sold", global_aggregate(chain_totals, F.median("sold")))
    )
    weekday_indices = normalized.groupBy("weekday").agg(
        F.median("busy").alias("by_day")
    )
    lags = [YEAR_AGO_DAYS + offset - SEASON_DAYS // 2 for offset in range(SEASON_DAYS)]
    residual = share_of_total("busy", "by_day") - 1
    seasonal_indices = (
        normalized.join(weekday_indices, "weekday")
        .withColumn("lag", F.explode(F.lit(lags)))
        .groupBy(F.date_add("date", "lag").alias("date"))
        .agg(
            (1 + F.median(residual) * F.count(residual) / SEASON_DAYS).alias(
                "by_season"
            )
        )
    )
    seasonality = F.coalesce("by_day", F.lit(1.0)) * F.coalesce("by_season", F.lit(1.0))
    return (
        build_date_spine(chain_totals, until=end_date)
        .withColumn("weekday", F.weekday("date"))
        .join(weekday_indices, "weekday", "left")
        .join(seasonal_indices, "date", "left")
        .join(chain_totals, ["date", "weekday"], "left")
        .select(*chain_totals.columns, seasonality.alias("rhythm"))
    )


def _compute_store_shares(
    train: DataFrame, chain_totals: DataFrame, recency_weight: Column
) -> DataFrame:
    """Compute each store's recency-weighted mean ``share`` of daily turnover."""
    weights = materialize(
        train.join(chain_totals, "date")
        .groupBy("store_id")
        .agg(
            F.sum(recency_weight * share_of_total("revenue", "turnover")).alias("part")
        )
    )
    return weights.select(
        "store_id",
        share_of_total("part", global_aggregate(weights, F.sum("part"))).alias("share"),
    )
