"""Daily revenue forecasts per merchant: a weekly level multiplied by a day-of-week share.

The level is an exponentially weighted mean whose half-life is selected by backtesting on the last
four observed weeks. Weekday shares are estimated per merchant and shrunk towards the global shares.
Days without transactions need no gap filling, and volume spikes are downweighted to the level of a
normal busy day.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    trunc,
    when,
)

from starload.functions.measures import to_money
from starload.models.rushes import with_baseline_share
from starload.retail.tables import RetailTables
from starload.storage.scratch import materialize
from starload.storage.warehouse import Warehouse, publish

HORIZON_DAYS = 28
HALF_LIVES_IN_WEEKS = (1, 2, 4, 8, 16, 52)

_WEEKDAYS = range(7)
# Prior strength: at this many transactions, a merchant's weekday shares and the global ones have equal weight.
_SHARES_PRIOR = 1000
# Average a new merchant's level over at least this many weeks so that a single sale cannot inflate it.
_MIN_WEEKS = 4


def aggregate_daily_revenue(store_txns: DataFrame) -> DataFrame:
    """Aggregate ``txns`` and ``actual`` revenue per merchant for each day with transactions."""
    by_day = store_txns.dropna(subset=["merchant_id", "txn_date", "amount"]).groupBy(
        "merchant_id", "txn_date"
    )
    return by_day.agg(count("*").alias("txns"), F.sum("amount").alias("actual"))


def estimate_weekly_levels(
    history: DataFrame, origin: date, half_lives: Sequence[int]
) -> DataFrame:
    """Estimate the weekly revenue ``level`` just before ``origin``, per merchant and ``half_life``."""
    # Weight by whole weeks so that the level doesn't depend on the origin's day of the week.
    weeks_ago = floor((datediff(lit(origin), "txn_date") - 1) / 7)
    num_weeks = greatest(F.max(weeks_ago) + 1, lit(_MIN_WEEKS))
    decay = F.pow(0.5, 1 / col("half_life"))
    sum_of_weights = (1 - F.pow(decay, num_weeks)) / (1 - decay)
    return (
        history.withColumn("half_life", explode(lit(list(half_lives))))
        .groupBy("merchant_id", "half_life")
        .agg(
            (F.sum(col("revenue") * F.pow(decay, weeks_ago)) / sum_of_weights).alias(
                "level"
            )
        )
    )


def estimate_weekday_shares(history: DataFrame) -> DataFrame:
    """Estimate each merchant's seven weekday ``shares`` of weekly revenue, starting with Monday."""
    global_shares = _shrink_shares_to_prior(history, [], [1 / 7] * 7).first().shares
    return _shrink_shares_to_prior(history, ["merchant_id"], global_shares)


def _shrink_shares_to_prior(
    history: DataFrame, group_cols: Sequence[str], prior: Sequence[float]
) -> DataFrame:
    """Compute weekday shares per group, shrinking low-volume groups more strongly towards ``prior``.

    Shares are averaged over weeks, weighted by log transaction count. A single spike, such as a one-off
    sale, therefore contributes to the estimate without dominating it.
    """
    clipped_revenue = "greatest(revenue, 0)"
    weekday_sums = (
        f"sum(IF(weekday(txn_date) = {day}, {clipped_revenue}, 0))" for day in _WEEKDAYS
    )
    weekly_shares = history.groupBy(*group_cols, trunc("txn_date", "week")).agg(
        F.sum("txns").alias("txns"),
        expr(f"IF(sum({clipped_revenue}) > 0, log1p(sum(txns)), 0) AS weight"),
        *(
            expr(f"try_divide({day_sum}, sum({clipped_revenue})) AS on_{day}")
            for day, day_sum in enumerate(weekday_sums)
        ),
    )
    observed_weight = f"sum(txns) / (sum(txns) + {_SHARES_PRIOR})"

    def build_share_expr(day: int) -> str:
        observed_share = f"try_divide(sum(weight * on_{day}), sum(weight))"
        return f"{prior[day]}D + coalesce({observed_weight} * ({observed_share} - {prior[day]}D), 0)"

    return weekly_shares.groupBy(*group_cols).agg(
        array(*(expr(build_share_expr(day)) for day in _WEEKDAYS)).alias("shares")
    )


def _compute_forecasts(
    daily: DataFrame, origin: date, half_lives: Sequence[int]
) -> DataFrame:
    """Return ``forecast`` and ``actual`` revenue per merchant, half-life and day, starting at ``origin``."""
    history = daily.filter(col("txn_date") < origin)
    end_date = origin + timedelta(HORIZON_DAYS - 1)
    return (
        estimate_weekly_levels(history, origin, half_lives)
        .join(estimate_weekday_shares(history), "merchant_id")
        .withColumn("txn_date", explode(sequence(lit(origin), lit(end_date))))
        .join(
            daily.filter(col("txn_date").between(origin, end_date)),
            ["merchant_id", "txn_date"],
            "left",
        )
        .select(
            "half_life",
            "merchant_id",
            col("txn_date").alias("forecast_date"),
            to_money("actual").alias("actual"),
            expr("level * shares[weekday(txn_date)]").alias("forecast"),
        )
    )


def forecast_revenue(store_txns: DataFrame, origin: date) -> DataFrame:
    """Forecast four weeks from ``origin`` for each merchant with earlier transactions."""
    historical_txns = when(col("txn_date") < origin, col("txns"))
    daily = with_baseline_share(
        materialize(aggregate_daily_revenue(store_txns)), historical_txns
    )
    daily = materialize(daily.withColumn("revenue", col("actual") * col("habitual")))
    backtest = _compute_forecasts(
        daily, origin - timedelta(HORIZON_DAYS), HALF_LIVES_IN_WEEKS
    )
    errors = dict(
        backtest.groupBy("half_life")
        .agg(expr("sum(pow(forecast - actual, 2))"))
        .collect()
    )
    best_half_life = min(
        reversed(HALF_LIVES_IN_WEEKS), key=lambda half_life: errors.get(half_life, 0.0)
    )
    return _compute_forecasts(daily, origin, [best_half_life]).drop("half_life")


def merchant_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    origin: date = date(2024, 1, 1),
) -> DataFrame:
    """Publish four weeks of daily forecasts per merchant alongside actual revenue."""
    forecasts = forecast_revenue(RetailTables(spark, data_dir).store(), origin)
    return publish(forecasts, "REVENUE_FORECAST", warehouse)
