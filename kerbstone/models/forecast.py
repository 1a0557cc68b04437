"""Forecast each agency's daily ticket count from its weekly seasonality and recent level."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RECENT_DAYS = 28
# Pseudo-count added to every weekday, which shrinks a small agency's seasonality towards uniform.
_WEEKDAY_PRIOR = 5


def forecast_daily(
    daily_counts: DataFrame, start: date, cutoff: date, horizon: int = 28
) -> DataFrame:
    """Return each agency's `forecast` and `actual_count` for the `horizon` days after `cutoff`.

    `daily_counts` has ticket counts per agency and day; only days from `start` to `cutoff` are used
    for training. An agency's level is the average of its mean over that period and its mean over
    the last four weeks. The forecast scales this level by the weekday's ratio to an average day.
    """
    history = [start + timedelta(offset) for offset in range((cutoff - start).days + 1)]
    if len(history) < _RECENT_DAYS:
        raise ValueError(f"a forecast needs at least {_RECENT_DAYS} days of history")
    weekday_counts = Counter(day.weekday() for day in history)
    day = F.col("issue_day")
    count = F.col("ticket_count")

    def sum_history(condition: Column) -> Column:
        return F.sum(F.when(day.between(start, cutoff) & condition, count).otherwise(0))

    total = sum_history(F.lit(True))
    recent_total = sum_history(day >= history[-_RECENT_DAYS])
    daily_mean = (total + 7 * _WEEKDAY_PRIOR) / len(history)
    seasonal_factors = [
        (sum_history(F.weekday(day) == weekday) + _WEEKDAY_PRIOR)
        / weekday_counts[weekday]
        / daily_mean
        for weekday in range(7)
    ]
    forecast_start = cutoff + timedelta(1)
    forecast_end = cutoff + timedelta(horizon)
    actuals = F.collect_list(
        F.when(day.between(forecast_start, forecast_end), F.struct(day, count))
    )
    fitted = daily_counts.groupBy("issuing_agency").agg(
        F.min(day).alias("first_seen"),
        ((total / len(history) + recent_total / _RECENT_DAYS) / 2).alias("level"),
        F.array(*seasonal_factors).alias("rhythm"),
        F.map_from_entries(actuals).alias("actuals"),
    )
    return (
        fitted.filter(F.col("first_seen") <= cutoff)
        .withColumn(
            "issue_day",
            F.explode(F.sequence(F.lit(forecast_start), F.lit(forecast_end))),
        )
        .select(
            "issuing_agency",
            day,
            F.zeroifnull(F.col("actuals")[day]).alias("actual_count"),
            (F.col("level") * F.col("rhythm")[F.weekday(day)]).alias("forecast"),
        )
    )
