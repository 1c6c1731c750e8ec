"""Forecast hourly load from its weekly seasonality.

Spark reduces the log to three numbers per hour of the week. The forecast for such an hour is
the overall mean, plus a weekday or weekend hour-of-day effect, plus an hour-of-week effect.
Each effect is shrunk by the fraction attributable to noise (James and Stein, 1961), so a log
without seasonality gets a flat forecast.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod

from shelflog.functions.time import HOUR_US, from_micros, time_bucket
from shelflog.runtime import materialize

WEEK_HOURS = 168
# Weeks are counted from 1970-01-01, a Thursday, which makes these days Saturday and Sunday.
_WEEKEND_DAYS = (2, 3)


def forecast_holdout(commands: DataFrame, holdout_hours: int = WEEK_HOURS) -> DataFrame:
    """Forecast a log's last ``holdout_hours``, training on the earlier hours.

    Returns ``hour_start``, ``actual``, ``forecast`` and ``baseline`` (the training mean). The
    result is empty if there are no training hours.
    """
    hour = (time_bucket("ts", HOUR_US) / HOUR_US).cast("long").alias("hour")
    counts = materialize(commands.groupBy(hour).agg(count("*").alias("actual")))
    first, last = counts.agg(F.min("hour"), F.max("hour")).first()
    if first is None or last - first < holdout_hours:
        start = 0
        end = 0
        profile = np.zeros(WEEK_HOURS)
        baseline = 0.0
    else:
        start, end = last + 1 - holdout_hours, last + 1
        profile, baseline = _fit_weekly_profile(
            counts.where(col("hour") < start), first, start
        )

    hours = commands.sparkSession.range(start, end, numPartitions=1).toDF("hour")
    return hours.join(counts.where(col("hour") >= start), "hour", "left").select(
        from_micros(col("hour") * HOUR_US).alias("hour_start"),
        coalesce("actual", lit(0)).alias("actual"),
        lit(profile)[pmod("hour", lit(WEEK_HOURS)).cast("int")].alias("forecast"),
        lit(baseline).alias("baseline"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean squared errors of the forecast and the baseline."""
    return forecasts.selectExpr(
        "count(*) AS hours",
        "avg(pow(forecast - actual, 2)) AS squared_error",
        "avg(pow(baseline - actual, 2)) AS baseline_squared_error",
    )


def _fit_weekly_profile(
    counts: DataFrame, start: int, end: int
) -> tuple[np.ndarray, float]:
    """Return the expected count per hour of the week and the hourly mean over ``[start, end)``."""
    slots = np.arange(WEEK_HOURS)
    n_obs = (end - 1 - slots) // WEEK_HOURS - (start - 1 - slots) // WEEK_HOURS
    sums = np.zeros(WEEK_HOURS)
    sums_sq = np.zeros(WEEK_HOURS)
    by_slot = counts.groupBy(pmod("hour", lit(WEEK_HOURS)))
    for slot, total, total_sq in by_slot.agg(
        F.sum("actual"), F.sum(F.pow("actual", 2))
    ).collect():
        sums[slot], sums_sq[slot] = total, total_sq

    mean = float(sums.sum() / n_obs.sum())
    profile = parent_means = np.full(WEEK_HOURS, mean)
    n_parent_groups = 1
    for group_ids in (slots % 24 + 24 * np.isin(slots // 24, _WEEKEND_DAYS), slots):
        sizes = np.bincount(group_ids, n_obs)
        means = (np.bincount(group_ids, sums) / np.maximum(sizes, 1))[group_ids]
        means = np.where(sizes[group_ids] > 0, means, parent_means)
        n_groups = np.count_nonzero(sizes)
        ss_between = (n_obs * (means - parent_means) ** 2).sum()
        if n_obs.sum() > n_groups and ss_between > 0:
            noise_variance = max((sums_sq - n_obs * means**2).sum(), 0) / (
                n_obs.sum() - n_groups
            )
            effect_weight = max(
                0, 1 - noise_variance * (n_groups - n_parent_groups) / ss_between
            )
            profile = profile + effect_weight * (means - parent_means)
        parent_means, n_parent_groups = means, n_groups
    return np.maximum(profile, 0), mean
