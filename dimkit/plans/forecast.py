"""Monthly revenue forecasts per genre.

Sales are summed to one row per genre and month on the cluster. Each genre's
series, of at most ``HISTORY_MONTHS`` numbers, then gets a model of its own:
exponential smoothing with a damped trend and yearly seasons.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.plans.predictions import last_landing, months_before, past_sales
from dimkit.plans.store import Star, line_amount

YEAR = 12
HISTORY_MONTHS = 4 * YEAR
DAMPING = 0.9
# Half the width of an 80 % interval, in standard deviations.
INTERVAL = 1.2816
# Every combination is tried: how fast level, trend and seasons follow new months, and how
# strong the seasons of the first two years are taken to be.
SMOOTHING = np.array(list(product((0.05, 0.1, 0.2, 0.4, 0.7), (0.0, 0.1, 0.3), (0.0, 0.1, 0.3), (0.0, 0.5, 1.0))))
FORECAST = ("genre_id long, month date, forecast double, low double, high double, "
            "test_error double, repeat_error double")


def project(series: np.ndarray, ahead: int = YEAR) -> tuple[np.ndarray, np.ndarray]:
    """The next months of a monthly series, and the standard deviation of each.

    All smoothing parameters run side by side; those that predicted each next
    month best win. A series of up to two years is continued by its mean.
    """
    n, start = len(series), 2 * YEAR
    if n <= start:
        return np.full(ahead, series.mean() if n else 0.0), np.full(ahead, series.std() if n else 0.0)
    follow, bend, reseason, strength = SMOOTHING.T
    level = np.full(len(SMOOTHING), series[:start].mean())
    trend = np.zeros(len(SMOOTHING))
    usual = series[:start].reshape(2, YEAR).mean(axis=0) - series[:start].mean()
    seasons = usual[:, None] * strength
    squares = np.zeros(len(SMOOTHING))
    for month in range(n):
        error = series[month] - (level + DAMPING * trend + seasons[month % YEAR])
        if month >= start:  # the seasons were taken from the months before
            squares += error ** 2
        level = level + DAMPING * trend + follow * error
        trend = DAMPING * trend + follow * bend * error
        seasons[month % YEAR] += reseason * (1 - follow) * error
    best = int(np.argmin(squares))
    steps = np.arange(1, ahead + 1)
    values = level[best] + trend[best] * np.cumsum(DAMPING ** steps) + seasons[(n + steps - 1) % YEAR, best]
    spread = np.sqrt(squares[best] / (n - start) * (1 + (steps - 1) * follow[best] ** 2))
    return values, spread


def forecaster(first_month: dt.date):
    """The function that forecasts one genre's year from ``first_month`` on."""
    months = [months_before(first_month, -k) for k in range(-HISTORY_MONTHS, YEAR)]

    def run(sold: pd.DataFrame) -> pd.DataFrame:
        known = dict(zip(sold["month"], sold["revenue"].astype(float), strict=True))
        series = np.trim_zeros(np.array([known.get(m, 0.0) for m in months[:HISTORY_MONTHS]]), "f")
        errors = [None, None]
        if len(series) >= 2 * YEAR:
            past, held_back = series[:-YEAR], series[-YEAR:]
            errors = [float(np.abs(guess - held_back).mean()) for guess in (project(past)[0], past[-YEAR:])]
        values, spread = project(series)
        return pd.DataFrame({
            "genre_id": sold["genre_id"].iloc[0], "month": months[HISTORY_MONTHS:],
            "forecast": values.clip(0), "low": (values - INTERVAL * spread).clip(0),
            "high": (values + INTERVAL * spread).clip(0), "test_error": errors[0], "repeat_error": errors[1]})
    return run


def forecast_revenue(monthly: DataFrame, first_month: dt.date) -> DataFrame:
    """Forecast the twelve months from ``first_month`` for every genre.

    ``monthly`` holds genre_id, month (its first day) and revenue, one row each;
    months without one count as 0. ``low`` and ``high`` enclose 80 % of outcomes.
    ``test_error`` is the mean absolute error on the last twelve months when they
    are held back, and ``repeat_error`` that of repeating the year before.
    """
    recent = monthly.filter(F.col("month").between(F.lit(months_before(first_month, HISTORY_MONTHS)),
                                                   F.lit(months_before(first_month, 1))))
    return recent.groupBy("genre_id").applyInPandas(forecaster(first_month), FORECAST)


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next year's revenue per genre and month, starting with the month of the last load."""
    star = Star(spark, source_dir, keyed=False)
    month = F.trunc("sale_date", "month").alias("month")
    by_track = star.lines.join(past_sales(star), "invoice_id").groupBy("track_id", month) \
                   .agg(F.sum(line_amount()).alias("revenue"))
    genres = star.landed.genre.groupBy("genre_id").agg(F.min("name").alias("genre"))
    monthly = by_track.join(star.tracks.select("track_id", "genre_id"), "track_id") \
                      .groupBy("genre_id", "month").agg(F.sum("revenue").alias("revenue")).dropna()
    first_month = months_before(last_landing(star) or dt.date.today(), 0)
    return forecast_revenue(monthly.join(genres, "genre_id", "left_semi"), first_month) \
        .join(genres, "genre_id").select("genre_id", "genre", *[c.split()[0] for c in FORECAST.split(", ")[1:]])
