"""Generated dimensions: the calendar and the clock.

Both are computed from ``spark.range`` on the executors; their row counts are
fixed by parameters, not by the data, so joins may broadcast them safely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions.calendar import date_key_of_day, sunday_based_weekday

# The warehouse's default calendar: one row per day for 100 years.
DEFAULT_FIRST_DAY = dt.date(2000, 1, 1)
DEFAULT_DAYS = 36525

DATE_DIM_COLUMNS = [
    "date_key", "full_date", "day_num", "weekday_abbr", "weekday_num", "day_of_year_num",
    "week_of_year", "month_num", "month_abbr", "quarter_num", "quarter_name", "year_num",
    "first_day_of_month", "last_day_of_month", "is_weekend",
]


def date_dim(spark: SparkSession, first_day: dt.date = DEFAULT_FIRST_DAY,
             days: int = DEFAULT_DAYS) -> DataFrame:
    """One row per day from ``first_day``, ``days`` rows.

    ``weekday_num`` runs Sunday 0 to Saturday 6; ``week_of_year`` is the ISO
    week (2000-01-01 is week 52); ``is_weekend`` is 'Y' on Saturday and Sunday.
    """
    d = F.col("full_date")
    weekday = sunday_based_weekday(d)
    return (spark.range(days)
            .select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("full_date"))
            .select(
                date_key_of_day(d).alias("date_key"),
                d,
                F.dayofmonth(d).alias("day_num"),
                F.date_format(d, "EEE").alias("weekday_abbr"),
                weekday.alias("weekday_num"),
                F.dayofyear(d).alias("day_of_year_num"),
                F.weekofyear(d).alias("week_of_year"),
                F.month(d).alias("month_num"),
                F.date_format(d, "MMM").alias("month_abbr"),
                F.quarter(d).alias("quarter_num"),
                F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
                F.year(d).alias("year_num"),
                F.trunc(d, "month").alias("first_day_of_month"),
                F.last_day(d).alias("last_day_of_month"),
                F.when(weekday.isin(0, 6), F.lit("Y")).otherwise(F.lit("N")).alias("is_weekend"),
            ))


def time_dim(spark: SparkSession, grain: str = "minute") -> DataFrame:
    """One row per minute (1,440 rows) or per second (86,400 rows) of the day.

    ``time_key`` counts units since midnight; the label is ``HH:MM`` at minute
    grain and ``HH:MM:SS`` at second grain.
    """
    if grain == "minute":
        key = F.col("id").cast("int")
        hour, minute = F.floor(key / 60).cast("int"), (key % 60).cast("int")
        parts = [hour, minute]
        n, extra = 1440, []
    elif grain == "second":
        key = F.col("id").cast("int")
        hour = F.floor(key / 3600).cast("int")
        minute = F.floor((key % 3600) / 60).cast("int")
        second = (key % 60).cast("int")
        parts = [hour, minute, second]
        n, extra = 86400, [second.alias("second_num")]
    else:
        raise ValueError("grain must be 'minute' or 'second'")
    label = F.concat_ws(":", *[F.lpad(p.cast("string"), 2, "0") for p in parts])
    return (spark.range(n)
            .select(key.alias("time_key"), hour.alias("hour_num"), minute.alias("minute_num"),
                    *extra, label.alias("time_24_hr")))
