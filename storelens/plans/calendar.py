"""Calendar dimension: one row per day between two dates, ends included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

DEFAULT_START = dt.date(2020, 1, 1)
DEFAULT_END = dt.date(2030, 12, 31)

CALENDAR_COLUMNS = [
    "date", "year", "quarter", "month", "month_name", "month_short_name",
    "week_of_year", "day_of_month", "day_of_week", "day_of_week_name",
    "day_of_week_short_name", "day_of_year", "is_weekend", "is_weekday",
    "year_quarter", "year_month", "last_day_of_month", "is_last_day_of_month",
    "is_first_day_of_month",
]


def _date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def calendar_days(start=DEFAULT_START, end=DEFAULT_END) -> int:
    return (_date(end) - _date(start)).days + 1


def dim_calendar(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Date attributes for reporting. ``week_of_year`` is the ISO week, while
    ``year`` is the calendar year (2021-01-01 is year 2021, week 53);
    ``day_of_week`` runs from Sunday (1) to Saturday (7).

    Days are generated from ``spark.range``, so generation is parallel and the
    rows come out in date order without a sort.
    """
    start = _date(start)
    d = F.col("date")
    days = spark.range(calendar_days(start, end)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    weekend = F.dayofweek(d).isin(1, 7)
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_short_name"),
        F.dayofyear(d).alias("day_of_year"),
        weekend.alias("is_weekend"),
        (~weekend).alias("is_weekday"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("year_quarter"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.last_day(d).alias("last_day_of_month"),
        (d == F.last_day(d)).alias("is_last_day_of_month"),
        (d == F.trunc(d, "month")).alias("is_first_day_of_month"),
    )
