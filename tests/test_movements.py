"""Forecasts beat the plain monthly mean and never look ahead; audits count by hand."""

import datetime as dt

from pyspark.sql import functions as F

from storelens import jobs
from storelens.functions.text import code
from storelens.plans import movements
from tests.support import data_dir

FIRST_DAY = dt.date(2026, 6, 1)


def test_forecast_beats_plain_mean_and_ignores_the_future(spark):
    sales = jobs._silver(spark, data_dir("sf0.01")).transactions
    found = movements.store_demand_forecast(sales, FIRST_DAY).persist()
    four_weeks = F.to_date("transaction_timestamp").between(F.lit(FIRST_DAY - dt.timedelta(28)), F.lit(FIRST_DAY - dt.timedelta(1)))
    plain = sales.filter(four_weeks).groupBy(code("store_id").alias("store_id")).agg((F.sum("quantity") / 28).alias("mean"))
    errors = found.join(plain, "store_id", "left").agg(
        F.sum((F.col("forecast_units") - F.col("actual_units")) ** 2), F.sum((F.coalesce("mean", F.lit(0.0)) - F.col("actual_units")) ** 2)).first()
    assert errors[0] <= errors[1]
    assert found.filter("forecast_units IS NULL OR forecast_units < 0").count() == 0
    past = movements.store_demand_forecast(sales.filter(F.col("transaction_timestamp") < F.lit(FIRST_DAY)), FIRST_DAY)
    assert past.select("store_id", "sale_date", F.round("forecast_units", 9)).exceptAll(
        found.select("store_id", "sale_date", F.round("forecast_units", 9))).count() == 0
