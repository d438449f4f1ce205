"""Lasting changes of one store are found; season, growth and short dips are not breaks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.plans.breaks import store_sales_breaks

FIRST, LAST = dt.date(2025, 1, 1), dt.date(2025, 12, 31)


def test_breaks_of_stores(spark):
    days = spark.range(365).select(F.col("id").cast("int").alias("d"))
    shared = 8 + F.col("d") / 60 + 4 * (F.col("d") % 7 == 5).cast("int") + 6 * F.col("d").between(180, 240).cast("int")
    level = (F.when((F.col("s") == 1) & (F.col("d") >= 120), 0.5)
             .when((F.col("s") == 2) & F.col("d").between(100, 229), 2.0)
             .when((F.col("s") == 3) & F.col("d").between(100, 109), 0.0).otherwise(1.0))
    stores = days.withColumn("s", F.explode(F.sequence(F.lit(1), F.lit(12))))
    sales = (stores.withColumn("n", F.round(shared * level).cast("int")).where("n > 0").withColumn("line", F.explode(F.sequence(F.lit(1), F.col("n"))))
             .select(F.concat(F.lit(" s"), "s").alias("store_id"), F.date_add(F.lit(FIRST), F.col("d")).cast("timestamp").alias("transaction_timestamp")))
    odd = spark.createDataFrame([(None, dt.datetime(2025, 5, 1)), ("S1", None), ("S1", dt.datetime(2020, 1, 1))], "store_id string, transaction_timestamp timestamp")
    found = store_sales_breaks(sales.unionByName(odd), FIRST, LAST).orderBy("store_id", "break_date").collect()
    assert [r.store_id for r in found] == ["S1", "S2", "S2"]
    # The other stores' own changes move the common measure by a few percent.
    assert [r.level_ratio for r in found] == pytest.approx([0.5, 2.0, 0.5], rel=0.1)
    assert all(abs((r.break_date - FIRST).days - d) <= 3 for r, d in zip(found, (120, 100, 230)))


def test_no_sales(spark):
    none = spark.createDataFrame([], "store_id string, transaction_timestamp timestamp")
    assert store_sales_breaks(none, FIRST, LAST).count() == 0
