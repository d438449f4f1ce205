"""How prices, stock and deals move over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from storelens.functions.text import code
from storelens.operators import cleaning
from storelens.plans.silver import OPPORTUNITY_FLOOR_COLUMNS


def price_realisation(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Sold against list amount per category and month, at the list price that was
    valid at the moment of each sale.

    Sales and price versions of a product are merged in time order and the last
    version is carried forward, month by month: each month of a product is a group
    of its own, opened by the version with which the months before it closed. So
    not even the most popular product's history gathers in one task.
    """
    month = F.trunc("at", "month").alias("month")
    sales = (transactions.filter(F.col("transaction_timestamp").isNotNull() & F.col("gross_amount").isNotNull())
             .groupBy(code("product_id").alias("product"), F.col("transaction_timestamp").alias("at"))
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("gross_amount").alias("sold"), F.sum("quantity").alias("units")))
    version = F.max(F.struct("unit_price", "category")).alias("version")
    versions = products.groupBy(code("product_id").alias("product"), F.col("updated_at").alias("at")).agg(version)
    merged = versions.unionByName(sales, allowMissingColumns=True).withColumn("month", month)
    # One row for each product and month, so these windows hold few rows.
    closing = merged.groupBy("product", "month").agg(F.max_by("version", F.when(F.col("version").isNotNull(), F.col("at"))).alias("closing"))
    earlier = Window.partitionBy("product").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = closing.select("product", "month", F.last("closing", ignorenulls=True).over(earlier).alias("opening"))
    # At one instant the version comes before the sale.
    order = Window.partitionBy("product", "month").orderBy("at", F.col("version").isNull())
    valid = (merged.withColumn("version", F.last("version", ignorenulls=True).over(order)).filter(F.col("rows").isNotNull())
             .join(opening, (merged["product"].eqNullSafe(opening["product"])) & (merged["month"].eqNullSafe(opening["month"])), "left")
             .select("at", "rows", "sold", "units", F.coalesce("version", "opening").alias("version")))
    summed = valid.groupBy(F.col("version.category").alias("category"), F.date_format("at", "yyyy-MM").alias("year_month")).agg(
        F.sum("rows").alias("transaction_rows"), F.sum("sold").cast("decimal(33,2)").alias("sold_amount"),
        F.sum(F.col("units") * F.col("version.unit_price")).cast("decimal(33,2)").alias("list_amount"))
    return summed.withColumn("realisation", F.try_divide(F.col("sold_amount").cast("double"), F.col("list_amount").cast("double")))


def opportunity_stage_moves(feed: DataFrame) -> DataFrame:
    """Moves between the stages of consecutive versions of each opportunity."""
    kept = feed.filter((F.col("change_type") != "delete") & ~F.coalesce("IsDeleted", F.lit(False)))
    cleaned = cleaning.floor_at_zero(cleaning.normalize_text(cleaning.normalize_codes(kept, ["Id"]), ["StageName"]), ["Amount"])
    latest = F.max(F.struct("LastModifiedDate", "StageName", "Amount")).alias("v")
    versions = (cleaned.filter(F.col("Id").isNotNull() & F.col("StageName").isNotNull())
                .groupBy("Id", "commit_version").agg(latest))
    in_order = Window.partitionBy("Id").orderBy("commit_version")
    moves = versions.withColumn("before", F.lag("v").over(in_order)).filter(F.col("before.StageName") != F.col("v.StageName"))
    seconds = lambda c: F.unix_micros(c) / 1e6
    pairs = moves.groupBy(F.col("before.StageName").alias("from_stage"), F.col("v.StageName").alias("to_stage")).agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("Id").alias("opportunities"),
        F.sum("v.Amount").cast("decimal(28,2)").alias("moved_amount"),
        F.avg((seconds("v.LastModifiedDate") - seconds("before.LastModifiedDate")) / 86_400).alias("average_days"))
    leaving = F.sum("moves").over(Window.partitionBy("from_stage"))
    return pairs.select("from_stage", "to_stage", "moves", "opportunities", "moved_amount",
                        (F.col("moves") / leaving).alias("exit_share"), "average_days")


def stock_movement_check(inventory: DataFrame, transactions: DataFrame) -> DataFrame:
    """Stock changes between consecutive counts, less the sales in between.

    Counts and sales of a product in a store are merged in time order; the
    running total of units sold at two counts tells what was sold from one to
    the next."""
    keys = ["product_id", "store_id"]
    counts = (inventory.filter(F.col("last_stock_update").isNotNull()).groupBy(*keys, F.col("last_stock_update").alias("at"))
              .agg(F.max(F.struct("inventory_id", "stock_quantity"))["stock_quantity"].alias("counted"), F.lit(True).alias("is_count")))
    sales = (transactions.filter(F.col("transaction_timestamp").isNotNull())
             .groupBy(*(code(k).alias(k) for k in keys), F.col("transaction_timestamp").alias("at")).agg(F.sum("quantity").alias("units")))
    # Sales at the very time of a count belong before it.
    order = Window.partitionBy(*keys).orderBy("at", F.coalesce("is_count", F.lit(False)))
    sold = F.sum(F.coalesce("units", F.lit(0))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    at_counts = counts.unionByName(sales, allowMissingColumns=True).withColumn("sold", sold).filter("is_count")
    following = Window.partitionBy(*keys).orderBy("at")
    before = lambda c: F.lag(c).over(following)
    return (at_counts.select(*keys, F.col("at").alias("counted_at"), before("at").alias("previous_counted_at"),
                             before("counted").alias("previous_quantity"), F.col("counted").alias("counted_quantity"),
                             (F.col("sold") - before("sold")).alias("units_sold"))
            .filter(F.col("previous_counted_at").isNotNull())
            .withColumn("unexplained_change", (F.col("counted_quantity") - F.col("previous_quantity") + F.col("units_sold")).cast("long")))


def store_demand_forecast(transactions: DataFrame, first_day: dt.date, days: int = 30, level_days: int = 56,
                          season_days: int = 364) -> DataFrame:
    """Forecast daily units per store from ``first_day`` on, beside what was sold.

    A store's level is its mean over the last ``level_days``. Weekdays scale it by
    the pattern that all stores share over ``season_days``, which is steadier than
    any single store's. Nothing from ``first_day`` on enters the forecast.
    """
    daily = (transactions.select(code("store_id").alias("store_id"), F.to_date("transaction_timestamp").alias("sale_date"), "quantity")
             .filter(F.col("sale_date").isNotNull()).groupBy("store_id", "sale_date").agg(F.sum("quantity").alias("units")))
    start = F.lit(first_day)
    past = daily.filter(F.col("sale_date") < start)
    recent = F.when(F.col("sale_date") >= F.date_sub(start, level_days), F.col("units"))
    stores = (past.filter(F.col("sale_date") >= F.add_months(start, -12)).groupBy("store_id")
              .agg((F.coalesce(F.sum(recent), F.lit(0)) / level_days).alias("level")))
    # Every weekday occurs equally often in whole weeks.
    pattern = (past.filter(F.col("sale_date") >= F.date_sub(start, season_days)).groupBy(F.weekday("sale_date").alias("weekday"))
               .agg(F.sum("units").alias("units")).withColumn("factor", 7 * F.col("units") / F.sum("units").over(Window.partitionBy()))
               .select("weekday", "factor"))
    ahead = transactions.sparkSession.range(days).select(F.date_add(start, F.col("id").cast("int")).alias("sale_date"))
    ahead = ahead.join(F.broadcast(pattern), F.weekday("sale_date") == F.col("weekday"), "left")  # at most seven rows
    calendar = stores.withColumn("sale_date", F.explode(F.sequence(start, F.date_add(start, days - 1))))
    return (calendar.join(F.broadcast(ahead), "sale_date").join(daily, ["store_id", "sale_date"], "left")
            .select("store_id", "sale_date", F.greatest(F.col("level") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0)).cast("double").alias("forecast_units"),
                    F.coalesce("units", F.lit(0)).cast("long").alias("actual_units")))
