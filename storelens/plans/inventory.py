"""Inventory analyses over the inventory fact and the product dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from storelens.operators import joins

ITEM_COLUMNS = ["inventory_id", "product_id", "store_id", "stock_quantity", "reorder_level",
                "product_name", "category"]


def _with_product_names(star, rows: DataFrame) -> DataFrame:
    return joins.join_products(rows, star.dim_product, ["product_name", "category"])


def low_stock_items(star) -> DataFrame:
    """Inventory rows flagged low on stock, with product names (every product
    version repeats the row)."""
    rows = star.fact_inventory.filter(F.col("is_low_stock"))
    return _with_product_names(star, rows).select(ITEM_COLUMNS)


def out_of_stock_items(star) -> DataFrame:
    """Inventory rows with no stock left (negative counts were floored to 0)."""
    rows = star.fact_inventory.filter(F.col("stock_quantity") == 0)
    return _with_product_names(star, rows).select(ITEM_COLUMNS)


def stock_at_risk(star) -> DataFrame:
    """Rows at or below their reorder level, with the shortfall."""
    rows = star.fact_inventory.filter(F.col("stock_quantity") <= F.col("reorder_level"))
    return (_with_product_names(star, rows)
            .select(*ITEM_COLUMNS, (F.col("reorder_level") - F.col("stock_quantity")).alias("shortfall")))


POSITION_COLUMNS = ["inventory_id", "stock_quantity", "reorder_level", "is_low_stock", "last_stock_update"]


def current_inventory_position(star) -> DataFrame:
    """Latest stock count per product and store: the row with the latest
    ``last_stock_update`` (NULL oldest), then the greatest inventory id, then
    the greatest count. A ``max`` over a struct, aggregated partially before
    the shuffle."""
    latest = F.max(F.struct("last_stock_update", "inventory_id", "stock_quantity",
                            "reorder_level", "is_low_stock"))
    return (star.fact_inventory.groupBy("product_id", "store_id").agg(latest.alias("_r"))
            .select("product_id", "store_id", *[F.col(f"_r.{c}").alias(c) for c in POSITION_COLUMNS]))


def stock_cover_days(star, as_of=None, days: int = 30) -> DataFrame:
    """Days of stock left per current position at the last ``days`` days'
    sales rate (units matched on raw fact keys)."""
    as_of = as_of or star.as_of
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    window = (F.col("transaction_date") > F.lit(as_of - dt.timedelta(days=days))) & (
        F.col("transaction_date") <= F.lit(as_of))
    recent = (star.sales.filter(window).groupBy("product_id", "store_id")
              .agg(F.sum("quantity").alias("units")))
    positions = current_inventory_position(star)
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    return (positions.join(recent, ["product_id", "store_id"], "left")
            .select("product_id", "store_id", "stock_quantity", units.alias("units_30d"))
            .withColumn("cover_days", F.when(
                F.col("units_30d") > 0,
                F.col("stock_quantity").cast("double") / (F.col("units_30d").cast("double") / F.lit(float(days))))))


def stock_transfer_plan(positions: DataFrame) -> DataFrame:
    """Transfers that lift each product's short stores back to their reorder level.

    A product's surpluses are laid end to end in store order, and so are its
    shortages. Each stretch between two neighbouring ends, of either kind, is
    one transfer, from the store whose surplus covers it to the one whose
    shortage does. So units beyond the smaller total stay where they are, and
    there are fewer transfers than stores taking part. A product has one row
    for each store.
    """
    gap = F.col("stock_quantity").cast("long") - F.col("reorder_level")
    stores = positions.select("product_id", "store_id", gap.alias("gap")).where("gap <> 0").withColumn("gives", F.col("gap") > 0)
    laid = Window.partitionBy("product_id", "gives").orderBy("store_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = stores.withColumn("end", F.sum(F.abs("gap")).over(laid))
    from_the_end = Window.partitionBy("product_id").orderBy(F.desc("end"), "gives")
    covering = lambda gives: F.last(F.when(F.col("gives") == gives, F.struct("store_id")), ignorenulls=True).over(
        from_the_end.rowsBetween(Window.unboundedPreceding, 0))
    return (ends.select("product_id", covering(True).alias("giver"), covering(False).alias("taker"),
                        (F.col("end") - F.lead("end", 1, 0).over(from_the_end)).alias("units"))
            .where("units > 0 AND giver IS NOT NULL AND taker IS NOT NULL")
            .select("product_id", F.col("giver.store_id").alias("from_store_id"), F.col("taker.store_id").alias("to_store_id"), "units"))
