"""Standard sales analyses over the star.

Every function takes a :class:`storelens.plans.star.Star` and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from storelens.functions.bands import band, even_limits
from storelens.functions.money import usd_text
from storelens.operators import ranking
from storelens.operators.metrics import ALL_MEASURES, query_metrics, ratio, sales_metrics, star_rows

TREND_GRAINS = {
    "day": ["date"],
    "week": ["week_start"],
    "month": ["year_month"],
    "quarter": ["year", "quarter"],
    "year": ["year"],
}


def _as_date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def sales_kpis(star) -> DataFrame:
    """Headline metrics over the whole fact: one row, also when it is empty."""
    return query_metrics(star, [])


def formatted_kpis(star) -> DataFrame:
    """Revenue, total discount and average order value as US-dollar text.

    The average is divided in decimal arithmetic so the half-up rounding to
    cents sees the exact quotient rather than a binary double.
    """
    totals = sales_metrics(star.sales, [], ["revenue", "total_discount", "transaction_count"])
    aov = F.try_divide(F.col("revenue").cast("decimal(24,2)"), F.col("transaction_count").cast("decimal(13,0)"))
    return totals.select(
        usd_text("revenue").alias("revenue_usd"),
        usd_text("total_discount").alias("total_discount_usd"),
        usd_text(aov).alias("average_order_value_usd"),
    )


def sales_by(star, *dims: str) -> DataFrame:
    """All sales metrics per combination of ``dims``."""
    return query_metrics(star, list(dims))


def sales_by_customer_size(star, revenue_limits=None, headcount_limits=None, even_bands: int | None = None) -> DataFrame:
    """All metrics by customer revenue band and headcount band.

    Limits default to those of enterprise customers. With ``even_bands``, limits
    not given are drawn from the customers, so that bands hold nearly as many each."""
    if not (revenue_limits or headcount_limits or even_bands):
        return sales_by(star, "revenue_band", "headcount_band")
    drawn = lambda column, standard: even_limits(star.dim_customer, column, even_bands) or [0] if even_bands else [standard]
    return query_metrics(star, [
        band("annual_revenue", revenue_limits or drawn("annual_revenue", 1_000_000)).alias("revenue_band"),
        band("number_of_employees", headcount_limits or drawn("number_of_employees", 500)).alias("headcount_band")])


def own_metrics_report(star, country: str = "India", headcount_limits=(50, 250, 1000)) -> DataFrame:
    """How brands sell to customers of each size in one country, returns apart:
    a report made of definitions that no other analysis has."""
    returned = F.sum(F.when(F.col("quantity") < 0, -F.col("quantity")))
    return query_metrics(
        star, [F.col("brand"), band("number_of_employees", headcount_limits).alias("headcount_band")],
        ["revenue", F.coalesce(returned, F.lit(0)).alias("returned_units"),
         F.try_divide(F.sum("net_amount").cast("double"), F.sum("quantity").cast("double")).alias("revenue_per_unit")],
        where=F.col("billing_country") == country)


def revenue_by_category_month(star) -> DataFrame:
    """Net revenue by product category and calendar month."""
    return query_metrics(star, ["product_category", "year_month"], ["revenue"])


def sales_trend(star, grain: str) -> DataFrame:
    """All sales metrics per day, week (from Monday), month, quarter or year of
    the calendar; sales without a calendar date form one NULL period."""
    return query_metrics(star, TREND_GRAINS[grain])


def sales_by_hour(star) -> DataFrame:
    """Time-of-day pattern: all metrics per UTC hour of the sale timestamp."""
    return query_metrics(star, ["hour"]).withColumn("hour", F.col("hour").cast("int"))


def recent_sales(star, as_of=None, days: int = 30) -> DataFrame:
    """All metrics over ``as_of - days < transaction_date <= as_of``."""
    as_of = _as_date(as_of or star.as_of)
    window = (F.col("transaction_date") > F.lit(as_of - dt.timedelta(days=days))) & (
        F.col("transaction_date") <= F.lit(as_of))
    return query_metrics(star, [], where=window)


def year_over_year(star, measure: str = "revenue") -> DataFrame:
    """Each calendar year's revenue against the year before."""
    yearly = query_metrics(star, ["year"], [measure]).filter(F.col("year").isNotNull())
    with_prior = ranking.prior_period(yearly, "year", measure, f"prior_year_{measure}")
    prior = f"prior_year_{measure}"
    return with_prior.select(
        "year", measure, prior,
        (F.col(measure) - F.col(prior)).alias(f"{measure}_change"),
        F.try_divide((F.col(measure) - F.col(prior)).cast("double"), F.col(prior).cast("double")).alias("growth_rate"),
    )


def running_month_to_date(star) -> DataFrame:
    """Daily revenue with the running month-to-date total, for dates that
    have sales and a calendar row."""
    daily = (query_metrics(star, ["date", "year_month"], ["revenue"])
             .filter(F.col("date").isNotNull()))
    w = Window.partitionBy("year_month").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "date", F.col("revenue").alias("daily_revenue"),
        F.sum("revenue").over(w).alias("month_to_date_revenue"))


def category_share_monthly(star) -> DataFrame:
    """Each product category's share of its month's net revenue."""
    per = query_metrics(star, ["year_month", "product_category"], ["revenue"])
    month = Window.partitionBy("year_month")
    return (per.withColumn("month_revenue", F.sum("revenue").over(month))
            .select("year_month", "product_category", "revenue", "month_revenue",
                    F.try_divide(F.col("revenue").cast("double"), F.col("month_revenue").cast("double")).alias("share")))


def channel_payment_mix(star) -> DataFrame:
    """All metrics per (sales channel, payment mode) with each pair's share of
    total revenue. The total is a window over the grouped pairs, a handful of
    rows, rather than a second pass over the fact."""
    per = query_metrics(star, ["sales_channel", "payment_mode"])
    total = F.sum("revenue").over(Window.partitionBy())
    share = F.try_divide(F.col("revenue").cast("double"), total.cast("double"))
    return per.select("sales_channel", "payment_mode", share.alias("revenue_share"), *ALL_MEASURES)


def attribution_coverage(star) -> DataFrame:
    """Per calendar month: sales rows, how many matched a CRM opportunity, and
    the revenue of matched and unmatched rows."""
    matched = F.col("opportunity_name_sf").isNotNull()
    rows = star_rows(star, ["year_month"], ["opportunity_name_sf", "net_amount"])
    return (rows.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(matched, F.lit(1))).alias("matched_rows"),
        F.sum(F.when(matched, F.col("net_amount"))).alias("matched_revenue"),
        F.sum(F.when(~matched, F.col("net_amount"))).alias("unmatched_revenue"))
        .withColumn("matched_share", F.col("matched_rows").cast("double") / F.col("rows").cast("double")))


CUBE_DIMENSIONS = ["product_category", "customer_type", "sales_channel", "payment_mode", "year_month"]


def sales_metric_cube(star) -> DataFrame:
    """Revenue, units and rows for all 32 subsets of the five metric
    dimensions. ``rollup_mask`` flags the dimensions rolled up (16 product
    category ... 1 year month; 31 is the grand total).

    The fact is aggregated to full detail first and the cube runs over those
    detail rows, so the 32-fold expansion touches aggregates, not sales.
    """
    detail = query_metrics(star, CUBE_DIMENSIONS, ["revenue", "units_sold", "transaction_count"])
    return (detail.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rollup_mask"),
        F.sum("revenue").cast("decimal(34,2)").alias("revenue"),
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        F.sum("transaction_count").cast("bigint").alias("transaction_count")))


SKETCH_LOG_SIZE = 14
"""Binary logarithm of a sketch's registers: estimates have a standard error of 0.8 %."""


def transaction_value_cube(star) -> DataFrame:
    """Average transaction value for all 32 subsets of the five metric dimensions,
    from one pass over the sales.

    Distinct transactions cannot be added up from finer groups. Each group of the
    full detail therefore keeps a sketch of its transaction ids, and coarser groups
    merge the sketches of finer ones.
    """
    sketch = F.hll_sketch_agg("transaction_id", SKETCH_LOG_SIZE).alias("sketch")
    detail = query_metrics(star, CUBE_DIMENSIONS, ["revenue", sketch])
    merged = detail.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rollup_mask"), F.sum("revenue").cast("decimal(34,2)").alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_transactions"))
    return merged.withColumn("average_transaction_value", ratio("revenue", "distinct_transactions"))


def _latest_product_names(star) -> DataFrame:
    """Per product id, name and category of its latest version (ties: the
    greatest name)."""
    latest = F.max(F.struct("updated_at", "product_name", "category"))
    return (star.dim_product.groupBy("product_id").agg(latest.alias("_v"))
            .select("product_id", F.col("_v.product_name").alias("product_name"),
                    F.col("_v.category").alias("category")))


def top_products(star, by: str = "units_sold", k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by ``units_sold`` or ``revenue``, with
    the shared rank, name and category."""
    per_product = star.sales.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"), F.sum("net_amount").alias("revenue"))
    best = ranking.top_k(per_product, [F.col(by).desc_nulls_last(), F.col("product_id").asc()], k)
    ranked = ranking.rank_by(best, by)
    return (ranked.join(_latest_product_names(star), "product_id", "left")
            .select("rank", "product_id", "product_name", "category", "units_sold", "revenue"))


def store_top_products(star, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue products of each store (raw store ids)."""
    per_pair = star.sales.groupBy("store_id", "product_id").agg(
        F.sum("net_amount").alias("revenue"), F.sum("quantity").alias("units_sold"))
    top = ranking.top_k_per_group(per_pair, ["store_id"],
                                  [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()], k)
    return top.select("store_id", "position", "product_id", "revenue", "units_sold")


def store_performance(star, stores: DataFrame | None = None) -> DataFrame:
    """All metrics per raw store id, with store attributes when a store
    dimension keyed by ``store_id`` is supplied."""
    per_store = query_metrics(star, ["store_id"])
    return per_store if stores is None else per_store.join(stores, "store_id", "left")
