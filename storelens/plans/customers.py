"""Customer analyses: top customers, RFM, cohorts and parent roll-ups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from storelens.operators import ranking
from storelens.operators.hierarchy import resolve_tops


def top_customers_by_revenue(star, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest net revenue, with their names."""
    per_customer = (star.fact_sales.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(
                        F.sum("net_amount").alias("revenue"),
                        F.count(F.lit(1)).alias("transaction_count"),
                        F.count_distinct("transaction_id").alias("distinct_transactions")))
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()]
    best = ranking.top_k_per_group(ranking.top_k(per_customer, order, k), [], order, k)
    names = star.dim_customer.groupBy("customer_id").agg(F.min("customer_name").alias("customer_name"))
    return (best.join(names, "customer_id", "left")
            .select("position", "customer_id", "customer_name", "revenue",
                    "transaction_count", "distinct_transactions"))


def customer_rfm(star, as_of=None) -> DataFrame:
    """Recency, frequency and monetary value per customer as of ``as_of``."""
    as_of = as_of or star.as_of
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return (star.fact_sales.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_purchase_date"),
        F.count_distinct("transaction_id").alias("frequency"),
        F.sum("net_amount").alias("monetary"))
        .select("customer_id", "last_purchase_date",
                F.datediff(F.lit(as_of), F.col("last_purchase_date")).alias("recency_days"),
                "frequency", "monetary"))


def customer_cohort_revenue(star) -> DataFrame:
    """Revenue and active customers by first-purchase month and months since.

    Sales are summed by customer and month first; a customer's first month is
    then found over those few rows."""
    sales = star.fact_sales.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    monthly = sales.groupBy("customer_id", F.trunc("transaction_date", "month").alias("month")).agg(F.sum("net_amount").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    months = F.months_between("month", "cohort_month").cast("int")
    return (monthly.withColumn("cohort_month", first).groupBy("cohort_month", months.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("decimal(34,2)").alias("revenue")))


def account_parents(accounts: DataFrame) -> DataFrame:
    """``(node, parent)`` per silver account id: the smallest ParentId among
    its rows, kept only when that parent is itself an account id."""
    nodes = accounts.groupBy(F.col("Id").alias("node")).agg(F.min("ParentId").alias("parent"))
    known = nodes.select(F.col("node").alias("_known"))
    return (nodes.join(known, nodes["parent"] == known["_known"], "left")
            .select("node", F.when(F.col("_known").isNotNull(), F.col("parent")).alias("parent")))


def account_parent_rollup(star, accounts: DataFrame) -> DataFrame:
    """Net revenue rolled up from customers to their ultimate parent account.

    Customers that are not account ids roll up to themselves. Sales are summed
    per customer before meeting the hierarchy, so the join handles one row per
    customer."""
    tops = resolve_tops(account_parents(accounts))
    per_customer = (star.fact_sales.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.sum("net_amount").alias("revenue")))
    joined = per_customer.join(tops, per_customer["customer_id"] == tops["node"], "left")
    return (joined.groupBy(F.coalesce(F.col("top"), F.col("customer_id")).alias("ultimate_parent_id")).agg(
        F.count(F.lit(1)).alias("member_customers"),
        F.sum("revenue").cast("decimal(34,2)").alias("revenue"),
        F.max(F.coalesce(F.col("depth"), F.lit(0))).cast("int").alias("depth")))
