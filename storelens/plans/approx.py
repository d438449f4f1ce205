"""Approximate analyses: cheap estimates with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# HyperLogLog++ relative standard deviation: a 5% error bound is five of them.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_transactions_by_month(silver_transactions: DataFrame) -> DataFrame:
    """Estimated distinct transaction ids per sale month (HyperLogLog++, merged
    across partitions), with the exact row count."""
    month = F.date_format(F.to_date("transaction_timestamp"), "yyyy-MM").alias("year_month")
    return silver_transactions.groupBy(month).agg(
        F.approx_count_distinct("transaction_id", DISTINCT_RSD).cast("double").alias("distinct_transactions"),
        F.count(F.lit(1)).alias("rows"))


def approx_net_amount_quantiles(silver_transactions: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Estimated quantiles of line net amount per raw sales channel. Each
    estimate is an observed value whose rank is within n/10,000 of target."""
    q = F.percentile_approx(F.col("net_amount").cast("double"), list(quantiles), QUANTILE_ACCURACY)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (silver_transactions.groupBy("sales_channel")
            .agg(F.count("net_amount").alias("values"), q.alias("_q"))
            .select("sales_channel", "values", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def heavy_products_by_units(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all units sold, with their units.

    Sums per product are formed where the sales lie, and their total comes from
    the same sums, so the fact is read once and the figures are exact.
    """
    per_product = fact.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = per_product.agg(F.sum("units")).scalar()
    # A hair below the exact threshold so binary rounding never drops a boundary product.
    return (per_product.filter(F.col("units") >= total * F.lit(share * (1 - 1e-12)))
            .select("product_id", F.col("units").cast("double").alias("units_estimate")))
