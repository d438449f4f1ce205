"""Estimates stay within their stated error bounds."""

from pyspark.sql import functions as F

from storelens import jobs
from storelens.operators.metrics import sales_metrics, star_rows
from storelens.plans.sales import CUBE_DIMENSIONS, transaction_value_cube
from storelens.plans.star import Silver
from storelens.sources.tables import read_sources
from tests.support import data_dir


def test_distinct_and_quantiles_within_bounds(spark):
    source = data_dir("sf0.01")
    est = {r.year_month: r.distinct_transactions for r in jobs.approx_distinct_transactions_by_month(spark, source).collect()}
    sales = Silver(read_sources(spark, source)).transactions
    exact = sales.groupBy(F.date_format(F.to_date("transaction_timestamp"), "yyyy-MM").alias("m")) \
        .agg(F.count_distinct("transaction_id").alias("n")).collect()
    for r in exact:
        assert abs(est[r.m] - r.n) <= 0.05 * r.n
    q = {r.sales_channel: r for r in jobs.approx_net_amount_quantiles(spark, source).collect()}
    for channel, row in q.items():
        cond = F.col("sales_channel").isNull() if channel is None else F.col("sales_channel") == channel
        vals = sorted(float(r[0]) for r in sales.filter(cond & F.col("net_amount").isNotNull()).select("net_amount").collect())
        n = len(vals)
        assert row["values"] == n
        for p, est_value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est_value]
            assert ranks and min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1


def test_heavy_products_cover_threshold(spark):
    source = data_dir("sf0.01")
    got = {r.product_id: r.units_estimate for r in jobs.approx_top_products_by_units(spark, source).collect()}
    fact = jobs._star(spark, source).fact_sales
    total = fact.agg(F.sum("quantity")).first()[0]
    for r in fact.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect():
        if r.u is not None and r.u >= 0.01 * total:
            assert abs(got[r.product_id] - r.u) <= 0.001 * total
        elif r.product_id in got:
            assert r.u >= 0.005 * total


def test_transaction_values_at_every_level(spark):
    star = jobs._star(spark, data_dir("sf0.01"))
    found = transaction_value_cube(star)
    assert found.select("rollup_mask").distinct().count() == 32
    found = found.persist()
    # Repeated product versions multiply sales at every level alike.
    rows = star_rows(star, CUBE_DIMENSIONS, ["transaction_id", "net_amount"]).persist()
    for i, dims in {31: [], 15: ["product_category"], 30: ["year_month"], 25: ["sales_channel", "payment_mode"]}.items():
        exact = {tuple(r[d] for d in dims): r for r in sales_metrics(rows, dims, ["revenue", "average_transaction_value"]).collect()}
        level = {tuple(r[d] for d in dims): r for r in found.where(F.col("rollup_mask") == i).collect()}
        assert level.keys() == exact.keys()
        for group, row in exact.items():
            assert level[group].revenue == row.revenue
            assert row.revenue is None or abs(level[group].average_transaction_value / row.average_transaction_value - 1) < 0.04
    found.unpersist()
    rows.unpersist()
