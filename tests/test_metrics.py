"""Metrics defined by the caller, and bands of customers."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from storelens.functions.bands import band, even_limits
from storelens.operators.metrics import query_metrics
from storelens.plans import sales
from storelens.plans.star import Silver, Star
from storelens.sources.tables import read_sources
from tests.support import data_dir


@pytest.fixture(scope="module")
def star(spark):
    return Star(spark, Silver(read_sources(spark, data_dir("sf0.001"))))


def rows(df):
    return sorted(map(repr, df.collect()))


def test_own_definitions_equal_named_ones(star):
    own = query_metrics(star, [F.col("category").alias("product_category"), "sales_channel"],
                        [F.sum("net_amount").alias("revenue"), "average_order_value", F.count("*").alias("transaction_count")])
    assert rows(own) == rows(query_metrics(star, ["product_category", "sales_channel"], ["revenue", "average_order_value", "transaction_count"]))


def test_filter_by_attributes_of_any_table(star):
    by_year = {r.year: r.revenue for r in query_metrics(star, ["year"], ["revenue"]).collect()}
    assert query_metrics(star, [], ["revenue"], where=F.col("year") == 2025).first()[0] == by_year[2025]
    by_country = {r.billing_country: r.transaction_count for r in query_metrics(star, ["billing_country"], ["transaction_count"]).collect()}
    country = max(filter(None, by_country))
    assert query_metrics(star, [], ["transaction_count"], where=F.col("billing_country") == country).first()[0] == by_country[country]


def test_unused_tables_are_not_joined(star):
    tables = lambda df: {name for name in ("product_catalog", "crm_accounts") if any(name in file for file in df.inputFiles())}
    assert tables(query_metrics(star, [F.col("payment_mode")], [F.min("net_amount").alias("least")])) == set()
    assert tables(query_metrics(star, [F.col("brand")], ["revenue"])) == {"product_catalog"}
    with_customer = query_metrics(star, [F.col("customer_id")], [F.count("*").alias("n")])
    assert with_customer.agg(F.sum("n")).first()[0] == star.fact_sales.count()


def test_unknown_columns_are_refused(star):
    with pytest.raises(AnalysisException):
        query_metrics(star, [F.col("no_such_column")], ["revenue"])
    with pytest.raises(ValueError):
        query_metrics(star, ["no_such_name"], ["revenue"])


def test_bands(spark):
    df = spark.createDataFrame([(None,), (-1,), (10,), (11,), (20,), (21,)], "v int")
    assert [r[0] for r in df.select(band("v", [10, 20])).collect()] == ["Unknown", "Up to 10", "Up to 10", "Up to 20", "Up to 20", "Over 20"]
    for limits in ([], [2, 1], [1, 1]):
        with pytest.raises(ValueError):
            band("v", limits)


def test_even_bands_hold_equal_shares(spark, star):
    df = spark.range(10_007).select((F.col("id") * F.col("id")).alias("v"))
    limits = even_limits(df, "v", 5)
    assert len(limits) == 4
    sizes = [r["count"] for r in df.groupBy(band("v", limits)).count().collect()]
    assert max(sizes) - min(sizes) <= 0.004 * 10_007
    assert even_limits(df.where("false"), "v", 5) == []
    found = sales.sales_by_customer_size(star, headcount_limits=[100], even_bands=3)
    assert found.agg(F.sum("transaction_count")).first()[0] == query_metrics(star, [], ["transaction_count"]).first()[0]
