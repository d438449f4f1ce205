"""Plan shape: no Python in the hot path, filters reach the scan, and the
attribution plan does not grow with the number of customers."""

from pyspark.sql import functions as F

from storelens import jobs, runtime
from storelens.operators.joins import match_opportunities
from tests.support import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_and_pushdown(spark):
    source = data_dir("sf0.001")
    for name in ["revenue_by_category_month", "sales_by_category", "sales_metric_cube", "customer_rfm"]:
        plan = _plan(getattr(jobs, name)(spark, source))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = _plan(jobs._silver(spark, source).transactions)
    assert "PushedFilters: [IsNotNull(transaction_id), IsNotNull(product_id), IsNotNull(store_id)]" in plan


def test_customers_are_attributed_only_where_needed(spark):
    source = data_dir("sf0.001")
    for name in ["sales_by_channel", "sales_kpis", "store_top_products", "top_products_by_units"]:
        plan = _plan(getattr(jobs, name)(spark, source))
        assert "ordinal" not in plan and "crm_accounts" not in plan
    assert "ordinal" in _plan(jobs.customer_rfm(spark, source))


def test_attribution_plan_independent_of_customer_count(spark):
    sizes = {len(_plan(jobs._star(spark, data_dir(scale)).fact_sales).splitlines()) for scale in ("sf0.001", "sf0.1")}
    assert len(sizes) == 1


def test_tasks_are_bounded_unless_the_session_says_otherwise(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5m")
    runtime.bound_task_size(session)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "5m"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"


def test_files_that_hold_many_rows_are_not_broadcast(spark, scratch):
    session = spark.newSession()
    names = session.range(600_000).select(F.concat(F.lit("Order "), F.col("id").cast("string")).alias("Name"))
    names.coalesce(1).write.option("compression", "gzip").parquet(f"{scratch}/opportunities")
    deals = session.read.parquet(f"{scratch}/opportunities").select("Name", *(F.lit("x").alias(c) for c in ("StageName", "OwnerId", "Amount", "AccountId")))
    sales = session.range(10).selectExpr("string(id) transaction_id", "'order ' || id opportunity_name")
    runtime.bound_task_size(session)
    assert "BroadcastHashJoin" not in _plan(match_opportunities(sales, deals))


def test_sales_are_not_sorted_to_find_their_deals(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    runtime.bound_task_size(session)
    deals = session.range(9).selectExpr("'order ' || id Name", "'x' StageName", "'x' OwnerId", "1 Amount", "'x' AccountId")
    sales = session.range(1000).selectExpr("string(id) transaction_id", "'order ' || id % 9 opportunity_name")
    matched = match_opportunities(sales, deals)
    assert len(matched.collect()) == 1000
    assert "ShuffledHashJoin" in _plan(matched).split("Initial Plan")[0]


def test_broadcasts_and_partitions_of_the_session_stay(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3000")
    runtime.bound_task_size(session)
    assert session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
    assert session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == "3000"
