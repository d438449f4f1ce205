"""Runnable jobs: each takes a session and the folder holding the five raw
source tables (``<source_dir>/<table>.parquet``) and returns a DataFrame.

The analysis jobs build silver and gold lazily from the raw snapshots; a
production deployment points :class:`storelens.plans.star.Star` at the stored
gold tables instead. Jobs that maintain tables (silver streams, the sales
fact, change-feed merges, streaming aggregates) write under a fresh folder in
the cluster's shared ``spark.checkpoint.dir`` and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from storelens import runtime
from storelens.operators.changefeed import current_state
from storelens.plans import approx, crm, customers, deals, inventory, movements, quality, restatement, sales
from storelens.plans.star import REPORTING_DATE, Silver, Star
from storelens.sources.tables import SOURCE_TABLES, read_sources, source_path


def _silver(spark: SparkSession, source_dir: str) -> Silver:
    runtime.use_reporting_time_zone(spark)
    runtime.bound_task_size(spark)
    return Silver(read_sources(spark, source_dir), REPORTING_DATE)


def _star(spark: SparkSession, source_dir: str) -> Star:
    return Star(spark, _silver(spark, source_dir))


# Headline metrics --------------------------------------------------------

def sales_kpis(spark, source_dir) -> DataFrame:
    """Headline sales metrics over the whole sales fact."""
    return sales.sales_kpis(_star(spark, source_dir))


def formatted_kpis(spark, source_dir) -> DataFrame:
    """Revenue, discount and average order value as US-dollar text."""
    return sales.formatted_kpis(_star(spark, source_dir))


def revenue_by_category_month(spark, source_dir) -> DataFrame:
    """Net revenue by product category and calendar month."""
    return sales.revenue_by_category_month(_star(spark, source_dir))


def sales_metric_cube(spark, source_dir) -> DataFrame:
    """Revenue, units and rows for every subset of the five metric dimensions."""
    return sales.sales_metric_cube(_star(spark, source_dir))


# Sales by one dimension --------------------------------------------------

def transaction_value_cube(spark, source_dir) -> DataFrame:
    """Estimated average transaction value for every subset of the metric dimensions."""
    return sales.transaction_value_cube(_star(spark, source_dir))


def sales_by_category(spark, source_dir) -> DataFrame:
    return sales.sales_by(_star(spark, source_dir), "product_category")


def sales_by_customer_type(spark, source_dir) -> DataFrame:
    return sales.sales_by(_star(spark, source_dir), "customer_type")


def sales_by_channel(spark, source_dir) -> DataFrame:
    return sales.sales_by(_star(spark, source_dir), "sales_channel")


def sales_by_payment_mode(spark, source_dir) -> DataFrame:
    return sales.sales_by(_star(spark, source_dir), "payment_mode")


def sales_by_year_month(spark, source_dir) -> DataFrame:
    return sales.sales_by(_star(spark, source_dir), "year_month")


def sales_by_geography(spark, source_dir) -> DataFrame:
    return sales.sales_by(_star(spark, source_dir), "billing_country", "billing_state")


def sales_by_industry(spark, source_dir) -> DataFrame:
    return sales.sales_by(_star(spark, source_dir), "industry")


def sales_by_customer_size(spark, source_dir) -> DataFrame:
    return sales.sales_by_customer_size(_star(spark, source_dir))


def own_metrics_report(spark, source_dir) -> DataFrame:
    """Revenue, returns and revenue per unit by brand and customer size in India."""
    return sales.own_metrics_report(_star(spark, source_dir))


def store_performance(spark, source_dir) -> DataFrame:
    return sales.store_performance(_star(spark, source_dir))


def channel_payment_mix(spark, source_dir) -> DataFrame:
    return sales.channel_payment_mix(_star(spark, source_dir))


def weekday_weekend_sales(spark, source_dir) -> DataFrame:
    return sales.sales_by(_star(spark, source_dir), "is_weekend")


def sales_by_hour(spark, source_dir) -> DataFrame:
    return sales.sales_by_hour(_star(spark, source_dir))


# Time trends -------------------------------------------------------------

def sales_trend_daily(spark, source_dir) -> DataFrame:
    return sales.sales_trend(_star(spark, source_dir), "day")


def sales_trend_weekly(spark, source_dir) -> DataFrame:
    return sales.sales_trend(_star(spark, source_dir), "week")


def sales_trend_quarterly(spark, source_dir) -> DataFrame:
    return sales.sales_trend(_star(spark, source_dir), "quarter")


def sales_trend_yearly(spark, source_dir) -> DataFrame:
    return sales.sales_trend(_star(spark, source_dir), "year")


def recent_sales_30d(spark, source_dir) -> DataFrame:
    return sales.recent_sales(_star(spark, source_dir), REPORTING_DATE, 30)


def year_over_year_revenue(spark, source_dir) -> DataFrame:
    return sales.year_over_year(_star(spark, source_dir), "revenue")


def running_revenue_month_to_date(spark, source_dir) -> DataFrame:
    return sales.running_month_to_date(_star(spark, source_dir))


def category_share_monthly(spark, source_dir) -> DataFrame:
    return sales.category_share_monthly(_star(spark, source_dir))


def attribution_coverage(spark, source_dir) -> DataFrame:
    return sales.attribution_coverage(_star(spark, source_dir))


# Products, stores and customers -----------------------------------------

def top_products_by_units(spark, source_dir) -> DataFrame:
    return sales.top_products(_star(spark, source_dir), "units_sold", 10)


def top_products_by_revenue(spark, source_dir) -> DataFrame:
    return sales.top_products(_star(spark, source_dir), "revenue", 10)


def store_top_products(spark, source_dir) -> DataFrame:
    return sales.store_top_products(_star(spark, source_dir), 5)


def top_customers_by_revenue(spark, source_dir) -> DataFrame:
    return customers.top_customers_by_revenue(_star(spark, source_dir), 10)


def customer_rfm(spark, source_dir) -> DataFrame:
    return customers.customer_rfm(_star(spark, source_dir), REPORTING_DATE)


def customer_cohort_revenue(spark, source_dir) -> DataFrame:
    return customers.customer_cohort_revenue(_star(spark, source_dir))


def account_parent_rollup(spark, source_dir) -> DataFrame:
    star = _star(spark, source_dir)
    return customers.account_parent_rollup(star, star.silver.accounts)


def star_key_audit(spark, source_dir) -> DataFrame:
    """Which fact rows lose their dimension row, or are multiplied by repeated keys."""
    return quality.star_key_audit(_star(spark, source_dir))


# CRM -----------------------------------------------------------------------

def stage_conversion(spark, source_dir) -> DataFrame:
    return crm.stage_conversion(_star(spark, source_dir))


def sales_team_performance(spark, source_dir) -> DataFrame:
    return crm.sales_team_performance(_star(spark, source_dir))


def overdue_opportunities_by_owner(spark, source_dir) -> DataFrame:
    return crm.overdue_opportunities_by_owner(_silver(spark, source_dir).opportunities)


def deal_size_mix(spark, source_dir) -> DataFrame:
    return crm.deal_size_mix(_silver(spark, source_dir).opportunities)


def opportunity_name_fanout(spark, source_dir) -> DataFrame:
    s = _silver(spark, source_dir)
    return crm.opportunity_name_fanout(s.transactions, s.opportunities)


def deal_closing_times(spark, source_dir) -> DataFrame:
    """Share of deals closed and won by each age, open deals counted as unfinished."""
    feed = _silver(spark, source_dir).sources.opportunities
    current = current_state(feed, "Id", ["Id", "Amount", "IsClosed", "IsWon", "CloseDate", "CreatedDate"])
    return deals.closing_times(current, REPORTING_DATE)


# Inventory -----------------------------------------------------------------

def low_stock_items(spark, source_dir) -> DataFrame:
    return inventory.low_stock_items(_star(spark, source_dir))


def out_of_stock_items(spark, source_dir) -> DataFrame:
    return inventory.out_of_stock_items(_star(spark, source_dir))


def stock_at_risk(spark, source_dir) -> DataFrame:
    return inventory.stock_at_risk(_star(spark, source_dir))


def current_inventory_position(spark, source_dir) -> DataFrame:
    return inventory.current_inventory_position(_star(spark, source_dir))


def stock_cover_days(spark, source_dir) -> DataFrame:
    return inventory.stock_cover_days(_star(spark, source_dir), REPORTING_DATE, 30)


def stock_transfer_plan(spark, source_dir) -> DataFrame:
    """Transfers between stores that lift products back to their reorder level."""
    return inventory.stock_transfer_plan(inventory.current_inventory_position(_star(spark, source_dir)))


# Data quality and estimates -----------------------------------------------

def duplicate_transactions(spark, source_dir) -> DataFrame:
    return quality.duplicate_transactions(_silver(spark, source_dir).sources.transactions)


def transaction_column_profile(spark, source_dir) -> DataFrame:
    """What each column of the transaction files holds, and the type that fits it."""
    bronze = _silver(spark, source_dir).sources.transactions
    return quality.column_profile(bronze, [c for c in bronze.columns if c not in ("source_file", "landed_at")])


def late_arriving_transactions(spark, source_dir) -> DataFrame:
    return quality.late_arriving_transactions(_silver(spark, source_dir).transactions)


def approx_distinct_transactions_by_month(spark, source_dir) -> DataFrame:
    return approx.approx_distinct_transactions_by_month(_silver(spark, source_dir).transactions)


def approx_net_amount_quantiles(spark, source_dir) -> DataFrame:
    return approx.approx_net_amount_quantiles(_silver(spark, source_dir).transactions)


def approx_top_products_by_units(spark, source_dir) -> DataFrame:
    return approx.heavy_products_by_units(_star(spark, source_dir).sales, 0.01)


# Movements over time -------------------------------------------------------

def price_realisation(spark, source_dir) -> DataFrame:
    """Prices charged against the list price valid at each sale, by category and month."""
    s = _silver(spark, source_dir)
    return movements.price_realisation(s.transactions, s.products)


def opportunity_stage_moves(spark, source_dir) -> DataFrame:
    """How opportunities move between stages, with amounts and days taken."""
    return movements.opportunity_stage_moves(_silver(spark, source_dir).sources.opportunities)


def revenue_restatement(spark, source_dir) -> DataFrame:
    """Each month's revenue as known at every later month's end."""
    return restatement.revenue_restatement(_silver(spark, source_dir).transactions)


def stock_movement_check(spark, source_dir) -> DataFrame:
    """Deliveries and losses: stock changes that sales do not explain."""
    s = _silver(spark, source_dir)
    return movements.stock_movement_check(s.inventory, s.transactions)


def store_demand_forecast(spark, source_dir) -> DataFrame:
    """Daily units expected per store in the reporting month, beside units sold."""
    return movements.store_demand_forecast(_silver(spark, source_dir).transactions, REPORTING_DATE.replace(day=1))


# Gold tables ---------------------------------------------------------------

def fact_sales(spark, source_dir) -> DataFrame:
    """Rebuild the sales fact and replace the stored table of that name."""
    from storelens.plans.publish import GOLD_DATABASE, publish_table
    run = runtime.new_run_dir(spark, "fact_sales")
    return publish_table(_star(spark, source_dir).fact_sales, f"{GOLD_DATABASE}.fact_sales", run, f"{run}/catalog")


def dim_calendar(spark, source_dir) -> DataFrame:
    """Generate the calendar of all years with sales and replace the stored table of
    that name."""
    from storelens.plans.publish import GOLD_DATABASE, publish_table
    run, day = runtime.new_run_dir(spark, "dim_calendar"), F.to_date("transaction_timestamp")
    silver = _silver(spark, source_dir)
    first, last = silver.transactions.agg(F.trunc(F.min(day), "year"), F.last_day(F.add_months(F.trunc(F.max(day), "year"), 11))).first()
    star = Star(spark, silver, calendar_start=first, calendar_end=last) if first else Star(spark, silver)
    return publish_table(star.dim_calendar, f"{GOLD_DATABASE}.dim_calendar", run, f"{run}/catalog")


def publish_gold_catalog(spark, source_dir) -> DataFrame:
    """Publish the five gold objects by name, refresh them once more, and list
    what other sessions then find under those names."""
    from storelens.plans.publish import describe_gold
    from storelens.plans.refresh import publish_gold, refresh_silver_tables
    run = _run(spark, "publish_gold_catalog")
    for _ in range(2):
        star = refresh_silver_tables(spark, {e: source_path(source_dir, t) for e, t in SOURCE_TABLES.items()}, run, REPORTING_DATE)
        publish_gold(star, run)
    return describe_gold(spark)


def dim_customer(spark, source_dir) -> DataFrame:
    """Publish active customers as the ``dim_customer`` view."""
    from storelens.plans.publish import publish_view
    return publish_view(_star(spark, source_dir).dim_customer, "dim_customer")


def dim_product(spark, source_dir) -> DataFrame:
    """Publish active products as the ``dim_product`` view."""
    from storelens.plans.publish import publish_view
    return publish_view(_star(spark, source_dir).dim_product, "dim_product")


def fact_inventory(spark, source_dir) -> DataFrame:
    """Publish the inventory fact as the ``fact_inventory`` view."""
    from storelens.plans.publish import publish_view
    return publish_view(_star(spark, source_dir).fact_inventory, "fact_inventory")


def erase_deleted_accounts(spark, source_dir) -> DataFrame:
    """Store silver accounts, silver opportunities and the sales fact, then take the
    accounts deleted in the CRM out of them."""
    from storelens.plans import erasure
    from storelens.plans.publish import GOLD_DATABASE
    from storelens.streaming.silver import SILVER_TABLES
    for store in (silver_accounts, silver_opportunities, fact_sales):
        store(spark, source_dir)
    names = {"silver_accounts": SILVER_TABLES["accounts"].table, "silver_opportunities": SILVER_TABLES["opportunities"].table,
             "fact_sales": f"{GOLD_DATABASE}.fact_sales"}
    return erasure.erase_accounts(spark, names, erasure.deleted_accounts(_silver(spark, source_dir).sources.accounts))


def customer_ordinals(spark, source_dir) -> DataFrame:
    """Number the active customer ids as used to attribute unmatched sales."""
    from storelens.plans import gold
    return gold.customer_ordinals(_star(spark, source_dir).dim_customer)


# Incremental tables --------------------------------------------------------

def _run(spark, job):
    runtime.use_reporting_time_zone(spark)
    return runtime.new_run_dir(spark, job)


def _refresh_silver(spark, source_dir, entity, table, as_of=None):
    from storelens.sources.tables import source_path
    from storelens.streaming.silver import refresh_silver
    run = _run(spark, f"silver_{entity}")
    return refresh_silver(spark, entity, source_path(source_dir, table), f"{run}/silver/{entity}",
                          f"{run}/checkpoints/silver_{entity}", as_of, catalog_root=f"{run}/catalog")


def silver_transactions(spark, source_dir) -> DataFrame:
    """Stream bronze sale lines into the silver transaction table."""
    return _refresh_silver(spark, source_dir, "transactions", "pos_transactions")


def silver_products(spark, source_dir) -> DataFrame:
    """Stream bronze products into the silver product catalog."""
    return _refresh_silver(spark, source_dir, "products", "product_catalog")


def silver_inventory(spark, source_dir) -> DataFrame:
    """Stream bronze stock counts into the silver inventory table."""
    return _refresh_silver(spark, source_dir, "inventory", "stock_levels")


def silver_opportunities(spark, source_dir) -> DataFrame:
    """Stream the opportunity feed into the silver table, skipping change commits."""
    return _refresh_silver(spark, source_dir, "opportunities", "crm_opportunities", REPORTING_DATE)


def silver_accounts(spark, source_dir) -> DataFrame:
    """Stream the account feed into the silver table, skipping change commits."""
    return _refresh_silver(spark, source_dir, "accounts", "crm_accounts")


def account_current_state(spark, source_dir) -> DataFrame:
    """Merge the account change feed into a one-row-per-account state table."""
    from storelens.sources.tables import source_path
    from storelens.streaming.changefeed import ACCOUNT_STATE_COLUMNS, merge_change_feed
    run = _run(spark, "account_current_state")
    return merge_change_feed(spark, source_path(source_dir, "crm_accounts"), f"{run}/state",
                             f"{run}/checkpoint", "Id", ACCOUNT_STATE_COLUMNS)


def opportunity_current_state(spark, source_dir) -> DataFrame:
    """Merge the opportunity change feed into a one-row-per-opportunity table."""
    from storelens.sources.tables import source_path
    from storelens.streaming.changefeed import OPPORTUNITY_STATE_COLUMNS, merge_change_feed
    run = _run(spark, "opportunity_current_state")
    return merge_change_feed(spark, source_path(source_dir, "crm_opportunities"), f"{run}/state",
                             f"{run}/checkpoint", "Id", OPPORTUNITY_STATE_COLUMNS)


def customer_history(spark, source_dir) -> DataFrame:
    """Every version of each customer, kept while account changes stream in."""
    from storelens.sources.tables import source_path, stream_parquet
    from storelens.streaming import histories
    run = _run(spark, "customer_history")
    return histories.customer_history(spark, stream_parquet(spark, source_path(source_dir, "crm_accounts")), f"{run}/history", f"{run}/checkpoint")


def quiet_deals(spark, source_dir) -> DataFrame:
    """Open deals that nobody changed for 30 days, found while changes stream in."""
    from storelens.sources.tables import source_path, stream_parquet
    from storelens.streaming import histories
    run = _run(spark, "quiet_deals")
    feed = stream_parquet(spark, source_path(source_dir, "crm_opportunities"))
    return histories.quiet_deals(spark, feed, f"{run}/deals", f"{run}/checkpoint", REPORTING_DATE)


def _stream_aggregate(spark, source_dir, job, shape):
    from storelens.plans.silver import clean_transactions
    from storelens.sources.tables import source_path, stream_parquet
    from storelens.streaming.aggregates import maintain_aggregate
    run = _run(spark, job)
    sales = clean_transactions(stream_parquet(spark, source_path(source_dir, "pos_transactions")))
    keys, measures = shape(sales)
    return maintain_aggregate(spark, sales, keys, measures, f"{run}/result", f"{run}/checkpoint")


def stream_daily_revenue(spark, source_dir) -> DataFrame:
    """Revenue and rows per sale date, maintained while sale lines stream in."""
    from storelens.streaming.aggregates import daily_revenue
    return _stream_aggregate(spark, source_dir, "stream_daily_revenue", daily_revenue)


def stream_hourly_store_revenue(spark, source_dir) -> DataFrame:
    """Revenue per store and sale hour, maintained while sale lines stream in."""
    from storelens.streaming.aggregates import hourly_store_revenue
    return _stream_aggregate(spark, source_dir, "stream_hourly_store_revenue", hourly_store_revenue)


def stream_dedup_transactions(spark, source_dir) -> DataFrame:
    """The first landed copy of each transaction id from the bronze stream."""
    from storelens.sources.tables import source_path, stream_parquet
    from storelens.streaming.dedup import first_copies
    run = _run(spark, "stream_dedup_transactions")
    stream = stream_parquet(spark, source_path(source_dir, "pos_transactions"))
    return first_copies(spark, stream, f"{run}/dedup", f"{run}/checkpoint")


def rejected_transaction_rows(spark, source_dir) -> DataFrame:
    """Write bronze sale lines that are dropped or lose values to a quarantine table."""
    from storelens.plans.publish import refresh_table
    run = _run(spark, "rejected_transaction_rows")
    rejected = quality.rejected_transaction_rows(_silver(spark, source_dir).sources.transactions)
    return refresh_table(rejected, f"{run}/quarantine/transactions")


def typed_transaction_load(spark, source_dir) -> DataFrame:
    """Load sale lines month by month into typed columns, and report each type that
    a load set or widened."""
    from storelens.schemas import LANDING_COLUMNS
    from storelens.sources.typed import TypedTable
    bronze = _silver(spark, source_dir).sources.transactions
    table = TypedTable(spark, f"{_run(spark, 'typed_transaction_load')}/transactions", [c for c in bronze.columns if c not in LANDING_COLUMNS])
    months = bronze.select(F.trunc("landed_at", "month").alias("month")).distinct().orderBy("month")
    for month, in months.collect():  # a row for each month
        landed = (F.col("landed_at") >= F.lit(month)) & (F.col("landed_at") < F.add_months(F.lit(month), 1))
        table.load(bronze.where(landed), f"{month:%Y-%m}")
    changes = table.types().where("value_type IS DISTINCT FROM previous_type")
    return changes.select(F.col("load").alias("load_month"), "column_name", "previous_type", "value_type", "misfit_rows")


# Landing relational tables -------------------------------------------------

def _land_relational(spark, source_dir, table, key, ranges=8):
    from storelens.sources import relational
    from storelens.sources.tables import source_path
    run = _run(spark, f"land_{table}")
    source = spark.read.parquet(source_path(source_dir, table))
    bounds = relational.split_boundaries(source, key, ranges)
    copied = relational.read_frame_ranges(source, key, bounds)
    return relational.land_table(copied, f"{run}/bronze/{table}")


def land_product_table(spark, source_dir) -> DataFrame:
    """Copy the relational product table into bronze in parallel key ranges."""
    return _land_relational(spark, source_dir, "product_catalog", "product_id")


def land_inventory_table(spark, source_dir) -> DataFrame:
    """Copy the relational inventory table into bronze in parallel key ranges."""
    return _land_relational(spark, source_dir, "stock_levels", "inventory_id")
