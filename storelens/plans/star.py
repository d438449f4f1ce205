"""The sales star: silver inputs and gold tables built lazily from sources."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from storelens.operators.changefeed import skip_change_commits
from storelens.plans import calendar, gold, silver
from storelens.sources.tables import RetailSources

REPORTING_DATE = dt.date(2026, 6, 30)


class Silver:
    """Silver tables derived from raw sources, each computed on first use."""

    def __init__(self, sources: RetailSources, as_of=REPORTING_DATE):
        self.sources = sources
        self.as_of = as_of

    @cached_property
    def transactions(self) -> DataFrame:
        return silver.clean_transactions(self.sources.transactions)

    @cached_property
    def products(self) -> DataFrame:
        return silver.clean_products(self.sources.products)

    @cached_property
    def inventory(self) -> DataFrame:
        return silver.clean_inventory(self.sources.inventory)

    @cached_property
    def accounts(self) -> DataFrame:
        return silver.clean_accounts(skip_change_commits(self.sources.accounts))

    @cached_property
    def opportunities(self) -> DataFrame:
        return silver.clean_opportunities(skip_change_commits(self.sources.opportunities), self.as_of)


class Star:
    """Gold tables over a :class:`Silver` set (or over stored gold tables).

    ``fact_sales`` is built on first use: attributing unmatched sales needs
    the customer count, which runs one small job.
    """

    def __init__(self, spark: SparkSession, silver_tables: Silver | None = None, *,
                 fact_sales: DataFrame | None = None, dim_customer: DataFrame | None = None,
                 dim_product: DataFrame | None = None, fact_inventory: DataFrame | None = None,
                 calendar_start=calendar.DEFAULT_START, calendar_end=calendar.DEFAULT_END):
        self.spark = spark
        self.silver = silver_tables
        self._given = {"fact_sales": fact_sales, "dim_customer": dim_customer,
                       "dim_product": dim_product, "fact_inventory": fact_inventory}
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.calendar_days = calendar.calendar_days(calendar_start, calendar_end)

    @property
    def as_of(self):
        return self.silver.as_of if self.silver is not None else REPORTING_DATE

    def _pick(self, name, build):
        given = self._given.get(name)
        return given if given is not None else build()

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._pick("dim_customer", lambda: gold.dim_customer(self.silver.accounts))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._pick("dim_product", lambda: gold.dim_product(self.silver.products))

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return self._pick("fact_inventory", lambda: gold.fact_inventory(self.silver.inventory))

    @cached_property
    def dim_calendar(self) -> DataFrame:
        return calendar.dim_calendar(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._pick("fact_sales", lambda: gold.fact_sales(
            self.silver.transactions, self.silver.opportunities, self.dim_customer))

    @cached_property
    def sales(self) -> DataFrame:
        """The sales fact without ``customer_id``. Each sale has one customer, so
        analyses that need none read this and skip the attribution."""
        return self._pick("fact_sales", lambda: gold.fact_sales(
            self.silver.transactions, self.silver.opportunities, None, attribute_unmatched=False)).drop("customer_id")
