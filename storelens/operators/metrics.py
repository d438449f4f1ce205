"""Sales measures and dimensions, and a query over any subset of them.

The measures are the retail metric definitions: revenue is the sum of
``net_amount``; average order value divides it by fact rows, average
transaction value by distinct transaction ids; discount rate is total discount
over gross revenue. Sums skip NULLs and are NULL when nothing is summed;
ratios are NULL for a NULL or zero divisor.

``query_metrics`` joins only the dimensions a query uses. When no measure
needs a distinct count, the fact is first aggregated to its join keys and
fact-side dimensions, and only those partial sums meet the dimension tables:
the join then handles far fewer rows and a hot product or customer no longer
skews it. Repeated dimension keys multiply partial sums exactly as they would
multiply the fact rows.

Besides the names listed here, callers can pass columns of their own, over any
columns of the fact and its dimension tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from storelens.functions.bands import band
from storelens.operators import joins

SUM_MEASURES = {
    # name: (fact column, result type)
    "revenue": ("net_amount", "decimal(34,2)"),
    "gross_revenue": ("gross_amount", "decimal(33,2)"),
    "total_discount": ("discount_amount", "decimal(22,2)"),
    "units_sold": ("quantity", "bigint"),
}
ALL_MEASURES = [
    "revenue", "gross_revenue", "total_discount", "units_sold", "transaction_count",
    "average_order_value", "average_transaction_value", "discount_rate",
]
RATIO_MEASURES = {
    "average_order_value": ("revenue", "transaction_count"),
    "average_transaction_value": ("revenue", "distinct_transactions"),
    "discount_rate": ("total_discount", "gross_revenue"),
}


def ratio(numerator, denominator) -> Column:
    """A double quotient, NULL for a NULL or zero divisor."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))


def _needed_bases(measures: Sequence[str]) -> list[str]:
    bases: list[str] = []
    for m in measures:
        parts = RATIO_MEASURES.get(m, (m,))
        for p in parts:
            if p not in bases:
                bases.append(p)
    return bases


def _base_aggregate(name: str) -> Column:
    if name in SUM_MEASURES:
        return F.sum(SUM_MEASURES[name][0]).alias(name)
    if name == "transaction_count":
        return F.count(F.lit(1)).alias(name)
    if name == "distinct_transactions":
        return F.count_distinct("transaction_id").alias(name)
    raise ValueError(f"unknown measure {name!r}")


def _finish(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    out = []
    for m in measures:
        if m in RATIO_MEASURES:
            out.append(ratio(*RATIO_MEASURES[m]).alias(m))
        else:
            out.append(F.col(m))
    return df.select(*keys, *out)


def sales_metrics(df: DataFrame, keys: Sequence[str | Column] = (), measures: Sequence[str] = ALL_MEASURES) -> DataFrame:
    """Aggregate fact rows (possibly joined to dimensions) into ``measures``
    per ``keys``; without keys, one row for the whole input, even when empty."""
    bases = _needed_bases(measures)
    grouped = df.groupBy(*keys) if keys else df
    agg = grouped.agg(*[_base_aggregate(b) for b in bases])
    key_names = [k if isinstance(k, str) else agg.columns[i] for i, k in enumerate(keys)]
    return _finish(agg, key_names, measures)


@dataclass(frozen=True)
class Dimension:
    """A metric dimension: where it comes from and how it is computed."""

    table: str                      # "fact", "customer", "product" or "calendar"
    expr: Callable[[], Column]
    needs: tuple[str, ...] = ()     # source columns of its table


def _c(name):
    return lambda: F.col(name)


def _millions(amount: float) -> str:
    return f"{amount / 1_000_000:g}M"


DIMENSIONS: dict[str, Dimension] = {
    # The five declared metric dimensions.
    "product_category": Dimension("product", _c("category"), ("category",)),
    "customer_type": Dimension("customer", _c("customer_type"), ("customer_type",)),
    "sales_channel": Dimension("fact", _c("sales_channel"), ("sales_channel",)),
    "payment_mode": Dimension("fact", _c("payment_mode"), ("payment_mode",)),
    "year_month": Dimension("calendar", _c("year_month"), ("year_month",)),
    # Further attributes of the star used by the standard analyses.
    "store_id": Dimension("fact", _c("store_id"), ("store_id",)),
    "product_id": Dimension("fact", _c("product_id"), ("product_id",)),
    "customer_id": Dimension("fact", _c("customer_id"), ("customer_id",)),
    "hour": Dimension("fact", lambda: F.hour("transaction_timestamp"), ("transaction_timestamp",)),
    "transaction_date": Dimension("fact", _c("transaction_date"), ("transaction_date",)),
    "billing_country": Dimension("customer", _c("billing_country"), ("billing_country",)),
    "billing_state": Dimension("customer", _c("billing_state"), ("billing_state",)),
    "industry": Dimension("customer", _c("industry"), ("industry",)),
    "revenue_band": Dimension("customer", lambda: band("annual_revenue", [1_000_000], _millions),
                              ("annual_revenue",)),
    "headcount_band": Dimension("customer", lambda: band("number_of_employees", [500]),
                                ("number_of_employees",)),
    "date": Dimension("calendar", _c("date"), ("date",)),
    "year": Dimension("calendar", _c("year"), ("year",)),
    "quarter": Dimension("calendar", _c("quarter"), ("quarter",)),
    "week_start": Dimension("calendar", lambda: F.trunc(F.col("date"), "week"), ("date",)),
    "is_weekend": Dimension("calendar", _c("is_weekend"), ("is_weekend",)),
    "category": Dimension("product", _c("category"), ("category",)),
}

_JOIN_KEYS = {"customer": "customer_id", "product": "product_id", "calendar": "transaction_date"}


def sales_for(star, dims: Sequence[str]) -> DataFrame:
    """The sales fact, with customers only where a dimension needs them."""
    needed = any(DIMENSIONS[d].table == "customer" or "customer_id" in DIMENSIONS[d].needs for d in dims)
    return star.fact_sales if needed else star.sales


def star_rows(star, dims: Sequence[str], fact_columns: Sequence[str], where: Column | None = None,
              fact: DataFrame | None = None) -> DataFrame:
    """Fact rows (or pre-aggregated fact rows) left-joined to the dimension
    tables the ``dims`` need, with each dimension computed as a column."""
    df = fact if fact is not None else sales_for(star, dims)
    if where is not None and fact is None:
        df = df.filter(where)
    tables = {DIMENSIONS[d].table for d in dims}
    needs = lambda t: sorted({n for d in dims if DIMENSIONS[d].table == t for n in DIMENSIONS[d].needs})
    if "customer" in tables:
        df = joins.join_customers(df, star.dim_customer, needs("customer"))
    if "product" in tables:
        df = joins.join_products(df, star.dim_product, needs("product"))
    if "calendar" in tables:
        df = joins.join_calendar(df, star.dim_calendar, star.calendar_days, needs("calendar"))
    return df.select(*[DIMENSIONS[d].expr().alias(d) for d in dims], *fact_columns)


def _resolve(star, dims: Sequence[Column], measures: Sequence[Column], where: Column | None) -> tuple[set[str], list[str]]:
    """The tables, as few as possible, whose columns the caller's definitions use
    beside the fact's, and the definitions' names. Only schemas are looked at."""
    fields = {
        "product": [f for f in star.dim_product.schema if f.name != "product_id"],
        "calendar": list(star.dim_calendar.schema),
        "attribution": [f for f in star.dim_customer.schema if f.name == "customer_id"],
        "customer": list(star.dim_customer.schema),
    }
    failure = None
    for tables in (t for size in range(len(fields) + 1) for t in combinations(fields, size)):
        rows = star.spark.createDataFrame([], StructType(list(star.sales.schema) + [f for t in tables for f in fields[t]]))
        try:
            found = (rows if where is None else rows.where(where)).groupBy(*dims).agg(F.count(F.lit(1)), *measures).columns
            return set(tables), found[:len(dims)] + found[len(dims) + 1:]
        except AnalysisException as error:
            failure = failure or error
    raise failure


def _query_own(star, dims: Sequence[str | Column], measures: Sequence[str | Column], where: Column | None) -> DataFrame:
    """:func:`query_metrics` with definitions of the caller's own among the names."""
    own = {i: m for i, m in enumerate(measures) if not isinstance(m, str)}
    named = [d for d in dims if isinstance(d, str)]
    tables, names = _resolve(star, [d for d in dims if not isinstance(d, str)], list(own.values()), where)
    own_names = dict(zip(own, names[len(dims) - len(named):], strict=True))
    tables |= {DIMENSIONS[d].table for d in named} | ({"attribution"} if "customer_id" in named else set())
    rows = star.fact_sales if tables & {"attribution", "customer"} else star.sales
    if "customer" in tables:
        rows = joins.join_customers(rows, star.dim_customer)
    if "product" in tables:
        rows = joins.join_products(rows, star.dim_product)
    if "calendar" in tables:
        rows = joins.join_calendar(rows, star.dim_calendar, star.calendar_days)
    rows = rows if where is None else rows.where(where)
    keys = [DIMENSIONS[d].expr().alias(d) if isinstance(d, str) else d for d in dims]
    bases = _needed_bases([m for m in measures if isinstance(m, str)])
    found = rows.groupBy(*keys).agg(*(_base_aggregate(b) for b in bases), *(m.alias(f"_own_{i}") for i, m in own.items()), F.count(F.lit(1)))
    value = lambda i, m: (F.col(f"_own_{i}").alias(own_names[i]) if i in own else
                          ratio(*RATIO_MEASURES[m]).alias(m) if m in RATIO_MEASURES else F.col(m))
    return found.select(*(f"`{c}`" for c in found.columns[:len(dims)]), *(value(i, m) for i, m in enumerate(measures)))


def query_metrics(star, dims: Sequence[str | Column] = (), measures: Sequence[str | Column] = ALL_MEASURES,
                  where: Column | None = None) -> DataFrame:
    """``measures`` by any subset of ``dims``; no dims gives the grand total.
    Ratios are recomputed at each grain.

    Dimensions and measures are names from this module or columns of the caller's
    own, measures as aggregates, such as ``F.max("unit_price").alias("dearest")``.
    These and ``where`` may use all columns of the fact, of products, customers and
    the calendar; only tables that are used are joined."""
    for d in dims:
        if isinstance(d, str) and d not in DIMENSIONS:
            raise ValueError(f"unknown dimension {d!r}")
    own = any(not isinstance(c, str) for c in (*dims, *measures))
    if own or where is not None and _resolve(star, [], [], where)[0]:
        return _query_own(star, dims, measures, where)
    bases = _needed_bases(measures)
    fact = sales_for(star, dims)
    fact = fact if where is None else fact.filter(where)
    joined_tables = {DIMENSIONS[d].table for d in dims} - {"fact"}

    if "distinct_transactions" in bases or not joined_tables:
        columns = sorted({SUM_MEASURES[b][0] for b in bases if b in SUM_MEASURES}
                         | ({"transaction_id"} if "distinct_transactions" in bases else set()))
        rows = star_rows(star, dims, columns, fact=fact)
        return sales_metrics(rows, list(dims), measures)

    # Pre-aggregate to join keys and fact-side dimension inputs, then join.
    fact_keys = sorted({_JOIN_KEYS[t] for t in joined_tables}
                       | {n for d in dims if DIMENSIONS[d].table == "fact" for n in DIMENSIONS[d].needs})
    partial = fact.groupBy(*fact_keys).agg(*[_base_aggregate(b) for b in bases])
    rows = star_rows(star, dims, bases, fact=partial)
    merged = []
    for b in bases:
        result_type = SUM_MEASURES[b][1] if b in SUM_MEASURES else "bigint"
        merged.append(F.sum(b).cast(result_type).alias(b))
    grouped = rows.groupBy(*dims) if dims else rows
    return _finish(grouped.agg(*merged), list(dims), measures)
