"""Joins of the sales star.

Rows that cannot match (a NULL opportunity name, a sale that already has its
account) would all hash to one reducer if their join key were simply NULL or
constant. Their keys are instead made unique per transaction in a form the
other side can never produce, which spreads them evenly and keeps results
exact. Dimension sides are left to adaptive execution, which broadcasts them
when their measured size is small and splits skewed partitions otherwise;
only the calendar, whose size is fixed by its bounds, is broadcast outright.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storelens.functions.text import code

# Calendars up to this many days are broadcast (4,018 days span 2020-2030).
CALENDAR_BROADCAST_MAX_DAYS = 200_000

OPPORTUNITY_FIELDS = {
    "Name": "opportunity_name_sf",
    "StageName": "opportunity_stage",
    "OwnerId": "opportunity_owner_id",
    "Amount": "opportunity_amount",
    "AccountId": "AccountId",
}


def opportunity_name_key(c) -> F.Column:
    """Names match ignoring case and outer spaces; blank ones are no names."""
    return F.nullif(code(c), F.lit(""))


def match_opportunities(txns: DataFrame, opps: DataFrame) -> DataFrame:
    """Left join each sale to every opportunity whose name equals its
    ``opportunity_name`` ignoring case and outer spaces. Names are not keys, so
    a sale can match several opportunities; sales without a match keep NULL
    opportunity fields."""
    matchable = opportunity_name_key("opportunity_name")
    t = txns.withColumn(
        "_match_key",
        F.when(matchable.isNull(), F.concat(F.lit("N"), F.coalesce(F.col("transaction_id"), F.lit(""))))
        .otherwise(F.concat(F.lit("V"), matchable)))
    o = opps.select(
        F.concat(F.lit("V"), opportunity_name_key("Name")).alias("_opp_key"),
        *[F.col(src).alias(f"_opp_{src}") for src in OPPORTUNITY_FIELDS])
    joined = t.join(o, t["_match_key"] == o["_opp_key"], "left")
    return joined.drop("_match_key", "_opp_key").withColumnsRenamed(
        {f"_opp_{src}": dst for src, dst in OPPORTUNITY_FIELDS.items()})


def hash_position(key, n: int) -> F.Column:
    """``|xxhash64(key) mod n|``: the signed 64-bit XXH64 (seed 42) of the
    key's UTF-8 bytes, reduced with a truncating remainder. This is not
    ``pmod``; the two differ for negative hashes."""
    return F.abs(F.xxhash64(key) % F.lit(n))


def assign_customers(df: DataFrame, ordinals: DataFrame, n: int,
                     attribute_unmatched: bool = True) -> DataFrame:
    """``customer_id`` is ``AccountId`` when present. Otherwise, when
    ``attribute_unmatched``, it is the customer at position
    ``|xxhash64(transaction_id)| mod n`` of the ``n`` ordinals; NULL when
    ``n`` is 0. The lookup is an equi-join, so the plan does not grow with
    the number of customers."""
    if not attribute_unmatched or n == 0:
        return df.withColumn("customer_id", F.col("AccountId")).drop("AccountId")
    lookup = F.when(F.col("AccountId").isNull(), hash_position("transaction_id", n)).otherwise(
        F.lit(-1) - F.abs(F.xxhash64("transaction_id") % F.lit(1 << 20)))
    t = df.withColumn("_customer_pos", lookup)
    o = ordinals.select(F.col("ordinal").alias("_ordinal"), F.col("customer_id").alias("_customer_id"))
    joined = t.join(o, t["_customer_pos"] == o["_ordinal"], "left")
    return (joined.withColumn("customer_id", F.coalesce(F.col("AccountId"), F.col("_customer_id")))
            .drop("AccountId", "_customer_pos", "_ordinal", "_customer_id"))


def join_customers(df: DataFrame, dim_customer: DataFrame, cols=None) -> DataFrame:
    """Left join sales to every customer row with the same ``customer_id``."""
    dim = dim_customer if cols is None else dim_customer.select("customer_id", *cols)
    return df.join(dim, "customer_id", "left")


def join_products(df: DataFrame, dim_product: DataFrame, cols=None) -> DataFrame:
    """Left join to every product row with the same ``product_id`` (versions
    repeat the row)."""
    dim = dim_product if cols is None else dim_product.select("product_id", *cols)
    return df.join(dim, "product_id", "left")


def join_calendar(df: DataFrame, dim_calendar: DataFrame, days: int, cols=None,
                  on: str = "transaction_date") -> DataFrame:
    """Left join to the calendar row of ``on``; dates outside the calendar
    keep NULL attributes. The calendar is broadcast when its day count, known
    from its bounds, is small."""
    dim = dim_calendar if cols is None else dim_calendar.select("date", *[c for c in cols if c != "date"])
    if days <= CALENDAR_BROADCAST_MAX_DAYS:
        dim = F.broadcast(dim)
    return df.join(dim, df[on] == dim["date"], "left")
