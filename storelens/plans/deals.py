"""How long deals take to close."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from storelens.functions import rules
from storelens.functions.numbers import floor_at_zero


def closing_times(opportunities: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of deals closed and won by each age, per deal size, counting deals
    that are still open as unfinished (Kaplan-Meier, and the matching cumulative
    incidence of wins). ``opportunities`` holds the current state of each deal.

    Deals are first counted by age, so the running products go over at most one
    row for each day of age, however many deals there are.
    """
    as_of = F.lit(as_of)
    closed = F.coalesce(F.col("IsClosed") & (F.col("CloseDate") <= as_of), F.lit(False))
    created = F.to_date("CreatedDate")
    age = F.greatest(F.datediff(F.when(closed, F.col("CloseDate")).otherwise(as_of), created), F.lit(0))
    deals = opportunities.where(created <= as_of).select(
        rules.deal_size_category(floor_at_zero("Amount")).alias("deal_size_category"), age.alias("age_days"),
        closed.cast("long").alias("closed"), (closed & F.coalesce("IsWon", F.lit(False))).cast("long").alias("won"))
    by_age = deals.groupBy("deal_size_category", "age_days").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("closed").alias("closed"), F.sum("won").alias("won"))
    in_order = Window.partitionBy("deal_size_category").orderBy("age_days")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    older = Window.partitionBy("deal_size_category").orderBy(F.desc("age_days")).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = by_age.withColumn("at_risk", F.sum("deals").over(older)).where("closed > 0")
    stays = 1 - F.col("closed") / F.col("at_risk")
    open_share = at_risk.withColumn("open_share", F.product(stays).over(so_far))
    won_now = F.col("won") / F.col("at_risk") * F.lag("open_share", 1, 1.0).over(in_order)
    return (open_share.withColumn("won_now", won_now).withColumn("won_share", F.sum("won_now").over(so_far))
            .select("deal_size_category", "age_days", "at_risk", "closed", "won", "open_share", "won_share"))
