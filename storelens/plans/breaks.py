"""Lasting changes of a store's sales level, told apart from what all stores share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from storelens.functions.text import code
from storelens.runtime import ensure_spark_checkpoint_dir

MIN_EVIDENCE = 14.0
"""Natural-log likelihood that two levels must gain over one. Some thousand days
are tried in every store, so chance alone reaches about 8 in one of a hundred."""
MIN_CHANGE = 0.25
MIN_DAYS = 28
"""A level that lasts for less is no lasting one."""


def _fit(sales: Column, others: Column) -> Column:
    """Log likelihood of sales at their own best rate, per sale of the other stores."""
    return F.when((sales > 0) & (others > 0), sales * F.log(sales / others)).otherwise(0.0)


def store_sales_breaks(sales: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """``store_id``, ``break_date`` (first day of the new level) and ``level_ratio``.

    A store's sale lines are measured against those of all other stores on the
    same days, which share season, weekday and growth. Each span of days is cut
    where two levels explain it best, if they explain it clearly better than one
    and differ by a quarter; both parts are searched again until no span has
    such a day. Only one row per store and day takes part after the first sums.
    """
    ensure_spark_checkpoint_dir(sales.sparkSession)
    day = F.to_date("transaction_timestamp")
    daily = (sales.where(day.between(F.lit(first_day), F.lit(last_day)) & F.col("store_id").isNotNull())
             .groupBy(code("store_id").alias("store_id"), day.alias("day")).agg(F.count(F.lit(1)).alias("n")).checkpoint())
    # One row for each day: the chain's sales before it.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    chain = daily.groupBy("day").agg(F.sum("n").alias("chain")).withColumn("before", F.coalesce(F.sum("chain").over(so_far), F.lit(0)))
    total = chain.agg(F.coalesce(F.sum("chain"), F.lit(0))).first()[0]
    rows = daily.join(F.broadcast(chain), "day").select(
        "store_id", "day", "n", "before", F.lit(first_day).alias("start"), F.date_add(F.lit(last_day), 1).alias("end"),
        F.lit(0).cast("long").alias("start_before"), F.lit(total).alias("end_before"))
    span = Window.partitionBy("store_id", "start")
    earlier = span.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    while True:
        old, whole = F.coalesce(F.sum("n").over(earlier), F.lit(0)), F.sum("n").over(span)
        split = rows.withColumns({"old": old, "new": whole - old}).withColumns({
            "old_others": F.col("before") - F.col("start_before") - F.col("old"),
            "new_others": F.col("end_before") - F.col("before") - F.col("new")})
        rate = (F.col("new") / F.nullif("new_others", F.lit(0))) / F.nullif(F.col("old") / F.nullif("old_others", F.lit(0)), F.lit(0.0))
        gain = (_fit(F.col("old"), F.col("old_others")) + _fit(F.col("new"), F.col("new_others"))
                - _fit(F.col("old") + F.col("new"), F.col("old_others") + F.col("new_others")))
        lasting = (F.datediff("day", "start") >= MIN_DAYS) & (F.datediff("end", "day") >= MIN_DAYS)
        cuts = (split.where(lasting & (gain > MIN_EVIDENCE) & (F.abs(rate - 1) >= MIN_CHANGE)).groupBy("store_id", "start")
                .agg(F.max_by(F.struct("day", "before"), F.struct(gain, "day")).alias("cut")).checkpoint())
        if cuts.isEmpty():
            break
        after = F.col("day") >= F.col("cut.day")
        rows = rows.join(cuts, ["store_id", "start"], "left").select(
            "store_id", "day", "n", "before",
            F.when(after, F.col("cut.day")).otherwise(F.col("start")).alias("start"),
            F.when(~after, F.col("cut.day")).otherwise(F.col("end")).alias("end"),
            F.when(after, F.col("cut.before")).otherwise(F.col("start_before")).alias("start_before"),
            F.when(~after, F.col("cut.before")).otherwise(F.col("end_before")).alias("end_before")).checkpoint()
    n = F.sum("n")
    levels = rows.groupBy("store_id", "start").agg((n / (F.first("end_before") - F.first("start_before") - n)).alias("level"))
    ratio = F.col("level") / F.lag("level").over(Window.partitionBy("store_id").orderBy("start"))
    return (levels.select("store_id", F.col("start").alias("break_date"), ratio.alias("level_ratio"))
            .where(F.abs(F.col("level_ratio") - 1) >= MIN_CHANGE))
