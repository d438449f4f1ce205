"""How monthly revenue keeps changing after the month's close."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def revenue_restatement(sales: DataFrame) -> DataFrame:
    """Revenue of each sale month as known at the end of each month with landed rows.

    A transaction counts with its last landed row. Each row that a later month
    replaces enters as a gain in its own landing month and as a loss in the
    later one; running sums of these, one row per pair of months, give every
    closing month's state, so no transaction is repeated for each month.
    """
    landed = F.trunc("landed_at", "month")
    last = F.max(F.struct("landed_at", "net_amount", "transaction_timestamp"))
    rows = sales.groupBy("transaction_id", landed.alias("landed")).agg(last.alias("row"))
    replaced = F.lead("landed").over(Window.partitionBy("transaction_id").orderBy("landed"))
    effects = (rows.select(F.trunc("row.transaction_timestamp", "month").alias("sale"), "row.net_amount",
                           F.array(F.struct(F.col("landed").alias("closing"), F.lit(1).alias("sign")),
                                   F.struct(replaced.alias("closing"), F.lit(-1).alias("sign"))).alias("effects"))
               .select("sale", "net_amount", F.inline("effects")).where("closing IS NOT NULL"))
    moves = effects.groupBy("sale", "closing").agg(
        F.sum("sign").alias("transactions"), F.sum(F.when(F.col("net_amount").isNotNull(), F.col("sign"))).alias("amounts"),
        F.sum(F.when(F.col("sign") > 0, F.col("net_amount")).otherwise(-F.col("net_amount"))).alias("revenue"))
    # From here on there is one row per sale month and closing month.
    closings = sales.select(landed.alias("closing")).distinct()
    end = closings.agg(F.max("closing").alias("end"))
    months = (moves.groupBy("sale").agg(F.min("closing").alias("start")).join(F.broadcast(end), F.col("start") <= F.col("end"))
              .select("sale", F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 MONTH"))).alias("closing")).join(closings, "closing"))
    known = months.alias("m").join(moves.alias("v"), F.col("m.sale").eqNullSafe(F.col("v.sale")) & (F.col("m.closing") == F.col("v.closing")), "left")
    by_sale = Window.partitionBy("sale").orderBy("closing")
    total = lambda c: F.coalesce(F.sum(c).over(by_sale), F.lit(0))
    state = known.select("m.sale", "m.closing", "transactions", "amounts", "revenue").select(
        "sale", "closing", total("transactions").alias("transactions"),
        F.when(total("amounts") > 0, total("revenue")).cast("decimal(34,2)").alias("revenue"))
    before = F.lag("revenue").over(by_sale)
    month = lambda c: F.date_format(c, "yyyy-MM")
    return (state.withColumn("restated", (F.col("revenue") - before).cast("decimal(35,2)")).where("transactions > 0")
            .select(month("sale").alias("sale_month"), month("closing").alias("closing_month"), "transactions", "revenue", "restated"))
