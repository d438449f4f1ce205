"""Aggregates kept up to date while sale lines stream in.

The running totals live in Spark's state store (checkpointed with the
stream). Each micro-batch emits only the groups it changed, which replace
their rows in a versioned result table. There is no watermark: the groups are
time buckets, so their number is bounded by the business calendar, and a sale
however late still updates its own bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from storelens.streaming.sinks import VersionedTable, drain


def maintain_aggregate(spark: SparkSession, stream: DataFrame, keys: Sequence[Column],
                       measures: Sequence[Column], result_path: str, checkpoint: str) -> DataFrame:
    """Keep ``measures`` per ``keys`` of ``stream`` in a result table; returns
    the table after all available input is processed."""
    grouped = stream.groupBy(*keys).agg(*measures)
    key_names = [c for c in grouped.columns[: len(keys)]]
    table = VersionedTable(spark, result_path, grouped.schema)

    def process(updates: DataFrame, batch_id: int) -> None:
        updates = updates.persist()  # read twice below; the stateful stage must run once
        previous = table.read_version(batch_id - 1)
        same_key = None
        for k in key_names:
            cond = previous[k].eqNullSafe(updates[k])
            same_key = cond if same_key is None else same_key & cond
        kept = previous.join(updates, same_key, "left_anti")
        table.write_version(kept.unionByName(updates), batch_id)
        updates.unpersist()

    query = (grouped.writeStream.outputMode("update").foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    drain(query)
    return table.read_current()


def daily_revenue(stream: DataFrame):
    """Keys and measures of revenue and rows per UTC sale date."""
    return ([F.to_date("transaction_timestamp").alias("transaction_date")],
            [F.sum("net_amount").alias("revenue"), F.count(F.lit(1)).alias("rows")])


def hourly_store_revenue(stream: DataFrame):
    """Keys and measures of revenue, units and rows per raw store and UTC hour."""
    return ([F.col("store_id"), F.date_trunc("hour", "transaction_timestamp").alias("hour_start")],
            [F.sum("net_amount").alias("revenue"), F.sum("quantity").alias("units_sold"),
             F.count(F.lit(1)).alias("rows")])
