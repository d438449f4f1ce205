"""Incremental jobs give the batch answer whatever the batch boundaries, and
reruns add nothing."""

import uuid

from pyspark.sql import functions as F

from storelens.plans import silver
from storelens.sources.tables import stream_parquet
from storelens.streaming.aggregates import daily_revenue, maintain_aggregate
from storelens.streaming.changefeed import ACCOUNT_STATE_COLUMNS, merge_change_feed
from storelens.operators.changefeed import current_state
from storelens.streaming.dedup import first_copies
from tests.support import data_dir


def _split_by_landing(spark, scratch, table="pos_transactions", parts=3):
    """Write the table as several files, in landing (or commit) order."""
    src = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
    folder = f"{scratch}/{table}-{uuid.uuid4().hex}"
    order = "landed_at" if table == "pos_transactions" else "commit_version"
    values = [r[0] for r in src.select(order).distinct().orderBy(order).collect()]
    cuts = [values[len(values) * i // parts] for i in range(1, parts)]
    edges = [None] + cuts + [None]
    for i in range(parts):
        part = src
        if edges[i] is not None:
            part = part.filter(F.col(order) >= F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.filter(F.col(order) < F.lit(edges[i + 1]))
        part.coalesce(1).write.mode("append").parquet(folder)
    return folder, src


def test_dedup_and_aggregate_match_batch(spark, scratch):
    folder, src = _split_by_landing(spark, scratch)
    stream = stream_parquet(spark, folder, maxFilesPerTrigger=1)
    out = first_copies(spark, stream, f"{scratch}/dedup", f"{scratch}/ck-dedup")
    expected = (src.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
                .agg(F.min("landed_at").alias("landed_at")))
    assert out.count() == expected.count()
    assert out.select("transaction_id", "landed_at").exceptAll(expected).count() == 0
    # A rerun with the same checkpoint adds nothing.
    again = first_copies(spark, stream_parquet(spark, folder), f"{scratch}/dedup", f"{scratch}/ck-dedup")
    assert again.count() == out.count()

    sales = silver.clean_transactions(stream_parquet(spark, folder, maxFilesPerTrigger=1))
    keys, measures = daily_revenue(sales)
    result = maintain_aggregate(spark, sales, keys, measures, f"{scratch}/agg", f"{scratch}/ck-agg")
    batch = silver.clean_transactions(src).groupBy(F.to_date("transaction_timestamp").alias("transaction_date")) \
        .agg(F.sum("net_amount").alias("revenue"), F.count(F.lit(1)).alias("rows"))
    assert result.count() == batch.count()
    assert result.exceptAll(batch.select(result.columns)).count() == 0


def test_change_feed_merge_equals_batch_state(spark, scratch):
    folder, src = _split_by_landing(spark, scratch, "crm_accounts")
    state = merge_change_feed(spark, folder, f"{scratch}/state", f"{scratch}/ck-state", "Id", ACCOUNT_STATE_COLUMNS)
    expected = current_state(src, "Id", ACCOUNT_STATE_COLUMNS)
    assert state.count() == expected.count()
    assert state.select("Id", "commit_version").exceptAll(expected.select("Id", "commit_version")).count() == 0
