"""Histories come out the same in one batch, in many, and out of order; transfers keep their laws."""

import datetime as dt

from pyspark.sql import functions as F

from storelens.plans import inventory
from storelens.sources.tables import stream_parquet
from storelens.streaming import histories
from tests.support import data_dir

AS_OF = dt.date(2026, 6, 30)


def test_batches_order_and_restarts_do_not_matter(spark, scratch):
    for table, job in (("crm_accounts", histories.customer_history),
                       ("crm_opportunities", lambda *where: histories.quiet_deals(*where, AS_OF))):
        whole = f"{data_dir('odd')}/{table}.parquet"
        expected = job(spark, stream_parquet(spark, whole), f"{scratch}/{table}-once", f"{scratch}/{table}-once-checkpoint")
        feed, rows = f"{scratch}/{table}", spark.read.parquet(whole)
        for part in (2, 0, 1):  # a stop after each file, and the first changes in the middle
            rows.where(F.col("commit_version") % 3 == part).coalesce(1).write.mode("append").parquet(feed)
            found = job(spark, stream_parquet(spark, feed), f"{scratch}/{table}-parts", f"{scratch}/{table}-checkpoint")
        assert found.count() == expected.count() > 0
        assert found.exceptAll(expected).count() == 0
        again = job(spark, stream_parquet(spark, feed), f"{scratch}/{table}-parts", f"{scratch}/{table}-checkpoint")
        assert again.exceptAll(expected).count() == 0 and again.count() == expected.count()


def test_a_late_change_takes_back_an_alert(spark, scratch):
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    schema = "Id string, OwnerId string, LastModifiedDate timestamp, commit_version long, change_type string, IsClosed boolean, IsDeleted boolean"
    first = [("d1", "o1", day(0), 1, "insert", False, False), ("d1", "o2", day(40), 3, "update", True, False),
             ("d2", "o1", day(0), 1, "insert", None, None), (None, "o1", day(0), 1, "insert", False, False)]
    late = [(" D1 ", None, day(30), 2, "update", False, False)]
    found = []
    for rows in (first, late):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        deals = histories.quiet_deals(spark, stream_parquet(spark, f"{scratch}/feed"), f"{scratch}/deals", f"{scratch}/checkpoint", AS_OF)
        found.append({tuple(r) for r in deals.collect()})
    assert found == [{("D1", day(0), "O1", day(40)), ("D2", day(0), "O1", None)}, {("D2", day(0), "O1", None)}]


def test_empty_feed(spark, scratch):
    spark.read.parquet(f"{data_dir('sf0.001')}/crm_accounts.parquet").limit(0).write.parquet(f"{scratch}/feed")
    assert histories.customer_history(spark, stream_parquet(spark, f"{scratch}/feed"), f"{scratch}/h", f"{scratch}/c").count() == 0


def test_transfers_keep_their_laws(spark):
    rows = [(f"P{p}", f"S{s}", (p * 7 + s * s * 5) % 23, None if (p + s) % 11 == 0 else 10) for p in range(40) for s in range(p % 9)]
    rows += [("Q", "A", 15, 10), ("Q", "B", 5, 10), ("Q", "C", 13, 10), ("Q", "D", 7, 10)]
    positions = spark.createDataFrame(rows, "product_id string, store_id string, stock_quantity int, reorder_level int")
    plan = inventory.stock_transfer_plan(positions).collect()
    assert len({(r.product_id, r.from_store_id, r.to_store_id) for r in plan}) == len(plan)
    for product in {r[0] for r in rows}:
        gap = {s: q - level for p, s, q, level in rows if p == product and level is not None}
        moved, part = dict.fromkeys(gap, 0), [r for r in plan if r.product_id == product]
        for r in part:
            assert r.units > 0 and gap[r.from_store_id] > 0 > gap[r.to_store_id]
            moved[r.from_store_id] += r.units
            moved[r.to_store_id] += r.units
        assert all(n <= abs(gap[s]) for s, n in moved.items())
        surplus, shortage = sum(g for g in gap.values() if g > 0), -sum(g for g in gap.values() if g < 0)
        assert sum(r.units for r in part) == min(surplus, shortage)
        assert not part or len(part) < sum(n > 0 for n in moved.values())
