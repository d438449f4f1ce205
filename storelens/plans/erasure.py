"""Taking deleted accounts out of stored tables that are only ever appended to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from storelens.functions.text import code
from storelens.operators.changefeed import current_state
from storelens.runtime import new_run_dir
from storelens.streaming.sinks import register_table

# Per table: the column whose rows go (or none) and the column that is blanked (or none).
ACCOUNT_COLUMNS = {"silver_accounts": ("Id", "ParentId"), "silver_opportunities": (None, "AccountId"), "fact_sales": (None, "customer_id")}
ERASURE_SCHEMA = "table_name string, column_name string, rows_before long, affected_rows long, rows_after long"


def deleted_accounts(feed: DataFrame) -> DataFrame:
    """Ids (``account``) of the change feed that its current state no longer holds."""
    known = feed.select(code("Id").alias("account")).where("account IS NOT NULL").distinct()
    return known.join(current_state(feed, "Id", ["Id"]).select(F.col("Id").alias("account")), "account", "left_anti")


def _matches(rows: DataFrame, column: str | None, accounts: DataFrame, flag: str) -> DataFrame:
    """``rows`` with ``flag``: whether ``column`` names one of the distinct ``accounts``."""
    if column is None:
        return rows.withColumn(flag, F.lit(False))
    named = accounts.select(F.col("account").alias(f"{flag}_account"))
    return (rows.join(named, F.col(column) == F.col(f"{flag}_account"), "left")
            .withColumn(flag, F.col(f"{flag}_account").isNotNull()).drop(f"{flag}_account"))


def erase_accounts(spark: SparkSession, names: dict[str, str], accounts: DataFrame) -> DataFrame:
    """Remove ``accounts`` from the catalog tables that ``names`` gives for the
    tables above, and report the rows concerned for each column.

    A table that is concerned is stored anew, batch by batch as before, and its
    name then shows the new rows. Later refreshes must continue in that folder
    (``table_folder``), or the accounts come back. The old files stay for readers
    until their owner deletes them. A second run affects no row.
    """
    report = []
    for table, (own, link) in ACCOUNT_COLUMNS.items():
        rows = spark.table(names[table])
        marked = _matches(_matches(rows, own, accounts, "_gone"), link, accounts, "_blank")
        before, gone, blanked = marked.agg(F.count(F.lit(1)), F.count_if("_gone"), F.count_if(~F.col("_gone") & F.col("_blank"))).first()
        report += [(table, own, before, gone, before - gone)] * (own is not None) + [(table, link, before, blanked, before - gone)]
        if gone or blanked:
            kept = marked.where("NOT _gone").withColumn(link, F.when(~F.col("_blank"), F.col(link)))
            if "has_parent" in rows.columns:
                kept = kept.withColumn("has_parent", F.col("has_parent") & ~F.col("_blank"))
            folder = f"{new_run_dir(spark, 'erased_accounts')}/{table}"
            batches = ["batch"] if "batch" in rows.columns else []
            kept.select(rows.columns).write.partitionBy(*batches).parquet(folder)
            comment = spark.catalog.getTable(names[table]).description
            register_table(spark, names[table], folder, comment)
    return spark.createDataFrame(report, ERASURE_SCHEMA)
