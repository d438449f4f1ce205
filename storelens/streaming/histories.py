"""Tables derived from each record's whole change history, kept up to date by stream.

Every micro-batch stores its changes, merged to one row per record and moment,
and derives the result anew for the records it touches, from all their changes
so far. The newest batch that touched a record holds its valid result. So the
outcome depends neither on batch boundaries nor on the order of arrival, and a
replayed batch replaces its own folders with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from storelens.functions.text import code
from storelens.operators import cleaning
from storelens.plans.silver import ACCOUNT_FLOOR_COLUMNS, ACCOUNT_TEXT_COLUMNS
from storelens.schemas import CHANGE_TYPE_COLUMN, COMMIT_COLUMN
from storelens.streaming.sinks import run_available, write_batch

CUSTOMER_ATTRIBUTES = {
    "customer_name": "Name", "customer_type": "Type", "industry": "Industry", "billing_country": "BillingCountry",
    "annual_revenue": "AnnualRevenue", "number_of_employees": "NumberOfEmployees", "is_active": "is_active",
}


def maintain_history(spark: SparkSession, changes: DataFrame, key: str, merge: Callable[[DataFrame], DataFrame],
                     derive: Callable[[DataFrame], DataFrame], path: str, checkpoint: str) -> DataFrame:
    """Apply ``derive`` to the merged changes of every ``key`` of a stream.

    ``merge`` reduces rows to one per key and moment; merging merged rows again
    must give the same as merging all rows at once.
    """
    stored, results = f"{path}/changes", f"{path}/result"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(merge(batch), stored, batch_id)
        so_far = spark.read.parquet(stored).where(F.col("batch") <= batch_id)
        touched = so_far.where(F.col("batch") == batch_id).select(key).distinct()
        write_batch(derive(merge(so_far.join(touched, key, "left_semi"))), results, batch_id)

    run_available(changes, process, checkpoint)
    newest = spark.read.parquet(stored).groupBy(key).agg(F.max("batch").alias("batch"))
    return spark.read.parquet(results).join(newest, [key, "batch"], "left_semi").drop("batch")


def _removed() -> Column:
    return (F.col(CHANGE_TYPE_COLUMN) == "delete") | F.coalesce("IsDeleted", F.lit(False))


def deal_changes(feed: DataFrame) -> DataFrame:
    """When each deal changed, its owner then, and whether the change ended it."""
    return feed.where("Id IS NOT NULL").select(
        code("Id").alias("opportunity_id"), F.col("LastModifiedDate").alias("changed_at"),
        F.struct(COMMIT_COLUMN, code("OwnerId").alias("owner_id")).alias("last"),
        (_removed() | F.coalesce("IsClosed", F.lit(False))).alias("ended"))


def merge_deal_changes(changes: DataFrame) -> DataFrame:
    """One row per deal and time: the last commit's owner; one ending row ends the deal."""
    return changes.groupBy("opportunity_id", "changed_at").agg(F.max("last").alias("last"), F.max("ended").alias("ended"))


def quiet_spells(changes: DataFrame, days: int = 30) -> DataFrame:
    """Changes that leave a deal open and are followed by none within ``days``."""
    following = F.lead("changed_at").over(Window.partitionBy("opportunity_id").orderBy("changed_at"))
    return (changes.withColumn("resumed_at", following)
            .where(~F.col("ended") & (F.col("resumed_at").isNull() | (F.col("resumed_at") > F.col("changed_at") + F.expr(f"INTERVAL {days * 24} HOURS"))))
            .select("opportunity_id", F.col("changed_at").alias("quiet_since"), "last.owner_id", "resumed_at"))


def quiet_deals(spark: SparkSession, feed: DataFrame, path: str, checkpoint: str, as_of, days: int = 30) -> DataFrame:
    """Deals that stayed open without a change for ``days`` days that ended before ``as_of``.

    Spells are stored as soon as their first day is known and show up once their
    time has passed; a change that arrives late takes back the spell it interrupts.
    """
    spells = maintain_history(spark, deal_changes(feed), "opportunity_id", merge_deal_changes,
                              lambda changes: quiet_spells(changes, days), path, checkpoint)
    return spells.where(F.col("quiet_since") + F.expr(f"INTERVAL {days * 24} HOURS") < F.lit(as_of).cast("timestamp"))


def customer_changes(feed: DataFrame) -> DataFrame:
    """The cleaned image of a customer in each row of the account feed."""
    clean = cleaning.normalize_text(feed.where("Id IS NOT NULL"), ACCOUNT_TEXT_COLUMNS)
    clean = cleaning.floor_at_zero(clean, ACCOUNT_FLOOR_COLUMNS)
    clean = clean.withColumn("is_active", F.coalesce(F.col("Active__c") == "Yes", F.lit(False)))
    image = F.struct(F.col("LastModifiedDate").alias("changed_at"), *(F.col(c).alias(name) for name, c in CUSTOMER_ATTRIBUTES.items()))
    return clean.select(code("Id").alias("customer_id"), COMMIT_COLUMN, image.alias("image"), _removed().alias("removed"))


def merge_customer_changes(changes: DataFrame) -> DataFrame:
    """One image per customer and commit: a removal wins, then the latest change."""
    return changes.groupBy("customer_id", COMMIT_COLUMN).agg(F.max("image").alias("image"), F.max("removed").alias("removed"))


def customer_versions(changes: DataFrame) -> DataFrame:
    """Spans of commits through which a customer's attributes stayed the same."""
    in_order = Window.partitionBy("customer_id").orderBy(COMMIT_COLUMN)
    state = F.when(~F.col("removed"), F.struct(*(f"image.{c}" for c in CUSTOMER_ATTRIBUTES)))
    turns = (changes.withColumn("state", state).withColumn("before", F.lag("state").over(in_order))
             .where(~F.col("state").eqNullSafe(F.col("before"))))
    return (turns.withColumn("to_commit", F.lead(COMMIT_COLUMN).over(in_order)).where(~F.col("removed"))
            .select("customer_id", F.col(COMMIT_COLUMN).alias("from_commit"), "to_commit", "image.*"))


def customer_history(spark: SparkSession, feed: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Every version of each customer, with the commits between which it was valid."""
    return maintain_history(spark, customer_changes(feed), "customer_id", merge_customer_changes, customer_versions, path, checkpoint)
