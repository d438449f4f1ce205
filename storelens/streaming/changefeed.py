"""Current-state tables merged from CRM change feeds, batch by batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from storelens.functions.text import code
from storelens.operators.changefeed import reduce_images
from storelens.schemas import CHANGE_TYPE_COLUMN, COMMIT_COLUMN
from storelens.sources.tables import stream_parquet
from storelens.streaming.sinks import VersionedTable, run_available

ACCOUNT_STATE_COLUMNS = ["Id", "Name", "Type", "Active__c", "AnnualRevenue", "NumberOfEmployees",
                         "ParentId", "LastModifiedDate"]
OPPORTUNITY_STATE_COLUMNS = ["Id", "AccountId", "Name", "StageName", "Amount", "IsClosed", "IsWon",
                             "CloseDate", "LastModifiedDate"]


def _state_schema(feed_schema: T.StructType, key: str, columns: Sequence[str]) -> T.StructType:
    fields = [T.StructField(c, feed_schema[c].dataType) for c in columns]
    return T.StructType(fields + [T.StructField(COMMIT_COLUMN, T.LongType()),
                                  T.StructField("removed", T.BooleanType())])


def merge_change_feed(spark: SparkSession, feed_path: str, state_path: str, checkpoint: str,
                      key: str, columns: Sequence[str]) -> DataFrame:
    """Upsert each micro-batch of a change feed into a current-state table and
    return the rows present now.

    Rows apply in commit order: an insert or update sets the key's image, a
    delete (or IsDeleted) removes it, and within one commit a removal wins.
    Removed keys stay in the state as tombstones, so a late or replayed batch
    can never resurrect them; merging a batch twice changes nothing.
    """
    feed = stream_parquet(spark, feed_path)
    table = VersionedTable(spark, state_path, _state_schema(feed.schema, key, columns))

    def process(batch: DataFrame, batch_id: int) -> None:
        changes = (batch.withColumn(key, code(key)).filter(F.col(key).isNotNull())
                   .withColumn("removed", (F.col(CHANGE_TYPE_COLUMN) == F.lit("delete"))
                               | F.coalesce(F.col("IsDeleted"), F.lit(False)))
                   .select(*columns, COMMIT_COLUMN, "removed"))
        previous = table.read_version(batch_id - 1)
        merged = reduce_images(previous.unionByName(changes), key, columns)
        table.write_version(merged, batch_id)

    run_available(feed, process, checkpoint)
    return table.read_current().filter(~F.col("removed")).drop("removed")
