"""Running streams to completion and writing micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from storelens.runtime import path_exists


def drain(query) -> None:
    """Block until a stream started with ``availableNow`` has processed all
    available input, and surface its failure if it had one."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def run_available(stream: DataFrame, process_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Feed every available micro-batch of ``stream`` to ``process_batch``,
    resuming from ``checkpoint``, then stop."""
    query = (stream.writeStream.foreachBatch(process_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    drain(query)


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int, cluster_by: Sequence[str] = ()) -> None:
    """Write one micro-batch to its own folder, replacing what a failed
    attempt of the same batch left. Rows are range-partitioned and sorted by
    ``cluster_by`` so readers can skip files by those keys; a hash of the first
    column spreads keys with few values over all tasks."""
    if cluster_by:
        spread = F.xxhash64(df.columns[0])
        df = df.repartitionByRange(*cluster_by, spread).sortWithinPartitions(*cluster_by)
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: StructType | None = None,
                 before: int | None = None) -> DataFrame:
    """Rows of a table written batch by batch (optionally only batches before
    ``before``), without the batch column."""
    reader = spark.read.option("mergeSchema", "true")
    if schema is not None:
        from pyspark.sql.types import LongType, StructField
        reader = spark.read.schema(StructType(list(schema.fields) + [StructField("batch", LongType())]))
    df = reader.parquet(path)
    if before is not None:
        df = df.filter(F.col("batch") < before)
    return df.drop("batch")


def create_database(spark: SparkSession, name: str, catalog_root: str | None = None) -> None:
    location = f" LOCATION '{catalog_root}/{name}.db'" if catalog_root else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{location}")


def table_folder(spark: SparkSession, name: str) -> str:
    """Where a catalog table is stored now."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def _same_folder(spark: SparkSession, a: str, b: str) -> bool:
    def qualified(path: str) -> str:
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()
    return qualified(a) == qualified(b)


def register_table(spark: SparkSession, name: str, path: str, comment: str | None = None,
                   catalog_root: str | None = None) -> None:
    """Expose the table folder at ``path`` as catalog table ``name`` with a
    comment, in place of an earlier registration. The table is external, so
    replacing it never touches data; folders of batches become its partitions.
    A table whose columns stay the same only moves its location or, if it has
    partitions, takes up new ones, so readers find the name at any time. It is
    missing for a moment only if columns change or partitions move elsewhere."""
    db, _, _ = name.rpartition(".")
    if db:
        create_database(spark, db, catalog_root)
    exists = spark.catalog.tableExists(name)
    partitioned = exists and any(c.isPartition for c in spark.catalog.listColumns(name))
    types = lambda df: [(f.name, f.dataType) for f in df.schema]
    same = exists and types(spark.table(name)) == types(spark.read.option("mergeSchema", "true").parquet(path))
    if same and not partitioned:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    elif same and _same_folder(spark, table_folder(spark, name), path):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        spark.catalog.refreshTable(name)
    else:
        if exists:
            spark.sql(f"DROP TABLE {name}")
        spark.sql(f"CREATE TABLE {name} USING parquet OPTIONS (mergeSchema 'true') LOCATION '{path}'")
        if any(c.isPartition for c in spark.catalog.listColumns(name)):
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    if comment:
        escaped = comment.replace("'", "\\'")
        spark.sql(f"COMMENT ON TABLE {name} IS '{escaped}'")


class VersionedTable:
    """A table kept as whole versions, one per micro-batch.

    Version ``n`` is computed from version ``n - 1`` and batch ``n`` and
    written to its own folder, so replaying batch ``n`` rewrites version ``n``
    identically. ``current`` names the newest complete version.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def version_path(self, n: int) -> str:
        return f"{self.path}/version={n}"

    def read_version(self, n: int) -> DataFrame:
        if n < 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.version_path(n))

    def write_version(self, df: DataFrame, n: int) -> None:
        df.select([f.name for f in self.schema.fields]).write.mode("overwrite").parquet(self.version_path(n))
        self.spark.createDataFrame([(n,)], "version long").coalesce(1).write.mode("overwrite").json(
            f"{self.path}/current")

    def current_version(self) -> int:
        if not path_exists(self.spark, f"{self.path}/current"):
            return -1
        row = self.spark.read.schema("version long").json(f"{self.path}/current").first()
        return -1 if row is None else int(row["version"])

    def read_current(self) -> DataFrame:
        return self.read_version(self.current_version())
