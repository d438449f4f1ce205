"""Keeping a copy equal to a source that also changes and deletes rows.

The source keeps no change log and no time of change. Its rows are dealt into
parts by their key, and each part has a checksum, kept beside the copy. One narrow
pass over the source tells which parts differ; only these are compared row by row
and written again. The copy's other parts are neither read nor moved.

Parts are written to new folders. A list of the current folders is written last,
so readers see the old copy or the new one, and a run that was stopped can simply
be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from storelens.runtime import path_exists

PARTS = 64
_LIST = "part int, folder string, rows long, checksum decimal(38,0), version int"


def _row_hash(columns: list[str]) -> Column:
    """A hash of whole rows that also tells which values are NULL."""
    return F.xxhash64(*(f"`{c}`" for c in columns), *(F.isnull(f"`{c}`") for c in columns))


class Mirror:
    """The copy under ``path`` of a table whose rows are known by ``key``, which may
    repeat or be NULL. ``parts`` is fixed by the first run: about one for every few
    hundred thousand rows."""

    def __init__(self, spark: SparkSession, path: str, key: str, parts: int = PARTS):
        self.spark, self.path, self.key, self.parts = spark, path, key, parts

    def _current(self) -> tuple[int, dict[int, tuple]]:
        """The newest list's number and its rows by part."""
        if not path_exists(self.spark, f"{self.path}/lists"):
            return 0, {}
        rows = self.spark.read.schema(_LIST).parquet(f"{self.path}/lists").collect()  # one row for each part and run kept
        newest = max((row["version"] for row in rows), default=0)
        return newest, {row["part"]: row for row in rows if row["version"] == newest}

    def _read(self, folders: list[str], like: DataFrame) -> DataFrame:
        return self.spark.read.schema(like.schema).parquet(*folders) if folders else like.limit(0)

    def read(self, like: DataFrame) -> DataFrame:
        """All rows of the copy; ``like`` gives their columns."""
        return self._read([row["folder"] for row in self._current()[1].values() if row["rows"]], like)

    def refresh(self, source: DataFrame) -> DataFrame:
        """Bring the copy in line with ``source``. Returns one row for each key whose
        rows differed: ``change`` (added, changed or deleted), and the key's
        ``copied_rows`` and ``source_rows`` before."""
        version, known = self._current()
        part = F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")
        dealt = source.withColumn("_part", part)
        sums = dealt.groupBy("_part").agg(F.count(F.lit(1)), F.sum(_row_hash(source.columns).cast("decimal(38,0)")).cast("decimal(38,0)"))
        found = dict.fromkeys(range(self.parts), (0, None)) | {number: (rows, checksum) for number, rows, checksum in sums.collect()}
        stale = [p for p, now in found.items() if p not in known or now != (known[p]["rows"], known[p]["checksum"])]
        run = f"{self.path}/runs/{uuid.uuid4().hex}"
        changed = dealt.where(F.col("_part").isin(stale))
        self._compare(self._read([known[p]["folder"] for p in stale if p in known and known[p]["rows"]], source), changed.drop("_part")).write.parquet(f"{run}/report")
        changed.repartition("_part").write.partitionBy("_part").parquet(f"{run}/rows")
        kept = [tuple(row)[:4] for p, row in known.items() if p not in stale]
        new = [(p, f"{run}/rows/_part={p}", *found[p]) for p in stale]
        self.spark.createDataFrame(kept + new, _LIST.rpartition(",")[0]).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/lists/version={version + 1}")
        return self.spark.read.parquet(f"{run}/report")

    def _compare(self, copied: DataFrame, source: DataFrame) -> DataFrame:
        side = lambda df, own, other: df.withColumns({own: F.lit(1), other: F.lit(0)})
        both = side(copied, "_copied", "_source").unionByName(side(source, "_source", "_copied"))
        times = both.groupBy(*(f"`{c}`" for c in source.columns)).agg(F.sum("_copied").alias("_copied"), F.sum("_source").alias("_source"))
        keys = times.groupBy(self.key).agg(F.sum("_copied").alias("copied_rows"), F.sum("_source").alias("source_rows"),
                                           F.max(F.col("_copied") != F.col("_source")).alias("_differs"))
        change = F.when(F.col("copied_rows") == 0, "added").when(F.col("source_rows") == 0, "deleted").otherwise("changed")
        return keys.where("_differs").select(self.key, change.alias("change"), "copied_rows", "source_rows")
