"""Distributed dense numbering of a sorted column.

A global ``row_number()`` window pulls every row into one task. Here the rows
are range-partitioned and sorted within partitions, and stored with their place
in that order. The number of rows in each partition, one figure for each, turns
the place inside a partition into a global position. Because the sorted rows are
stored first, the partitions cannot change between counting and numbering, even
if an executor is lost.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, functions as F

from storelens.runtime import new_run_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_and_count(df: DataFrame, order_col: str, ordinal_col: str = "ordinal",
                     partitions: int | None = None) -> tuple[DataFrame, int]:
    """The rows of :func:`number_sorted`, and how many there are."""
    spark, path = df.sparkSession, f"{new_run_dir(df.sparkSession, 'ordinals')}/sorted"
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.select(order_col)
     .repartitionByRange(n, F.col(order_col).asc_nulls_first())
     .sortWithinPartitions(F.col(order_col).asc_nulls_first())
     .withColumn("_row_id", F.monotonically_increasing_id()).write.parquet(path))
    local = spark.read.parquet(path).select(
        order_col,
        F.shiftright("_row_id", _POSITION_BITS).alias("_part"),
        F.col("_row_id").bitwiseAND((1 << _POSITION_BITS) - 1).alias("_pos"),
    )
    # One figure for each partition: a proven size bound, so collecting and broadcasting are safe.
    counts = sorted(local.groupBy("_part").count().collect())
    before = accumulate((rows for _, rows in counts), initial=0)
    offsets = spark.createDataFrame([(part, start) for (part, _), start in zip(counts, before)], "_part long, _offset long")
    numbered = (local.join(F.broadcast(offsets), "_part")
                .select((F.col("_offset") + F.col("_pos")).alias(ordinal_col), order_col))
    return numbered, sum(rows for _, rows in counts)


def number_sorted(df: DataFrame, order_col: str, ordinal_col: str = "ordinal",
                  partitions: int | None = None) -> DataFrame:
    """``(ordinal, order_col)``: ordinals 0..N-1 without gaps in ascending
    ``order_col`` order; equal values take consecutive ordinals."""
    return number_and_count(df, order_col, ordinal_col, partitions)[0]
