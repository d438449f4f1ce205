"""Ranking, top-k and prior-period windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``. Spark plans this as a per-partition
    top-k merged once (no global sort of the input)."""
    return df.orderBy(*order).limit(k)


def rank_by(df: DataFrame, measure: str, rank_col: str = "rank") -> DataFrame:
    """``1 + number of rows with a strictly greater measure`` (ties share a
    rank; NULL ranks after every value). Meant for small inputs such as a
    top-k result: a rank needs every row ahead of it, and for the rows of a
    top-k by the same measure those are all inside the top-k."""
    w = Window.orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(rank_col, F.rank().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    position_col: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.
    Spark applies the limit inside each partition before the window shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(position_col, F.row_number().over(w).cast("int"))
            .filter(F.col(position_col) <= k))


def prior_period(df: DataFrame, period: str, measure: str, out: str, step: int = 1) -> DataFrame:
    """``out`` is ``measure`` of the period ``step`` before, NULL when that
    period has no row. Meant for aggregated periods (years, months)."""
    w = Window.orderBy(F.col(period)).rangeBetween(-step, -step)
    return df.withColumn(out, F.max(measure).over(w))
