"""CRM change feeds: skipping change commits and keeping a current state.

The CRM sources arrive as change feeds: every row carries the commit that
produced it (``commit_version``) and the commit's operation (``change_type``:
insert, update or delete). A commit holds a single operation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from storelens.functions.text import code
from storelens.schemas import CHANGE_TYPE_COLUMN, COMMIT_COLUMN

CHANGE_OPERATIONS = ("update", "delete")


def skip_change_commits(df: DataFrame, commit_col: str = COMMIT_COLUMN,
                        op_col: str = CHANGE_TYPE_COLUMN) -> DataFrame:
    """Keep rows of append-only commits: every row of a commit holding any
    update or delete is ignored, so downstream appends never see rewrites.

    Works on batch DataFrames, including each micro-batch of a stream when a
    commit lands inside one micro-batch. The set of change commits is a
    distinct projection (partially aggregated before its shuffle), far
    smaller than the feed, so the anti-join can be broadcast when it is small.
    """
    changed = df.filter(F.col(op_col).isin(*CHANGE_OPERATIONS)).select(commit_col).distinct()
    return df.join(changed, on=commit_col, how="left_anti")


def _is_removal(op_col: str, deleted_col: str):
    return (F.col(op_col) == F.lit("delete")) | F.coalesce(F.col(deleted_col), F.lit(False))


def latest_images(changes: DataFrame, key: str, columns: Sequence[str], *,
                  commit_col: str = COMMIT_COLUMN, op_col: str = CHANGE_TYPE_COLUMN,
                  deleted_col: str = "IsDeleted", modified_col: str = "LastModifiedDate") -> DataFrame:
    """Reduce change rows to one row per cleaned key: the image of the last
    commit touching it. Within that commit a removal wins, then the latest
    ``modified_col``. The result keeps removals as tombstones (``removed``) so
    later merges stay order-independent.

    The reduction is a ``max_by`` per key, which Spark aggregates partially
    before the shuffle, so a key with many changes never lands whole in one
    task.
    """
    keyed = (changes
             .withColumn(key, code(key))
             .filter(F.col(key).isNotNull())
             .withColumn("removed", _is_removal(op_col, deleted_col)))
    return reduce_images(keyed, key, columns, commit_col=commit_col, modified_col=modified_col)


def reduce_images(keyed: DataFrame, key: str, columns: Sequence[str], *,
                  commit_col: str = COMMIT_COLUMN, modified_col: str = "LastModifiedDate") -> DataFrame:
    """``max_by`` reduction of rows already carrying ``removed`` and a clean key."""
    payload = [c for c in columns if c != key]
    ordering = F.struct(F.col(commit_col), F.col("removed"), F.col(modified_col))
    image = F.struct(*[F.col(c) for c in payload], F.col(commit_col), F.col("removed"))
    return (keyed.groupBy(key)
            .agg(F.max_by(image, ordering).alias("_image"))
            .select(key, *[F.col(f"_image.{c}").alias(c) for c in payload],
                    F.col(f"_image.{commit_col}").alias(commit_col), F.col("_image.removed").alias("removed")))


def current_state(changes: DataFrame, key: str, columns: Sequence[str], **kw) -> DataFrame:
    """One row per key present after applying every commit in order."""
    return (latest_images(changes, key, columns, **kw)
            .filter(~F.col("removed")).drop("removed"))
