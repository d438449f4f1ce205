"""Bands of a number, such as customers by headcount."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from storelens.functions.text import _col


def band(c, limits: Sequence[float], text: Callable[[float], str] = str) -> Column:
    """The band of ``c`` between ascending ``limits``: ``Up to <limit>`` for the
    first limit that it doesn't exceed, ``Over <last limit>`` above all of them,
    ``Unknown`` for NULL."""
    if not limits or list(limits) != sorted(set(limits)):
        raise ValueError("band limits must ascend")
    c = _col(c)
    found = F.when(c.isNull(), F.lit("Unknown"))
    for limit in limits:
        found = found.when(c <= limit, F.lit(f"Up to {text(limit)}"))
    return found.otherwise(F.lit(f"Over {text(limits[-1])}"))


def even_limits(df: DataFrame, column: str, bands: int, error: float = 0.001) -> list:
    """Limits that deal the rows of ``df`` into up to ``bands`` bands of near-equal
    size: each band's share is off by at most twice ``error``, apart from rows of
    equal value, which stay together. Spark merges quantile summaries of all tasks."""
    shares = [i / bands for i in range(1, bands)]
    found, = df.agg(F.percentile_approx(column, shares, round(1 / error))).first()
    return sorted(set(found or []))
