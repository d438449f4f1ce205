"""Column cleaning applied to whole DataFrames.

Each helper adds one projection; Catalyst collapses consecutive projections, so
chaining them costs nothing at run time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, functions as F

from storelens.functions import numbers, text


def normalize_codes(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim and upper-case identifier and code columns."""
    return df.withColumns({c: text.code(c) for c in cols})


def normalize_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim and title-case name-like columns."""
    return df.withColumns({c: text.title(c) for c in cols})


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim outer spaces, keeping case."""
    return df.withColumns({c: text.trimmed(c) for c in cols})


def floor_at_zero(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace negative values with 0, keeping NULL."""
    return df.withColumns({c: numbers.floor_at_zero(c) for c in cols})


def clamp(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Bound ``col`` to ``[lo, hi]``, keeping NULL."""
    return df.withColumn(col, numbers.clamp(col, lo, hi))


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows missing any required field. Blank strings are kept."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.filter(cond)


def drop_deleted(df: DataFrame, flag: str = "IsDeleted") -> DataFrame:
    """Keep rows whose deletion flag is false; NULL counts as deleted."""
    return df.filter(F.col(flag) == F.lit(False))


def keep_active(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows whose ``col`` equals ``value`` exactly."""
    return df.filter(F.col(col) == F.lit(value))


def stamp(df: DataFrame, source: str, processed_at: Column | None = None) -> DataFrame:
    """Add ``processed_at`` (the run's clock unless given) and ``data_source``."""
    return df.withColumns({
        "processed_at": processed_at if processed_at is not None else F.current_timestamp(),
        "data_source": F.lit(source),
    })


def project(df: DataFrame, mapping: Mapping[str, str | Column] | Iterable[str]) -> DataFrame:
    """Select, order and rename columns: ``{output: source column or Column}``."""
    if isinstance(mapping, Mapping):
        return df.select([(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])
    return df.select(list(mapping))
