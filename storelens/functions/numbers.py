"""Numeric repair and text-to-number parsing."""

from pyspark.sql import Column, functions as F

from storelens.functions.text import _col

# Accepted shapes of numeric text in landed files.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def floor_at_zero(c) -> Column:
    """Negative values become 0; NULL stays NULL (unlike ``greatest(c, 0)``)."""
    c = _col(c)
    return F.when(c < 0, F.lit(0)).otherwise(c)


def clamp(c, lo, hi) -> Column:
    """Bound a value to ``[lo, hi]``; NULL stays NULL."""
    c = _col(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def parse_whole_number(c) -> Column:
    """Integer from text that, ignoring outer spaces, is an optionally signed
    whole number; anything else (``2.7``, ``two``, overflow) is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("int"))


def parse_plain_decimal(c, precision: int = 12, scale: int = 2) -> Column:
    """Decimal from text that is a plain signed decimal number (no thousands
    separators, exponents or currency signs); anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast(f"decimal({precision},{scale})"))
