"""Display formatting of money."""

from pyspark.sql import Column, functions as F

from storelens.functions.text import _col


def usd_text(c) -> Column:
    """``$`` plus the value rounded half-up to cents with comma thousands
    separators, e.g. ``$1,234,567.50`` or ``$-1,234.50``; NULL stays NULL.

    ``format_number`` rounds half-even, so the half-up rounding happens first
    and ``format_number`` only inserts separators into an exact cent value.
    """
    return F.concat(F.lit("$"), F.format_number(F.round(_col(c), 2), 2))
