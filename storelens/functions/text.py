"""Text standardisation rules.

Spark's ``trim`` removes the space character only (tabs survive), and
``initcap`` upper-cases a letter at the start of the value or after a space and
lower-cases every other letter, so ``B2B`` becomes ``B2b``. Both preserve NULL,
which lets required-field filters run on the raw column (and reach the scan).
"""

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c) -> Column:
    """Identifier or code: outer spaces trimmed, upper-cased."""
    return F.upper(F.trim(_col(c)))


def title(c) -> Column:
    """Name-like text: outer spaces trimmed, then title case."""
    return F.initcap(F.trim(_col(c)))


def trimmed(c) -> Column:
    """Outer spaces trimmed, case kept."""
    return F.trim(_col(c))
