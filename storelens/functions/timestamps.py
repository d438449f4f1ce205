"""Point-of-sale timestamp parsing.

Sale times arrive as ``dd-MMM-yyyy hh.mm.ss a`` text: a two-digit day, an
English three-letter month, a 12-hour clock with dots, and AM/PM, e.g.
``03-Feb-2024 12.05.09 AM``. They are UTC wall-clock times. The offset is
appended before parsing so the instant does not depend on the session zone.
"""

from pyspark.sql import Column, functions as F

from storelens.functions.text import _col

POS_TIMESTAMP_FORMAT = "dd-MMM-yyyy hh.mm.ss a"
POS_TIMESTAMP_PATTERN = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}\.[0-9]{2}\.[0-9]{2} [AaPp][Mm]\z"


def parse_pos_timestamp(c) -> Column:
    """UTC timestamp from point-of-sale text; any other shape is NULL."""
    c = _col(c)
    return F.when(
        c.rlike(POS_TIMESTAMP_PATTERN),
        F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(POS_TIMESTAMP_FORMAT + " Z")),
    )


def utc_hours_between(start, end) -> Column:
    """``end - start`` in hours, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(3_600_000_000.0)
