"""Column expressions used by the cleaning, gold and analysis plans.

Everything here returns a :class:`pyspark.sql.Column` built from Spark
built-ins, so it stays inside whole-stage code generation.
"""

from storelens.functions.text import code, title, trimmed
from storelens.functions.numbers import clamp, floor_at_zero, parse_plain_decimal, parse_whole_number
from storelens.functions.timestamps import parse_pos_timestamp, utc_hours_between
from storelens.functions.rules import (
    days_to_close,
    deal_size_category,
    flag,
    gross_amount,
    has_parent,
    is_enterprise,
    is_high_probability,
    is_large_deal,
    is_low_stock,
    is_overdue,
    is_publicly_traded,
    net_amount,
)
from storelens.functions.bands import band
from storelens.functions.money import usd_text

__all__ = [
    "band",
    "code", "title", "trimmed",
    "clamp", "floor_at_zero", "parse_plain_decimal", "parse_whole_number",
    "parse_pos_timestamp", "utc_hours_between",
    "days_to_close", "deal_size_category", "flag", "gross_amount", "has_parent",
    "is_enterprise", "is_high_probability", "is_large_deal", "is_low_stock",
    "is_overdue", "is_publicly_traded", "net_amount",
    "usd_text",
]
