"""Business flags and derived amounts.

Every flag is false, never NULL, when its condition is unknown.
"""

from pyspark.sql import Column, functions as F

from storelens.functions.text import _col

# Thresholds of the business rules.
ENTERPRISE_MIN_REVENUE = 1_000_000   # annual revenue strictly above
ENTERPRISE_MIN_EMPLOYEES = 500       # employees strictly above
LARGE_DEAL_AMOUNT = 100_000          # amount at or above
HIGH_PROBABILITY = 75                # probability at or above
SMALL_DEAL_BELOW = 10_000            # deal size bands: Small < 10,000 <= Medium < 100,000 <= Large


def flag(condition: Column) -> Column:
    """A boolean that is false when ``condition`` is NULL."""
    return F.coalesce(condition, F.lit(False))


def gross_amount(quantity, price) -> Column:
    return _col(quantity) * _col(price)


def net_amount(gross, discount) -> Column:
    return _col(gross) - _col(discount)


def is_low_stock(stock, reorder_level) -> Column:
    return flag(_col(stock) <= _col(reorder_level))


def is_enterprise(revenue, employees) -> Column:
    return flag((_col(revenue) > ENTERPRISE_MIN_REVENUE) | (_col(employees) > ENTERPRISE_MIN_EMPLOYEES))


def has_parent(parent_id) -> Column:
    return _col(parent_id).isNotNull()


def is_publicly_traded(ticker) -> Column:
    """A blank ticker still counts as traded; only NULL does not."""
    return _col(ticker).isNotNull()


def is_large_deal(amount) -> Column:
    return flag(_col(amount) >= LARGE_DEAL_AMOUNT)


def is_high_probability(probability) -> Column:
    return flag(_col(probability) >= HIGH_PROBABILITY)


def is_overdue(is_closed, close_date, as_of) -> Column:
    """Open (IsClosed false) and due before ``as_of``."""
    return flag(~_col(is_closed) & (_col(close_date) < _col(as_of)))


def deal_size_category(amount) -> Column:
    a = _col(amount)
    return (
        F.when(a < SMALL_DEAL_BELOW, F.lit("Small"))
        .when(a < LARGE_DEAL_AMOUNT, F.lit("Medium"))
        .when(a >= LARGE_DEAL_AMOUNT, F.lit("Large"))
        .otherwise(F.lit("Unknown"))
    )


def days_to_close(close_date, as_of) -> Column:
    """Signed days from ``as_of`` to the close date; set for closed deals too."""
    return F.datediff(_col(close_date), _col(as_of))
