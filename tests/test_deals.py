"""Near names against all pairs, and closing shares of a few made-up deals."""

import datetime as dt
import random
from storelens.plans.deals import closing_times


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_open_deals_count_as_unfinished(spark):
    day = lambda n: dt.date(2026, 1, 1) + dt.timedelta(n)
    created = dt.datetime(2026, 1, 1, 12)
    rows = [(5, True, True, day(10), created), (5, True, False, day(20), created), (5, False, None, None, created),
            (5, None, None, day(5), dt.datetime(2026, 1, 21)), (-1, True, True, day(99), created), (5, True, True, day(3), dt.datetime(2027, 1, 1))]
    deals = spark.createDataFrame(rows, "Amount int, IsClosed boolean, IsWon boolean, CloseDate date, CreatedDate timestamp")
    found = [tuple(r) for r in closing_times(deals, day(30)).orderBy("age_days").collect()]
    # At 10 days four deals are that old or older besides the youngest; at 20 days three.
    assert found == [("Small", 10, 5, 1, 1, 0.8, 0.2), ("Small", 20, 3, 1, 0, 0.8 * (1 - 1 / 3), 0.2)]
