"""Weekly new-visitor retention on a hand-worked example with a week that
crosses the new year, repeated visits, and rows without visitor or time."""

import datetime as dt

from clicktrail import schemas
from clicktrail.plans import analysis as an


def visit(v, ts):
    return (v, ts, None, "vk", "cpc", "x", None, ts)


def test_weekly_new_visitor_retention(spark):
    # Made-up visits for the test.  Week of Mon 2024-12-30 holds a, b and c;
    # a comes back in the next week (twice) and two weeks later, b two weeks later.
    # d is new in the week of 2025-01-06 and returns the week after.
    rows = [
        visit("a", dt.datetime(2024, 12, 30, 9)), visit("b", dt.datetime(2025, 1, 1, 23)),
        visit("c", dt.datetime(2025, 1, 5, 23, 59)),
        visit("a", dt.datetime(2025, 1, 6)), visit("a", dt.datetime(2025, 1, 7)),
        visit("d", dt.datetime(2025, 1, 8)),
        visit("a", dt.datetime(2025, 1, 13)), visit("b", dt.datetime(2025, 1, 19)),
        visit("d", dt.datetime(2025, 1, 14)),
        visit(None, dt.datetime(2025, 1, 14)), visit("e", None),
    ]
    df = an.weekly_new_visitor_retention(spark.createDataFrame(rows, schemas.SESSIONS))
    assert df.columns == ["cohort_week", "weeks_after", "cohort_visitors", "returning_visitors", "retention"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == [
        (dt.date(2024, 12, 30), 1, 3, 1, 1 / 3),
        (dt.date(2024, 12, 30), 2, 3, 2, 2 / 3),
        (dt.date(2025, 1, 6), 1, 1, 1, 1.0),
    ]
