"""Position-based paid credit against a row-by-row brute force on made-up
visits and leads: one, two and four touches, ties at one instant, NULL tags,
repeated visit rows, a repeated lead row, visits after the lead and a lead
before any paid visit."""

import datetime as dt
from collections import defaultdict

from clicktrail import schemas
from clicktrail.config import DEFAULT_CONFIG
from clicktrail.operators import touches as tc
from compare import diff_rows, spark_rows

# Made-up visitors and leads for the test.
V = [c * 40 for c in "abcde"]


def t(d, h=0):
    return dt.datetime(2024, 5, d, h)


def visit(v, ts, source, medium="cpc", campaign="x"):
    return (v, ts, None, source, medium, campaign, None, ts)


SESSIONS = [
    visit(V[0], t(1), "vk"),                              # one touch
    visit(V[1], t(1), "vk"), visit(V[1], t(2), "yandex"),  # two touches
    visit(V[2], t(1), "vk"), visit(V[2], t(1), "yandex"),  # tie at the first instant
    visit(V[2], t(2), None), visit(V[2], t(2), None),      # repeated row, NULL source
    visit(V[2], t(3), "vk", campaign="y"), visit(V[2], t(3), "vk", campaign=None),
    visit(V[2], t(4), "organic", medium="organic"),        # not paid
    visit(V[2], t(9), "vk"),                               # after both leads
    visit(V[3], t(5), "vk"),                               # after its lead
    visit(V[4], t(1), "vk", medium="CPC"),                 # off-list spelling: not paid
]
LEADS = [
    (1, V[0], t(2), 100, None, 142, t(2)),
    (2, V[1], t(3), 50, None, 143, t(3)),
    (3, V[2], t(3, 12), 300, None, 142, t(3)),
    (3, V[2], t(3, 12), 300, None, 142, t(3)),                # repeated export row
    (4, V[2], t(2, 12), None, None, 142, t(2)),               # won without amount
    (5, V[3], t(4), 70, None, 142, t(4)),                     # before any paid visit
    (6, V[4], t(4), 70, None, 142, t(4)),
]


def brute_force(sessions, leads):
    paid = [s for s in sessions if s[4] in DEFAULT_CONFIG.paid_media and s[0] and s[1]]
    seen, out = set(), defaultdict(lambda: [0.0, 0.0])
    for lead_id, v, created, amount, _, status, _ in leads:
        if lead_id in seen or v is None or created is None:
            continue
        seen.add(lead_id)
        touches = [s for s in paid if s[0] == v and s[1] <= created]
        # time order; at one instant the smallest tags come last (NULL counts as largest)
        for i in (5, 4, 3):
            touches.sort(key=lambda s: (s[i] is None, s[i] or ""), reverse=True)
        touches.sort(key=lambda s: s[1])
        k = len(touches)
        won = float(amount or 0) if status == DEFAULT_CONFIG.won_status else 0.0
        for pos, s in enumerate(touches):
            if k <= 2:
                share = 1.0 / k
            elif pos in (0, k - 1):
                share = 0.4
            else:
                share = 0.2 / (k - 2)
            acc = out[(s[1].date(), s[3], s[4], s[5])]
            acc[0] += share
            acc[1] += won * share
    return [(*key, a[0], a[1]) for key, a in out.items()]


def test_position_based_matches_brute_force(spark):
    sessions = spark.createDataFrame(SESSIONS, schemas.SESSIONS)
    leads = spark.createDataFrame(LEADS, schemas.LEADS)
    got = tc.position_based_paid_attribution(tc.paid_sessions(sessions), leads)
    assert got.columns == ["visit_date", "utm_source", "utm_medium", "utm_campaign",
                           "credited_leads", "credited_revenue"]
    want = brute_force(SESSIONS, LEADS)
    problems = diff_rows(spark_rows(got), want)
    assert not problems, "\n".join(problems)
    # every lead with a paid touch at or before it is credited exactly once
    assert abs(sum(r[4] for r in want) - 4.0) < 1e-9


def test_first_and_last_touch_of_a_long_journey(spark):
    sessions = spark.createDataFrame(SESSIONS, schemas.SESSIONS)
    leads = spark.createDataFrame([LEADS[2]], schemas.LEADS)
    rows = {(r[1], r[3]): r[4] for r in spark_rows(
        tc.position_based_paid_attribution(tc.paid_sessions(sessions), leads))}
    # six touches: the first is yandex at the first instant (largest tags), the last is
    # vk/y at the last instant (the last-paid-click winner); four middle touches share 20%.
    assert abs(rows[("yandex", "x")] - 0.4) < 1e-12
    assert abs(rows[("vk", "y")] - 0.4) < 1e-12
    assert abs(rows[("vk", "x")] - 0.05) < 1e-12
    assert abs(rows[(None, "x")] - 0.1) < 1e-12
    assert abs(rows[("vk", None)] - 0.05) < 1e-12


def test_paid_touches_per_lead(spark):
    sessions = spark.createDataFrame(SESSIONS, schemas.SESSIONS)
    leads = spark.createDataFrame(LEADS, schemas.LEADS)
    got = sorted(spark_rows(tc.paid_touches_per_lead(tc.paid_sessions(sessions), leads)),
                 key=lambda r: (r[1], r[0] or ""))
    # lead 1: one vk touch; lead 2: two touches, won by yandex, lost; lead 4: four touches
    # up to day 2 noon, won by the NULL source (latest instant); lead 3: six touches, won
    # by vk/y (the latest instant, smallest tags).  Leads 5 and 6 have no paid touch.
    assert got == [("vk", 1, 1, 1, 100), ("yandex", 2, 1, 0, 0), (None, 4, 1, 1, 0), ("vk", 6, 1, 1, 300)]
