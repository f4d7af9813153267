"""Decayed running sums and time-decay paid credit against brute force on
made-up timelines: several visitors, rows at one instant, rows many
buckets and years apart, NULL times, and leads before any paid visit."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from clicktrail import schemas
from clicktrail.config import DEFAULT_CONFIG
from clicktrail.operators import touches as tc
from clicktrail.operators.timeline import ordered_scan
from compare import diff_rows, spark_rows

BASE = dt.datetime(2023, 1, 1)


def _rows(seed=7):
    # Made-up timeline rows for the test.
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        who = rnd.choice(["a", "a", "a", "b", "c", None])
        if rnd.random() < 0.05:
            ts = None
        elif rnd.random() < 0.1:
            ts = BASE + dt.timedelta(days=rnd.choice([0, 700]))   # repeated instants, years apart
        else:
            ts = BASE + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 400))
        rows.append((i, who, ts, rnd.randrange(0, 5), float(rnd.randrange(1, 10))))
    return rows


def _brute(rows, half_life_hours, reverse):
    out = {}
    for i, who, ts, kind, v in rows:
        if who is None or ts is None:
            continue
        total = 0.0
        for _, w2, t2, k2, v2 in rows:
            if w2 != who or t2 is None:
                continue
            ahead = (t2, k2) >= (ts, kind) if reverse else (t2, k2) <= (ts, kind)
            if ahead:
                total += v2 * 2 ** (-abs((t2 - ts).total_seconds()) / 3600 / half_life_hours)
        out[i] = total
    return out


def _check(spark, reverse):
    rows = _rows()
    # distinct (ts, kind) per visitor keeps the scan order total, as in attribution
    seen, uniq = set(), []
    for r in rows:
        if (r[1], r[2], r[3]) not in seen:
            seen.add((r[1], r[2], r[3]))
            uniq.append(r)
    df = spark.createDataFrame(uniq, "id int, who string, ts timestamp, kind int, v double")
    got = ordered_scan(df, "who", "ts", [F.col("kind")], "v", "s", how="sum",
                       reverse=reverse, half_life_hours=168.0)
    got = {r["id"]: r["s"] for r in got.where(F.col("who").isNotNull() & F.col("ts").isNotNull())
           .select("id", "s").collect()}
    want = _brute(uniq, 168.0, reverse)
    assert set(got) == set(want)
    for k, w in want.items():
        assert abs(got[k] - w) <= 1e-9 * max(1.0, abs(w)), (k, got[k], w)


def test_decayed_forward_sum(spark):
    _check(spark, reverse=False)


def test_decayed_reverse_sum(spark):
    _check(spark, reverse=True)


V = [c * 40 for c in "abc"]


def t(d, h=0):
    return dt.datetime(2024, 5, 1, h) + dt.timedelta(days=d)


def visit(v, ts, source, medium="cpc", campaign="x"):
    return (v, ts, None, source, medium, campaign, None, ts)


SESSIONS = [
    visit(V[0], t(0), "vk"), visit(V[0], t(7), "yandex"), visit(V[0], t(14), "vk", campaign="y"),
    visit(V[0], t(14), "vk", campaign="y"),                  # repeated row
    visit(V[0], t(400), "vk"),                               # long after the first lead
    visit(V[1], t(3, 5), None), visit(V[1], t(3, 5), "vk"),  # tie, NULL source
    visit(V[2], t(30), "vk"),                                # after its lead
]
LEADS = [
    (1, V[0], t(14), 1000, None, 142, t(14)),
    (2, V[0], t(401), 10, None, 143, t(401)),
    (3, V[1], t(10), 80, None, 142, t(10)),
    (3, V[1], t(10), 80, None, 142, t(10)),                  # repeated export row
    (4, V[2], t(5), 80, None, 142, t(5)),                    # before any paid visit
]


def brute_force(sessions, leads, half_life_days=7.0):
    paid = [s for s in sessions if s[4] in DEFAULT_CONFIG.paid_media and s[0] and s[1]]
    seen, out = set(), defaultdict(lambda: [0.0, 0.0])
    for lead_id, v, created, amount, _, status, _ in leads:
        if lead_id in seen:
            continue
        seen.add(lead_id)
        touches = [s for s in paid if s[0] == v and s[1] <= created]
        weights = [2 ** (-(created - s[1]).total_seconds() / 86400 / half_life_days) for s in touches]
        won = float(amount or 0) if status == DEFAULT_CONFIG.won_status else 0.0
        for s, w in zip(touches, weights):
            acc = out[(s[1].date(), s[3], s[4], s[5])]
            acc[0] += w / sum(weights)
            acc[1] += won * w / sum(weights)
    return [(*key, a[0], a[1]) for key, a in out.items()]


def test_time_decay_matches_brute_force(spark):
    sessions = spark.createDataFrame(SESSIONS, schemas.SESSIONS)
    leads = spark.createDataFrame(LEADS, schemas.LEADS)
    got = tc.time_decay_paid_attribution(tc.paid_sessions(sessions), leads)
    assert got.columns == ["visit_date", "utm_source", "utm_medium", "utm_campaign",
                           "credited_leads", "credited_revenue"]
    problems = diff_rows(spark_rows(got), brute_force(SESSIONS, LEADS))
    assert not problems, "\n".join(problems)
    # lead 1: touches 14, 7 and 0 days old weigh 1 + 1 (repeated row), 1/2 and 1/4
    first = {r[0]: r[4] for r in spark_rows(got) if r[1] == "vk" and r[3] == "x"}
    assert abs(first[t(0).date()] - 0.25 / 2.75) < 1e-12


def test_short_half_life_keeps_all_credit(spark):
    # Half an hour: the visits below lie thousands of half-lives apart.
    sessions = spark.createDataFrame(SESSIONS, schemas.SESSIONS)
    late = (5, V[0], t(900), 50, None, 142, t(900))
    leads = spark.createDataFrame([*LEADS, late], schemas.LEADS)
    got = tc.time_decay_paid_attribution(tc.paid_sessions(sessions), leads, half_life_days=1 / 48)
    by_day = {(r[0], r[1], r[3]): r[4:] for r in spark_rows(got)}
    assert abs(sum(v[0] for v in by_day.values()) - 4) < 1e-9    # leads 1, 2, 3 and 5
    assert by_day[(t(400).date(), "vk", "x")] == (2.0, 50.0)
