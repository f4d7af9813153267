"""Channel models against independent brute-force computations on made-up journeys."""

import datetime as dt
import itertools
import math

import numpy as np

from clicktrail import schemas
from clicktrail.plans import channel_models as cm

# Made-up visits and leads for the test.  Visitor 1 converts after vk > yandex;
# visitor 2 converts after yandex only (a later vk visit is after the lead);
# visitor 3 does not convert (vk > vk > organic); visitor 4 converts with a tie
# at one instant (google and vk) and a NULL source that is skipped.
V = [c * 40 for c in "1234"]


def t(d, h=0):
    return dt.datetime(2024, 4, d, h)


SESSIONS = [
    (V[0], t(1), None, "vk", "cpc", "a", None, t(1)),
    (V[0], t(2), None, "yandex", "cpc", "b", None, t(2)),
    (V[1], t(1), None, "yandex", "cpc", "b", None, t(1)),
    (V[1], t(9), None, "vk", "cpc", "a", None, t(9)),
    (V[2], t(1), None, "vk", "cpc", "a", None, t(1)),
    (V[2], t(2), None, "vk", "cpc", "a", None, t(2)),
    (V[2], t(3), None, "organic", "organic", None, None, t(3)),
    (V[3], t(4), None, "vk", "cpc", "a", None, t(4)),
    (V[3], t(4), None, "google", "cpc", "c", None, t(4)),
    (V[3], t(5), None, None, "cpc", "c", None, t(5)),
]
LEADS = [
    (1, V[0], t(3), 100, None, 142, t(3)),
    (2, V[1], t(5), 100, None, 142, t(5)),
    (3, V[2], t(5), 0, None, 143, t(5)),
    (4, V[3], t(6), 100, None, 142, t(6)),
]
JOURNEYS = {  # collapsed source paths, converted
    1: (["vk", "yandex"], True), 2: (["yandex"], True), 3: (["vk", "organic"], False),
    4: (["google", "vk"], True),
}


def _p_convert(journeys, removed=None):
    counts = {}
    for path, conv in journeys.values():
        states = ["(start)", *path, "(conversion)" if conv else "(null)"]
        for a, b in zip(states, states[1:]):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    out = {}
    for (a, _), n in counts.items():
        out[a] = out.get(a, 0) + n
    # Value iteration: probability of absorbing in conversion from each state.
    states = {a for a, _ in counts} | {b for _, b in counts}
    p = {s: 0.0 for s in states}
    p["(conversion)"] = 1.0
    for _ in range(2000):
        for s in states:
            if s in ("(conversion)", "(null)") or s == removed:
                continue
            p[s] = sum(n / out[s] * (0.0 if b == removed else p[b]) for (a, b), n in counts.items() if a == s)
    return p["(start)"]


def test_markov_matches_value_iteration(spark):
    sessions = spark.createDataFrame(SESSIONS, schemas.SESSIONS)
    leads = spark.createDataFrame(LEADS, schemas.LEADS)
    got = {r["source"]: (r["removal_effect"], r["attributed_conversions"])
           for r in cm.markov_channel_attribution(sessions, leads).collect()}
    base = _p_convert(JOURNEYS)
    effects = {s: 1 - _p_convert(JOURNEYS, s) / base for s in ["vk", "yandex", "organic", "google"]}
    total = sum(effects.values())
    assert set(got) == set(effects)
    for s, e in effects.items():
        assert math.isclose(got[s][0], e, abs_tol=1e-9)
        assert math.isclose(got[s][1], e / total * 3, abs_tol=1e-9)


def test_shapley_matches_coalition_enumeration(spark):
    sessions = spark.createDataFrame(SESSIONS, schemas.SESSIONS)
    leads = spark.createDataFrame(LEADS, schemas.LEADS)
    got = {r["source"]: r["shapley_value"] for r in cm.shapley_channel_attribution(sessions, leads).collect()}
    touched = [set(path) for path, conv in JOURNEYS.values() if conv]
    players = sorted(set().union(*touched))

    def worth(coalition):
        return sum(1 for s in touched if s <= set(coalition))
    n = len(players)
    want = {}
    for p in players:
        others = [q for q in players if q != p]
        v = 0.0
        for k in range(n):
            for c in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                v += w * (worth(c + (p,)) - worth(c))
        want[p] = v
    assert set(got) == set(want)
    assert np.allclose([got[p] for p in players], [want[p] for p in players])


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_busy_visitor_meets_their_lead_in_parts(spark):
    touches = cm.journey_touches(spark.createDataFrame(SESSIONS, schemas.SESSIONS),
                                 spark.createDataFrame(LEADS, schemas.LEADS))
    join = next(line for line in _plan(touches).splitlines() if "Join" in line)
    assert "visitor_id" in join and "_part" in join


def test_shapley_reduces_visits_before_they_meet_leads(spark):
    df = cm.shapley_channel_attribution(spark.createDataFrame(SESSIONS, schemas.SESSIONS),
                                        spark.createDataFrame(LEADS, schemas.LEADS))
    assert "min(visit_date" in _plan(df)
