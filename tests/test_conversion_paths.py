"""Top channel paths against paths built row by row, with ties that only late steps decide."""

import datetime as dt
from collections import Counter

from clicktrail import schemas
from clicktrail.plans import analysis


def test_long_paths_and_ties(spark, monkeypatch):
    monkeypatch.setattr(analysis, "PATH_HEAD_STEPS", 3)
    start, visits, leads, want = dt.datetime(2024, 5, 1), [], [], Counter()
    # Made-up journeys: all start alike, differ late, and some are taken twice.
    for n in range(12):
        who = f"{n:040x}"
        labels = ["vk/cpc", "ya/cpc"] * (3 + n % 4) + [f"s{n // 2}/cpc"] * 2
        for k, label in enumerate(labels):
            source, medium = label.split("/")
            at = start + dt.timedelta(hours=5 * k)
            visits.append((who, at, None, source, medium, "x", None, at))
        after = [len(labels)] if n % 3 else [len(labels), 4, -1]
        for k in after:
            at = start + dt.timedelta(hours=5 * k)
            leads.append((len(leads), who, at, 7, None, 142, at))
            seen = labels[:k + 1] if k >= 0 else []
            path = [s for s, before in zip(seen, [None, *seen]) if s != before]
            want[" > ".join(path) or "(none)"] += 1
    sessions = spark.createDataFrame(visits, schemas.SESSIONS)
    crm = spark.createDataFrame(leads, schemas.LEADS)
    ranked = sorted(want.items(), key=lambda p: (-p[1], p[0]))
    for n in (1, 4, 9, 50):
        got = [tuple(r) for r in analysis.top_conversion_paths(sessions, crm, n).collect()]
        assert got == [(path, k, k, 7 * k) for path, k in ranked[:n]]
    assert analysis.top_conversion_paths(sessions, crm.limit(0)).count() == 0
