"""The daily incremental attribution equals the one-shot attribution, also
when a late visit takes a lead over and when the refresh stops midway."""

import datetime as dt

import pytest

from clicktrail import schemas
from clicktrail.operators import touches as tc
from clicktrail.plans import incremental as inc
from clicktrail.streaming import microbatch as mb


def ts(day, hour=12, minute=0):
    return dt.datetime(2024, 4, day, hour, minute)


# Made-up visits and leads for the test.  Visitor "a" gets a late paid visit
# (received two days after it happened) that is later than the winner the
# lead had, so it must take the lead over; visitor "b" has a tie at one
# instant; visitor "c" visits only after its lead; visitor "d" has no visit.
A, B, C, D = "a" * 40, "b" * 40, "c" * 40, "d" * 40
SESSIONS = [
    (A, ts(1, 9), None, "vk", "cpc", "spring", None, ts(1, 9)),
    (A, ts(2, 8), None, "yandex", "cpc", "brand", None, ts(4, 10)),    # late delivery
    (A, ts(2, 7), None, "organic", "organic", None, None, ts(2, 7)),
    (B, ts(3, 10), None, "vk", "cpm", "x", None, ts(3, 10)),
    (B, ts(3, 10), None, "google", "cpc", "x", None, ts(3, 11)),
    (B, None, None, "vk", "cpc", "x", None, ts(3, 12)),
    (C, ts(5, 10), None, "vk", "cpc", "late", None, ts(5, 10)),
    (A, ts(2, 8), None, "yandex", "cpc", "brand", None, ts(4, 10)),    # repeated row
]
LEADS = [
    (1, A, ts(2, 9), 1000, "done", 142, ts(2, 9)),
    (2, B, ts(3, 10), 500, "lost", 143, ts(3, 10)),
    (2, B, ts(3, 10), 500, "lost", 143, ts(3, 10)),
    (3, C, ts(4, 10), 0, None, 13, ts(4, 10)),
    (4, D, ts(4, 11), 0, None, 13, ts(4, 11)),
    (5, None, ts(4, 12), 0, None, 13, ts(4, 12)),
]


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_incremental_equals_one_shot_with_restart(spark, tmp_path):
    sessions = spark.createDataFrame(SESSIONS, schemas.SESSIONS)
    leads = spark.createDataFrame(LEADS, schemas.LEADS)
    table = str(tmp_path / "attribution")
    partial = inc.incremental_attribution_refresh(spark, sessions, leads, table, until=dt.date(2024, 4, 3))
    assert {r["lead_id"]: r["utm_source"] for r in partial.collect()} == {1: "vk", 2: "google"}
    final = inc.incremental_attribution_refresh(spark, sessions, leads, table)
    want = tc.attribute_leads(tc.paid_sessions(sessions), leads)
    assert _rows(final) == _rows(want)
    assert {r["lead_id"]: r["utm_source"] for r in final.collect()} == {1: "yandex", 2: "google"}
    again = inc.incremental_attribution_refresh(spark, sessions, leads, table)
    assert _rows(again) == _rows(want)


def test_refresh_in_another_time_zone(spark, tmp_path):
    leads = LEADS + [(6, A, ts(6, 23, 30), 10, None, 13, ts(6, 23, 30))]
    sessions, leads = spark.createDataFrame(SESSIONS, schemas.SESSIONS), spark.createDataFrame(leads, schemas.LEADS)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for days in (1, 28):
            final = inc.incremental_attribution_refresh(spark, sessions, leads, str(tmp_path / f"by{days}"), days_at_once=days)
            assert _rows(final) == _rows(tc.attribute_leads(tc.paid_sessions(sessions), leads))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _daily(spark, tmp_path, visitors, days):
    """Made-up visits and leads: every visitor has a paid visit and a lead on each of the days, stored by day."""
    sessions = [(v, ts(d, 8), None, "vk", "cpc", f"{v[0]}{d}", None, ts(d, 8)) for d in days for v in visitors]
    leads = [(d * 100 + n, v, ts(d, 9), d, None, 13, ts(d, 9)) for d in days for n, v in enumerate(visitors)]
    for name, rows, schema, time in (("sessions", sessions, schemas.SESSIONS, "received_at"), ("leads", leads, schemas.LEADS, "created_at")):
        df = spark.createDataFrame(rows, schema)
        df.withColumn("day", df[time].cast("date")).repartition("day").write.mode("append").partitionBy("day").parquet(str(tmp_path / name))


def _inputs(spark, tmp_path):
    return [spark.read.schema(schema).parquet(*[str(p) for p in sorted((tmp_path / name).glob("day=*"))])
            for name, schema in (("sessions", schemas.SESSIONS), ("leads", schemas.LEADS))]


def test_one_day_opens_only_the_state_it_touches(spark, tmp_path):
    visitors = [letter * 40 for letter in "abcdefgh"]
    _daily(spark, tmp_path, visitors, range(1, 6))
    table = tmp_path / "attribution"
    inc.incremental_attribution_refresh(spark, *_inputs(spark, tmp_path), str(table), days_at_once=1)
    kept = [p for p in table.glob("visits/batch=*/part=*/*.parquet")]
    part = {r["visitor_id"]: r["part"] for r in spark.createDataFrame([(v,) for v in visitors], "visitor_id string")
            .select("visitor_id", mb.part_of("visitor_id").alias("part")).collect()}
    newest = max(p.parent.parent.name for p in kept)
    # Deliberately spoilt for the test: all state but the newest copy of the part that holds visitor "a".
    for file in kept:
        if file.parent.parent.name != newest or file.parent.name != f"part={part[A]}":
            file.write_bytes(b"not a table")
            (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
    # Visitor "a" alone comes back: a lead without a new visit, so its kept visit must win.
    leads = spark.createDataFrame([(900, A, ts(6, 9), 1, None, 13, ts(6, 9))], schemas.LEADS)
    sessions = spark.createDataFrame([(A, ts(6, 10), None, "vk", "cpc", "next", None, ts(6, 10))], schemas.SESSIONS)
    inc.refresh_days(sessions, leads, str(table), dt.date(2024, 4, 6), dt.date(2024, 4, 6))
    won = mb.read_appended(spark, f"{table}/winners", spark.createDataFrame([], inc.WINNERS))
    assert [r["utm_campaign"] for r in won.where("lead_id = 900").collect()] == ["a5"]


def test_kept_visits_do_not_grow_with_the_days(spark, tmp_path):
    visitors = [letter * 40 for letter in "abcd"]
    _daily(spark, tmp_path, visitors, range(1, 8))
    table = str(tmp_path / "attribution")
    inc.incremental_attribution_refresh(spark, *_inputs(spark, tmp_path), table, days_at_once=2)
    kept = mb.read_latest_parts(spark, f"{table}/visits", spark.createDataFrame([], inc.KEPT))
    assert sorted(r["utm_campaign"] for r in kept.collect()) == ["a7", "b7", "c7", "d7"]


def test_visits_dated_ahead_wait_for_their_leads(spark, tmp_path):
    """Visits received before the day they are dated on, as clocks that run ahead give them."""
    sessions = spark.createDataFrame([
        (A, ts(1, 9), None, "vk", "cpc", "early", None, ts(1, 9)),
        (A, ts(3, 12), None, "vk", "cpc", "ahead", None, ts(1, 10)),
        (A, ts(5, 12), None, "vk", "cpc", "further", None, ts(1, 11)),
    ], schemas.SESSIONS)
    leads = spark.createDataFrame([(n, A, ts(day, hour), 1, None, 13, ts(day, hour)) for n, (day, hour) in enumerate(
        [(2, 9), (3, 11), (3, 12), (4, 9), (5, 11), (6, 9)])], schemas.LEADS)
    final = inc.incremental_attribution_refresh(spark, sessions, leads, str(tmp_path / "attribution"), days_at_once=1)
    assert [r["utm_campaign"] for r in final.orderBy("lead_id").collect()] == ["early", "early", "ahead", "ahead", "ahead", "further"]


def test_stop_between_visits_and_winners(spark, tmp_path, monkeypatch):
    """A run that stops after keeping its visits, resumed in other stretches, leaves the same table."""
    sessions, leads = spark.createDataFrame(SESSIONS, schemas.SESSIONS), spark.createDataFrame(LEADS, schemas.LEADS)
    table, append = str(tmp_path / "attribution"), mb.append_batch

    def stopped(spark, set_dir, *args, **kwargs):
        if set_dir.endswith("winners"):
            raise InterruptedError("stopped for the test")
        append(spark, set_dir, *args, **kwargs)
    monkeypatch.setattr(mb, "append_batch", stopped)
    with pytest.raises(InterruptedError):
        inc.incremental_attribution_refresh(spark, sessions, leads, table)
    monkeypatch.setattr(mb, "append_batch", append)
    inc.incremental_attribution_refresh(spark, sessions, leads, table, until=dt.date(2024, 4, 2), days_at_once=1)
    final = inc.incremental_attribution_refresh(spark, sessions, leads, table, days_at_once=2)
    assert _rows(final) == _rows(tc.attribute_leads(tc.paid_sessions(sessions), leads))
