"""Daily incremental refresh of the lead attribution table.

Visits land by the day they were received and leads by the day they were
created.  Each day is one batch, processed in day order, which reads only its
own visits and leads and the state of the visitors among them:

* the day's new leads are attributed against the day's visits and the
  visits kept of earlier days.  Later leads can't be won by a visit that is
  older than their visitor's latest one, so one visit per visitor is kept
  (and those dated in the future);
* earlier leads are attributed against the day's late visits only, so a late
  visit that is later than a lead's current winner (and still at or before the
  lead) takes the lead over.  Only leads created since the earliest late visit
  are read;
* both results are added to the stored table, which holds the better winner
  per lead (:func:`clicktrail.operators.touches.best_attribution`).

The kept visits are split by visitor into parts, of which a day opens and
rewrites only those that it touches.  The winners are added last, so a
stopped refresh resumes after the last completed day without gaps or repeats,
and after the last day the table equals the attribution over the whole input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_CONFIG, AttributionConfig
from clicktrail.functions.columns import UTM
from clicktrail.operators import touches as tc
from clicktrail.sources import outputs
from clicktrail.streaming import microbatch as mb

EPOCH = dt.date(1970, 1, 1)


# What is kept of a paid visit, with the part of the state its visitor is in.
KEPT = "visitor_id string, visit_date timestamp_ntz, utm_source string, utm_medium string, utm_campaign string, part int"
WINNERS = ("lead_id long, visitor_id string, visit_date timestamp_ntz, utm_source string, utm_medium string, utm_campaign string, "
           "created_at timestamp_ntz, amount long, closing_reason string, status_id long")


def _local(time: dt.date | dt.datetime) -> Column:
    """``time`` (a day: its midnight) as local time, whatever the session's time zone."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def _within(col: str, start: dt.date | dt.datetime, end: dt.date) -> Column:
    """``col`` is at or after ``start`` and before the day ``end`` (range tests that the Parquet scan can prune on)."""
    return (F.col(col) >= _local(start)) & (F.col(col) < _local(end))


def batch_days(sessions: DataFrame, leads: DataFrame, done: int = -1) -> list[dt.date]:
    """The calendar days that carry a batch with an id above ``done``, in order (one value per day)."""
    times = [sessions.select(F.col("received_at").alias("t")), leads.select(F.col("created_at").alias("t"))]
    if done >= 0:
        times = [df.where(F.col("t") >= _local(EPOCH + dt.timedelta(days=done + 1))) for df in times]
    days = times[0].unionByName(times[1]).select(F.col("t").cast("date").alias("d"))
    return [r["d"] for r in days.where(F.col("d").isNotNull()).distinct().orderBy("d").collect()]


def _worth_keeping(visits: DataFrame, end: dt.date) -> DataFrame:
    """The visits that can still win a lead created on ``end`` or later: each
    visitor's latest one before ``end``, and one per instant from then on."""
    ahead = F.when(F.col("visit_date") >= _local(end), F.col("visit_date"))
    best = visits.groupBy("part", "visitor_id", ahead.alias("ahead")).agg(F.min(tc.latest_visit_key()).alias("b"))
    return best.select("visitor_id", "b.visit_date", *[F.col(f"b.{c}").alias(c) for c in UTM], "part")


def refresh_days(sessions: DataFrame, leads: DataFrame, table_dir: str, first: dt.date, day: dt.date,
                 cfg: AttributionConfig = DEFAULT_CONFIG) -> None:
    """Merges the batches from ``first`` to ``day`` into the attribution table (once)."""
    spark = sessions.sparkSession
    batch_id = (day - EPOCH).days
    visits_dir, winners_dir = f"{table_dir}/visits", f"{table_dir}/winners"
    if mb.last_appended(spark, winners_dir) >= batch_id:
        return
    end = day + dt.timedelta(days=1)
    paid = tc.paid_sessions(sessions.where(_within("received_at", first, end)), cfg)
    paid = outputs.checkpointed(paid.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
                                .withColumn("part", mb.part_of("visitor_id")))
    new_leads = leads.where(_within("created_at", first, end) & F.col("visitor_id").isNotNull())
    kept = mb.read_latest_parts(spark, visits_dir, spark.createDataFrame([], KEPT), before=(first - EPOCH).days)

    asked = mb.values_of("part", new_leads.select(mb.part_of("visitor_id").alias("part")))
    lead_visitors = new_leads.select("visitor_id").distinct()
    known = kept.where(F.col("part").isin(asked)).unionByName(paid)
    found = [tc.attribute_leads(known.join(lead_visitors, "visitor_id", "left_semi"), new_leads, cfg)]

    late = paid.where(F.col("visit_date") < _local(first))
    earliest = late.agg(F.min("visit_date").alias("t")).first()["t"]
    if earliest is not None:
        earlier_leads = leads.where(_within("created_at", earliest, first))
        found.append(tc.attribute_leads(late, earlier_leads.join(late.select("visitor_id").distinct(), "visitor_id", "left_semi"), cfg))

    changed = kept.where(F.col("part").isin(mb.values_of("part", paid)))
    mb.append_batch(spark, visits_dir, batch_id, _worth_keeping(changed.unionByName(paid), end), split_by="part")
    mb.append_batch(spark, winners_dir, batch_id, tc.best_attribution(*found))


def incremental_attribution_refresh(spark: SparkSession, sessions: DataFrame, leads: DataFrame,
                                    table_dir: str, cfg: AttributionConfig = DEFAULT_CONFIG,
                                    until: dt.date | None = None, days_at_once: int = 28) -> DataFrame:
    """Processes every pending day (up to ``until``) in order and returns the attribution table.

    A daily run has one day to process.  A backlog is worked off in stretches of
    up to ``days_at_once`` batches, which leave the table as day by day would.
    """
    done = mb.last_appended(spark, f"{table_dir}/winners")
    days = [day for day in batch_days(sessions, leads, done) if until is None or day <= until]
    for start in range(0, len(days), days_at_once):
        stretch = days[start:start + days_at_once]
        refresh_days(sessions, leads, table_dir, stretch[0], stretch[-1], cfg)
    return tc.best_attribution(mb.read_appended(spark, f"{table_dir}/winners", spark.createDataFrame([], WINNERS)))
