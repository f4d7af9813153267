"""Streaming jobs fed in several deliveries, with restarts in between, end
with the same tables as the batch reports over the whole input."""

import glob
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

import rows
from clicktrail import schemas
from clicktrail.operators import lead_state as ls
from clicktrail.operators import touches as tc
from clicktrail.plans import reports as rp
from clicktrail.sources.tables import load_inputs, table_path
from clicktrail.streaming import streams as st
from compare import data_dir

ROUNDS = 3


def _deliver(spark, df, order_col, target_dir, scratch, k):
    """Writes the k-th of ROUNDS slices of ``df`` (by ``order_col`` rank) as new files in ``target_dir``."""
    ranked = df.withColumn("_slice", F.ntile(ROUNDS).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    part = ranked.where(F.col("_slice") == k + 1).drop("_slice")
    tmp = os.path.join(scratch, uuid.uuid4().hex)
    part.write.parquet(tmp)
    os.makedirs(target_dir, exist_ok=True)
    for f in glob.glob(os.path.join(tmp, "*.parquet")):
        shutil.copy(f, os.path.join(target_dir, f"{uuid.uuid4().hex}.parquet"))


@pytest.fixture()
def rounds(spark, tmp_path):
    """Yields (input folder, deliver(k)) over copies of the odd sample split into deliveries."""
    src = data_dir("odd")
    base = str(tmp_path / "in")
    raw = {"sessions": ("received_at", schemas.SESSIONS), "leads": ("created_at", schemas.LEADS),
           "lead_updates": ("change_id", schemas.LEAD_UPDATES),
           "vk_ads": ("campaign_date", schemas.VK_ADS), "ya_ads": ("campaign_date", schemas.YA_ADS)}

    snapshot_base = str(tmp_path / "in_state")

    def deliver(k):
        for name, (order, schema) in raw.items():
            df = spark.read.schema(schema).parquet(table_path(src, name))
            _deliver(spark, df, order, table_path(base, name), str(tmp_path / "scratch"), k)
        # The lead-state job starts from a complete snapshot and streams only the changes.
        if k == 0:
            leads = spark.read.schema(schemas.LEADS).parquet(table_path(src, "leads"))
            leads.write.parquet(table_path(snapshot_base, "leads"))
        changes = spark.read.schema(schemas.LEAD_UPDATES).parquet(table_path(src, "lead_updates"))
        _deliver(spark, changes, "change_id", table_path(snapshot_base, "lead_updates"),
                 str(tmp_path / "scratch"), k)
    return base, snapshot_base, deliver


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_streams_match_batch_after_restarts(spark, rounds, tmp_path):
    base, snapshot_base, deliver = rounds
    out = str(tmp_path / "out")
    for k in range(ROUNDS):
        deliver(k)
        att = st.run_lead_attribution(spark, base, f"{out}/att")
        report = st.run_attributed_campaign_report(spark, base, f"{out}/report")
        daily = st.run_daily_visitors(spark, base, f"{out}/daily")
        traffic = st.run_campaign_day_traffic(spark, base, f"{out}/traffic")
        spend = st.run_spend_totals(spark, base, f"{out}/spend")
        state = st.run_lead_state(spark, snapshot_base, f"{out}/state")
    i = load_inputs(spark, base, with_updates=True)
    assert _rows(att) == _rows(tc.attribute_leads(tc.paid_sessions(i.sessions), i.leads))
    assert _rows(report) == _rows(rp.aggregate_last_paid_click(i.sessions, i.leads, i.feeds))
    assert _rows(daily) == _rows(rp.daily_visitors(i.sessions).where(F.col("date").isNotNull()))
    assert _rows(spend) == _rows(__import__("clicktrail.operators.spend", fromlist=["x"]).merged_spend(i.feeds))
    snap = spark.read.schema(schemas.LEADS).parquet(table_path(snapshot_base, "leads"))
    changes = spark.read.schema(schemas.LEAD_UPDATES).parquet(table_path(snapshot_base, "lead_updates"))
    assert _rows(state) == _rows(ls.upsert_leads(snap, changes))
    want_traffic = (i.sessions.where(F.col("visit_date").isNotNull())
                    .groupBy(F.col("visit_date").cast("date").alias("visit_date"),
                             F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"),
                             F.col("campaign").alias("utm_campaign"))
                    .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("visitor_id").alias("visitors")))
    assert _rows(traffic) == _rows(want_traffic)


def test_leads_are_attributed_once_when_visits_come_with_them(spark, tmp_path, monkeypatch):
    # Made-up visits and leads for the test.
    visits = rows.visits(spark, ("v", "2024-03-01", "vk", "cpc", "a"), ("v", "2024-03-03", "vk", "cpc", "b"))
    leads = rows.leads(spark, (1, "v", "2024-03-02", 5, 142), (2, "v", "2024-03-04", 5, 142))
    for name, df in {"sessions": visits, "leads": leads}.items():
        df.write.parquet(table_path(str(tmp_path), name))
    passes, attribute = [], tc.attribute_leads
    monkeypatch.setattr(tc, "attribute_leads", lambda *a: passes.append(1) or attribute(*a))
    won = st.run_lead_attribution(spark, str(tmp_path), str(tmp_path / "out"))
    assert {(r["lead_id"], r["utm_campaign"]) for r in won.collect()} == {(1, "a"), (2, "b")}
    assert len(passes) == 1
