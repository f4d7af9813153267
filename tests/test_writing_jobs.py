"""Jobs that write tables or files: exports, ingest, lead upsert, refresh."""

import os

import pytest
from pyspark.sql import functions as F

from clicktrail.operators import lead_state as ls
from clicktrail.operators import touches
from clicktrail.plans import jobs, refresh, reports
from clicktrail.sources import ingest, outputs
from clicktrail.sources.tables import load_inputs
from compare import data_dir


@pytest.fixture()
def out_root(spark, tmp_path):
    spark.conf.set(outputs.OUTPUT_DIR_CONF, str(tmp_path / "out"))
    yield str(tmp_path / "out")
    spark.conf.unset(outputs.OUTPUT_DIR_CONF)


def _csv_files(root):
    found = []
    for d, _, files in os.walk(root):
        found += [os.path.join(d, f) for f in files if f.endswith(".csv")]
    return found


def test_attribution_export_round_trip(spark, out_root):
    base = data_dir("odd")
    back = jobs.export_attribution_csv(spark, base)
    i = load_inputs(spark, base)
    want = reports.last_paid_click(i.sessions, i.leads)
    fmt = {"visit_date": "yyyy-MM-dd HH:mm:ss.SSS", "created_at": "yyyy-MM-dd HH:mm:ss.SSS"}
    as_text = want.select(*[F.date_format(c, fmt[c]).alias(c) if c in fmt else F.col(c).cast("string").alias(c)
                            for c in want.columns])
    got_rows = [tuple(r) for r in back.collect()]
    want_rows = [tuple(r) for r in as_text.collect()]
    assert got_rows == want_rows
    files = _csv_files(out_root)
    assert len(files) == 1
    raw = open(files[0], "rb").read()
    assert raw.startswith(b"visitor_id,visit_date,utm_source,utm_medium,utm_campaign,lead_id,created_at,"
                          b"amount,closing_reason,status_id\r\n")
    assert b"\n" not in raw.replace(b"\r\n", b"")


def test_export_keeps_text_unchanged(spark, tmp_path):
    # Made-up texts that need quoting, or look as if they did.
    texts = ["plain", "a,b", 'say "hi"', "a\nb", "a\r\nb", "a\rb", " padded ", "back\\slash", "#hash", "'single'", "ключ"]
    rows = [(n, t, None) for n, t in enumerate(texts)] + [(len(texts), None, "x"), (len(texts) + 1, "", "y")]
    df = spark.createDataFrame(rows, "n int, t string, u string").repartition(4)
    run = outputs.export_csv_parts(df, str(tmp_path / "csv"), [F.col("n").desc()])
    path = outputs.join_csv_parts(spark, run, "texts.csv")
    want = [(str(n), t or None, u) for n, t, u in reversed(rows)]
    assert [tuple(r) for r in outputs.read_csv_parts(spark, run).collect()] == want
    raw = open(path, "rb").read().decode("utf-8")
    assert raw.startswith('n,t,u\r\n12,,y\r\n11,,x\r\n10,ключ,\r\n')
    assert raw.endswith('4,"a\r\nb",\r\n3,"a\nb",\r\n2,"say ""hi""",\r\n1,"a,b",\r\n0,plain,\r\n')


def test_each_export_part_is_read_by_its_own_task(spark, tmp_path):
    settings = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "1000",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        df = spark.range(4000).select("id", F.lit("two\r\nlines").alias("t"))
        run = outputs.export_csv_parts(df, str(tmp_path / "csv"), ["id"])
        parts = [n for n in os.listdir(f"{run}/parts") if n.startswith("part-")]
        back = outputs.read_csv_parts(spark, run)
        rows = [tuple(r) for r in back.collect()]
        tasks = spark.read.csv(f"{run}/parts", multiLine=True).rdd.getNumPartitions()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(parts) > 4 and tasks == len(parts)
    assert rows == [(str(n), "two\r\nlines") for n in range(4000)]


def test_empty_export(spark, tmp_path):
    run = outputs.export_csv_parts(spark.range(0), str(tmp_path / "csv"), ["id"])
    assert outputs.read_csv_parts(spark, run).collect() == []
    assert open(outputs.join_csv_parts(spark, run, "none.csv"), "rb").read() == b"id\r\n"


def test_campaign_export_keeps_report_order(spark, out_root):
    base = data_dir("sf0.01")
    back = [tuple(r) for r in jobs.export_campaign_report_csv(spark, base).collect()]
    want = [tuple(None if v is None else str(v) for v in r)
            for r in jobs.aggregate_last_paid_click(spark, base).collect()]
    assert back == want


def test_ingest_sessions_accounts_for_every_row(spark, out_root):
    base = data_dir("odd")
    out = jobs.ingest_sessions(spark, base)
    raw = load_inputs(spark, base).sessions
    tag = [n for n in os.listdir(os.path.join(out_root, "ingest_sessions"))][0]
    quarantine = outputs.read_versioned(spark, os.path.join(out_root, "ingest_sessions", tag, "quarantine"))
    assert out.count() + quarantine.count() == raw.count()
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    again = jobs.ingest_sessions(spark, base)
    as_text = lambda df: sorted(repr(tuple(r)) for r in df.collect())
    assert as_text(again) == as_text(out)


def test_upsert_is_incremental_and_idempotent(spark, out_root, tmp_path):
    i = load_inputs(spark, data_dir("sf0.01"), with_updates=True)
    ids = [r[0] for r in i.lead_updates.agg(F.expr("percentile(change_id, 0.5)")).collect()]
    mid = int(ids[0])
    table = str(tmp_path / "state")
    refresh.upsert_leads_table(spark, i.leads, i.lead_updates.where(F.col("change_id") <= mid), table)
    step = refresh.upsert_leads_table(spark, i.leads, i.lead_updates, table)
    once = ls.upsert_leads(i.leads, i.lead_updates)
    key = lambda r: r["lead_id"]
    assert sorted(step.collect(), key=key) == sorted(once.collect(), key=key)
    replay = refresh.upsert_leads_table(spark, i.leads, i.lead_updates, table)
    assert sorted(replay.collect(), key=key) == sorted(once.collect(), key=key)


def test_dashboard_refresh_writes_every_report(spark, out_root):
    base = data_dir("odd")
    counts = {r["report"]: r["rows"] for r in jobs.dashboard_refresh(spark, base).collect()}
    assert set(counts) == set(refresh.DASHBOARD_REPORTS)
    i = load_inputs(spark, base)
    attributed = touches.attribute_leads(touches.paid_sessions(i.sessions), i.leads)
    (tag,) = os.listdir(os.path.join(out_root, "dashboard_refresh"))
    for name, report in refresh.dashboard_frames(i, attributed).items():
        table = outputs.read_versioned(spark, os.path.join(out_root, "dashboard_refresh", tag, name))
        rows = sorted(map(repr, table.collect()))
        assert rows == sorted(map(repr, report.collect())) and len(rows) == counts[name], name


def test_dashboard_reports_share_the_visitors_of_a_campaign_day(spark):
    i = load_inputs(spark, data_dir("odd"))
    attributed = touches.attribute_leads(touches.paid_sessions(i.sessions), i.leads)
    shared = {name: outputs.checkpointed(part)
              for name, part in reports.shared_dashboard_parts(i.sessions, i.leads, i.feeds).items()}
    frames = refresh.dashboard_frames(i, attributed, shared=shared)
    for name in ("campaign_daily_spend", "source_roi", "source_recommendation"):
        assert "visitor_id" not in frames[name]._jdf.queryExecution().executedPlan().toString(), name


def test_main_reports_are_written_as_tables(spark, out_root):
    base = data_dir("odd")
    i = load_inputs(spark, base)
    for name, report in (("last_paid_click_attribution", reports.last_paid_click(i.sessions, i.leads)),
                         ("aggregate_last_paid_click", reports.aggregate_last_paid_click(i.sessions, i.leads, i.feeds))):
        back = getattr(jobs, name)(spark, base)
        folder = os.path.join(out_root, name, os.listdir(os.path.join(out_root, name))[0])
        table = outputs.read_versioned(spark, folder)
        assert back.dtypes == report.dtypes
        assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect())) == sorted(map(repr, report.collect()))


def test_leads_of_a_newer_export_appear(spark, tmp_path):
    i = load_inputs(spark, data_dir("sf0.001"), with_updates=True)
    table, known = str(tmp_path / "state"), i.leads.where("lead_id % 2 = 0")
    refresh.upsert_leads_table(spark, known, i.lead_updates, table)
    newer = refresh.upsert_leads_table(spark, i.leads, i.lead_updates, table)
    assert sorted(map(repr, newer.collect())) == sorted(map(repr, ls.upsert_leads(i.leads, i.lead_updates).collect()))


def test_ingest_of_empty_and_malformed_rows(spark, tmp_path):
    i = load_inputs(spark, data_dir("sf0.001"))
    assert ingest.ingest_sessions(i.sessions.limit(0), str(tmp_path / "s"), str(tmp_path / "q")).count() == 0
    assert ingest.ingest_leads(i.leads.limit(0), str(tmp_path / "l"), str(tmp_path / "lq")).count() == 0
    longer = i.sessions.where("visit_date is not null").limit(5).withColumn("visitor_id", F.concat(F.lit("a" * 40), F.lit("\n")))
    valid, bad = ingest.split_sessions(longer)
    assert valid.count() == 0 and {r["reason"] for r in bad.collect()} == {"bad_visitor_id"}
