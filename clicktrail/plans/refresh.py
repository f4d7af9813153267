"""Jobs that write: the full dashboard refresh, the lead-table upsert and
the CSV exports.

Tables are written as versioned tables (:mod:`clicktrail.sources.outputs`):
a run writes complete new versions and commits each only once it is
written, so a stopped run leaves the previous tables readable and a rerun
produces the same tables again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.config import DEFAULT_CONFIG, AttributionConfig
from clicktrail.operators import lead_state as ls
from clicktrail.operators import touches as tc
from clicktrail.plans import reports as rp
from clicktrail.sources import outputs
from clicktrail.sources.tables import Inputs

# The session columns that the reports use.
SESSION_COLUMNS = ["visitor_id", "visit_date", "source", "medium", "campaign"]

DASHBOARD_REPORTS = [
    "last_paid_click_attribution", "aggregate_last_paid_click", "campaign_daily_spend", "source_summary",
    "campaign_detail", "total_visitors", "daily_visitors", "source_visitors", "total_leads",
    "click_to_lead_conversion", "lead_to_sale_conversion", "source_daily_spend", "campaign_profitability",
    "source_roi", "source_recommendation", "days_to_close_p90", "monthly_organic_visitors", "monthly_ad_spend",
]


def dashboard_frames(i: Inputs, attributed: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG,
                     shared: dict | None = None) -> dict:
    """Every dashboard report as a lazy DataFrame, the attribution read from
    ``attributed`` and the shared funnel and spend from ``shared``."""
    s, l, f = i.sessions, i.leads, i.feeds
    return {
        "last_paid_click_attribution": rp.last_paid_click(s, l, cfg, attributed=attributed),
        "aggregate_last_paid_click": rp.aggregate_last_paid_click(s, l, f, cfg, attributed=attributed),
        "campaign_daily_spend": rp.campaign_daily_spend(s, l, f, cfg, shared=shared),
        "source_summary": rp.source_summary(s, l, f, cfg, shared=shared),
        "campaign_detail": rp.campaign_detail(s, l, f, cfg, shared=shared),
        "total_visitors": rp.total_visitors(s),
        "daily_visitors": rp.daily_visitors(s),
        "source_visitors": rp.source_visitors(s),
        "total_leads": rp.total_leads(l),
        "click_to_lead_conversion": rp.click_to_lead_conversion(s, l),
        "lead_to_sale_conversion": rp.lead_to_sale_conversion(l, cfg),
        "source_daily_spend": rp.source_daily_spend(f),
        "campaign_profitability": rp.campaign_profitability(s, l, f, cfg, shared=shared),
        "source_roi": rp.source_roi(s, l, f, cfg, shared=shared),
        "source_recommendation": rp.source_recommendation(s, l, f, cfg, shared=shared),
        "days_to_close_p90": rp.days_to_close_p90(s, l, cfg),
        "monthly_organic_visitors": rp.monthly_organic_visitors(s, cfg),
        "monthly_ad_spend": rp.monthly_ad_spend(f),
    }


def dashboard_refresh(spark: SparkSession, i: Inputs, root: str,
                      cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rebuilds every dashboard report into ``root/<report>`` and returns the
    rows written per report.

    Each input is read once, into a copy of the columns that the reports use.
    The attribution dataset, the all-touch funnel and the spend are written
    from those copies and shared, so the as-of join and the visit-lead
    reduction run once per refresh.
    """
    def stored(name: str, df: DataFrame) -> DataFrame:
        outputs.write_versioned(df, f"{root}/{name}")
        return outputs.read_versioned(spark, f"{root}/{name}", df.schema)

    i = Inputs(sessions=stored("_input_sessions", i.sessions.select(*SESSION_COLUMNS)),
               leads=stored("_input_leads", i.leads),
               feeds={feed: stored(f"_input_{feed}", df) for feed, df in i.feeds.items()})
    attributed = stored("attribute_leads", tc.attribute_leads(tc.paid_sessions(i.sessions, cfg), i.leads, cfg))
    shared = {part: stored(f"_shared_{part}", df)
              for part, df in rp.shared_dashboard_parts(i.sessions, i.leads, i.feeds, cfg).items()}
    counts = [(name, stored(name, df).count()) for name, df in dashboard_frames(i, attributed, cfg, shared).items()]
    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


# ------------------------------------------------------------- lead upsert

def upsert_leads_table(spark: SparkSession, leads: DataFrame, changes: DataFrame, table_dir: str) -> DataFrame:
    """Merges the change feed into the stored lead state in ``table_dir``.

    Every run merges the snapshot, so leads of a newer export appear.  Later
    runs start from the committed state and apply only changes with a larger
    ``change_id`` than the last applied one (change ids grow with arrival); the
    merge is idempotent, so replaying a snapshot or changes is harmless.  Returns the visible leads table.
    """
    committed = outputs.current_version(spark, table_dir) is not None
    if committed:
        state = outputs.read_versioned(spark, table_dir)
        fresh = changes.where(F.col("change_id") > F.lit(_last_applied(state)))
        merged = ls.merge_versions(state, ls.snapshot_versions(leads), ls.change_versions(fresh))
    else:
        merged = ls.merge_versions(ls.snapshot_versions(leads), ls.change_versions(changes))
    outputs.write_versioned(merged, table_dir)
    return ls.visible_leads(outputs.read_versioned(spark, table_dir))


def _last_applied(state: DataFrame) -> int:
    m = state.agg(F.max("v.change_id").alias("m")).first()["m"]
    return ls.SNAPSHOT_CHANGE_ID if m is None else int(m)


# ------------------------------------------------------------- CSV exports

def attribution_order() -> list:
    """Row order of the row-level attribution export."""
    return [F.col("amount").desc_nulls_last(),
            *[F.col(c).asc_nulls_last() for c in ["visit_date", "utm_source", "utm_medium", "utm_campaign"]]]


def campaign_report_order() -> list:
    """Row order of the daily campaign report export."""
    return [F.col("visit_date").asc_nulls_last(), F.col("visitors_count").desc(),
            *[F.col(c).asc_nulls_last() for c in ["utm_source", "utm_medium", "utm_campaign"]],
            F.col("revenue").desc_nulls_last()]


def export_report(spark: SparkSession, df: DataFrame, folder: str, order: list, file_name: str) -> DataFrame:
    """Exports ``df`` as one ordered CSV file and returns its records read back as text from the parts it was joined from."""
    run = outputs.export_csv_parts(df, folder, order)
    outputs.join_csv_parts(spark, run, file_name)
    return outputs.read_csv_parts(spark, run)
