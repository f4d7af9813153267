"""Fixed schemas of the input tables.  Inputs are never schema-inferred."""

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampNTZType()

SESSIONS = T.StructType([
    T.StructField("visitor_id", _S),
    T.StructField("visit_date", _TS),
    T.StructField("landing_page", _S),
    T.StructField("source", _S),
    T.StructField("medium", _S),
    T.StructField("campaign", _S),
    T.StructField("content", _S),
    T.StructField("received_at", _TS),
])

LEADS = T.StructType([
    T.StructField("lead_id", _L),
    T.StructField("visitor_id", _S),
    T.StructField("created_at", _TS),
    T.StructField("amount", _L),
    T.StructField("closing_reason", _S),
    T.StructField("status_id", _L),
    T.StructField("updated_at", _TS),
])

LEAD_UPDATES = T.StructType([
    T.StructField("change_id", _L),
    T.StructField("lead_id", _L),
    T.StructField("change_type", _S),
    T.StructField("changed_at", _TS),
    T.StructField("visitor_id", _S),
    T.StructField("created_at", _TS),
    T.StructField("amount", _L),
    T.StructField("closing_reason", _S),
    T.StructField("status_id", _L),
])


def ad_feed(date_type: T.DataType) -> T.StructType:
    """Schema of a spend feed; the feeds differ only in the type of campaign_date."""
    return T.StructType([
        T.StructField("ad_id", _L),
        T.StructField("campaign_id", _L),
        T.StructField("campaign_name", _S),
        T.StructField("utm_source", _S),
        T.StructField("utm_medium", _S),
        T.StructField("utm_campaign", _S),
        T.StructField("utm_content", _S),
        T.StructField("campaign_date", date_type),
        T.StructField("daily_spent", _L),
    ])


VK_ADS = ad_feed(_TS)
YA_ADS = ad_feed(T.DateType())

# Name of each feed as it appears in reports, with its schema.
AD_FEEDS = {"vk_ads": VK_ADS, "ya_ads": YA_ADS}

TABLES = {
    "sessions": SESSIONS,
    "leads": LEADS,
    "lead_updates": LEAD_UPDATES,
    "vk_ads": VK_ADS,
    "ya_ads": YA_ADS,
}
