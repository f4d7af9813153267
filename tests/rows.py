"""Small input tables from the few values that a test is about; the rest is NULL or a plain default."""

import datetime as dt

from clicktrail import schemas


def when(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def _table(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def visits(spark, *rows):
    """(visitor, time, source, medium, campaign, further columns)"""
    return _table(spark, schemas.SESSIONS, [{"visitor_id": v, "visit_date": when(t), "source": s, "medium": m, "campaign": c,
                                             "received_at": when(t or "2024-01-01"), **(more[0] if more else {})} for v, t, s, m, c, *more in rows])


def leads(spark, *rows):
    """(lead, visitor, time, amount, status, updated)"""
    return _table(spark, schemas.LEADS, [{"lead_id": i, "visitor_id": v, "created_at": when(t), "amount": a, "status_id": s,
                                          "updated_at": when(u[0] if u else t)} for i, v, t, a, s, *u in rows])


def changes(spark, *rows):
    """(change, lead, type, time, visitor, created, amount, status)"""
    return _table(spark, schemas.LEAD_UPDATES, [{"change_id": c, "lead_id": i, "change_type": k, "changed_at": when(t), "visitor_id": v,
                                                 "created_at": when(b), "amount": a, "status_id": s} for c, i, k, t, v, b, a, s in rows])


def spend(spark, feed, *rows):
    """(ad, day, source, medium, campaign, content, spent)"""
    whole = schemas.AD_FEEDS[feed]["campaign_date"].dataType.typeName() == "date"
    return _table(spark, schemas.AD_FEEDS[feed], [{"ad_id": i, "campaign_id": 1, "campaign_name": "c", "utm_source": s, "utm_medium": m, "utm_campaign": c,
                                                   "utm_content": o, "campaign_date": when(d).date() if whole else when(d), "daily_spent": a}
                                                  for i, d, s, m, c, o, a in rows])


def feeds(spark, *rows):
    """All spend in the first feed, the other one empty."""
    return {"vk_ads": spend(spark, "vk_ads", *rows), "ya_ads": spend(spark, "ya_ads")}


def found(df):
    return sorted((tuple(str(v) if isinstance(v, (dt.date, dt.datetime)) else v for v in row) for row in df.collect()), key=str)
