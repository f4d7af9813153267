"""Campaign pacing on a hand-worked example: a month boundary, both feeds on
one day, a campaign without a previous month and NULL tags."""

import datetime as dt

from clicktrail import schemas
from clicktrail.plans import analysis as an


def test_campaign_pacing(spark):
    # Made-up spend records for the test.  Campaign "a" spends 3100 over March
    # (100 a day), then 150 on April 1 (vk) + 50 (yandex) and 300 on April 2.
    vk = [(1, 1, "n", "vk", "cpc", "a", None, dt.datetime(2024, 3, d), 100) for d in range(1, 32)]
    vk += [(1, 1, "n", "vk", "cpc", "a", None, dt.datetime(2024, 4, 1, 10), 150),
           (2, 2, "n", "vk", "cpc", None, None, dt.datetime(2024, 3, 31), 62),
           (2, 2, "n", "vk", "cpc", None, None, dt.datetime(2024, 4, 1), 5)]
    ya = [(3, 3, "n", "vk", "cpc", "a", None, dt.date(2024, 4, 1), 50),
          (3, 3, "n", "vk", "cpc", "a", None, dt.date(2024, 4, 2), 300)]
    feeds = {"vk_ads": spark.createDataFrame(vk, schemas.VK_ADS),
             "ya_ads": spark.createDataFrame(ya, schemas.YA_ADS)}
    df = an.campaign_pacing(feeds)
    assert df.columns == ["date", "utm_source", "utm_medium", "utm_campaign", "total_cost",
                          "month_to_date_cost", "previous_month_daily_cost", "expected_to_date_cost",
                          "pace", "overspending"]
    rows = {(r["date"], r["utm_campaign"]): r for r in df.collect()}
    assert len(rows) == 35
    march = rows[(dt.date(2024, 3, 15), "a")]
    assert march["month_to_date_cost"] == 1500 and march["pace"] is None and not march["overspending"]
    first = rows[(dt.date(2024, 4, 1), "a")]
    assert first["total_cost"] == 200 and abs(first["pace"] - 2.0) < 1e-12 and first["overspending"]
    second = rows[(dt.date(2024, 4, 2), "a")]
    assert second["month_to_date_cost"] == 500 and abs(second["pace"] - 2.5) < 1e-12
    untagged = rows[(dt.date(2024, 4, 1), None)]
    assert abs(untagged["previous_month_daily_cost"] - 2.0) < 1e-12
    assert abs(untagged["pace"] - 2.5) < 1e-12 and untagged["overspending"]


def test_campaign_pacing_after_a_month_that_adds_up_to_nothing(spark):
    # Made-up spend records for the test: a refund takes back all of March.
    ya = [(1, 1, "n", "vk", "cpc", "a", None, dt.date(2024, 3, 1), 70),
          (1, 1, "n", "vk", "cpc", "a", None, dt.date(2024, 3, 2), -70),
          (1, 1, "n", "vk", "cpc", "a", None, dt.date(2024, 4, 1), 50)]
    feeds = {"ya_ads": spark.createDataFrame(ya, schemas.YA_ADS)}
    april = an.campaign_pacing(feeds).where("date = '2024-04-01'").first()
    assert april["month_to_date_cost"] == 50 and april["expected_to_date_cost"] == 0
    assert april["pace"] is None and not april["overspending"]
