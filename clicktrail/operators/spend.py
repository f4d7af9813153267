"""Advertising spend: the two feeds in one shape, and spend per campaign-day.

The feeds stamp ``campaign_date`` with different types (timestamp in one,
date in the other); every operator works on the calendar day.  Spend is
combined in two ways that give different rows when a campaign-day appears
in both feeds:

* :func:`merged_spend` unions the feeds, then sums -- one row per key;
* :func:`per_feed_spend` sums each feed, then stacks -- one row per key and
  feed.  The dashboard reports use this one, so a key in both feeds joins
  to two spend rows.

All sums are plain ``groupBy().agg(sum)``: partial aggregation runs before
the shuffle, so the exchanged data is one row per key and task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.columns import UTM, to_day

FEED_COLUMNS = ["feed", "ad_id", "campaign_id", "spend_date", *UTM, "utm_content", "daily_spent"]


def _as_feed_list(feeds) -> list[tuple[str, DataFrame]]:
    if isinstance(feeds, dict):
        return list(feeds.items())
    return [(f"feed_{i}", df) for i, df in enumerate(feeds)]


def union_ad_feeds(feeds) -> DataFrame:
    """Every spend record of every feed, unaggregated, with the feed's name and
    the calendar day of ``campaign_date`` as ``spend_date``.  Repeated rows are kept.

    ``feeds`` maps a feed name to its DataFrame (a list gets generated names).
    """
    parts = [df.select(F.lit(name).alias("feed"), "ad_id", "campaign_id",
                       to_day("campaign_date").alias("spend_date"),
                       *UTM, "utm_content", "daily_spent")
             for name, df in _as_feed_list(feeds)]
    return reduce(DataFrame.unionByName, parts)


def per_feed_spend(feeds, by: list | None = None, day_name: str = "date") -> DataFrame:
    """Spend summed per feed and key, the feeds kept apart (sum, then stack).

    ``by`` defaults to the campaign-day (calendar day and the three tags);
    NULL tags form their own groups and tags compare exactly.  ``total_cost``
    is NULL when every summed value is NULL.
    """
    parts = []
    for name, df in _as_feed_list(feeds):
        d = df.withColumn(day_name, to_day("campaign_date"))
        keys = by if by is not None else [day_name, *UTM]
        parts.append(d.groupBy(*keys).agg(F.sum("daily_spent").alias("total_cost"))
                     .select(F.lit(name).alias("feed"), *keys, "total_cost"))
    return reduce(DataFrame.unionByName, parts)


def merged_spend(feeds, day_name: str = "date") -> DataFrame:
    """Spend of all feeds combined (stack, then sum): one row per campaign-day."""
    return (union_ad_feeds(feeds)
            .groupBy(F.col("spend_date").alias(day_name), *UTM)
            .agg(F.sum("daily_spent").alias("total_cost")))


def source_spend(feeds) -> DataFrame:
    """Spend of all feeds per exact ``utm_source``, any day or campaign."""
    return (union_ad_feeds(feeds).groupBy("utm_source")
            .agg(F.sum("daily_spent").alias("total_cost")))
