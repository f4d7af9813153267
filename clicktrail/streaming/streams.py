"""Streaming versions of the traffic, spend, lead and attribution tables.

Every job reads its inputs with Structured Streaming, merges each
micro-batch into keyed state tables (:mod:`clicktrail.streaming.microbatch`)
and keeps its result as a versioned table that is rewritten from the state
after every batch.  ``run_*`` functions process all input available now
and return the result table; running them again later continues from the
checkpoint.

Exactness over speed of eviction: distinct counts keep the set of
(key, visitor) pairs seen, and attribution keeps the visits and leads seen,
because a visit may arrive days late and still change a result.  This state
is split by day, visitor or lead, and a batch reads only the parts it touches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail import schemas
from clicktrail.config import DEFAULT_CONFIG, AttributionConfig
from clicktrail.functions.columns import UTM, to_day
from clicktrail.operators import lead_state as ls
from clicktrail.operators import touches as tc
from clicktrail.plans import reports as rp
from clicktrail.sources import outputs
from clicktrail.sources.tables import table_path
from clicktrail.streaming import microbatch as mb

TRAFFIC_KEY = ["visit_date", *UTM]
SPEND_KEY = ["date", *UTM]


def _null_safe_anti(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` with no row of ``right`` equal on ``keys`` (NULL equals NULL)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, "left_anti")


def _empty(spark: SparkSession, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    return spark.createDataFrame([], T.StructType([T.StructField(n, t) for n, t in fields]))


def _dirs(root: str, *names: str) -> list[str]:
    return [f"{root}/{n}" for n in names]


# ------------------------------------------------------ distinct visitors

def _distinct_counter(spark: SparkSession, root: str, key_fields: list[tuple[str, T.DataType]],
                      with_visits: bool):
    """Per-batch merge keeping (key, visitor) pairs seen and counts per key.

    The first key is the calendar day, by which the pairs are split.
    """
    pairs_dir, counts_dir = _dirs(root, "pairs", "counts")
    keys = [n for n, _ in key_fields]
    day = keys[0]
    empty_pairs = _empty(spark, key_fields + [("visitor_id", T.StringType())])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("visit_date").isNotNull())
        seen = mb.read_appended(spark, pairs_dir, empty_pairs, before=batch_id)
        pairs = rows.where(F.col("visitor_id").isNotNull()).select(*keys, "visitor_id").distinct()
        seen = seen.where(F.col(day).isin(mb.values_of(day, pairs)))
        new = _null_safe_anti(pairs, seen, keys + ["visitor_id"])
        mb.append_batch(spark, pairs_dir, batch_id, new, split_by=day)
        new = mb.read_batch(spark, pairs_dir, batch_id, empty_pairs)
        delta = new.groupBy(*keys).agg(F.count(F.lit(1)).alias("visitors"))
        if with_visits:
            delta = delta.unionByName(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("visits")),
                                      allowMissingColumns=True)
        measures = ["visitors", "visits"] if with_visits else ["visitors"]

        def build(prev):
            parts = delta if prev is None else prev.unionByName(delta, allowMissingColumns=True)
            return parts.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m)
                                              for m in measures])
        mb.merge_state(spark, counts_dir, batch_id, build)

    return on_batch, counts_dir


def _session_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return mb.read_stream(spark, table_path(base_dir, "sessions"), schemas.SESSIONS)


def run_daily_visitors(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Distinct visitors per day of visit, kept current as visits stream in."""
    stream = _session_stream(spark, base_dir).select(to_day("visit_date").alias("date"), "visitor_id",
                                                    "visit_date")
    on_batch, counts_dir = _distinct_counter(spark, root, [("date", T.DateType())], with_visits=False)
    mb.run_available(stream, f"{root}/_checkpoint", on_batch)
    return _read_or_empty(spark, counts_dir, [("date", T.DateType()), ("visitors", T.LongType())]) \
        .select("date", F.col("visitors").alias("visitors_count"))


def run_campaign_day_traffic(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Visits and distinct visitors per campaign-day, kept current as visits stream in."""
    stream = _session_stream(spark, base_dir).select(
        to_day("visit_date").alias("day"), F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"), F.col("campaign").alias("utm_campaign"), "visitor_id", "visit_date")
    key_fields = [("day", T.DateType())] + [(c, T.StringType()) for c in UTM]
    on_batch, counts_dir = _distinct_counter(spark, root, key_fields, with_visits=True)
    mb.run_available(stream, f"{root}/_checkpoint", on_batch)
    out = _read_or_empty(spark, counts_dir, key_fields + [("visitors", T.LongType()), ("visits", T.LongType())])
    return out.select(F.col("day").alias("visit_date"), *UTM, "visits", "visitors")


def _read_or_empty(spark, table_dir, fields):
    return mb.read_state(spark, table_dir, _empty(spark, fields))


# ------------------------------------------------------------ spend totals

def _spend_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = [mb.read_stream(spark, table_path(base_dir, name), schema)
             .select(to_day("campaign_date").alias("date"), *UTM, "daily_spent")
             for name, schema in schemas.AD_FEEDS.items()]
    return reduce(DataFrame.unionByName, parts)


def _merge_spend(prev: DataFrame | None, rows: DataFrame) -> DataFrame:
    delta = rows.groupBy(*SPEND_KEY).agg(F.sum("daily_spent").alias("total_cost"))
    parts = delta if prev is None else prev.unionByName(delta)
    return parts.groupBy(*SPEND_KEY).agg(F.sum("total_cost").cast("long").alias("total_cost"))


def run_spend_totals(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Spend per campaign-day of both feeds, kept current as the feeds stream in."""
    totals_dir = f"{root}/totals"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        mb.merge_state(spark, totals_dir, batch_id, lambda prev: _merge_spend(prev, batch))

    mb.run_available(_spend_stream(spark, base_dir), f"{root}/_checkpoint", on_batch)
    return _read_or_empty(spark, totals_dir, [("date", T.DateType())] + [(c, T.StringType()) for c in UTM]
                          + [("total_cost", T.LongType())])


# -------------------------------------------------------------- lead state

def run_lead_state(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """The leads table kept current by applying the CRM change stream to the snapshot.

    The state is split by lead.  Its batch 0 is the snapshot; every later one
    writes the parts that its changes touch anew.
    """
    state_dir, part = f"{root}/state", mb.part_of("lead_id").alias("part")
    leads = spark.read.schema(schemas.LEADS).parquet(table_path(base_dir, "leads"))
    stream = mb.read_stream(spark, table_path(base_dir, "lead_updates"), schemas.LEAD_UPDATES)
    snapshot = ls.snapshot_versions(leads).select("*", part)
    empty = spark.createDataFrame([], snapshot.schema)
    mb.append_batch(spark, state_dir, 0, snapshot, split_by="part")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changes = ls.change_versions(batch)
        state = mb.read_latest_parts(spark, state_dir, empty, before=batch_id + 1)
        touched = state.where(F.col("part").isin(mb.values_of("part", batch.select(part))))
        merged = ls.merge_versions(touched.select("lead_id", "v"), changes).select("*", part)
        mb.append_batch(spark, state_dir, batch_id + 1, merged, split_by="part")

    mb.run_available(stream, f"{root}/_checkpoint", on_batch)
    return ls.visible_leads(mb.read_latest_parts(spark, state_dir, empty))


# ------------------------------------------------------------- attribution

_EVENT_FIELDS = [("kind", T.StringType()), ("visitor_id", T.StringType()), ("visit_date", T.TimestampNTZType()),
                 *[(c, T.StringType()) for c in UTM], ("lead_id", T.LongType()),
                 ("created_at", T.TimestampNTZType()), ("amount", T.LongType()),
                 ("closing_reason", T.StringType()), ("status_id", T.LongType()),
                 ("date", T.DateType()), ("daily_spent", T.LongType())]
_PAID_FIELDS = [("visitor_id", T.StringType()), ("visit_date", T.TimestampNTZType())] + \
    [(c, T.StringType()) for c in UTM]
_LEAD_FIELDS = [("lead_id", T.LongType()), ("visitor_id", T.StringType()), ("created_at", T.TimestampNTZType()),
                ("amount", T.LongType()), ("closing_reason", T.StringType()), ("status_id", T.LongType())]


def _events(spark: SparkSession, base_dir: str, cfg: AttributionConfig, with_spend: bool) -> DataFrame:
    """Paid visits, leads (and spend rows) of the input streams in one shape."""
    def shaped(df, kind):
        return df.select(*[(F.col(n) if n in df.columns else F.lit(None).cast(t)).alias(n) if n != "kind"
                           else F.lit(kind).alias("kind") for n, t in _EVENT_FIELDS])
    visits = tc.paid_sessions(_session_stream(spark, base_dir), cfg)
    leads = mb.read_stream(spark, table_path(base_dir, "leads"), schemas.LEADS)
    parts = [shaped(visits, "visit"), shaped(leads.select(*[n for n, _ in _LEAD_FIELDS]), "lead")]
    if with_spend:
        parts.append(shaped(_spend_stream(spark, base_dir), "spend"))
    return reduce(DataFrame.unionByName, parts)


def _attribution_step(spark: SparkSession, root: str, batch: DataFrame, batch_id: int,
                      cfg: AttributionConfig) -> None:
    """Adds the winners that one batch of paid visits and leads brings.

    New leads are attributed against every paid visit seen so far; leads of
    earlier batches are attributed against the batch's new visits only (a late
    visit can take a lead over).  :func:`_attribution` picks the better winner
    per lead.  Both passes read only the parts of the state that hold visitors
    of the batch.
    """
    paid_dir, leads_dir, won_dir = _dirs(root, "paid_seen", "leads_seen", "winners")
    empty_paid, empty_leads = [_empty(spark, fields + [("part", T.IntegerType())]) for fields in (_PAID_FIELDS, _LEAD_FIELDS)]
    rows = batch.where(F.col("visitor_id").isNotNull()).withColumn("part", mb.part_of("visitor_id"))
    mb.append_batch(spark, paid_dir, batch_id, rows.where(F.col("kind") == "visit").select(*empty_paid.columns), split_by="part")
    mb.append_batch(spark, leads_dir, batch_id, rows.where(F.col("kind") == "lead").select(*empty_leads.columns), split_by="part")
    new_paid = mb.read_batch(spark, paid_dir, batch_id, empty_paid)
    new_leads = mb.read_batch(spark, leads_dir, batch_id, empty_leads)

    def seen_of(visitors_of: DataFrame, seen: DataFrame) -> DataFrame:
        return (seen.where(F.col("part").isin(mb.values_of("part", visitors_of)))
                .join(visitors_of.select("visitor_id").distinct(), "visitor_id", "left_semi"))
    paid = mb.read_appended(spark, paid_dir, empty_paid, before=batch_id + 1)
    won = [tc.attribute_leads(seen_of(new_leads, paid), new_leads, cfg)]
    earlier_leads = mb.read_appended(spark, leads_dir, empty_leads, before=batch_id)
    if not earlier_leads.isEmpty():
        won.append(tc.attribute_leads(new_paid, seen_of(new_paid, earlier_leads), cfg))
    mb.append_batch(spark, won_dir, batch_id, tc.best_attribution(*won))


def _attribution(spark: SparkSession, root: str) -> DataFrame:
    """The attribution table after all batches so far: the best winner found per lead."""
    empty = _empty(spark, [(c, dict(_PAID_FIELDS + _LEAD_FIELDS)[c]) for c in tc.ATTRIBUTED_COLUMNS])
    return tc.best_attribution(mb.read_appended(spark, f"{root}/winners", empty))


def run_lead_attribution(spark: SparkSession, base_dir: str, root: str,
                         cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Last-paid-click attribution kept current as visits and leads stream in."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _attribution_step(spark, root, batch, batch_id, cfg)

    mb.run_available(_events(spark, base_dir, cfg, with_spend=False), f"{root}/_checkpoint", on_batch)
    return _attribution(spark, root)


def run_attributed_campaign_report(spark: SparkSession, base_dir: str, root: str,
                                   cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """The daily attributed campaign report kept current as all four inputs stream in.

    State: each visitor's last paid visit (merged by the same ordering key
    as the batch report), the attribution state, and spend totals.  After
    each batch the report is rebuilt from that state, so rows already
    written are revised when a visitor moves to a newer campaign-day or a
    late visit changes a lead's winner.
    """
    last_dir, spend_dir, report_dir = _dirs(root, "last_visits", "spend", "report")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _attribution_step(spark, root, batch, batch_id, cfg)
        paid = batch.where(F.col("kind") == "visit").select(*[n for n, _ in _PAID_FIELDS])

        def merge_last(prev):
            rows = paid if prev is None else prev.unionByName(paid)
            return tc.last_paid_visit(rows)
        mb.merge_state(spark, last_dir, batch_id, merge_last)
        spend_rows = batch.where(F.col("kind") == "spend").select(*SPEND_KEY, "daily_spent")
        mb.merge_state(spark, spend_dir, batch_id, lambda prev: _merge_spend(prev, spend_rows))

        def rebuild(prev):
            last = _read_or_empty(spark, last_dir, _PAID_FIELDS)
            spend = _read_or_empty(spark, spend_dir, [("date", T.DateType())] + [(c, T.StringType()) for c in UTM]
                                   + [("total_cost", T.LongType())]).withColumnRenamed("date", "visit_date")
            return rp.assemble_campaign_report(last, spend, _attribution(spark, root), cfg)
        mb.merge_state(spark, report_dir, batch_id, rebuild)

    mb.run_available(_events(spark, base_dir, cfg, with_spend=True), f"{root}/_checkpoint", on_batch)
    return outputs.read_versioned(spark, report_dir)


__all__ = ["run_daily_visitors", "run_campaign_day_traffic", "run_spend_totals", "run_lead_state",
           "run_lead_attribution", "run_attributed_campaign_report"]
