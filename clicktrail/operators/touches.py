"""Paid touches and lead attribution: paid visits, last and first paid click,
and the models that share a lead's credit between its touches.

Attribution is an as-of join (each lead takes the visitor's latest paid
visit at or before its creation).  It is computed with the bucketed
timeline scan in :mod:`clicktrail.operators.timeline` instead of joining
every lead to every visit of its visitor, so a visitor with many visits and
many leads never produces visits × leads rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_CONFIG, AttributionConfig
from clicktrail.functions.columns import UTM, is_paid, tag_order_key, to_day, wall_micros
from clicktrail.operators.timeline import ordered_scan
from clicktrail.sources.outputs import checkpointed

LEAD_COLUMNS = ["lead_id", "created_at", "amount", "closing_reason", "status_id"]
ATTRIBUTED_COLUMNS = ["lead_id", "visitor_id", "visit_date", *UTM,
                      "created_at", "amount", "closing_reason", "status_id"]


def paid_sessions(sessions: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Paid visits with sessions' tags renamed to UTM names; duplicates kept.

    The medium test is exact (``CPC`` or `` cpc`` is not paid) and is pushed
    into the Parquet scan as an ``In`` filter.
    """
    return (sessions.where(is_paid("medium", cfg))
            .select("visitor_id", "visit_date",
                    F.col("source").alias("utm_source"),
                    F.col("medium").alias("utm_medium"),
                    F.col("campaign").alias("utm_campaign")))


def distinct_leads(leads: DataFrame) -> DataFrame:
    """One row per lead_id.  Rows sharing a lead_id are copies of one deal,
    so any of them carries the values; the dedup aggregates map-side."""
    return leads.dropDuplicates(["lead_id"])


def latest_visit_key() -> F.Column:
    """Ordering struct whose minimum is a visitor's latest paid visit.

    A NULL visit_date ranks above every timestamp; ties go to the smallest
    tags, NULL last.  The struct carries the visit itself, so the minimum is
    the winning row and can be merged again with later minima.
    """
    vd = F.col("visit_date")
    return F.struct(
        vd.isNotNull().alias("k0"),                          # NULL date first under min
        F.coalesce(-wall_micros(vd), F.lit(0)).alias("k1"),  # latest first under min
        tag_order_key().alias("k2"),
        vd.alias("visit_date"),
        *[F.col(c) for c in UTM],
    )


def last_paid_visit(paid: DataFrame) -> DataFrame:
    """Each visitor's latest paid visit, regardless of leads.

    One aggregate with a composite ordering key (:func:`latest_visit_key`),
    so it combines map-side and a busy visitor costs no more than a quiet one.
    """
    best = paid.groupBy("visitor_id").agg(F.min(latest_visit_key()).alias("b"))
    return best.select("visitor_id", "b.visit_date", *[F.col(f"b.{c}").alias(c) for c in UTM])


def winner_key() -> F.Column:
    """Ordering struct whose minimum over an attributed lead's candidate rows
    is its last-paid-click winner (latest visit, then smallest tags)."""
    return F.struct(F.coalesce(-wall_micros("visit_date"), F.lit(0)).alias("k1"),
                    tag_order_key().alias("k2"), *[F.col(c) for c in ATTRIBUTED_COLUMNS if c != "lead_id"])


def best_attribution(*parts: DataFrame) -> DataFrame:
    """Merges attribution rows of the same leads from several passes, keeping
    the winner per lead; associative, so passes can run incrementally."""
    u = parts[0].select(*ATTRIBUTED_COLUMNS)
    for p in parts[1:]:
        u = u.unionByName(p.select(*ATTRIBUTED_COLUMNS))
    best = u.groupBy("lead_id").agg(F.min(winner_key()).alias("w"))
    return best.select("lead_id", *[F.col(f"w.{c}").alias(c) for c in ATTRIBUTED_COLUMNS if c != "lead_id"])


def attribute_leads(paid: DataFrame, leads: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """Last-paid-click: one row per distinct lead_id with the winning paid visit.

    The winner is the latest paid visit of the same visitor with
    ``visit_date <= created_at`` (no lookback limit); ties on visit_date go
    to the smallest tags, NULL last.  Leads without such a visit, or with a
    NULL visitor_id or created_at, are absent.

    ``carry`` names further text columns of ``paid`` to return from the winning
    visit.  They break ties that the tags leave, in the same way.
    """
    tags = [*UTM, *carry]
    visits = (paid.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
              .select("visitor_id",
                      F.col("visit_date").alias("_t"),
                      F.lit(0).alias("_kind"),
                      F.struct("visit_date", *tags).alias("_visit"),
                      *[F.col(c).alias(f"_o_{c}") for c in tags]))
    lead_rows = (distinct_leads(leads)
                 .where(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
                 .select("visitor_id", F.col("created_at").alias("_t"), F.lit(1).alias("_kind"),
                         *LEAD_COLUMNS))
    timeline = visits.unionByName(lead_rows, allowMissingColumns=True)
    # Visits sort before a lead at the same instant (the bound is inclusive);
    # among visits at one instant the smallest tags (NULL last) come last, so
    # the carried "last visit" is the winner.
    order = [F.col("_kind"), *[F.col(f"_o_{c}").desc_nulls_first() for c in tags]]
    # Within a bucket the last visit in that order is the latest one with the
    # smallest tags: the minimum of this key over the bucket's visits.
    key = F.struct((-wall_micros("_t")).alias("k1"),
                   tag_order_key("_o_utm_source", "_o_utm_medium", "_o_utm_campaign").alias("k2"),
                   *[part for c in carry for part in (F.col(f"_o_{c}").isNull().alias(f"n_{c}"), F.col(f"_o_{c}"))])
    scanned = ordered_scan(timeline, "visitor_id", "_t", order, "_visit", "_win",
                           how="last", bucket_hours=cfg.timeline_bucket_hours,
                           emit=F.col("_kind") == 1, pick_key=key, pick="min")
    return (scanned.where(F.col("_win").isNotNull())
            .select("lead_id", "visitor_id", F.col("_win.visit_date").alias("visit_date"),
                    *[F.col(f"_win.{c}").alias(c) for c in UTM],
                    "created_at", "amount", "closing_reason", "status_id",
                    *[F.col(f"_win.{c}").alias(c) for c in carry]))


def first_paid_click(paid: DataFrame, leads: DataFrame) -> DataFrame:
    """First-paid-click: each distinct lead credited to the earliest paid visit
    of its visitor at or before the lead.

    The earliest paid visit at or before the lead exists exactly when the
    visitor's earliest paid visit overall is at or before it, so this is a
    per-visitor minimum (combined map-side) joined to one row per visitor.
    """
    vd = F.col("visit_date")
    key = F.struct(wall_micros(vd).alias("k1"), tag_order_key().alias("k2"),
                   vd.alias("visit_date"), *[F.col(c) for c in UTM])
    first = (paid.where(F.col("visitor_id").isNotNull() & vd.isNotNull())
             .groupBy("visitor_id").agg(F.min(key).alias("f")))
    return (distinct_leads(leads)
            .join(first, "visitor_id")
            .where(F.col("f.visit_date") <= F.col("created_at"))
            .select("lead_id", "visitor_id", F.col("f.visit_date").alias("visit_date"),
                    *[F.col(f"f.{c}").alias(c) for c in UTM],
                    "created_at", "amount", "status_id"))


# ------------------------------------------------------- multi-touch credit
#
# A lead's touches are its visitor's paid visit rows (repeated rows count) with
# ``visit_date <= created_at``.  Every model starts from the same journeys and
# hands each visit its shares of all leads at or after it with one reverse scan,
# so no visit is ever paired with a lead.

# Parts that a visitor's visits are split into when they meet the visitors with a lead.
VISITOR_PARTS = 16
PART = "_part"


def in_visitor_parts(visits: DataFrame) -> DataFrame:
    """Visits with the part, by time of visit, in which they are joined to rows of their visitor."""
    return visits.withColumn(PART, F.pmod(F.xxhash64("visit_date"), F.lit(VISITOR_PARTS)).cast("int"))


def in_every_visitor_part(visitors: DataFrame) -> DataFrame:
    """Rows of visitors, once for each part of their visits."""
    return visitors.select("*", F.explode(F.sequence(F.lit(0), F.lit(VISITOR_PARTS - 1))).alias(PART))


@dataclass(frozen=True)
class Journeys:
    """What the credit models share, kept as checkpoints.

    ``visits``: the paid visits of visitors with a lead, each as the struct
    ``_visit`` at time ``_t``.  ``leads``: one row per distinct lead with a paid
    touch, its number of touches ``_k``, its last touch ``_last`` (the
    last-paid-click winner) and its won amount ``_won`` (0 if not won).
    """

    visits: DataFrame
    leads: DataFrame


def visits_of_lead_visitors(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Dated visits whose visitor has a lead.  A visitor's visits meet its leads in
    several parts, so a busy visitor doesn't land in one task."""
    owners = in_every_visitor_part(leads.select("visitor_id").distinct())
    dated = visits.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    return in_visitor_parts(dated).join(owners, ["visitor_id", PART], "left_semi").drop(PART)


def paid_journeys(paid: DataFrame, leads: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> Journeys:
    """Reads visits and leads once and finds each lead's touch count and last touch
    in one forward scan."""
    won_amount = F.when(F.col("status_id") == cfg.won_status, F.coalesce(F.col("amount"), F.lit(0))).otherwise(F.lit(0))
    lead_rows = (distinct_leads(leads)
                 .where(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
                 .select("lead_id", "visitor_id", F.col("created_at").alias("_t"), F.lit(1).alias("_kind"),
                         F.lit(0).alias("_one"), won_amount.cast("long").alias("_won"), "status_id"))
    visits = (visits_of_lead_visitors(paid, lead_rows)
              .select("visitor_id", F.col("visit_date").alias("_t"), F.lit(0).alias("_kind"),
                      F.lit(1).alias("_one"), F.struct("visit_date", *UTM).alias("_visit")))
    timeline = checkpointed(visits.unionByName(lead_rows, allowMissingColumns=True))
    # Same order and bucket pick as last-paid-click, so "_last" is its winner.
    tags = [F.col(f"_visit.{c}") for c in UTM]
    order = [F.col("_kind"), *[c.desc_nulls_first() for c in tags]]
    key = F.struct((-wall_micros("_t")).alias("k1"), tag_order_key(*tags).alias("k2"))
    counted = ordered_scan(timeline, "visitor_id", "_t", order, ["_one", "_visit"], ["_k", "_last"],
                           how=["sum", "last"], bucket_hours=cfg.timeline_bucket_hours,
                           emit=F.col("_kind") == 1, pick_key=key, pick="min")
    touched = counted.where(F.col("_k") > 0).select("lead_id", "visitor_id", "_t", "_kind", "_k", "_last", "_won",
                                                    "status_id")
    return Journeys(timeline.where(F.col("_kind") == 0).select("visitor_id", "_t", "_kind", "_visit"),
                    checkpointed(touched))


def first_click_totals(j: Journeys) -> DataFrame:
    """Per visitor, the source of its earliest paid visit (ties to the smallest tags)
    with the number and won amount of the visitor's touched leads, which
    first-paid-click credits to it."""
    earliest = F.struct(wall_micros("_t").alias("k1"),
                        tag_order_key(*[F.col(f"_visit.{c}") for c in UTM]).alias("k2"), "_visit")
    totals = j.leads.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("leads"), F.sum("_won").alias("won"))
    return (totals.join(j.visits.groupBy("visitor_id").agg(F.min(earliest)["_visit"].alias("_first")), "visitor_id")
            .select(F.col("_first.utm_source").alias("utm_source"), "leads", "won"))


def _visit_columns(visit: str) -> list:
    return [F.col(f"{visit}.visit_date").alias("visit_date"), *[F.col(f"{visit}.{c}").alias(c) for c in UTM]]


def _spread(j: Journeys, shares: DataFrame, cfg: AttributionConfig, half_life_hours: float | None = None) -> DataFrame:
    """Gives every visit the sum of the ``_share`` and ``_won * _share`` of all leads at or after it."""
    shares = shares.select("visitor_id", "_t", "_kind", F.col("_share").alias("_lead_share"),
                           (F.col("_won") * F.col("_share")).alias("_rev_share"))
    credited = ordered_scan(j.visits.unionByName(shares, allowMissingColumns=True), "visitor_id", "_t",
                            [F.col("_kind")], ["_lead_share", "_rev_share"], ["credited_leads", "credited_revenue"],
                            how="sum", bucket_hours=cfg.timeline_bucket_hours, reverse=True,
                            emit=F.col("_kind") == 0, half_life_hours=half_life_hours)
    return (credited.where(F.col("credited_leads") > 0)
            .select(*_visit_columns("_visit"), "credited_leads", "credited_revenue"))


def _per_campaign_day(credit: DataFrame) -> DataFrame:
    return (credit.groupBy(to_day("visit_date").alias("visit_date"), *UTM)
            .agg(F.sum("credited_leads").alias("credited_leads"),
                 F.sum("credited_revenue").alias("credited_revenue")))


def linear_paid_credit(j: Journeys, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Linear credit: each of a lead's k touches gets 1/k of the lead and of its won
    amount.  One row per paid visit that touches at least one lead."""
    return _spread(j, j.leads.withColumn("_share", F.lit(1.0) / F.col("_k")), cfg)


def linear_paid_attribution(paid: DataFrame, leads: DataFrame,
                            cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Linear credit summed per campaign-day of the touching visits."""
    return _per_campaign_day(linear_paid_credit(paid_journeys(paid, leads, cfg), cfg))


def paid_touches_per_lead(paid: DataFrame, leads: DataFrame,
                          cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Journey length: leads, purchases and won revenue per source of the
    last-paid-click winner and number of paid touches at or before the lead.
    Leads without a paid touch are absent."""
    won = F.col("status_id") == cfg.won_status
    return (paid_journeys(paid, leads, cfg).leads
            .groupBy(F.col("_last.utm_source").alias("utm_source"),
                     F.col("_k").cast("long").alias("paid_touches"))
            .agg(F.count(F.lit(1)).alias("leads"),
                 F.count(F.when(won, F.lit(1))).alias("purchases"),
                 F.sum("_won").alias("revenue")))


# Position-based (U-shaped) credit: the first and the last paid touch of a
# lead get 40% each and the touches between them share the remaining 20%.
POSITION_END_SHARE = 0.4
POSITION_MIDDLE_SHARE = 0.2


def position_based_paid_credit(j: Journeys, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Position-based credit rows: (visit_date, tags, credited_leads, credited_revenue).

    Touches are in time order; visits at one instant are ordered so that the
    smallest tags (NULL last) come latest, which makes the last touch the
    last-paid-click winner.  With k touches: k = 1 gives the touch everything,
    k = 2 gives each half, and k >= 3 gives the first and last touch 40% each and
    every other touch 20% / (k - 2); won revenue is split the same way.

    All touches get the uniform share u (1/k, or 20% / (k - 2)); for k >= 3 the
    first and the last touch each get 40% - u on top.  Returns one row per
    contribution; sum them per campaign-day or source.
    """
    k = F.col("_k")
    shares = j.leads.withColumn("_share", F.when(k <= 2, F.lit(1.0) / k)
                                .otherwise(F.lit(POSITION_MIDDLE_SHARE) / (k - 2)))
    extra = F.lit(POSITION_END_SHARE) - F.col("_share")
    ends = shares.where(k >= 3).select("visitor_id", "_last", extra.alias("credited_leads"),
                                       (F.col("_won") * extra).alias("credited_revenue"))
    last = ends.select(*_visit_columns("_last"), "credited_leads", "credited_revenue")
    earliest = F.struct((-wall_micros("_t")).alias("k1"),
                        tag_order_key(*[F.col(f"_visit.{c}") for c in UTM]).alias("k2"), "_visit")
    first = (ends.groupBy("visitor_id").agg(F.sum("credited_leads").alias("credited_leads"),
                                            F.sum("credited_revenue").alias("credited_revenue"))
             .join(j.visits.groupBy("visitor_id").agg(F.max(earliest)["_visit"].alias("_first")), "visitor_id")
             .select(*_visit_columns("_first"), "credited_leads", "credited_revenue"))
    return _spread(j, shares, cfg).unionByName(first).unionByName(last)


def position_based_paid_attribution(paid: DataFrame, leads: DataFrame,
                                    cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Position-based credit summed per campaign-day of the touching visits."""
    return _per_campaign_day(position_based_paid_credit(paid_journeys(paid, leads, cfg), cfg))


# Time-decay credit: a touch's weight halves for every week between it and the lead.
TIME_DECAY_HALF_LIFE_DAYS = 7.0


def time_decay_paid_credit(j: Journeys, cfg: AttributionConfig = DEFAULT_CONFIG,
                           half_life_days: float = TIME_DECAY_HALF_LIFE_DAYS) -> DataFrame:
    """Time-decay credit per paid visit row.

    Touch i weighs ``2 ** (-(created_at - visit_date_i) / half_life)`` and its
    share of the lead (and of its won amount) is its weight over the sum of the
    lead's weights.  Shares don't change when the lead moves back to its last
    touch, where the sum N is at least 1, so leads long after their last touch
    keep their credit.  A forward decayed scan gives N; a reverse one hands
    every visit ``1 / N`` of the leads at or after it, decayed by the time to
    them.  Returns one row per paid visit that touches at least one lead.
    """
    hours = half_life_days * 24.0
    moved = j.leads.select("visitor_id", F.col("_last.visit_date").alias("_t"), "_kind", "_won",
                           F.lit(0.0).alias("_one"))
    weighed = ordered_scan(j.visits.withColumn("_one", F.lit(1.0)).unionByName(moved, allowMissingColumns=True),
                           "visitor_id", "_t", [F.col("_kind")], "_one", "_n", how="sum",
                           bucket_hours=cfg.timeline_bucket_hours, emit=F.col("_kind") == 1, half_life_hours=hours)
    return _spread(j, weighed.withColumn("_share", F.lit(1.0) / F.col("_n")), cfg, hours)


def time_decay_paid_attribution(paid: DataFrame, leads: DataFrame,
                                cfg: AttributionConfig = DEFAULT_CONFIG,
                                half_life_days: float = TIME_DECAY_HALF_LIFE_DAYS) -> DataFrame:
    """Time-decay credit summed per campaign-day of the touching visits."""
    return _per_campaign_day(time_decay_paid_credit(paid_journeys(paid, leads, cfg), cfg, half_life_days))
