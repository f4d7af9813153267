"""Data-driven channel attribution over visitor journeys.

A visitor *converts* when one of their leads is won (status 142); their
journey is the sequence of sources of their visits (non-NULL day and
source), up to the first won lead for converters, ordered by visit time and
then source.

* :func:`markov_channel_attribution` -- first-order Markov chain of journeys
  with ``start``, ``conversion`` and ``null`` states; a source's removal
  effect is the relative drop in conversion probability when every
  transition into it is sent to ``null`` instead.
* :func:`shapley_channel_attribution` -- Shapley values of the sources in
  the game whose worth of a coalition is the number of converting visitors
  whose touched sources all lie in it.

Journeys are never collected: transitions are counted with ordered scans
over each visitor's timeline and summed per state pair, so the chain has
one row per pair of states however much traffic there is.  Only that small
matrix goes through numpy, once per removal scenario in ``applyInPandas``.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.config import DEFAULT_CONFIG, AttributionConfig
from clicktrail.operators import touches as tc
from clicktrail.operators.timeline import ordered_scan

START, CONVERSION, NULL = "(start)", "(conversion)", "(null)"

# The Python functions below run on executors; ship them with the job so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _first_won_lead(leads: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Per converter, ``cut``: when their first won lead was created."""
    return (leads.where((F.col("status_id") == F.lit(cfg.won_status)) & F.col("visitor_id").isNotNull())
            .groupBy("visitor_id").agg(F.min("created_at").alias("cut")))


def _sourced_visits(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()
                          & F.col("source").isNotNull()).select("visitor_id", "visit_date", "source")


def journey_touches(sessions: DataFrame, leads: DataFrame,
                    cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Visits that belong to journeys: ``visitor_id, visit_date, source, converted``.

    For converters only visits at or before the first won lead count.  A
    visitor's visits meet that lead in several parts, so a busy visitor doesn't
    land in one task.
    """
    j = (tc.in_visitor_parts(_sourced_visits(sessions))
         .join(tc.in_every_visitor_part(_first_won_lead(leads, cfg)), ["visitor_id", tc.PART], "left"))
    return (j.where(F.col("cut").isNull() | (F.col("visit_date") <= F.col("cut")))
            .select("visitor_id", "visit_date", "source", F.col("cut").isNotNull().alias("converted")))


def transition_counts(touches: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Counts of ``(src, dst)`` transitions over all journeys, repeats collapsed."""
    prev = ordered_scan(touches.withColumn("_s", F.col("source")), "visitor_id", "visit_date",
                        [F.col("source")], "_s", "_prev", how="last", include_current=False,
                        bucket_hours=cfg.timeline_bucket_hours,
                        pick_key=F.struct("visit_date", "source"), pick="max")
    inner = (prev.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("source")))
             .select(F.coalesce("_prev", F.lit(START)).alias("src"), F.col("source").alias("dst")))
    last = (touches.groupBy("visitor_id")
            .agg(F.max(F.struct("visit_date", "source")).alias("l"), F.max("converted").alias("converted"))
            .select(F.col("l.source").alias("src"),
                    F.when(F.col("converted"), F.lit(CONVERSION)).otherwise(F.lit(NULL)).alias("dst")))
    return inner.unionByName(last).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def _conversion_probability(trans: pd.DataFrame, removed: str | None) -> float:
    """Probability of reaching ``conversion`` from ``start``; ``removed`` acts as ``null``."""
    states = sorted(set(trans["src"]) | set(trans["dst"]) - {CONVERSION, NULL})
    if removed is not None and removed in states:
        states.remove(removed)
    idx = {s: i for i, s in enumerate(states)}
    if START not in idx:
        return 0.0
    out = trans.groupby("src")["n"].sum()
    q = np.zeros((len(states), len(states)))
    r = np.zeros(len(states))
    for src, dst, n in trans[["src", "dst", "n"]].itertuples(index=False):
        if src not in idx:
            continue
        p = n / out[src]
        if dst == CONVERSION:
            r[idx[src]] += p
        elif dst in idx:
            q[idx[src], idx[dst]] += p
    a = np.eye(len(states)) - q
    try:
        x = np.linalg.solve(a, r)
    except np.linalg.LinAlgError:
        x = np.linalg.lstsq(a, r, rcond=None)[0]
    return float(x[idx[START]])


_SCENARIO = T.StructType([T.StructField("removed", T.StringType()), T.StructField("p", T.DoubleType()),
                         T.StructField("journeys", T.LongType())])


def markov_channel_attribution(sessions: DataFrame, leads: DataFrame,
                               cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Removal effect and attributed conversions per source (first-order chain)."""
    trans = transition_counts(journey_touches(sessions, leads, cfg), cfg)
    everything = Window.partitionBy()
    # Every transition row is copied once per scenario: the full chain
    # (removed = NULL) and one per source.  The transition table has one row
    # per pair of states, so the copies are bounded by the source vocabulary.
    sources = F.array_except(F.collect_set(F.col("dst")).over(everything),
                             F.array(F.lit(START), F.lit(CONVERSION), F.lit(NULL)))
    scenarios = F.concat(F.array(F.lit(None).cast("string")), sources)
    copies = (trans.select("*", scenarios.alias("_scenarios"))
              .select("src", "dst", "n", F.explode("_scenarios").alias("removed")))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        removed = pdf["removed"].iloc[0]
        journeys = int(pdf.loc[pdf["dst"] == CONVERSION, "n"].sum())
        p = _conversion_probability(pdf, None if removed is None or pd.isna(removed) else removed)
        return pd.DataFrame({"removed": [removed], "p": [p], "journeys": [journeys]})

    probs = copies.groupBy("removed").applyInPandas(solve, _SCENARIO)
    p_all = F.max(F.when(F.col("removed").isNull(), F.col("p"))).over(everything)
    effects = (probs.select("*", p_all.alias("p_all"))
               .where(F.col("removed").isNotNull())
               .select(F.col("removed").alias("source"), "journeys",
                       F.when(F.col("p_all") > 0, 1 - F.col("p") / F.col("p_all")).alias("removal_effect")))
    total = F.sum("removal_effect").over(everything)
    return effects.select("source", "removal_effect",
                          F.when(total != 0, F.col("removal_effect") / total * F.col("journeys"))
                          .alias("attributed_conversions"))


def shapley_channel_attribution(sessions: DataFrame, leads: DataFrame,
                                cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Shapley value of each source in the conversion game over touched sets.

    With worth v(S) = converting visitors whose set of touched sources lies
    in S, the Shapley value of a source is the sum, over converting
    visitors who touched it, of one divided by the number of sources they
    touched -- so it is computed per visitor in one pass, never enumerating
    coalitions.  ``share`` is the source's part of all conversions.
    """
    # A source is touched before the cut exactly when its first visit is, so visits
    # shrink to one row per visitor and source before they meet the leads.
    first = _sourced_visits(sessions).groupBy("visitor_id", "source").agg(F.min("visit_date").alias("first_visit"))
    credit = (first.join(_first_won_lead(leads, cfg), "visitor_id").where(F.col("first_visit") <= F.col("cut"))
              .select("source", F.count(F.lit(1)).over(Window.partitionBy("visitor_id")).alias("k"))
              .groupBy("source").agg(F.sum(1.0 / F.col("k")).alias("shapley_value"),
                                     F.count(F.lit(1)).alias("converting_visitors")))
    total = F.sum("shapley_value").over(Window.partitionBy())
    return credit.select("source", "shapley_value", F.col("converting_visitors").cast("long"),
                         (F.col("shapley_value") / total).alias("share"))
