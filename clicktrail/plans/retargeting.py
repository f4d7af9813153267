"""Whom to win back: the chance of visitors without a lead to leave one.

A visitor is described by the visits up to a day, and by nothing later.  The
model learns from an earlier day, on which it is known by now who left a first
lead in the weeks that followed, and is then applied to the visits known today.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_CONFIG, AttributionConfig
from clicktrail.functions.columns import is_paid, to_day
from clicktrail.sources.outputs import checkpointed

#: Days in which a visitor who is scored may leave the first lead.
HORIZON = 28

FEATURES = ["visits", "paid_visits", "recent_visits", "days_since_last", "days_since_first"]

QUALITY = "scored_on date, known_until date, visitors long, with_lead long, ranking double"


def _midnight(day: dt.date):
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def visit_histories(sessions: DataFrame, day: dt.date, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per visitor, features of the visits before ``day``.  Undated visits tell nothing but that the visitor exists."""
    known = sessions.where(F.col("visitor_id").isNotNull() & (F.col("visit_date").isNull() | (F.col("visit_date") < _midnight(day))))
    age = F.datediff(F.lit(day), to_day("visit_date"))
    dated = F.col("visit_date").isNotNull()
    return known.groupBy("visitor_id").agg(
        F.log1p(F.count_if(dated)).alias("visits"),
        F.log1p(F.count_if(dated & is_paid("medium", cfg))).alias("paid_visits"),
        F.log1p(F.count_if(age <= 7)).alias("recent_visits"),
        F.log1p(F.coalesce(F.min(age), F.lit(365))).alias("days_since_last"),
        F.log1p(F.coalesce(F.max(age), F.lit(365))).alias("days_since_first"))


def _first_leads(leads: DataFrame) -> DataFrame:
    return leads.where("visitor_id is not null").groupBy("visitor_id").agg(F.min("created_at").alias("first_lead"))


def outcomes(sessions: DataFrame, leads: DataFrame, day: dt.date, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Histories of the visitors without a lead before ``day``, with ``label`` 1 for those who left one within the horizon."""
    known = visit_histories(sessions, day, cfg).join(_first_leads(leads), "visitor_id", "left")
    soon = F.col("first_lead") < _midnight(day + dt.timedelta(days=HORIZON))
    return (known.where(F.col("first_lead").isNull() | (F.col("first_lead") >= _midnight(day)))
            .withColumn("label", F.coalesce(soon, F.lit(False)).cast("double")).drop("first_lead"))


def fit(sessions: DataFrame, leads: DataFrame, today: dt.date, cfg: AttributionConfig = DEFAULT_CONFIG):
    """The model that could be had on ``today``: it sees only visits and leads before it.  None without any visitor to learn from."""
    past = checkpointed(outcomes(sessions, leads.where(F.col("created_at") < _midnight(today)), today - dt.timedelta(days=HORIZON), cfg))
    if past.isEmpty():
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"),
                            LogisticRegression(maxIter=50, regParam=0.001)]).fit(past)


def scored(model, histories: DataFrame) -> DataFrame:
    """``histories`` with ``lead_score``, 0 to 1; 0 for all without a model."""
    if model is None:
        return histories.withColumn("lead_score", F.lit(0.0))
    return model.transform(histories).withColumn("lead_score", vector_to_array("probability")[1])


def today_of(sessions: DataFrame) -> dt.date | None:
    """The day after the last visit."""
    last = sessions.agg(F.max(to_day("visit_date")).alias("day")).first()["day"]
    return None if last is None else last + dt.timedelta(days=1)


def retargeting_scores(sessions: DataFrame, leads: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every visitor without any lead, and the estimated chance that one comes within the horizon after the last visit day."""
    today = today_of(sessions) or dt.date(1970, 1, 1)
    without = visit_histories(sessions, today, cfg).join(_first_leads(leads), "visitor_id", "left_anti")
    return scored(fit(sessions, leads, today, cfg), without).select("visitor_id", "lead_score")


def ranking_quality(sessions: DataFrame, leads: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """How well scores given one horizon ago ranked those who have left a first lead since above those who haven't.

    ``ranking`` is the share of such pairs in the right order (ties count half);
    NULL where the period has no pair.  The model is the one of that day.
    """
    spark, today = sessions.sparkSession, today_of(sessions)
    if today is None:
        return spark.createDataFrame([], QUALITY)
    day = today - dt.timedelta(days=HORIZON)
    later = checkpointed(scored(fit(sessions, leads, day, cfg), outcomes(sessions, leads, day, cfg)).select("label", "lead_score"))
    visitors, positive = later.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    area = None
    if 0 < positive < visitors:
        area = BinaryClassificationEvaluator(rawPredictionCol="lead_score", numBins=0).evaluate(later)
    return spark.createDataFrame([(day, today, visitors, int(positive), area)], QUALITY)
