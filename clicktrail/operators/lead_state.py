"""Current state of CRM leads from a snapshot and a change feed.

Every version of a lead -- its snapshot row or one delivered change -- gets
an ordering key ``(time, is_change, change_id)``: the latest time wins, on
equal time a change beats the snapshot and a larger change id beats a
smaller one.  Picking the maximum is associative, commutative and
idempotent, so

* the merge is one ``groupBy(lead_id).agg(max(version))`` that combines
  map-side, whatever the arrival order;
* it can run incrementally: merging new changes into the previous state
  gives the same result as merging everything at once;
* replaying changes that were already applied changes nothing.

Deletes are kept in the state as tombstones (so an older change arriving
late cannot bring a deleted lead back) and dropped from the visible table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAD_COLUMNS = ["lead_id", "visitor_id", "created_at", "amount", "closing_reason", "status_id", "updated_at"]
PAYLOAD = ["visitor_id", "created_at", "amount", "closing_reason", "status_id"]
SNAPSHOT_CHANGE_ID = -(2 ** 63)


def _version(time_col, is_change, change_id, deleted) -> F.Column:
    return F.struct(time_col.alias("time"), is_change.alias("is_change"), change_id.alias("change_id"),
                    deleted.alias("deleted"), *[F.col(c) for c in PAYLOAD])


def snapshot_versions(leads: DataFrame) -> DataFrame:
    """One version per distinct lead_id of the snapshot, timed by ``updated_at``."""
    return (leads.dropDuplicates(["lead_id"])
            .select("lead_id", _version(F.col("updated_at"), F.lit(0), F.lit(SNAPSHOT_CHANGE_ID).cast("long"),
                                        F.lit(False)).alias("v")))


def change_versions(changes: DataFrame) -> DataFrame:
    """One version per distinct change_id (redelivered copies count once), timed by ``changed_at``."""
    deleted = F.col("change_type") == F.lit("delete")
    return (changes.dropDuplicates(["change_id"])
            .select("lead_id", _version(F.col("changed_at"), F.lit(1), F.col("change_id"),
                                        deleted).alias("v")))


def merge_versions(*parts: DataFrame) -> DataFrame:
    """Latest version per lead_id over any number of version frames (state included)."""
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("lead_id").agg(F.max("v").alias("v"))


def visible_leads(state: DataFrame) -> DataFrame:
    """The leads table of a state: winners that are not deletes, ``updated_at`` = winner's time."""
    return (state.where(~F.col("v.deleted"))
            .select("lead_id", *[F.col(f"v.{c}").alias(c) for c in PAYLOAD],
                    F.col("v.time").alias("updated_at")))


def upsert_leads(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """The leads table after applying the whole change feed to the snapshot."""
    return visible_leads(merge_versions(snapshot_versions(leads), change_versions(changes)))


def lead_history(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each deal with the time span in which it held.

    Of versions with equal time one counts, as in the current table.  A deal's
    spans don't overlap; between a delete and a later insert it has none, and
    the open ones (``valid_to`` NULL) are the rows of :func:`upsert_leads`.
    """
    counted = (snapshot_versions(leads).unionByName(change_versions(changes))
               .groupBy("lead_id", F.col("v.time").alias("valid_from")).agg(F.max("v").alias("v")))
    ends = F.lead("valid_from").over(Window.partitionBy("lead_id").orderBy("valid_from"))
    return (counted.withColumn("valid_to", ends).where(~F.col("v.deleted"))
            .select("lead_id", "valid_from", "valid_to", *[F.col(f"v.{c}").alias(c) for c in PAYLOAD]))
