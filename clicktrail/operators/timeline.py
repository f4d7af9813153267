"""Ordered scans over each visitor's timeline, split into time buckets.

Last-touch attribution and linear credit need, for every row, an aggregate
over all earlier (or later) rows of the same visitor in time order.  A plain
window partitioned by visitor would put a busy visitor (a crawler cookie can
hold a large share of all visits) into one task.  Instead each visitor's
timeline is cut into fixed wall-clock buckets:

1. a window partitioned by ``(visitor, bucket)`` computes the aggregate
   inside the row's own bucket;
2. each bucket is reduced to one summary row, combined map-side;
3. a second window over the summaries, partitioned by visitor, combines the
   buckets before (or after) each bucket.  It sees at most one row per
   bucket, so its size is bounded by the time span, not by traffic;
4. the combined value is joined back on ``(visitor, bucket)``.

No visit is ever paired with a lead, so the work stays linear in the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.columns import time_bucket, wall_micros

_B = "_tl_bucket"


def _frames(reverse: bool, include_current: bool):
    if not reverse:
        return (Window.unboundedPreceding, Window.currentRow if include_current else -1)
    return (Window.currentRow if include_current else 1, Window.unboundedFollowing)


def _decayed_before(summary: DataFrame, by: str, columns: int, width: float, reverse: bool) -> DataFrame:
    """Per bucket, the decayed totals of all earlier (later, in reverse) buckets.

    ``width`` is a bucket's length in half-lives.  Buckets are grouped into
    epochs of up to 500 half-lives; totals are kept relative to their epoch's start,
    which a double can hold, and only the epoch before still counts in the next.
    """
    span = max(1, int(500 / width))
    step = -F.col(_B) if reverse else F.col(_B)
    s = summary.withColumn("_tl_epoch", F.floor(step / F.lit(span)).cast("long"))
    s = s.withColumn("_tl_at", (step - F.col("_tl_epoch") * F.lit(span)).cast("double") * F.lit(width))
    s = s.select(by, _B, "_tl_epoch", "_tl_at", *[
        (F.col(f"_tl_b{i}") * F.pow(F.lit(2.0), F.col("_tl_at"))).alias(f"_tl_b{i}") for i in range(columns)])
    last = Window.partitionBy(by).orderBy("_tl_epoch").rangeBetween(-1, -1)
    s = s.select("*", *[F.sum(f"_tl_b{i}").over(last).alias(f"_tl_last{i}") for i in range(columns)])
    same = Window.partitionBy(by, "_tl_epoch").orderBy("_tl_at").rowsBetween(Window.unboundedPreceding, -1)
    totals = [F.coalesce(F.sum(f"_tl_b{i}").over(same), F.lit(0.0)) * F.pow(F.lit(2.0), -F.col("_tl_at"))
              + F.coalesce(F.col(f"_tl_last{i}"), F.lit(0.0))
              * F.pow(F.lit(2.0), -F.col("_tl_at") - F.lit(span * width)) for i in range(columns)]
    return s.select(by, _B, *[t.alias(f"_tl_prior{i}") for i, t in enumerate(totals)])


def ordered_scan(
    df: DataFrame,
    by: str,
    ts: str,
    order: list[Column],
    value,
    out,
    how="last",
    bucket_hours: int = 1,
    reverse: bool = False,
    include_current: bool = True,
    emit: Column | None = None,
    pick_key: Column | None = None,
    pick: str = "max",
    half_life_hours: float | None = None,
) -> DataFrame:
    """Adds ``out``: an aggregate of ``value`` over the rows of the same ``by`` key
    that come at or before each row in ``(ts, *order)`` order.

    ``how`` is ``"last"`` (last non-NULL value, an as-of lookup) or ``"sum"``
    (running total).  ``value`` and ``out`` may be equal-length lists to scan
    several columns in one pass; ``how`` may then be a list too, one
    aggregate per column (a running count and an as-of lookup in one
    shuffle, say).  ``reverse`` scans from the end instead
    (rows at or after); ``include_current=False`` excludes the row itself.
    Rows with a NULL ``by`` or ``ts`` only see their own bucket.  ``emit``
    filters the rows that are returned (the summaries still use every row).

    Each bucket's summary (its total, or its last value) is a plain
    aggregate of the bucket's rows, combined map-side, so only one row per
    bucket and task is shuffled for it.  For ``"last"`` this needs
    ``pick_key``: a column whose ``pick`` (``"max"`` or ``"min"``) over the
    rows with a value selects the row that comes last in the scan order.
    Without it the summary is read off the windowed rows instead.

    ``half_life_hours`` (with ``"sum"`` only) makes the total decayed: each
    row counts ``2 ** (-|t_row - t_other| / half_life)``, 0 once that is over
    500 half-lives away.  A timeline may be of any length.  Rows with a NULL
    ``ts`` get 0.
    """
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    if len(values) != len(outs):
        raise ValueError("value and out must have the same length")
    hows = [how] * len(values) if isinstance(how, str) else list(how)
    if len(hows) != len(values):
        raise ValueError("how must be one aggregate or one per value")
    for h in hows:
        if h not in ("last", "sum"):
            raise ValueError(f"unknown scan aggregate: {h}")
    if half_life_hours is not None and set(hows) != {"sum"}:
        raise ValueError("decay applies to running sums only")
    lo, hi = _frames(reverse, include_current)
    d = df.withColumn(_B, time_bucket(ts, bucket_hours))
    decay = half_life_hours is not None
    if decay:
        sign = -1.0 if reverse else 1.0
        hours = wall_micros(ts) / F.lit(3_600_000_000.0)
        start = F.col(_B).cast("double") * F.lit(float(bucket_hours))

        def halvings(e: Column) -> Column:
            return F.pow(F.lit(2.0), F.lit(sign) * e / F.lit(float(half_life_hours)))

        d = d.withColumn("_tl_rowf", halvings(start - hours))
        for i, v in enumerate(values):
            d = d.withColumn(f"_tl_v{i}", F.col(v).cast("double") * halvings(hours - start))
        values = [f"_tl_v{i}" for i in range(len(values))]
    w = Window.partitionBy(by, _B).orderBy(F.col(ts), *order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w2 = Window.partitionBy(by).orderBy(_B)
    before = w2.rowsBetween(Window.unboundedPreceding, -1)
    after = w2.rowsBetween(1, Window.unboundedFollowing)

    def local(v, h):
        if h == "sum":
            return F.sum(v)
        return F.first(v, ignorenulls=True) if reverse else F.last(v, ignorenulls=True)

    def across(v, h):
        if h == "sum":
            return F.sum(v).over(after if reverse else before)
        return (F.first(v, ignorenulls=True).over(after) if reverse
                else F.last(v, ignorenulls=True).over(before))

    def bucket_summary(v, h):
        if h == "sum":
            return F.sum(v)
        chooser = F.max if pick == "max" else F.min
        return chooser(F.when(F.col(v).isNotNull(), F.struct(pick_key.alias("k"), F.col(v).alias("v"))))["v"]

    # Buckets without a returned row need no totals of the buckets before them.
    emitted = F.max(F.lit(True) if emit is None else F.coalesce(emit, F.lit(False))).alias("_tl_emitted")
    if "last" not in hows or (pick_key is not None and not reverse):
        summary = d.groupBy(by, _B).agg(*[bucket_summary(v, h).alias(f"_tl_b{i}")
                                          for i, (v, h) in enumerate(zip(values, hows))], emitted)
    else:
        summary = None
    for i, (v, h) in enumerate(zip(values, hows)):
        d = d.withColumn(f"_tl_local{i}", local(v, h).over(w.rowsBetween(lo, hi)))
        if summary is None:
            d = d.withColumn(f"_tl_all{i}", local(v, h).over(whole))
    if summary is None:
        summary = d.groupBy(by, _B).agg(*[F.first(f"_tl_all{i}", ignorenulls=True).alias(f"_tl_b{i}")
                                          for i in range(len(values))], emitted)
        d = d.drop(*[f"_tl_all{i}" for i in range(len(values))])
    if decay:
        prior = _decayed_before(summary, by, len(values), bucket_hours / half_life_hours, reverse)
    else:
        prior = summary.select(by, _B, "_tl_emitted", *[across(f"_tl_b{i}", h).alias(f"_tl_prior{i}")
                                                        for i, h in enumerate(hows)])
        prior = prior.where("_tl_emitted").drop("_tl_emitted")

    rows = d
    if emit is not None:
        rows = rows.where(emit)
    joined = rows.join(prior, [by, _B], "left")
    for i, (o, h) in enumerate(zip(outs, hows)):
        loc, pri = F.col(f"_tl_local{i}"), F.col(f"_tl_prior{i}")
        if h == "last":
            combined = F.coalesce(loc, pri)
        else:
            combined = F.coalesce(loc, F.lit(0)) + F.coalesce(pri, F.lit(0))
            if decay:
                combined = F.coalesce(combined * F.col("_tl_rowf"), F.lit(0.0))
        joined = joined.withColumn(o, combined)
    scratch = [f"_tl_local{i}" for i in range(len(values))] + [f"_tl_prior{i}" for i in range(len(values))]
    if decay:
        scratch += ["_tl_rowf", *values]
    return joined.drop(*scratch, _B)
