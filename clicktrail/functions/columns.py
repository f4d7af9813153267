"""Scalar column expressions shared by the reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Money and ratios are computed in decimals and only the final value is
turned into a double, so results do not depend on floating-point order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail.config import AttributionConfig

UTM = ["utm_source", "utm_medium", "utm_campaign"]
CAMPAIGN_DAY = ["visit_date", *UTM]

def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_day(ts) -> Column:
    """Calendar day of a timestamp or date (the wall-clock date, no zone)."""
    return col(ts).cast("date")


def week_start(day) -> Column:
    """Monday on or before the day."""
    return F.trunc(col(day), "week")


def month_start(day) -> Column:
    """First day of the day's month."""
    return F.trunc(col(day), "month")


def day_difference(end, start) -> Column:
    """Signed whole calendar days from ``start`` to ``end``."""
    return F.datediff(to_day(end), to_day(start))


def format_day(day) -> Column:
    """ISO text of a date, yyyy-MM-dd."""
    return F.date_format(col(day), "yyyy-MM-dd")


def wall_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp.

    Built from the day and time-of-day parts, so it ignores the session time
    zone and is strictly monotonic in the timestamp.
    """
    c = col(ts)
    days = F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    micros_of_day = (
        F.hour(c).cast("long") * 3_600_000_000
        + F.minute(c).cast("long") * 60_000_000
        + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    )
    return days * 86_400_000_000 + micros_of_day


def time_bucket(ts, hours: int) -> Column:
    """Index of the ``hours``-wide wall-clock bucket a timestamp falls in."""
    return F.floor(wall_micros(ts) / F.lit(hours * 3_600_000_000)).cast("long")


def tag_order_key(src="utm_source", med="utm_medium", cmp="utm_campaign") -> Column:
    """Struct whose ascending order is the tags ascending with NULL last in each part."""
    s, m, c = col(src), col(med), col(cmp)
    return F.struct(s.isNull(), s, m.isNull(), m, c.isNull(), c)


def is_paid(medium, cfg: AttributionConfig) -> Column:
    """Paid medium: exact, case- and space-sensitive membership; NULL is not paid."""
    return col(medium).isin(list(cfg.paid_media))


def won_by_status(status, cfg: AttributionConfig) -> Column:
    """Status rule of a purchase (three-valued: NULL status gives NULL)."""
    return col(status) == F.lit(cfg.won_status)


def won_by_status_or_reason(status, reason, cfg: AttributionConfig) -> Column:
    """Dashboard rule of a purchase: won status or the exact success reason (three-valued OR)."""
    return (col(reason) == F.lit(cfg.success_reason)) | (col(status) == F.lit(cfg.won_status))


def exact_ratio(num, den, scale: int | None = None, times: int = 1) -> Column:
    """``times`` × num / den computed exactly in decimals; NULL on a zero or NULL divisor.

    Operands are integers (counts or whole money).  Both sides become
    ``decimal(20,0)``, so the quotient keeps 18 fractional digits.  With
    ``scale`` it is rounded half away from zero before it becomes a double.
    """
    n = (col(num).cast("long") * F.lit(times)).cast("decimal(20,0)")
    d = F.nullif(col(den).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    q = n / d
    if scale is not None:
        q = F.round(q, scale)
    return q.cast("double")


def roi(revenue, cost, scale: int | None = None) -> Column:
    """100 × (revenue − cost) / cost; NULL on zero or NULL cost."""
    return exact_ratio(col(revenue) - col(cost), cost, scale=scale, times=100)


def whole_percent(num, den) -> Column:
    """100 × the whole-number quotient num div den; NULL on a zero divisor."""
    return (F.call_function("div", col(num).cast("long"), F.nullif(col(den).cast("long"), F.lit(0))) * 100).cast("double")


def roi_label(r, cfg: AttributionConfig) -> Column:
    """Recommendation on an unrounded ROI value."""
    r = col(r)
    return (F.when(r >= F.lit(cfg.keep_at), F.lit(cfg.label_keep))
            .when(r >= F.lit(cfg.improve_at), F.lit(cfg.label_improve))
            .when(r < F.lit(cfg.improve_at), F.lit(cfg.label_pause))
            .otherwise(F.lit(cfg.label_no_data)))
