"""Business rules the reports share, kept in one frozen object.

The values below are the rules the dashboards are defined by; pass a
modified copy (``dataclasses.replace``) to run the reports under other rules.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AttributionConfig:
    # utm_medium values that count as paid traffic, compared byte for byte.
    paid_media: tuple[str, ...] = ("cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social")
    # CRM status of a won deal.
    won_status: int = 142
    # CRM status of a lost deal.
    lost_status: int = 143
    # Closing reason the dashboards also accept as a sale (exact text).
    success_reason: str = "Completado con éxito"
    # Traffic source that marks organic visits.
    organic_source: str = "organic"
    # ROI thresholds (percent) and the dashboard's recommendation labels.
    keep_at: float = 100.0
    improve_at: float = 0.0
    label_keep: str = "Mantener / aumentar inversión"
    label_improve: str = "Mejorar ejecución"
    label_pause: str = "Pausar o revisar"
    label_no_data: str = "Sin datos"
    # Whether the dashboard reports sum both spend feeds before they join them to
    # traffic.  False keeps the dashboards' own rule: a campaign-day found in both
    # feeds gives two rows, and its funnel counts in each.
    merge_feeds: bool = False
    # Percentile of visit-to-lead days the dashboard reports.
    close_percentile: float = 0.9
    # Width, in hours, of the time buckets that split a visitor's timeline
    # for ordered scans (as-of joins, running counts).  Keeps one busy
    # visitor from landing in a single task.
    timeline_bucket_hours: int = 1


DEFAULT_CONFIG = AttributionConfig()
