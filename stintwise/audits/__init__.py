"""Data quality and reconciliation jobs for the input feeds and saved results."""

from stintwise.audits.completeness import (
    lap_sequence_audit,
    page_coverage_audit,
    saved_feature_checks,
)
from stintwise.audits.consolidation import consolidate_lap_feeds
from stintwise.audits.reconciliation import (
    calendar_reconciliation,
    feed_lap_reconciliation,
    feed_pace_comparison,
    match_drivers_across_feeds,
)

__all__ = [
    "calendar_reconciliation",
    "consolidate_lap_feeds",
    "feed_lap_reconciliation",
    "feed_pace_comparison",
    "lap_sequence_audit",
    "match_drivers_across_feeds",
    "page_coverage_audit",
    "saved_feature_checks",
]
