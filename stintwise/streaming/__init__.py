"""Structured Streaming jobs that keep stored tables up to date as laps, pages and corrections arrive.

Each job has two entry points. One, usually named `follow_*`, takes any streaming DataFrame and returns the running
`LiveTable`. The `stream_*` function exported here replays a stored input table through it and returns the final result.

Laps can arrive days late and must still be processed, so no job sets a watermark, and none depends on arrival order or
micro-batch boundaries. A job restarted on the same output folder resumes where it stopped. A race can be
redelivered, which fully replaces its earlier rows; see `versions`.
"""

from stintwise.streaming.features import (
    stream_clean_air_features,
    stream_pace_only_features,
)
from stintwise.streaming.feed_health import stream_delivery_sessions, stream_feed_delay
from stintwise.streaming.ingest import stream_lap_corrections, stream_lap_dedupe
from stintwise.streaming.live_timing import (
    stream_live_gaps,
    stream_live_standings,
    stream_rolling_pace,
)

__all__ = [
    "stream_clean_air_features",
    "stream_delivery_sessions",
    "stream_feed_delay",
    "stream_lap_corrections",
    "stream_lap_dedupe",
    "stream_live_gaps",
    "stream_live_standings",
    "stream_pace_only_features",
    "stream_rolling_pace",
]
