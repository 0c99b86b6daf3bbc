"""Analyses that build on the cleaned laps: stints, traffic, race events, standings and archive-wide summaries."""

from stintwise.reports.circuits import circuit_traffic_profile, fastest_clean_laps
from stintwise.reports.race_events import (
    neutralised_periods,
    on_track_passes,
    pit_stop_losses,
)
from stintwise.reports.stability import pace_statistic_stability
from stintwise.reports.standings import (
    driver_form,
    race_pace_ranking,
    season_driver_pace,
    team_pace_trend,
    teammate_head_to_head,
)
from stintwise.reports.stints import (
    recover_stints,
    repeated_outlier_filter,
    stint_pace_shifts,
    stint_summary,
    tyre_degradation,
)
from stintwise.reports.traffic import (
    approx_frequent_battles,
    pace_loss_by_gap,
    traffic_cost,
    traffic_spells,
    traffic_trains,
)
from stintwise.reports.undercuts import undercut_outcomes

__all__ = [
    "approx_frequent_battles",
    "circuit_traffic_profile",
    "driver_form",
    "fastest_clean_laps",
    "neutralised_periods",
    "on_track_passes",
    "pace_loss_by_gap",
    "pace_statistic_stability",
    "pit_stop_losses",
    "race_pace_ranking",
    "recover_stints",
    "repeated_outlier_filter",
    "season_driver_pace",
    "stint_pace_shifts",
    "stint_summary",
    "team_pace_trend",
    "teammate_head_to_head",
    "traffic_cost",
    "traffic_spells",
    "traffic_trains",
    "tyre_degradation",
    "undercut_outcomes",
]
