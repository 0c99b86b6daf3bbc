"""Batch jobs that ingest the feeds, compute pace metrics and keep stored results up to date.

Every job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that write also take
`output_dir`, which defaults to a new directory in shared storage.
"""

from stintwise.plans.corrections import (
    correction_impact,
    merge_lap_corrections,
    recompute_corrected_races,
)
from stintwise.plans.features import (
    clean_air_features,
    clean_gap_sweep,
    on_track_clean_air_features,
    pace_only_features,
    salvage_failed_races,
    stint_trim_variants,
    text_lap_features,
)
from stintwise.plans.ingest import (
    conform_text_laps,
    conform_timing_laps,
    flatten_lap_pages,
    flatten_race_list,
)
from stintwise.plans.laps import (
    annotated_laps,
    gap_to_car_ahead,
    lap_exclusion_funnel,
    on_track_gap,
    race_outlier_filter,
    stint_outlier_filter,
)
from stintwise.plans.publishing import publish_races, retry_failed_races
from stintwise.plans.rebuild import rebuild_comparison, scan_feature_csvs
from stintwise.plans.schedules import (
    race_calendar,
    refresh_saved_schedules,
    scan_schedule,
)
from stintwise.plans.season import (
    race_error_rows,
    resume_season_run,
    season_features,
    season_features_selected,
    write_season_features,
)
from stintwise.plans.storing import store_input_tables, stored_season_features

__all__ = [
    "annotated_laps",
    "clean_air_features",
    "clean_gap_sweep",
    "conform_text_laps",
    "conform_timing_laps",
    "correction_impact",
    "flatten_lap_pages",
    "flatten_race_list",
    "gap_to_car_ahead",
    "lap_exclusion_funnel",
    "merge_lap_corrections",
    "on_track_clean_air_features",
    "on_track_gap",
    "pace_only_features",
    "publish_races",
    "race_calendar",
    "race_error_rows",
    "race_outlier_filter",
    "rebuild_comparison",
    "recompute_corrected_races",
    "refresh_saved_schedules",
    "resume_season_run",
    "retry_failed_races",
    "salvage_failed_races",
    "scan_feature_csvs",
    "scan_schedule",
    "season_features",
    "season_features_selected",
    "stint_outlier_filter",
    "stint_trim_variants",
    "store_input_tables",
    "stored_season_features",
    "text_lap_features",
    "write_season_features",
]
