"""Schema definitions for the input tables and season results."""

from collections.abc import Iterable, Mapping

from stintwise.options import PACE_ONLY_FEED, TIMING_FEED


def ddl(types: Mapping[str, str], columns: Iterable[str] | None = None) -> str:
    """Build a DDL schema string for all of `types`, or for `columns` in the given order."""
    return ", ".join(f"{name} {types[name]}" for name in columns or types)


LAP_TYPES = {
    "series_id": "bigint",
    "year": "int",
    "round": "int",
    "driver": "string",
    "team": "string",
    "lap_number": "int",
    "lap_time_ms": "bigint",
    "time_ms": "bigint",
    "position": "int",
    "stint": "int",
    "tyre_life": "int",
    "compound": "string",
    "track_status": "string",
    "is_accurate": "boolean",
    "pit_in_time_ms": "bigint",
    "pit_out_time_ms": "bigint",
}
LAP_COLUMNS = list(LAP_TYPES)

_SEASON_SCHEMA = "series_id bigint, year int"
_RACE_SCHEMA = f"{_SEASON_SCHEMA}, round int"
_SCHEDULE_SCHEMA = f"{_SEASON_SCHEMA}, round_number int, event_name string, event_format string, has_format boolean, event_date date"

TABLE_SCHEMAS = {
    "timing_laps": f"row_id bigint, {ddl(LAP_TYPES)}, lap_end_at timestamp, received_at timestamp",
    "lap_exports": f"{_RACE_SCHEMA}, absent_columns array<string>, exported_at timestamp",
    "lap_corrections": (
        f"correction_id bigint, {ddl(LAP_TYPES)}, change_kind string, reason string, issued_at timestamp"
    ),
    "lap_pages": f"page_id bigint, {_RACE_SCHEMA}, page_offset int, fetched_at timestamp, body string",
    "text_laps": f"{_RACE_SCHEMA}, lap string, driver_id string, position string, lap_time string",
    "race_lists": f"list_id bigint, {_SEASON_SCHEMA}, fetched_at timestamp, body string",
    "fresh_schedules": _SCHEDULE_SCHEMA,
    "saved_schedules": _SCHEDULE_SCHEMA,
    "feature_files": (
        "file_id bigint, series_id bigint, folder string, file_name string, modified_at timestamp, content string"
    ),
}

RESULT_TYPES = {
    "series_id": "bigint",
    "year": "int",
    "event": "string",
    "round": "int",
    "dataset": "string",
    "driver": "string",
    "team": "string",
    "valid_laps_n": "bigint",
    "clean_air_laps_n": "bigint",
    "lap_time_median_s": "double",
    "clean_air_lap_time_median_s": "double",
    "clean_air_lap_time_p25_s": "double",
    "clean_air_best5_median_s": "double",
    "clean_gap_s": "double",
    "lap_time_p25_s": "double",
    "best5_median_s": "double",
    "error": "string",
}

# Each feed's results exclude the columns that only the other feed populates.
DATASET_COLUMNS = {
    TIMING_FEED: [
        name
        for name in RESULT_TYPES
        if name not in ("lap_time_p25_s", "best5_median_s")
    ],
    PACE_ONLY_FEED: [
        name
        for name in RESULT_TYPES
        if name != "team" and not name.startswith("clean_")
    ],
}

# Result columns that have a different name in CSV headers.
CSV_HEADER_NAMES = {"driver": "Driver", "team": "Team"}
