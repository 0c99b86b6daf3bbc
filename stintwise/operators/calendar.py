"""Resolve season schedules and select the races to process."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.keys import SEASON
from stintwise.options import SeasonOptions

# Event formats that include a race.
RACE_FORMATS = "conventional|sprint"


class MissingScheduleError(LookupError):
    """Raised when an explicitly requested season has neither a fresh nor a saved schedule."""


def resolve_schedules(fresh: DataFrame, saved: DataFrame) -> DataFrame:
    """Return each season's fresh schedule, falling back to the saved one. The two are never mixed within a season."""
    return fresh.unionByName(
        saved.join(fresh.select(*SEASON).distinct(), SEASON, "left_anti")
    )


def require_schedules(schedules: DataFrame, seasons: Iterable[tuple[int, int]]) -> None:
    """Raise `MissingScheduleError` unless each (series_id, year) in `seasons` has a schedule."""
    seasons = sorted(set(seasons))
    if not seasons:
        return
    requested = schedules.sparkSession.createDataFrame(
        seasons, "series_id bigint, year int"
    )
    missing = requested.join(
        schedules.select(*SEASON).distinct(), SEASON, "left_anti"
    ).collect()
    if missing:
        names = ", ".join(
            f"series {series_id} in {year}" for series_id, year in sorted(missing)
        )
        raise MissingScheduleError(f"no fresh or saved schedule for {names}")


def filter_race_events(schedules: DataFrame) -> DataFrame:
    """Filter out test and exhibition events. Schedules without event formats keep all their events."""
    return schedules.where(
        ~F.col("has_format") | F.col("event_format").rlike(f"(?i){RACE_FORMATS}")
    )


def to_calendar(events: DataFrame) -> DataFrame:
    """Return the distinct events that have a round number. A round listed under two names produces two rows."""
    numbered = events.where(F.col("round_number").isNotNull())
    return numbered.select(
        *SEASON,
        F.col("round_number").alias("round"),
        F.col("event_name").alias("event"),
    ).distinct()


def select_races(df: DataFrame, options: SeasonOptions) -> DataFrame:
    """Filter any table keyed by race to the selected years and rounds. The filter is pushed down to the file scan."""
    df = df.where(F.col("year").between(options.first_year, options.last_year))
    return df.where(F.col("round").isin(*options.rounds)) if options.rounds else df
