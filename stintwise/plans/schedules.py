"""Build the race calendar and maintain the saved schedules used as a fallback when the feed is unavailable."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.keys import RACE, SEASON
from stintwise.operators.calendar import (
    resolve_schedules,
    filter_race_events,
    require_schedules,
    select_races,
    to_calendar,
)
from stintwise.operators.stamps import find_changed_keys
from stintwise.options import SeasonOptions
from stintwise.sinks.keyed_table import KeyedTable
from stintwise.sinks.tables import save_table
from stintwise.sources.tables import read_table
from stintwise.workspace import output_folder

Seasons = Iterable[tuple[int, int]]


def scan_schedule(
    spark: SparkSession, data_dir: str, required_seasons: Seasons = ()
) -> DataFrame:
    """Read each season's fresh schedule or its saved fallback. Fails if a required (series_id, year) has neither."""
    schedules = resolve_schedules(
        read_table(spark, data_dir, "fresh_schedules"),
        read_table(spark, data_dir, "saved_schedules"),
    )
    require_schedules(schedules, required_seasons)
    return schedules


def read_calendar(
    spark: SparkSession,
    data_dir: str,
    options: SeasonOptions = SeasonOptions(),
    required_seasons: Seasons = (),
) -> DataFrame:
    """Return the distinct races and event names for the selected years and rounds."""
    return select_races(
        to_calendar(
            filter_race_events(scan_schedule(spark, data_dir, required_seasons))
        ),
        options,
    )


def race_calendar(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: SeasonOptions = SeasonOptions(),
    required_seasons: Seasons = (),
) -> DataFrame:
    """Export the races covered by a run, sorted by series, year and round."""
    sorted_calendar = read_calendar(spark, data_dir, options, required_seasons).orderBy(
        *RACE, "event"
    )
    return save_table(
        sorted_calendar, output_folder(spark, output_dir, "race_calendar"), "calendar"
    )


def refresh_saved_schedules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fresh schedules by season. The first run seeds the table from the saved schedules.

    The result includes all `saved_schedules` columns and can replace that table in later runs.
    """
    fresh, saved = (
        read_table(spark, data_dir, table)
        for table in ("fresh_schedules", "saved_schedules")
    )
    return store_schedules(
        fresh, saved, output_folder(spark, output_dir, "refresh_saved_schedules")
    )


def store_schedules(fresh: DataFrame, saved: DataFrame, output_dir: str) -> DataFrame:
    """Upsert fresh schedules, using saved ones for seasons that never had a fresh one. Returns the full table."""
    fresh = fresh.withColumn("origin", F.lit("fresh"))
    saved = saved.withColumn("origin", F.lit("saved"))
    table = KeyedTable(
        fresh.sparkSession, f"{output_dir}/schedules", SEASON, saved.schema
    )
    if not table.exists():
        table.load(saved)
    stored = table.read()
    resolved = resolve_schedules(
        fresh, saved.join(stored.where("origin = 'fresh'"), SEASON, "left_anti")
    )
    table.replace(
        resolved.join(find_changed_keys(stored, resolved, SEASON), SEASON, "left_semi")
    )
    return table.read()
