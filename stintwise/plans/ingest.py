"""Load each raw feed into a typed table and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession

from stintwise.operators.conform import apply_export_metadata, convert_to_seconds
from stintwise.sinks.tables import save_table, save_with_quarantine
from stintwise.sources.json_feed import (
    validate_lap_pages,
    validate_race_lists,
    explode_race_lists,
    explode_page_timings,
)
from stintwise.sources.schemas import LAP_COLUMNS
from stintwise.sources.tables import read_table, read_timing_feed
from stintwise.sources.text_laps import text_timings
from stintwise.workspace import output_folder


def conform_timing_laps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all laps partitioned by year, with durations in seconds and missing columns distinguished from nulls."""
    feed = read_timing_feed(spark, data_dir)
    laps = apply_export_metadata(feed.laps, feed.exports).select(
        "row_id", *LAP_COLUMNS, "has_stint", "has_gap_inputs"
    )
    output_dir = output_folder(spark, output_dir, "conform_timing_laps")
    return save_table(
        convert_to_seconds(laps), output_dir, "conformed_laps", partition_by=["year"]
    )


def flatten_lap_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten saved JSON pages into one typed row per timing. Invalid pages are quarantined with the reason."""
    timings = explode_page_timings(
        validate_lap_pages(read_table(spark, data_dir, "lap_pages"))
    )
    return save_with_quarantine(
        timings, output_folder(spark, output_dir, "flatten_lap_pages"), "page_laps"
    )


def flatten_race_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten saved JSON race lists into one row per race. Invalid lists are quarantined with the reason."""
    races = explode_race_lists(
        validate_race_lists(read_table(spark, data_dir, "race_lists"))
    )
    return save_with_quarantine(
        races, output_folder(spark, output_dir, "flatten_race_list"), "listed_races"
    )


def conform_text_laps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the text archive into typed rows. Rows with an invalid lap number or position are quarantined verbatim."""
    timings = text_timings(read_table(spark, data_dir, "text_laps"))
    output_dir = output_folder(spark, output_dir, "conform_text_laps")
    return save_with_quarantine(timings, output_dir, "typed_text_laps").drop(
        "as_written"
    )
