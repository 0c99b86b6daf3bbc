"""Parse and validate saved responses from the pace-only feed: lap timing pages and season race lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.durations import seconds_to_ms
from stintwise.functions.text import (
    is_valid_json,
    parse_integer,
    parse_json,
    parse_lap_time,
)
from stintwise.keys import RACE, SEASON
from stintwise.operators.projection import with_columns_evaluated_once

MAX_TIMINGS_PER_PAGE = 2000

# Schemas for the fields read from the feed's two JSON document types. All leaf fields are strings.
_PAGE_RACE_SCHEMA = """
    struct<Laps array<struct<number string, Timings array<struct<driverId string, position string, time string>>>>>"""
LAP_PAGE_SCHEMA = f"MRData struct<limit string, total string, RaceTable struct<Races array<{_PAGE_RACE_SCHEMA}>>>"
RACE_LIST_SCHEMA = """
    MRData struct<RaceTable struct<Races array<struct<
        round string, raceName string, date string, Circuit struct<circuitId string>
    >>>>"""


def is_bad_position(position: Column) -> Column:
    """Check whether a position is invalid. Null, empty and integer values are allowed."""
    return ((position != "") & parse_integer(position).isNull()).eqNullSafe(True)


def validate_lap_pages(pages: DataFrame) -> DataFrame:
    """Validate each page, replacing its body with `fault` and, for valid pages, `total` and nested `laps`.

    A valid page that contains a race also gets `page_size`, the number of timings requested.
    """
    data = F.col("json")["document"]["MRData"]
    # One schema mismatch nulls the whole parsed array. Only the first race matters, so fall back to parsing it alone.
    first_race = F.try_variant_get(
        F.try_parse_json("body"), "$.MRData.RaceTable.Races[0]", _PAGE_RACE_SCHEMA
    )
    races = F.coalesce(
        data["RaceTable"]["Races"], F.when(first_race.isNotNull(), F.array(first_race))
    )
    laps = F.get(races, 0)["Laps"]
    total = parse_integer(data["total"], "bigint")

    def has_bad_position(lap: Column) -> Column:
        return F.exists(
            lap["Timings"], lambda timing: is_bad_position(timing["position"])
        )

    fault = (
        _document_fault(races)
        .when(total.isNull(), "bad_total")
        .when(
            F.exists(laps, lambda lap: parse_integer(lap["number"]).isNull()),
            "bad_lap_number",
        )
        .when(F.exists(laps, has_bad_position), "bad_position")
    )
    validated = with_columns_evaluated_once(
        _parse_responses(pages, LAP_PAGE_SCHEMA), fault=fault
    )
    is_valid = F.col("fault").isNull()
    limit = parse_integer(data["limit"])
    page_size = F.when(
        is_valid & (F.size(races) > 0),
        F.when(limit > 0, limit).otherwise(MAX_TIMINGS_PER_PAGE),
    )
    page_columns = {
        "total": F.when(is_valid, total),
        "laps": F.when(is_valid, laps),
        "page_size": page_size,
    }
    return validated.withColumns(page_columns).drop("body", "json")


def explode_page_timings(validated: DataFrame) -> DataFrame:
    """Return one typed row per timing in each valid page, and one `fault`-only row per invalid page."""
    laps = validated.select("page_id", *RACE, "fault", F.inline_outer("laps"))
    timings = laps.withColumn("lap", F.col("number").try_cast("int")).select(
        "page_id",
        *RACE,
        "fault",
        "lap",
        F.posexplode_outer("Timings").alias("slot", "timing"),
    )
    return timings.where(F.col("slot").isNotNull() | F.col("fault").isNotNull()).select(
        "page_id",
        *RACE,
        "lap",
        F.col("timing.driverId").alias("driver_id"),
        F.col("timing.position").try_cast("int").alias("position"),
        parse_lap_time(F.col("timing.time")).alias("lap_time_s"),
        "fault",
    )


def as_timing_laps(timings: DataFrame) -> DataFrame:
    """Convert timings from valid pages to the timing feed's column names, with lap times in milliseconds."""
    valid_timings = with_columns_evaluated_once(
        timings.where(F.col("fault").isNull()), parsed_s=F.col("lap_time_s")
    )
    lap_time_ms = seconds_to_ms(F.col("parsed_s")).alias("lap_time_ms")
    return valid_timings.select(
        *RACE, F.col("lap").alias("lap_number"), "driver_id", "position", lap_time_ms
    )


def validate_race_lists(race_lists: DataFrame) -> DataFrame:
    """Validate each race list, replacing its body with `fault` and, for valid lists, nested `races`."""
    races = F.col("json")["document"]["MRData"]["RaceTable"]["Races"]
    has_bad_round = F.exists(races, lambda race: parse_integer(race["round"]).isNull())
    fault = _document_fault(races).when(has_bad_round, "bad_round")
    validated = with_columns_evaluated_once(
        _parse_responses(race_lists, RACE_LIST_SCHEMA), fault=fault
    )
    return validated.withColumn("races", F.when(F.col("fault").isNull(), races)).drop(
        "body", "json"
    )


def explode_race_lists(validated: DataFrame) -> DataFrame:
    """Return one row per race in each valid list, and one `fault`-only row per invalid list."""
    races = validated.select(
        "list_id", *SEASON, "fault", F.explode_outer("races").alias("race")
    )
    return races.where(F.col("race").isNotNull() | F.col("fault").isNotNull()).select(
        "list_id",
        *SEASON,
        F.col("race.round").try_cast("int").alias("round"),
        F.col("race.raceName").alias("race_name"),
        F.col("race.Circuit.circuitId").alias("circuit_id"),
        F.col("race.date").alias("race_date"),
        "fault",
    )


def race_circuits(race_lists: DataFrame) -> DataFrame:
    """Return one circuit for each race that has one, choosing the smallest ID if the race lists conflict."""
    races = explode_race_lists(validate_race_lists(race_lists)).dropna(
        subset="circuit_id"
    )
    return races.groupBy(*RACE).agg(F.min("circuit_id").alias("circuit_id"))


def _parse_responses(responses: DataFrame, schema: str) -> DataFrame:
    return with_columns_evaluated_once(
        responses, json=parse_json(F.col("body"), schema)
    )


def _document_fault(races: Column) -> Column:
    return (
        F.when(F.col("body").isNull(), "no_body")
        .when(~is_valid_json(F.col("body"), F.col("json")), "not_json")
        .when(races.isNull(), "no_races")
    )
