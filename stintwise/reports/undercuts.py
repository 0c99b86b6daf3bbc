"""Undercuts (pit stops made early to get out of traffic) and their outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.laps import is_green
from stintwise.keys import ENTRY, RACE
from stintwise.operators.gaps import CLEAN_GAP_MS
from stintwise.operators.groups import GroupOps, join_many_to_many
from stintwise.sources.tables import read_races
from stintwise.workspace import ScratchTable

# A rival who pits more than this many laps later is on a different strategy, not responding to the stop.
MAX_RESPONSE_LAPS = 5


def undercut_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pit stops made close behind a rival who pitted soon after, and report who led once both had rejoined.

    An attempt is `undisturbed` if both cars ran all of its laps under green flags and each entered the pits only once.
    """
    laps = ScratchTable(spark).save(
        read_races(spark, data_dir, "timing_laps").over_latest_laps(_laps_near_stops)
    )
    attempts = _find_duels(laps).withColumn("lap", F.col("rival_in_lap") + 1)
    for role in ("driver", "rival"):
        totals_after = laps.select(
            *RACE,
            F.col("driver").alias(role),
            "lap",
            F.col("so_far").alias(f"{role}_after"),
        )
        attempts = attempts.join(totals_after, [*RACE, role, "lap"], "left")

    def is_undisturbed(role: str) -> Column:
        before = F.col(f"{role}_before")
        after = F.col(f"{role}_after")
        all_green = (
            after["green_n"] - before["green_n"] == F.col("lap") - F.col("in_lap") + 1
        )
        return (
            all_green & (after["pit_entries_n"] - before["pit_entries_n"] == 1)
        ).eqNullSafe(True)

    gap_after_ms = F.col("driver_after.time_ms") - F.col("rival_after.time_ms")
    return attempts.select(
        *ENTRY,
        F.col("in_lap").cast("int"),
        "rival",
        F.col("rival_in_lap").cast("int"),
        "gap_before_ms",
        gap_after_ms.alias("gap_after_ms"),
        (gap_after_ms < 0).alias("succeeded"),
        (is_undisturbed("driver") & is_undisturbed("rival")).alias("undisturbed"),
    )


def _laps_near_stops(laps: DataFrame, groups: GroupOps) -> DataFrame:
    """Return the laps that can start or end an undercut, with the car's `next_stop` and running totals (`so_far`).

    With running totals, an attempt can be evaluated from its first and last laps without reading the laps in between.
    """
    lap = F.col("lap")
    laps = laps.withColumn("lap", F.col("lap_number").cast("bigint"))
    laps = groups.previous(
        laps, ENTRY, [-lap], out_lap=F.when(F.col("pit_out_time_ms").isNotNull(), lap)
    )
    enters_pits = F.col("pit_in_time_ms").isNotNull()
    stop_lap = F.when(enters_pits & (F.col("out_lap") == lap + 1), lap)
    laps = groups.previous(laps, ENTRY, [-lap], following_stop=stop_lap)
    laps = groups.running_max(
        laps, ENTRY, [-lap], minus_next_stop=-F.col("following_stop")
    )
    laps = groups.running_max(laps, ENTRY, ["lap"], last_stop=stop_lap).withColumn(
        "next_stop", -F.col("minus_next_stop")
    )
    counters = {
        "green_n": is_green().cast("int"),
        "pit_entries_n": enters_pits.cast("int"),
    }
    laps = groups.running_sum(laps, ENTRY, ["lap"], **counters)
    is_near_stop = (
        F.least(F.col("next_stop") - lap, lap - F.col("last_stop"))
        <= MAX_RESPONSE_LAPS + 1
    )
    running_totals = F.struct("time_ms", *counters).alias("so_far")
    return laps.where(is_near_stop).select(*ENTRY, "lap", "next_stop", running_totals)


def _find_duels(laps: DataFrame) -> DataFrame:
    """Find undercut attempts with a range join, binning session time by the clean-air gap to pair only nearby cars."""
    timed_laps = laps.where("so_far.time_ms IS NOT NULL")
    laps_to_stop = F.col("next_stop") - F.col("lap")
    time_bin = F.floor(F.col("so_far.time_ms") / CLEAN_GAP_MS)
    join_keys = [*RACE, "lap", "stretch"]

    def prepare_join_side(
        condition: Column, bin_expr: Column, role: str, in_lap_name: str
    ) -> DataFrame:
        cars = timed_laps.where(condition).select(
            *RACE, "lap", bin_expr, "driver", "next_stop", "so_far"
        )
        return cars.toDF(*join_keys, role, in_lap_name, f"{role}_before")

    pitting_cars = prepare_join_side(
        laps_to_stop == 1,
        F.explode(F.array(time_bin, time_bin - 1)),
        "driver",
        "in_lap",
    )
    rivals = prepare_join_side(
        laps_to_stop.between(2, MAX_RESPONSE_LAPS + 1),
        time_bin,
        "rival",
        "rival_in_lap",
    )
    gap_ms = F.col("driver_before.time_ms") - F.col("rival_before.time_ms")
    candidate_pairs = join_many_to_many(pitting_cars, rivals, join_keys).withColumn(
        "gap_before_ms", gap_ms
    )
    return candidate_pairs.where(F.col("gap_before_ms").between(1, CLEAN_GAP_MS))
