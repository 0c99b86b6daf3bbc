"""Detect pit stops, passes and safety car periods, using laps that the cleaning step would filter out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.durations import ms_to_seconds
from stintwise.functions.laps import (
    RED_FLAG,
    SAFETY_CAR,
    is_green,
    is_neutralised,
    is_pit_lap,
    is_valid,
)
from stintwise.keys import ENTRY, RACE, RACE_LAP
from stintwise.operators.groups import GroupOps, repartition_by_size
from stintwise.operators.resends import with_previous_lap
from stintwise.sources.tables import read_races
from stintwise.workspace import checkpoint


def pit_stop_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time lost per pit stop by comparing its in-lap and out-lap with the driver's median lap time."""

    def compute_losses(laps: DataFrame, groups: GroupOps) -> DataFrame:
        laps = laps.withColumns(
            {"lap_time_s": ms_to_seconds("lap_time_ms"), "is_green": is_green()}
        )
        laps = with_previous_lap(
            laps, groups, "pit_in_time_ms", "lap_time_s", "compound", "is_green"
        )
        laps = groups.with_median(
            laps, ENTRY, "normal_lap_s", F.when(is_valid(), F.col("lap_time_s"))
        )
        lane_time_ms = F.col("pit_out_time_ms") - F.col("before.pit_in_time_ms")
        loss_s = (
            F.col("before.lap_time_s") + F.col("lap_time_s") - 2 * F.col("normal_lap_s")
        )
        return laps.where(lane_time_ms.isNotNull()).select(
            *ENTRY,
            F.col("before.lap_number").alias("in_lap"),
            lane_time_ms.alias("lane_time_ms"),
            F.col("before.compound").alias("compound_before"),
            F.col("compound").alias("compound_after"),
            "normal_lap_s",
            F.round(loss_s, 6).alias("loss_s"),
            (F.col("before.is_green") & F.col("is_green")).alias("under_green"),
        )

    return read_races(spark, data_dir, "timing_laps").over_latest_laps(compute_losses)


def on_track_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overtakes on each lap, excluding position changes in the pits or under flags."""
    laps = read_races(spark, data_dir, "timing_laps")
    return find_passes(
        checkpoint(laps.over_latest_laps(cars_in_passes, required=("position",)))
    )


def cars_in_passes(laps: DataFrame, groups: GroupOps) -> DataFrame:
    """Return the cars involved in a pass on each lap, with their `old` and `new` rank among the racing cars.

    Ties on one lap are broken by position on the other, so two cars swap ranks only if they are tied on neither lap.
    """
    racing_laps = with_previous_lap(
        laps.where(is_green() & ~is_pit_lap()), groups, "position", "time_ms"
    )
    cars = racing_laps.dropna(subset="before").select(
        *RACE_LAP,
        "driver",
        "position",
        F.col("before.position").alias("old_position"),
        "before.time_ms",
    )
    old_order = ["old_position", "position", "driver"]
    new_order = ["position", "old_position", "driver"]
    cars = groups.numbered(
        groups.numbered(cars, RACE_LAP, new_order, "new"), RACE_LAP, old_order, "old"
    )
    cars = groups.running_max(cars, RACE_LAP, old_order, worst_new_so_far=F.col("new"))
    is_unaffected = (F.col("new") == F.col("old")) & (
        F.col("new") == F.col("worst_new_so_far")
    )
    return cars.where(~is_unaffected).select(
        *RACE_LAP, "driver", "position", "time_ms", "old", "new"
    )


def find_passes(cars: DataFrame) -> DataFrame:
    """Find the pairs of cars that swap order (rank inversions) without an all-pairs comparison.

    In every pass, either the passed car's old rank is one the passing car crossed, or the passing car's new rank is
    one the passed car crossed. Each car therefore needs one lookup per rank moved, giving at most two lookups per
    pass (Diaconis and Graham, 1977). The lookups are counted first to size the join partitions.
    """
    old_rank = F.col("old")
    new_rank = F.col("new")
    car = F.struct("driver", "position", "time_ms", "old", "new")
    moved_up = new_rank < old_rank
    crossed_ranks = F.when(moved_up, F.sequence(new_rank, old_rank - 1)).when(
        new_rank > old_rank + 1, F.sequence(old_rank + 1, new_rank - 1)
    )
    movers = cars.select(
        *RACE_LAP,
        car.alias("mover"),
        moved_up.alias("climbs"),
        F.explode(crossed_ranks).alias("rank"),
    )
    stacked_ranks = F.stack(
        F.lit(2), F.lit(True), old_rank, F.lit(False), new_rank
    ).alias("climbs", "rank")
    rank_lookup = cars.select(*RACE_LAP, car.alias("other"), stacked_ranks)
    join_keys = [*RACE_LAP, "climbs", "rank"]
    num_rows = cars.agg(F.sum(F.abs(new_rank - old_rank) + 2)).first()[0] or 0
    candidates = repartition_by_size(movers, join_keys, num_rows).join(
        repartition_by_size(rank_lookup, join_keys, num_rows), join_keys
    )

    passing_car = F.when(F.col("climbs"), F.col("mover")).otherwise(F.col("other"))
    passed_car = F.when(F.col("climbs"), F.col("other")).otherwise(F.col("mover"))
    return candidates.where(
        (passing_car["old"] > passed_car["old"])
        & (passing_car["new"] < passed_car["new"])
    ).select(
        *RACE_LAP,
        passing_car["driver"].alias("driver"),
        passed_car["driver"].alias("passed_driver"),
        passing_car["position"].alias("position_after"),
        (passing_car["time_ms"] - passed_car["time_ms"]).alias("gap_before_ms"),
    )


def neutralised_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's periods of consecutive laps under a safety car, a virtual safety car or a red flag."""
    status = F.col("track_status")
    lap_number = F.col("lap_number")
    order = ["lap_number", "row_id"]
    kind = (
        F.when(F.bool_or("red_flag"), "red_flag")
        .when(F.bool_or("safety_car"), "safety_car")
        .otherwise("virtual")
    )

    def aggregate_periods(flagged_laps: DataFrame, groups: GroupOps) -> DataFrame:
        flagged_laps = groups.previous(
            flagged_laps, RACE, order, lap_before=lap_number.cast("bigint")
        )
        is_period_start = (lap_number - F.col("lap_before") > 1).eqNullSafe(True)
        driver_periods = (
            groups.running_sum(
                flagged_laps, RACE, order, period=is_period_start.cast("int")
            )
            .groupBy(*RACE, "period", "driver")
            .agg(
                F.min(lap_number).alias("first_lap"),
                F.max(lap_number).alias("last_lap"),
                F.bool_or(status.contains(RED_FLAG)).alias("red_flag"),
                F.bool_or(status.contains(SAFETY_CAR)).alias("safety_car"),
                F.bool_or(F.col("pit_in_time_ms").isNotNull()).alias("pitted"),
            )
        )
        return driver_periods.groupBy(*RACE, "period").agg(
            F.min("first_lap").alias("first_lap"),
            F.max("last_lap").alias("last_lap"),
            kind.alias("kind"),
            F.count("driver").alias("drivers_n"),
            F.count_if(F.col("driver").isNotNull() & F.col("pitted")).alias(
                "pitted_drivers_n"
            ),
        )

    laps = read_races(spark, data_dir, "timing_laps").where(
        lap_number.isNotNull() & is_neutralised()
    )
    return laps.over_races(aggregate_periods).drop("period")
