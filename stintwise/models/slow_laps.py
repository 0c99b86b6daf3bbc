"""Classify the cause of each lap discarded by the outlier rule."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.durations import ms_to_seconds
from stintwise.functions.laps import is_neutralised
from stintwise.keys import ENTRY, LAP, RACE, RACE_LAP
from stintwise.operators.cleaning import POOL_KEYS, add_cleaning_flags
from stintwise.operators.gaps import with_gap_on_track
from stintwise.operators.groups import GroupOps
from stintwise.operators.resends import with_latest_previous_lap
from stintwise.sources.tables import read_page_laps, read_timing_feed

# Some races are timed only to the second, so a clock or feed within this tolerance confirms a lap time.
TIMING_TOLERANCE_MS = 1000
# Relative deviations from the typical lap time: normal driver variation, and a slowdown only a faulty car sustains.
ORDINARY_SCATTER, LIMPING = 0.01, 0.1
# A car has retired if it stops within this many laps, with at least this fraction of the race remaining.
RETIREMENT_LAPS, RETIREMENT_SHARE = 2, 0.1


def slow_lap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each outlier lap as a timing fault, car trouble, traffic or a driver mistake.

    `evidence` names the rule that determined `cause`, and `excess_s` is the lap time minus the stint median.
    A lap is a driver mistake only if its time is undisputed, the car recovers immediately and there was no traffic.
    Laps that match none of these causes, because they were fast or only slightly slow, are `unexplained`.
    """
    join_keys = [*RACE_LAP, "position"]
    other_feed = (
        read_page_laps(spark, data_dir)
        .groupBy(*join_keys)
        .agg(F.min("lap_time_ms").alias("other_feed_ms"))
    )
    outliers = (
        read_timing_feed(spark, data_dir)
        .over_all_laps(outliers_in_context)
        .join(other_feed, join_keys, "left")
    )
    first_match = F.coalesce(
        *(
            F.when(condition, F.lit([cause, evidence]))
            for cause, evidence, condition in cause_rules()
        )
    )
    return outliers.select(
        "row_id",
        *LAP,
        "stint",
        "lap_time_s",
        F.round("excess_s", 6).alias("excess_s"),
        ms_to_seconds("clock_ms").alias("clock_lap_time_s"),
        ms_to_seconds("other_feed_ms").alias("other_feed_lap_time_s"),
        first_match[0].alias("cause"),
        first_match[1].alias("evidence"),
    )


def cause_rules() -> list[tuple[str, str, Column]]:
    """Return (cause, evidence, condition) rules in priority order, strongest evidence first."""
    time_ms = F.col("lap_time_ms")
    is_slow = F.col("excess_s") > 0
    clock_agrees = F.abs(F.col("clock_ms") - time_ms) <= TIMING_TOLERANCE_MS
    feed_agrees = F.abs(F.col("other_feed_ms") - time_ms) <= TIMING_TOLERANCE_MS
    # One matching source confirms the time even if the other disagrees, since clocks and positions can be wrong too.
    unconfirmed = ~(clock_agrees | feed_agrees).eqNullSafe(True)
    return [
        ("timing_fault", "impossible_time", time_ms <= 0),
        ("timing_fault", "clock_disagrees", unconfirmed & ~clock_agrees),
        ("timing_fault", "other_feed_disagrees", unconfirmed & ~feed_agrees),
        (
            "timing_fault",
            "implausibly_fast",
            unconfirmed & (F.col("lap_time_s") < F.col("usual_s") * (1 - LIMPING)),
        ),
        ("car_trouble", "retired_soon_after", F.col("is_limping") & F.col("retires")),
        ("car_trouble", "limped_for_several_laps", F.col("limped_on")),
        (
            "car_trouble",
            "rest_of_stint_limping",
            ~is_slow & (F.col("median_s") > F.col("usual_s") * (1 + LIMPING)),
        ),
        ("traffic", "close_behind_a_car", is_slow & F.col("was_following")),
        (
            "traffic",
            "rest_of_stint_in_traffic",
            ~is_slow & (F.col("stint_traffic_share") >= 0.5),
        ),
        (
            "driver_mistake",
            "single_slow_lap",
            F.col("excess_s") > F.col("median_s") * ORDINARY_SCATTER,
        ),
        ("unexplained", "faster_than_the_stint", ~is_slow),
        ("unexplained", "ordinary_scatter", F.lit(True)),
    ]


def outliers_in_context(laps: DataFrame, groups: GroupOps) -> DataFrame:
    """Return the outlier laps, enriched with context from the session clock, adjacent laps and nearby cars."""
    lap_number = F.col("lap_number")
    lap_time = F.col("lap_time_s")
    in_traffic = ~F.col("is_clear")
    laps = groups.totals(
        with_gap_on_track(laps, groups), RACE, race_laps=F.max(lap_number)
    )
    laps = groups.with_median(
        laps, RACE, "usual_s", F.when(F.col("is_valid"), lap_time)
    )
    laps = groups.totals(
        add_cleaning_flags(laps, groups),
        POOL_KEYS,
        stint_traffic_share=F.avg(in_traffic.cast("int")),
    )

    # Use all laps, because car trouble often continues into invalid laps such as the in-lap.
    is_expected_slow = (
        is_neutralised() | F.col("pit_out_time_ms").isNotNull() | (lap_number == 1)
    )
    laps = laps.withColumn(
        "is_limping", ~is_expected_slow & (lap_time > F.col("usual_s") * (1 + LIMPING))
    )
    laps = with_latest_previous_lap(
        laps, groups, "time_ms", "is_limping", "ahead_driver"
    )
    slowdown_continues = (F.col("is_limping") & F.col("before.is_limping")).eqNullSafe(
        True
    )
    laps = groups.running_sum(
        laps, ENTRY, ["lap_number", "row_id"], spell=(~slowdown_continues).cast("int")
    )
    laps = groups.totals(laps, ENTRY, last_lap=F.max(lap_number)).where(
        F.col("is_outlier") | F.col("is_limping")
    )
    outliers = groups.totals(
        laps, [*ENTRY, "spell"], limped_on=F.bool_or(slowdown_continues)
    ).where("is_outlier")

    stops_soon = F.col("last_lap") - lap_number <= RETIREMENT_LAPS
    # Being overtaken during the lap is a result of the lost time. Only a car that was already ahead can be its cause.
    is_impeded = (F.col("before.ahead_driver") == F.col("ahead_driver")) | (
        F.col("laps_apart") < 0
    )
    return outliers.withColumns(
        {
            "excess_s": lap_time - F.col("median_s"),
            "clock_ms": F.col("time_ms") - F.col("before.time_ms"),
            "retires": stops_soon
            & (F.col("last_lap") <= F.col("race_laps") * (1 - RETIREMENT_SHARE)),
            "was_following": in_traffic & is_impeded,
        }
    )
