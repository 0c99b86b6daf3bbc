"""Reconcile calendars, drivers, laps and pace metrics between the two feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.functions.text import normalise_name
from stintwise.keys import DRIVER_SEASON, ENTRY, LAP, RACE, RACE_LAP, SEASON
from stintwise.operators.calendar import select_races
from stintwise.operators.groups import (
    GroupOps,
    apply_by_group_size,
    join_many_to_many,
    split_by_pair_count,
)
from stintwise.operators.pace import pace_only_outcomes
from stintwise.operators.results import BAD_PAGE
from stintwise.options import SeasonOptions
from stintwise.plans.schedules import read_calendar
from stintwise.sources.json_feed import (
    as_timing_laps,
    validate_lap_pages,
    validate_race_lists,
    explode_race_lists,
    explode_page_timings,
)
from stintwise.sources.tables import read_page_laps, read_table, read_timing_feed
from stintwise.workspace import ScratchTable, checkpoint


def calendar_reconciliation(
    spark: SparkSession, data_dir: str, options: SeasonOptions = SeasonOptions()
) -> DataFrame:
    """Compare the calendar with the pace-only feed's race lists to find missing rounds and name mismatches."""
    listed = explode_race_lists(
        validate_race_lists(read_table(spark, data_dir, "race_lists"))
    ).where(F.col("fault").isNull())
    listed = select_races(listed, options).select(
        *RACE, "race_name", F.lit(True).alias("is_listed")
    )
    scheduled = read_calendar(spark, data_dir, options).withColumn(
        "is_listed", F.lit(False)
    )

    # Group by normalised name first to find matches without comparing every pair of names.
    name_groups = (
        scheduled.unionByName(listed, allowMissingColumns=True)
        .groupBy(*RACE, normalise_name(F.coalesce("event", "race_name")))
        .agg(
            F.min("event").alias("event"),
            F.min("race_name").alias("race_name"),
            F.bool_or("is_listed").alias("on_list"),
            F.bool_or(~F.col("is_listed")).alias("on_calendar"),
        )
    )
    event = F.min("event")
    race_name = F.min("race_name")
    status = (
        F.when(~F.bool_or("on_list"), "calendar_only")
        .when(~F.bool_or("on_calendar"), "list_only")
        .when(
            F.bool_or(F.col("event").isNotNull() & F.col("race_name").isNotNull()),
            "same_name",
        )
        .when(event.isNull() | race_name.isNull(), "unnamed")
        .otherwise("other_name")
    )
    return name_groups.groupBy(*RACE).agg(
        event.alias("event"), race_name.alias("race_name"), status.alias("status")
    )


def match_drivers_across_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each season's driver codes to pace-only feed ids by matching lap times, as the feeds share no driver key."""
    return match_drivers(
        read_table(spark, data_dir, "timing_laps"), read_page_laps(spark, data_dir)
    )


def match_drivers(laps: DataFrame, page_laps: DataFrame) -> DataFrame:
    """Match driver codes to ids. A pair gets one vote per lap with equal times, even if others share that time."""
    join_keys = [*RACE_LAP, "lap_time_ms"]
    code_laps = laps.select(*join_keys, "driver").dropna()
    id_laps = ScratchTable(laps.sparkSession).save(
        page_laps.select(*join_keys, "driver_id").dropna()
    )
    regular, skewed = split_by_pair_count(
        code_laps.unionByName(id_laps, allowMissingColumns=True), RACE_LAP
    )

    def match_with_window(df: DataFrame, _: GroupOps) -> DataFrame:
        with_ids = df.withColumn(
            "ids",
            F.collect_list("driver_id").over(Window.partitionBy(*reversed(join_keys))),
        )
        return _count_matched_laps(
            with_ids.dropna(subset="driver").select(
                *LAP, F.explode("ids").alias("driver_id")
            )
        )

    # Laps with few cars are matched and counted in a single shuffle by race. Only skewed laps need a join.
    matched = apply_by_group_size(regular, RACE, match_with_window)
    if skewed is not None:
        sides = (
            checkpoint(skewed.select(*join_keys, col).dropna().distinct())
            for col in ("driver", "driver_id")
        )
        matched = matched.unionByName(
            _count_matched_laps(join_many_to_many(*sides, join_keys))
        )
    return select_best_matches(
        checkpoint(
            matched.groupBy(*DRIVER_SEASON, "driver_id").agg(
                F.sum("laps_n").alias("votes_n")
            )
        )
    )


def _count_matched_laps(pairs: DataFrame) -> DataFrame:
    """Count distinct matched laps with 64-bit bitmaps. A lap resent with two times may match twice but votes once."""
    word_index = F.shiftright("lap_number", 6).alias("word")
    bit_mask = F.expr("shiftleft(1L, lap_number & 63)")
    return pairs.groupBy(*ENTRY, "driver_id", word_index).agg(
        F.bit_count(F.bit_or(bit_mask)).alias("laps_n")
    )


def select_best_matches(votes: DataFrame) -> DataFrame:
    """Return each driver's top-voted id, the runner-up's vote count, and whether the best match is mutual."""

    def select_top_matches(key_col: str, candidate_col: str, top_n: int) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*SEASON, key_col).orderBy(
                F.desc("votes_n"), candidate_col
            )
        )
        return votes.withColumn("place", rank).where(F.col("place") <= top_n)

    best = (
        select_top_matches("driver", "driver_id", top_n=2)
        .groupBy(*DRIVER_SEASON)
        .agg(
            F.min_by("driver_id", "place").alias("driver_id"),
            F.max("votes_n").alias("votes_n"),
            (F.sum("votes_n") - F.max("votes_n")).alias("runner_up_votes_n"),
        )
    )
    join_keys = [*DRIVER_SEASON, "driver_id"]
    return best.join(
        select_top_matches("driver_id", "driver", top_n=1).drop("votes_n"),
        join_keys,
        "left",
    ).select(
        *join_keys,
        "votes_n",
        "runner_up_votes_n",
        F.col("place").isNotNull().alias("is_mutual"),
    )


def feed_pace_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both feeds' pace metrics per driver and race to show the effect of cleaning and traffic."""
    feed = read_timing_feed(spark, data_dir)
    timings = ScratchTable(spark).save(
        explode_page_timings(
            validate_lap_pages(read_table(spark, data_dir, "lap_pages"))
        )
    )
    id_map = (
        match_drivers(feed.laps, as_timing_laps(timings))
        .where("is_mutual")
        .select(*DRIVER_SEASON, "driver_id")
    )
    outcomes = apply_by_group_size(
        timings, RACE, lambda rows, groups: pace_only_outcomes(rows, groups, BAD_PAGE)
    )
    pace_only = outcomes.where(F.col("valid_laps_n") > 0).select(
        *RACE,
        F.col("driver").alias("driver_id"),
        F.col("valid_laps_n").alias("pace_only_laps_n"),
        F.col("lap_time_median_s").alias("pace_only_median_s"),
    )
    return (
        feed.features()
        .join(id_map, DRIVER_SEASON, "left")
        .join(pace_only, [*RACE, "driver_id"], "left")
        .select(
            *ENTRY,
            "team",
            "driver_id",
            "valid_laps_n",
            "lap_time_median_s",
            "clean_air_lap_time_median_s",
            "pace_only_laps_n",
            "pace_only_median_s",
            F.try_divide("pace_only_median_s", "clean_air_lap_time_median_s").alias(
                "raw_to_clean_ratio"
            ),
        )
    )


def feed_lap_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count equal, different and unmatched lap times per race, matching the feeds on lap and position."""
    match_keys = [*RACE_LAP, "position"]

    def select_times(laps: DataFrame, alias: str) -> DataFrame:
        return laps.select(*match_keys, F.col("lap_time_ms").alias(alias)).dropna()

    aligned_times = (
        select_times(read_table(spark, data_dir, "timing_laps"), "timing_ms")
        .unionByName(
            select_times(read_page_laps(spark, data_dir), "pace_only_ms"),
            allowMissingColumns=True,
        )
        .groupBy(*match_keys)
        .agg(
            F.min("timing_ms").alias("timing_ms"),
            F.min("pace_only_ms").alias("pace_only_ms"),
        )
    )
    difference = F.abs(F.col("timing_ms") - F.col("pace_only_ms"))
    return aligned_times.groupBy(*RACE).agg(
        F.count_if(difference == 0).alias("equal_n"),
        F.count_if(difference > 0).alias("different_n"),
        F.count_if(F.col("pace_only_ms").isNull()).alias("timing_only_n"),
        F.count_if(F.col("timing_ms").isNull()).alias("pace_only_n"),
        F.max(difference).alias("max_difference_ms"),
    )
