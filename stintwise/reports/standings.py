"""Driver and team comparisons by clean-air pace, per race, per season and across seasons."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.functions.order_statistics import median
from stintwise.functions.text import normalise_name
from stintwise.keys import CAREER, DRIVER_SEASON, ENTRY, RACE, SEASON, SERIES
from stintwise.operators.groups import (
    GroupOps,
    apply_by_group_size,
    join_many_to_many,
    summarise_groups,
)
from stintwise.operators.pace import (
    MIN_LAPS_FOR_PACE,
    driver_paces,
    filter_pace_laps,
    pace_ratios,
    team_entries,
)
from stintwise.operators.sequences import with_rank, with_trailing_means
from stintwise.sources.tables import read_timing_feed
from stintwise.workspace import checkpoint

FORM_RACES = 5


def race_pace_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each race's drivers by clean-air pace and compute the places gained at the finish relative to that rank."""

    def rank_by_pace(kept_laps: DataFrame, groups: GroupOps) -> DataFrame:
        paces = with_rank(
            driver_paces(kept_laps, groups),
            groups,
            RACE,
            F.round("pace_s", 6),
            "driver",
            "pace_rank",
        )
        return groups.totals(paces, RACE, best_s=F.min("pace_s"))

    feed = read_timing_feed(spark, data_dir)
    return (
        feed.over_kept_laps(rank_by_pace)
        .join(finishing_order(feed.laps), ENTRY, "left")
        .select(
            *ENTRY,
            "pace_s",
            "pace_rank",
            F.round(F.col("pace_s") - F.col("best_s"), 6).alias("behind_best_s"),
            "finish_place",
            (F.col("pace_rank") - F.col("finish_place")).alias("places_gained"),
        )
    )


def finishing_order(laps: DataFrame) -> DataFrame:
    """Return each driver's `finish_place`, ranked by most laps completed, then by earliest end of the last lap."""
    last_laps = (
        laps.dropna(subset=["driver", "lap_number", "time_ms"])
        .groupBy(*ENTRY)
        .agg(F.max(F.struct("lap_number", "row_id", "time_ms")).alias("last"))
        .select(*ENTRY, "last.lap_number", "last.time_ms")
    )
    sort_keys = [-F.col("lap_number").cast("bigint"), "time_ms", "driver"]

    def assign_places(cars: DataFrame, groups: GroupOps) -> DataFrame:
        return groups.numbered(cars, RACE, sort_keys, "place")

    ranked = apply_by_group_size(checkpoint(last_laps), RACE, assign_places)
    return ranked.select(*ENTRY, F.col("place").cast("int").alias("finish_place"))


def season_driver_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's drivers by clean-air pace relative to the field. A ratio below 1 is faster."""
    driver_seasons = summarise_groups(
        read_timing_feed(spark, data_dir).over_kept_laps(pace_ratios),
        DRIVER_SEASON,
        races_n=F.count("*"),
        clean_laps_n=F.sum("clean_laps_n"),
        median_ratio=median("pace_ratio"),
        best_ratio=F.min("pace_ratio"),
    )

    def rank_drivers(df: DataFrame, groups: GroupOps) -> DataFrame:
        return with_rank(
            df, groups, SEASON, F.round("median_ratio", 9), "driver", "season_rank"
        )

    return apply_by_group_size(checkpoint(driver_seasons), SEASON, rank_drivers)


def driver_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's recent and career mean pace ratio at every race, using earlier races only."""

    def add_trailing_means(races: DataFrame, groups: GroupOps) -> DataFrame:
        return with_trailing_means(
            races, groups, CAREER, ["year", "round"], "pace_ratio", FORM_RACES
        )

    ratios = checkpoint(
        read_timing_feed(spark, data_dir)
        .over_kept_laps(pace_ratios)
        .select(*ENTRY, "pace_ratio")
    )
    return apply_by_group_size(ratios, CAREER, add_trailing_means).select(
        *ENTRY,
        "pace_ratio",
        F.col("earlier_n").alias("prior_races_n"),
        F.col("recent_mean").alias("form_ratio"),
        F.col("earlier_mean").alias("career_ratio"),
    )


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pace of each pair of teammates over the races they shared in a season.

    A pair's median needs one row per shared race, so the self-join yields exactly those: usually one per team and race.
    """
    join_keys = [*RACE, "team"]
    entries = checkpoint(team_entries(read_timing_feed(spark, data_dir).features()))

    def suffix_entry_columns(suffix: str) -> DataFrame:
        return entries.withColumnsRenamed(
            {"driver": f"driver_{suffix}", "pace_s": f"pace_{suffix}"}
        )

    pairs = join_many_to_many(
        suffix_entry_columns("a"), suffix_entry_columns("b"), join_keys
    ).where(F.col("driver_a") < F.col("driver_b"))
    pair_stats = summarise_groups(
        pairs.withColumn("delta_s", F.round(F.col("pace_a") - F.col("pace_b"), 6)),
        [*SEASON, "team", "driver_a", "driver_b"],
        races_n=F.count("*"),
        a_faster_n=F.count_if(F.col("delta_s") < 0),
        b_faster_n=F.count_if(F.col("delta_s") > 0),
        median_delta_s=median("delta_s"),
    )
    return pair_stats.withColumn("median_delta_s", F.round("median_delta_s", 6))


def team_pace_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's clean-air pace relative to the fastest team per season, with the previous year's ratio."""

    def compute_race_ratios(kept_laps: DataFrame, groups: GroupOps) -> DataFrame:
        laps = (
            filter_pace_laps(kept_laps)
            .withColumn("team", normalise_name("team"))
            .where(F.col("team") != "")
        )
        teams = groups.summarise(
            laps, [*RACE, "team"], laps_n=F.count("*"), pace_s=median("lap_time_s")
        )
        teams = groups.totals(
            teams.where(F.col("laps_n") >= MIN_LAPS_FOR_PACE),
            RACE,
            best_s=F.min("pace_s"),
        )
        return teams.select(
            *SEASON, "team", (F.col("pace_s") / F.col("best_s")).alias("ratio")
        )

    ratios = read_timing_feed(spark, data_dir).over_kept_laps(compute_race_ratios)
    team_seasons = summarise_groups(
        ratios, [*SEASON, "team"], races_n=F.count("*"), median_ratio=median("ratio")
    )
    return team_seasons.withColumn("prior_ratio", _previous_year_value("median_ratio"))


def _previous_year_value(column: str) -> Column:
    """Return the team's value from exactly one year earlier, or null. Each window partition has one row per year."""
    team_window = Window.partitionBy(*SERIES, "team").orderBy("year")
    return F.when(
        F.lag("year").over(team_window) + 1 == F.col("year"),
        F.lag(column).over(team_window),
    )
