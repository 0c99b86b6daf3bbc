"""Compute pace features per driver and race from either feed."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.laps import in_clean_air
from stintwise.keys import ENTRY, RACE
from stintwise.operators.cleaning import (
    flag_stint_outliers,
    flag_trimmed,
    index_stint_laps,
    add_cleaning_flags,
)
from stintwise.operators.gaps import with_gap_ahead, with_gap_on_track
from stintwise.operators.groups import GroupOps, GroupLayout, apply_by_group_size
from stintwise.operators.joins import materialize_lookup
from stintwise.operators.pace import (
    clean_air_aggregations,
    clean_air_statistics,
    pace_only_outcomes,
)
from stintwise.operators.results import BAD_PAGE, BAD_ROW, is_reportable
from stintwise.operators.stints import with_derived_stint
from stintwise.operators.timing_feed import make_race_filter
from stintwise.options import CleanAirOptions
from stintwise.sources.json_feed import (
    MAX_TIMINGS_PER_PAGE,
    validate_lap_pages,
    explode_page_timings,
)
from stintwise.sources.tables import read_races, read_timing_feed
from stintwise.sources.text_laps import text_timings

SWEEP_GAPS_S = (0.5, 1.0, 1.5, 2.0, 3.0, 5.0)


def clean_air_features(
    spark: SparkSession, data_dir: str, options: CleanAirOptions = CleanAirOptions()
) -> DataFrame:
    """Compute pace per driver and race, over all representative laps and over clean-air (traffic-free) laps."""
    return read_timing_feed(spark, data_dir).features(options)


def on_track_clean_air_features(
    spark: SparkSession, data_dir: str, options: CleanAirOptions = CleanAirOptions()
) -> DataFrame:
    """Compute clean-air features from on-track gaps, so lapped cars count as traffic, even for the leader."""

    def compute_features(laps: DataFrame, groups: GroupOps) -> DataFrame:
        gaps = with_gap_on_track(laps, groups, options.clean_gap_s).withColumnRenamed(
            "is_clear", "is_clean_air"
        )
        cleaned_laps = add_cleaning_flags(
            gaps.where("is_valid"), groups, options
        ).where("is_kept")
        return clean_air_statistics(cleaned_laps, groups, options.clean_gap_s)

    return read_timing_feed(spark, data_dir).over_all_laps(compute_features)


def salvage_failed_races(
    spark: SparkSession, data_dir: str, options: CleanAirOptions = CleanAirOptions()
) -> DataFrame:
    """Compute clean-air features for races that fail because some laps cannot be assigned to a stint.

    Stints are derived from pit times. Laps with no driver or lap number are excluded but still count as traffic.
    """

    def compute_features(laps: DataFrame, groups: GroupOps) -> DataFrame:
        identified_laps = with_gap_ahead(laps, groups, options.clean_gap_s).dropna(
            subset=["driver", "lap_number"]
        )
        stint_laps = with_derived_stint(identified_laps, groups).withColumn(
            "stint", F.col("derived_stint")
        )
        cleaned_laps = add_cleaning_flags(
            stint_laps.where("is_valid"), groups, options
        ).where("is_kept")
        return clean_air_statistics(cleaned_laps, groups, options.clean_gap_s)

    feed = read_timing_feed(spark, data_dir)
    failed_races = materialize_lookup(feed.faults().where(F.col("faults_n") > 0))
    return feed.over_all_laps(compute_features, before=[make_race_filter(failed_races)])


def stint_trim_variants(
    spark: SparkSession, data_dir: str, clean_gap_s: float = CleanAirOptions.clean_gap_s
) -> DataFrame:
    """Compute clean-air features for all four stint trimming variants. Gaps and stint indexes are computed once."""
    variant_columns = ["drop_first", "drop_last"]
    trim_settings = F.array(
        *(
            F.struct(F.lit(first), F.lit(last))
            for first, last in product((False, True), repeat=2)
        )
    )

    def compute_variants(laps: DataFrame, groups: GroupOps) -> DataFrame:
        indexed_laps = index_stint_laps(
            with_gap_ahead(laps, groups, clean_gap_s).where("is_valid"), groups
        )
        variant_laps = indexed_laps.select(
            "*", F.inline(trim_settings).alias(*variant_columns)
        )
        flagged_laps = flag_trimmed(
            variant_laps, groups, F.col("drop_first"), F.col("drop_last")
        )
        cleaned_laps = flag_stint_outliers(flagged_laps, groups, variant_columns).where(
            "is_kept"
        )
        return clean_air_statistics(cleaned_laps, groups, clean_gap_s, variant_columns)

    return read_timing_feed(spark, data_dir).over_all_laps(compute_variants)


def clean_gap_sweep(
    spark: SparkSession, data_dir: str, gaps_s: Sequence[float] = SWEEP_GAPS_S
) -> DataFrame:
    """Compute clean-air features at several gap thresholds. Thresholds do not drop laps, so cleaning runs once."""
    thresholds = {f"clean_{index}": float(gap) for index, gap in enumerate(set(gaps_s))}
    clean_times = {
        column: F.when(in_clean_air(gap), F.col("lap_time_s"))
        for column, gap in thresholds.items()
    }
    agg_exprs = {
        f"{column}_{name}": expr
        for column in thresholds
        for name, expr in clean_air_aggregations(column).items()
    }

    def build_threshold_struct(column: str) -> Column:
        metrics = (
            F.col(f"{column}_{name}").alias(name)
            for name in clean_air_aggregations(column)
        )
        return F.struct(
            F.lit(thresholds[column]).alias("clean_gap_s"), "valid_laps_n", *metrics
        )

    def aggregate_by_threshold(laps: DataFrame, groups: GroupOps) -> DataFrame:
        wide = groups.summarise(
            laps.withColumns(clean_times),
            [*ENTRY, "team"],
            valid_laps_n=F.count("*"),
            **agg_exprs,
        )
        return wide.select(
            *ENTRY, "team", F.inline(F.array(*map(build_threshold_struct, thresholds)))
        )

    return read_timing_feed(spark, data_dir).over_kept_laps(aggregate_by_threshold)


def compute_page_outcomes(
    pages: DataFrame, layout: GroupLayout = GroupLayout()
) -> DataFrame:
    """Compute pace-only outcomes for the races in `pages`, parsing each page once. An invalid page fails its race."""

    def compute_outcomes(race_pages: DataFrame, groups: GroupOps) -> DataFrame:
        return pace_only_outcomes(
            explode_page_timings(validate_lap_pages(race_pages)), groups, BAD_PAGE
        )

    return apply_by_group_size(
        pages, RACE, compute_outcomes, MAX_TIMINGS_PER_PAGE, layout
    )


def pace_only_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pace per driver and race from the feed without gap data, using all timed laps, including pit laps."""
    pages = read_races(spark, data_dir, "lap_pages")
    return (
        compute_page_outcomes(pages.rows, pages.layout)
        .where(F.col("valid_laps_n") > 0)
        .drop("error")
    )


def text_lap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pace-only features for text-only seasons. A race with an invalid row produces an error row."""

    def compute_outcomes(text_laps: DataFrame, groups: GroupOps) -> DataFrame:
        return pace_only_outcomes(text_timings(text_laps), groups, BAD_ROW)

    return (
        read_races(spark, data_dir, "text_laps")
        .over_races(compute_outcomes)
        .where(is_reportable())
    )
