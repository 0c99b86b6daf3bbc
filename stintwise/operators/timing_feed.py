"""Job-facing interface to the timing feed, combining laps with per-race export metadata."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.laps import (
    is_accurate,
    is_green,
    is_pit_lap,
    is_timed,
    lacks_stint_key,
)
from stintwise.keys import RACE
from stintwise.operators.cleaning import (
    flag_valid,
    add_cleaning_flags,
    filter_representative_laps,
)
from stintwise.operators.conform import (
    apply_export_metadata,
    is_absent,
    with_absent_columns,
)
from stintwise.operators.gaps import with_gap_ahead
from stintwise.operators.groups import (
    GroupOps,
    GroupTransform,
    GroupLayout,
    apply_by_group_size,
)
from stintwise.operators.pace import clean_air_statistics
from stintwise.operators.results import BAD_KEY
from stintwise.options import CleanAirOptions


def make_race_filter(races: DataFrame) -> GroupTransform:
    """Return a transform that filters laps to the given races."""
    return lambda laps, _: laps.join(races, RACE, "left_semi")


@dataclass(frozen=True)
class TimingFeed:
    """The `timing_laps` and `lap_exports` tables, or any DataFrames with the same schemas.

    With the `layout` of an imported archive, the per-race size check and shuffle are skipped.
    """

    laps: DataFrame
    exports: DataFrame
    layout: GroupLayout = GroupLayout()

    def over_all_laps(
        self, transform: GroupTransform, before: Sequence[GroupTransform] = ()
    ) -> DataFrame:
        """Flag all laps with `is_valid` and apply `transform`, which must process each race independently.

        Laps are shuffled once. The `before` steps filter or update them first and reuse that partitioning, so a join
        on race does not reshuffle them. These steps run after the size check, so the check never recomputes them.
        """

        def prepare_and_transform(laps: DataFrame, groups: GroupOps) -> DataFrame:
            for step in before:
                laps = step(laps, groups)
            return transform(
                flag_valid(apply_export_metadata(laps, self.exports)), groups
            )

        return apply_by_group_size(
            self.laps, RACE, prepare_and_transform, layout=self.layout
        )

    def over_kept_laps(
        self,
        transform: GroupTransform,
        options: CleanAirOptions = CleanAirOptions(),
        before: Sequence[GroupTransform] = (),
    ) -> DataFrame:
        """Apply `transform` to representative laps with no extra shuffle. It must process each race independently."""
        return self.over_all_laps(
            lambda laps, groups: transform(
                filter_representative_laps(laps, groups, options), groups
            ),
            before,
        )

    def kept_laps(self, options: CleanAirOptions = CleanAirOptions()) -> DataFrame:
        """Return the representative laps."""
        return self.over_kept_laps(lambda laps, _: laps, options)

    def features(
        self,
        options: CleanAirOptions = CleanAirOptions(),
        before: Sequence[GroupTransform] = (),
    ) -> DataFrame:
        """Compute overall and clean-air pace per race, driver and team. Failed races produce no rows."""
        return self.over_kept_laps(
            lambda laps, groups: clean_air_statistics(
                laps, groups, options.clean_gap_s
            ),
            options,
            before,
        )

    def outcomes(
        self,
        options: CleanAirOptions = CleanAirOptions(),
        before: Sequence[GroupTransform] = (),
    ) -> DataFrame:
        """Compute the features and one `error` row per failed race in a single pass.

        Other races may have a placeholder row with a lap count of zero, which only records that they had input.
        """

        def summarise(laps: DataFrame, groups: GroupOps) -> DataFrame:
            # Every race has a lap with no car ahead, so keeping those preserves races that have no valid laps.
            valid_or_leading = with_gap_ahead(laps, groups, options.clean_gap_s).where(
                "is_valid OR ahead_row_id IS NULL"
            )
            masked_columns = {
                name: F.when(F.col("is_kept"), F.col(name))
                for name in ("driver", "team", "lap_time_s")
            }
            masked_laps = add_cleaning_flags(
                valid_or_leading, groups, options
            ).withColumns(masked_columns)
            return clean_air_statistics(
                masked_laps, groups, options.clean_gap_s, variant=["race_fails"]
            )

        race_failed = F.col("race_fails")
        masked_metrics = {
            name: F.when(~race_failed, F.col(name))
            for name in ("valid_laps_n", "clean_air_laps_n", "clean_gap_s")
        }
        metrics = self.over_all_laps(summarise, before)
        return metrics.withColumns(
            {**masked_metrics, "error": F.when(race_failed, BAD_KEY)}
        ).drop("race_fails")

    def faults(self) -> DataFrame:
        """Return the count and first row ID of valid laps missing a stint key, for each race with laps.

        Laps are pre-aggregated by validation flags before joining the export metadata, so no lap rows are shuffled.
        """
        lap_counts = self.laps.groupBy(
            *RACE,
            (lacks_stint_key() & is_timed() & ~is_pit_lap()).alias("unplaced"),
            is_accurate().alias("accurate"),
            is_green().alias("green"),
        ).agg(F.count("*").alias("laps_n"), F.min("row_id").alias("first_row_id"))
        is_fault = (
            F.col("unplaced")
            & ~is_absent("stint")
            & (F.col("accurate") | is_absent("is_accurate"))
            & (F.col("green") | is_absent("track_status"))
        )
        return (
            with_absent_columns(lap_counts, self.exports)
            .groupBy(*RACE)
            .agg(
                F.sum(F.when(is_fault, F.col("laps_n")).otherwise(0)).alias("faults_n"),
                F.min(F.when(is_fault, F.col("first_row_id"))).alias("first_fault_id"),
            )
        )
