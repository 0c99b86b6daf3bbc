"""Apply timekeeping corrections to stored laps and the features derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.keys import ENTRY, RACE
from stintwise.operators.corrections import (
    get_latest_corrections,
    drop_superseded,
    get_invalid_corrections,
    union_corrections,
)
from stintwise.operators.stamps import compute_key_checksums
from stintwise.operators.timing_feed import TimingFeed, make_race_filter
from stintwise.options import CleanAirOptions
from stintwise.plans.archive import LapArchive
from stintwise.sinks.keyed_table import KeyedTable
from stintwise.sinks.tables import save_table
from stintwise.sources.tables import read_table, read_timing_feed
from stintwise.workspace import checkpoint, output_folder


def merge_lap_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge updates, inserts and deletes into the lap archive. Invalid corrections are quarantined."""
    archive = LapArchive(
        spark, output_folder(spark, output_dir, "merge_lap_corrections")
    )
    laps, corrections = (
        read_table(spark, data_dir, table)
        for table in ("timing_laps", "lap_corrections")
    )
    archive.set_laps(laps)
    save_table(
        get_invalid_corrections(corrections),
        archive.output_dir,
        "quarantined_corrections",
    )
    archive.set_corrections(corrections, laps)
    return archive.read()


def recompute_corrected_races(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: CleanAirOptions = CleanAirOptions(),
) -> DataFrame:
    """Incrementally update stored clean-air features by recomputing only races with corrections.

    Races are recomputed in full because one lap affects both the following car's gap and its own stint's median.
    Subsequent runs recompute only races whose laps, export metadata, corrections or options have changed.
    """
    feed = read_timing_feed(spark, data_dir)
    corrections = _read_latest_corrections(spark, data_dir)
    output_dir = output_folder(spark, output_dir, "recompute_corrected_races")
    affected_races = _get_affected_races(corrections)
    input_checksums = compute_key_checksums(RACE, feed.laps, feed.exports, corrections)
    checksums = checkpoint(
        input_checksums.select(
            *RACE, F.xxhash64("stamp", F.lit(repr(options))).alias("stamp")
        )
    )
    uncorrected = feed.features(options).withColumn("recomputed", F.lit(False))
    table = KeyedTable(
        spark, f"{output_dir}/corrected_features", RACE, uncorrected.schema
    )
    if not table.exists():
        table.load(uncorrected, checksums.join(affected_races, RACE, "left_anti"))

    stale_races = checkpoint(table.outdated(checksums))
    removed_races = table.written_keys().join(checksums, RACE, "left_anti")
    recomputed_flags = affected_races.withColumn("recomputed", F.lit(True))
    features = corrected_features(feed, corrections, options, stale_races).join(
        recomputed_flags, RACE, "left"
    )
    table.replace(
        features.fillna({"recomputed": False}), stale_races, removed=removed_races
    )
    return table.read()


def correction_impact(
    spark: SparkSession, data_dir: str, options: CleanAirOptions = CleanAirOptions()
) -> DataFrame:
    """Return the driver features added, removed or changed by corrections, with their old and new values."""
    feed = read_timing_feed(spark, data_dir)
    corrections = _read_latest_corrections(spark, data_dir)
    uncorrected = feed.features(
        options, before=[make_race_filter(_get_affected_races(corrections))]
    )
    return diff_features(
        uncorrected,
        corrected_features(
            feed, corrections, options, _get_affected_races(corrections)
        ),
    )


def corrected_features(
    feed: TimingFeed, corrections: DataFrame, options: CleanAirOptions, races: DataFrame
) -> DataFrame:
    """Compute clean-air features for `races` with the latest corrections applied."""
    corrected_feed = TimingFeed(union_corrections(feed.laps, corrections), feed.exports)
    return corrected_feed.features(
        options, before=[make_race_filter(races), drop_superseded]
    )


def diff_features(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two sets of clean-air features by race, driver and team. Medians are compared to six decimal places."""
    key_columns = [*ENTRY, "team"]
    metrics = {
        "valid_laps_n": "valid_laps_n",
        "clean_laps_n": "clean_air_laps_n",
        "clean_median_s": "clean_air_lap_time_median_s",
    }

    def prefix_metrics(features: DataFrame, prefix: str) -> DataFrame:
        return features.select(
            *key_columns,
            *(
                F.col(column).alias(f"{prefix}_{name}")
                for name, column in metrics.items()
            ),
        )

    metric_columns = [
        f"{prefix}_{name}" for name in metrics for prefix in ("old", "new")
    ]
    combined = prefix_metrics(old, "old").unionByName(
        prefix_metrics(new, "new"), allowMissingColumns=True
    )
    paired = combined.groupBy(*key_columns).agg(
        *(F.max(column).alias(column) for column in metric_columns)
    )
    is_unchanged = (
        (F.col("old_valid_laps_n") == F.col("new_valid_laps_n"))
        & (F.col("old_clean_laps_n") == F.col("new_clean_laps_n"))
        & F.round("old_clean_median_s", 6).eqNullSafe(F.round("new_clean_median_s", 6))
    )
    change_type = (
        F.when(F.col("old_valid_laps_n").isNull(), "added")
        .when(F.col("new_valid_laps_n").isNull(), "removed")
        .when(~is_unchanged, "changed")
    )
    return paired.select(
        *key_columns, change_type.alias("change"), *metric_columns
    ).dropna(subset="change")


def _read_latest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        get_latest_corrections(read_table(spark, data_dir, "lap_corrections"))
    )


def _get_affected_races(corrections: DataFrame) -> DataFrame:
    return corrections.select(*RACE).distinct()
