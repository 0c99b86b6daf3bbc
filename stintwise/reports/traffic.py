"""Traffic reports: time lost behind other cars, and which drivers follow which."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.durations import round_to_microsecond, seconds_to_ms
from stintwise.functions.order_statistics import median, quantile
from stintwise.keys import CAREER, DRIVER_SEASON, ENTRY, RACE_LAP, SERIES, STINT
from stintwise.operators.gaps import CLEAN_GAP_MS, with_gap_ahead
from stintwise.operators.groups import GroupOps, order_statistics, summarise_groups
from stintwise.operators.resends import deduplicate_laps
from stintwise.sources.tables import read_races, read_timing_feed
from stintwise.workspace import checkpoint

MIN_LAPS_TO_COMPARE = 3
MIN_SPELL_LAPS = 3
MIN_TRAIN_CARS = 3
GAP_BAND_MS = 500
LAST_GAP_BAND_MS = 5000


def traffic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds per lap each driver loses in traffic per season, comparing laps only within a stint."""
    is_clean_air = F.col("is_clean_air")
    lap_time = F.col("lap_time_s")

    def compute_stint_costs(kept_laps: DataFrame, groups: GroupOps) -> DataFrame:
        laps = kept_laps.dropna(subset=["driver", "stint"])
        stints = groups.summarise(
            laps.withColumns(
                {
                    "clean_s": F.when(is_clean_air, lap_time),
                    "traffic_s": F.when(~is_clean_air, lap_time),
                }
            ),
            STINT,
            clean_n=F.count("clean_s"),
            traffic_n=F.count("traffic_s"),
            clean_s=median("clean_s"),
            traffic_s=median("traffic_s"),
        )
        return stints.where(
            F.least("clean_n", "traffic_n") >= MIN_LAPS_TO_COMPARE
        ).select(
            *DRIVER_SEASON,
            "clean_n",
            "traffic_n",
            (F.col("traffic_s") - F.col("clean_s")).alias("cost_s"),
        )

    driver_seasons = summarise_groups(
        read_timing_feed(spark, data_dir).over_kept_laps(compute_stint_costs),
        DRIVER_SEASON,
        stints_n=F.count("*"),
        clean_laps_n=F.sum("clean_n"),
        traffic_laps_n=F.sum("traffic_n"),
        median_cost_s=median("cost_s"),
    )
    return driver_seasons.withColumn("median_cost_s", F.round("median_cost_s", 6))


def pace_loss_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time lost against clean-air stint pace per series and gap band, to validate the clean-air threshold."""
    gap_ms = seconds_to_ms(F.col("gap_ahead_s"))
    gap_band = F.least(gap_ms - gap_ms % GAP_BAND_MS, F.lit(LAST_GAP_BAND_MS)).cast(
        "int"
    )

    def compute_lap_losses(kept_laps: DataFrame, groups: GroupOps) -> DataFrame:
        clean_air_time = F.when(F.col("is_clean_air"), F.col("lap_time_s"))
        laps = groups.with_median(
            kept_laps.dropna(subset=["driver", "stint"]),
            STINT,
            "clean_pace_s",
            clean_air_time,
        )
        laps = groups.totals(laps, STINT, clean_n=F.count_if("is_clean_air"))
        loss = round_to_microsecond(F.col("lap_time_s") - F.col("clean_pace_s"))
        return laps.where(
            (F.col("clean_n") >= MIN_LAPS_TO_COMPARE) & (gap_ms >= 0)
        ).select(*SERIES, gap_band.alias("gap_from_ms"), loss.alias("loss_s"))

    quantiles = {"loss_p25_s": 0.25, "loss_median_s": 0.5, "loss_p75_s": 0.75}
    band_stats = order_statistics(
        read_timing_feed(spark, data_dir).over_kept_laps(compute_lap_losses),
        [*SERIES, "gap_from_ms"],
        **{
            name: quantile("loss_s", probability)
            for name, probability in quantiles.items()
        },
    )
    return band_stats.select(
        *SERIES,
        "gap_from_ms",
        F.col("values_n").alias("laps_n"),
        *(F.round(name, 6).alias(name) for name in quantiles),
    )


def is_following() -> Column:
    """Return a predicate for laps run in traffic behind a different, known driver."""
    return ~F.col("is_clean_air") & (F.col("ahead_driver") != F.col("driver"))


def traffic_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive laps that a driver spent in traffic behind the same car."""
    pair_keys = [*ENTRY, "ahead_driver"]

    def find_spells(laps: DataFrame, groups: GroupOps) -> DataFrame:
        laps_with_gaps = with_gap_ahead(laps, groups).dropna(
            subset=["driver", "lap_number"]
        )
        traffic_laps = deduplicate_laps(laps_with_gaps, F.asc("row_id")).where(
            is_following()
        )
        # Gaps and islands: lap number minus row number is constant within a run of consecutive laps.
        return (
            groups.numbered(traffic_laps, pair_keys, ["lap_number"], "number")
            .groupBy(
                *pair_keys,
                (F.col("lap_number") - F.col("number").cast("bigint")).alias("spell"),
            )
            .agg(
                F.min("lap_number").alias("first_lap"),
                F.max("lap_number").alias("last_lap"),
                F.count("*").alias("laps_n"),
                F.min("gap_ahead_s").alias("min_gap_s"),
                F.max("gap_ahead_s").alias("max_gap_s"),
            )
        )

    spells = (
        read_timing_feed(spark, data_dir)
        .over_all_laps(find_spells)
        .where(F.col("laps_n") >= MIN_SPELL_LAPS)
    )
    return spells.select(
        *ENTRY,
        "first_lap",
        "last_lap",
        "ahead_driver",
        "laps_n",
        "min_gap_s",
        "max_gap_s",
    )


def traffic_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trains (groups of closely following cars) on each lap, along with their lead drivers."""
    race_order = ["position", "row_id"]

    def find_trains(cars: DataFrame, groups: GroupOps) -> DataFrame:
        cars = groups.previous(cars, RACE_LAP, race_order, ahead_ms=F.col("time_ms"))
        starts_new_train = (
            F.col("time_ms") - F.col("ahead_ms") > CLEAN_GAP_MS
        ).eqNullSafe(True)
        cars = groups.running_sum(
            cars, RACE_LAP, race_order, train=starts_new_train.cast("int")
        )
        return cars.groupBy(*RACE_LAP, "train").agg(
            F.collect_list(F.struct(*race_order, "driver")).alias("cars"),
            (F.max("time_ms") - F.min("time_ms")).alias("span_ms"),
        )

    trains = read_races(spark, data_dir, "timing_laps").over_latest_laps(
        find_trains, required=("position", "time_ms")
    )
    return (
        trains.where(F.size("cars") >= MIN_TRAIN_CARS)
        .withColumn("cars", F.sort_array("cars"))
        .select(
            *RACE_LAP,
            F.col("cars")[0]["driver"].alias("lead_driver"),
            F.col("cars")[0]["position"].alias("lead_position"),
            F.size("cars").cast("bigint").alias("cars_n"),
            F.col("cars.driver").alias("drivers"),
            "span_ms",
        )
    )


def approx_frequent_battles(
    spark: SparkSession, data_dir: str, min_percent: int = 1
) -> DataFrame:
    """Return the follower-leader pairs that each account for at least `min_percent` of a series' laps in traffic.

    Laps are partially aggregated per pair before the shuffle, so exact counts cost no more than a sketch would.
    """
    traffic_laps = (
        read_timing_feed(spark, data_dir)
        .over_all_laps(with_gap_ahead)
        .where(is_following())
    )
    pair_counts = checkpoint(
        traffic_laps.groupBy(*CAREER, "ahead_driver").agg(F.count("*").alias("laps_n"))
    )
    series_totals = pair_counts.groupBy(*SERIES).agg(
        F.sum("laps_n").alias("series_laps_n")
    )
    return pair_counts.join(series_totals, SERIES).where(
        F.col("laps_n") * 100 >= F.col("series_laps_n") * min_percent
    )
