"""Lap reports by circuit. Circuit IDs are only available from the pace-only feed's race lists."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.functions.durations import round_to_microsecond
from stintwise.functions.order_statistics import median
from stintwise.keys import RACE, SERIES
from stintwise.operators.groups import GroupOps, histogram_statistics
from stintwise.operators.joins import join_null_safe
from stintwise.operators.pace import filter_pace_laps
from stintwise.sources.json_feed import race_circuits
from stintwise.sources.tables import read_table, read_timing_feed
from stintwise.workspace import checkpoint


def fastest_clean_laps(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the `top_n` fastest clean-air laps per series and circuit, across all seasons.

    Spark applies the top-N limit within each task before the shuffle, so frequently used circuits do not cause skew.
    """
    laps = filter_pace_laps(read_timing_feed(spark, data_dir).kept_laps())
    rank_window = Window.partitionBy(*SERIES, "circuit_id").orderBy(
        "lap_time_s", "year", "round", "row_id"
    )
    return (
        laps.join(race_circuits(read_table(spark, data_dir, "race_lists")), RACE)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select(
            *SERIES,
            "circuit_id",
            "place",
            "year",
            "round",
            "driver",
            "lap_number",
            "row_id",
            "lap_time_s"
        )
    )


def circuit_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of laps run in traffic at each circuit, across all series and seasons.

    The grouping key has low cardinality (a few dozen circuits), so all metrics come from a gap histogram per circuit.
    """
    circuits = race_circuits(read_table(spark, data_dir, "race_lists"))

    def attach_circuits(valid_laps: DataFrame, groups: GroupOps) -> DataFrame:
        return groups.totals(valid_laps, RACE, first_row_id=F.min("row_id")).join(
            circuits, RACE, "left"
        )

    histogram = checkpoint(
        read_timing_feed(spark, data_dir)
        .over_kept_laps(attach_circuits)
        .groupBy(
            "circuit_id", round_to_microsecond(F.col("gap_ahead_s")).alias("gap_s")
        )
        .agg(
            F.count("*").alias("copies"),
            F.count_if(~F.col("is_clean_air")).alias("traffic_n"),
            F.count_if(F.col("row_id") == F.col("first_row_id")).alias("races_n"),
        )
    )
    totals = histogram.groupBy("circuit_id").agg(
        F.sum("races_n").alias("races_n"),
        F.sum("copies").alias("valid_laps_n"),
        (F.sum("traffic_n") / F.sum("copies")).alias("traffic_share"),
    )
    medians = histogram_statistics(histogram, ["circuit_id"], median_s=median("gap_s"))
    medians = medians.select("circuit_id", F.round("median_s", 6).alias("median_gap_s"))
    return join_null_safe(totals, medians, ["circuit_id"], "left")
