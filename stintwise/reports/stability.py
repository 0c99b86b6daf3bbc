"""Measure how consistently each published pace statistic ranks drivers across consecutive races."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.keys import ENTRY, RACE_FEED, SEASON, SERIES
from stintwise.operators.groups import GroupOps, apply_by_group_size
from stintwise.operators.results import union_all
from stintwise.options import PACE_ONLY_FEED, TIMING_FEED
from stintwise.plans.features import clean_air_features, pace_only_features
from stintwise.workspace import checkpoint

STATISTICS = {
    TIMING_FEED: [
        "lap_time_median_s",
        "clean_air_lap_time_median_s",
        "clean_air_lap_time_p25_s",
        "clean_air_best5_median_s",
    ],
    PACE_ONLY_FEED: ["lap_time_median_s", "lap_time_p25_s", "best5_median_s"],
}
MIN_SHARED_DRIVERS = 3
_FEED_SEASON_KEYS = [*SEASON, "dataset"]
_RACE_PAIR_KEYS = [*RACE_FEED, "statistic"]


def pace_statistic_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean driver rank correlation between consecutive races of a season, per series and statistic."""
    features = {
        TIMING_FEED: clean_air_features(spark, data_dir),
        PACE_ONLY_FEED: pace_only_features(spark, data_dir),
    }
    entries = checkpoint(
        union_all(_deduplicate_drivers(df, dataset) for dataset, df in features.items())
    )

    def with_previous_round(races: DataFrame, groups: GroupOps) -> DataFrame:
        return groups.previous(
            races, _FEED_SEASON_KEYS, ["round"], round_before=F.col("round")
        )

    races = apply_by_group_size(
        entries.select(*RACE_FEED).distinct(), _FEED_SEASON_KEYS, with_previous_round
    )
    previous_entries = entries.withColumnsRenamed(
        {"round": "round_before", "figures": "figures_before"}
    )
    entry_pairs = entries.join(races, RACE_FEED).join(
        previous_entries, [*_FEED_SEASON_KEYS, "round_before", "driver"]
    )
    values = entry_pairs.select(
        *RACE_FEED,
        "driver",
        "figures_before",
        F.explode("figures").alias("statistic", "now"),
    )
    values = (
        values.withColumn("before", F.col("figures_before")[F.col("statistic")])
        .drop("figures_before")
        .dropna()
    )
    return (
        apply_by_group_size(checkpoint(values), _RACE_PAIR_KEYS, _rank_correlations)
        .groupBy(*SERIES, "dataset", "statistic")
        .agg(
            F.count("*").alias("race_pairs_n"),
            F.avg("correlation").alias("mean_correlation"),
        )
    )


def _deduplicate_drivers(features: DataFrame, dataset: str) -> DataFrame:
    """Return one `figures` map per race and non-null driver, from the team for which they ran the most valid laps."""
    stat_names = STATISTICS[dataset]
    team = F.col("team") if "team" in features.columns else F.lit("")
    sort_key = F.struct(-F.col("valid_laps_n"), team.isNull(), team)
    stat_values = F.min_by(
        F.array(*(F.round(name, 6) for name in stat_names)), sort_key
    )
    stats_map = F.map_from_arrays(F.lit(stat_names), stat_values).alias("figures")
    return (
        features.dropna(subset="driver")
        .groupBy(*ENTRY)
        .agg(stats_map)
        .withColumn("dataset", F.lit(dataset))
    )


def _rank_correlations(values: DataFrame, groups: GroupOps) -> DataFrame:
    """Compute Spearman's correlation per race pair, skipping pairs with too few drivers or zero variance in a race."""
    for side in ("now", "before"):
        values = groups.numbered(
            values, _RACE_PAIR_KEYS, [side, "driver"], f"{side}_number"
        )
        values = groups.totals(
            values,
            [*_RACE_PAIR_KEYS, side],
            **{f"{side}_rank": F.avg(f"{side}_number")},
        )
    stddev_product = F.stddev_pop("now_rank") * F.stddev_pop("before_rank")
    covariance = F.covar_pop("now_rank", "before_rank")
    correlation = F.when(
        F.count("*") >= MIN_SHARED_DRIVERS, F.try_divide(covariance, stddev_product)
    )
    return (
        values.groupBy(*_RACE_PAIR_KEYS)
        .agg(correlation.alias("correlation"))
        .dropna(subset="correlation")
    )
