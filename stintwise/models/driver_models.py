"""Driver-level models across races: pace forecasting and clustering of season profiles."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.order_statistics import median, quantile
from stintwise.functions.text import normalise_name
from stintwise.keys import CAREER, DRIVER_SEASON, ENTRY, RACE, SEASON, SERIES
from stintwise.models.training import (
    SavedModel,
    clip,
    constant_model,
    is_holdout,
    select_features,
)
from stintwise.operators.groups import GroupOps, apply_by_group_size, summarise_groups
from stintwise.operators.pace import pace_ratios
from stintwise.operators.timing_feed import TimingFeed
from stintwise.sources.tables import read_timing_feed
from stintwise.workspace import checkpoint, output_folder

# Grouping keys for each historical form feature in the forecast.
HISTORY_KEYS = {
    "career": CAREER,
    "driver_season": DRIVER_SEASON,
    "team": [*SERIES, "team"],
    "team_season": [*SEASON, "team"],
}
# Clipping bound for the log pace ratio. Larger deviations from the field reflect race-day events, not the driver.
TYPICAL_LOG_RATIO = 0.05

NUM_PROFILE_CLUSTERS = 4
PROFILE_FEATURES = ["median_ratio", "spread", "clean_share"]
MIN_LAPS_FOR_PROFILE = 20


def driver_pace_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to forecast a driver's pace ratio from earlier races, and score the holdout races."""
    examples = checkpoint(build_forecast_examples(read_timing_feed(spark, data_dir)))
    model = SavedModel(f"{output_folder(spark, output_dir, 'models')}/driver_pace")
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    scored = model.train_and_score(
        estimator,
        examples.where(~is_holdout()),
        examples.where(is_holdout()),
        default=0,
    )
    predicted_ratio = F.exp(clip(F.col("prediction"), TYPICAL_LOG_RATIO))
    forecasts = scored.select(
        *ENTRY, "pace_ratio", predicted_ratio.alias("predicted_ratio")
    )
    model.report_errors(forecasts, "pace_ratio", "predicted_ratio", baseline=F.lit(1.0))
    return forecasts


def build_forecast_examples(feed: TimingFeed) -> DataFrame:
    """Build one example per pace ratio, with prior driver and team form relative to the field average as features."""
    entrants = feed.laps.dropna(subset="driver").select(*ENTRY, "team").distinct()
    entrants = entrants.groupBy(*ENTRY).agg(F.min(normalise_name("team")).alias("team"))
    entries = entrants.join(
        feed.over_kept_laps(pace_ratios).select(*ENTRY, "pace_ratio"), ENTRY, "left"
    )
    entries = checkpoint(
        entries.withColumn("label", clip(F.log("pace_ratio"), TYPICAL_LOG_RATIO))
    )

    def with_form_features(df: DataFrame, groups: GroupOps) -> DataFrame:
        for name, keys in HISTORY_KEYS.items():
            df = _with_prior_form(df, groups, keys, f"{name}_form")
        return groups.totals(
            df,
            RACE,
            **{f"{name}_field": F.avg(f"{name}_form") for name in HISTORY_KEYS},
        )

    features = {
        name: F.col(f"{name}_form") - F.col(f"{name}_field") for name in HISTORY_KEYS
    }
    labelled = apply_by_group_size(entries, SERIES, with_form_features).dropna(
        subset="pace_ratio"
    )
    return select_features(labelled, features, *ENTRY, "pace_ratio", "label")


def _with_prior_form(
    entries: DataFrame, groups: GroupOps, keys: list[str], output_col: str
) -> DataFrame:
    """Add the group's mean label over earlier races, shrunk towards zero with a pseudo-count of one.

    Team-mates share a race, so they all use the value from before the group's first row in that race. Training rows
    use only training races, so that a holdout result cannot leak into its own forecast through the fitted weights.
    """
    order_by = ["year", "round", "driver"]
    labels_by_scope = {
        "all": F.col("label"),
        "training": F.when(~is_holdout(), F.col("label")),
    }
    counts = {
        f"{scope}_n": label.isNotNull().cast("int")
        for scope, label in labels_by_scope.items()
    }
    sums = {
        f"{scope}_sum": F.coalesce(label, F.lit(0.0))
        for scope, label in labels_by_scope.items()
    }
    entries = groups.running_sum(entries, keys, order_by, **counts, **sums)

    smoothed_means = [
        (F.col(f"{scope}_sum") / (F.col(f"{scope}_n") + 1)).alias(scope)
        for scope in labels_by_scope
    ]
    entries = groups.previous(
        entries, keys, order_by, before=F.struct("year", "round", *smoothed_means)
    )
    is_new_race = (F.col("before.year") != F.col("year")) | (
        F.col("before.round") != F.col("round")
    )
    entries = groups.running_max(
        entries, keys, order_by, going_in=F.when(is_new_race, F.col("before"))
    )
    prior_form = F.when(is_holdout(), F.col("going_in.all")).otherwise(
        F.col("going_in.training")
    )
    return entries.withColumn(output_col, F.coalesce(prior_form, F.lit(0.0))).drop(
        *counts, *sums, "before", "going_in"
    )


def driving_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster driver seasons into four profiles by speed, consistency and share of laps in clean air."""

    def compute_lap_ratios(kept_laps: DataFrame, groups: GroupOps) -> DataFrame:
        lap_time = F.col("lap_time_s")
        laps = groups.with_median(
            kept_laps.dropna(subset="driver").where(lap_time > 0),
            RACE,
            "race_pace_s",
            lap_time,
        )
        return laps.select(
            *DRIVER_SEASON,
            "is_clean_air",
            (lap_time / F.col("race_pace_s")).alias("ratio"),
        )

    season_stats = summarise_groups(
        read_timing_feed(spark, data_dir).over_kept_laps(compute_lap_ratios),
        DRIVER_SEASON,
        laps_n=F.count("*"),
        clean_share=F.count_if("is_clean_air") / F.count("*"),
        p25=quantile("ratio", 0.25),
        median_ratio=median("ratio"),
        p75=quantile("ratio", 0.75),
    )
    profiles = season_stats.where(F.col("laps_n") >= MIN_LAPS_FOR_PROFILE).withColumn(
        "spread", F.col("p75") - F.col("p25")
    )
    model_path = f"{output_folder(spark, output_dir, 'models')}/driving_profiles/model"
    return cluster_profiles(
        profiles.select(*DRIVER_SEASON, *PROFILE_FEATURES), model_path
    )


def cluster_profiles(profiles: DataFrame, model_path: str) -> DataFrame:
    """Add a `cluster` column using k-means on standardised features. The fitted pipeline is saved and reloaded."""
    profiles = checkpoint(profiles)
    all_identical = profiles.select(*PROFILE_FEATURES).distinct().limit(2).count() < 2
    stages = [
        VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="features", withMean=True),
        KMeans(
            k=NUM_PROFILE_CLUSTERS,
            predictionCol="cluster",
            maxIter=200,
            tol=1e-3,
            seed=1,
        ),
    ]
    model = (
        constant_model("cluster", "0")
        if all_identical
        else Pipeline(stages=stages).fit(profiles)
    )
    model.write().overwrite().save(model_path)
    return (
        PipelineModel.load(model_path)
        .transform(profiles)
        .select(*profiles.columns, "cluster")
    )
