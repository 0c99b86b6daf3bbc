"""Rate drivers across a series, adjusting for opponent strength and team performance.

Spark aggregates the laps into a small model per series. Each series is split into blocks that fit in a single task.
Fitting the blocks gives an initial estimate, which `descent.minimise` refines to the required tolerance. For a series
with a single block, the initial estimate has already converged.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.keys import CAREER, DRIVER_SEASON, ENTRY, RACE, SERIES
from stintwise.models.descent import minimise
from stintwise.models.resident import StaticJoinSide
from stintwise.models.series_solvers import fit_effects, fit_strengths
from stintwise.operators.groups import GroupOps, max_group_rows
from stintwise.operators.joins import materialize_lookup
from stintwise.operators.pace import clean_air_statistics, driver_paces, team_entries
from stintwise.options import CleanAirOptions
from stintwise.sources.tables import read_timing_feed
from stintwise.workspace import ScratchTable

EFFECT = [*SERIES, "effect"]
# Weights of an entry and of each of its games against the group row limit. At the default limit a task gets at most
# 2 million entries and 8 million games, which need about 600 MB if every driver pair is distinct.
ENTRY_WEIGHT, GAME_WEIGHT = 1 / 4, 1 / 32
STRENGTH_BAND_WIDTH = 1 / 256


def driver_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bradley-Terry strengths. Each driver pair in a race is one game, won by the faster clean pace."""
    return estimate_strengths(
        read_timing_feed(spark, data_dir).over_kept_laps(race_scores)
    )


def race_scores(kept: DataFrame, groups: GroupOps) -> DataFrame:
    """Compute `games_n` and `wins` per driver and race from the mid-rank, without enumerating driver pairs."""
    paces = driver_paces(kept, groups).withColumn("pace_s", F.round("pace_s", 6))
    paces = groups.numbered(paces, RACE, ["pace_s", "driver"], "number")
    paces = groups.totals(paces, [*RACE, "pace_s"], mid_rank=F.avg("number"))
    field_n = F.col("field_n")
    return groups.totals(paces, RACE, field_n=F.count("*")).select(
        *ENTRY,
        (field_n - 1).alias("games_n"),
        (field_n - F.col("mid_rank")).alias("wins"),
    )


def estimate_strengths(scores: DataFrame) -> DataFrame:
    """Fit maximum-likelihood strengths, regularised by one win and one loss each against an anchor of strength 1."""
    scores = ScratchTable(scores.sparkSession).save(scores)
    weight = ENTRY_WEIGHT + GAME_WEIGHT * F.col("games_n")
    # Races too large for a block are excluded from the initial estimate but fully included in the final fit.
    eligible_scores = scores.where(
        weight * (F.col("games_n") + 1) <= max_group_rows(scores)
    )
    initial = _initial_estimate(
        scores.select(*CAREER),
        _assign_blocks(eligible_scores, RACE, weight),
        fit_strengths,
    )
    fields_fit = scores.where(F.col("games_n") >= max_group_rows(scores)).isEmpty()
    fitted = minimise(
        scores, initial, partial(game_derivatives, fields_fit=fields_fit), 1e-8
    )
    driver_totals = scores.groupBy(*CAREER).agg(
        F.sum("games_n").alias("games_n"), F.sum("wins").alias("wins")
    )
    return driver_totals.join(
        fitted.select(*CAREER, F.exp("value").alias("strength")), CAREER
    )


def game_derivatives(
    scores: DataFrame | StaticJoinSide,
    log_strengths: DataFrame,
    fields_fit: bool = False,
) -> DataFrame:
    """Compute each driver's `gradient` (expected minus actual wins) and `curvature` (variance of wins).

    Opponents of similar strength are binned into bands, each summarised by its count, mean and variance. This adds
    an error of about 1e-10 wins per game and bounds the work per car regardless of field size.
    If every race is known to fit in a task, set `fields_fit` to get the same result with one shuffle of the entries.
    """
    log_strength = F.col("value")
    rivals_n = F.col("rivals_n")
    entries = scores.join(log_strengths, CAREER).withColumn(
        "own_band", F.floor(log_strength / STRENGTH_BAND_WIDTH)
    )
    win_prob = 1 / (1 + F.exp(F.col("rival") - log_strength))
    anchor_win_prob = 1 / (1 + F.exp(-log_strength))
    variance = win_prob * (1 - win_prob)
    expected = win_prob + variance * (1 - 2 * win_prob) * F.col("rival_variance") / 2

    # Each entry joins its own band once. That band includes the entry itself, so subtract the 50/50 self-comparison.
    is_own_band = (F.col("band") == F.col("own_band")).cast("int")
    gradient = (
        F.sum(rivals_n * expected - is_own_band * (F.col("wins") + 0.5))
        + 2 * anchor_win_prob
        - 1
    )
    curvature = F.sum(
        rivals_n * variance - is_own_band * 0.25
    ) + 2 * anchor_win_prob / (1 + F.exp(log_strength))
    by_driver = _join_strength_bands(entries, fields_fit).groupBy(*CAREER, "value")
    return by_driver.agg(gradient.alias("gradient"), curvature.alias("curvature")).drop(
        "value"
    )


def _join_strength_bands(entries: DataFrame, fields_fit: bool) -> DataFrame:
    """Join each entry to every strength band in its race."""
    stats = (
        F.count("*").alias("rivals_n"),
        F.avg("value").alias("rival"),
        F.var_pop("value").alias("rival_variance"),
    )
    band = F.col("own_band").alias("band")
    if not fields_fit:
        return entries.join(entries.groupBy(*RACE, band).agg(*stats), RACE)
    members = F.collect_list(F.struct("driver", "value", "wins")).alias("members")
    race_bands = (
        F.collect_list(F.struct(band, *stats))
        .over(Window.partitionBy(*RACE))
        .alias("field")
    )
    bands = (
        entries.repartition(*RACE).groupBy(*RACE, "own_band").agg(members, race_bands)
    )
    return bands.select("*", F.inline("members")).select("*", F.inline("field"))


def driver_team_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose clean-air pace into a driver factor and a team-season factor. A factor below 1 is faster."""

    def compute_log_paces(kept: DataFrame, groups: GroupOps) -> DataFrame:
        entries = team_entries(
            clean_air_statistics(kept, groups, CleanAirOptions.clean_gap_s)
        )
        entries = groups.totals(
            entries.where(F.col("pace_s") > 0), RACE, race_mean=F.avg(F.log("pace_s"))
        )
        return entries.withColumn("log_pace", F.log("pace_s") - F.col("race_mean"))

    return estimate_effects(
        read_timing_feed(spark, data_dir).over_kept_laps(compute_log_paces)
    )


def estimate_effects(observations: DataFrame) -> DataFrame:
    """Fit `log_pace` as a driver effect plus a team effect, with a unit ridge penalty on every effect."""
    pairings = ScratchTable(observations.sparkSession).save(
        observations.groupBy(*DRIVER_SEASON, "team")
        .agg(F.count("*").alias("races_n"), F.sum("log_pace").alias("total"))
        .withColumn("driver_effect", F.concat_ws(":", F.lit("driver"), "driver"))
        .withColumn("team_effect", F.concat_ws(":", "year", "team"))
    )
    effect_keys = pairings.select(
        *SERIES, F.explode(F.array("driver_effect", "team_effect")).alias("effect")
    )
    initial = _initial_estimate(
        effect_keys,
        _assign_blocks(pairings, [*DRIVER_SEASON, "team"], F.lit(1)),
        fit_effects,
    )
    fitted = minimise(
        pairings,
        initial,
        _error_derivatives,
        1e-9,
        joined_on=[*SERIES, "driver_effect"],
    )
    return _with_effect_values(pairings, fitted).select(
        *DRIVER_SEASON,
        "team",
        "races_n",
        F.exp("driver_value").alias("driver_factor"),
        F.exp("team_value").alias("team_factor"),
    )


def _assign_blocks(
    df: DataFrame, hash_keys: Sequence[str], weight: Column
) -> DataFrame:
    """Add `block` by hash-partitioning each series on `hash_keys` into the fewest blocks the group row limit allows."""
    block_counts = df.groupBy(*SERIES).agg(
        F.ceil(F.sum(weight) / max_group_rows(df)).alias("blocks_n")
    )
    return df.join(materialize_lookup(block_counts), SERIES).withColumn(
        "block", F.pmod(F.xxhash64(*hash_keys), "blocks_n")
    )


def _initial_estimate(
    parameters: DataFrame, blocks: DataFrame, fit: Callable
) -> DataFrame:
    """Fit each block and average each parameter's `value` over the blocks that contain it, defaulting to zero."""
    schema = f"series_id bigint, {parameters.columns[-1]} string, value double"
    block_estimates = blocks.groupBy(*SERIES, "block").applyInPandas(fit, schema)
    by_parameter = block_estimates.unionByName(
        parameters, allowMissingColumns=True
    ).groupBy(*parameters.columns)
    return by_parameter.agg(F.coalesce(F.avg("value"), F.lit(0.0)).alias("value"))


def _with_effect_values(
    pairings: DataFrame | StaticJoinSide, values: DataFrame
) -> DataFrame:
    for effect_type in ("driver", "team"):
        renamed = values.withColumnsRenamed(
            {"effect": f"{effect_type}_effect", "value": f"{effect_type}_value"}
        )
        pairings = pairings.join(renamed, [*SERIES, f"{effect_type}_effect"])
    return pairings


def _error_derivatives(
    pairings: DataFrame | StaticJoinSide, values: DataFrame
) -> DataFrame:
    residual = F.col("races_n") * (F.col("driver_value") + F.col("team_value")) - F.col(
        "total"
    )
    stacked_effects = F.stack(
        F.lit(2), "driver_effect", "driver_value", "team_effect", "team_value"
    )
    return (
        _with_effect_values(pairings, values)
        .select(
            *SERIES,
            "races_n",
            residual.alias("excess"),
            stacked_effects.alias("effect", "value"),
        )
        .groupBy(*EFFECT)
        .agg(
            (F.sum("excess") + F.max("value")).alias("gradient"),
            (F.sum("races_n") + 1.0).alias("curvature"),
        )
    )
