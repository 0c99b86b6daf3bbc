"""Identify the laps that are representative of a driver's pace.

The order of the steps affects the result: gaps are computed over all laps, the stint index counts only valid
laps, and outliers are detected only among the laps that remain after trimming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.durations import ms_to_seconds
from stintwise.functions.laps import is_outlier, is_valid, lacks_stint_key
from stintwise.keys import RACE
from stintwise.operators.gaps import with_gap_ahead
from stintwise.operators.groups import GroupOps, Keys
from stintwise.options import CleanAirOptions

# A lap is compared with the valid laps of its stint, or of the whole race if that was exported without stints.
POOL_KEYS = [*RACE, "pool_driver", "pool_stint", "is_valid"]


def flag_valid(laps: DataFrame) -> DataFrame:
    """Add `lap_time_s` and `is_valid`. Apply this first so the validity input columns can be pruned before sorting."""
    return laps.withColumns(
        {"lap_time_s": ms_to_seconds("lap_time_ms"), "is_valid": is_valid()}
    )


def flag_failed_races(laps: DataFrame, groups: GroupOps) -> DataFrame:
    """Add `race_fails`, which is true if the race has stint data but a valid lap is missing its stint key."""
    return groups.totals(
        laps,
        RACE,
        race_fails=F.bool_or(
            F.col("has_stint") & F.col("is_valid") & lacks_stint_key()
        ),
    )


def index_stint_laps(laps: DataFrame, groups: GroupOps) -> DataFrame:
    """Add `race_fails` and `stint_lap_idx`, the 1-based index of each valid lap within its stint."""
    has_stint = F.col("has_stint")
    keyed = laps.withColumns(
        {f"pool_{name}": F.when(has_stint, F.col(name)) for name in ("driver", "stint")}
    )
    numbered = groups.numbered(
        flag_failed_races(keyed, groups),
        POOL_KEYS,
        ["lap_number", "row_id"],
        "stint_lap_idx",
    )
    index = F.when(has_stint & F.col("is_valid"), F.col("stint_lap_idx").cast("int"))
    return numbered.withColumn("stint_lap_idx", index)


def flag_trimmed(
    indexed: DataFrame,
    groups: GroupOps,
    trim_first: Column | bool,
    trim_last: Column | bool,
) -> DataFrame:
    """Add `is_trimmed` for the first valid lap of each stint, the last one, or both."""
    index = F.col("stint_lap_idx")
    is_trimmed = (index == 1) & trim_first
    if trim_last is not False:
        indexed = groups.totals(indexed, POOL_KEYS, last_index=F.max(index))
        is_trimmed |= (index == F.col("last_index")) & trim_last
    return indexed.withColumn("is_trimmed", is_trimmed.eqNullSafe(True)).drop(
        "last_index"
    )


def flag_outliers(
    laps: DataFrame, groups: GroupOps, keys: Keys, lap_time: Column
) -> DataFrame:
    """Add the per-group `median_s` and `mad_s` of `lap_time`, and `is_outlier`. Null times are ignored."""
    laps = groups.with_median(laps, keys, "median_s", lap_time)
    laps = groups.with_median(laps, keys, "mad_s", F.abs(lap_time - F.col("median_s")))
    return laps.withColumn(
        "is_outlier", is_outlier(lap_time, F.col("median_s"), F.col("mad_s"))
    )


def flag_stint_outliers(
    trimmed: DataFrame, groups: GroupOps, variant_keys: Keys = ()
) -> DataFrame:
    """Add `is_outlier` and `is_kept`. `variant_keys` are extra grouping keys that distinguish copies of a stint."""
    is_candidate = F.col("is_valid") & ~F.col("race_fails") & ~F.col("is_trimmed")
    flagged = flag_outliers(
        trimmed,
        groups,
        [*POOL_KEYS, *variant_keys],
        F.when(is_candidate, F.col("lap_time_s")),
    )
    return flagged.withColumn("is_kept", is_candidate & ~F.col("is_outlier"))


def add_cleaning_flags(
    laps: DataFrame, groups: GroupOps, options: CleanAirOptions = CleanAirOptions()
) -> DataFrame:
    """Add the flags for all cleaning steps without dropping any laps."""
    indexed = index_stint_laps(laps, groups)
    trimmed = flag_trimmed(
        indexed, groups, options.drop_first_lap_in_stint, options.drop_last_lap_in_stint
    )
    return flag_stint_outliers(trimmed, groups)


def filter_representative_laps(
    laps: DataFrame, groups: GroupOps, options: CleanAirOptions = CleanAirOptions()
) -> DataFrame:
    """Return the laps that pass every cleaning step, with their gap, stint index and clean-air flag."""
    valid_laps = with_gap_ahead(laps, groups, options.clean_gap_s).where("is_valid")
    return add_cleaning_flags(valid_laps, groups, options).where("is_kept")
