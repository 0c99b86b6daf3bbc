"""Streaming jobs for live timing: standings, gaps and rolling pace."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.functions.durations import ms_to_seconds
from stintwise.functions.laps import is_accurate, is_valid
from stintwise.keys import ENTRY, RACE, RACE_LAP
from stintwise.operators.gaps import CLEAN_GAP_MS
from stintwise.operators.groups import (
    apply_by_group_size,
    join_many_to_many,
    split_by_pair_count,
)
from stintwise.session import override_settings
from stintwise.streaming.arrivals import (
    MicroBatch,
    start_batch_query,
    infer_result_schema,
)
from stintwise.streaming.runtime import LiveTable, StreamTarget, replay_table
from stintwise.streaming.versions import (
    RACE_VERSION,
    replace_older_versions,
    with_version,
)

NEIGHBOURS_WITHIN_S = 600
PACE_WINDOW = "10 minutes"
PACE_WINDOW_STEP = "5 minutes"
_CAR_COLUMNS = ["row_id", "driver", "position", "time_ms", "lap_end_at"]
_TIMING_COLUMNS = ["row_id", *RACE, "lap_time_ms", "is_accurate", "pit_in_time_ms"]
_PACE_INPUT_COLUMNS = [
    *_TIMING_COLUMNS,
    "pit_out_time_ms",
    "track_status",
    "lap_end_at",
]
_STANDINGS_INPUT_COLUMNS = [
    *_TIMING_COLUMNS,
    "driver",
    "lap_number",
    "position",
    "time_ms",
    "stint",
]
# collect_set falls back to sort-based aggregation at 128 groups per task. In-lap sets are small, so raise the limit.
_HASH_AGGREGATE_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536"
}


def stream_standings(laps: DataFrame, target: StreamTarget) -> LiveTable:
    """Upsert each driver's latest lap, position, best lap and pit entries. Late laps never overwrite newer ones."""
    latest_lap = F.max(
        F.struct(
            F.col("lap_number").alias("last_lap"),
            "row_id",
            "position",
            "time_ms",
            "stint",
        )
    )
    best_lap_ms = F.min(
        F.when(is_accurate() & (F.col("lap_time_ms") > 0), F.col("lap_time_ms"))
    )
    in_laps = F.collect_set(
        F.when(F.col("pit_in_time_ms").isNotNull(), F.col("lap_number"))
    )
    standings = (
        with_version(laps)
        .groupBy(
            *RACE_VERSION,
            F.when(F.col("lap_number").isNotNull(), F.col("driver")).alias("driver"),
        )
        .agg(
            latest_lap.alias("latest"),
            best_lap_ms.alias("best_lap_ms"),
            in_laps.alias("in_laps"),
        )
        .select(
            *ENTRY,
            "version",
            "latest.*",
            "best_lap_ms",
            F.size("in_laps").cast("bigint").alias("pit_entries_n"),
        )
        .drop("row_id")
    )
    with override_settings(laps.sparkSession, _HASH_AGGREGATE_SETTINGS):
        return target.upsert(standings, "standings", ENTRY)


def stream_gaps(laps: DataFrame, target: StreamTarget) -> LiveTable:
    """Emit each car's gap to the car one position ahead once both laps have arrived, in either order."""
    cars = with_version(laps).select(*RACE_LAP, "version", *_CAR_COLUMNS)
    schema = infer_result_schema(
        cars, lambda df: _compute_gaps(_pairs_by_sort(df))
    ).add("batch_id", "long")
    table = target.table(
        laps.sparkSession, "gaps", [*RACE, "batch_id"], schema, bulk=True
    )

    def write_gaps(batch: MicroBatch) -> None:
        gaps = _new_gaps(batch.history).withColumn("batch_id", F.lit(batch.batch_id))
        replace_older_versions(table, gaps, batch.races)

    query = start_batch_query(cars, target, "gaps", write_gaps, "row_id")
    return LiveTable(lambda: table.read().drop("version", "batch_id"), [query])


def _new_gaps(cars: DataFrame) -> DataFrame:
    """Compute gaps for pairs of adjacent cars with at least one row in the latest micro-batch."""
    cars = cars.dropna(subset=[*RACE_LAP, "position", "time_ms", "lap_end_at"])
    regular_df, skewed_df = split_by_pair_count(cars, RACE_LAP)
    gaps = apply_by_group_size(
        regular_df, RACE, lambda df, _: _compute_gaps(_pairs_by_sort(df))
    )
    return (
        gaps
        if skewed_df is None
        else gaps.unionByName(_compute_gaps(_pairs_by_join(skewed_df)))
    )


def _pairs_by_sort(cars: DataFrame) -> DataFrame:
    """Find new pairs of adjacent cars using a window (one sort, no join). Intended for laps with few cars."""
    ahead_window = (
        Window.partitionBy(*RACE_LAP)
        .orderBy(F.col("position").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    car_struct = F.struct(
        *(F.col(name).alias(f"ahead_{name}") for name in (*_CAR_COLUMNS, "is_new"))
    )
    followers = cars.withColumn("ahead", F.collect_list(car_struct).over(ahead_window))
    return followers.select(*cars.columns, F.inline("ahead")).where(
        "is_new OR ahead_is_new"
    )


def _pairs_by_join(cars: DataFrame) -> DataFrame:
    """Find new pairs of adjacent cars using a self-join. Handles any number of cars per lap.

    New followers join to every car ahead and existing followers only to new ones, so no pair is emitted twice.
    """
    position = F.col("position").cast("bigint")
    is_new = F.col("is_new")
    is_new_key = F.explode(
        F.when(is_new, F.lit([True, False])).otherwise(F.lit([True]))
    ).alias("is_new")
    ahead_columns = (F.col(name).alias(f"ahead_{name}") for name in _CAR_COLUMNS)
    leaders = cars.select(
        *RACE_LAP, position.alias("place_ahead"), is_new_key, *ahead_columns
    )
    return join_many_to_many(
        cars.withColumn("place_ahead", position - 1),
        leaders,
        [*RACE_LAP, "place_ahead", "is_new"],
    )


def _compute_gaps(pairs: DataFrame) -> DataFrame:
    in_range = (
        F.abs(F.unix_micros("lap_end_at") - F.unix_micros("ahead_lap_end_at"))
        <= NEIGHBOURS_WITHIN_S * 1_000_000
    )
    gap_ms = F.col("time_ms") - F.col("ahead_time_ms")
    return pairs.where(in_range).select(
        "row_id",
        "ahead_row_id",
        *RACE_LAP,
        "driver",
        "ahead_driver",
        "position",
        gap_ms.alias("gap_ms"),
        (gap_ms > CLEAN_GAP_MS).alias("is_clean_air"),
        "version",
    )


def follow_rolling_pace(laps: DataFrame, target: StreamTarget) -> LiveTable:
    """Upsert each race's mean and best valid lap time over sliding windows on lap end time."""
    is_eligible = is_valid() & F.col("lap_end_at").isNotNull()
    # Spark drops rows with a null window timestamp, so give ineligible rows a shared placeholder.
    event_time = F.when(is_eligible, F.col("lap_end_at")).otherwise(
        F.timestamp_seconds(F.lit(0))
    )
    windowed_pace = (
        target.once(laps, "row_id")
        .groupBy(
            *RACE_VERSION,
            is_eligible.alias("counts"),
            F.window(event_time, PACE_WINDOW, PACE_WINDOW_STEP),
        )
        .agg(
            F.count("*").alias("laps_n"),
            (
                F.sum(F.when(is_eligible, F.col("lap_time_ms"))) / F.count("*") / 1000.0
            ).alias("mean_lap_s"),
            F.min(ms_to_seconds("lap_time_ms")).alias("best_lap_s"),
        )
        .withColumn("window_start", F.when(F.col("counts"), F.col("window.start")))
        .select(*RACE_VERSION, "window_start", "laps_n", "mean_lap_s", "best_lap_s")
    )
    return target.upsert(windowed_pace, "rolling_pace", [*RACE, "window_start"])


def stream_live_standings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the timing laps as a stream and return the standings."""
    return stream_standings(
        *replay_table(
            spark, data_dir, "timing_laps", output_dir, _STANDINGS_INPUT_COLUMNS
        )
    ).finish()


def stream_live_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the timing laps as a stream and return the gaps between cars in adjacent positions."""
    return stream_gaps(
        *replay_table(spark, data_dir, "timing_laps", output_dir)
    ).finish()


def stream_rolling_pace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the timing laps as a stream and return each race's pace over sliding ten-minute windows."""
    return follow_rolling_pace(
        *replay_table(spark, data_dir, "timing_laps", output_dir, _PACE_INPUT_COLUMNS)
    ).finish()
