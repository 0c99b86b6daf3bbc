"""Monitor the timing feed for delivery delays and outages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.keys import RACE, SERIES
from stintwise.sources.schemas import LAP_TYPES, ddl
from stintwise.streaming.arrivals import stream_race_updates
from stintwise.streaming.runtime import LiveTable, StreamTarget, replay_table
from stintwise.streaming.versions import RACE_VERSION, upsert_latest_versions

LATE_S, VERY_LATE_S = 60, 3600
BURST_GAP_S = 180
_DAY_KEYS = [*SERIES, "lap_date"]
_MICROSECONDS_PER_DAY = 86_400_000_000
_BURST_SCHEMA = (
    f"{ddl(LAP_TYPES, RACE)}, first_received_at timestamp, last_received_at timestamp, "
    "rows_n bigint, first_lap int, last_lap int"
)


def follow_feed_delay(laps: DataFrame, target: StreamTarget) -> LiveTable:
    """Count the laps that arrived late, very late or before their end time, per series and UTC day.

    The metrics are also stored per race, so that a day can be re-aggregated when one of its races is retracted.
    """
    lap_end_us = F.unix_micros("lap_end_at")
    delay_s = (F.unix_micros("received_at") - lap_end_us) / 1e6
    # Counting days since the epoch keeps the date in UTC regardless of the session time zone.
    utc_day = (
        lap_end_us - F.pmod(lap_end_us, F.lit(_MICROSECONDS_PER_DAY))
    ) / _MICROSECONDS_PER_DAY
    counts = {
        "rows_n": F.count("*"),
        "late_n": F.count_if(delay_s > LATE_S),
        "very_late_n": F.count_if(delay_s > VERY_LATE_S),
        "early_n": F.count_if(delay_s < 0),
    }
    race_day_metrics = (
        target.once(laps, "row_id")
        .groupBy(
            *RACE_VERSION, F.date_from_unix_date(utc_day.cast("int")).alias("lap_date")
        )
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(delay_s).alias("max_delay_s"),
        )
    )

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in counts)
        return df.groupBy(*_DAY_KEYS).agg(
            *sums, F.max("max_delay_s").alias("max_delay_s")
        )

    race_table = target.table(
        laps.sparkSession,
        "feed_delay_by_race",
        [*RACE, "lap_date"],
        race_day_metrics.schema,
    )
    daily_table = target.table(
        laps.sparkSession,
        "feed_delay",
        _DAY_KEYS,
        aggregate_by_day(race_table.read()).schema,
    )

    def upsert_metrics(updates: DataFrame, _: int) -> None:
        upsert_latest_versions(race_table, updates)
        days = (
            race_table.near(updates)
            .written_keys()
            .join(updates, RACE, "left_semi")
            .select(*_DAY_KEYS)
            .dropna()
            .distinct()
        )
        in_date_range = F.col("lap_date").between(
            *days.agg(F.min("lap_date"), F.max("lap_date")).first()
        )
        daily_table.replace(
            aggregate_by_day(
                race_table.read()
                .where(in_date_range)
                .join(days, _DAY_KEYS, "left_semi")
            ),
            removed=days,
        )

    return LiveTable(
        daily_table.read,
        [target.each_batch(race_day_metrics, "feed_delay", upsert_metrics)],
    )


def stream_delivery_bursts(laps: DataFrame, target: StreamTarget) -> LiveTable:
    """Sessionise each race's deliveries into bursts, split at gaps over `BURST_GAP_S`. A late row may merge two bursts.

    Rows are pre-aggregated into tumbling windows (slots) of that length, because one slot cannot span two bursts.
    """
    slot = F.floor(F.unix_seconds("received_at") / BURST_GAP_S).alias("slot")
    slots = (
        target.once(laps, "row_id")
        .groupBy(*RACE_VERSION, slot)
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.count("*").alias("rows_n"),
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
        )
    )
    return stream_race_updates(
        slots,
        target,
        "delivery_bursts",
        _BURST_SCHEMA,
        lambda batch: _merge_slots_into_bursts(batch.history),
        bulk=False,
    )


def stream_feed_delay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the timing laps as a stream and return daily delay metrics for each series."""
    return follow_feed_delay(
        *replay_table(spark, data_dir, "timing_laps", output_dir)
    ).finish()


def stream_delivery_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the timing laps as a stream and return each race's delivery bursts, whose gaps indicate feed outages."""
    return stream_delivery_bursts(
        *replay_table(spark, data_dir, "timing_laps", output_dir)
    ).finish()


def _merge_slots_into_bursts(slot_snapshots: DataFrame) -> DataFrame:
    """Merge slots into bursts. Each batch that updates a slot logs a cumulative snapshot, so the latest one is used."""
    bounds_aggs = [
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.min("first_lap").alias("first_lap"),
        F.max("last_lap").alias("last_lap"),
    ]
    slots = (
        slot_snapshots.dropna(subset="slot").repartition(*RACE).groupBy(*RACE, "slot")
    )
    slots = slots.agg(F.max("rows_n").alias("rows_n"), *bounds_aggs)
    race_window = Window.partitionBy(*RACE).orderBy("slot")
    gap_us = F.unix_micros("first_received_at") - F.unix_micros(
        F.lag("last_received_at").over(race_window)
    )
    return (
        slots.withColumn("after_silence", gap_us > BURST_GAP_S * 1_000_000)
        .withColumn("burst", F.count_if("after_silence").over(race_window))
        .groupBy(*RACE, "burst")
        .agg(F.sum("rows_n").alias("rows_n"), *bounds_aggs)
    )
