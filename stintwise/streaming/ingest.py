"""Maintain the current version of every lap as redeliveries and corrections arrive in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.keys import LAP, RACE
from stintwise.operators.corrections import lap_key_fault, get_invalid_corrections
from stintwise.operators.groups import apply_by_group_size
from stintwise.plans.archive import LapArchive
from stintwise.sources.tables import read_table
from stintwise.streaming.arrivals import (
    MicroBatch,
    Quarantine,
    start_batch_query,
    infer_result_schema,
)
from stintwise.streaming.runtime import LiveTable, StreamTarget, replay_table
from stintwise.streaming.versions import replace_older_versions, with_version


def stream_current_laps(laps: DataFrame, target: StreamTarget) -> LiveTable:
    """Keep each lap's latest delivery and count its deliveries. Rows without a valid lap key are quarantined."""
    delivery_columns = ["received_at", "row_id", "lap_time_ms", "time_ms", "position"]
    validated_laps = with_version(laps).select(
        *LAP, "version", *delivery_columns, lap_key_fault().alias("fault")
    )

    def deduplicate_updated_laps(history: DataFrame) -> DataFrame:
        deliveries = history.where(F.col("fault").isNull()).groupBy(*LAP, "version")
        return (
            deliveries.agg(
                F.max(F.struct(*delivery_columns)).alias("latest"),
                F.count("*").alias("deliveries_n"),
                F.min("received_at").alias("first_received_at"),
                F.bool_or("is_new").alias("is_new"),
            )
            .where("is_new")
            .select(*LAP, "latest.*", "deliveries_n", "first_received_at", "version")
            .drop("received_at")
        )

    table = target.table(
        laps.sparkSession,
        "current_laps",
        LAP,
        infer_result_schema(validated_laps, deduplicate_updated_laps),
        bulk=True,
    )
    quarantine = Quarantine(
        validated_laps,
        target,
        "quarantined_laps",
        lambda df: df.dropna(subset=["row_id", "fault"]),
    )

    def upsert_laps(batch: MicroBatch) -> None:
        quarantine.take(batch)
        replace_older_versions(
            table,
            apply_by_group_size(
                batch.history, RACE, lambda df, _: deduplicate_updated_laps(df)
            ),
            batch.races,
        )

    query = start_batch_query(
        validated_laps, target, "current_laps", upsert_laps, "row_id"
    )
    return LiveTable(lambda: table.read().drop("version"), [query], quarantine.read)


def follow_lap_corrections(
    corrections: DataFrame, target: StreamTarget, laps: DataFrame
) -> LiveTable:
    """Merge corrections into the archive of `laps` as they arrive. Invalid corrections are quarantined.

    An older correction that arrives late is ignored. A lap whose corrections are retracted reverts to its original values.
    """
    archive = LapArchive(laps.sparkSession, target.output_dir)
    archive.set_laps(laps)

    def select_invalid(df: DataFrame) -> DataFrame:
        return get_invalid_corrections(df.dropna(subset="correction_id"))

    quarantine = Quarantine(
        corrections, target, "quarantined_live_corrections", select_invalid
    )

    def merge_corrections(batch: MicroBatch) -> None:
        quarantine.take(batch)
        archive.set_corrections(batch.history, laps, batch.races)

    query = start_batch_query(
        corrections, target, "lap_corrections", merge_corrections, "correction_id"
    )
    return LiveTable(archive.read, [query], quarantine.read)


def stream_lap_dedupe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the timing laps as a stream and return the latest record for each lap."""
    return stream_current_laps(
        *replay_table(spark, data_dir, "timing_laps", output_dir)
    ).finish()


def stream_lap_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the corrections as a stream into the lap archive. The result matches the batch merge's output."""
    corrections, target = replay_table(spark, data_dir, "lap_corrections", output_dir)
    return follow_lap_corrections(
        corrections, target, read_table(spark, data_dir, "timing_laps")
    ).finish()
