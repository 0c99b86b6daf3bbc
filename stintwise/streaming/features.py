"""Streaming pace features. Exact medians cannot be updated incrementally, so affected races are recomputed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.keys import RACE
from stintwise.operators.conform import with_absent_columns
from stintwise.operators.groups import GroupOps, apply_by_group_size
from stintwise.operators.pace import pace_only_outcomes
from stintwise.operators.results import BAD_PAGE, is_reportable
from stintwise.operators.timing_feed import TimingFeed
from stintwise.options import PACE_ONLY_FEED, TIMING_FEED, CleanAirOptions
from stintwise.sources.json_feed import (
    MAX_TIMINGS_PER_PAGE,
    validate_lap_pages,
    explode_page_timings,
)
from stintwise.sources.schemas import DATASET_COLUMNS, LAP_COLUMNS, RESULT_TYPES, ddl
from stintwise.sources.tables import read_table
from stintwise.streaming.arrivals import (
    MicroBatch,
    MicroBatchLog,
    Quarantine,
    start_batch_query,
    stream_race_updates,
)
from stintwise.streaming.runtime import LiveTable, StreamTarget, replay_table
from stintwise.streaming.versions import RACE_VERSION, with_version
from stintwise.workspace import checkpoint


def follow_clean_air_features(
    laps: DataFrame,
    target: StreamTarget,
    exports: DataFrame,
    options: CleanAirOptions = CleanAirOptions(),
) -> LiveTable:
    """Keep the clean-air features up to date. A late lap may change its neighbours' gaps or fail its whole race.

    Restarting with different options or export metadata first recomputes the affected stored races.
    """
    name = "clean_air_features"
    laps = with_version(laps).select("row_id", *LAP_COLUMNS, "version")
    schema = _schema(TIMING_FEED, without=("event", "dataset", "error"))
    table = target.table(laps.sparkSession, name, RACE, schema)

    def fingerprint_races(races: DataFrame) -> DataFrame:
        fingerprint = F.xxhash64("absent_columns", F.lit(repr(options)))
        return with_absent_columns(races, exports).select(
            *RACE, fingerprint.alias("stamp")
        )

    def recompute(history: DataFrame, races: DataFrame) -> None:
        table.replace(
            TimingFeed(history.dropna(subset="row_id"), exports).features(options),
            fingerprint_races(races),
        )

    if (
        table.exists()
        and not (
            stale_races := checkpoint(
                table.outdated(fingerprint_races(table.written_keys()))
            )
        ).isEmpty()
    ):
        recompute(MicroBatchLog(laps, target, name).history(stale_races), stale_races)
    query = start_batch_query(
        laps,
        target,
        name,
        lambda batch: recompute(batch.history, batch.races),
        "row_id",
    )
    return LiveTable(table.read, [query])


def follow_pace_only_features(pages: DataFrame, target: StreamTarget) -> LiveTable:
    """Keep pace-only features up to date. An invalid page is quarantined and fails its race until the next version."""
    validated_pages = validate_lap_pages(with_version(pages)).select(
        "page_id", *RACE_VERSION, "fault", "laps"
    )
    quarantine = Quarantine(
        validated_pages,
        target,
        "quarantined_pages",
        lambda df: df.drop("laps").dropna(),
    )

    def aggregate_pace(validated_pages: DataFrame, groups: GroupOps) -> DataFrame:
        return pace_only_outcomes(
            explode_page_timings(validated_pages), groups, BAD_PAGE
        ).where(is_reportable())

    def process_batch(batch: MicroBatch) -> DataFrame:
        quarantine.take(batch)
        return apply_by_group_size(
            batch.history.dropna(subset="page_id"),
            RACE,
            aggregate_pace,
            MAX_TIMINGS_PER_PAGE,
        )

    schema = _schema(PACE_ONLY_FEED, without=("event", "dataset"))
    features = stream_race_updates(
        validated_pages, target, "pace_only_features", schema, process_batch, "page_id"
    )
    return replace(features, quarantined=quarantine.read)


def stream_clean_air_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the timing laps as a stream and return the clean-air features, which match the batch job's output."""
    laps, target = replay_table(spark, data_dir, "timing_laps", output_dir)
    return follow_clean_air_features(
        laps, target, read_table(spark, data_dir, "lap_exports")
    ).finish()


def stream_pace_only_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the JSON pages as a stream and return the pace-only features and error rows."""
    return follow_pace_only_features(
        *replay_table(spark, data_dir, "lap_pages", output_dir)
    ).finish()


def _schema(dataset: str, without: tuple[str, ...]) -> str:
    return ddl(
        RESULT_TYPES, [name for name in DATASET_COLUMNS[dataset] if name not in without]
    )
