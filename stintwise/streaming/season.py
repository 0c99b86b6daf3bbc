"""Incrementally update the season results table from both feeds."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.keys import RACE, RACE_FEED
from stintwise.operators.joins import materialize_keys
from stintwise.options import PACE_ONLY_FEED, TIMING_FEED
from stintwise.plans.pages import PAGE_KEYS
from stintwise.plans.season import SeasonRun
from stintwise.sources.schemas import LAP_COLUMNS, RESULT_TYPES, TABLE_SCHEMAS, ddl
from stintwise.streaming.arrivals import MicroBatchLog
from stintwise.streaming.runtime import LiveTable, StreamTarget
from stintwise.streaming.versions import with_version
from stintwise.workspace import ScratchTable, checkpoint

_DOWNLOAD_ORDER_COLUMNS = ["fetched_at", "page_id"]


def stream_season_results(
    laps: DataFrame, pages: DataFrame, target: StreamTarget, run: SeasonRun
) -> LiveTable:
    """Incrementally update the driver and error rows of `run`, using these streams as its lap and page inputs.

    Only the highest version of each race and the latest download of each page are used, even if invalid. Duplicate
    deliveries are ignored. Each micro-batch atomically replaces the rows of the affected races and feeds. Restarting
    with different options, schedules or export metadata first reconciles all stored rows with them. This is possible
    because input is also retained for races that are not selected.
    """
    laps = with_version(laps).select("row_id", *LAP_COLUMNS, "version")
    pages = pages.select("page_id", *PAGE_KEYS, "fetched_at", "body")
    season = _LiveSeason(laps, target, run)
    season.align()

    # Union both feeds into one query so that the results table has a single writer.
    combined_df = laps.withColumn("dataset", F.lit(TIMING_FEED)).unionByName(
        pages.withColumn("dataset", F.lit(PACE_ONLY_FEED)), allowMissingColumns=True
    )
    return LiveTable(
        season.results.read,
        [target.each_batch(combined_df, "season_results", season.take)],
    )


class _LiveSeason:
    def __init__(self, laps: DataFrame, target: StreamTarget, run: SeasonRun) -> None:
        spark = run.spark
        self.results = target.table(
            spark, "season_results", RACE_FEED, ddl(RESULT_TYPES)
        )
        self._laps = MicroBatchLog(laps, target, "season_laps", "row_id")
        self._lap_columns = laps.columns
        self._pages = target.table(
            spark,
            "arrivals/season_pages",
            PAGE_KEYS,
            TABLE_SCHEMAS["lap_pages"],
            bulk=True,
        )
        # Micro-batches handle changes to laps and pages, so the fingerprints cover only the remaining inputs.
        empty_tables = {
            name: spark.read.schema(TABLE_SCHEMAS[name]).parquet()
            for name in ("timing_laps", "lap_pages")
        }
        self._run = replace(run, tables={**run.tables, **empty_tables})
        self._work = checkpoint(self._run.stamped_work())
        self._due = ScratchTable(spark)

    def align(self) -> None:
        """Delete work units that are no longer selected, and compute those that are new or have a new fingerprint."""
        if self.results.exists():
            self.results.remove(
                self.results.written_keys().join(self._work, RACE_FEED, "left_anti")
            )
        self._recompute(self.results.outdated(self._work))

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        laps, pages = (
            batch_df.where(F.col("dataset") == dataset)
            for dataset in (TIMING_FEED, PACE_ONLY_FEED)
        )
        if not laps.isEmpty():
            self._laps.append(laps.select(*self._lap_columns), batch_id)
        if not pages.isEmpty():
            latest = F.max_by(
                F.struct(*_DOWNLOAD_ORDER_COLUMNS, "body"),
                F.struct(*_DOWNLOAD_ORDER_COLUMNS),
            ).alias("last")
            latest_pages = (
                pages.groupBy(*PAGE_KEYS).agg(latest).select(*PAGE_KEYS, "last.*")
            )
            self._pages.replace(
                self._pages.near(pages).newer(latest_pages, *_DOWNLOAD_ORDER_COLUMNS)
            )
        self._recompute(
            self._work.join(
                batch_df.select(*RACE_FEED).distinct(), RACE_FEED, "left_semi"
            )
        )

    def _recompute(self, pending: DataFrame) -> None:
        pending = self._due.save(pending)
        if pending.isEmpty():
            return
        timing_races, pace_races = (
            pending.where(F.col("dataset") == dataset)
            for dataset in (TIMING_FEED, PACE_ONLY_FEED)
        )
        pace_races, _ = materialize_keys(pace_races.select(*RACE))
        inputs = {
            "timing_laps": self._laps.history(timing_races).dropna(subset="row_id"),
            "lap_pages": self._pages.near(pace_races)
            .read()
            .join(pace_races, RACE, "left_semi"),
        }
        self.results.replace(
            replace(self._run, tables={**self._run.tables, **inputs}).results(pending),
            pending,
        )
