"""Season pipeline: read schedules and both lap feeds, store the results, and export them as CSV.

A work unit is one race on one feed. Each unit is processed independently and produces driver rows, a single error
row, or no rows if every lap was filtered out. Its rows are committed with a checksum (`stamp`) of their input and
options, so later runs can detect stale results.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import islice
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.keys import RACE, RACE_FEED
from stintwise.operators.calendar import (
    resolve_schedules,
    filter_race_events,
    require_schedules,
    select_races,
    to_calendar,
)
from stintwise.operators.groups import GroupLayout
from stintwise.operators.results import (
    BAD_FILE,
    BAD_KEY,
    BAD_PAGE,
    to_result_schema,
    attach_calendar,
    is_reportable,
    union_all,
)
from stintwise.operators.stamps import compute_key_checksums
from stintwise.operators.timing_feed import TimingFeed, make_race_filter
from stintwise.options import (
    PACE_ONLY_FEED,
    TIMING_FEED,
    CleanAirOptions,
    SeasonOptions,
    parse_rounds,
)
from stintwise.plans.features import compute_page_outcomes
from stintwise.plans.schedules import Seasons
from stintwise.sinks.csv_export import (
    export_comparison,
    export_seasons,
    sort_for_export,
    read_season_exports,
)
from stintwise.sinks.keyed_table import KeyedTable
from stintwise.sinks.tables import save_table
from stintwise.sources.json_feed import validate_lap_pages
from stintwise.sources.schemas import DATASET_COLUMNS, RESULT_TYPES, ddl
from stintwise.sources.tables import imported_table, read_table, unreadable_races
from stintwise.workspace import checkpoint, output_folder, temporary_folder

RACES_PER_SAVE = 100_000
_LAP_TABLES = {TIMING_FEED: "timing_laps", PACE_ONLY_FEED: "lap_pages"}
_INPUT_TABLES = {
    TIMING_FEED: ("timing_laps", "lap_exports"),
    PACE_ONLY_FEED: ("lap_pages",),
}


@dataclass(frozen=True)
class SeasonRun:
    """Computes and stores results for the races that `options` selects from the tables in `data_dir`.

    Each feed is saved in batches of about `races_per_save` races. `tables` overrides input tables by name.
    """

    spark: SparkSession
    data_dir: str
    options: SeasonOptions = SeasonOptions()
    required_seasons: Seasons = ()
    races_per_save: int = RACES_PER_SAVE
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return (
            self.tables[name]
            if name in self.tables
            else read_table(self.spark, self.data_dir, name)
        )

    def chosen_rows(self, name: str) -> DataFrame:
        return select_races(self.table(name), self.options)

    @cached_property
    def calendar(self) -> DataFrame:
        """All scheduled races, including those not selected by `options`."""
        schedules = resolve_schedules(
            self.table("fresh_schedules"), self.table("saved_schedules")
        )
        require_schedules(schedules, self.required_seasons)
        return to_calendar(filter_race_events(schedules))

    @cached_property
    def work(self) -> DataFrame:
        """The work units: one row per selected calendar entry and feed."""
        return checkpoint(self._work())

    def stamped_work(self) -> DataFrame:
        """Return the work units with a `stamp` checksum of each unit's input, event names and options."""
        event_hash = F.bit_xor(F.xxhash64("event")).over(Window.partitionBy(*RACE_FEED))
        clean_air_config = F.when(
            F.col("dataset") == TIMING_FEED, repr(self.options.clean_air)
        )
        work_units = self._work().join(self._inputs, RACE_FEED, "left").drop("rows_n")
        return work_units.withColumn(
            "stamp", F.xxhash64(event_hash, "stamp", clean_air_config)
        )

    def results(self, work_units: DataFrame | None = None) -> DataFrame:
        """Compute driver rows and error rows for `work_units`, defaulting to the whole run."""
        work_units = self.work if work_units is None else work_units
        return union_all(
            self._feed_results(
                work_units,
                dataset,
                self.chosen_rows(_LAP_TABLES[dataset]),
                self._layout(dataset),
            )
            for dataset in self.options.datasets
        )

    def faults(self) -> DataFrame:
        """Return the work units that would fail, with the count of invalid laps or pages and the ID of the first."""

        def find_failed_units(dataset: str) -> DataFrame:
            faults = (
                self._timing_faults() if dataset == TIMING_FEED else self._page_faults()
            )
            return attach_calendar(
                faults, _get_dataset_calendar(self.work, dataset), dataset
            ).dropna(subset="error")

        return union_all(map(find_failed_units, self.options.datasets)).fillna(
            {"faults_n": 0}
        )

    def save(
        self, table: KeyedTable, resume: bool = False, max_saves: int | None = None
    ) -> None:
        """Compute the results and commit them to `table` in batches, so progress survives an interruption.

        Args:
            table: The results table, as returned by `results_table`.
            resume: Skip work units already stored in `table` with the same input and options.
            max_saves: Stop after this many batches, to fit a long run into a time slot.
        """
        pending = table.outdated(self.stamped_work()) if resume else self.stamped_work()
        list(islice(self.save_in_parts(table, checkpoint(pending)), max_saves))

    def save_in_parts(
        self, table: KeyedTable, pending: DataFrame
    ) -> Iterator[DataFrame]:
        """Process the `pending` rows of `stamped_work` in batches, yielding each batch once it is committed.

        Each feed's input is scanned only once, regardless of the number of batches. A keyed table is read a few buckets
        at a time, and a plain table is first staged to a temporary directory partitioned by batch.
        """
        attempt = 1 + (
            (table.read().agg(F.max("attempt")).first()[0] or 0)
            if table.exists()
            else 0
        )
        counts = pending.groupBy("dataset", "year").count().collect()
        max_race_rows = dict(self._inputs.groupBy("dataset").max("rows_n").collect())
        for dataset in self.options.datasets:
            keyed_table = self._stored(_LAP_TABLES[dataset])
            work_units = pending.where(F.col("dataset") == dataset)
            races_per_year = {
                year: num_races for feed, year, num_races in counts if feed == dataset
            }
            num_batches, batch_expr = self._parts(
                races_per_year,
                keyed_table.bucket() if keyed_table else F.xxhash64(*RACE),
            )
            layout = self._layout(dataset) if num_batches == 1 else GroupLayout()
            layout = (
                layout
                if layout.unless
                else GroupLayout(max_race_rows.get(dataset, 0), layout.together)
            )
            rows = self.chosen_rows(_LAP_TABLES[dataset]).withColumn("part", batch_expr)
            with temporary_folder(self.spark) as staging_dir:
                if num_batches > 1 and not keyed_table:
                    pending_rows = rows.join(work_units, RACE, "left_semi").hint(
                        "rebalance", "part"
                    )
                    rows = save_table(
                        pending_rows, staging_dir, dataset, partition_by=["part"]
                    )
                for batch_id in range(num_batches):
                    batch = work_units.where(batch_expr == batch_id)
                    batch_rows = (
                        keyed_table.near(batch).read()
                        if keyed_table
                        else rows.where(F.col("part") == batch_id).drop("part")
                    )
                    results = self._feed_results(
                        batch, dataset, select_races(batch_rows, self.options), layout
                    )
                    table.replace(results.withColumn("attempt", F.lit(attempt)), batch)
                    yield batch

    def clear_cancelled(self, table: KeyedTable) -> None:
        """Delete stored races that are no longer on the calendar, across all rounds of the run's years and feeds."""
        stored_keys = self._whole_seasons(table.written_keys())
        table.remove(stored_keys.join(self.calendar, RACE, "left_anti"))

    def export(self, table: KeyedTable, output_dir: str) -> DataFrame:
        """Export the run's season files from all stored rounds, and the comparison from the selected rounds."""
        season_results = sort_for_export(
            self._whole_seasons(table.read()).drop("attempt")
        )
        export_seasons(
            season_results, output_dir, self.options.datasets, self.options.years
        )
        selected_results = select_races(season_results, self.options)
        export_comparison(selected_results, output_dir, order=[])
        return selected_results

    def _work(self) -> DataFrame:
        selected_races = select_races(self.calendar, self.options)
        return selected_races.withColumn(
            "dataset", F.explode(F.lit(list(self.options.datasets)))
        )

    @cached_property
    def _unreadable(self) -> list[DataFrame]:
        """Selected races whose export failed to import: a list of one DataFrame, or empty if no import has run."""
        races = (
            None
            if _LAP_TABLES[TIMING_FEED] in self.tables
            else unreadable_races(self.spark, self.data_dir)
        )
        return [] if races is None else [select_races(races, self.options)]

    @cached_property
    def _inputs(self) -> DataFrame:
        """The input checksum and row count per selected race and feed, including races not on the calendar."""

        def read_checksum_input(table: str) -> DataFrame:
            keyed_table = self._stored(table)
            return select_races(
                keyed_table.origins() if keyed_table else self.table(table),
                self.options,
            )

        def compute_checksums(dataset: str) -> DataFrame:
            faults = self._unreadable if dataset == TIMING_FEED else ()
            return compute_key_checksums(
                RACE, *map(read_checksum_input, _INPUT_TABLES[dataset]), *faults
            )

        return checkpoint(
            union_all(
                compute_checksums(feed).withColumn("dataset", F.lit(feed))
                for feed in self.options.datasets
            )
        )

    def _stored(self, table: str) -> KeyedTable | None:
        return (
            None
            if table in self.tables
            else imported_table(self.spark, self.data_dir, table)
        )

    def _layout(self, dataset: str) -> GroupLayout:
        keyed_table = self._stored(_LAP_TABLES[dataset])
        return keyed_table.layout() if keyed_table else GroupLayout()

    def _failing_unreadable(self, outcomes: DataFrame) -> DataFrame:
        for races in self._unreadable:
            errors = races.withColumn("error", F.lit(BAD_FILE))
            outcomes = outcomes.join(races, RACE, "left_anti").unionByName(
                errors, allowMissingColumns=True
            )
        return outcomes

    def _whole_seasons(self, rows: DataFrame) -> DataFrame:
        return select_races(rows, replace(self.options, rounds=())).where(
            F.col("dataset").isin(*self.options.datasets)
        )

    def _parts(
        self, races_per_year: Mapping[int, int], split_key: Column
    ) -> tuple[int, Column]:
        """Return the batch count and a batch ID column. Small years share a batch; large ones split on `split_key`."""
        cases, num_batches, remaining_capacity = [], 0, 0
        for year, num_races in sorted(races_per_year.items()):
            num_year_batches = ceil(num_races / self.races_per_save)
            if num_races > remaining_capacity:
                num_batches = num_batches + num_year_batches
                remaining_capacity = self.races_per_save
            remaining_capacity -= num_races
            batch_offset = F.pmod(split_key, num_year_batches).cast("int")
            cases.append(
                F.when(
                    F.col("year") == year, num_batches - num_year_batches + batch_offset
                )
            )
        return num_batches, F.coalesce(*cases) if num_batches > 1 else F.lit(0)

    def _feed_results(
        self, work_units: DataFrame, dataset: str, rows: DataFrame, layout: GroupLayout
    ) -> DataFrame:
        calendar = _get_dataset_calendar(work_units, dataset)
        if dataset == TIMING_FEED:
            feed = TimingFeed(rows, self.chosen_rows("lap_exports"), layout)
            outcomes = self._failing_unreadable(
                feed.outcomes(
                    self.options.clean_air, before=[make_race_filter(calendar)]
                )
            )
        else:
            outcomes = compute_page_outcomes(
                rows.join(calendar, RACE, "left_semi"), layout
            )
        return to_result_schema(
            attach_calendar(outcomes, calendar, dataset).where(is_reportable())
        )

    def _timing_faults(self) -> DataFrame:
        feed = TimingFeed(
            self.chosen_rows("timing_laps"), self.chosen_rows("lap_exports")
        )
        return self._failing_unreadable(
            feed.faults().withColumn("error", F.when(F.col("faults_n") > 0, BAD_KEY))
        )

    def _page_faults(self) -> DataFrame:
        has_fault = F.col("fault").isNotNull()
        return (
            validate_lap_pages(self.chosen_rows("lap_pages"))
            .where(has_fault | F.exists("laps", lambda lap: F.size(lap["Timings"]) > 0))
            .groupBy(*RACE)
            .agg(
                F.count_if(has_fault).alias("faults_n"),
                F.min(F.when(has_fault, F.col("page_id"))).alias("first_fault_id"),
            )
            .withColumn("error", F.when(F.col("faults_n") > 0, BAD_PAGE))
        )


def results_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the season results table in `output_dir`. `attempt` is the sequence number of the run that saved a row."""
    return KeyedTable(
        spark, f"{output_dir}/results", RACE_FEED, f"{ddl(RESULT_TYPES)}, attempt int"
    )


def season_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: SeasonOptions = SeasonOptions(),
    resume: bool = False,
    required_seasons: Seasons = (),
    races_per_save: int = RACES_PER_SAVE,
) -> DataFrame:
    """Process the selected seasons on both feeds, store the results, and export the season and comparison CSVs.

    Season files are written from the stored results, so running a subset of rounds preserves the other rounds unless
    they were removed from the calendar. The comparison and the returned rows contain only the selected races.
    """
    output_dir = output_folder(spark, output_dir, "season_features")
    run = SeasonRun(spark, data_dir, options, required_seasons, races_per_save)
    table = results_table(spark, output_dir)
    if table.exists():
        run.clear_cancelled(table)
    run.save(table, resume)
    return run.export(table, output_dir)


def season_features_selected(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = 2021,
    last_year: int = 2024,
    rounds: str = "1, 2,,3",
    clean_gap_s: float = 1.5,
) -> DataFrame:
    """Run the pipeline on the timing feed only, by default for the opening rounds with a lower clean-air threshold."""
    options = SeasonOptions(
        first_year,
        last_year,
        parse_rounds(rounds),
        skip_pace_only=True,
        clean_air=CleanAirOptions(clean_gap_s),
    )
    return season_features(spark, data_dir, output_dir, options).select(
        *DATASET_COLUMNS[TIMING_FEED]
    )


def resume_season_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: SeasonOptions = SeasonOptions(),
) -> DataFrame:
    """Run the pipeline in two attempts: stop after the first batch, then resume from the stored results."""
    table = results_table(spark, output_folder(spark, output_dir, "resume_season_run"))
    SeasonRun(spark, data_dir, options).save(table, resume=True, max_saves=1)
    SeasonRun(spark, data_dir, options).save(table, resume=True)
    return table.read()


def race_error_rows(
    spark: SparkSession, data_dir: str, options: SeasonOptions = SeasonOptions()
) -> DataFrame:
    """Validate both feeds and return each scheduled race that would fail, with its error and first invalid record."""
    faults = SeasonRun(spark, data_dir, options).faults()
    return faults.select(
        *RACE, "event", "dataset", "error", "faults_n", "first_fault_id"
    )


def write_season_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: SeasonOptions = SeasonOptions(),
) -> DataFrame:
    """Export the season results as CSV per dataset and year, then read each export back and return its summary."""
    output_dir = output_folder(spark, output_dir, "write_season_features")
    results = sort_for_export(SeasonRun(spark, data_dir, options).results())
    export_seasons(results, output_dir, options.datasets, options.years)
    return union_all(
        _describe_exports(
            read_season_exports(spark, output_dir, dataset, options.years), dataset
        )
        for dataset in options.datasets
    )


def _get_dataset_calendar(work_units: DataFrame, dataset: str) -> DataFrame:
    return work_units.where(F.col("dataset") == dataset).select(*RACE, "event")


def _describe_exports(lines: DataFrame, dataset: str) -> DataFrame:
    event_stats = lines.groupBy(
        "season", "is_header", "series_id", "round", "event"
    ).agg(
        F.max(F.when(F.col("is_header"), F.array(*DATASET_COLUMNS[dataset]))).alias(
            "header"
        ),
        F.count("*").alias("rows_n"),
        F.count("error").alias("error_rows_n"),
        F.sum(F.col("valid_laps_n").try_cast("bigint")).alias("valid_laps_n"),
    )
    is_data_row = ~F.col("is_header")
    sums = {
        name: F.coalesce(F.sum(F.when(is_data_row, F.col(name))), F.lit(0)).alias(name)
        for name in ("rows_n", "error_rows_n", "valid_laps_n")
    }
    return event_stats.groupBy(
        F.lit(dataset).alias("dataset"), F.col("season").alias("year")
    ).agg(
        F.max("header").alias("header"),
        sums["rows_n"],
        sums["error_rows_n"],
        F.count_distinct(F.when(is_data_row, F.struct("series_id", "round"))).alias(
            "races_n"
        ),
        F.count_distinct(
            F.when(is_data_row & (F.col("event") != ""), F.col("event"))
        ).alias("events_n"),
        sums["valid_laps_n"],
    )
