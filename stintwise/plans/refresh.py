"""Incrementally refresh a season run's outputs, recomputing only races whose schedule or input has changed."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.keys import RACE, RACE_FEED
from stintwise.operators.calendar import select_races
from stintwise.operators.results import union_all
from stintwise.plans.schedules import store_schedules
from stintwise.plans.season import SeasonRun, results_table
from stintwise.sinks.csv_export import exported_years, read_season_exports
from stintwise.sources.schemas import RESULT_TYPES
from stintwise.workspace import checkpoint

_RECORD_METRICS = ("rows_n", "valid_laps_n", "error")


def refresh_seasons(run: SeasonRun, output_dir: str) -> DataFrame:
    """Sync the stored results, season files and comparison in `output_dir` with `run`, and report the changes.

    Returns one row per race and feed on the current or previous calendar. `action` is `added`, `removed`, `refreshed`
    (event names, input rows or cleaning options changed since the results were stored) or `kept`. The `old_` and
    `new_` columns summarise the season file records before and after the refresh.
    """
    spark, options = run.spark, run.options
    schedules = store_schedules(
        run.table("fresh_schedules"), run.table("saved_schedules"), output_dir
    ).drop("origin")
    run = replace(run, tables={**run.tables, "fresh_schedules": schedules})
    results = results_table(spark, output_dir)
    work_items = checkpoint(run.stamped_work())

    stored_checksums = select_races(results.stamps(), options).where(
        F.col("dataset").isin(*options.datasets)
    )
    action = (
        F.when(F.col("old_stamp").isNull(), "added")
        .when(F.col("stamp").isNull(), "removed")
        .when(F.col("stamp") != F.col("old_stamp"), "refreshed")
        .otherwise("kept")
    )
    diff = (
        work_items.select(*RACE_FEED, "stamp")
        .distinct()
        .join(stored_checksums.toDF(*RACE_FEED, "old_stamp"), RACE_FEED, "full")
    )
    diff = checkpoint(diff.withColumn("action", action))
    old_metrics = checkpoint(_describe_records(run, output_dir, "old"))

    list(run.save_in_parts(results, checkpoint(results.outdated(work_items))))
    run.clear_cancelled(results)
    run.export(results, output_dir)

    report = diff.join(old_metrics, RACE_FEED, "left").join(
        _describe_records(run, output_dir, "new"), RACE_FEED, "left"
    )
    metric_columns = [
        f"{prefix}_{metric}" for metric in _RECORD_METRICS for prefix in ("old", "new")
    ]
    return checkpoint(report.select(*RACE_FEED, "action", *metric_columns).fillna(0))


def _describe_records(run: SeasonRun, output_dir: str, prefix: str) -> DataFrame:
    def read_exported_records(dataset: str) -> DataFrame:
        years = [
            year
            for year in exported_years(run.spark, output_dir, dataset)
            if year in run.options.years
        ]
        lines = read_season_exports(run.spark, output_dir, dataset, years).where(
            ~F.col("is_header")
        )
        columns = [*RACE, "dataset", "valid_laps_n", "error"]
        return lines.select(
            *(F.col(name).try_cast(RESULT_TYPES[name]).alias(name) for name in columns)
        )

    agg_exprs = F.count("*"), F.sum("valid_laps_n"), F.max("error")
    aliased_exprs = (
        expr.alias(f"{prefix}_{name}") for name, expr in zip(_RECORD_METRICS, agg_exprs)
    )
    return (
        union_all(map(read_exported_records, run.options.datasets))
        .groupBy(*RACE_FEED)
        .agg(*aliased_exprs)
    )
