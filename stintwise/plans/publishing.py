"""Incrementally update published results by race. The first run seeds the table from saved season files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.keys import RACE_FEED
from stintwise.options import SeasonOptions
from stintwise.plans.rebuild import read_saved_results
from stintwise.plans.season import SeasonRun
from stintwise.sinks.keyed_table import KeyedTable
from stintwise.sources.schemas import RESULT_TYPES, ddl
from stintwise.workspace import checkpoint, output_folder


def published_table(spark: SparkSession, data_dir: str, output_dir: str) -> KeyedTable:
    """Get or create the published results table. `origin` distinguishes saved-file rows from newly computed rows."""
    table = KeyedTable(
        spark,
        f"{output_dir}/published",
        RACE_FEED,
        f"{ddl(RESULT_TYPES)}, origin string",
    )
    if not table.exists():
        table.load(
            read_saved_results(spark, data_dir).withColumn("origin", F.lit("saved"))
        )
    return table


def publish_races(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: SeasonOptions = SeasonOptions(first_year=2021, last_year=2024),
) -> DataFrame:
    """Compute the selected races and overwrite only their published rows, even if the new result is empty.

    Races whose input and options are unchanged since they were last published are skipped.
    """
    table = published_table(
        spark, data_dir, output_folder(spark, output_dir, "publish_races")
    )
    run = SeasonRun(spark, data_dir, options)
    _publish(table, run, checkpoint(table.outdated(run.stamped_work())))
    return table.read()


def retry_failed_races(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: SeasonOptions = SeasonOptions(),
) -> DataFrame:
    """Retry only the race and feed pairs with missing or failed published results, and report each outcome."""
    table = published_table(
        spark, data_dir, output_folder(spark, output_dir, "retry_failed_races")
    )
    run = SeasonRun(spark, data_dir, options)

    error_counts = (
        table.read().groupBy(*RACE_FEED).agg(F.count("error").alias("errors_n"))
    )
    reason = F.when(F.col("errors_n").isNull(), "missing").when(
        F.col("errors_n") > 0, "failed"
    )
    retries = checkpoint(
        run.work.join(error_counts, RACE_FEED, "left")
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )
    _publish(table, run, retries)

    driver_rows_n = F.count("valid_laps_n")
    return (
        retries.select(*RACE_FEED, "reason")
        .distinct()
        .join(table.read(), RACE_FEED, "left")
        .groupBy(*RACE_FEED, "reason")
        .agg(
            F.coalesce(
                F.max("error"),
                F.when(driver_rows_n > 0, "recovered").otherwise("empty"),
            ).alias("outcome"),
            driver_rows_n.alias("driver_rows_n"),
            F.coalesce(F.sum("valid_laps_n"), F.lit(0)).alias("valid_laps_n"),
        )
    )


def _publish(table: KeyedTable, run: SeasonRun, work_items: DataFrame) -> None:
    table.replace(
        run.results(work_items).withColumn("origin", F.lit("new")), work_items
    )
