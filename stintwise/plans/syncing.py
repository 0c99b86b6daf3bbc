"""Incrementally sync the input tables with a download folder, reading only the files that have changed.

    schedules/series_id=<s>/year=<y>/<name>            CSV
    laps/series_id=<s>/year=<y>/round=<r>/<name>       Parquet
    pages/series_id=<s>/year=<y>/round=<r>/<name>      JSON
    race-lists/series_id=<s>/year=<y>/<name>           JSON

The `synced_files` table tracks each file's size, modification time and fault as of its last read. A file's entry is
invalidated before its rows are modified and rewritten afterwards, so the next sync completes an interrupted one.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.keys import RACE, SEASON
from stintwise.operators.results import union_all
from stintwise.plans.importing import create_missing_tables, quarantine_files
from stintwise.sinks.keyed_table import KeyedTable
from stintwise.sinks.tables import save_table
from stintwise.sources.files import (
    MISPLACED,
    read_page_files,
    read_race_list_files,
    read_schedule_files,
)
from stintwise.sources.json_feed import (
    validate_lap_pages,
    validate_race_lists,
    explode_race_lists,
    explode_page_timings,
)
from stintwise.sources.listing import LISTING_SCHEMA, list_files, with_path_metadata
from stintwise.sources.tables import read_table, writable_table
from stintwise.sources.timing_export import build_export_metadata, read_lap_exports
from stintwise.workspace import temporary_folder

# Maps each file kind (its top-level folder) to its target table and upsert key.
_TABLES = {
    "schedules": ("fresh_schedules", SEASON),
    "laps": ("timing_laps", RACE),
    "pages": ("lap_pages", [*RACE, "page_id"]),
    "race-lists": ("race_lists", [*SEASON, "list_id"]),
}
_NEEDS_READ_PREDICATE = "action IN ('added', 'replaced')"


def sync_downloads(
    spark: SparkSession, data_dir: str, source: str, duration_unit: str | None = None
) -> DataFrame:
    """Update the tables in `data_dir` to match a full import of the `source` folder.

    Returns one row per current or removed file, also saved as `sync_report`: its `path`, `kind`, race, `action`
    (`added`, `replaced` if its size or modification time changed, `removed` or `kept`) and `fault`. Invalid files are
    listed in `quarantine/downloads`. They contribute no events, laps, timings or races until they are rewritten, and
    their races fail.
    """
    sync_state = KeyedTable(
        spark,
        f"{data_dir}/synced_files",
        ["path"],
        f"{LISTING_SCHEMA}, fault string, columns array<string>",
    )
    with temporary_folder(spark) as staging_dir:
        files = save_table(
            _diff_file_listings(list_files(spark, source), sync_state.read(), source),
            staging_dir,
            "compared",
        )
        changed_files = files.where("action != 'kept'")
        changed_kinds = {
            kind for (kind,) in changed_files.select("kind").distinct().collect()
        }
        create_missing_tables(spark, data_dir)
        if changed_kinds:
            sync_state.replace(changed_files.withColumn("size", F.lit(None)))
            files = save_table(
                _apply_file_changes(
                    files, changed_kinds, data_dir, staging_dir, duration_unit
                ),
                staging_dir,
                "read",
            )
            if "laps" in changed_kinds:
                _note_exports(
                    writable_table(spark, data_dir, "lap_exports", RACE),
                    files.where("kind = 'laps'"),
                )
            sync_state.replace(
                files.where(_NEEDS_READ_PREDICATE),
                removed=files.where("action = 'removed'"),
            )
        quarantine_files(files, data_dir, "downloads")
        return save_table(
            files.select("path", "file_id", "kind", *RACE, "action", "fault"),
            data_dir,
            "sync_report",
        )


def count_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events, laps, timings or races (`rows_n`) by `kind` and `file_id`. Schedules get `has_format`."""
    tables = {
        kind: read_table(spark, data_dir, table, with_notes=True)
        for kind, (table, _) in _TABLES.items()
    }
    ids_by_kind = {
        "laps": tables["laps"].select("file_id"),
        "pages": explode_page_timings(validate_lap_pages(tables["pages"]))
        .where("fault IS NULL")
        .select("page_id"),
        "race-lists": explode_race_lists(validate_race_lists(tables["race-lists"]))
        .where("fault IS NULL")
        .select("list_id"),
    }
    events = tables["schedules"].select(
        "file_id", F.lit("schedules").alias("kind"), "has_format"
    )
    other_rows = union_all(
        ids.toDF("file_id").withColumn("kind", F.lit(kind))
        for kind, ids in ids_by_kind.items()
    )
    rows_by_file = events.unionByName(other_rows, allowMissingColumns=True).groupBy(
        "kind", "file_id"
    )
    return rows_by_file.agg(
        F.count("*").alias("rows_n"), F.bool_or("has_format").alias("has_format")
    )


def _diff_file_listings(
    current_files: DataFrame, synced_files: DataFrame, source: str
) -> DataFrame:
    file_state = F.struct("size", "modified_ns")
    previous_files = synced_files.select(
        "path", file_state.alias("before"), "fault", "columns"
    )
    action = (
        F.when(F.isnull("before"), "added")
        .when(F.isnull("size"), "removed")
        .when(file_state == F.col("before"), "kept")
        .otherwise("replaced")
    )
    folder = F.substring_index("path", "/", 1)
    all_files = with_path_metadata(
        current_files.select("path", "size", "modified_ns").join(
            previous_files, "path", "full"
        ),
        source,
    )
    # Use the same file ID as an import of the kind's folder, so syncs and imports overwrite each other's rows.
    id_columns = {
        "kind": F.when(folder.isin(*_TABLES), folder),
        "file_id": F.xxhash64(F.regexp_replace("path", "^.*?/", "")),
    }
    return all_files.withColumns({"action": action, **id_columns}).drop("before")


def _apply_file_changes(
    files: DataFrame,
    kinds: set,
    data_dir: str,
    staging_dir: str,
    duration_unit: str | None,
) -> DataFrame:
    """Apply the changes in `files` to the tables for `kinds`, and return `files` with updated `fault` and `columns`."""
    readers = {
        "schedules": read_schedule_files,
        "laps": partial(read_lap_exports, duration_unit=duration_unit),
        "pages": read_page_files,
        "race-lists": read_race_list_files,
    }
    changed_files = files.where("action != 'kept'").drop("fault", "columns")
    reports = files.where(f"{_NEEDS_READ_PREDICATE} AND kind IS NULL").select(
        "path", F.lit(MISPLACED).alias("fault"), "columns"
    )
    for kind in sorted(kinds & readers.keys()):
        matches_kind = F.col("kind") == kind
        read_result = readers[kind](
            changed_files.where(matches_kind).where(_NEEDS_READ_PREDICATE), staging_dir
        )
        _replace_file_rows(
            writable_table(files.sparkSession, data_dir, *_TABLES[kind]),
            files.where(matches_kind),
            read_result.rows,
        )
        reports = reports.unionByName(
            read_result.reports, allowMissingColumns=True
        ).select(*reports.columns)
    return files.where("action = 'kept'").unionByName(
        changed_files.join(reports, "path", "left")
    )


def _replace_file_rows(table: KeyedTable, files: DataFrame, rows: DataFrame) -> None:
    """Replace the rows of changed `files` with `rows`, preserving rows from unchanged files that share a key."""
    files = files.withColumns(
        {"page_id": F.col("file_id"), "list_id": F.col("file_id")}
    ).dropna(subset=table.key)
    changed_files = files.where("action != 'kept'")
    unchanged_siblings = files.where("action = 'kept'").join(
        changed_files, list(table.key), "left_semi"
    )
    if not unchanged_siblings.isEmpty():
        rows = rows.unionByName(
            table.near(unchanged_siblings)
            .read()
            .join(unchanged_siblings, "file_id", "left_semi")
        )
    table.replace(rows, removed=changed_files.where("action != 'added'"))


def _note_exports(table: KeyedTable, exports: DataFrame) -> None:
    changed_races = exports.where("action != 'kept'").dropna(subset=RACE)
    table.replace(
        build_export_metadata(
            exports.where("action != 'removed'").join(changed_races, RACE, "left_semi")
        ),
        removed=changed_races,
    )
