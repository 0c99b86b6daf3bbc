"""Tests that imports are lossless and re-imports overwrite earlier data. The corrupt files are synthetic."""

import io
import json
import re
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stintwise import SeasonOptions, plans
from stintwise.keys import RACE
from stintwise.options import PACE_ONLY_FEED
from stintwise.plans import season
from stintwise.plans.importing import (
    create_missing_tables,
    describe_archive,
    import_laps,
    import_pages,
    import_schedules,
    import_season_files,
)
from stintwise.plans.pages import report_pages, upsert_downloads
from stintwise.plans.rebuild import rebuild_from_folder
from stintwise.plans.season import SeasonRun
from stintwise.session import override_settings
from stintwise.sinks.segments import SegmentStore
from stintwise.sources.export_files import read_footer
from stintwise.sources.files import read_season_parts
from stintwise.sources.listing import list_files, read_files
from stintwise.sources.tables import read_table, table_path, writable_table
from stintwise.sources.timing_export import read_lap_exports
from tests.builders import (
    NOON,
    create_dataframe,
    make_lap,
    build_page,
    make_page_body,
    build_timed_laps,
    write_rows,
)
from tests.compare import assert_matches_sql_definition, assert_same_rows

SEASON_PARTITION = "series_id=1/year=2021"


def write_file(path: Path, text: str = "") -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return path


def write_export(
    folder: Path, number: int, lap_times: pa.Array, name: str = "laps", **overrides
) -> None:
    columns = {
        "Driver": ["AAA"] * 2,
        "LapNumber": [1, 2],
        "Stint": [1, 1],
        "LapTime": lap_times,
        **overrides,
    }
    pq.write_table(
        pa.table(columns),
        write_file(folder / SEASON_PARTITION / f"round={number}" / f"{name}.parquet"),
    )


def build_duration_array(*seconds: int) -> pa.Array:
    return pa.array(seconds, pa.duration("s"))


def truncate_file(path: Path) -> None:
    path.write_bytes(path.read_bytes()[: path.stat().st_size // 2])


def write_large_export(path: Path, num_laps: int = 200_000) -> Path:
    times = pa.array(
        np.random.default_rng(1).integers(60_000, 10**9, num_laps), pa.duration("ms")
    )
    pq.write_table(
        pa.table({"LapNumber": np.arange(num_laps), "LapTime": times}),
        write_file(path),
        row_group_size=num_laps // 8,
    )
    return path


def test_import_handles_per_race_schemas_and_overwrites_reimported_races(
    spark, tmp_path
):
    first_dir = tmp_path / "first lot"
    second_dir = tmp_path / "second"
    data_dir = str(tmp_path / "data")
    write_export(
        first_dir,
        1,
        pa.array([90 * 10**9, 91 * 10**9], pa.duration("ns")),
        IsAccurate=[True, False],
    )
    write_export(first_dir, 2, pa.array([80 * 10**6, 81 * 10**6], pa.duration("us")))
    write_export(
        first_dir, 3, pa.array([70, None], pa.duration("s")), LapNumber=[1.0, 2.0]
    )
    write_export(second_dir, 2, pa.array([60.5, 61.0]), IsAccurate=[False, False])

    def collect_archive_summary() -> list:
        missing_flag_expr = "array_contains(absent_columns, 'is_accurate')"
        return (
            describe_archive(spark, data_dir)
            .selectExpr("round", missing_flag_expr, "valid_laps_n", "lap_time_sum_s")
            .collect()
        )

    import_laps(spark, data_dir, str(first_dir))
    assert_same_rows(
        collect_archive_summary(),
        [(1, False, 1, 181.0), (2, True, 2, 161.0), (3, True, 1, 70.0)],
    )
    with pytest.raises(ValueError, match="duration unit"):
        import_laps(spark, data_dir, str(second_dir))
    import_laps(spark, data_dir, str(second_dir), duration_unit="s")
    assert_same_rows(
        collect_archive_summary(),
        [(1, False, 1, 181.0), (2, False, 0, 121.5), (3, True, 1, 70.0)],
    )


def test_import_rejects_mismatched_columns_within_race(spark, tmp_path):
    times = pa.array([90, 91], pa.duration("s"))
    write_export(tmp_path / "laps", 1, times)
    write_export(tmp_path / "laps", 1, times, name="more", IsAccurate=[True, True])
    with pytest.raises(ValueError, match="differ in their columns"):
        import_laps(spark, str(tmp_path / "data"), str(tmp_path / "laps"))


def test_retry_picks_up_new_round_and_recovers_redownloaded_races(
    spark, tmp_path, output_dir
):
    data_dir = str(tmp_path / "data")
    valid_body = make_page_body(build_timed_laps(alder=["1:30"]))
    create_missing_tables(spark, data_dir)

    def import_and_retry(bodies: list[str]) -> list:
        schedule_rows = "".join(
            f"{round_number},Cup\n" for round_number in range(1, len(bodies) + 1)
        )
        write_file(
            tmp_path / "schedules" / SEASON_PARTITION / "all.csv",
            f"RoundNumber,EventName\n{schedule_rows}",
        )
        for round_number, body in enumerate(bodies, start=1):
            write_file(
                tmp_path
                / "saved pages"
                / SEASON_PARTITION
                / f"round={round_number}"
                / "0.json",
                body,
            )
        import_schedules(spark, data_dir, str(tmp_path / "schedules"))
        import_pages(spark, data_dir, str(tmp_path / "saved pages"))
        report = plans.retry_failed_races(
            spark, data_dir, output_dir, SeasonOptions(2021, 2021)
        ).collect()
        return [row.outcome for row in sorted(report) if row.dataset == PACE_ONLY_FEED]

    assert import_and_retry([valid_body[:40], ""]) == ["bad_page", "bad_page"]
    assert import_and_retry([valid_body] * 3) == ["recovered"] * 3


def test_zero_byte_season_file_is_reported_as_empty(spark, tmp_path):
    write_file(tmp_path / "saved" / "series_id=1" / PACE_ONLY_FEED / "2021.csv")
    import_season_files(spark, str(tmp_path / "data"), str(tmp_path / "saved"))
    assert [
        row.status
        for row in plans.scan_feature_csvs(spark, str(tmp_path / "data")).collect()
    ] == ["empty"]


def test_upsert_keeps_latest_download_regardless_of_arrival_order(spark, output_dir):
    def build_body(limit: str, total: str, num_races: int = 1) -> str:
        race = {"Laps": build_timed_laps(alder=["1:30", "1:31"])}
        return json.dumps(
            {
                "MRData": {
                    "limit": limit,
                    "total": total,
                    "RaceTable": {"Races": [race] * num_races},
                }
            }
        )

    refetched_at = NOON + timedelta(hours=1)
    older_pages = [
        build_page("{"),
        build_page(build_body("2", "9"), round=2),
        build_page(build_body("2", "9"), round=3, page_offset=7),
    ]
    newer_pages = [
        build_page(build_body("2", "3"), fetched_at=refetched_at),
        build_page(None, round=2, fetched_at=refetched_at),
    ]
    newer_pages += [
        build_page(build_body("0", "2001"), round=4),
        build_page(build_body("2", "9", num_races=0), round=5),
    ]
    for downloads in (newer_pages, older_pages + older_pages):
        upsert_downloads(create_dataframe(spark, "lap_pages", downloads), output_dir)

    assert_same_rows(
        report_pages(spark, output_dir).drop("series_id", "year", "page_id").collect(),
        [
            (1, 0, 2, True, "good", 2),
            (1, 2, 0, None, "missing", 0),
            (2, 0, 2, True, "bad", 0),
            (3, 0, 0, None, "missing", 0),
            (3, 7, 1, False, "good", 2),
            (4, 0, 1, False, "good", 2),
            (4, 2000, 0, None, "missing", 0),
            (5, 0, 1, False, "good", 0),
        ],
    )
    assert spark.read.parquet(f"{output_dir}/pages_to_fetch").count() == 4


def test_invalid_exports_are_quarantined_without_affecting_other_races(
    spark, tmp_path, output_dir
):
    laps_dir = tmp_path / "laps"
    for round_number in (1, 2):
        write_export(laps_dir, round_number, build_duration_array(90, 91))
    truncate_file(laps_dir / SEASON_PARTITION / "round=2/laps.parquet")
    write_file(laps_dir / SEASON_PARTITION / "round=3/laps.parquet")
    write_export(laps_dir, 4, build_duration_array(90, 91), Driver=[["a list"]] * 2)
    # Corrupt only the last row group, leaving the footer and earlier row groups valid.
    with write_large_export(laps_dir / SEASON_PARTITION / "round=5/laps.parquet").open(
        "r+b"
    ) as corrupt_file:
        corrupt_file.seek(
            pq.read_metadata(corrupt_file.name)
            .row_group(7)
            .column(1)
            .dictionary_page_offset
        )
        corrupt_file.write(b"\xff" * 64)
    pq.write_table(
        pa.table({"LapTime": build_duration_array(90)}), laps_dir / "no race.parquet"
    )

    quarantined_df = import_laps(spark, output_dir, str(laps_dir)).selectExpr(
        "round", "substring_index(fault, ':', 1)"
    )
    assert_same_rows(
        quarantined_df.collect(),
        [
            *((round_number, "unreadable") for round_number in (2, 3, 4, 5)),
            (None, "misplaced"),
        ],
    )
    assert describe_archive(spark, output_dir).select("round", "rows_n").collect() == [
        (1, 2)
    ]


@pytest.mark.parametrize("plain_laps_n", [0, 1])
def test_failed_first_commit_preserves_plain_parquet_table(
    spark, tmp_path, monkeypatch, plain_laps_n
):
    def write_round(number: int) -> None:
        laps_df = create_dataframe(
            spark, "timing_laps", [make_lap(round=number)]
        ).selectExpr("*", "0L AS file_id")
        writable_table(spark, str(tmp_path), "timing_laps", RACE).replace(laps_df)

    def read_rounds() -> list[int]:
        return sorted(
            row["round"]
            for row in read_table(spark, str(tmp_path), "timing_laps").collect()
        )

    if plain_laps_n:
        write_rows(
            tmp_path / "timing_laps.parquet" / "old.parquet",
            "timing_laps",
            [make_lap()],
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SegmentStore, "commit", lambda *_: 1 / 0)
        write_round(2)
    assert read_rounds() == [1] * plain_laps_n
    write_round(3)
    assert read_rounds() == [1] * plain_laps_n + [3]


def test_storage_error_fails_task_instead_of_quarantining_file(spark, tmp_path):
    path = write_file(tmp_path / "in" / "page.json")
    files_df = list_files(spark, str(path.parent)).checkpoint()
    path.unlink()
    errors_df = read_files(files_df, lambda *_: [], "text string", ["path"])
    assert errors_df.first().fault.startswith("unreadable")
    path.mkdir()
    with pytest.raises(Exception, match="StorageError"):
        errors_df.collect()


def test_read_footer_reads_at_most_64_kib_of_large_file(tmp_path):
    class ByteCountingFile(io.FileIO):
        bytes_n = 0

        def read(self, size: int = -1) -> bytes:
            self.bytes_n += size
            return super().read(size)

    path = write_large_export(tmp_path / "laps.parquet")
    with ByteCountingFile(path) as stream:
        (footer,) = read_footer(None, 1, {}, stream)
    assert (
        footer["columns"] == [["LapNumber", "LapTime"]]
        and len(footer["ranges"][0]) == 8
    )
    assert 0 < stream.bytes_n <= 1 << 16 < path.stat().st_size / 20


def test_large_export_is_read_in_splits_and_preserves_row_order(
    spark, tmp_path, output_dir
):
    write_large_export(tmp_path / "laps" / SEASON_PARTITION / "round=1/laps.parquet")
    with override_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        laps_df = read_lap_exports(
            list_files(spark, str(tmp_path / "laps")), output_dir, range_bytes=1
        ).rows
    assert laps_df.selectExpr(
        "count(DISTINCT row_id)", "count(DISTINCT row_id - lap_number)"
    ).first() == (200_000, 1)
    assert len(list(Path(output_dir, "laps").glob("*.parquet"))) > 2


def test_import_converts_unusual_types_like_conform_lap_export(
    spark, tmp_path, output_dir
):
    unusual_columns = {
        "TrackStatus": [1.0, np.nan],
        "PitInTime": ["soon", None],
        "Time": [NOON] * 2,
        "Position": [np.nan, 2],
    }
    write_export(
        tmp_path / "laps",
        1,
        build_duration_array(90, 91),
        Team=pa.array(["Alder"] * 2).dictionary_encode(),
        **unusual_columns,
    )
    export_df = spark.sql(
        "SELECT 1 series_id, 2021 year, 2 round, 3 LapNumber, INTERVAL '87.345' SECOND LapTime"
    )
    export_df.write.parquet(str(tmp_path / "laps" / "by spark"))
    assert import_laps(spark, output_dir, str(tmp_path / "laps")).isEmpty()

    columns = [
        "lap_number",
        "team",
        "lap_time_ms",
        "time_ms",
        "position",
        "track_status",
        "pit_in_time_ms",
    ]
    assert_same_rows(
        read_table(spark, output_dir, "timing_laps").select(*columns).collect(),
        [
            (1, "Alder", 90_000, None, None, "1.0", 0),
            (2, "Alder", 91_000, None, 2, None, None),
            (3, None, 87_345, None, None, None, None),
        ],
    )


def test_import_schedules_handles_different_headers(spark, tmp_path, output_dir):
    csv_by_year = {
        2020: "RoundNumber,EventName,EventFormat\n0,Test,testing\n1,Alder,conventional\n",
        2021: '\ufeffCountry,EventName,RoundNumber\r\nX,Test,0\r\n\r\nY,"Birch,\n""B""",1.0\r\n',
        2022: "EventName\nCedar\n",
        2023: "RoundNumber,EventName\n1,Too,long\n",
        2024: "",
    }
    for year, text in csv_by_year.items():
        write_file(tmp_path / f"in/series_id=1/year={year}/all.csv").write_bytes(
            text.encode()
        )
    create_missing_tables(spark, output_dir)
    errors_df = import_schedules(spark, output_dir, str(tmp_path / "in")).select(
        "year", "fault"
    )
    assert dict(errors_df.collect()) == {
        2022: "missing_column",
        2023: "not_csv",
        2024: "missing_column",
    }
    calendar_df = plans.race_calendar(spark, output_dir).drop("series_id")
    assert_same_rows(
        calendar_df.collect(),
        [(2020, 1, "Alder"), (2021, 0, "Test"), (2021, 1, 'Birch,\n"B"')],
    )


def test_rebuild_from_chunked_season_files_matches_sql_definition(
    spark, odd_dir, tmp_path, output_dir
):
    files = pq.read_table(table_path(odd_dir, "feature_files")).to_pylist()
    for file in files:
        path = (
            tmp_path
            / "saved"
            / f"series_id={file['series_id']}"
            / file["folder"]
            / file["file_name"]
        )
        write_file(path).write_bytes(file["content"].encode())
    assert read_season_parts(
        spark, str(tmp_path / "saved"), part_chars=1
    ).count() > len(files)
    rebuilt_df = rebuild_from_folder(
        spark, str(tmp_path / "saved"), output_dir, part_chars=1
    )
    assert_matches_sql_definition(rebuilt_df, odd_dir, "rebuild_comparison")


@pytest.fixture(scope="module")
def archive_dir(spark, odd_dir, tmp_path_factory) -> str:
    """Load the edge-case tables into an archive, overwrite the even rounds and return the archive path."""
    folder = str(tmp_path_factory.mktemp("archive"))
    plans.store_input_tables(spark, odd_dir, folder)
    replacement_df = read_table(spark, odd_dir, "timing_laps", with_notes=True).where(
        "round % 2 = 0"
    )
    writable_table(spark, folder, "timing_laps", RACE).replace(replacement_df)
    return folder


def test_cleaning_archived_laps_requires_no_count_or_shuffle(
    spark, odd_dir, archive_dir
):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        spark.sparkContext.setJobGroup("planning", "")
        features_df = plans.clean_air_features(spark, archive_dir)
        assert spark.sparkContext.statusTracker().getJobIdsForGroup("planning") == []
        for result_df in (features_df, SeasonRun(spark, archive_dir).results()):
            plan = spark._jvm.PythonSQLUtils.explainString(
                result_df._jdf.queryExecution(), "formatted"
            )
            assert "Bucketed: true" in plan and not re.search(
                r"Exchange\nInput.*(lap_time_ms|lap_number)", plan
            )
        assert_matches_sql_definition(features_df, odd_dir, "clean_air_features")


def test_skew_handling_applies_to_oversized_archived_race(
    spark, odd_dir, archive_dir, group_limit
):
    with group_limit(120):
        gaps_df = plans.gap_to_car_ahead(spark, archive_dir)
        assert "Union" in gaps_df._jdf.queryExecution().executedPlan().toString()
        assert_matches_sql_definition(gaps_df, odd_dir, "gap_to_car_ahead")


def test_archive_is_processed_in_batches_without_staging_copy(
    spark, odd_dir, archive_dir, monkeypatch
):
    monkeypatch.setattr(season, "save_table", None)
    result_df = plans.season_features(spark, archive_dir, races_per_save=9)
    assert_matches_sql_definition(result_df, odd_dir, "season_features")
