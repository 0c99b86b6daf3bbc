"""Incremental sync from a download directory to the archive. All files, including the corrupt ones, are synthetic."""

import json
import os
import shutil
from pathlib import Path

import pyarrow as pa
import pytest

from stintwise import SeasonOptions, plans
from stintwise.cli import main
from stintwise.options import PACE_ONLY_FEED, TIMING_FEED
from stintwise.plans import syncing
from stintwise.plans.importing import import_pages
from stintwise.plans.season import SeasonRun
from stintwise.plans.syncing import count_rows_by_file, sync_downloads
from stintwise.sources.schemas import TABLE_SCHEMAS
from stintwise.sources.tables import read_table
from tests.builders import make_page_body, build_timed_laps
from tests.compare import assert_same_rows
from tests.test_importing import (
    SEASON_PARTITION,
    truncate_file,
    write_file,
    write_export,
    build_duration_array,
)

PAGE = make_page_body(build_timed_laps(alder=["1:30", "1:32"]))


@pytest.fixture
def source(tmp_path) -> Path:
    """Round 1 is valid and has two exports, round 2 has a truncated export and an empty page, and round 3 has only laps."""
    download_dir = tmp_path / "down loads"
    write_file(
        download_dir / "schedules" / SEASON_PARTITION / "all.csv",
        "RoundNumber,EventName\n1,Alder\n2,Birch\n3,Cedar\n",
    )
    write_file(
        download_dir / "schedules/series_id=1/year=2022/all.csv",
        "EventFormat,RoundNumber,EventName\ntesting,0,Test\n",
    )
    for round_number in (1, 2, 3):
        write_export(download_dir / "laps", round_number, build_duration_array(90, 91))
    write_export(
        download_dir / "laps",
        1,
        build_duration_array(80, 81),
        "more",
        Driver=["BBB"] * 2,
    )
    truncate_file(download_dir / "laps" / SEASON_PARTITION / "round=2/laps.parquet")
    write_file(download_dir / "pages" / SEASON_PARTITION / "round=1/0.json", PAGE)
    write_file(download_dir / "pages" / SEASON_PARTITION / "round=2/0.json")
    write_file(
        download_dir / "race-lists" / SEASON_PARTITION / "0.json",
        json.dumps({"MRData": {"RaceTable": {"Races": [{"round": "1"}]}}}),
    )
    write_file(download_dir / "pages/stray.json", PAGE)
    write_file(download_dir / "notes.txt")
    write_file(download_dir / "laps/_SUCCESS")
    return download_dir


def outcomes(spark, data_dir: str) -> list[tuple]:
    results_df = SeasonRun(spark, data_dir, SeasonOptions(2021, 2022)).results()
    return results_df.selectExpr(
        "dataset", "round", "coalesce(error, driver || ' ' || lap_time_median_s)"
    ).collect()


def assert_matches_fresh_import(spark, data_dir: str, source: Path) -> None:
    sync_downloads(spark, f"{data_dir}-afresh", str(source))
    for table in TABLE_SCHEMAS:
        assert_same_rows(
            *(
                read_table(spark, archive_dir, table).collect()
                for archive_dir in (data_dir, f"{data_dir}-afresh")
            )
        )


def test_sync_handles_added_repaired_corrupted_and_deleted_files(
    spark, source, output_dir
):
    report_df = sync_downloads(spark, output_dir, str(source))
    report_df = report_df.join(
        count_rows_by_file(spark, output_dir), ["kind", "file_id"], "left"
    )
    assert_same_rows(
        report_df.selectExpr(
            "kind", "round", "substring_index(fault, ':', 1)", "rows_n", "has_format"
        ).collect(),
        [
            ("schedules", None, None, 3, False),
            ("schedules", None, None, 1, True),
            *[("laps", round_number, None, 2, None) for round_number in (1, 1, 3)],
            ("laps", 2, "unreadable", None, None),
            ("pages", 1, None, 2, None),
            ("pages", 2, "not_json", None, None),
            ("pages", None, "misplaced", None, None),
            ("race-lists", None, None, 1, None),
            (None, None, "misplaced", None, None),
        ],
    )
    timing_rows = [(1, "AAA 91.0"), (1, "BBB 81.0"), (2, "bad_file"), (3, "AAA 91.0")]
    pace_rows = [(1, "alder 91.0"), (2, "bad_page"), (3, "no_input")]
    expected = [(TIMING_FEED, *row) for row in timing_rows] + [
        (PACE_ONLY_FEED, *row) for row in pace_rows
    ]
    assert_same_rows(outcomes(spark, output_dir), expected)

    write_export(
        source / "laps", 1, build_duration_array(70, 71), "more", Driver=["CCC"] * 2
    )
    write_export(source / "laps", 2, build_duration_array(60, 61))
    truncate_file(source / "laps" / SEASON_PARTITION / "round=3/laps.parquet")
    (source / "pages" / SEASON_PARTITION / "round=1/0.json").unlink()
    write_file(source / "pages" / SEASON_PARTITION / "round=3/0.json", PAGE)
    write_file(
        source / "schedules/series_id=1/year=2022/all.csv",
        'RoundNumber,EventName\n1,"Never closed\n',
    )
    changed_df = sync_downloads(spark, output_dir, str(source)).where(
        "action != 'kept'"
    )
    assert_same_rows(
        changed_df.selectExpr("kind", "round", "action", "fault IS NOT NULL").collect(),
        [
            ("laps", 1, "replaced", False),
            ("laps", 2, "replaced", False),
            ("laps", 3, "replaced", True),
            ("pages", 1, "removed", False),
            ("pages", 3, "added", False),
            ("schedules", None, "replaced", True),
        ],
    )
    timing_rows = [(1, "AAA 91.0"), (1, "CCC 71.0"), (2, "AAA 61.0"), (3, "bad_file")]
    pace_rows = [(1, "no_input"), (2, "bad_page"), (3, "alder 91.0")]
    expected = [(TIMING_FEED, *row) for row in timing_rows] + [
        (PACE_ONLY_FEED, *row) for row in pace_rows
    ]
    assert_same_rows(outcomes(spark, output_dir), expected)
    assert_matches_fresh_import(spark, output_dir, source)


def test_sync_skips_files_with_unchanged_size_and_mtime(
    spark, source, output_dir, capsys
):
    main(["sync", str(source), "--data", output_dir])
    assert "added" in capsys.readouterr().out
    outcomes_before = outcomes(spark, output_dir)
    segments_before = set(Path(output_dir).glob("*/segment=*"))
    for file in filter(Path.is_file, source.rglob("*")):
        file_stat = file.stat()
        file.write_bytes(b"?" * file_stat.st_size)
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    report_df = sync_downloads(spark, output_dir, str(source))
    assert report_df.selectExpr("collect_set(action)", "count(fault)").first() == (
        ["kept"],
        4,
    )
    assert set(Path(output_dir).glob("*/segment=*")) == segments_before

    (source / "laps" / SEASON_PARTITION / "round=1/more.parquet").unlink()
    sync_downloads(spark, output_dir, str(source))
    assert_same_rows(
        outcomes(spark, output_dir),
        [row for row in outcomes_before if row[2] != "BBB 81.0"],
    )


def test_interrupted_sync_recovers_after_source_file_is_deleted(
    spark, source, output_dir, monkeypatch
):
    import_pages(spark, output_dir, str(source / "pages"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(syncing, "_note_exports", lambda *_: 1 / 0)
        sync_downloads(spark, output_dir, str(source))
    (source / "laps" / SEASON_PARTITION / "round=3/laps.parquet").unlink()
    sync_downloads(spark, output_dir, str(source))
    assert_matches_fresh_import(spark, output_dir, source)


def test_race_fails_on_schema_mismatch_or_missing_duration_unit(
    spark, tmp_path, output_dir
):
    write_file(
        tmp_path / "in/schedules" / SEASON_PARTITION / "all.csv",
        "RoundNumber,EventName\n1,Alder\n2,Birch\n",
    )
    write_export(tmp_path / "in/laps", 1, build_duration_array(90, 91))
    write_export(
        tmp_path / "in/laps",
        1,
        build_duration_array(90, 91),
        "more",
        IsAccurate=[True, True],
    )
    write_export(tmp_path / "in/laps", 2, pa.array([90, 91]))
    report_df = sync_downloads(spark, output_dir, str(tmp_path / "in"))
    assert report_df.dropna(subset="fault").select("round", "fault").collect() == [
        (2, "no_duration_unit")
    ]
    errors_df = SeasonRun(
        spark, output_dir, SeasonOptions(skip_pace_only=True)
    ).faults()
    assert_same_rows(
        errors_df.select("round", "error").collect(), [(1, "bad_file"), (2, "bad_file")]
    )


def test_sync_raises_on_missing_directory_but_accepts_empty_directory(
    spark, tmp_path, output_dir
):
    with pytest.raises(FileNotFoundError):
        sync_downloads(spark, output_dir, str(tmp_path / "mistyped"))
    (tmp_path / "empty").mkdir()
    assert (
        sync_downloads(spark, output_dir, str(tmp_path / "empty")).isEmpty()
        and outcomes(spark, output_dir) == []
    )


def test_single_year_run_prunes_other_year_partitions(spark, source, output_dir):
    for kind in ("laps", "pages"):
        shutil.copytree(
            source / kind / SEASON_PARTITION, source / kind / "series_id=1/year=2022"
        )
    sync_downloads(spark, output_dir, str(source))
    other_year_files = list(Path(output_dir).glob("*/*/season=2022/*/*.parquet"))
    for file in other_year_files:
        file.write_text("no Parquet")
    assert {file.parts[-5] for file in other_year_files} >= {
        "timing_laps.parquet",
        "lap_pages.parquet",
    }
    assert (
        plans.season_features(
            spark, output_dir, options=SeasonOptions(2021, 2021)
        ).count()
        == 7
    )
