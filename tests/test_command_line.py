"""End-to-end CLI tests, from downloaded files to CSV exports."""

import csv
import json
from datetime import timedelta
from pathlib import Path

import pandas as pd
import pytest

from stintwise.cli import JOBS, main
from stintwise.options import PACE_ONLY_FEED, TIMING_FEED
from stintwise.sources.tables import read_table
from stintwise.sources.timing_export import conform_lap_export
from tests.builders import NOON, make_lap, make_page_body, build_timed_laps, write_rows

SEASON_PARTITION = "series_id=3/year=2021"


def write_file(path: Path, text: str = "") -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return path


def read_comparison(output_dir: str, *columns: str) -> list[tuple]:
    part_files = sorted(Path(output_dir, "comparison").glob("*.csv"))
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    ]
    return [tuple(row[name] for name in columns) for row in rows]


def test_import_and_run_season(spark, tmp_path, output_dir):
    laps_pdf = pd.DataFrame(
        {
            "Driver": "AAA",
            "LapNumber": [1.0, 2.0, 3.0, 4.0],
            "LapTime": pd.to_timedelta([95, 90.25, 90.75, None], unit="s"),
            "Stint": 1.0,
        }
    )
    laps_pdf.to_parquet(
        write_file(tmp_path / "laps" / SEASON_PARTITION / "round=1" / "laps.parquet")
    )
    write_file(
        tmp_path / "pages" / SEASON_PARTITION / "round=1" / "0.json",
        make_page_body(build_timed_laps(alder=["1:30", "1:32"])),
    )
    schedule_csv = (
        'RoundNumber,EventName,EventFormat\n0,Test,testing\n1.0,"A, B",sprint\n'
    )
    write_file(tmp_path / "schedules" / SEASON_PARTITION / "all.csv", schedule_csv)
    race_list = {"MRData": {"RaceTable": {"Races": [{"round": "1"}]}}}
    write_file(
        tmp_path / "race-lists" / SEASON_PARTITION / "list.json", json.dumps(race_list)
    )
    write_file(
        tmp_path / "season-files" / "series_id=3" / TIMING_FEED / "2020 copy.csv",
        "year,Driver\n2020,OLD\n",
    )

    data_args = ["--data", str(tmp_path / "data")]
    for kind in (
        "laps",
        "pages",
        "schedules",
        "race-lists",
        "season-files",
        "laps",
        "pages",
    ):
        main(
            ["import", kind, str(tmp_path / kind), *data_args, "--duration-unit", "ns"]
        )
    main(
        [
            "season",
            *data_args,
            "--output",
            output_dir,
            "--first-year",
            "2021",
            "--last-year",
            "2021",
            "--clean-gap-s",
            "1",
        ]
    )

    assert read_comparison(
        output_dir,
        "event",
        "dataset",
        "Driver",
        "valid_laps_n",
        "lap_time_median_s",
        "clean_gap_s",
    ) == [
        ("A, B", TIMING_FEED, "AAA", "2", "90.5", "1.0"),
        ("A, B", PACE_ONLY_FEED, "alder", "2", "91.0", ""),
    ]
    assert read_table(spark, data_args[1], "feature_files").first()[1:4] == (
        3,
        TIMING_FEED,
        "2020 copy.csv",
    )

    main(["run", "calendar_reconciliation", *data_args, "--output", output_dir])
    assert (
        spark.read.parquet(f"{output_dir}/calendar_reconciliation.parquet")
        .first()
        .status
        == "unnamed"
    )

    with pytest.raises(SystemExit, match="series 3 in 2022"):
        main(["season", *data_args, "--output", output_dir, "--require", "3", "2022"])


def test_rebuild_from_csv_directory(spark, tmp_path, output_dir):
    write_file(
        tmp_path / "saved" / PACE_ONLY_FEED / "2020.csv",
        "Driver,year\r\nalder,2020\r\n",
    )
    write_file(tmp_path / "saved" / PACE_ONLY_FEED / "2021.csv", "\r\n")
    write_file(
        tmp_path / "saved" / TIMING_FEED / "2020.csv",
        "year,Driver,valid_laps_n\r\n2020,AAA,30.0\r\n",
    )
    write_file(tmp_path / "saved" / TIMING_FEED / "2021.csv")

    main(["rebuild", "--files", str(tmp_path / "saved"), "--output", output_dir])
    expected = [(TIMING_FEED, "AAA", "30"), (PACE_ONLY_FEED, "alder", "")]
    assert read_comparison(output_dir, "dataset", "Driver", "valid_laps_n") == expected


def test_follow_processes_backlog_then_only_new_files_on_restart(
    spark, tmp_path, output_dir
):
    command = [
        "follow",
        "gaps",
        str(tmp_path / "inbox"),
        "--data",
        str(tmp_path),
        "--output",
        output_dir,
    ]
    for position in (1, 2, 3):
        lap = make_lap(position=position, time_ms=1500 * position, lap_end_at=NOON)
        write_rows(tmp_path / "inbox" / f"{position}.parquet", "timing_laps", [lap])
        main(command)
    gaps_df = spark.read.parquet(f"{output_dir}/gaps").select(
        "position", "gap_ms", "batch_id"
    )
    assert sorted(gaps_df.collect()) == [(2, 1500, 1), (3, 1500, 2)]


def test_conform_lap_export_converts_types(spark):
    export_df = spark.createDataFrame(
        [
            (
                1,
                2021,
                1,
                timedelta(minutes=1, seconds=27.345),
                12.5,
                float("nan"),
                1.0,
                4.0,
                float("nan"),
            )
        ],
        "series_id int, year int, round int, LapTime interval day to second, Time double, Position double, "
        "TrackStatus double, PitInTime double, PitOutTime double",
    )
    feed = conform_lap_export(export_df)
    lap = feed.laps.first()
    assert (lap.lap_time_ms, lap.time_ms, lap.position, lap.track_status) == (
        87_345,
        None,
        None,
        "1.0",
    )
    assert lap.pit_in_time_ms is not None and lap.pit_out_time_ms is None
    assert {"stint", "is_accurate"} <= set(feed.exports.first().absent_columns)


def test_invalid_rounds_fail_argument_parsing(capsys):
    with pytest.raises(SystemExit):
        main(["season", "--data", "unused", "--output", "unused", "--rounds", "1,x"])
    assert "--rounds" in capsys.readouterr().err


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS) and all(
        line.endswith(".") for line in lines
    )
