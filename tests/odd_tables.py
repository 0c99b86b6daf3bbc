"""Generate tables that cover many data quality issues in a few races. All data, including the errors, is synthetic."""

import csv
import io
import json
from datetime import timedelta
from itertools import groupby, product
from random import Random

from stintwise.options import DATASETS
from stintwise.sources.schemas import CSV_HEADER_NAMES, DATASET_COLUMNS
from tests.builders import (
    NOON,
    make_correction,
    build_event,
    export,
    make_lap,
    build_page,
    make_page_body,
    build_saved_file,
)

DRIVERS = ["AAA", "BBB", "aaa", "ÅKE", "DDD", "EEE", "FFF"]
TEAMS = ["Alder", "Alder", "ALDER ", "Écurie, Birch", "Écurie, Birch", "Cedar", " "]
EVENT_NAMES = [
    "Alder Cup",
    ' The "Lakes", 200 ',
    "Two\nlines",
    "Grand Prix d'Été 杯",
    None,
]
MISSING_COLUMN_SETS = [
    (),
    (),
    (),
    (),
    (),
    ("stint", "tyre_life"),
    ("position",),
    ("is_accurate", "track_status"),
    ("time_ms",),
]
BAD_TIMES = [
    None,
    "",
    "59.123",
    "1:",
    "1:27.3d",
    " +1: 30.5 ",
    "-1:30",
    "0:1:31.25",
    "1:2:3:4",
    "1:3e1",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    races = [
        {"series_id": series_id, "year": year, "round": round_number}
        for series_id, year, round_number in product(
            (1, 2), (2019, 2021, 2022), (1, 2, 4, 10_001)
        )
    ]
    missing_columns_by_race = [rng.choice(MISSING_COLUMN_SETS) for _ in races]
    laps_by_race = [
        _generate_race_laps(rng, race, columns)
        for race, columns in zip(races, missing_columns_by_race)
    ]
    timing_laps = [
        row for race_laps in laps_by_race if rng.random() > 0.05 for row in race_laps
    ]
    return {
        "timing_laps": rng.sample(timing_laps, len(timing_laps)),
        "lap_exports": [
            export(*names, **race)
            for race, names in zip(races, missing_columns_by_race)
            if names or race["round"] > 1
        ],
        "lap_corrections": _generate_corrections(
            rng, [row for race_laps in laps_by_race[::3] for row in race_laps]
        ),
        "lap_pages": [
            row
            for race, race_laps in zip(races, laps_by_race)
            for row in _pages(rng, race, race_laps)
        ],
        "text_laps": [
            _generate_text_lap(rng, row)
            for race_laps in laps_by_race[:6]
            for row in race_laps
        ],
        "race_lists": _generate_race_lists(rng, races),
        "fresh_schedules": _generate_schedule(rng, races[:8] + races[12:]),
        "saved_schedules": _generate_schedule(rng, races[4:]),
        "feature_files": _generate_saved_files(rng),
    }


def _maybe_replace(rng: Random, probability: float, default, *alternatives):
    return rng.choice(alternatives) if rng.random() < probability else default


def _generate_race_laps(
    rng: Random, race: dict, missing_columns: tuple[str, ...]
) -> list[dict]:
    started_at = NOON + timedelta(days=rng.randrange(5), hours=11.7)
    resolution_ms = rng.choice([1, 1, 250])
    teams = rng.sample(TEAMS, len(TEAMS))
    laps = []
    for grid_index, driver in enumerate(rng.sample(DRIVERS, rng.randint(3, 6))):
        elapsed_ms = 700 * grid_index
        pit_lap = rng.randint(9, 14)
        pace_ms = 90_000 + 40 * DRIVERS.index(driver)
        for lap_number in range(1, _maybe_replace(rng, 0.2, 28, 2, 12, 19)):
            lap_time_ms = (
                pace_ms
                + round(rng.gauss(0, 500))
                + _maybe_replace(rng, 0.08, 0, 1_800, 2_600, 9_000, -95_000)
            )
            lap_time_ms -= lap_time_ms % resolution_ms
            elapsed_ms += abs(lap_time_ms) if lap_time_ms > 0 else pace_ms
            ended_at = started_at + timedelta(milliseconds=elapsed_ms)
            row = {
                "team": teams[grid_index],
                "time_ms": elapsed_ms,
                "stint": 1 + (lap_number > pit_lap),
                "tyre_life": lap_number - pit_lap * (lap_number > pit_lap),
                "compound": rng.choice(["SOFT", " soft", "HARD"]),
                "track_status": _maybe_replace(
                    rng, 0.04, "1", "4", "15", "67", "1.0", " 1", ""
                ),
                "is_accurate": rng.random() > 0.03,
                "pit_in_time_ms": elapsed_ms - 900 if lap_number == pit_lap else None,
                "pit_out_time_ms": (
                    elapsed_ms - 70_000 if lap_number == pit_lap + 1 else None
                ),
                "lap_end_at": ended_at,
                "received_at": ended_at
                + timedelta(
                    seconds=_maybe_replace(rng, 0.1, 1, -2, 60, 900, 3600, 90_000)
                ),
            }
            laps.append(make_lap(driver, lap_number, lap_time_ms / 1000, **race, **row))
    laps.sort(key=lambda row: (row["lap_number"], row["time_ms"]))
    for _, lap_group in groupby(laps, key=lambda row: row["lap_number"]):
        for position, row in enumerate(lap_group, start=1):
            row["position"] = position + _maybe_replace(rng, 0.05, 0, 1, 2)

    duplicate_laps = [
        make_lap(**{**row, "row_id": make_lap()["row_id"]})
        for row in rng.choices(laps, k=len(laps) // 12)
    ]
    for row in duplicate_laps:
        row["lap_time_ms"] += rng.choice([0, 0, 125])
    nullable_columns = [
        "team",
        "lap_time_ms",
        "time_ms",
        "position",
        "tyre_life",
        "compound",
        "track_status",
        "is_accurate",
    ]
    nullable_columns += [
        "lap_end_at",
        "pit_in_time_ms",
        *_maybe_replace(rng, 0.25, [], ["driver", "lap_number", "stint"]),
    ]
    rows = [row for row in laps + duplicate_laps if rng.random() > 0.02]
    return [
        row
        | {
            name: None
            for name in (
                *missing_columns,
                *(n for n in nullable_columns if rng.random() < 0.015),
            )
        }
        for row in rows
    ]


def _generate_corrections(rng: Random, laps: list[dict]) -> list[dict]:
    corrections = [
        make_correction(
            _maybe_replace(rng, 0.4, "upsert", "delete", "delete", "UPSERT", None),
            **{
                **row,
                "lap_time_ms": rng.choice([None, 90_125]),
                "driver": _maybe_replace(rng, 0.1, row["driver"], "NEW", None),
            },
            issued_at=NOON + timedelta(minutes=rng.randrange(3)),
        )
        for row in rng.choices(rng.sample(laps, 40), k=80)
    ]
    return corrections + corrections[::7]


def _generate_time_text(rng: Random, row: dict) -> str | None:
    minutes, milliseconds = divmod(
        abs(row["lap_time_ms"] or 0) + _maybe_replace(rng, 0.05, 0, 3, 4_000), 60_000
    )
    return _maybe_replace(
        rng, 0.08, f"{minutes}:{milliseconds / 1000:06.3f}", *BAD_TIMES
    )


def _generate_driver_id(rng: Random, row: dict) -> str | None:
    return _maybe_replace(rng, 0.03, f"id_{row['driver']}", None, "id_AAA")


def _pages(rng: Random, race: dict, laps: list[dict]) -> list[dict]:
    def generate_timing(row: dict) -> dict:
        position = _maybe_replace(
            rng, 0.05, str(row["position"] or ""), None, " +2 ", "0"
        )
        return {
            "driverId": _generate_driver_id(rng, row),
            "position": position,
            "time": _generate_time_text(rng, row),
        }

    numbered_laps = sorted(
        (row for row in laps if row["lap_number"]), key=lambda row: row["lap_number"]
    )
    lap_entries = [
        {"number": str(lap_number), "Timings": [generate_timing(row) for row in rows]}
        for lap_number, rows in groupby(
            numbered_laps, key=lambda row: row["lap_number"]
        )
    ]
    valid_bodies = [
        make_page_body(lap_entries[:9] + [{"number": "99"}], str(len(laps))),
        make_page_body(lap_entries[8:], " 12 "),
    ]
    redundant_bodies = [
        valid_bodies[0],
        make_page_body([]),
        '{"MRData": {"total": "0", "RaceTable": {"Races": []}}}',
    ]
    invalid_bodies = [None, valid_bodies[0][:-1], valid_bodies[0] + "x", "<html>"]
    invalid_bodies += [
        make_page_body([], "many"),
        make_page_body([], None),
        '{"MRData": {"total": "1"}}',
    ]
    invalid_bodies += [
        make_page_body([{"number": "L1"}]),
        make_page_body([{"number": "1", "Timings": [{"position": "3.0"}]}]),
    ]
    bodies = _maybe_replace(rng, 0.15, valid_bodies, []) + [
        _maybe_replace(rng, 0.3, rng.choice(redundant_bodies), *invalid_bodies)
    ]
    return [
        build_page(body, **race, page_offset=rng.choice([0, 100, 200]))
        for body in bodies
    ]


def _generate_text_lap(rng: Random, row: dict) -> dict:
    return row | {
        "lap": _maybe_replace(
            rng, 0.002, f" {row['lap_number'] or 0}", None, "", "L7", "99999999999"
        ),
        "position": _maybe_replace(rng, 0.002, str(row["position"] or ""), "3.0", "R"),
        "driver_id": _generate_driver_id(rng, row),
        "lap_time": _generate_time_text(rng, row),
    }


def _generate_race_lists(rng: Random, races: list[dict]) -> list[dict]:
    def generate_entry(round_number: int) -> dict:
        return {
            "round": _maybe_replace(rng, 0.04, f" {round_number}", "tba", None),
            "raceName": rng.choice([*EVENT_NAMES, " ALDER cup"]),
            "Circuit": rng.choice(
                [
                    None,
                    {},
                    {"circuitId": "alder"},
                    {"circuitId": "birch"},
                    {"circuitId": "Zed"},
                ]
            ),
        }

    def generate_body() -> str | None:
        entries = [
            generate_entry(round_number)
            for round_number in rng.sample([1, 2, 4, 7, 10_001], 4)
        ]
        return _maybe_replace(
            rng,
            0.15,
            json.dumps({"MRData": {"RaceTable": {"Races": entries}}}),
            None,
            '{"MRData":',
        )

    return [
        {**race, "list_id": list_id, "fetched_at": NOON, "body": generate_body()}
        for list_id, race in enumerate(races[::2])
    ]


def _generate_schedule(rng: Random, races: list[dict]) -> list[dict]:
    return [
        build_event(
            _maybe_replace(rng, 0.15, race["round"], None, 0, 3),
            rng.choice(EVENT_NAMES),
            **race,
            event_format=_maybe_replace(
                rng, 0.4, "conventional", " Sprint_Shootout", "SPRINT", "testing", None
            ),
            has_format=rng.random() > 0.1,
        )
        for race in races + rng.sample(races, 8)
    ]


def _generate_saved_files(rng: Random) -> list[dict]:
    def generate_value(column: str, dataset: str, year: int) -> object:
        defaults = {
            "year": year,
            "round": rng.choice([1, 2, 9]),
            "dataset": dataset,
            "error": "",
        }
        defaults |= {
            "event": rng.choice(EVENT_NAMES),
            "driver": rng.choice(DRIVERS),
            "team": rng.choice(TEAMS),
        }
        metric_value = rng.choice(
            ["0", "4", "30.0"] if column.endswith("_n") else ["90.5", "91", "9.125e1"]
        )
        return _maybe_replace(rng, 0.08, defaults.get(column, metric_value), "", "?")

    def generate_csv(dataset: str, year: int) -> str:
        columns = [
            name
            for name in DATASET_COLUMNS[dataset][1:] + ["remark"]
            if rng.random() > 0.1
        ]
        rng.shuffle(columns)
        records = [
            [generate_value(name, dataset, year) for name in columns]
            for _ in range(rng.randrange(9))
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\r\n\r\n"])
        )
        writer.writerow(CSV_HEADER_NAMES.get(name, name) for name in columns)
        writer.writerows(
            _maybe_replace(rng, 0.06, record, record[:3], record + [""])
            for record in records
        )
        csv_text = buffer.getvalue()
        return _maybe_replace(
            rng, 0.15, csv_text, "", "\r\n", csv_text + '1,"cut', csv_text.rstrip()
        )

    return [
        build_saved_file(
            _maybe_replace(rng, 0.1, dataset, "drafts"),
            generate_csv(dataset, year),
            f"{year}{suffix}",
            series_id,
        )
        for series_id, dataset, year in product((1, 2), DATASETS, (2020, 2021))
        for suffix in (".csv", " copy.csv", ".csv.bak")
    ]
