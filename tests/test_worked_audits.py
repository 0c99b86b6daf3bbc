"""Audit tests on small handwritten datasets with manually computed expected results. The invalid input is synthetic."""

import json

from pyspark.sql import functions as F

from stintwise import audits, plans
from stintwise.audits.reconciliation import match_drivers
from stintwise.operators.groups import join_many_to_many
from stintwise.options import PACE_ONLY_FEED
from tests.builders import (
    NOON,
    SEASON_2021,
    make_laps,
    create_dataframe,
    make_lap,
    build_page,
    make_page_body,
    build_saved_file,
    build_timed_laps,
    write_tables,
)
from tests.compare import assert_same_rows, assert_season_rows


def write_two_feeds(data_dir) -> str:
    """Write feeds where AAA matches alder and BBB matches birch. CCC shares one lap time with alder, whose best match is AAA."""
    laps = make_laps("AAA", [90, 91, 92, 93]) + make_laps(
        "BBB", [90, 95, 96, 97], start_s=10, position=2
    )
    laps[3]["lap_time_ms"], laps[7]["lap_time_ms"] = None, 0
    laps += [make_lap("CCC", 2, 91, position=3), make_lap("CCC", 2, 91, position=3)]
    body = make_page_body(
        build_timed_laps(
            alder=["1:30", "1:31", "1:32", "1:34", "1:35"],
            birch=["1:30", "1:35", "1:36.5"],
        )
    )
    return write_tables(data_dir, timing_laps=laps, lap_pages=[build_page(body)])


def test_driver_matching_and_reconciliation_across_feeds(spark, tmp_path):
    data_dir = write_two_feeds(tmp_path)
    assert_season_rows(
        audits.match_drivers_across_feeds(spark, data_dir),
        [
            ("AAA", "alder", 3, 1, True),
            ("BBB", "birch", 2, 1, True),
            ("CCC", "alder", 1, 0, False),
        ],
    )
    assert_season_rows(
        audits.feed_pace_comparison(spark, data_dir),
        [
            (1, "AAA", "Alder", "alder", 2, 91.5, 91.5, 5, 92.0, 92 / 91.5),
            (1, "BBB", "Alder", "birch", 2, 95.5, 95.5, 3, 95.0, 95 / 95.5),
            (1, "CCC", "Alder", None, 1, 91.0, 91.0, None, None, None),
        ],
    )
    assert_season_rows(
        audits.feed_lap_reconciliation(spark, data_dir), [(1, 5, 1, 2, 2, 500)]
    )


def test_consolidation_uses_first_positive_lap_time(spark, tmp_path):
    assert_season_rows(
        audits.consolidate_lap_feeds(spark, write_two_feeds(tmp_path))
        .where("lap_number > 2")
        .drop("round", "row_id"),
        [
            ("AAA", 3, 92_000, "timing", False),
            ("AAA", 4, 94_000, "pace_only", False),
            ("AAA", 5, 95_000, "pace_only", False),
            ("BBB", 3, 96_000, "timing", True),
            ("BBB", 4, 97_000, "clock", False),
        ],
    )


def test_skewed_lap_time_join_key_is_distributed_across_tasks(spark, group_limit):
    cars_df = spark.range(2000).select(F.lit(90_000).alias("lap_time_ms"), "id")
    laps = [
        make_lap(f"{car:03}", lap_number, 90 + car * (lap_number - 1))
        for car in range(200)
        for lap_number in (1, 2)
    ]
    laps_df = create_dataframe(spark, "timing_laps", laps)
    with group_limit(10_000):
        pairs_df = join_many_to_many(
            cars_df, cars_df.withColumnRenamed("id", "other"), ["lap_time_ms"]
        )
        rows_per_task = [
            row["count"]
            for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        matches_df = match_drivers(
            laps_df, laps_df.withColumnRenamed("driver", "driver_id")
        )
    assert sum(rows_per_task) == 2000**2 and max(rows_per_task) < 2000**2 / 4
    assert_season_rows(
        matches_df, [(f"{car:03}", f"{car:03}", 2, 1, True) for car in range(200)]
    )


def test_page_coverage(spark, tmp_path):
    body = make_page_body(build_timed_laps(alder=["1:30", "none"]), total="5")
    pages = [
        build_page(body),
        build_page(body),
        build_page("{", page_offset=2),
        build_page(None, round=2),
    ]
    pages += [
        build_page(
            make_page_body(build_timed_laps(alder=["1:30", "1:31"]), total="1"), round=3
        )
    ]
    assert_season_rows(
        audits.page_coverage_audit(spark, write_tables(tmp_path, lap_pages=pages)),
        [
            (1, 3, 1, 1, 5, 4, 2, 3),
            (2, 1, 0, 1, None, 0, 0, None),
            (3, 1, 0, 0, 1, 2, 2, 0),
        ],
    )


def test_lap_sequence(spark, tmp_path):
    time_ms_by_lap = {1: 90_000, 2: 180_001, 3: 270_003, 6: 999_000}
    laps = [
        make_lap("AAA", 2, 80, time_ms=1),
        *(
            make_lap("AAA", lap_number, time_ms=time_ms)
            for lap_number, time_ms in time_ms_by_lap.items()
        ),
    ]
    laps += [
        make_lap("BBB", 4, None),
        make_lap("BBB", 4),
        make_lap(None),
        make_lap("CCC", None),
    ]
    assert_season_rows(
        audits.lap_sequence_audit(spark, write_tables(tmp_path, timing_laps=laps)),
        [(1, "AAA", 5, 4, 2, 1, 1), (1, "BBB", 2, 1, 0, 0, 0)],
    )


def test_saved_feature_constraint_violations_are_counted_and_written(
    spark, tmp_path, output_dir
):
    csv_lines = [
        "year,Driver,valid_laps_n,lap_time_median_s,lap_time_p25_s,best5_median_s,error",
        "2021,sound,5,90,90,90,",
        "2021,none,0,,,,",
        "2021,holes,4,,89,88,",
        "2021,order,5,90,91,89,",
        "2021,,,,,,timed out",
    ]
    data_dir = write_tables(
        tmp_path, feature_files=[build_saved_file(PACE_ONLY_FEED, "\n".join(csv_lines))]
    )
    assert_season_rows(
        audits.saved_feature_checks(spark, data_dir, output_dir),
        [(PACE_ONLY_FEED, 4, 1, 1, 1, 1)],
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/offending_rows")
        .select("driver", "law")
        .collect(),
        [
            ("none", "bad_count"),
            ("holes", "bad_null"),
            ("holes", "bad_best5"),
            ("order", "bad_order"),
        ],
    )


def test_race_lists_are_flattened_and_invalid_lists_quarantined(
    spark, tmp_path, output_dir
):
    complete_race = {
        "round": " +2 ",
        "raceName": " Cup ",
        "date": "soon",
        "Circuit": {"circuitId": "ring"},
    }
    race_lists = [
        [complete_race, {"round": "2"}],
        [],
        [complete_race, {"round": "2.0"}],
    ]
    bodies = [
        *(
            json.dumps({"MRData": {"RaceTable": {"Races": races}}})
            for races in race_lists
        ),
        "{}",
        "<html>",
        None,
    ]
    rows = [
        {**SEASON_2021, "list_id": list_id, "fetched_at": NOON, "body": body}
        for list_id, body in enumerate(bodies)
    ]
    assert_season_rows(
        plans.flatten_race_list(
            spark, write_tables(tmp_path, race_lists=rows), output_dir
        ),
        [(0, 2, " Cup ", "ring", "soon"), (0, 2, None, None, None)],
    )
    quarantined_df = spark.read.parquet(
        f"{output_dir}/listed_races/quarantined=1"
    ).select("list_id", "fault")
    assert_same_rows(
        quarantined_df.collect(),
        [(2, "bad_round"), (3, "no_races"), (4, "not_json"), (5, "no_body")],
    )
