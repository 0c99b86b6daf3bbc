"""Per-race jobs use a stored table's bucketing and size statistics, and return the same results as on plain Parquet."""

import re

import pytest
from pyspark.sql import functions as F

from stintwise import SeasonOptions, plans
from stintwise.cli import JOBS
from stintwise.keys import RACE
from stintwise.operators.groups import GroupLayout
from stintwise.plans.pages import PAGE_KEYS
from stintwise.session import override_settings
from stintwise.sources.schemas import TABLE_SCHEMAS
from stintwise.sources.tables import read_races, read_table, table_path, writable_table
from tests.builders import (
    make_laps,
    build_event,
    create_dataframe,
    build_page,
    write_tables,
)
from tests.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    get_shuffle_columns,
)

SHUFFLE_FREE_JOBS = [
    "lap_sequence_audit",
    "neutralised_periods",
    "on_track_gap",
    "pace_only_features",
    "pit_stop_losses",
    "race_outlier_filter",
    "recover_stints",
    "stint_summary",
    "text_lap_features",
    "traffic_trains",
]


@pytest.fixture(scope="module")
def stored_dir(spark, odd_dir, tmp_path_factory) -> str:
    """Write both edge-case feeds as stored tables, then overwrite half of the races."""
    data_dir = str(tmp_path_factory.mktemp("stored"))
    for table in ("timing_laps", "lap_pages", "text_laps"):
        df = read_table(spark, odd_dir, table, with_notes=True)
        for batch_df in (df, df.where("round % 2 = 0")):
            writable_table(spark, data_dir, table, RACE).replace(batch_df)
    return data_dir


@pytest.mark.parametrize(
    "job", ["on_track_passes", "undercut_outcomes", "consolidate_lap_feeds"]
)
def test_job_with_downstream_joins_matches_sql_on_stored_tables(
    spark, odd_dir, stored_dir, job
):
    assert_matches_sql_definition(JOBS[job](spark, stored_dir), odd_dir, job)


def test_skewed_race_in_stored_pages_is_repartitioned(
    spark, odd_dir, stored_dir, group_limit
):
    with group_limit(2000):
        features_df = plans.pace_only_features(spark, stored_dir)
        assert any(
            "driver" in exchange for exchange in get_shuffle_columns(features_df)
        )
        assert_matches_sql_definition(features_df, odd_dir, "pace_only_features")


def test_skewed_race_is_repartitioned_and_bucketing_resumes_after_it_shrinks(
    spark, tmp_path, group_limit
):
    def replace_and_count_partitions(laps: list[dict]) -> int:
        writable_table(spark, str(tmp_path), "timing_laps", RACE).replace(
            create_dataframe(spark, "timing_laps", laps).withColumn("file_id", F.lit(0))
        )
        audit_df = JOBS["lap_sequence_audit"](spark, str(tmp_path))
        return len(
            {
                row[0]
                for row in audit_df.select(
                    F.spark_partition_id(), "clock_mismatches_n"
                ).collect()
            }
        )

    with group_limit(20):
        assert (
            replace_and_count_partitions(
                [lap for car in range(30) for lap in make_laps(f"D{car}", [90, 91])]
            )
            > 4
        )
        assert (
            replace_and_count_partitions(
                make_laps("AAA", [90, 91]) + make_laps("BBB", [90])
            )
            == 1
        )
        assert read_races(spark, str(tmp_path), "timing_laps").layout == GroupLayout(
            3, together=True
        )


@pytest.fixture(scope="module")
def crowded_dirs(spark, tmp_path_factory) -> tuple[str, str]:
    """Write three years of laps as both plain and stored tables. One skewed 2021 race has 60 laps; the rest have three."""
    races = [
        (year, round_number) for year in (2020, 2021, 2022) for round_number in (1, 2)
    ]
    laps = [
        lap
        for year, round_number in races
        for lap in make_laps("AAA", [90, 91, 92], year=year, round=round_number)
    ]
    laps += [
        lap
        for car in range(2, 21)
        for lap in make_laps(f"D{car}", [90, 91, 92], start_s=car**1.3, position=car)
    ]
    tables = {
        "timing_laps": laps,
        "fresh_schedules": [
            build_event(round_number, year=year) for year, round_number in races
        ],
    }
    plain_dir = write_tables(tmp_path_factory.mktemp("plain"), **tables)
    bucketed_dir = tmp_path_factory.mktemp("crowded")
    for table in TABLE_SCHEMAS.keys() - {"timing_laps"}:
        (bucketed_dir / f"{table}.parquet").symlink_to(table_path(plain_dir, table))
    laps_df = read_table(spark, plain_dir, "timing_laps", with_notes=True)
    for batch_df in (laps_df, laps_df.where("round = 2")):
        writable_table(spark, str(bucketed_dir), "timing_laps", RACE).replace(batch_df)
    return plain_dir, str(bucketed_dir)


def test_skewed_race_shuffles_only_its_own_year(spark, crowded_dirs, group_limit):
    def get_shuffled_years(plan, below_exchange: bool = False) -> set[str]:
        """Return the years of the lap files scanned below an Exchange node."""
        if (
            below_exchange
            and plan.nodeName().startswith("Scan parquet")
            and "driver" in plan.toString()
        ):
            partitions = plan.inputRDD().filePartitions()
            paths = [
                file.toString()
                for i in range(partitions.size())
                for file in partitions.apply(i).files()
            ]
            return set(re.findall(r"season=(\d+)", " ".join(paths)))
        children, below_exchange = (
            plan.children(),
            below_exchange or plan.nodeName() == "Exchange",
        )
        return set().union(
            *(
                get_shuffled_years(children.apply(i), below_exchange)
                for i in range(children.size())
            )
        )

    plain_dir, bucketed_dir = crowded_dirs
    with group_limit(20), override_settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        assert read_races(spark, bucketed_dir, "timing_laps").layout == GroupLayout(
            3, together=True, unless="year IN (2021)"
        )
        gaps_df = plans.gap_to_car_ahead(spark, bucketed_dir)
        assert get_shuffled_years(gaps_df._jdf.queryExecution().executedPlan()) == {
            "2021"
        }
        assert_matches_sql_definition(gaps_df, plain_dir, "gap_to_car_ahead")


@pytest.mark.parametrize("years", [(2020, 2022), (2021, 2021), (2022, 2022)])
def test_season_features_match_plain_table_when_one_stored_year_is_skewed(
    spark, crowded_dirs, group_limit, years
):
    plain_dir, bucketed_dir = crowded_dirs
    expected = plans.season_features(
        spark, plain_dir, options=SeasonOptions(*years)
    ).collect()
    with group_limit(20):
        assert_same_rows(
            plans.season_features(
                spark, bucketed_dir, options=SeasonOptions(*years)
            ).collect(),
            expected,
        )


def test_largest_race_size_tracks_incremental_page_upserts(spark, tmp_path):
    def upsert_and_get_size(
        *offsets: int | None, key: list[str] = PAGE_KEYS, **overrides
    ) -> int:
        pages_df = create_dataframe(
            spark,
            "lap_pages",
            [build_page("{}", page_offset=offset, **overrides) for offset in offsets],
        )
        writable_table(spark, str(tmp_path), "lap_pages", key).replace(pages_df)
        return read_races(spark, str(tmp_path), "lap_pages").layout.largest_n

    assert upsert_and_get_size(0, 1, key=RACE) == 2
    assert (
        upsert_and_get_size(2)
        == upsert_and_get_size(2)
        == upsert_and_get_size(0, year=1999)
        == 3
    )
    assert (upsert_and_get_size(None), upsert_and_get_size(None, 3)) == (4, 5)
