"""Tests for the physical plan properties that determine job performance on a cluster."""

import re

import pytest

from stintwise import SeasonOptions
from stintwise.cli import JOBS
from stintwise.plans.season import SeasonRun
from stintwise.session import override_settings


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan. Auto-broadcast is disabled to simulate large inputs."""

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


def find_plan_nodes(plan: str, node_name: str) -> list[str]:
    return re.findall(
        rf"^\(\d+\) {node_name}.*?(?=\n\n)", plan, re.MULTILINE | re.DOTALL
    )


@pytest.mark.parametrize(
    "job",
    [
        "clean_air_features",
        "clean_gap_sweep",
        "clean_median_bootstrap",
        "corrected_driver_pace",
        "lap_exclusion_funnel",
        "lap_sequence_audit",
        "pace_only_features",
        "pit_stop_losses",
        "stint_pace_shifts",
        "stint_summary",
        "stint_trim_variants",
        "text_lap_features",
        "traffic_spells",
        "traffic_trains",
        "tyre_degradation",
    ],
)
def test_jobs_shuffle_laps_once_and_avoid_python_udfs(spark, tiny_dir, plan_of, job):
    plan = plan_of(JOBS[job](spark, tiny_dir))
    assert (
        len(
            [
                node
                for node in find_plan_nodes(plan, "Exchange")
                if "absent_columns" not in node
            ]
        )
        == 1
    )
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )


def test_clean_air_features_prunes_unused_columns(spark, tiny_dir, plan_of):
    assert not re.search(
        "tyre_life|compound|received_at",
        plan_of(JOBS["clean_air_features"](spark, tiny_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        "pace_only_features",
        "page_coverage_audit",
        "feed_lap_reconciliation",
        "race_error_rows",
    ],
)
def test_each_page_is_parsed_once(spark, tiny_dir, plan_of, job):
    assert plan_of(JOBS[job](spark, tiny_dir)).count("from_json") == 1


def test_year_and_round_filters_are_pushed_down_to_every_scan(spark, tiny_dir, plan_of):
    scans = find_plan_nodes(
        plan_of(
            SeasonRun(spark, tiny_dir, SeasonOptions(2021, 2022, (1, 3))).results()
        ),
        "Scan parquet",
    )
    assert scans and all(
        "GreaterThanOrEqual(year,2021)" in scan and "In(round, [1,3])" in scan
        for scan in scans
    )


def test_season_run_shuffles_laps_and_pages_once_each(spark, tiny_dir, plan_of):
    exchanges = find_plan_nodes(
        plan_of(SeasonRun(spark, tiny_dir).results()), "Exchange"
    )
    assert [
        sum(column in exchange for exchange in exchanges)
        for column in ("lap_time_ms", "body")
    ] == [1, 1]


def test_fastest_clean_laps_applies_partial_limit_before_shuffle(
    spark, tiny_dir, plan_of
):
    limit_nodes = find_plan_nodes(
        plan_of(JOBS["fastest_clean_laps"](spark, tiny_dir)), "WindowGroupLimit"
    )
    assert any("Partial" in node for node in limit_nodes)
