"""Tests that the on-track pass join scales by adding partitions rather than increasing their size."""

from stintwise.operators.groups import TASK_ROWS_SETTING
from stintwise.reports import on_track_passes
from stintwise.session import override_settings
from tests.builders import make_lap, write_tables
from tests.compare import assert_matches_sql_definition


def test_join_partition_count_scales_with_position_changes(spark, tmp_path):
    positions = [("AAA", 1, 1), ("BBB", 1, 2), ("AAA", 2, 2), ("BBB", 2, 1)]
    laps = [
        make_lap(driver, lap_number, position=position, round=round_number)
        for round_number in range(30)
        for driver, lap_number, position in positions
    ]
    data_dir = write_tables(tmp_path, timing_laps=laps)
    large_input_conf = {
        TASK_ROWS_SETTING: "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with override_settings(
        spark, {**large_input_conf, "spark.sql.shuffle.partitions": "2"}
    ):
        passes_df = on_track_passes(spark, data_dir)
        assert passes_df.rdd.getNumPartitions() >= len(laps) / 8
        assert_matches_sql_definition(passes_df, data_dir, "on_track_passes")
