"""Tests that matching drivers across feeds shuffles lap times only once."""

from stintwise.audits import reconciliation
from stintwise.workspace import checkpoint
from tests.builders import make_laps, create_dataframe, make_lap
from tests.compare import assert_season_rows, get_shuffle_columns


def test_match_drivers_shuffles_lap_times_once_and_counts_duplicate_laps_once(
    spark, monkeypatch
):
    shuffles = []

    def checkpoint_spy(df):
        shuffles.extend(get_shuffle_columns(df))
        return checkpoint(df)

    monkeypatch.setattr(reconciliation, "checkpoint", checkpoint_spy)
    timing_df = create_dataframe(
        spark,
        "timing_laps",
        [
            *make_laps("AAA", [90, 91]),
            make_lap("AAA", 2, 91),
            make_lap("AAA", 2, 95),
            make_lap("BBB"),
        ],
    )
    pace_only_df = create_dataframe(
        spark,
        "timing_laps",
        [
            *make_laps("alder", [90, 91]),
            make_lap("alder", 2, 95),
            make_lap("alder", 1, 90),
        ],
    )
    matches_df = reconciliation.match_drivers(
        timing_df, pace_only_df.withColumnRenamed("driver", "driver_id")
    )
    assert_season_rows(
        matches_df, [("AAA", "alder", 2, 0, True), ("BBB", "alder", 1, 0, False)]
    )
    assert sum("lap_time_ms" in columns for columns in shuffles) == 1
