"""Options that control what a run computes."""

from dataclasses import dataclass

# Identifiers for the timing and pace-only feeds, used in the `dataset` column and in directory names.
TIMING_FEED = "fastf1"
PACE_ONLY_FEED = "ergast"
DATASETS = (TIMING_FEED, PACE_ONLY_FEED)


@dataclass(frozen=True)
class CleanAirOptions:
    """Options for selecting laps representative of a driver's pace and classifying them as clean air.

    Attributes:
        clean_gap_s: A lap is in clean air when the gap to the car ahead exceeds this many seconds.
        drop_first_lap_in_stint: Exclude each stint's first valid lap, which is run on cold tyres.
        drop_last_lap_in_stint: Exclude each stint's last valid lap, on which drivers push before they pit.
    """

    clean_gap_s: float = 2.0
    drop_first_lap_in_stint: bool = True
    drop_last_lap_in_stint: bool = False


@dataclass(frozen=True)
class SeasonOptions:
    """Options for selecting the races and feeds in a season run.

    Attributes:
        first_year: First season of the run.
        last_year: Last season of the run, inclusive.
        rounds: Rounds to process in each season; empty means all rounds.
        skip_pace_only: Skip reading the pace-only feed.
        clean_air: Lap cleaning options for the timing feed.
    """

    first_year: int = 2020
    last_year: int = 2025
    rounds: tuple[int, ...] = ()
    skip_pace_only: bool = False
    clean_air: CleanAirOptions = CleanAirOptions()

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    @property
    def datasets(self) -> tuple[str, ...]:
        return (TIMING_FEED,) if self.skip_pace_only else DATASETS


def parse_rounds(text: str) -> tuple[int, ...]:
    """Parse comma-separated rounds into a sorted, deduplicated tuple, ignoring whitespace and empty items."""
    try:
        return tuple(sorted(set(map(int, filter(str.strip, text.split(","))))))
    except ValueError:
        raise ValueError(
            f"rounds must be integers separated by commas, got {text!r}"
        ) from None
