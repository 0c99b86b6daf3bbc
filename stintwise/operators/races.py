"""A DataFrame wrapper that tracks storage layout for per-race processing."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from stintwise.keys import RACE
from stintwise.operators.groups import GroupTransform, GroupLayout, apply_by_group_size
from stintwise.operators.resends import over_latest_laps


@dataclass(frozen=True)
class RaceRows:
    """A DataFrame keyed by race. With a stored table's `layout`, transforms can skip the size check and shuffle.

    Only operations that neither repartition rows nor add rows to a race are exposed, so the layout stays valid.
    """

    rows: DataFrame
    layout: GroupLayout = GroupLayout()

    def where(self, condition: Column) -> "RaceRows":
        return replace(self, rows=self.rows.where(condition))

    def having(self, *columns: str) -> "RaceRows":
        """Drop rows with a null in any of `columns`."""
        return replace(self, rows=self.rows.dropna(subset=columns))

    def narrowed(self, *columns: Column | str) -> "RaceRows":
        """Select only the race key and `columns`."""
        return replace(self, rows=self.rows.select(*RACE, *columns))

    def over_races(self, transform: GroupTransform) -> DataFrame:
        """Apply `transform` to all rows. It must process each race independently."""
        return apply_by_group_size(self.rows, RACE, transform, layout=self.layout)

    def over_latest_laps(
        self, transform: GroupTransform, required: tuple[str, ...] = ()
    ) -> DataFrame:
        """Apply `transform` to the latest version of each timing lap, ignoring rows with a null `required` column."""
        return over_latest_laps(self.rows, transform, required, self.layout)
