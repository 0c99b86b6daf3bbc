"""Helpers for the season results table, whose schema is shared by both feeds' driver rows and error rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.keys import RACE
from stintwise.options import DATASETS
from stintwise.sources.schemas import RESULT_TYPES

NO_INPUT = "no_input"
BAD_FILE = "bad_file"
BAD_KEY = "bad_key"
BAD_PAGE = "bad_page"
BAD_ROW = "bad_row"


def is_reportable() -> Column:
    """Match rows with metrics or an error, excluding placeholders that only record that a race had input."""
    return (F.col("valid_laps_n") > 0) | F.col("error").isNotNull()


def attach_calendar(
    outcomes: DataFrame, calendar: DataFrame, dataset: str
) -> DataFrame:
    """Keep outcomes of scheduled races and add the event name. Races with no outcomes get a `no_input` error."""
    scheduled = calendar.join(
        outcomes.withColumn("has_input", F.lit(True)), RACE, "left"
    )
    error = F.when(F.col("has_input"), F.col("error")).otherwise(NO_INPUT)
    return scheduled.withColumns({"dataset": F.lit(dataset), "error": error}).drop(
        "has_input"
    )


def to_result_schema(df: DataFrame) -> DataFrame:
    """Conform `df` to the shared result schema, filling missing columns with typed nulls."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            name if name in existing_columns else F.lit(None).cast(dtype).alias(name)
            for name, dtype in RESULT_TYPES.items()
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def feed_sort_key(column: str) -> Column:
    """Return a sort key that orders the timing feed before the pace-only feed."""
    return F.array_position(F.lit(list(DATASETS)), F.col(column))
