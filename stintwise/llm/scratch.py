"""Intermediate tables for operator steps, kept in shared storage so executor loss recomputes at most one step."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from stintwise.session import override_settings
from stintwise.workspace import output_folder, temporary_folder

STEP_SETTINGS = {
    # Shuffle files account for most disk usage and are never read again once a step's table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys across tasks when joining saved tables, regardless of downstream operators.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def save_step(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a new directory and return a DataFrame that reads from it."""
    with override_settings(df.sparkSession, STEP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_durable(df: DataFrame) -> DataFrame:
    """Materialize `df` in a new shared directory that outlives the operator, whose lazy result still depends on it."""
    return save_step(df, output_folder(df.sparkSession, None, "corpus"))


class ScratchSpace:
    """Stores temporary tables under a single directory."""

    def __init__(self, folder: str) -> None:
        self._folder, self._numbers = folder, count()

    def save(self, df: DataFrame) -> DataFrame:
        return save_step(df, f"{self._folder}/{next(self._numbers)}")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a `ScratchSpace` in a new shared directory that is deleted on exit."""
    with temporary_folder(spark) as folder:
        yield ScratchSpace(folder)
