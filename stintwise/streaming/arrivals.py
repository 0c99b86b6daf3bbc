"""A Parquet log of the rows a stream has delivered and not retracted, for jobs that need a race's earlier rows.

Late rows must never be dropped, so a state store would have to retain every lap indefinitely. Files add no
processing cost until a micro-batch touches their races again.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stintwise.keys import RACE
from stintwise.operators.joins import join_null_safe, materialize_keys
from stintwise.streaming.runtime import LiveTable, StreamTarget
from stintwise.streaming.versions import (
    RACE_VERSION,
    replace_older_versions,
    upsert_latest_versions,
    with_version,
)


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream.

    Attributes:
        batch_id: The batch id, which stays the same if the batch is retried after a crash.
        rows: The rows in this batch, excluding those of superseded versions.
        races: The races those rows belong to, each with its `version`.
        history: All rows received so far for those versions. `is_new` flags the rows from this batch.
    """

    batch_id: int
    rows: DataFrame
    races: DataFrame
    history: DataFrame


class MicroBatchLog:
    """Stores the rows of each race's latest version, deduplicated by `id_column` if one is given.

    Use `bulk=False` for a stream of aggregates: its few rows span many partitions and are consolidated before writing.
    """

    def __init__(
        self,
        stream: DataFrame,
        target: StreamTarget,
        name: str,
        id_column: str | None = None,
        bulk: bool = True,
    ) -> None:
        schema = StructType(list(with_version(stream).schema)).add("batch_id", "long")
        self._table = target.table(
            stream.sparkSession, f"arrivals/{name}", [*RACE, "batch_id"], schema, bulk
        )
        self._id_column = id_column

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a batch. This writes its rows, does part of the compaction, and reads only its races' buckets."""
        rows = with_version(batch_df).withColumn("batch_id", F.lit(batch_id))
        upsert_latest_versions(
            self._table,
            self._without_repeats(rows, batch_id) if self._id_column else rows,
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> MicroBatch:
        """Append a batch and return its stored rows along with the history of its races."""
        self.append(batch_df, batch_id)
        logged_rows = (
            self._table.near(batch_df)
            .read()
            .withColumn("is_new", F.col("batch_id") == batch_id)
            .drop("batch_id")
        )
        new_rows = logged_rows.where("is_new").drop("is_new")
        races, _ = materialize_keys(new_rows.select(*RACE_VERSION).distinct())
        return MicroBatch(
            batch_id, new_rows, races, logged_rows.join(races, RACE, "left_semi")
        )

    def history(self, races: DataFrame) -> DataFrame:
        return self._logged(races).drop("batch_id")

    def _logged(self, races: DataFrame) -> DataFrame:
        races, _ = materialize_keys(races.select(*RACE).distinct())
        return self._table.near(races).read().join(races, RACE, "left_semi")

    def _without_repeats(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate within and across batches. Keys are compared first, so only races with duplicates shuffle rows."""
        dedup_keys = [*RACE_VERSION, self._id_column]
        existing_keys = (
            self._logged(rows).where(F.col("batch_id") != batch_id).select(*dedup_keys)
        )
        key_counts = (
            rows.select(*dedup_keys).union(existing_keys).groupBy(*dedup_keys).count()
        )
        races_with_duplicates, race_count = materialize_keys(
            key_counts.where(F.col("count") > 1).select(*RACE).distinct()
        )
        if not race_count:
            return rows
        unique_rows, rows_to_dedup = (
            join_null_safe(rows, races_with_duplicates, RACE, how)
            for how in ("left_anti", "left_semi")
        )
        return unique_rows.unionByName(
            rows_to_dedup.dropDuplicates(dedup_keys).join(
                existing_keys, dedup_keys, "left_anti"
            )
        )


class Quarantine:
    """Stores a job's invalid rows in the table `name`. `select_invalid` returns them with their race and `version`.

    The table holds only current failures: a version's rows are removed when a newer version arrives.
    """

    def __init__(
        self,
        stream: DataFrame,
        target: StreamTarget,
        name: str,
        select_invalid: Callable[[DataFrame], DataFrame],
    ) -> None:
        schema = StructType(list(select_invalid(with_version(stream)).schema)).add(
            "batch_id", "long"
        )
        self._table = target.table(
            stream.sparkSession, name, [*RACE, "batch_id"], schema
        )
        self._pick = select_invalid

    def take(self, batch: MicroBatch) -> None:
        invalid_rows = self._pick(batch.rows).withColumn(
            "batch_id", F.lit(batch.batch_id)
        )
        replace_older_versions(self._table, invalid_rows, batch.races)

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")


def start_batch_query(
    stream: DataFrame,
    target: StreamTarget,
    name: str,
    process_batch: Callable[[MicroBatch], None],
    id_column: str | None = None,
    bulk: bool = True,
) -> StreamingQuery:
    """Append each batch to the log `name`, optionally deduplicated by `id_column`, and pass it to `process_batch`."""
    log = MicroBatchLog(
        stream, target, name, id_column if target.repeats_within else None, bulk
    )
    return target.each_batch(
        stream,
        name,
        lambda batch_df, batch_id: process_batch(log.add(batch_df, batch_id)),
    )


def stream_race_updates(
    stream: DataFrame,
    target: StreamTarget,
    name: str,
    schema: str,
    compute: Callable[[MicroBatch], DataFrame],
    id_column: str | None = None,
    bulk: bool = True,
) -> LiveTable:
    """After each batch, overwrite the affected races in the table `name` with the result of `compute`."""
    table = target.table(stream.sparkSession, name, RACE, schema)

    def overwrite_races(batch: MicroBatch) -> None:
        table.replace(compute(batch), batch.races)

    return LiveTable(
        table.read,
        [start_batch_query(stream, target, name, overwrite_races, id_column, bulk)],
    )


def infer_result_schema(
    stream: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> StructType:
    """Infer the schema of `transform` applied to `MicroBatch.history`, before any batch has arrived."""
    return transform(stream.withColumn("is_new", F.lit(True))).schema
