"""Streaming sources, sinks and query lifecycle management."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stintwise.session import override_settings, shuffle_partitions
from stintwise.sinks.keyed_table import KeyedTable
from stintwise.sinks.tables import DENSE_PARQUET
from stintwise.sources.schemas import TABLE_SCHEMAS
from stintwise.sources.tables import read_table
from stintwise.streaming.versions import (
    RACE_VERSION,
    compute_next_delivery,
    upsert_latest_versions,
    with_version,
)
from stintwise.workspace import checkpoint, folder_bytes, matching_paths, output_folder

MAX_BATCH_BYTES_SETTING = "spark.stintwise.maxBatchBytes"
DEFAULT_MAX_BATCH_BYTES = 16 << 30
# Approximate minimum file count per table and maximum fraction read per micro-batch, even for small tables.
MIN_DELIVERIES, MAX_BATCH_SHARE = 12, 0.45
FEED_BYTES_PER_BUCKET = 4 << 30
FEED_BYTES_PER_STATE_STORE = 64 << 20
# Keep input partitions small: each task sorts the laps it writes, which take ten times their on-disk size.
SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}
MAX_DELIVERY_ROWS = 500_000
_ADAPTIVE = "spark.sql.adaptive.enabled"
_PARTITIONS = "spark.sql.shuffle.partitions"

# State is never evicted without a watermark, so keep it on disk in RocksDB unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output waits on a watermark, so evicting expired ids can be deferred to the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """An output table and the streaming queries that write it. If set, `quarantined` reads the job's rejected rows."""

    read: Callable[[], DataFrame]
    queries: Sequence[StreamingQuery]
    quarantined: Callable[[], DataFrame] | None = None

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate, then read the table. If one query fails, the others are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamTarget:
    """A streaming job's trigger settings and the output directory for its tables and checkpoints.

    With a trigger `interval` such as "30 seconds", the job runs until it is stopped. Without one, it processes all
    available data in micro-batches and terminates.

    Rows are deduplicated by id and version. Jobs that store their input detect duplicates against it, however late
    they arrive. Jobs that store only aggregates keep ids in state for `repeats_within`. Set it to None to skip both
    checks for a feed with no duplicates; that choice must not change once the job has started.

    If the feed size is known, `feed_bytes` lets a new job size its buckets and state partitions accordingly.
    """

    output_dir: str
    interval: str | None = None
    repeats_within: str | None = "7 days"
    feed_bytes: int | None = None

    def table(
        self,
        spark: SparkSession,
        name: str,
        key_columns: Sequence[str],
        schema: StructType | str,
        bulk: bool = False,
    ) -> KeyedTable:
        """Return the job's table `name`. Set `bulk` if it has about as many rows as the feed."""
        num_buckets = (
            None
            if self.feed_bytes is None
            else self.feed_bytes // FEED_BYTES_PER_BUCKET + 1
        )
        return KeyedTable(
            spark,
            f"{self.output_dir}/{name}",
            key_columns,
            schema,
            buckets_n=num_buckets,
            bulk=bulk,
        )

    def once(self, df: DataFrame, id_column: str) -> DataFrame:
        """Add versions and deduplicate the stream. The watermark uses processing time, so no row is dropped as late."""
        if self.repeats_within is None:
            return with_version(df)
        timestamped_df = with_version(df).withColumn("_taken_at", F.current_timestamp())
        timestamped_df = timestamped_df.withWatermark("_taken_at", self.repeats_within)
        return timestamped_df.dropDuplicatesWithinWatermark(
            [*RACE_VERSION, id_column]
        ).drop("_taken_at")

    def append(self, df: DataFrame, name: str) -> StreamingQuery:
        """Append the stream to the table `name` with exactly-once semantics."""
        return self._start(
            df,
            df.writeStream.format("parquet").option(
                "path", f"{self.output_dir}/{name}"
            ),
            name,
        )

    def upsert(
        self, agg_df: DataFrame, name: str, key_columns: Sequence[str]
    ) -> LiveTable:
        """Upsert the changed rows of a streaming aggregation into the table `name` after each micro-batch.

        `agg_df` must be grouped by `key_columns`, starting with the race key, and by `version`. Excluded input must
        still report its version, in a group with a null key column. Such groups are filtered out on read.
        """
        table = self.table(agg_df.sparkSession, name, key_columns, agg_df.schema)
        query = self.each_batch(
            agg_df, name, lambda updates, _: upsert_latest_versions(table, updates)
        )
        return LiveTable(
            lambda: table.read().dropna(subset=key_columns).drop("version"), [query]
        )

    def each_batch(
        self, df: DataFrame, name: str, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `handler` on each cached micro-batch. It must be idempotent, as a crash replays the last batch."""
        spark = df.sparkSession
        # Stateful streams disable adaptive query execution. Spark then ignores the partitioning hint before a write,
        # and every task writes a file to every directory.
        session_settings = {
            _ADAPTIVE: spark.conf.get(_ADAPTIVE),
            _PARTITIONS: str(shuffle_partitions(spark)),
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                with override_settings(batch_df.sparkSession, session_settings):
                    handler(batch_df.persist(), batch_id)
            finally:
                batch_df.unpersist()

        return self._start(
            df, df.writeStream.outputMode("update").foreachBatch(process_batch), name
        )

    def _start(
        self, df: DataFrame, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        spark = df.sparkSession
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        defaults = STATE_SETTINGS | SCAN_SETTINGS
        partition_settings = {_PARTITIONS: str(self._state_stores_n(spark))}
        missing_settings = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        with override_settings(spark, missing_settings | partition_settings):
            return writer.option(
                "checkpointLocation", f"{self.output_dir}/progress/{name}"
            ).start()

    def _state_stores_n(self, spark: SparkSession) -> int:
        """Return the state partition count. Spark never coalesces them; each opens and commits a store per batch."""
        if self.feed_bytes is None:
            return shuffle_partitions(spark)
        min_partitions = min(
            shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        return max(min_partitions, ceil(self.feed_bytes / FEED_BYTES_PER_STATE_STORE))


def read_feed(
    spark: SparkSession, source_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from `source_dir`, using the table's declared schema plus an optional `version` column."""
    reader = spark.readStream.schema(_delivered_schema(table_name)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(source_dir)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    output_dir: str | None,
    columns: Sequence[str] = (),
) -> tuple[DataFrame, StreamTarget]:
    """Return an input table as a stream of several micro-batches, and a target that processes it once.

    The stream reads a staging directory. Each call appends the changes since the previous one: new rows, and a new
    version of each race with updated or deleted rows. This works regardless of how the table's files are rewritten,
    and after an interrupted staging write.

    The initial load copies every row, which dominates the runtime of a light job. If `columns` is given (including
    the id and race key), all others are null in that copy. A job that needs more columns causes races to be restaged.
    """
    output_dir = output_folder(spark, output_dir, f"{table_name}_stream")
    df = read_table(spark, data_dir, table_name)
    staging_dir = f"{output_dir}/deliveries/{table_name}"
    if matching_paths(spark, staging_dir):
        df = checkpoint(
            compute_next_delivery(
                df,
                spark.read.schema(_delivered_schema(table_name)).parquet(staging_dir),
                columns,
            )
        )
    elif columns:
        df = df.select(*columns)
    deliver(with_version(df), staging_dir)
    target = StreamTarget(
        output_dir, repeats_within=None, feed_bytes=folder_bytes(spark, staging_dir)
    )
    return read_deliveries(spark, staging_dir, table_name), target


def deliver(df: DataFrame, staging_dir: str) -> None:
    """Append `df` to a stream's staging directory, split into enough files for several micro-batches."""
    row_count = df.count()
    if row_count or not matching_paths(df.sparkSession, staging_dir):
        rows_per_file = min(ceil(row_count / MIN_DELIVERIES), MAX_DELIVERY_ROWS)
        df.write.mode("append").options(
            maxRecordsPerFile=rows_per_file, **DENSE_PARQUET
        ).parquet(staging_dir)


def read_deliveries(
    spark: SparkSession, staging_dir: str, table_name: str
) -> DataFrame:
    """Stream a staging directory in micro-batches of bounded size."""
    max_bytes = int(
        spark.conf.get(MAX_BATCH_BYTES_SETTING, str(DEFAULT_MAX_BATCH_BYTES))
    )
    batch_bytes = min(
        max_bytes, int(folder_bytes(spark, staging_dir) * MAX_BATCH_SHARE) + 1
    )
    return (
        spark.readStream.schema(_delivered_schema(table_name))
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(staging_dir)
    )


def _delivered_schema(table_name: str) -> str:
    return f"{TABLE_SCHEMAS[table_name]}, version bigint"
