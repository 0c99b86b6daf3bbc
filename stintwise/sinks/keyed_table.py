"""A Parquet table that supports upserts by key, at a cost proportional to the size of the change.

Each change writes only its own rows to a new segment in a single Spark write. Reads use an anti-join to exclude rows
whose key appears in a later segment. Segments of similar size are compacted per year. Unlike overwriting partitions in
place, a change is atomic and can delete all rows of a key.
"""

import secrets
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintwise.keys import RACE
from stintwise.operators.groups import GroupLayout, group_limit, estimate_task_count
from stintwise.operators.joins import materialize_keys
from stintwise.session import override_settings, shuffle_partitions
from stintwise.sinks.bucketing import Bucketing
from stintwise.sinks.segments import (
    MERGE_THRESHOLD,
    Manifest,
    Seasons,
    SegmentStore,
    count_segments_to_merge,
)
from stintwise.sinks.tables import DENSE_PARQUET

BUCKETS_SETTING = "spark.stintwise.bucketsPerYear"
SHUFFLE_PARTITIONS_PER_BUCKET = 8
# Above this many buckets per year, a task that writes to every bucket would produce small files.
FEW_BUCKETS = 4
RECORDS_PER_MERGE_TASK = 1_000_000

# Besides data rows, a segment holds a key marker for each explicitly listed key and a tombstone for each removed key.
_ROW, _NAMED, _REMOVED = range(3)
_PARTITION_COLUMNS = ["segment", "season", "bucket"]
_METADATA_SCHEMA = (
    "_kind int, _stamp bigint, _change bigint, segment int, season int, bucket int"
)
# Spark's directory name for a null partition value.
_NULL_SEASON_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table stored at `path`. A key may have any number of rows. Only one job may write at a time.

    Filters on the year prune other years' partitions. A key with a null series, year or round is never replaced.

    Attributes:
        by_race: Use Spark's native bucketing for a new table whose key includes the race; see `layout`.
        only: The buckets to read for each season, as set by `near`.
        row_weight: The weight of each row towards the group limit, for rows that represent many records.
        buckets_n: The number of buckets per year for a new table, unless overridden in the session config.
        bulk: Optimize for ingesting a whole feed of mostly new keys. If the table has few buckets, writes skip the
            shuffle. Reads materialize the replaced keys first, so they avoid shuffling rows too.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    schema: StructType | str
    by_race: bool = False
    only: Mapping[str, Sequence[int]] | None = None
    row_weight: int = 1
    buckets_n: int | None = None
    bulk: bool = False

    @classmethod
    def stored_at(cls, spark: SparkSession, path: str) -> "KeyedTable | None":
        """Open the table at `path` with its last committed key and schema, or return None if it does not exist."""
        manifest = SegmentStore(spark, path).contents()
        return manifest and cls(spark, path, manifest.key, manifest.schema)

    def exists(self) -> bool:
        return self._segments.contents() is not None

    def load(self, rows: DataFrame, keys: DataFrame | None = None) -> None:
        """Perform the initial load of a new table. Like `replace`, but fails if the table already exists."""
        if self.exists():
            raise FileExistsError(f"{self.path} already holds a table")
        self.replace(rows, keys)

    def replace(
        self,
        rows: DataFrame,
        keys: DataFrame | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert `rows`, replacing all stored rows of every key in `rows`, `keys` or `removed`.

        Each of `keys` is marked as written even if it has no rows. Any `stamp` is committed atomically with the rows.
        """
        changes = self._entries(rows, _ROW)
        for keys_df, kind in ((keys, _NAMED), (removed, _REMOVED)):
            if keys_df is not None:
                changes = changes.union(self._entries(keys_df, kind))
        self._append(changes)

    def remove(self, keys: DataFrame) -> None:
        """Delete `keys` and their rows, so they no longer count as written."""
        self._append(self._entries(keys, _REMOVED))

    def read(self) -> DataFrame:
        return (
            self._current().where(F.col("_kind") == _ROW).select(*self._struct().names)
        )

    def origins(self) -> DataFrame:
        """Return each row's key and the ID of the `change` that wrote it, to detect updates without reading values."""
        return (
            self._current()
            .where(F.col("_kind") == _ROW)
            .select(*self.key, F.col("_change").alias("change"))
        )

    def written_keys(self) -> DataFrame:
        """Return the distinct keys that have been written, including those with no rows."""
        return (
            self._current()
            .where(F.col("_kind") != _REMOVED)
            .select(*self.key)
            .distinct()
        )

    def stamps(self) -> DataFrame:
        """Return each key that was explicitly listed in its latest change, with its `stamp`."""
        return (
            self._current()
            .where(F.col("_kind") == _NAMED)
            .select(*self.key, F.col("_stamp").alias("stamp"))
        )

    def outdated(self, stamped_keys: DataFrame) -> DataFrame:
        """Return the `stamped_keys` whose stored stamp is missing or different."""
        return stamped_keys.join(self.stamps(), [*self.key, "stamp"], "left_anti")

    def newer(self, rows: DataFrame, *order_by: str) -> DataFrame:
        """Return the `rows` that sort after every stored row with the same key and non-null `order_by` values."""
        stored = (
            self.read()
            .dropna(subset=order_by)
            .select(*self.key, F.struct(*order_by).alias("_stored"))
        )
        joined = rows.join(
            stored.groupBy(*self.key).agg(F.max("_stored").alias("_stored")),
            list(self.key),
            "left",
        )
        return joined.where(
            F.isnull("_stored") | (F.struct(*order_by) > F.col("_stored"))
        ).drop("_stored")

    def near(self, rows: DataFrame) -> "KeyedTable":
        """Return a view of this table pruned to the buckets that contain the races in `rows`."""
        season_buckets = (
            rows.withColumns(self._place(self._contents()))
            .groupBy("season")
            .agg(F.collect_set("bucket"))
        )
        return replace(
            self,
            only={
                _season_partition_value(season): buckets
                for season, buckets in season_buckets.collect()
            },
        )

    def bucket(self) -> Column:
        """Return the bucket ID expression for a row's race."""
        return self._place(self._contents())["bucket"]

    def layout(self) -> GroupLayout:
        """Return the size and distribution guarantees for races. Bucketing is ignored if it would limit parallelism.

        It is also ignored if buckets exceed twice a task's rows, since one task would sort a bucket across all years.
        """
        manifest = self._contents()
        if manifest.largest_races is None:
            return GroupLayout()
        skewed = self._crowded(manifest)
        max_race_rows = max(
            (
                size
                for season, size in manifest.largest_races.items()
                if season not in skewed
            ),
            default=0,
        )
        colocated = 2 * manifest.buckets_n >= shuffle_partitions(self.spark)
        unskewed = (
            segments
            for season, segments in manifest.seasons.items()
            if season not in skewed
        )
        num_records = sum(
            size or 0 for segments in unskewed for size in segments.values()
        )
        shuffle_rows = (
            0
            if colocated
            and 2 * manifest.buckets_n >= estimate_task_count(self.spark, num_records)
            else num_records
        )
        return GroupLayout(
            max_race_rows,
            colocated,
            f"year IN ({', '.join(skewed)})" if skewed else None,
            shuffle_rows,
        )

    def compact(self, years: Collection[int] | None = None) -> None:
        """Compact each of `years` (default: all) into one segment, and delete superseded data written by this run."""
        self._merge_all(self._contents(), years)
        self._segments.retire()

    def rebucket(self, num_buckets: int) -> None:
        """Compact into `num_buckets` buckets per year. Stamps and change IDs are preserved, so no result goes stale."""
        if num_buckets < 1:
            raise ValueError("a table needs at least one bucket")
        manifest = self._contents()
        self._merge(manifest, manifest.seasons, num_buckets)
        self._segments.retire()

    def superseded_folders(self) -> list[str]:
        """List the directories that new reads no longer use."""
        return list(self._segments.superseded())

    def files(self) -> DataFrame:
        """List `segment`, `year`, `path`, `bytes_n` and `records_n` for every data file, including superseded ones."""
        stored = (
            self.spark.read.schema(_METADATA_SCHEMA)
            .option("basePath", self.path)
            .parquet(self._segments.folder("*"))
        )
        file_stats = stored.groupBy(
            "segment", "season", "_metadata.file_path", "_metadata.file_size"
        ).count()
        return file_stats.toDF("segment", "year", "path", "bytes_n", "records_n")

    @property
    def _segments(self) -> SegmentStore:
        return SegmentStore(self.spark, self.path)

    def _contents(self) -> Manifest:
        if manifest := self._segments.contents():
            return manifest
        default_buckets = shuffle_partitions(self.spark) // (
            1 if self.by_race else SHUFFLE_PARTITIONS_PER_BUCKET
        )
        num_buckets = max(
            int(
                self.spark.conf.get(
                    BUCKETS_SETTING, str(self.buckets_n or default_buckets)
                )
            ),
            1,
        )
        return Manifest(list(self.key), "", num_buckets, {} if self.by_race else None)

    def _append(self, changes: DataFrame) -> None:
        manifest = self._contents()
        if manifest.key != list(self.key):
            # Compact before changing the key, so earlier changes are applied using the key they were written with.
            self._merge_all(manifest)
            manifest.key = list(self.key)
        self._write(
            changes.withColumn("_change", F.lit(secrets.randbits(63)).cast("bigint")),
            manifest,
            {},
        )
        seasons = manifest.seasons
        merge_counts = {
            season: count_segments_to_merge(list(sizes.values()))
            for season, sizes in seasons.items()
        }
        self._merge(
            manifest,
            {
                season: dict(list(seasons[season].items())[-n:])
                for season, n in merge_counts.items()
                if n
            },
        )

    def _count(self, manifest: Manifest) -> None:
        """Fill in missing segment record counts where `layout` needs them or a season reaches the merge threshold."""
        min_segments = MERGE_THRESHOLD if manifest.largest_races is None else 1
        seasons = {
            season: sizes
            for season, sizes in manifest.seasons.items()
            if len(sizes) >= min_segments
        }
        uncounted = {
            season: [name for name, size in sizes.items() if size is None]
            for season, sizes in seasons.items()
        }
        if any(uncounted.values()):
            for segment, season, size in (
                self._scan(uncounted, manifest)
                .groupBy("segment", "season")
                .count()
                .collect()
            ):
                seasons[_season_partition_value(season)][f"{segment:09d}"] = size

    def _merge_all(
        self, manifest: Manifest, years: Collection[int] | None = None
    ) -> None:
        seasons = manifest.seasons
        selected = (
            seasons.keys()
            if years is None
            else seasons.keys() & set(map(_season_partition_value, years))
        )
        self._merge(
            manifest,
            {
                season: seasons[season]
                for season in sorted(selected)
                if len(seasons[season]) > 1
            },
        )

    def _merge(
        self, manifest: Manifest, to_merge: Seasons, num_buckets: int | None = None
    ) -> None:
        if not to_merge:
            return
        # Cleanup from earlier merges is deferred until now to give in-flight reads time to finish.
        self._segments.retire()
        fully_merged = [
            season
            for season, segments in to_merge.items()
            if len(segments) == len(manifest.seasons[season])
        ]
        can_drop_tombstone = F.coalesce(
            F.col("season").cast("string"), F.lit(_NULL_SEASON_PARTITION)
        ).isin(fully_merged)
        entries = replace(self, only=None)._standing(to_merge, manifest)
        manifest.buckets_n = num_buckets or manifest.buckets_n
        self._write(
            entries.where((F.col("_kind") != _REMOVED) | ~can_drop_tombstone).drop(
                *_PARTITION_COLUMNS
            ),
            manifest,
            to_merge,
        )

    def _write(self, entries: DataFrame, manifest: Manifest, merged: Seasons) -> None:
        """Write a segment that replaces the `merged` segments, update `manifest` in place, and commit."""
        segment = self._segments.next_name()
        partitioned = self._gathered(
            entries.withColumns(self._place(manifest)), manifest, merged
        )
        if manifest.largest_races is None:
            writer = partitioned.write.options(**(DENSE_PARQUET if self.bulk else {}))
            writer.partitionBy("season", "bucket").parquet(
                self._segments.folder(segment)
            )
        else:
            Bucketing(RACE, manifest.buckets_n, _PARTITION_COLUMNS).write(
                partitioned, self._segments.folder(segment)
            )
        written = {
            season: {segment: None} for season in self._segments.seasons_in(segment)
        }
        if not (written or merged) and self.exists():
            return self._segments.discard(segment)

        if manifest.largest_races is not None and not merged:
            manifest.largest_races |= self._largest_races(written, manifest)
        for season, segments in manifest.seasons.items():
            retained = {
                name: size
                for name, size in segments.items()
                if name not in merged.get(season, ())
            }
            written[season] = retained | written.get(season, {})
        manifest.seasons = {
            season: segments for season, segments in written.items() if segments
        }
        manifest.schema = self._struct().toNullable().toDDL()
        self._count(manifest)
        self._segments.commit(segment, manifest)

    def _gathered(
        self, entries: DataFrame, manifest: Manifest, merged: Seasons
    ) -> DataFrame:
        """Rebalance or coalesce `entries` as needed to limit the number of output files."""
        sizes = [size for segments in merged.values() for size in segments.values()]
        if not self.bulk or manifest.buckets_n > FEW_BUCKETS or None in sizes:
            return entries.hint("rebalance", "season", "bucket")
        return (
            entries.coalesce(sum(sizes) // RECORDS_PER_MERGE_TASK + 1)
            if merged
            else entries
        )

    def _largest_races(self, written: Seasons, manifest: Manifest) -> dict[str, int]:
        """Return an upper bound on rows per race for each season in `written`, once that segment is committed.

        Only changed races are counted, unless one of these seasons had an oversized race, which may have shrunk since.
        """
        entries = self._scan(written, manifest)
        needs_recount = bool(written.keys() & self._crowded(manifest))
        if needs_recount or (manifest.seasons and manifest.key != RACE):
            seasons = {
                season: manifest.seasons.get(season, {}) | new_segments
                for season, new_segments in written.items()
            }
            latest = replace(self, only=None)._standing(seasons, manifest)
            entries = (
                latest
                if needs_recount
                else latest.join(entries.select(*RACE).distinct(), RACE, "semi")
            )
        race_counts = entries.groupBy(*RACE).agg(
            F.count_if(F.col("_kind") == _ROW).alias("n")
        )
        max_counts = {
            _season_partition_value(year): size
            for year, size in race_counts.groupBy("year").agg(F.max("n")).collect()
        }
        previous_bounds = {} if needs_recount else manifest.largest_races
        return {
            season: max(previous_bounds.get(season, 0), max_counts.get(season, 0))
            for season in written
        }

    def _place(self, manifest: Manifest) -> dict[str, Column]:
        """Return the `season` and `bucket` partition expressions. Bucket IDs match Spark's native bucketing."""
        schema = self._struct()
        hash_columns = [name for name in RACE if name in self.key] or self.key
        bucket = F.pmod(
            F.hash(*(F.col(name).cast(schema[name].dataType) for name in hash_columns)),
            manifest.buckets_n,
        )
        return {
            "season": F.col("year").cast("int") if "year" in self.key else F.lit(0),
            "bucket": bucket,
        }

    def _entries(self, rows: DataFrame, kind: int) -> DataFrame:
        schema = self._struct()
        stamp_expr = "stamp" if kind == _NAMED and "stamp" in rows.columns else "NULL"
        input_columns = schema.names if kind == _ROW else self.key
        cast_exprs = [
            f"CAST({column.name if column.name in input_columns else 'NULL'} AS {column.dataType.simpleString()}) {column.name}"
            for column in schema
        ]
        entries = rows.selectExpr(
            *cast_exprs, f"{kind} _kind", f"CAST({stamp_expr} AS bigint) _stamp"
        )
        return entries if kind == _ROW else entries.distinct()

    def _current(self) -> DataFrame:
        manifest = self._contents()
        selected = (
            manifest.seasons.keys()
            if self.only is None
            else manifest.seasons.keys() & self.only.keys()
        )
        return self._standing(
            {season: manifest.seasons[season] for season in sorted(selected)}, manifest
        )

    def _standing(self, seasons: Seasons, manifest: Manifest) -> DataFrame:
        """Return each key's entries from the latest of the given segments that contains that key."""
        entries = self._scan_in_layout(seasons, manifest)
        delta_segments = {
            season: list(segments)[1:] for season, segments in seasons.items()
        }
        if not any(delta_segments.values()):
            return entries
        if self.bulk:
            changed = self._scan(
                {
                    season: seasons[season]
                    for season in seasons
                    if delta_segments[season]
                },
                manifest,
            )
            segment_ranges = changed.groupBy(*manifest.key).agg(
                F.min("segment").alias("_from"), F.max("segment").alias("_to")
            )
            latest_segments, num_replaced = materialize_keys(
                segment_ranges.where("_from < _to").drop("_from")
            )
            if not num_replaced:
                return entries
        else:
            latest_segments = (
                self._scan(delta_segments, manifest)
                .groupBy(*manifest.key)
                .agg(F.max("segment"))
            )
        latest_segments = latest_segments.toDF(
            *(f"_newest_{name}" for name in (*manifest.key, "segment"))
        )
        key_condition = " AND ".join(
            f"{name} {'=' if name in RACE else '<=>'} _newest_{name}"
            for name in manifest.key
        )
        return entries.join(
            latest_segments,
            F.expr(f"{key_condition} AND segment < _newest_segment"),
            "left_anti",
        )

    def _crowded(self, manifest: Manifest) -> list[str]:
        """Return the skewed seasons: those that may contain a race exceeding the group limit."""
        sizes = manifest.largest_races or {}
        limit = group_limit(self.spark)
        return sorted(
            season
            for season in sizes.keys() - {_NULL_SEASON_PARTITION}
            if sizes[season] * self.row_weight > limit
        )

    def _scan_in_layout(self, seasons: Seasons, manifest: Manifest) -> DataFrame:
        """Scan the given segments, with bucketing disabled for skewed seasons.

        Bucketing by race also satisfies any finer-grained key, so Spark would keep an oversized race in a single task.
        Each skewed season's scan has a literal year, so the optimizer can prune it from queries on other years.
        """
        skewed = [season for season in self._crowded(manifest) if season in seasons]
        unskewed = {
            season: segments
            for season, segments in seasons.items()
            if season not in skewed
        }
        entries = self._scan(
            unskewed, manifest, by_bucket=manifest.largest_races is not None
        )
        for season in skewed:
            unbucketed = self._scan({season: seasons[season]}, manifest)
            entries = entries.unionByName(
                unbucketed.withColumn("year", F.lit(int(season)))
            )
        return entries

    def _scan(
        self,
        seasons: Mapping[str, Sequence[str]],
        manifest: Manifest,
        by_bucket: bool = False,
    ) -> DataFrame:
        folders = [
            f"segment={segment}/season={season}"
            for season in seasons
            for segment in seasons[season]
        ]
        schema = StructType(
            [*self._struct().toNullable(), *StructType.fromDDL(_METADATA_SCHEMA)]
        )
        # By default Spark launches one listing task per bucket directory, which costs more than the listing itself.
        parallelism = self.spark.conf.get(
            _LISTING_PARALLELISM_SETTING,
            str(self.spark.sparkContext.defaultParallelism),
        )
        with override_settings(self.spark, {_LISTING_PARALLELISM_SETTING: parallelism}):
            if by_bucket and folders:
                # Bucketing uses the `year` data column. Equating it with `season` lets year filters prune partitions.
                bucketing = Bucketing(RACE, manifest.buckets_n, _PARTITION_COLUMNS)
                entries = bucketing.read(self.spark, self.path, folders, schema).where(
                    "year = season"
                )
            else:
                reader = self.spark.read.schema(schema).options(
                    **({"basePath": self.path} if folders else {})
                )
                entries = reader.parquet(
                    *(f"{self.path}/{folder}" for folder in folders)
                )
                entries = (
                    entries.withColumn("year", F.col("season"))
                    if "year" in manifest.key
                    else entries
                )
        if self.only is None:
            return entries
        return entries.where(
            F.col("bucket").isin(sorted(set().union(*self.only.values())))
        )

    def _struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )


def _season_partition_value(year: int | None) -> str:
    return _NULL_SEASON_PARTITION if year is None else str(year)
