"""Directory layout and commit protocol for a table's segments.

segment=<n>/season=<year>/bucket=<b>/   immutable Parquet files from a single write
segment=<n>/_contents.json              table manifest after that write; its presence marks the write as committed
"""

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from stintwise.workspace import folder_bytes, hadoop_path, matching_paths

MANIFEST_FILE = "_contents.json"
MERGE_THRESHOLD = 4

# Maps each season to its segments, oldest first, and their record counts (None if not yet counted).
Seasons = dict[str, dict[str, int | None]]

_written_in_this_run: set[str] = set()


@dataclass
class Manifest:
    """Table metadata. `largest_races` bounds the rows per race in each season, or is None without Spark bucketing."""

    key: list[str]
    schema: str
    buckets_n: int
    largest_races: dict[str, int] | None = None
    seasons: Seasons = field(default_factory=dict)


def count_segments_to_merge(sizes: list[int]) -> int:
    """Return how many of a season's newest segments to merge: the most for which none exceeds half their total size.

    A record is therefore only rewritten into a segment at least twice as large, which keeps both write amplification
    and the number of segments logarithmic.
    """
    candidates = (
        n
        for n in range(len(sizes), MERGE_THRESHOLD - 1, -1)
        if 2 * max(sizes[-n:]) <= sum(sizes[-n:])
    )
    return next(candidates, 0)


@dataclass(frozen=True)
class SegmentStore:
    spark: SparkSession
    path: str

    def folder(self, segment: str) -> str:
        return f"{self.path}/segment={segment}"

    def next_name(self) -> str:
        return f"{int(max(self._names(), default=0)) + 1:09d}"

    def seasons_in(self, segment: str) -> list[str]:
        return self._values(f"{self.folder(segment)}/season=*")

    def contents(self) -> Manifest | None:
        """Read the latest committed manifest, or return None if there is none."""
        head = self._head()
        if head is None:
            return None
        file_system, manifest_path = hadoop_path(
            self.spark, f"{self.folder(head)}/{MANIFEST_FILE}"
        )
        stream = file_system.open(manifest_path)
        try:
            return Manifest(**json.loads(stream.readAllBytes()))
        finally:
            stream.close()

    def season_bytes(self) -> dict[str, int]:
        """Return the total size in bytes of each season's live files."""
        return {
            season: sum(
                folder_bytes(self.spark, f"{self.folder(segment)}/season={season}")
                for segment in segments
            )
            for season, segments in self.contents().seasons.items()
        }

    def commit(self, segment: str, manifest: Manifest) -> None:
        """Commit a segment just written by this run by publishing its manifest."""
        _written_in_this_run.add(self._qualified(segment))
        file_system, manifest_path = hadoop_path(
            self.spark, f"{self.folder(segment)}/{MANIFEST_FILE}"
        )
        stream = file_system.create(manifest_path.suffix(".draft"))
        stream.write(json.dumps(asdict(manifest)).encode())
        stream.close()
        if not file_system.rename(manifest_path.suffix(".draft"), manifest_path):
            raise OSError(f"could not commit {manifest_path.toString()}")

    def discard(self, segment: str) -> None:
        """Delete an uncommitted segment just written by this run."""
        self._delete(self.folder(segment))

    def superseded(self) -> dict[str, str]:
        """Map each directory that new reads no longer use, including those of interrupted writes, to its segment."""
        head = self._head()
        manifest = self.contents()
        folders = {}
        for segment in (name for name in self._names() if head and name < head):
            live = {
                season
                for season, segments in manifest.seasons.items()
                if segment in segments
            }
            stale = (
                [
                    f"/season={season}"
                    for season in self.seasons_in(segment)
                    if season not in live
                ]
                if live
                else [""]
            )
            folders |= {self.folder(segment) + suffix: segment for suffix in stale}
        return folders

    def retire(self) -> None:
        """Delete superseded directories written by this run. Directories from other runs are never deleted."""
        for folder, segment in self.superseded().items():
            if self._qualified(segment) in _written_in_this_run:
                self._delete(folder)

    def _head(self) -> str | None:
        newest_first = reversed(self._names())
        committed = (
            name
            for name in newest_first
            if matching_paths(self.spark, f"{self.folder(name)}/{MANIFEST_FILE}")
        )
        return next(committed, None)

    def _names(self) -> list[str]:
        return self._values(self.folder("[0-9]*"))

    def _values(self, pattern: str) -> list[str]:
        return [
            folder.rsplit("=", 1)[1] for folder in matching_paths(self.spark, pattern)
        ]

    def _qualified(self, segment: str) -> str:
        return hadoop_path(self.spark, self.folder(segment))[1].toString()

    def _delete(self, folder: str) -> None:
        file_system, path = hadoop_path(self.spark, folder)
        file_system.delete(path, True)
