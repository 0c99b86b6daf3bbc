"""Distributed file listing and reading, with one DataFrame row per file.

Spark's built-in readers hold every path on the driver, skip zero-byte files, and either fail on or silently ignore
corrupt files. Here the listing can be joined like any table, only the remaining files are opened, and a corrupt file
produces an error row. The folder must be on a file system that PyArrow supports: a shared mount, HDFS, S3, GCS or Azure.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stintwise.keys import RACE
from stintwise.session import shuffle_partitions
from stintwise.sources.schemas import LAP_TYPES
from stintwise.workspace import arrow_uri, hadoop_path, distribute_library

LISTING_SCHEMA = "path string, size bigint, modified_ns bigint"
# Folders are repartitioned at each of these levels: kind, series, year and round. Deeper ones stay in the same task.
_PARALLEL_LISTING_DEPTH = 4
_LISTING_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified_ns": pa.int64()}
)
_CORRUPT_FILE_ERRORS = (
    ValueError,
    OSError,
    pa.ArrowNotImplementedError,
    pa.ArrowTypeError,
)

FileReader = Callable[[dict, io.RawIOBase], Iterable[Mapping[str, Sequence]]]


class StorageError(RuntimeError):
    """A storage failure that does not imply a corrupt file. It fails the task so that Spark retries it."""


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files under `folder` with their relative `path`, `size`, `modified_ns` and `with_path_metadata` columns.

    Names that start with a dot or an underscore are skipped, as in Spark.
    """
    file_system, path = hadoop_path(spark, folder)
    if not file_system.isDirectory(path):
        raise FileNotFoundError(f"{folder} is no folder")
    distribute_library(spark)
    root = arrow_uri(spark, folder)
    entries = spark.sql(
        "SELECT '' AS path, bigint(NULL) AS size, bigint(NULL) AS modified_ns"
    )
    for _ in range(_PARALLEL_LISTING_DEPTH):
        entries = entries.mapInArrow(
            partial(_expand_folders, root, False), LISTING_SCHEMA
        )
        entries = entries.repartition(spark.sparkContext.defaultParallelism, "path")
    return with_path_metadata(
        entries.mapInArrow(partial(_expand_folders, root, True), LISTING_SCHEMA), folder
    )


def with_path_metadata(entries: DataFrame, folder: str) -> DataFrame:
    """Add `root`, `file_id` (a hash of the path), `modified_at` and any race keys found in the partition folders."""
    return entries.withColumns(
        {
            "root": F.lit(arrow_uri(entries.sparkSession, folder)),
            "file_id": F.xxhash64("path"),
            "modified_at": F.timestamp_micros(F.expr("modified_ns DIV 1000")),
            **{key: extract_partition_value(F.col("path"), key) for key in RACE},
        }
    )


def extract_partition_value(path: Column, key: str) -> Column:
    """Return the value of the last partition folder for `key`, such as `year=2021`, or null."""
    return F.regexp_extract(path, f"^(?:.*/)?{key}=([^/]*)/", 1).try_cast(
        LAP_TYPES[key]
    )


def read_files(
    files: DataFrame, read: FileReader, schema: str, carried: Sequence[str]
) -> DataFrame:
    """Call `read` with each file's listing row and open handle, and return its rows plus the `carried` columns.

    A corrupt file produces one extra row with the reason in `fault`, and does not affect other files.
    """
    output_schema = StructType(
        [*files.select(*carried).schema, *StructType.fromDDL(f"{schema}, fault string")]
    ).toNullable()
    repartitioned = files.repartition(
        shuffle_partitions(files.sparkSession), F.xxhash64(*files.columns)
    )
    return repartitioned.mapInArrow(
        partial(_read_file_batches, read, to_arrow_schema(output_schema), carried),
        output_schema,
    )


class _RangedFile(io.RawIOBase):
    """A seekable file that fetches only the requested byte ranges and separates storage errors from parser errors."""

    def __init__(self, root: str, path: str) -> None:
        file_system, base_path = _file_system(root)
        self._stream = None
        self._stream = self._guarded(file_system.open_input_file, f"{base_path}/{path}")

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._guarded(self._stream.seek, offset, whence)

    def readinto(self, buffer: bytearray) -> int:
        return self._guarded(self._stream.readinto, buffer)

    def readall(self) -> bytes:
        return self._guarded(self._stream.readall)

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()
        super().close()

    @staticmethod
    def _guarded(func: Callable, *args):
        try:
            return func(*args)
        except (FileNotFoundError, PermissionError):
            raise
        except OSError as error:
            raise StorageError(str(error)) from error


@cache
def _file_system(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(root)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _expand_folders(
    root: str, to_the_end: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder (an entry with a null size) with its contents, and pass files through unchanged."""
    file_system, base_path = _file_system(root)
    for batch in batches:
        yield batch.filter(batch["size"].is_valid()).cast(_LISTING_ARROW_SCHEMA)
        for folder in batch["path"].filter(batch["size"].is_null()).to_pylist():
            # A subfolder may be deleted mid-listing, but a root this executor cannot see must not be treated as empty.
            selector = FileSelector(
                f"{base_path}/{folder}".rstrip("/"),
                allow_not_found=bool(folder),
                recursive=to_the_end,
            )
            entries = (
                {
                    "path": entry.path[len(base_path) + 1 :],
                    "size": entry.size,
                    "modified_ns": entry.mtime_ns,
                }
                for entry in file_system.get_file_info(selector)
                if entry.is_file or not to_the_end
            )
            visible = [
                entry
                for entry in entries
                if not any(name[0] in "._" for name in entry["path"].split("/"))
            ]
            yield pa.RecordBatch.from_pylist(visible, _LISTING_ARROW_SCHEMA)


def _read_file_batches(
    read: FileReader,
    schema: pa.Schema,
    carried: Sequence[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_record_batch(
        file: dict, columns: Mapping[str, Sequence]
    ) -> pa.RecordBatch:
        row_count = len(next(iter(columns.values())))
        constants = {name: file[name] for name in carried}
        missing_fields = (field for field in schema if field.name not in columns)
        constant_columns = {
            field.name: pa.repeat(
                pa.scalar(constants.get(field.name), field.type), row_count
            )
            for field in missing_fields
        }
        return pa.RecordBatch.from_pydict({**constant_columns, **columns}, schema)

    for file in _rows(batches):
        try:
            with _RangedFile(file["root"], file["path"]) as handle:
                for columns in read(file, handle):
                    yield build_record_batch(file, columns)
        except _CORRUPT_FILE_ERRORS as error:
            yield build_record_batch(
                file, {"fault": [f"unreadable: {' '.join(str(error).split())}"]}
            )
