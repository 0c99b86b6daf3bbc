"""Shared storage for intermediate results, so that they survive executor loss."""

import io
import re
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import cycle
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_ARCHIVE = "stintwise-tasks.zip"


def is_single_machine(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stintwise-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return `output_dir` if given, otherwise a unique path for the job in shared storage."""
    return (
        output_dir
        or f"{shared_folder(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory path in shared storage and delete it on exit."""
    temp_dir = output_folder(spark, None, "temporary")
    try:
        yield temp_dir
    finally:
        file_system, path = hadoop_path(spark, temp_dir)
        file_system.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, to avoid recomputing a result that is read more than once."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


class ScratchTable:
    """A scratch table in shared storage, for results that are repeatedly joined back to their own source.

    A checkpoint keeps its plan's size estimate, which squares with each such join until query planning stalls. A
    written table reports its actual size. Writes alternate between two directories to bound storage in long loops.
    """

    def __init__(self, spark: SparkSession) -> None:
        scratch_dir = output_folder(spark, None, "scratch")
        self._paths = cycle([f"{scratch_dir}/even", f"{scratch_dir}/odd"])

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` and read it back. It may depend on the previous save, but not on any earlier one."""
        path = next(self._paths)
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop FileSystem and fully qualified Path for `path`."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = jvm_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(jvm_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, on any file system that Spark can read."""
    file_system, path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def folder_bytes(spark: SparkSession, directory: str) -> int:
    file_system, path = hadoop_path(spark, directory)
    return file_system.getContentSummary(path).getLength()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert `path` to a PyArrow-compatible URI, for tasks that open files directly."""
    return re.sub(
        "^s3[an]:", "s3:", hadoop_path(spark, path)[1].toUri().toASCIIString()
    )


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to Python workers so they can import it without installing it. Repeated calls are no-ops."""
    sc = spark.sparkContext
    if any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(__file__).parent
    if (
        not package_dir.is_dir()
    ):  # Submitted as an archive, which Spark already distributes.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    file_system, path = hadoop_path(
        spark, f"{output_folder(spark, None, 'library')}/{_ARCHIVE}"
    )
    stream = file_system.create(path)
    stream.write(buffer.getvalue())
    stream.close()
    sc.addPyFile(path.toString())
