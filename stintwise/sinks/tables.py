"""Plain Parquet outputs, fully overwritten on each run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Readers rely on the _SUCCESS marker to detect incomplete writes, and some clusters disable it.
WITH_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# For full copies of a feed. Delta encoding of IDs, clock times and timestamps requires the Parquet v2 writer.
DENSE_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}


def save_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table `name` with `df` and return a DataFrame that reads the saved table."""
    path = f"{output_dir}/{name}"
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **WITH_SUCCESS_MARKER
    )
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def save_with_quarantine(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write valid rows and rows with a `fault` to separate partitions in one pass, and return the valid rows.

    Invalid rows are written to `<name>/quarantined=1`.
    """
    flagged = df.withColumn("quarantined", F.col("fault").isNotNull().cast("int"))
    saved = save_table(flagged, output_dir, name, partition_by=["quarantined"])
    return saved.where(F.col("quarantined") == 0).drop("quarantined", "fault")
