"""Read and write Parquet directories with Spark's native bucketing to avoid shuffles.

Spark reads bucketing metadata only from its catalog. The tables registered here are external and dropped after each
call, so the directories stay usable from any session and nothing is left in the metastore.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stintwise.session import override_settings
from stintwise.workspace import hadoop_path


@dataclass(frozen=True)
class Bucketing:
    columns: Sequence[str]
    buckets_n: int
    partition_by: Sequence[str]

    def write(self, df: DataFrame, path: str) -> None:
        """Write a new bucketed directory. Any `partition_by` columns missing from `df` must be encoded in `path`."""
        partition_columns = [name for name in self.partition_by if name in df.columns]
        writer = (
            df.write.format("parquet")
            .partitionBy(*partition_columns)
            .bucketBy(self.buckets_n, *self.columns)
        )
        with _temporary_catalog_table(df.sparkSession) as table_name:
            writer.option("path", _qualify_path(df.sparkSession, path)).saveAsTable(
                table_name
            )

    def read(
        self,
        spark: SparkSession,
        path: str,
        partition_dirs: Sequence[str],
        schema: StructType,
    ) -> DataFrame:
        """Read `partition_dirs` under `path` in a single scan, with one task per bucket when the plan benefits."""
        base_path = _qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet OPTIONS (basePath '{base_path}') "
                f"PARTITIONED BY ({', '.join(self.partition_by)}) "
                f"CLUSTERED BY ({', '.join(self.columns)}) INTO {self.buckets_n} BUCKETS "
                f"LOCATION '{base_path}/{{{','.join(partition_dirs)}}}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"stintwise_{uuid.uuid4().hex}"
    # Discover partitions from the file system, so a resolved scan no longer depends on its catalog entry.
    with override_settings(
        spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}
    ):
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    return hadoop_path(spark, path)[1].toString()
