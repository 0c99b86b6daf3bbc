"""Race versioning, used to retract or supersede previously delivered rows.

Each feed row may carry a `version` of its race, which starts at and defaults to 1. Rows of the same version accumulate
across micro-batches. Only a race's highest version is used: its first row retracts all rows of lower versions, and any
that arrive later are ignored. A row with a null id is only a version marker, which allows a version to be empty.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.keys import RACE
from stintwise.operators.joins import materialize_keys
from stintwise.operators.stamps import row_hash
from stintwise.sinks.keyed_table import KeyedTable
from stintwise.sources.schemas import LAP_TYPES, ddl

FIRST_VERSION = 1
RACE_VERSION = [*RACE, "version"]


def with_version(df: DataFrame) -> DataFrame:
    input_version = F.col("version") if "version" in df.columns else F.lit(None)
    return df.withColumn(
        "version", F.greatest(input_version.cast("bigint"), F.lit(FIRST_VERSION))
    )


def get_latest_versions(df: DataFrame) -> DataFrame:
    return df.groupBy(*RACE).agg(F.max("version").alias("version"))


def upsert_latest_versions(table: KeyedTable, df: DataFrame) -> None:
    """Idempotently upsert the rows of each race's highest version so far, and delete its older versions.

    A side table tracks the few revised races, so a typical micro-batch does not read the main table.
    """
    schema = f"{ddl(LAP_TYPES, RACE)}, version bigint"
    revisions = KeyedTable(
        table.spark, f"{table.path}_revisions", RACE, schema, buckets_n=table.buckets_n
    )
    revised = get_latest_versions(df.where(F.col("version") > FIRST_VERSION))
    if revised_count := revised.count():
        revisions.replace(revisions.newer(revised, "version"))
    if revisions.exists():
        latest_versions, _ = materialize_keys(
            revisions.read().withColumnRenamed("version", "newest")
        )
        df = df.join(latest_versions, RACE, "left").where(
            "newest IS NULL OR version = newest"
        )
    if revised_count:
        replace_older_versions(
            table, df, revisions.read().join(revised, RACE, "left_semi")
        )
    else:
        table.replace(df)


def replace_older_versions(
    table: KeyedTable, df: DataFrame, latest_versions: DataFrame
) -> None:
    """Atomically upsert `df` and clear every key whose rows are older than their race's entry in `latest_versions`."""
    revised, revised_count = materialize_keys(
        latest_versions.where(F.col("version") > FIRST_VERSION).withColumnRenamed(
            "version", "newest"
        )
    )
    table.replace(
        df,
        (
            table.near(revised).read().join(revised, RACE).where("version < newest")
            if revised_count
            else None
        ),
    )


def compute_next_delivery(
    source_df: DataFrame, delivered_df: DataFrame, compare_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the rows needed to sync `delivered_df` with `source_df`, whose first column must be the row id.

    A race with only inserts yields its new rows. A race with updates or deletes is resent in full as a new version.
    If `compare_columns` is given, changes in other columns are ignored.
    """
    id_column = source_df.columns[0]
    latest_versions = get_latest_versions(delivered_df)
    current_df = delivered_df.join(latest_versions, RACE_VERSION, "left_semi").dropna(
        subset=id_column
    )

    def hash_rows(df: DataFrame) -> DataFrame:
        return df.select(
            *RACE, row_hash(compare_columns or source_df.columns).alias("digest")
        )

    stale_df = hash_rows(current_df).join(
        hash_rows(source_df), [*RACE, "digest"], "left_anti"
    )
    version_markers = latest_versions.join(stale_df, RACE, "left_semi").withColumn(
        "version", F.col("version") + 1
    )
    versioned_df = with_version(
        source_df.join(
            get_latest_versions(latest_versions.unionByName(version_markers)),
            RACE,
            "left",
        )
    )
    pending_df = versioned_df.join(current_df, [*RACE_VERSION, id_column], "left_anti")
    return pending_df.unionByName(version_markers, allowMissingColumns=True).select(
        *source_df.columns, "version"
    )
