"""The lap archive: source laps with the timekeepers' corrections applied, maintained through incremental loads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.keys import LAP, RACE
from stintwise.operators.corrections import (
    ARCHIVE_COLUMNS,
    DELETE,
    get_latest_corrections,
    to_archive_schema,
)
from stintwise.operators.joins import join_null_safe
from stintwise.operators.stamps import find_changed_keys
from stintwise.sinks.keyed_table import KeyedTable
from stintwise.sources.schemas import LAP_TYPES, ddl
from stintwise.workspace import checkpoint

_STORAGE_SCHEMA = f"row_id bigint, correction_id bigint, {ddl(LAP_TYPES)}, change_kind string, issued_at timestamp"


@dataclass(frozen=True)
class LapArchive:
    """The lap archive stored in `output_dir`. Each update writes only the changed laps.

    A corrected lap is stored as its latest correction, with deletes kept as tombstones, so late-arriving older
    corrections are ignored.
    """

    spark: SparkSession
    output_dir: str

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.output_dir}/lap_archive", LAP, _STORAGE_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return the current laps. Uncorrected laps have a `row_id` and corrected laps a `correction_id`."""
        return (
            self.table.read()
            .where(~F.col("change_kind").eqNullSafe(DELETE))
            .select(*ARCHIVE_COLUMNS)
        )

    def by_year(self) -> DataFrame:
        """Return the lap count (`rows_n`), corrected lap count (`corrected_n`) and `lap_time_sum_s` per year."""
        lap_time_sum_s = (F.sum(F.col("lap_time_ms").cast("double")) / 1000).alias(
            "lap_time_sum_s"
        )
        counts = F.count("*").alias("rows_n"), F.count("correction_id").alias(
            "corrected_n"
        )
        return self.read().groupBy("year").agg(*counts, lap_time_sum_s)

    def set_laps(self, laps: DataFrame) -> None:
        """Sync uncorrected laps with `laps`, leaving corrected laps unchanged."""
        if not self.table.exists():
            return self.table.load(_to_storage_schema(laps))
        stored = self.table.read()
        incoming = _to_storage_schema(laps).join(
            stored.where("correction_id IS NOT NULL"), LAP, "left_anti"
        )
        changed_keys = checkpoint(
            find_changed_keys(stored.where("correction_id IS NULL"), incoming, LAP)
        )
        if not changed_keys.isEmpty():
            self.table.replace(
                join_null_safe(incoming, changed_keys, LAP, "left_semi"),
                removed=changed_keys,
            )

    def add_corrections(self, corrections: DataFrame) -> None:
        """Upsert a batch of `lap_corrections` rows. Idempotent and independent of batch order."""
        latest_corrections = checkpoint(
            _to_storage_schema(get_latest_corrections(corrections))
        )
        self.table.replace(
            self.table.near(latest_corrections).newer(
                latest_corrections, "issued_at", "correction_id"
            )
        )

    def set_corrections(
        self, corrections: DataFrame, laps: DataFrame, races: DataFrame | None = None
    ) -> None:
        """Replace the corrections for `races` (default: all). Laps left with no correction are restored from `laps`."""
        stored = (
            self.table.read()
            if races is None
            else self.table.near(races).read().join(races, RACE, "left_semi")
        )
        stored = stored.where("correction_id IS NOT NULL")
        incoming = _to_storage_schema(get_latest_corrections(corrections))
        if stored.isEmpty():
            return self.table.replace(incoming)
        changes = checkpoint(
            find_changed_keys(stored, incoming, LAP).join(incoming, LAP, "left")
        )
        upserts = changes.where("correction_id IS NOT NULL")
        withdrawn = changes.where("correction_id IS NULL")
        if withdrawn.isEmpty():
            return self.table.replace(upserts)
        self.table.replace(
            upserts.unionByName(
                _to_storage_schema(laps).join(withdrawn, LAP, "left_semi")
            ),
            removed=withdrawn,
        )


def _to_storage_schema(df: DataFrame) -> DataFrame:
    """Conform timing laps or latest corrections to the storage schema, filling missing columns with nulls."""
    if "correction_id" in df.columns:
        return df.withColumn("row_id", F.lit(None).cast("bigint"))
    null_columns = {
        "change_kind": F.lit(None).cast("string"),
        "issued_at": F.lit(None).cast("timestamp"),
    }
    return to_archive_schema(df).withColumns(null_columns)
