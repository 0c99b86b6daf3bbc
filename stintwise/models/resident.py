"""Tables that iterative algorithms read on every iteration. They are bucketed on shared storage, so each iteration
shuffles only the changed data, and losing an executor only requires rerunning its active tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.operators.groups import max_group_rows
from stintwise.operators.joins import materialize_lookup
from stintwise.session import shuffle_partitions
from stintwise.sinks.bucketing import Bucketing
from stintwise.sinks.segments import count_segments_to_merge
from stintwise.workspace import output_folder


class AppendOnlyTable:
    """A table bucketed by `keys`. Each iteration appends only its new rows, and steps of similar size are compacted."""

    def __init__(self, spark: SparkSession, keys: Sequence[str]) -> None:
        self._steps = _BucketedStepStore(spark, keys)
        self._sizes: dict[str, int] = {}

    def add(self, rows: DataFrame) -> DataFrame | None:
        """Append `rows`, which may be derived from this table. Return the saved rows, or None if there are none."""
        step = self._steps.write(rows)
        appended = self._steps.read([step])
        self._sizes[step] = appended.count()
        if not self._sizes[step]:
            return None
        if merge_count := count_segments_to_merge(list(self._sizes.values())):
            steps_to_merge = list(self._sizes)[-merge_count:]
            self._sizes[self._steps.write(self._steps.read(steps_to_merge))] = sum(
                map(self._sizes.pop, steps_to_merge)
            )
        return appended

    def read(self) -> DataFrame:
        """Return all appended rows. Requires at least one prior call to `add`."""
        return self._steps.read(list(self._sizes))


class StaticJoinSide:
    """The static side of a repeated inner join, bucketed by `keys` so that it is shuffled only once.

    Skewed keys with too many rows for one task are salted, and the other side's rows are replicated for each salt.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        salt_count = F.ceil(F.count("*") / max_group_rows(rows)).alias("_slices")
        skewed_keys = rows.groupBy(*keys).agg(salt_count).where("_slices > 1")
        self._keys = list(keys)
        self._heavy = None if skewed_keys.isEmpty() else materialize_lookup(skewed_keys)
        if self._heavy is not None:
            salted = self._with_slices_n(rows).withColumn(
                "_slice", F.pmod(F.xxhash64(*rows.columns), "_slices")
            )
            rows = salted.drop("_slices")
            keys = [*keys, "_slice"]
        store = _BucketedStepStore(rows.sparkSession, keys)
        self._rows = store.read([store.write(rows)])

    def join(self, other: DataFrame, on: Sequence[str]) -> DataFrame:
        """Inner join with `other`, like `DataFrame.join`. `on` must match the keys this side was created with."""
        if set(on) != set(self._keys):
            raise ValueError(f"this side is saved by {self._keys}")
        if self._heavy is None:
            return self._rows.join(other, self._keys)
        replicated = self._with_slices_n(other).withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        )
        return self._rows.join(
            replicated.drop("_slices"), [*self._keys, "_slice"]
        ).drop("_slice")

    def _with_slices_n(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._heavy, self._keys, "left").fillna({"_slices": 1})


class _BucketedStepStore:
    """Writes numbered `step` partitions to a new shared folder. Any subset can be read as a single bucketed scan."""

    def __init__(self, spark: SparkSession, keys: Sequence[str]) -> None:
        self._spark = spark
        self._folder = output_folder(spark, None, "resident")
        self._bucketing = Bucketing(list(keys), shuffle_partitions(spark), ["step"])
        self._written_n, self._schema = 0, None

    def write(self, rows: DataFrame) -> str:
        step = f"step={self._written_n}"
        bucketing = self._bucketing
        bucketing.write(
            rows.repartition(bucketing.buckets_n, *bucketing.columns),
            f"{self._folder}/{step}",
        )
        self._written_n, self._schema = (
            self._written_n + 1,
            rows.schema.toNullable().add("step", "integer"),
        )
        return step

    def read(self, steps: Sequence[str]) -> DataFrame:
        return self._bucketing.read(
            self._spark, self._folder, steps, self._schema
        ).drop("step")
