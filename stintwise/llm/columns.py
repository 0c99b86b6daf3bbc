"""Column expressions and naming helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column | str) -> Column:
    """Split a text into words, preserving order. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row, which an alias does not guarantee in array functions."""
    return F.transform(F.array(value), body)[0]


def hash_uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex}"


def dedup_by_doc_id(docs: DataFrame) -> DataFrame:
    """Make `doc_id` unique and non-null so that operators can use it as a join key.

    Null ids are replaced with a negative hash of the text. For duplicate ids, the row whose text sorts last is kept.
    The ids are checked first to avoid shuffling the documents when they already have a valid key.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs
    with_ids = docs.withColumn(
        "doc_id", F.coalesce("doc_id", F.xxhash64("text").bitwiseOR(F.lit(-(1 << 63))))
    )
    rank_col = temp_column_name("rank")
    window = Window.partitionBy("doc_id").orderBy(
        F.desc("text"), F.to_json(F.struct(with_ids["*"]))
    )
    return (
        with_ids.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that tasks expect."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).toDF(
        "doc_id", "text"
    )
