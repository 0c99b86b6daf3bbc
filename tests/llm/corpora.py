"""Small synthetic corpora and related test helpers."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stintwise.sql_definitions import sql_definition
from tests.compare import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "no break and wide\x1cspace\x85stay inside words",
    "ÉCOLE École école ΟΔΟΣ İ é ́x",
    "emoji 🏁🏁 漢字 \x00 nul",
    "it's  we'll\n\n  I'M 12345 ... <|endoftext|> \n",
]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words, every third one a stop word. Different seeds share no long n-grams."""
    rng = random.Random(seed)
    stop_words = ["the", "of", "and"]
    return [
        rng.choice(stop_words) if i % 3 == 1 else f"w{rng.randrange(10**5)}"
        for i in range(num_words)
    ]


def build_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame, padding rows that are shorter than the schema with trailing nulls."""
    return spark.createDataFrame(build_arrow_table(rows, schema)).coalesce(2)


def write_data_dir(
    data_dir: Path,
    rows: Iterable[Sequence],
    table_name: str = "documents",
    schema: str = DOCUMENTS_SCHEMA,
) -> str:
    pq.write_table(build_arrow_table(rows, schema), data_dir / f"{table_name}.parquet")
    return str(data_dir)


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus a dotted name that requires quoting."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in (*column_names, "dotted.name"))
    )


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql(
    result: DataFrame, data_dir: str, table_name: str, query_name: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        expected = connection.sql(sql_definition(query_name))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
