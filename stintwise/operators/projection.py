"""Projections that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed documents, evaluating each only once.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection, so it would
    be evaluated repeatedly. Catalyst does not push a filter below the generator that produces the filtered column.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )
