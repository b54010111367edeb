"""Ordered levels: the order of a text column's values, kept in the column's metadata.

Spark stores column metadata in Parquet files and hands it on through selects, filters and joins. So a
dataset that is written with levels can be sorted by them wherever it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetfold.functions.bands import label_level

LEVELS = "levels"


def with_declared_levels(df: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema`` in its order, each with the metadata it declares."""
    return df.select(*[F.col(f.name).alias(f.name, metadata=f.metadata) for f in schema.fields])


def levels_of(df: DataFrame, column: str) -> list[str]:
    """The levels of a column, in order; none if it has no declared order."""
    return list(df.schema[column].metadata.get(LEVELS, []))


def by_level(df: DataFrame, column: str) -> Column:
    """A sort key: the place of each value among the column's levels, other values and null last."""
    levels = levels_of(df, column)
    return F.coalesce(label_level(column, levels) if levels else F.lit(None), F.lit(len(levels) + 1))


def merge_levels(first: list[str], second: list[str]) -> list[str]:
    """One order of both lists' levels: that of the first, in which each new level follows the one before it in the second."""
    merged, at = list(first), 0
    for level in second:
        if level not in merged:
            merged.insert(at, level)
        at = merged.index(level) + 1
    return merged


def union_with_levels(first: DataFrame, second: DataFrame) -> DataFrame:
    """All rows of both, columns matched by name and filled with nulls, with one level order per column."""
    rows = first.unionByName(second, allowMissingColumns=True)
    orders = {c: merge_levels(*(levels_of(df, c) if c in df.columns else [] for df in (first, second))) for c in rows.columns}
    return rows.select(*[F.col(f"`{c}`").alias(c, metadata={LEVELS: order} if order else {}) for c, order in orders.items()])
