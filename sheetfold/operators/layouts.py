"""Attach row and column layouts to releases.

Row layouts say where the week header and each block sit in the main sheet, per dataset and
year, with a null-year row as the default. Column layouts give the code, label and first-week
column for a range of years. Both are small configuration tables; Spark broadcasts them by
their size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_FIELDS = ("header_row", "first_row", "last_row", "gap_first", "gap_last", "block_rows")
COLUMN_FIELDS = ("id_col", "label_col", "first_value_col")


@dataclass
class Layouts:
    """Checked layout tables and the last sheet row any layout reaches (None: no limit)."""

    row_layouts: DataFrame
    column_layouts: DataFrame
    max_row: int | None

    @classmethod
    def of(cls, row_layouts: DataFrame, column_layouts: DataFrame) -> "Layouts":
        deepest = row_layouts.agg(F.max(F.greatest("header_row", "last_row"))).first()[0]
        rows = row_layouts.dropDuplicates(["dataset", "year"])
        cols = (column_layouts
                .select(F.explode(F.sequence("from_year", "to_year")).alias("year"), *COLUMN_FIELDS))
        return cls(rows, cols, int(deepest or 0))


def dispatch_layouts(releases: DataFrame, layouts: Layouts) -> DataFrame:
    """Add the row layout of each release's dataset and year (else the dataset's default row)
    and the column layout whose year range holds the year (else nulls).

    Values are copied as they stand: an exact-year layout with null gap fields keeps them null.
    """
    rl = layouts.row_layouts
    exact = rl.where(F.col("year").isNotNull()).select(
        "dataset", "year", F.struct(*ROW_FIELDS).alias("_exact"))
    default = rl.where(F.col("year").isNull()).select(
        "dataset", F.struct(*ROW_FIELDS).alias("_default"))
    joined = (releases.join(exact, ["dataset", "year"], "left")
              .join(default, ["dataset"], "left")
              .join(layouts.column_layouts, ["year"], "left"))
    chosen = F.when(F.col("_exact").isNotNull(), F.col("_exact")).otherwise(F.col("_default"))
    return joined.select(*releases.columns, *[chosen[f].alias(f) for f in ROW_FIELDS],
                         *COLUMN_FIELDS)
