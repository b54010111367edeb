"""Cut the blocks of weekly counts out of the decoded main-sheet rows, and reshape them.

The grid rows of a sheet carry an explicit 1-based ``row_idx`` and their cells as an array, so
releases with 52 and 53 weeks share one plan. Rows of releases that no dataset reads are left out
before anything is shuffled. The others are partitioned once by workbook; removing exact repeats and
reading each section's header happen within that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions.cells import clean_text, to_count
from sheetfold.operators.layouts import Layouts

SECTION_KEYS = ("workbook_id", "sheet", "dataset")


def chosen_sheet_rows(sheet_rows: DataFrame, sheets: list[str] | None = None,
                      max_row: int | None = None) -> DataFrame:
    """Sheet rows, optionally of some sheets and top rows; both filters reach the Parquet scan."""
    rows = sheet_rows.select("workbook_id", "sheet", "row_idx", "cells")
    if sheets is not None:
        rows = rows.where(F.col("sheet").isin(*sheets))
    if max_row is not None:
        rows = rows.where(F.col("row_idx") <= max_row)
    return rows


def distinct_sheet_rows(sheet_rows: DataFrame, sheets: list[str] | None = None,
                        max_row: int | None = None) -> DataFrame:
    """``chosen_sheet_rows`` with exact repeats removed."""
    return chosen_sheet_rows(sheet_rows, sheets, max_row).dropDuplicates(["workbook_id", "sheet", "row_idx"])


def release_sections(sheet_rows: DataFrame, dispatched: DataFrame, layouts: Layouts,
                     sheets: list[str] | None = None, keys: tuple[str, ...] = SECTION_KEYS) -> DataFrame:
    """Main-sheet rows of every dispatched release from its header row to its last block row.

    A release that is dispatched with several layouts needs ``keys`` that tell them apart.
    Adds ``weeks`` (the cells of the header row read as counts, null if there is none) and ``width`` (the most cells of any row from the header row to the last block row).
    ``cells`` is null in rows that are neither header nor block.
    """
    rows = chosen_sheet_rows(sheet_rows, sheets, layouts.max_row)
    # The layouts of a workbook come in one row, so that its sheet rows are dealt by workbook only.
    others = [c for c in dispatched.columns if c != "workbook_id"]
    per_workbook = dispatched.groupBy("workbook_id").agg(F.collect_list(F.struct(*others)).alias("_layouts"))
    fitting = F.filter("_layouts", lambda d: (d["sheet"] == F.col("sheet")) & F.col("row_idx").between(
        F.least(d["header_row"], d["first_row"]), d["last_row"]))
    joined = (rows.join(per_workbook, "workbook_id").withColumn("_layouts", fitting).where(F.size("_layouts") > 0)
              .select("workbook_id", "row_idx", "cells", F.inline("_layouts")))
    # Rows between the header and the block tell only how wide the sheet is.
    is_header = F.col("row_idx") == F.col("header_row")
    slim = (joined.withColumn("_size", F.when(F.col("row_idx") >= F.col("header_row"), F.size("cells")))
            .withColumn("cells", F.when(is_header | (F.col("row_idx") >= F.col("first_row")), F.col("cells"))))
    # Repeats follow each other in this order, which also brings the rows of a section together.
    place = F.struct(*keys, "row_idx")
    before = F.lag(place).over(Window.partitionBy("workbook_id").orderBy(*keys, "row_idx"))
    distinct = slim.withColumn("_before", before).where(~F.col("_before").eqNullSafe(place)).drop("_before")
    section = Window.partitionBy(*keys)
    weeks = F.first(F.when(is_header, F.transform("cells", to_count)), ignorenulls=True).over(section)
    return distinct.withColumn("weeks", weeks).withColumn("width", F.max("_size").over(section)).drop("_size")


def block_rows(sections: DataFrame) -> DataFrame:
    """The rows of each block, leaving out the gap rows, with label, code cell and value count.

    ``label`` and ``id_text`` are trimmed (empty is null); ``id_text`` is null when the era has
    no code column. ``n_values`` is the number of value columns, from the first-week column to
    the widest row of the section.
    """
    in_gap = F.col("gap_first").isNotNull() & F.col("row_idx").between(
        F.col("gap_first"), F.coalesce("gap_last", "gap_first"))
    blocks = sections.where(F.col("row_idx").between(F.col("first_row"), F.col("last_row")) & ~in_gap)
    return blocks.select(
        "*",
        clean_text(F.get("cells", F.col("label_col") - 1)).alias("label"),
        F.when(F.col("id_col").isNotNull(), clean_text(F.get("cells", F.col("id_col") - 1))).alias("id_text"),
        F.greatest(F.coalesce(F.col("width"), F.lit(0)) - F.col("first_value_col") + 1, F.lit(0)).alias("n_values"),
    )


def value_cells(blocks: DataFrame, keep: list[str]) -> DataFrame:
    """One row per block row and value column: ``position`` (1-based), the cell as it stands and trimmed,
    and the header and the cell read as counts (``week`` and ``deaths``). Missing counts stay null.
    """
    n = F.col("n_values")
    at = F.col("_before_first") + F.col("position")
    long = blocks.select(*keep, "cells", "weeks", (F.col("first_value_col") - 2).alias("_before_first"),
                         F.explode(F.when(n > 0, F.sequence(F.lit(1), n))).alias("position"))
    return (long.select(*keep, "position", F.get("weeks", at).alias("week"), F.get("cells", at).alias("raw"))
            .select(*keep, "position", clean_text("raw").alias("cell_text"), "raw", "week", to_count("raw").alias("deaths")))


def value_array(blocks: DataFrame) -> F.Column:
    """The trimmed value cells of a block row as an array padded with nulls to ``n_values``."""
    return F.transform(
        F.when(F.col("n_values") > 0, F.sequence(F.lit(1), F.col("n_values")))
        .otherwise(F.array().cast("array<int>")),
        lambda i: clean_text(F.get(F.col("cells"), F.col("first_value_col") - 2 + i)))
