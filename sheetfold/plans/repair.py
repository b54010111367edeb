"""Releases whose blocks stand on other rows than their layout says, read where they really stand.

A release that fails layout validation is searched for the smallest shift at which all of its blocks hold
the labels they should, and for its week header. With both, it can be read like any other release. Without,
it goes to quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.functions.cells import clean_text
from sheetfold.functions.levels import with_declared_levels
from sheetfold.operators.blocks import SECTION_KEYS, block_rows, distinct_sheet_rows, release_sections
from sheetfold.plans.sheets import (block_checks, expected_age_labels, found_headers, layout_checks,
                                    with_every_dataset)
from sheetfold.plans.weekly import BUILDERS, Releases, long_rows, with_gender
from sheetfold.session import fresh_path, stage_table
from sheetfold.sources.listing import main_sheet_name, main_sheet_names
from sheetfold.sources.sinks import write_dataset
from sheetfold.sources.tables import Landing, load_landing

BLOCK_FIELDS = ("first_row", "last_row", "gap_first", "gap_last")


def moved(dispatched: DataFrame, by: Column) -> DataFrame:
    """Releases with their blocks moved down by a number of rows."""
    return dispatched.withColumns({f: F.col(f) + by for f in BLOCK_FIELDS})


def row_shifts(rows: DataFrame, releases: Releases) -> DataFrame:
    """Per workbook the shift (row_shift) nearest to 0, down before up, at which all of its blocks fit.

    Only shifts that bring a row with the first age label to where the age block starts are tried.
    """
    labels = expected_age_labels("year")
    age = releases.dispatched.where(F.col("dataset") == "age")
    starts = (rows.join(age, ["workbook_id", "sheet"])
              .where(clean_text(F.get("cells", F.col("label_col") - 1)) == F.get(labels, 0)))
    # Rows that the block has beyond its labels may be absent from its start.
    spare = F.col("last_row") - F.col("first_row") + 1 - F.size(labels)
    shift = F.col("row_idx") - F.col("first_row")
    tried = starts.where(spare >= 0).select("workbook_id", F.explode(F.sequence(shift - spare, shift)).alias("row_shift")).distinct()
    blocks = block_rows(release_sections(rows, moved(releases.dispatched.join(tried, "workbook_id"), F.col("row_shift")),
                                         releases.layouts, keys=(*SECTION_KEYS, "row_shift")))
    fitting = block_checks(blocks, ["workbook_id", "row_shift"]).where("age_ok and age_gender_ok and region_ok")
    nearest = F.min(F.struct(F.abs("row_shift"), -F.col("row_shift"), "row_shift"))
    return fitting.groupBy("workbook_id").agg(nearest["row_shift"].alias("row_shift"))


@dataclass
class Repairs:
    """``found``: workbook_id, found_row and row_shift of releases that can be read where they stand;
    ``quarantine``: the checks of those that can't; ``rows``: the main-sheet rows of both."""

    found: DataFrame
    quarantine: DataFrame
    rows: DataFrame


def find_repairs(landing: Landing) -> Repairs:
    """Search every chosen release that fails layout validation; only these are read again."""
    failing = stage_table(layout_checks(landing).where(~F.col("ok")), "failing_releases")
    workbooks = failing.select("workbook_id", "area_code", "year", main_sheet_name("year").alias("sheet"))
    rows = stage_table(distinct_sheet_rows(landing.sheet_rows, main_sheet_names())
                       .join(workbooks.select("workbook_id", "sheet"), ["workbook_id", "sheet"], "left_semi"), "failing_rows")
    releases = Releases.from_manifest(landing, with_every_dataset(workbooks))
    # Blocks may stand below the last row that any layout names.
    releases.layouts = replace(releases.layouts, max_row=None)
    headers = found_headers(rows, releases.dispatched.where(F.col("dataset") == "region"))
    found = stage_table(headers.join(row_shifts(rows, releases), "workbook_id"), "repairs")
    return Repairs(found, failing.join(found, "workbook_id", "left_anti"), rows)


def repaired_rows(landing: Landing, repairs: Repairs) -> DataFrame:
    """The block rows of repaired releases read long, with the shift that was found."""
    releases = Releases.of(landing)
    at = releases.dispatched.join(repairs.found, "workbook_id").withColumn("header_row", F.col("found_row"))
    blocks = block_rows(release_sections(repairs.rows, moved(at, F.col("row_shift")), replace(releases.layouts, max_row=None)))
    rows = long_rows(with_gender(blocks), ["row_shift", "gender"])
    return rows.select("area_code", "dataset", "year", "workbook_id", F.col("row_shift").cast("int").alias("row_shift"), "row_idx",
                       "id_text", "label", F.when(F.col("dataset") == "age_gender", F.col("gender")).alias("gender"),
                       "position", "week", "deaths")


def repair_shifted_releases(spark: SparkSession, root: str) -> DataFrame:
    """Read releases that fail validation where their blocks really stand; keep the others in quarantine."""
    landing = load_landing(spark, root)
    repairs = find_repairs(landing)
    write_dataset(repairs.quarantine, fresh_path(spark, "unrepaired_releases"))
    return repaired_rows(landing, repairs)


def build_repaired(landing: Landing, dataset: str, repairs: Repairs) -> DataFrame:
    """A weekly dataset in which repaired releases are read where they stand, and those in quarantine are left out."""
    builder, schema, _ = BUILDERS[dataset]
    releases = Releases.of(landing, [dataset])
    usable = releases.dispatched.join(repairs.quarantine.select("workbook_id"), "workbook_id", "left_anti")
    at = usable.join(repairs.found, "workbook_id", "left").withColumn("header_row", F.coalesce("found_row", "header_row"))
    releases.dispatched = moved(at, F.coalesce("row_shift", F.lit(0)))
    releases.layouts = replace(releases.layouts, max_row=None)
    return with_declared_levels(builder(releases.staged_blocks()), schema)


def weekly_deaths_by_region_repaired(spark: SparkSession, root: str) -> DataFrame:
    """The by-region dataset with the counts of shifted releases in their right places."""
    landing = load_landing(spark, root)
    return build_repaired(landing, "region", find_repairs(landing))
