"""Choosing release files from the crawler's listing.

A release is identified by area, year and file name; a corrected re-issue carries a higher
revision. The listing also holds exact repeat rows and non-spreadsheet files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.functions.cells import as_col

FIRST_YEAR = 2010
LAST_YEAR = 2020
# Years up to this one have annual files without an edition; later years until the current one
# have weekly editions, of which the week-52 file is the final one.
LAST_ANNUAL_YEAR = 2015
FINAL_EDITION = 52
CURRENT_YEAR = 2020

# The weekly 2020 edition each dataset reads.
DATASET_EDITIONS = {"region": 22, "age": 20, "age_gender": 22}

SPREADSHEET_FORMATS = ("xls", "xlsx")

# File name of a weekly 2020 edition, capturing its edition number.
EDITION_2020_PATTERN = r"^publishedweek([0-9]+)2020\.xlsx$"


def release_file_name(year, edition) -> Column:
    """publishedweek{year}.xls up to 2015, publishedweek{EE}{year}.xls to 2019, then .xlsx."""
    y = as_col(year)
    ed = F.lpad(as_col(edition).cast("string"), 2, "0")
    return F.concat(
        F.lit("publishedweek"),
        F.when(y <= LAST_ANNUAL_YEAR, F.lit("")).otherwise(ed),
        y.cast("string"),
        F.when(y < CURRENT_YEAR, F.lit(".xls")).otherwise(F.lit(".xlsx")),
    )


def main_sheet_name(year) -> Column:
    """The main sheet: 'Weekly Figures {year}' up to 2015, 'Weekly figures {year}' after."""
    y = as_col(year)
    return F.concat(F.when(y <= LAST_ANNUAL_YEAR, F.lit("Weekly Figures "))
                    .otherwise(F.lit("Weekly figures ")), y.cast("string"))


def main_sheet_names(first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> list[str]:
    """Every main-sheet name of the year span, for pushing a sheet filter into the scan."""
    return [("Weekly Figures " if y <= LAST_ANNUAL_YEAR else "Weekly figures ") + str(y)
            for y in range(first_year, last_year + 1)]


def edition_of(file_name) -> Column:
    """Edition number EE of a file named publishedweek{EE}2020.xlsx, else null."""
    ee = F.regexp_extract(as_col(file_name), EDITION_2020_PATTERN, 1)
    return F.when(ee != "", ee.cast("int"))


def pick_latest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One whole row per key: the one largest in ``order`` (compared left to right).

    Runs as a partial and final hash aggregate of a struct maximum, so repeats and hot keys
    are combined on the map side before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]) \
        .select(*df.columns)


def is_spreadsheet(file_format) -> Column:
    return F.lower(as_col(file_format)).isin(*SPREADSHEET_FORMATS)


def current_listing(workbooks: DataFrame) -> DataFrame:
    """One current row per spreadsheet release: the highest revision wins.

    Ties go to the later publication, then the later listing, then the larger workbook id.
    The result does not depend on listing order.
    """
    sheets = workbooks.where(is_spreadsheet("file_format"))
    return pick_latest(sheets, ["area_code", "year", "file_name"],
                       ["revision", "published_at", "listed_at", "workbook_id"])


def release_manifest(workbooks: DataFrame, editions: dict[str, int] | None = None,
                     first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """The release file each dataset reads for every area and year.

    The file name must match exactly; among its revisions the highest wins, ties going to the
    later publication and then the larger workbook id.
    Columns: area_code, dataset, year, workbook_id, file_name, revision, sheet.
    """
    editions = editions or DATASET_EDITIONS
    wanted = F.array(*[F.struct(F.lit(ds).alias("dataset"), F.lit(ed).alias("edition"))
                       for ds, ed in editions.items()])
    listed = (workbooks
              .select("area_code", "year", "file_name", "revision", "published_at", "workbook_id")
              .where(F.col("year").between(first_year, last_year)
                     & F.col("file_name").startswith("publishedweek")))
    candidates = (listed.select("*", F.inline(wanted))
                  .where(F.col("file_name") == release_file_name(
                      "year", F.when(F.col("year") < CURRENT_YEAR, F.lit(FINAL_EDITION))
                      .otherwise(F.col("edition"))))
                  .drop("edition"))
    best = F.max(F.struct("revision", "published_at", "workbook_id", "file_name")).alias("b")
    return (candidates.groupBy("area_code", "dataset", "year").agg(best)
            .select("area_code", "dataset", "year",
                    F.col("b.workbook_id").alias("workbook_id"),
                    F.col("b.file_name").alias("file_name"),
                    F.col("b.revision").alias("revision"),
                    main_sheet_name("year").alias("sheet")))


def weekly_editions(workbooks: DataFrame, require_rows: DataFrame | None = None) -> DataFrame:
    """Every weekly 2020 edition per area: its highest revision (ties: later publication, larger id).

    With ``require_rows`` (a DataFrame of workbook_id having decoded rows), only revisions with
    decoded rows compete. Columns: area_code, year, edition_week, workbook_id, file_name,
    revision, sheet.
    """
    eds = (workbooks.select("area_code", "year", "file_name", "revision", "published_at", "workbook_id")
           .withColumn("edition_week", edition_of("file_name"))
           .where(F.col("edition_week").isNotNull()))
    if require_rows is not None:
        eds = eds.join(require_rows, "workbook_id", "left_semi")
    best = F.max(F.struct("revision", "published_at", "workbook_id")).alias("b")
    return (eds.groupBy("area_code", "file_name", "edition_week").agg(best)
            .select("area_code", F.lit(CURRENT_YEAR).alias("year"), "edition_week",
                    F.col("b.workbook_id").alias("workbook_id"), "file_name",
                    F.col("b.revision").alias("revision"),
                    main_sheet_name(F.lit(CURRENT_YEAR)).alias("sheet")))


def newest_edition_manifest(workbooks: DataFrame, datasets: list[str]) -> DataFrame:
    """As ``release_manifest``, but 2020 comes from each area's newest weekly edition.

    The newest edition counts even if it has no decoded rows; no older one steps in.
    """
    earlier = release_manifest(workbooks, last_year=CURRENT_YEAR - 1).where(F.col("dataset").isin(*datasets))
    # Only names with a two-digit edition are weekly editions.
    named = weekly_editions(workbooks).where(F.col("file_name") == release_file_name("year", "edition_week"))
    newest = (pick_latest(named, ["area_code"], ["edition_week"])
              .withColumn("dataset", F.explode(F.array(*[F.lit(d) for d in datasets]))))
    return earlier.unionByName(newest.select(*earlier.columns))


def decoded_workbooks(sheet_rows: DataFrame) -> DataFrame:
    """Distinct workbook ids that have decoded rows (partial aggregation before the shuffle)."""
    return sheet_rows.select("workbook_id").distinct()
