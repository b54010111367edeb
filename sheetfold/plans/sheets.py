"""Jobs over the decoded grid rows: parsing profiles, inventories, staging, block extraction
in wide and long form, and checks that each release's layout is where the tables say."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.functions.bands import AGE_LABELS_TO_2019, FINE_AGE_LABELS_2020
from sheetfold.functions.cells import clean_text, to_count, to_double
from sheetfold.operators.blocks import block_rows, release_sections, value_array, value_cells
from sheetfold.operators.blocks import chosen_sheet_rows, distinct_sheet_rows
from sheetfold.plans.weekly import DATASETS, Releases, long_rows
from sheetfold.session import fresh_path, stage_table
from sheetfold.sources.listing import CURRENT_YEAR, main_sheet_name, main_sheet_names, release_manifest
from sheetfold.sources.sinks import write_dataset
from sheetfold.sources.tables import Landing, load_landing

MAX_WEEKS = 53
LONG_YEARS = (2015, 2020)


def weeks_in_year(year) -> F.Column:
    """Number of week columns a release of ``year`` should have: 53 in 2015 and 2020, else 52."""
    return F.when(F.col(year).isin(*LONG_YEARS), F.lit(53)).otherwise(F.lit(52))


def distinct_cell_texts(sheet_rows: DataFrame) -> DataFrame:
    """Distinct non-null cell texts of all sheet rows, exactly as stored."""
    return (sheet_rows.select(F.explode("cells").alias("raw_text"))
            .where(F.col("raw_text").isNotNull()).distinct())


def lenient_int_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct cell text with its lenient 32-bit count reading."""
    texts = distinct_cell_texts(load_landing(spark, root).sheet_rows)
    return texts.select("raw_text", to_count("raw_text").alias("value"))


def lenient_double_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct cell text with its lenient double reading."""
    texts = distinct_cell_texts(load_landing(spark, root).sheet_rows)
    return texts.select("raw_text", to_double("raw_text").alias("value"))


def listing_years(workbooks: DataFrame) -> DataFrame:
    """workbook_id to area_code and year (listing copies of a workbook are identical)."""
    return workbooks.select("workbook_id", "area_code", "year").dropDuplicates(["workbook_id"])


def sheet_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per decoded workbook: sheets, distinct rows, widest row, and whether its main sheet is there."""
    landing = load_landing(spark, root)
    # Only the number of cells is needed, so the cells themselves stay out of the shuffle.
    rows = landing.sheet_rows.select("workbook_id", "sheet", "row_idx", F.size("cells").alias("width")).repartition("workbook_id")
    per_sheet = rows.dropDuplicates(["workbook_id", "sheet", "row_idx"]).groupBy("workbook_id", "sheet").agg(
        F.count(F.lit(1)).alias("rows"), F.max("width").alias("width"))
    listed = listing_years(landing.workbooks)
    joined = per_sheet.join(listed, "workbook_id", "left")
    has_main = F.when(F.max(F.col("year").isNotNull().cast("int")) == 1,
                      F.max((F.col("sheet") == main_sheet_name("year")).cast("int")) == 1)
    return joined.groupBy("workbook_id").agg(
        F.count(F.lit(1)).cast("int").alias("sheets"), F.sum("rows").alias("row_count"),
        F.max("width").cast("int").alias("max_width"), has_main.alias("has_main_sheet"))


def staged_rows(landing: Landing) -> DataFrame:
    """Listed workbooks' rows, repeats removed, tagged with area and year, cells trimmed."""
    # Dealt by workbook once, for finding repeats as well as the listing row.
    rows = distinct_sheet_rows(landing.sheet_rows.repartition("workbook_id"))
    return rows.join(listing_years(landing.workbooks), "workbook_id").select(
        "workbook_id", "area_code", "year", "sheet", "row_idx",
        F.transform("cells", lambda c: clean_text(c)).alias("cells"))


def stage_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stage the decoded rows once, partitioned by year, for every later job to read."""
    path = fresh_path(spark, "stage_sheet_rows")
    write_dataset(staged_rows(load_landing(spark, root)), path)
    return spark.read.parquet(path).select("workbook_id", "area_code", "year", "sheet", "row_idx", "cells")


def chosen_workbooks(landing: Landing, datasets=DATASETS) -> DataFrame:
    """Distinct workbooks chosen by the manifest, with area, year and main-sheet name."""
    m = release_manifest(landing.workbooks).where(F.col("dataset").isin(*datasets))
    return m.select("workbook_id", "area_code", "year", "sheet").dropDuplicates(["workbook_id"])


def sheet_header_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Which column of each chosen release's week header holds which week."""
    landing = load_landing(spark, root)
    releases = chosen_workbooks(landing).withColumn("dataset", F.lit("region"))
    rel = Releases.from_manifest(landing, releases)
    headers = (rel.sections().where(F.col("row_idx") == F.col("header_row"))
               .select("workbook_id", "first_value_col", F.posexplode("cells").alias("pos", "cell")))
    col = F.col("pos") + 1
    return (headers.where(col >= F.col("first_value_col"))
            .select("workbook_id", col.cast("int").alias("col"), clean_text("cell").alias("header_text"),
                    to_count("cell").alias("week")))


def layout_block_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each chosen release's block rows with label, code cell and value cells aligned by era."""
    blocks = Releases.of(load_landing(spark, root)).blocks()
    return blocks.select("workbook_id", "area_code", "dataset", "year", "row_idx", "id_text", "label",
                         value_array(blocks).alias("values"))


def wide_counts_to_long(spark: SparkSession, root: str) -> DataFrame:
    """Block rows of every dataset read long: one row per value column, missing counts null."""
    rows = long_rows(Releases.of(load_landing(spark, root)).blocks())
    return rows.select("area_code", "dataset", "year", "row_idx", "position", "week", "deaths")


def wide_weeks(blocks: DataFrame) -> DataFrame:
    """Block rows with the columns week_1 to week_53: the count under the first header that reads as that week."""
    def values(cells: F.Column) -> F.Column:
        return F.slice(cells, F.col("first_value_col"), F.size(cells))

    found = blocks.withColumn("_weeks", values(F.coalesce("weeks", F.array().cast("array<int>")))) \
        .withColumn("_counts", F.transform(values(F.col("cells")), to_count))

    def count_of(week: int) -> F.Column:
        position = F.array_position("_weeks", F.lit(week)).cast("int")
        return F.when(position > 0, F.get("_counts", position - 1))

    return found.select("area_code", "year", "row_idx",
                        F.when(F.col("id_col").isNull(), F.lit("")).otherwise(F.col("id_text")).alias("reg_id"),
                        F.col("label").alias("reg_nm"), *[count_of(n).alias(f"week_{n}") for n in range(1, MAX_WEEKS + 1)])


def wide_weekly_block(spark: SparkSession, root: str) -> DataFrame:
    """Sub-region block rows with one named count column per week number, aligned across eras."""
    return wide_weeks(Releases.of(load_landing(spark, root), ["region"]).blocks())


def count_text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per area, dataset and year: count cells that are blank, readable or unreadable."""
    rows = long_rows(Releases.of(load_landing(spark, root)).blocks())
    blank = F.col("cell_text").isNull()
    readable = F.col("deaths").isNotNull()
    return rows.groupBy("area_code", "dataset", "year").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(blank, 1)).alias("blank"),
        F.count(F.when(readable, 1)).alias("readable"),
        F.count(F.when(~blank & ~readable, 1)).alias("unreadable"))


def approx_distinct_cell_texts(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Per publisher: exact count of non-null cells and an estimate of distinct cell texts."""
    rows = load_landing(spark, root).sheet_rows
    cells = rows.select("publisher_code", F.explode("cells").alias("cell")).where(F.col("cell").isNotNull())
    return cells.groupBy("publisher_code").agg(
        F.count(F.lit(1)).alias("cells"),
        F.approx_count_distinct("cell", rsd).cast("double").alias("distinct_texts"))


def header_matches(cells: str, first_col: str, weeks: str) -> F.Column:
    """True when the cells from ``first_col`` on read as counts exactly 1, 2, ... ``weeks``."""
    tail = F.slice(F.col(cells), F.col(first_col), F.greatest(F.size(cells) - F.col(first_col) + 1, F.lit(0)))
    return F.coalesce(F.transform(tail, lambda c: to_count(c)) == F.sequence(F.lit(1), F.col(weeks)),
                      F.lit(False))


def ordered_labels(cond: F.Column) -> F.Column:
    """Labels of the rows meeting ``cond``, in sheet-row order."""
    picked = F.array_sort(F.collect_list(F.when(cond, F.struct("row_idx", "label"))))
    return F.transform(picked, lambda s: s["label"])


def expected_age_labels(year: str) -> F.Column:
    return F.when(F.col(year) < CURRENT_YEAR, F.array(*[F.lit(x) for x in AGE_LABELS_TO_2019])) \
        .otherwise(F.array(*[F.lit(x) for x in FINE_AGE_LABELS_2020]))


def block_checks(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: whether the age, age-gender and region blocks hold the expected labels."""
    per_block = blocks.groupBy(*keys, "dataset").agg(
        F.first("year").alias("year"),
        ordered_labels(F.lit(True)).alias("labels"),
        ordered_labels(F.col("row_idx") < F.col("gap_first")).alias("men"),
        ordered_labels(F.col("row_idx") > F.coalesce("gap_last", "gap_first")).alias("women"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("label").alias("n_labels"),
        F.first(F.col("last_row") - F.col("first_row") + 1).alias("expected_rows"))
    return (per_block.groupBy(*keys).agg(
        F.max(F.when(F.col("dataset") == "age", F.col("labels") == expected_age_labels("year"))).alias("age_ok"),
        F.max(F.when(F.col("dataset") == "age_gender",
                     (F.col("men") == expected_age_labels("year")) & (F.col("women") == expected_age_labels("year"))))
        .alias("age_gender_ok"),
        F.max(F.when(F.col("dataset") == "region",
                     (F.col("n_rows") == F.col("expected_rows")) & (F.col("n_labels") == F.col("n_rows"))))
        .alias("region_ok")))


def with_every_dataset(workbooks: DataFrame) -> DataFrame:
    """Each workbook once for every dataset, as its main sheet holds the blocks of all of them."""
    return workbooks.select("*", F.explode(F.array(*[F.lit(d) for d in DATASETS])).alias("dataset"))


def header_and_label_cells(landing: Landing) -> DataFrame:
    """Sheet rows with all cells where a layout has a week header, and else with those up to the last label column."""
    headers = [r[0] for r in landing.row_layouts.select("header_row").distinct().collect()]
    last_label = landing.column_layouts.agg(F.max("label_col")).first()[0] or 0
    return landing.sheet_rows.withColumn(
        "cells", F.when(F.col("row_idx").isin(headers), F.col("cells")).otherwise(F.slice("cells", 1, last_label)))


def layout_checks(landing: Landing) -> DataFrame:
    """Per chosen workbook: main sheet present, header, age, age-gender and region blocks in place."""
    landing = replace(landing, sheet_rows=header_and_label_cells(landing))
    # Three parts of the plan start from this small table.
    chosen = stage_table(chosen_workbooks(landing), "chosen_workbooks")
    rel = Releases.from_manifest(landing, with_every_dataset(chosen))
    sections = rel.sections()
    headers = (sections.where((F.col("row_idx") == F.col("header_row")) & (F.col("dataset") == "region"))
               .withColumn("weeks", weeks_in_year("year"))
               .select("workbook_id", header_matches("cells", "first_value_col", "weeks").alias("header_ok"))
               .dropDuplicates(["workbook_id"]))
    ok = block_checks(block_rows(sections), ["workbook_id"])
    main = (chosen_sheet_rows(landing.sheet_rows, main_sheet_names()).select("workbook_id", "sheet").distinct()
            .join(chosen.select("workbook_id", "sheet"), ["workbook_id", "sheet"], "left_semi")
            .select("workbook_id").distinct().withColumn("has_main_sheet", F.lit(True)))
    out = chosen.join(main, "workbook_id", "left").join(headers, "workbook_id", "left").join(ok, "workbook_id", "left")
    flags = ["has_main_sheet", "header_ok", "age_ok", "age_gender_ok", "region_ok"]
    out = out.select("workbook_id", "area_code", "year",
                     *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags])
    return out.withColumn("ok", F.col("has_main_sheet") & F.col("header_ok") & F.col("age_ok")
                          & F.col("age_gender_ok") & F.col("region_ok"))


def validate_release_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Check every chosen release's layout and write those that fail to a quarantine table."""
    checks = stage_table(layout_checks(load_landing(spark, root)), "layout_checks")
    write_dataset(checks.where(~F.col("ok")), fresh_path(spark, "layout_quarantine"))
    return checks


def found_headers(sheet_rows: DataFrame, dispatched: DataFrame, scan_rows: int = 10) -> DataFrame:
    """The first of the top rows of each workbook's main sheet that holds the week numbers (found_row)."""
    return (distinct_sheet_rows(sheet_rows, main_sheet_names(), scan_rows)
            .join(dispatched, ["workbook_id", "sheet"])
            .withColumn("weeks", weeks_in_year("year"))
            .where(header_matches("cells", "first_value_col", "weeks"))
            .groupBy("workbook_id").agg(F.min("row_idx").alias("found_row")))


def shifted_layout_detection(spark: SparkSession, root: str) -> DataFrame:
    """Where each chosen release's week header really is, and its offset from the layout."""
    landing = load_landing(spark, root)
    chosen = chosen_workbooks(landing).withColumn("dataset", F.lit("region"))
    rel = Releases.from_manifest(landing, chosen)
    out = rel.dispatched.join(found_headers(landing.sheet_rows, rel.dispatched), "workbook_id", "left")
    return out.select("workbook_id", "year", F.col("found_row").cast("int"),
                      (F.col("found_row") - F.col("header_row")).cast("int").alias("offset"))
