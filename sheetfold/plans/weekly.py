"""The three weekly death datasets: by sub-region, by age band, and by age band and gender.

Every area publishes one main sheet per release. For each area, dataset and year the chosen
release's block is cut out with the layout tables, read long (one row per block row and
value column, missing counts kept as null), and harmonised across years:

* by region, the codes of 2010-2019 rows are replaced by the codes the area's 2020 release
  uses for the same name (no match gives null; a name with two codes doubles its rows);
* by age, 2010-2019 labels are recoded to the harmonised bands and the twenty fine 2020 bands
  are rolled up to the seven harmonised ones with a strict sum;
* by age and gender, as by age, with men and women told apart by their side of the gap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetfold.functions.bands import code_label, fine_band_code, recode_age
from sheetfold.functions.cells import strict_sum
from sheetfold.functions.levels import union_with_levels, with_declared_levels
from sheetfold.operators.blocks import block_rows, release_sections, value_cells
from sheetfold.operators.layouts import Layouts, dispatch_layouts
from sheetfold.session import fresh_path, stage_table
from sheetfold.sources.listing import (CURRENT_YEAR, main_sheet_names, newest_edition_manifest,
                                       release_manifest)
from sheetfold.sources.sinks import (AGE_GENDER_SCHEMA, AGE_SCHEMA, REGION_SCHEMA,
                                     read_dataset, write_and_read, write_dataset)
from sheetfold.sources.tables import Landing, load_landing

DATASETS = ("region", "age", "age_gender")
# Block rows that one task reads long, about.
BLOCK_ROWS_AT_ONCE = 20_000
BLOCK_KEYS = ["workbook_id", "area_code", "dataset", "year", "row_idx"]


@dataclass
class Releases:
    """The chosen releases of a landing zone with their layouts, and their block rows."""

    landing: Landing
    layouts: Layouts
    manifest: DataFrame
    dispatched: DataFrame

    @classmethod
    def of(cls, landing: Landing, datasets=DATASETS, editions: dict[str, int] | None = None) -> "Releases":
        manifest = (release_manifest(landing.workbooks, editions)
                    .where(F.col("dataset").isin(*datasets)))
        # Sheet rows below the blocks of these datasets are not read.
        layouts = Layouts.of(landing.row_layouts.where(F.col("dataset").isin(*datasets)), landing.column_layouts)
        return cls.from_manifest(landing, manifest, layouts)

    @classmethod
    def from_manifest(cls, landing: Landing, manifest: DataFrame,
                      layouts: Layouts | None = None) -> "Releases":
        """Releases given as rows with workbook_id, area_code, dataset, year and sheet."""
        layouts = layouts or Layouts.of(landing.row_layouts, landing.column_layouts)
        return cls(landing, layouts, manifest, dispatch_layouts(manifest, layouts))

    def sections(self) -> DataFrame:
        return release_sections(self.landing.sheet_rows, self.dispatched, self.layouts,
                                sheets=main_sheet_names())

    def blocks(self) -> DataFrame:
        return block_rows(self.sections())

    def staged_blocks(self) -> DataFrame:
        """The block rows written once to the shared work folder and read back.

        For plans that read the blocks in more than one branch (earlier years as they stand,
        2020 rolled up): the branches then read the small block table instead of each
        scanning every decoded row again. They are dealt by their number, as their files are small but
        each row becomes one for every week.
        """
        staged = stage_table(self.blocks(), "block_rows")
        tasks = max(staged.count() // BLOCK_ROWS_AT_ONCE, staged.sparkSession.sparkContext.defaultParallelism)
        return staged.repartitionByRange(tasks, "year", "workbook_id", "row_idx")


def long_rows(blocks: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Block rows read long, keeping block keys, label, code cell and ``extra`` columns."""
    keep = BLOCK_KEYS + ["label", "id_text"] + (extra or [])
    return value_cells(blocks, keep)


def region_id_dimension(blocks: DataFrame) -> DataFrame:
    """Distinct (area_code, reg_nm, reg_id) pairs of each area's 2020 region block."""
    return (blocks.where((F.col("dataset") == "region") & (F.col("year") == CURRENT_YEAR))
            .select("area_code", F.col("label").alias("reg_nm"), F.col("id_text").alias("reg_id"))
            .distinct())


def backfill_codes(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left-join rows with ``area_code`` and ``reg_nm`` to the 2020 codes of the same exact name.

    Null names match null names; a name listed with two codes yields two rows.
    """
    h, d = history.alias("h"), dimension.alias("d")
    cond = (F.col("h.area_code") == F.col("d.area_code")) & F.col("h.reg_nm").eqNullSafe(F.col("d.reg_nm"))
    return h.join(d, cond, "left").select("h.*", F.col("d.reg_id").alias("reg_id"))


def with_2020_codes(region: DataFrame) -> DataFrame:
    """Give every region block row its code: 2020 rows keep their own, earlier rows take the
    codes the area's 2020 rows carry for the same exact name.

    The same result as joining earlier rows to ``region_id_dimension`` (null names match null
    names; a name with two 2020 codes gives two rows; no match gives null), computed in one
    pass: a window over (area, name) collects the distinct 2020 codes, and earlier rows are
    exploded over them. A name's group holds one block row per release, so it stays small.
    """
    same_name = Window.partitionBy("area_code", "reg_nm")
    codes_2020 = F.collect_set(F.when(F.col("year") == CURRENT_YEAR,
                                      F.struct(F.col("id_text").alias("code")))).over(same_name)
    own = F.array(F.struct(F.col("id_text").alias("code")))
    codes = F.when(F.col("year") == CURRENT_YEAR, own).otherwise(codes_2020)
    return (region.withColumn("_codes", codes)
            .withColumn("_code", F.explode_outer("_codes"))
            .withColumn("reg_id", F.col("_code.code")).drop("_codes", "_code"))


def region_from_blocks(blocks: DataFrame) -> DataFrame:
    region = blocks.where(F.col("dataset") == "region").withColumn("reg_nm", F.col("label"))
    rows = long_rows(with_2020_codes(region), ["reg_nm", "reg_id"])
    return rows.select("area_code", "reg_nm", "week", F.col("deaths").cast("bigint").alias("deaths"),
                       F.col("year").cast("string").alias("year"), "reg_id")


def rebanded(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Roll fine 2020 bands up to the harmonised ones: strict sum per keys, band code and week.

    Bands are told from the label of each block row, before there is a row for every week.
    """
    extra = ["code", *[k for k in keys if k not in BLOCK_KEYS]]
    rows = long_rows(blocks.withColumn("code", fine_band_code("label")), extra)
    return (rows.groupBy(*keys, "code", "week").agg(strict_sum("deaths").alias("deaths"))
            .withColumn("age", code_label("code")))


def age_from_blocks(blocks: DataFrame) -> DataFrame:
    rows = blocks.where(F.col("dataset") == "age")
    history = long_rows(rows.where(F.col("year") < CURRENT_YEAR)).withColumn("age", recode_age("label"))
    current = rebanded(rows.where(F.col("year") == CURRENT_YEAR), ["area_code", "year"])
    cols = ["area_code", "age", "week", F.col("deaths").cast("bigint").alias("deaths"),
            F.col("year").cast("string").alias("year")]
    return history.select(*cols).unionByName(current.select(*cols))


def with_gender(blocks: DataFrame) -> DataFrame:
    """Men above the gap, women below it, by sheet row rather than by count of present rows."""
    return blocks.withColumn("gender", F.when(F.col("row_idx") < F.col("gap_first"), F.lit("Men"))
                             .otherwise(F.lit("Women")))


def age_gender_from_blocks(blocks: DataFrame) -> DataFrame:
    rows = with_gender(blocks.where(F.col("dataset") == "age_gender"))
    history = long_rows(rows.where(F.col("year") < CURRENT_YEAR), ["gender"]).withColumn("age", recode_age("label"))
    current = rebanded(rows.where(F.col("year") == CURRENT_YEAR), ["area_code", "year", "gender"])
    cols = ["area_code", "age", "gender", "week", F.col("deaths").cast("bigint").alias("deaths"),
            F.col("year").cast("string").alias("year")]
    return history.select(*cols).unionByName(current.select(*cols))


def by_region(landing: Landing, edition: int | None = None) -> DataFrame:
    """The by-region dataset; ``edition`` overrides the weekly 2020 edition it reads."""
    return build(landing, "region", edition)


def by_age(landing: Landing, edition: int | None = None) -> DataFrame:
    """The by-age dataset; ``edition`` overrides the weekly 2020 edition it reads."""
    return build(landing, "age", edition)


def by_age_gender(landing: Landing, edition: int | None = None) -> DataFrame:
    """The by-age-and-gender dataset; ``edition`` overrides the weekly 2020 edition it reads."""
    return build(landing, "age_gender", edition)


# Builder, schema, and whether the builder reads its blocks in more than one branch.
BUILDERS = {
    "region": (region_from_blocks, REGION_SCHEMA, False),
    "age": (age_from_blocks, AGE_SCHEMA, True),
    "age_gender": (age_gender_from_blocks, AGE_GENDER_SCHEMA, True),
}


def build(landing: Landing, dataset: str, edition: int | None = None) -> DataFrame:
    """One weekly dataset, from its usual weekly 2020 edition or from ``edition``."""
    builder, schema, branches = BUILDERS[dataset]
    releases = Releases.of(landing, [dataset], {dataset: edition} if edition else None)
    return with_declared_levels(builder(releases.staged_blocks() if branches else releases.blocks()), schema)


def build_and_store(spark: SparkSession, landing: Landing, dataset: str, path: str) -> DataFrame:
    """Build one dataset, write it partitioned by year (replacing the folder) and read it back."""
    return write_and_read(spark, build(landing, dataset), path, BUILDERS[dataset][1])


def weekly_deaths_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Weekly deaths by sub-region, week and year for every area, with 2020 sub-region codes."""
    return build_and_store(spark, load_landing(spark, root), "region",
                           fresh_path(spark, "weekly_deaths_by_region"))


def weekly_deaths_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Weekly deaths by the seven harmonised age bands, week and year for every area."""
    return build_and_store(spark, load_landing(spark, root), "age",
                           fresh_path(spark, "weekly_deaths_by_age"))


def weekly_deaths_by_age_gender(spark: SparkSession, root: str) -> DataFrame:
    """Weekly deaths by harmonised age band, gender, week and year for every area."""
    return build_and_store(spark, load_landing(spark, root), "age_gender",
                           fresh_path(spark, "weekly_deaths_by_age_gender"))


def dataset_summary(dataset: str, df: DataFrame) -> DataFrame:
    return (df.groupBy("year")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count(F.when(F.col("deaths").isNull(), 1)).alias("null_deaths"),
                 F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("deaths_total"))
            .select(F.lit(dataset).alias("dataset"), "year", "row_count", "null_deaths", "deaths_total"))


def refresh_weekly_datasets(spark: SparkSession, landing: Landing, out_root: str) -> DataFrame:
    """Rebuild all three datasets in one run, reading each decoded release once.

    The block rows of all three datasets are cut in one pass over the sheet rows and written
    once to the shared work folder; the datasets are then derived from the staged blocks, written
    under ``out_root/{dataset}`` partitioned by year, and summarised per dataset and year.
    """
    blocks = Releases.of(landing, DATASETS).staged_blocks()
    summaries = []
    for dataset, (builder, schema, _) in BUILDERS.items():
        path = f"{out_root.rstrip('/')}/{dataset}"
        write_dataset(with_declared_levels(builder(blocks), schema), path)
        summaries.append(dataset_summary(dataset, read_dataset(spark, path, schema)))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def refresh_all_weekly_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the three weekly datasets and report rows, null counts and totals per year."""
    return refresh_weekly_datasets(spark, load_landing(spark, root),
                                   fresh_path(spark, "refresh_all_weekly_datasets"))


def age_datasets_newest_edition(spark: SparkSession, root: str) -> DataFrame:
    """Both age datasets with 2020 taken from each area's newest weekly edition.

    They are written partitioned by year and returned together; ``gender`` is null in by-age rows.
    """
    landing = load_landing(spark, root)
    datasets = ["age", "age_gender"]
    blocks = Releases.from_manifest(landing, newest_edition_manifest(landing.workbooks, datasets)).staged_blocks()
    out = fresh_path(spark, "age_datasets_newest_edition")
    age, age_gender = (write_and_read(spark, BUILDERS[d][0](blocks), f"{out}/{d}", BUILDERS[d][1])
                       .withColumn("dataset", F.lit(d)) for d in datasets)
    return (union_with_levels(age_gender, age)
            .select("dataset", "area_code", "age", "gender", "week", "deaths", "year"))
