"""Jobs over sub-region blocks: the 2020 code dimension, code back-filling and its failures,
code lineage across years, re-issue differences and sub-region rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import Window

from sheetfold.functions.cells import null_safe_sum, to_count
from sheetfold.operators.blocks import block_rows
from sheetfold.operators.components import connected_components
from sheetfold.plans.weekly import (Releases, backfill_codes, by_region, long_rows,
                                    region_id_dimension)
from sheetfold.sources.listing import CURRENT_YEAR, main_sheet_name, release_manifest
from sheetfold.sources.tables import Landing, load_landing


def region_blocks(landing: Landing) -> DataFrame:
    return Releases.of(landing, ["region"]).blocks()


def region_id_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """Each area's sub-region name-to-code pairs from its 2020 release."""
    return region_id_dimension(region_blocks(load_landing(spark, root)))


def backfilled_names(blocks: DataFrame) -> DataFrame:
    names = (blocks.where(F.col("year") < CURRENT_YEAR)
             .select("area_code", "year", F.col("label").alias("reg_nm")).distinct())
    return backfill_codes(names, region_id_dimension(blocks))


def backfill_region_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every 2010-2019 sub-region name with the code(s) its area uses for it in 2020."""
    return backfilled_names(region_blocks(load_landing(spark, root))).select(
        "area_code", "year", "reg_nm", "reg_id")


def unmatched_region_names(spark: SparkSession, root: str) -> DataFrame:
    """Earlier sub-region names with no exactly equal name in their area's 2020 codes."""
    landing = load_landing(spark, root)
    blocks = region_blocks(landing)
    names = (blocks.where(F.col("year") < CURRENT_YEAR)
             .select("area_code", "year", F.col("label").alias("reg_nm")).distinct())
    dim = region_id_dimension(blocks).select("area_code", "reg_nm").distinct()
    n, d = names.alias("n"), dim.alias("d")
    cond = (F.col("n.area_code") == F.col("d.area_code")) & F.col("n.reg_nm").eqNullSafe(F.col("d.reg_nm"))
    unmatched = n.join(d, cond, "left_anti")
    has_2020 = (release_manifest(landing.workbooks)
                .where((F.col("dataset") == "region") & (F.col("year") == CURRENT_YEAR))
                .select("area_code").distinct().withColumn("has_2020_release", F.lit(True)))
    return (unmatched.join(has_2020, "area_code", "left")
            .select("area_code", "year", "reg_nm",
                    F.coalesce("has_2020_release", F.lit(False)).alias("has_2020_release")))


def duplicate_region_names(spark: SparkSession, root: str) -> DataFrame:
    """2020 sub-region names listed with two or more codes."""
    dim = region_id_dimension(region_blocks(load_landing(spark, root)))
    grouped = dim.where(F.col("reg_id").isNotNull()).groupBy("area_code", "reg_nm").agg(
        F.array_sort(F.collect_set("reg_id")).alias("codes"))
    return (grouped.withColumn("n_codes", F.size("codes").cast("int"))
            .where(F.col("n_codes") >= 2).select("area_code", "reg_nm", "n_codes", "codes"))


def weekly_by_region_own_codes(spark: SparkSession, root: str) -> DataFrame:
    """All years of sub-region weekly deaths with the codes each release published itself."""
    blocks = region_blocks(load_landing(spark, root))
    own = blocks.withColumn("reg_id", F.when(F.col("id_col").isNull(), F.lit("")).otherwise(F.col("id_text")))
    rows = long_rows(own, ["reg_id"])
    return rows.select("area_code", F.col("label").alias("reg_nm"), "week",
                       F.col("deaths").cast("bigint").alias("deaths"),
                       F.col("year").cast("string").alias("year"), "reg_id")


def reissue_differences(spark: SparkSession, root: str) -> DataFrame:
    """Sub-region counts that a corrected re-issue changed against the first issue."""
    landing = load_landing(spark, root)
    decoded = landing.sheet_rows.select("workbook_id").distinct()
    revisions = (landing.workbooks.select("area_code", "year", "file_name", "revision", "workbook_id")
                 .distinct().join(decoded, "workbook_id", "left_semi"))
    span = revisions.groupBy("area_code", "year", "file_name").agg(
        F.min("revision").alias("old_rev"), F.max("revision").alias("new_rev"),
        F.countDistinct("revision").alias("n_rev")).where(F.col("n_rev") >= 2)
    ends = (revisions.join(span, ["area_code", "year", "file_name"])
            .where(F.col("revision").isin(F.col("old_rev"), F.col("new_rev")))
            .withColumn("side", F.when(F.col("revision") == F.col("new_rev"), F.lit("new")).otherwise(F.lit("old")))
            .select("workbook_id", "area_code", "year", "file_name", "side",
                    F.lit("region").alias("dataset")))
    rel = Releases.from_manifest(landing, ends.withColumn("sheet", main_sheet_name("year")))
    sections = rel.sections()
    cells = long_rows(block_rows(sections), ["file_name", "side"])
    key = ["area_code", "year", "file_name", "row_idx", "position"]
    old = cells.where(F.col("side") == "old").select(*key, F.col("deaths").alias("old_deaths"))
    new = cells.where(F.col("side") == "new").select(*key, F.col("deaths").alias("new_deaths"))
    headers = (sections.where((F.col("side") == "new") & (F.col("row_idx") == F.col("header_row")))
               .select("area_code", "year", "file_name", "first_value_col",
                       F.posexplode("cells").alias("pos", "cell"))
               .where(F.col("pos") + 1 >= F.col("first_value_col"))
               .select("area_code", "year", "file_name",
                       (F.col("pos") + 2 - F.col("first_value_col")).cast("int").alias("position"),
                       to_count("cell").alias("week")))
    both = old.join(new, key, "full_outer")
    differ = ~F.col("old_deaths").eqNullSafe(F.col("new_deaths"))
    return (both.where(differ).join(headers, ["area_code", "year", "file_name", "position"], "left")
            .select(*key, "week", "old_deaths", "new_deaths"))


def region_id_lineage(spark: SparkSession, root: str, first_year: int = 2016) -> DataFrame:
    """Names and codes of each area linked across years, with the 2020 code of their group."""
    blocks = region_blocks(load_landing(spark, root)).where(F.col("year") >= first_year)
    nodes = blocks.select("area_code", "year", "label", "id_text")
    name_v = F.concat(F.lit("name\u0000"), F.col("label"))
    id_v = F.concat(F.lit("id\u0000"), F.col("id_text"))
    edges = (nodes.where(F.col("label").isNotNull() & F.col("id_text").isNotNull())
             .select("area_code", name_v.alias("src"), id_v.alias("dst")))
    singles = (nodes.where(F.col("label").isNotNull()).select("area_code", name_v.alias("src"))
               .unionByName(nodes.where(F.col("id_text").isNotNull()).select("area_code", id_v.alias("src")))
               .distinct().withColumn("dst", F.col("src")))
    comp = connected_components(edges.unionByName(singles), ["area_code"])
    parts = F.split(F.col("vertex"), "\u0000", 2)
    comp = comp.select("area_code", "component", parts[0].alias("kind"), parts[1].alias("value"))
    ids_2020 = (nodes.where((F.col("year") == CURRENT_YEAR) & F.col("id_text").isNotNull())
                .select("area_code", F.col("id_text").alias("value")).distinct()
                .withColumn("kind", F.lit("id")))
    latest = (comp.join(ids_2020, ["area_code", "kind", "value"], "left_semi")
              .groupBy("area_code", "component").agg(F.min("value").alias("latest_id")))
    return comp.join(latest, ["area_code", "component"], "left").select("area_code", "kind", "value", "latest_id")


def approx_distinct_region_names(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Per year: exact number of sub-region block rows and an estimate of distinct names."""
    blocks = region_blocks(load_landing(spark, root)).where(F.col("label").isNotNull())
    return blocks.groupBy("year").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.greatest(F.approx_count_distinct("label", rsd).cast("double"), F.lit(1.0)).alias("distinct_names"))


def approx_frequent_region_names(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """2020 sub-region names used by at least ``support`` of all areas, with their area counts.

    Counts are exact: each name's distinct areas come from a two-level aggregate, and the
    number of areas is a one-row aggregate.
    """
    dim = region_id_dimension(region_blocks(load_landing(spark, root)))
    n_areas = dim.select(F.countDistinct("area_code").alias("n")).first()["n"] or 0
    per_name = (dim.where(F.col("reg_nm").isNotNull()).select("reg_nm", "area_code").distinct()
                .groupBy("reg_nm").agg(F.count(F.lit(1)).cast("double").alias("approx_areas")))
    return per_name.where(F.col("approx_areas") >= F.lit(support * n_areas))


def top_regions_by_2020_deaths(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` sub-regions with the most 2020 deaths across all areas."""
    df = by_region(load_landing(spark, root)).where(F.col("year") == str(CURRENT_YEAR))
    totals = df.groupBy("area_code", "reg_id", "reg_nm").agg(null_safe_sum("deaths").alias("deaths_2020"))
    order = [F.col("deaths_2020").desc(), F.col("area_code").asc_nulls_last(),
             F.col("reg_nm").asc_nulls_last(), F.col("reg_id").asc_nulls_last()]
    top = totals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "area_code", "reg_id", "reg_nm", "deaths_2020")
