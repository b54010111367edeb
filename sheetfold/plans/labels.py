"""Jobs over block labels: splitting, bounds and codes of age bands, harmonisation, observed
levels, gender blocks, and the re-banding of every weekly 2020 edition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetfold.functions.bands import (band_bounds, band_code, code_label, label_level, recode_age,
                                       split_label)
from sheetfold.operators.ranking import consecutive_rank
from sheetfold.plans.weekly import Releases, rebanded, with_gender
from sheetfold.sources.listing import CURRENT_YEAR, weekly_editions
from sheetfold.sources.tables import load_landing


def age_labels(spark: SparkSession, root: str, last_year: int = CURRENT_YEAR) -> DataFrame:
    """Distinct non-null labels of the chosen age and age-gender blocks up to ``last_year``."""
    blocks = Releases.of(load_landing(spark, root), ["age", "age_gender"]).blocks()
    return (blocks.where(F.col("label").isNotNull() & (F.col("year") <= last_year))
            .select("label").distinct())


def split_band_labels(spark: SparkSession, root: str) -> DataFrame:
    """Age band labels split into a lower and an upper piece."""
    lower, upper = split_label("label")
    return age_labels(spark, root).select("label", lower.alias("lower_text"), upper.alias("upper_text"))


def band_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    """Age band labels with numeric lower and upper bounds."""
    lower, upper = band_bounds("label")
    return age_labels(spark, root).select("label", lower.alias("lower"), upper.alias("upper"))


def band_codes(spark: SparkSession, root: str) -> DataFrame:
    """Age band labels with the harmonised band their upper bound falls in."""
    _, upper = band_bounds("label")
    coded = age_labels(spark, root).select("label", band_code(upper).alias("code"))
    return coded.select("label", "code", code_label("code").alias("band"))


def age_label_harmonisation(spark: SparkSession, root: str) -> DataFrame:
    """Labels of 2010-2019 releases mapped to the harmonised bands and their declared order."""
    labels = age_labels(spark, root, last_year=CURRENT_YEAR - 1)
    mapped = labels.select("label", recode_age("label").alias("age"))
    return mapped.select("label", "age", label_level("age").alias("level"))


def observed_label_levels(spark: SparkSession, root: str) -> DataFrame:
    """The labels each dataset shows in each year, numbered in code-point order."""
    blocks = Releases.of(load_landing(spark, root)).blocks()
    labels = blocks.where(F.col("label").isNotNull()).select("dataset", "year", "label").distinct()
    return consecutive_rank(labels, ["dataset", "year"], "label").select("dataset", "year", "label", "level")


def gender_block_labels(spark: SparkSession, root: str) -> DataFrame:
    """Age-and-gender block rows labelled men or women by their side of the gap."""
    blocks = with_gender(Releases.of(load_landing(spark, root), ["age_gender"]).blocks())
    position = F.row_number().over(Window.partitionBy("workbook_id", "dataset").orderBy("row_idx"))
    return blocks.select("area_code", "year", "row_idx", position.cast("int").alias("position"),
                         "gender", "label")


def edition_releases(landing, dataset: str, require_rows: bool = False) -> DataFrame:
    """Every weekly 2020 edition per area (highest revision) as a release of ``dataset``."""
    decoded = landing.sheet_rows.select("workbook_id").distinct() if require_rows else None
    eds = weekly_editions(landing.workbooks, decoded)
    return eds.withColumn("dataset", F.lit(dataset))


def reband_fine_ages(spark: SparkSession, root: str) -> DataFrame:
    """The twenty fine 2020 age bands rolled up to the seven harmonised ones, for every edition."""
    landing = load_landing(spark, root)
    rel = Releases.from_manifest(landing, edition_releases(landing, "age"))
    out = rebanded(rel.blocks(), ["area_code", "edition_week"])
    return out.select("area_code", "edition_week", "age", "week", "deaths")
