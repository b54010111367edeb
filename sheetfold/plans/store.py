"""Keeping a stored weekly dataset current: replace-mode writes, per-area merges and
ordered levels."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.functions.bands import AGE_BANDS, GENDERS
from sheetfold.operators.ranking import consecutive_rank
from sheetfold.plans.weekly import BUILDERS, Releases, by_region
from sheetfold.session import fresh_path
from sheetfold.sources.area_table import read_areas, replace_areas
from sheetfold.sources.listing import CURRENT_YEAR, DATASET_EDITIONS, release_manifest
from sheetfold.sources.sinks import REGION_SCHEMA, read_dataset, write_and_read, write_dataset
from sheetfold.sources.tables import Landing, load_landing


def dataset_overwrite_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the by-region dataset, write it again in replace mode, and read it back typed."""
    rows = by_region(load_landing(spark, root)).select(*REGION_SCHEMA.fieldNames())
    path = fresh_path(spark, "dataset_overwrite_roundtrip")
    write_dataset(rows, path)
    write_dataset(rows, path)
    return read_dataset(spark, path, REGION_SCHEMA)


def merge_region_edition(spark: SparkSession, landing: Landing, table_path: str,
                         edition: int = DATASET_EDITIONS["region"]) -> DataFrame:
    """Merge a weekly 2020 edition into the by-region table at ``table_path`` (see ``sources.area_table``).

    Every area that has that edition gets exactly the rows the by-region dataset gives for it
    (all years, since its 2020 codes also refresh the codes of earlier years). Only these areas are
    built and written; merging the same edition again gives the same rows.
    """
    areas = (release_manifest(landing.workbooks, {"region": edition})
             .where((F.col("dataset") == "region") & (F.col("year") == CURRENT_YEAR))
             .select("area_code").distinct())
    listed = landing.workbooks.join(areas, "area_code", "left_semi")
    replace_areas(by_region(replace(landing, workbooks=listed), edition), areas, table_path)
    return read_areas(spark, table_path, REGION_SCHEMA)


# The declared order of a column's values; values beyond these follow in code-point order.
COLUMN_LEVELS = {"age": AGE_BANDS, "gender": GENDERS}


def column_levels(rows: DataFrame, column: str) -> DataFrame:
    """column_name, level and position of every value of ``column``, declared levels first."""
    declared = COLUMN_LEVELS[column]
    first = rows.sparkSession.createDataFrame([(column, level, n) for n, level in enumerate(declared, 1)],
                                              "column_name string, level string, position int")
    others = (rows.where(F.col(column).isNotNull() & ~F.col(column).isin(*declared))
              .select(F.lit(column).alias("column_name"), F.col(column).alias("level")).distinct())
    ranked = consecutive_rank(others, ["column_name"], "level", "position")
    return first.unionByName(ranked.withColumn("position", F.col("position") + len(declared)))


def ordered_levels_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save both age datasets with the order of their age and gender levels beside them, and count
    the rows of every level after reading both back."""
    datasets = {"age": ["age"], "age_gender": ["age", "gender"]}
    # Both datasets come from one pass over the sheet rows.
    blocks = Releases.of(load_landing(spark, root), list(datasets)).staged_blocks()
    base, counted = fresh_path(spark, "ordered_levels_roundtrip"), []
    for dataset, columns in datasets.items():
        rows = write_and_read(spark, BUILDERS[dataset][0](blocks), f"{base}/{dataset}/rows", BUILDERS[dataset][1])
        for column in columns:
            path = f"{base}/{dataset}/levels/{column}"
            column_levels(rows, column).write.parquet(path)
            counts = rows.groupBy(F.col(column).alias("level")).agg(F.count(F.lit(1)).alias("row_count"))
            counted.append(spark.read.parquet(path).join(counts, "level", "left")
                           .select(F.lit(dataset).alias("dataset"), "column_name", "level", "position",
                                   F.coalesce("row_count", F.lit(0)).alias("row_count")))
    return reduce(DataFrame.unionByName, counted)
