"""Weekly deaths by the finest age bands that each release publishes, in one order of all bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.functions.bands import recode_age
from sheetfold.operators.ranking import consecutive_rank
from sheetfold.plans.weekly import Releases, long_rows
from sheetfold.session import fresh_path
from sheetfold.sources.listing import CURRENT_YEAR
from sheetfold.sources.sinks import write_dataset
from sheetfold.sources.tables import load_landing


def age_order(label: str) -> Column:
    """A sort key for age bands: lowest age, then highest age (open bands last), then the label itself.

    Bands read a-b, a+ or a< (no upper end) or <b (from 0). Any other label comes after all of them.
    """
    known = F.col(label).rlike(r"\A([0-9]+-[0-9]+|[0-9]+[+<]|<[0-9]+)\z")

    def number(pattern: str) -> Column:
        # Digits without leading zeros compare as numbers of any size by length, then text.
        digits = F.regexp_replace(F.regexp_extract(label, pattern, 1), "^0+", "")
        return F.when(known, F.struct(F.length(digits), digits))

    is_open = F.col(label).rlike(r"\A[0-9]+[+<]\z")
    return F.struct(~known, number(r"\A([0-9]+)"), is_open, number(r"([0-9]+)\z"), F.col(label))


def age_levels(rows: DataFrame) -> DataFrame:
    """age and level of every distinct age in ``rows``, numbered from 1 in age order."""
    ages = rows.where(F.col("age").isNotNull()).select("age").distinct().withColumn("order", age_order("age"))
    return consecutive_rank(ages, [], "order").select("age", "level")


def finest_ages(blocks: DataFrame) -> DataFrame:
    """Age block rows read long, with the bands of earlier years under their harmonised names."""
    rows = long_rows(blocks.where(F.col("dataset") == "age"))
    return rows.select("area_code", F.when(F.col("year") < CURRENT_YEAR, recode_age("label")).otherwise(F.col("label")).alias("age"),
                       "week", F.col("deaths").cast("bigint").alias("deaths"), F.col("year").cast("string").alias("year"))


def weekly_deaths_finest_ages(spark: SparkSession, root: str) -> DataFrame:
    """Weekly deaths of all years at their finest age bands; the order of the bands is stored beside them."""
    rows = finest_ages(Releases.of(load_landing(spark, root), ["age"]).staged_blocks())
    path = fresh_path(spark, "weekly_deaths_finest_ages")
    age_levels(rows).write.parquet(f"{path}/levels")
    levels = spark.read.parquet(f"{path}/levels")
    write_dataset(rows.join(levels, "age", "left"), f"{path}/rows")
    return spark.read.parquet(f"{path}/rows").select("area_code", "age", "level", "week", "deaths", F.col("year").cast("string").alias("year"))
