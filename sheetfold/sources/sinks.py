"""Writing and reading the weekly datasets as year-partitioned Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, IntegerType, StringType, StructField, StructType

from sheetfold.functions.bands import AGE_BANDS, GENDERS
from sheetfold.functions.levels import LEVELS, with_declared_levels

AGE = StructField("age", StringType(), metadata={LEVELS: list(AGE_BANDS)})
GENDER = StructField("gender", StringType(), metadata={LEVELS: list(GENDERS)})

REGION_SCHEMA = StructType([
    StructField("area_code", StringType()), StructField("reg_nm", StringType()),
    StructField("week", IntegerType()), StructField("deaths", LongType()),
    StructField("year", StringType()), StructField("reg_id", StringType())])

AGE_SCHEMA = StructType([
    StructField("area_code", StringType()), AGE,
    StructField("week", IntegerType()), StructField("deaths", LongType()),
    StructField("year", StringType())])

AGE_GENDER_SCHEMA = StructType([
    StructField("area_code", StringType()), AGE, GENDER, StructField("week", IntegerType()),
    StructField("deaths", LongType()), StructField("year", StringType())])


def write_dataset(df: DataFrame, path: str, partition_by: str = "year") -> None:
    """Write a dataset partitioned by ``partition_by``, replacing what the folder held before."""
    df.write.mode("overwrite").partitionBy(partition_by).parquet(path)


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset back with its declared schema (so ``year`` stays text), in declared order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_and_read(spark: SparkSession, df: DataFrame, path: str, schema: StructType) -> DataFrame:
    write_dataset(with_declared_levels(df, schema), path)
    return read_dataset(spark, path, schema)
