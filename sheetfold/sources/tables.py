"""The landing-zone tables, read as Parquet from one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

LANDING_TABLES = ("workbooks", "sheet_rows", "publishers", "row_layouts", "column_layouts")

# The file listing: one row per listed file (a re-delivered file repeats its row).
WORKBOOKS_SCHEMA = StructType([
    StructField("workbook_id", LongType()), StructField("publisher_code", StringType()),
    StructField("area_code", StringType()), StructField("area_name", StringType()),
    StructField("year", IntegerType()), StructField("edition_week", IntegerType()),
    StructField("revision", IntegerType()), StructField("file_name", StringType()),
    StructField("file_format", StringType()), StructField("path", StringType()),
    StructField("byte_size", LongType()), StructField("published_at", TimestampNTZType()),
    StructField("listed_at", TimestampNTZType())])

# Decoded grid rows: the cells of one sheet row, from column A on.
SHEET_ROWS_SCHEMA = StructType([
    StructField("workbook_id", LongType()), StructField("publisher_code", StringType()),
    StructField("sheet", StringType()), StructField("row_idx", IntegerType()),
    StructField("cells", ArrayType(StringType()))])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Landing:
    """The file listing, the decoded grid rows and the layout tables of one landing zone."""

    workbooks: DataFrame
    sheet_rows: DataFrame
    row_layouts: DataFrame
    column_layouts: DataFrame
    publishers: DataFrame | None = None


def load_landing(spark: SparkSession, root: str) -> Landing:
    """Lazily open every landing table under ``root``; nothing is read until an action runs."""
    return Landing(
        workbooks=read_table(spark, root, "workbooks"),
        sheet_rows=read_table(spark, root, "sheet_rows"),
        row_layouts=read_table(spark, root, "row_layouts"),
        column_layouts=read_table(spark, root, "column_layouts"),
        publishers=read_table(spark, root, "publishers"),
    )


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A file stream of the Parquet files landing under ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet folder at ``path`` read with ``schema``, or no rows if nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return no_rows(spark, schema)
        raise


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty table, which Spark leaves out of its plans and which starts no Python workers."""
    return spark.range(0).where(F.lit(False)).select(
        *[F.lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields])
