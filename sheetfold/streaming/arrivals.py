"""Listing streams: releases published per publisher and day, and each area's newest edition.

Both read the file listing as a stream. Their state lives in Spark's state store, keyed by
the output key, and every micro-batch upserts the keys it changed into a keyed table, so a
stop and restart from the same checkpoint resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from sheetfold.session import adaptive_plans, stage_table
from sheetfold.sources.listing import CURRENT_YEAR, is_spreadsheet
from sheetfold.streaming.keyed import read_keyed, upsert

ARRIVALS_SCHEMA = StructType([
    StructField("publisher_code", StringType()), StructField("day", DateType()),
    StructField("releases", LongType(), False)])

LATEST_EDITION_SCHEMA = StructType([
    StructField("area_code", StringType()), StructField("latest_edition", IntegerType()),
    StructField("workbook_id", LongType()), StructField("revision", IntegerType()),
    StructField("first_listed_at", TimestampNTZType())])

# Weekly 2020 editions are named publishedweek{EE}2020.xlsx, EE being the two-digit week.
EDITION_FILE_PATTERN = r"^publishedweek(\d{2})" + str(CURRENT_YEAR) + r"\.xlsx$"


def releases_by_day(listing: DataFrame) -> DataFrame:
    """Distinct spreadsheet releases per publisher and UTC day of publication.

    Late rows are counted in their day however late they come: there is no watermark, and
    exact repeats are dropped by workbook id before counting.
    """
    return (listing.where(is_spreadsheet("file_format"))
            .select("workbook_id", "publisher_code",
                    F.to_date(F.col("published_at")).alias("day"))
            .dropDuplicates(["workbook_id"])
            .groupBy("publisher_code", "day").agg(F.count(F.lit(1)).alias("releases")))


def newest_edition(listing: DataFrame) -> DataFrame:
    """Per area, the newest weekly 2020 edition listed and the file that carries it.

    One aggregate keyed by area: the largest (edition, revision, publication, workbook id,
    negated first listing) wins, so the listing time kept is the earliest of that file.
    """
    edition = F.regexp_extract("file_name", EDITION_FILE_PATTERN, 1)
    best = F.max(F.struct(
        edition.cast("int").alias("edition"), F.col("revision"), F.col("published_at"),
        F.col("workbook_id"),
        (-F.unix_micros(F.col("listed_at").cast("timestamp"))).alias("neg_listed"))).alias("b")
    return (listing.where(F.col("file_name").rlike(EDITION_FILE_PATTERN))
            .groupBy("area_code").agg(best)
            .select("area_code", F.col("b.edition").alias("latest_edition"),
                    F.col("b.workbook_id").alias("workbook_id"), F.col("b.revision").alias("revision"),
                    F.timestamp_micros(-F.col("b.neg_listed")).cast("timestamp_ntz").alias("first_listed_at")))


def _start(changes: DataFrame, table: str, keys: list[str], checkpoint: str,
           trigger: dict) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        with adaptive_plans(batch.sparkSession):
            # The table's update reads the changes twice; staged, they are taken from the state once.
            upsert(batch.sparkSession, table, stage_table(batch.repartition(*keys), "changes"), keys)
    return (changes.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def start_release_arrivals(listing_stream: DataFrame, table: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table`` (publisher_code, day, releases) current from a listing stream."""
    changes = releases_by_day(listing_stream).select(*ARRIVALS_SCHEMA.fieldNames())
    return _start(changes, table, ["publisher_code", "day"], checkpoint, trigger or {"availableNow": True})


def start_latest_edition_tracker(listing_stream: DataFrame, table: str, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table`` (one row per area) current from a listing stream."""
    changes = newest_edition(listing_stream).select(*LATEST_EDITION_SCHEMA.fieldNames())
    return _start(changes, table, ["area_code"], checkpoint, trigger or {"availableNow": True})


def read_release_arrivals(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, table, ARRIVALS_SCHEMA)


def read_latest_editions(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, table, LATEST_EDITION_SCHEMA)
