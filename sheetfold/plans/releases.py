"""Jobs over the file listing: chosen releases, the current listing, and listing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.operators.layouts import Layouts, dispatch_layouts
from sheetfold.session import fresh_path
from sheetfold.sources.listing import (CURRENT_YEAR, DATASET_EDITIONS, FINAL_EDITION, FIRST_YEAR,
                                       LAST_ANNUAL_YEAR, current_listing, edition_of,
                                       is_spreadsheet, pick_latest, release_manifest)
from sheetfold.sources.snapshots import read_snapshot, write_snapshot
from sheetfold.sources.tables import load_landing

SECONDS_PER_DAY = 86400.0


def seconds_between(start, end) -> F.Column:
    """Seconds from ``start`` to ``end`` as a fraction, for timestamps without time zone."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(1e6)


def release_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    """The release file each weekly dataset reads, per area, dataset and year."""
    return release_manifest(load_landing(spark, root).workbooks)


def layout_dispatch_job(spark: SparkSession, root: str) -> DataFrame:
    """Every chosen release with the row and column layout of its dataset and year."""
    landing = load_landing(spark, root)
    layouts = Layouts.of(landing.row_layouts, landing.column_layouts)
    dispatched = dispatch_layouts(release_manifest(landing.workbooks), layouts)
    return dispatched.drop("file_name", "revision", "sheet")


CURRENT_ORDER = ["revision", "published_at", "listed_at", "workbook_id"]
RELEASE_KEY = ["area_code", "year", "file_name"]


def merge_current_listing(spark: SparkSession, listing: DataFrame, table_path: str) -> DataFrame:
    """Merge a listing into the stored current-listing table and return the new contents.

    New releases are inserted and superseded revisions replaced; merging the same listing
    again changes nothing. Each merge is written as a new snapshot of the table.
    """
    incoming = current_listing(listing)
    stored = read_snapshot(spark, table_path, incoming.schema)
    merged = incoming if stored is None else pick_latest(
        stored.unionByName(incoming), RELEASE_KEY, CURRENT_ORDER)
    folder = write_snapshot(spark, table_path, merged.select(*incoming.columns))
    return spark.read.schema(incoming.schema).parquet(folder)


def current_release_listing(spark: SparkSession, root: str) -> DataFrame:
    """One current row per spreadsheet release, merged into a stored current-listing table."""
    workbooks = load_landing(spark, root).workbooks
    table = fresh_path(spark, "current_release_listing")
    merge_current_listing(spark, workbooks, table)
    return merge_current_listing(spark, workbooks, table)


def duplicate_listing_report(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows delivered more than once, with their number of copies."""
    w = load_landing(spark, root).workbooks
    return (w.groupBy(*w.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).select("workbook_id", "path", "copies"))


def late_listings_report(spark: SparkSession, root: str) -> DataFrame:
    """Files listed more than a week after they were published, with the lag in days."""
    w = load_landing(spark, root).workbooks.distinct()
    lag = seconds_between("published_at", "listed_at")
    return (w.where(lag > 7 * SECONDS_PER_DAY)
            .select("workbook_id", "publisher_code", "area_code", "file_name",
                    (lag / SECONDS_PER_DAY).alias("lag_days")))


def publisher_release_timeliness(spark: SparkSession, root: str) -> DataFrame:
    """Days from the end of the covered week to publication of first-issue 2020 weekly editions."""
    w = load_landing(spark, root).workbooks
    eds = (w.select("workbook_id", "publisher_code", "file_name", "revision", "published_at")
           .where(F.col("revision") == 0)
           .withColumn("edition", edition_of("file_name"))
           .where(F.col("edition").isNotNull()).distinct())
    covered = F.timestamp_add("DAY", F.col("edition") * 7, F.lit("2020-01-01 00:00:00").cast("timestamp_ntz"))
    delay = F.timestamp_diff("MICROSECOND", covered, F.col("published_at")) / F.lit(1e6 * SECONDS_PER_DAY)
    return (eds.withColumn("delay", delay).groupBy("publisher_code")
            .agg(F.count(F.lit(1)).alias("releases"), F.avg("delay").alias("mean_delay_days"),
                 F.max("delay").alias("max_delay_days")))


def edition_schedule_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Weekly 2020 editions an area skipped between its first and last listed edition."""
    w = load_landing(spark, root).workbooks
    eds = (w.select("area_code", edition_of("file_name").alias("edition"))
           .where(F.col("edition").isNotNull()).distinct())
    spans = eds.groupBy("area_code").agg(F.min("edition").alias("lo"), F.max("edition").alias("hi"))
    expected = spans.select("area_code", F.explode(F.sequence("lo", "hi")).alias("edition"))
    return (expected.join(eds, ["area_code", "edition"], "left_anti")
            .select("area_code", F.col("edition").alias("missing_edition")))


def needed_files() -> F.Column:
    """The file names the weekly datasets read, with their year."""
    items = [(y, f"publishedweek{y}.xls") for y in range(FIRST_YEAR, LAST_ANNUAL_YEAR + 1)]
    items += [(y, f"publishedweek{FINAL_EDITION}{y}.xls") for y in range(LAST_ANNUAL_YEAR + 1, CURRENT_YEAR)]
    items += [(CURRENT_YEAR, f"publishedweek{ed:02d}{CURRENT_YEAR}.xlsx")
              for ed in sorted(set(DATASET_EDITIONS.values()))]
    return F.array(*[F.struct(F.lit(y).alias("year"), F.lit(n).alias("file_name")) for y, n in items])


def missing_release_report(spark: SparkSession, root: str) -> DataFrame:
    """For every area, each release file the weekly datasets need: not listed, listed but not
    decoded, or decoded."""
    landing = load_landing(spark, root)
    w = landing.workbooks
    areas = w.select("area_code").distinct()
    needed = areas.select("area_code", F.inline(needed_files()))
    listed = w.select("area_code", "file_name").distinct().withColumn("listed", F.lit(True))
    decoded_ids = landing.sheet_rows.select("workbook_id").distinct()
    decoded = (w.select("workbook_id", "area_code", "file_name").join(decoded_ids, "workbook_id", "left_semi")
               .select("area_code", "file_name").distinct().withColumn("decoded", F.lit(True)))
    out = needed.join(listed, ["area_code", "file_name"], "left").join(decoded, ["area_code", "file_name"], "left")
    status = (F.when(F.col("listed").isNull(), F.lit("not_listed"))
              .when(F.col("decoded").isNull(), F.lit("listed_not_decoded"))
              .otherwise(F.lit("decoded")))
    return out.select("area_code", "year", "file_name", status.alias("status"))


def listing_row_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Decoded rows of unlisted files, and listed spreadsheets without decoded rows."""
    landing = load_landing(spark, root)
    decoded = landing.sheet_rows.select("workbook_id").distinct()
    listed = landing.workbooks.select("workbook_id").distinct()
    sheets = landing.workbooks.where(is_spreadsheet("file_format")).select("workbook_id").distinct()
    unlisted = decoded.join(listed, "workbook_id", "left_anti").withColumn("issue", F.lit("unlisted_rows"))
    empty = sheets.join(decoded, "workbook_id", "left_anti").withColumn("issue", F.lit("no_rows"))
    return unlisted.unionByName(empty)


def sample_releases(population: DataFrame, fraction: float, seed: int, by: str,
                    key: list[str]) -> DataFrame:
    """Independent reproducible Bernoulli sample of ``fraction``, topped up so that every
    ``by`` group with rows contributes at least one row.

    Each row's draw is a hash of the seed and its key, so the same seed gives the same sample
    however the data is partitioned. The top-up row of a group is its smallest draw, found by
    a partial aggregate rather than by gathering the group.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))
    drawn = population.withColumn("_u", u)
    floor = drawn.groupBy(by).agg(F.min("_u").alias("_min_u"))
    return (drawn.join(floor, by).where((F.col("_u") < fraction) | (F.col("_u") == F.col("_min_u")))
            .drop("_u", "_min_u"))


def sampled_release_audit(spark: SparkSession, root: str, fraction: float = 0.01,
                          seed: int = 20200522) -> DataFrame:
    """A reproducible one-percent sample of chosen releases, at least one per publisher."""
    w = load_landing(spark, root).workbooks
    publisher = w.select("workbook_id", "publisher_code").distinct()
    population = release_manifest(w).join(publisher, "workbook_id")
    sample = sample_releases(population, fraction, seed, "publisher_code", ["area_code", "dataset", "year"])
    return sample.select("publisher_code", "area_code", "dataset", "year", "workbook_id", "file_name")
