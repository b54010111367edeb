"""How weekly 2020 totals change from one edition to the next: revisions, the edition after
which a week settles, how complete a week is when first published and what it will come to, and the
totals that were current at any past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetfold.functions.cells import strict_sum
from sheetfold.plans.labels import edition_releases
from sheetfold.plans.weekly import Releases, long_rows
from sheetfold.session import stage_table
from sheetfold.sources.listing import CURRENT_YEAR, edition_of, main_sheet_name
from sheetfold.sources.tables import Landing, load_landing

# Weeks this many editions old or younger still fill up.
FILLING_LAGS = 4


def edition_totals(landing: Landing) -> tuple[DataFrame, DataFrame]:
    """Strict weekly sub-region total per area and 2020 edition, and all editions with decoded rows.

    An edition without a sub-region block has no totals, but still comes before or after others. The totals are
    staged, as editions are compared with each other: every side would cut the blocks anew.
    """
    releases = edition_releases(landing, "region", require_rows=True)
    rows = long_rows(Releases.from_manifest(landing, releases).blocks(), ["edition_week"])
    totals = rows.groupBy("area_code", "edition_week", "week").agg(strict_sum("deaths").alias("total"))
    return stage_table(totals, "edition_totals"), releases.select("area_code", "edition_week").distinct()


def edition_revisions(totals: DataFrame, editions: DataFrame) -> DataFrame:
    eds = editions.withColumn(
        "prev_edition", F.lag("edition_week").over(Window.partitionBy("area_code").orderBy("edition_week")))
    cur = (totals.where(F.col("week").isNotNull() & F.col("total").isNotNull())
           .join(eds, ["area_code", "edition_week"]))
    prev = totals.select("area_code", F.col("edition_week").alias("prev_edition"), "week",
                         F.col("total").alias("prev_total"))
    out = cur.join(prev, ["area_code", "prev_edition", "week"], "left")
    return out.select("area_code", "edition_week", "week", "total", "prev_edition", "prev_total",
                      (F.col("total") - F.col("prev_total")).alias("revision"))


def edition_revisions_2020(spark: SparkSession, root: str) -> DataFrame:
    """Each area's weekly 2020 totals against the previous edition's figures."""
    return edition_revisions(*edition_totals(load_landing(spark, root)))


def convergence(totals: DataFrame, editions: DataFrame) -> DataFrame:
    """For each area and week of the newest edition: the edition from which every later edition
    agrees with the newest total.

    Editions are ranked newest first; a week settles at rank k when ranks 1..k all hold the
    final total. k is found by counting agreeing editions whose rank equals their position
    among agreeing editions, so no edition-by-week grid is built.
    """
    ranked = editions.withColumn(
        "rank", F.row_number().over(Window.partitionBy("area_code").orderBy(F.col("edition_week").desc())))
    t = totals.join(ranked, ["area_code", "edition_week"]).where(F.col("week").isNotNull())
    final = (t.where(F.col("rank") == 1)
             .select("area_code", "week", F.col("total").alias("final_total")))
    agreeing = (t.join(final, ["area_code", "week"])
                .where(F.col("total").isNotNull() & (F.col("total") == F.col("final_total"))))
    position = F.row_number().over(Window.partitionBy("area_code", "week").orderBy("rank"))
    settled = (agreeing.withColumn("pos", position)
               .groupBy("area_code", "week").agg(F.count(F.when(F.col("rank") == F.col("pos"), 1)).alias("k")))
    out = final.join(settled, ["area_code", "week"], "left")
    at = ranked.select("area_code", F.col("rank").alias("k"), F.col("edition_week").alias("settled_edition"))
    return (out.join(at, ["area_code", "k"], "left")
            .select("area_code", "week", "final_total",
                    F.when(F.col("final_total").isNotNull(), F.col("settled_edition")).alias("settled_edition")))


def edition_convergence_week(spark: SparkSession, root: str) -> DataFrame:
    """For every 2020 week of an area, the first edition after which its total stops changing."""
    return convergence(*edition_totals(load_landing(spark, root)))


def lag_profile(totals: DataFrame, editions: DataFrame, max_lag: int = 4) -> DataFrame:
    latest = editions.groupBy("area_code").agg(F.max("edition_week").alias("latest"))
    t = totals.where(F.col("week").isNotNull()).join(latest, "area_code")
    final = (t.where(F.col("edition_week") == F.col("latest"))
             .select("area_code", "week", F.col("total").alias("latest_total")))
    lagged = t.withColumn("lag", F.col("edition_week") - F.col("week")).where(
        F.col("lag").between(0, max_lag) & (F.col("edition_week") <= F.col("latest")))
    out = lagged.join(final, ["area_code", "week"]).where(
        F.col("total").isNotNull() & F.col("latest_total").isNotNull())
    return out.select("area_code", "week", F.col("lag").cast("int").alias("lag"),
                      F.when(F.col("latest_total") != 0, F.col("total") / F.col("latest_total"))
                      .alias("completeness"))


def registration_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """How complete each week's count is in the editions 0-4 weeks after it, against the newest."""
    return lag_profile(*edition_totals(load_landing(spark, root)))


def nowcast(totals: DataFrame, editions: DataFrame) -> DataFrame:
    """Estimate the complete total of each week in the newest edition of its area.

    Weeks that are old enough to be complete tell what share of their deaths was known after 0 to 4 weeks, over
    all areas together. Younger weeks are divided by the share of their own age.
    """
    newest = editions.groupBy("area_code").agg(F.max("edition_week").alias("newest"))
    known = totals.where(F.col("week").isNotNull() & F.col("total").isNotNull()).join(newest, "area_code")
    final = (known.where((F.col("edition_week") == F.col("newest")) & (F.col("week") <= F.col("newest")))
             .select("area_code", "week", F.col("total").alias("reported"), (F.col("newest") - F.col("week")).alias("lag")))
    complete = final.where(F.col("lag") > FILLING_LAGS).select("area_code", "week", F.col("reported").alias("final"))
    shares = (known.withColumn("lag", F.col("edition_week") - F.col("week")).where(F.col("lag").between(0, FILLING_LAGS))
              .join(complete, ["area_code", "week"])
              .groupBy("lag").agg(F.try_divide(F.sum("total"), F.sum("final")).alias("share")))
    # One row per lag.
    return final.join(F.broadcast(shares), "lag", "left").select(
        "area_code", "week", F.col("lag").cast("int").alias("lag"), "reported",
        F.when(F.col("lag") > FILLING_LAGS, F.col("reported").cast("double"))
        .otherwise(F.try_divide(F.col("reported"), F.col("share"))).alias("estimate"))


def nowcast_recent_weeks_2020(spark: SparkSession, root: str) -> DataFrame:
    """What each area's latest 2020 weeks will come to once all their deaths are registered."""
    return nowcast(*edition_totals(load_landing(spark, root)))


def every_edition(landing: Landing) -> DataFrame:
    """All revisions of all weekly 2020 editions with decoded rows, as releases of the region dataset."""
    listed = (landing.workbooks.select("workbook_id", "area_code", "file_name", "revision", "published_at")
              .withColumn("edition_week", edition_of("file_name")).where(F.col("edition_week").isNotNull())
              .dropDuplicates(["workbook_id"]))
    return listed.join(landing.sheet_rows.select("workbook_id").distinct(), "workbook_id", "left_semi").select(
        "*", F.lit("region").alias("dataset"), F.lit(CURRENT_YEAR).alias("year"), main_sheet_name(F.lit(CURRENT_YEAR)).alias("sheet"))


def current_spans(releases: DataFrame) -> DataFrame:
    """When each release was its area's current one: the largest edition, revision, publication and id so far.

    Releases that were outdone when they were published have no span. An open span has no end.
    """
    rank = F.struct("edition_week", "revision", "published_at", "workbook_id")
    moments = releases.groupBy("area_code", "published_at").agg(F.max(rank).alias("rank"))
    so_far = Window.partitionBy("area_code").orderBy("published_at")
    leading = moments.withColumn("best", F.max("rank").over(so_far)).where(F.col("rank") == F.col("best"))
    return leading.select("area_code", F.col("rank.workbook_id").alias("workbook_id"), F.col("published_at").alias("valid_from"),
                          F.lead("published_at").over(so_far).alias("valid_to"))


def totals_history(spans: DataFrame, totals: DataFrame) -> DataFrame:
    """Every total (workbook_id, week, total) with the time in which it was current.

    Spans in a row with the same total are one. Where the total is missing, there is no row.
    """
    known = totals.where(F.col("week").isNotNull() & F.col("total").isNotNull())
    week = Window.partitionBy("area_code", "week").orderBy("valid_from")
    same = (F.lag("total").over(week) == F.col("total")) & (F.lag("valid_to").over(week) == F.col("valid_from"))
    runs = (spans.join(known, "workbook_id").withColumn("starts", F.when(same, 0).otherwise(1))
            .withColumn("run", F.sum("starts").over(week)))
    return (runs.groupBy("area_code", "week", "run", "total")
            .agg(F.min("valid_from").alias("first"), F.max_by("valid_to", "valid_from").alias("valid_to"))
            .select("area_code", "week", "total", F.col("first").alias("valid_from"), "valid_to"))


def totals_as_of(history: DataFrame, moment) -> DataFrame:
    """The totals as they were published at ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    return (history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .select("area_code", "week", "total"))


def published_totals_history_2020(spark: SparkSession, root: str) -> DataFrame:
    """Every weekly 2020 total ever published, with the time span in which it was current."""
    landing = load_landing(spark, root)
    releases = every_edition(landing)
    rows = long_rows(Releases.from_manifest(landing, releases).blocks())
    totals = rows.groupBy("workbook_id", "week").agg(strict_sum("deaths").alias("total"))
    return totals_history(current_spans(releases), totals)
