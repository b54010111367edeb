"""Analyses of weekly deaths: strict area totals, baselines and excess, running totals,
year-over-year change, age shares, gender ratios, reconciliation, peaks, roll-ups,
completeness, outliers and approximate quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetfold.functions.cells import null_safe_sum, strict_sum
from sheetfold.plans.weekly import (Releases, age_from_blocks, age_gender_from_blocks, by_age, by_age_gender, by_region,
                                     long_rows)
from sheetfold.session import stage_table
from sheetfold.sources.listing import CURRENT_YEAR, release_manifest
from sheetfold.sources.tables import Landing, load_landing

BASELINE_YEARS = (2015, 2019)


def region_totals(landing: Landing) -> DataFrame:
    """Strict weekly total per area over its sub-region block rows (before any code lookup).

    One row per area, year and week, written once to the shared work folder: most analyses
    read it in two branches (2020 against a baseline, a year against the one before), which
    would otherwise each cut the blocks out of every decoded row again.
    """
    return stage_table(block_totals(Releases.of(landing, ["region"]).blocks()), "area_weekly_totals")


def block_totals(region_blocks: DataFrame) -> DataFrame:
    return long_rows(region_blocks).groupBy("area_code", "year", "week").agg(
        strict_sum("deaths").alias("total_deaths"), F.count(F.lit(1)).alias("regions"))


def weekly_region_totals_strict(spark: SparkSession, root: str) -> DataFrame:
    """Weekly deaths per area, null when any sub-region count is missing."""
    return region_totals(load_landing(spark, root))


def baseline(totals: DataFrame, years=BASELINE_YEARS) -> DataFrame:
    """Mean weekly total per area and week over ``years`` (inclusive), and the years used."""
    base = totals.where(F.col("year").between(*years) & F.col("week").isNotNull())
    return base.groupBy("area_code", "week").agg(
        F.avg("total_deaths").alias("avg_deaths"),
        F.count("total_deaths").cast("int").alias("years_used"))


def five_year_weekly_average(spark: SparkSession, root: str) -> DataFrame:
    """Average weekly deaths per area over 2015-2019 for each week number."""
    return baseline(region_totals(load_landing(spark, root)))


def excess_deaths_2020(spark: SparkSession, root: str) -> DataFrame:
    """Weekly 2020 deaths per area against the 2015-2019 average of the same week."""
    totals = region_totals(load_landing(spark, root))
    cur = totals.where((F.col("year") == CURRENT_YEAR) & F.col("week").isNotNull())
    out = cur.join(baseline(totals), ["area_code", "week"], "left")
    d, b = F.col("total_deaths"), F.col("avg_deaths")
    return out.select("area_code", "week", d.alias("deaths_2020"), b.alias("baseline"),
                      (d - b).alias("excess"), F.when(b != 0, d / b).alias("ratio"))


def cumulative_deaths_2020(spark: SparkSession, root: str) -> DataFrame:
    """Running total of 2020 deaths per area, null from the first missing week on."""
    totals = region_totals(load_landing(spark, root))
    cur = totals.where((F.col("year") == CURRENT_YEAR) & F.col("week").isNotNull())
    upto = Window.partitionBy("area_code").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    missing = F.sum(F.col("total_deaths").isNull().cast("int")).over(upto)
    return cur.select("area_code", "week", "total_deaths",
                      F.when(missing == 0, F.sum("total_deaths").over(upto)).alias("cumulative"))


def year_over_year_weekly_change(spark: SparkSession, root: str) -> DataFrame:
    """Each area's weekly deaths against the same week of the previous year."""
    totals = region_totals(load_landing(spark, root)).where(F.col("week").isNotNull())
    prev = totals.select("area_code", "week", (F.col("year") + 1).alias("year"),
                         F.col("total_deaths").alias("prev_total"))
    cur = totals.where(F.col("year").between(2011, CURRENT_YEAR))
    out = cur.join(prev, ["area_code", "year", "week"], "left")
    change = F.col("total_deaths") - F.col("prev_total")
    return out.select("area_code", "year", "week", "total_deaths", "prev_total", change.alias("change"),
                      F.when(F.col("prev_total") != 0, change / F.col("prev_total")).alias("pct_change"))


def age_share_of_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Share of each week's deaths in each age band, per area and year."""
    # Staged, as both the counts and their totals are read from it.
    df = stage_table(by_age(load_landing(spark, root)), "weekly_by_age").withColumn("year", F.col("year").cast("int"))
    totals = df.groupBy("area_code", "year", "week").agg(strict_sum("deaths").alias("week_total"))
    rows = df.where(F.col("age").isNotNull() & F.col("week").isNotNull())
    out = rows.join(totals, ["area_code", "year", "week"])
    share = F.when(F.col("week_total") != 0, F.col("deaths") / F.col("week_total"))
    return out.select("area_code", "year", "week", "age", "deaths", "week_total", share.alias("share"))


def gender_ratio_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Male to female deaths per area, year and age band over the year's published weeks."""
    df = by_age_gender(load_landing(spark, root)).where(F.col("age").isNotNull())
    out = df.groupBy("area_code", F.col("year").cast("int").alias("year"), "age").agg(
        null_safe_sum(F.when(F.col("gender") == "Men", F.col("deaths"))).alias("men"),
        null_safe_sum(F.when(F.col("gender") == "Women", F.col("deaths"))).alias("women"))
    return out.withColumn("ratio", F.when(F.col("women") != 0, F.col("men") / F.col("women")))


def region_vs_age_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per area, year and week: do the sub-region, age and age-by-gender totals agree?"""
    keys = ["area_code", "year", "week"]
    # The blocks of all three datasets are cut in one pass over the sheet rows.
    blocks = Releases.of(load_landing(spark, root)).staged_blocks()
    region = (block_totals(blocks.where(F.col("dataset") == "region")).where(F.col("week").isNotNull())
              .select(*keys, F.col("total_deaths").alias("region_total")))

    def totals(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("week").isNotNull()).withColumn("year", F.col("year").cast("int"))
                .groupBy(*keys).agg(strict_sum("deaths").alias(name)))

    age = totals(age_from_blocks(blocks), "age_total")
    age_gender = totals(age_gender_from_blocks(blocks), "age_gender_total")
    out = region.join(age, keys, "full_outer").join(age_gender, keys, "full_outer")
    r, a, g = F.col("region_total"), F.col("age_total"), F.col("age_gender_total")
    agree = F.coalesce(r.isNotNull() & a.isNotNull() & g.isNotNull() & (r == a) & (a == g), F.lit(False))
    return out.select(*keys, r, a, g, agree.alias("agree"))


def peak_week_per_area_2020(spark: SparkSession, root: str) -> DataFrame:
    """The 2020 week with the most deaths in each area (the earliest on ties)."""
    totals = region_totals(load_landing(spark, root))
    cur = totals.where((F.col("year") == CURRENT_YEAR) & F.col("week").isNotNull()
                       & F.col("total_deaths").isNotNull())
    best = cur.groupBy("area_code").agg(F.max(F.struct("total_deaths", (-F.col("week")).alias("neg_week"))).alias("b"))
    return best.select("area_code", (-F.col("b.neg_week")).cast("int").alias("peak_week"),
                       F.col("b.total_deaths").alias("peak_total"))


def weekly_deaths_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Weekly deaths summed over areas per publisher and overall, with areas missing."""
    landing = load_landing(spark, root)
    totals = region_totals(landing).where(F.col("week").isNotNull())
    publishers = (release_manifest(landing.workbooks).where(F.col("dataset") == "region")
                  .join(landing.workbooks.select("workbook_id", "publisher_code").distinct(), "workbook_id")
                  .groupBy("area_code").agg(F.min("publisher_code").alias("publisher_code")))
    rows = totals.join(publishers, "area_code", "left")
    agg = rows.groupingSets([["publisher_code", "year", "week"], ["year", "week"]],
                            "publisher_code", "year", "week").agg(
        null_safe_sum("total_deaths").alias("deaths"),
        F.count("total_deaths").alias("areas"),
        F.count(F.when(F.col("total_deaths").isNull(), 1)).alias("areas_missing"),
        F.grouping("publisher_code").alias("_overall"))
    return agg.select(F.when(F.col("_overall") == 0, F.col("publisher_code")).alias("publisher_code"),
                      "year", "week", "deaths", "areas", "areas_missing")


def deaths_completeness_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per area and year: rows, rows with missing deaths, and weeks complete in every row."""
    df = by_region(load_landing(spark, root))
    weeks = df.groupBy("area_code", "year", "week").agg(
        F.count(F.lit(1)).alias("n"), F.count("deaths").alias("known"))
    complete = F.col("week").isNotNull() & (F.col("n") == F.col("known"))
    return weeks.groupBy("area_code", "year").agg(
        F.sum("n").alias("row_count"), (F.sum("n") - F.sum("known")).alias("null_deaths"),
        F.count(F.when(complete, 1)).alias("complete_weeks"))


def weekly_count_outliers(spark: SparkSession, root: str, threshold: float = 3.0,
                          history=(2010, 2019), min_years: int = 3) -> DataFrame:
    """Area weeks more than ``threshold`` sample standard deviations from the same week of the
    other pre-2020 years.

    Sums over the history are exact integers; each row's own year is taken out of them
    (leave one out), so an area week is one grouped aggregate rather than a comparison of
    all pairs of years.
    """
    totals = (region_totals(load_landing(spark, root))
              .where(F.col("week").isNotNull() & F.col("total_deaths").isNotNull()
                     & F.col("year").between(history[0], CURRENT_YEAR)))
    t = F.col("total_deaths").cast("decimal(38,0)")
    hist = totals.where(F.col("year").between(*history))
    stats = hist.groupBy("area_code", "week").agg(
        F.count(F.lit(1)).alias("n_all"), F.sum(t).alias("s_all"), F.sum(t * t).alias("ss_all"))
    rows = totals.join(stats, ["area_code", "week"])
    own = F.col("year").between(*history)
    n = F.col("n_all") - F.when(own, 1).otherwise(0)
    s = F.col("s_all") - F.when(own, t).otherwise(F.lit(0).cast("decimal(38,0)"))
    ss = F.col("ss_all") - F.when(own, t * t).otherwise(F.lit(0).cast("decimal(38,0)"))
    rows = rows.select("area_code", "year", "week", "total_deaths", t.alias("t"),
                       n.alias("n"), s.alias("s"), ss.alias("ss"))
    spread = F.col("n") * F.col("ss") - F.col("s") * F.col("s")
    dev = F.col("n") * F.col("t") - F.col("s")
    flagged = rows.where((F.col("n") >= min_years) & (spread > 0)
                         & (dev * dev * (F.col("n") - 1) > F.lit(threshold * threshold) * F.col("n") * spread))
    mean = F.col("s").cast("double") / F.col("n")
    sd = F.sqrt(spread.cast("double") / (F.col("n") * (F.col("n") - 1)))
    return (flagged.select("area_code", "year", "week", F.col("total_deaths").alias("total"),
                           mean.alias("mean"), sd.alias("sd"))
            .withColumn("z", (F.col("total") - F.col("mean")) / F.col("sd")))


def approx_weekly_total_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of area weekly totals per year and week."""
    totals = region_totals(load_landing(spark, root)).where(
        F.col("week").isNotNull() & F.col("total_deaths").isNotNull())
    q = F.percentile_approx("total_deaths", [0.5, 0.9], accuracy)
    return (totals.groupBy("year", "week").agg(F.count(F.lit(1)).alias("areas"), q.alias("q"))
            .select("year", "week", "areas", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def excess_deaths_by_age_2020(spark: SparkSession, root: str) -> DataFrame:
    """Weekly 2020 deaths per area and age band against the 2015-2019 average of that band."""
    df = (by_age(load_landing(spark, root)).withColumn("year", F.col("year").cast("int"))
          .where(F.col("age").isNotNull() & F.col("week").isNotNull()))
    keys = ["area_code", "age", "week"]
    cur = df.where(F.col("year") == CURRENT_YEAR).groupBy(*keys).agg(strict_sum("deaths").alias("deaths_2020"))
    base = df.where(F.col("year").between(*BASELINE_YEARS)).groupBy(*keys).agg(F.avg("deaths").alias("baseline"))
    out = cur.join(base, keys, "left")
    return out.select(*keys, "deaths_2020", "baseline", (F.col("deaths_2020") - F.col("baseline")).alias("excess"))
