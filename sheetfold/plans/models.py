"""Expected weekly deaths per area from a fitted model, and 2020 excess against it.

Per area, weekly totals of 2010-2019 are fitted by least squares with one effect per week
number and a common linear trend over years:

    deaths(year, week) = effect(week) + trend * (year - 2015)

The fit needs no matrix solve: with week effects, the trend is the pooled within-week slope
sum((t - mean_t(week)) * (y - mean_y(week))) / sum((t - mean_t(week))^2), and each week's
effect is mean_y(week) - trend * mean_t(week). Everything is a grouped aggregate keyed by
area (and week), so it runs as partial aggregates and one shuffle per step. A 2020 week
number with no history (such as week 53) takes the effect of the nearest earlier week.
Prediction bands use the residual standard deviation of the area's fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetfold.plans.analysis import region_totals
from sheetfold.sources.listing import CURRENT_YEAR
from sheetfold.sources.tables import load_landing

FIT_YEARS = (2010, 2019)
TREND_ORIGIN = 2015
Z_95 = 1.959964


def fit_week_trend(totals: DataFrame, years=FIT_YEARS) -> tuple[DataFrame, DataFrame]:
    """Fit per area; returns (per-area trend and residual sd, per-area-and-week effect)."""
    obs = (totals.where(F.col("year").between(*years) & F.col("week").isNotNull()
                        & F.col("total_deaths").isNotNull())
           .select("area_code", "week", (F.col("year") - TREND_ORIGIN).cast("double").alias("t"),
                   F.col("total_deaths").cast("double").alias("y")))
    by_week = obs.groupBy("area_code", "week").agg(F.avg("t").alias("mt"), F.avg("y").alias("my"))
    centred = obs.join(by_week, ["area_code", "week"])
    dt, dy = F.col("t") - F.col("mt"), F.col("y") - F.col("my")
    areas = centred.groupBy("area_code").agg(
        F.sum(dt * dy).alias("sxy"), F.sum(dt * dt).alias("sxx"), F.sum(dy * dy).alias("syy"),
        F.count(F.lit(1)).alias("n"), F.countDistinct("week").alias("weeks"),
        F.countDistinct("t").alias("years_fitted"))
    trend = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0))
    dof = F.col("n") - F.col("weeks") - F.when(F.col("sxx") > 0, 1).otherwise(0)
    sse = F.col("syy") - F.when(F.col("sxx") > 0, F.col("sxy") * F.col("sxy") / F.col("sxx")).otherwise(0.0)
    areas = areas.select("area_code", trend.alias("trend_per_year"),
                         F.when(dof > 0, F.sqrt(F.greatest(sse, F.lit(0.0)) / dof)).alias("residual_sd"),
                         F.col("years_fitted").cast("int"))
    effects = by_week.join(areas, "area_code").select(
        "area_code", "week", (F.col("my") - F.col("trend_per_year") * F.col("mt")).alias("effect"))
    return areas, effects


def predict(areas: DataFrame, effects: DataFrame, targets: DataFrame, year: int) -> DataFrame:
    """Expected deaths for target (area_code, week) rows of ``year``."""
    t = float(year - TREND_ORIGIN)
    keyed = (targets.select("area_code", "week", F.lit(True).alias("_target"))
             .unionByName(effects.select("area_code", "week", F.lit(False).alias("_target")))
             .groupBy("area_code", "week").agg(F.max("_target").alias("_target")))
    upto = Window.partitionBy("area_code").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    filled = (keyed.join(effects, ["area_code", "week"], "left")
              .withColumn("effect", F.last("effect", ignorenulls=True).over(upto))
              .where("_target").drop("_target"))
    out = filled.join(areas, "area_code", "left")
    expected = F.col("effect") + F.col("trend_per_year") * F.lit(t)
    return out.select("area_code", "week", expected.alias("expected"),
                      (expected - Z_95 * F.col("residual_sd")).alias("lower_95"),
                      (expected + Z_95 * F.col("residual_sd")).alias("upper_95"),
                      "trend_per_year", "residual_sd", "years_fitted")


def expected_deaths(totals: DataFrame, year: int = CURRENT_YEAR, fit_years=FIT_YEARS) -> DataFrame:
    """Observed weekly totals of ``year`` per area with the model's expectation and excess."""
    areas, effects = fit_week_trend(totals, fit_years)
    observed = totals.where((F.col("year") == year) & F.col("week").isNotNull()).select(
        "area_code", "week", F.col("total_deaths").alias("deaths"))
    pred = predict(areas, effects, observed, year)
    return (observed.join(pred, ["area_code", "week"], "left")
            .withColumn("excess", F.col("deaths") - F.col("expected"))
            .withColumn("above_band", F.col("deaths") > F.col("upper_95")))


def expected_weekly_deaths_model(spark: SparkSession, root: str) -> DataFrame:
    """2020 weekly deaths per area against a week-effects-plus-trend model fitted on 2010-2019."""
    totals = region_totals(load_landing(spark, root))
    return expected_deaths(totals).select(
        "area_code", "week", F.col("deaths").alias("deaths_2020"), "expected", "lower_95", "upper_95",
        "excess", "above_band", "trend_per_year", "residual_sd", "years_fitted")
