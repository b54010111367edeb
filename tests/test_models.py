"""The week-effects-plus-trend fit equals a direct least-squares solve, and predicts held-out
years about as well as or better than a plain same-week average."""

import numpy as np
from pyspark.sql import functions as F

from sheetfold.plans.analysis import region_totals
from sheetfold.plans.models import TREND_ORIGIN, expected_deaths
from sheetfold.sources.tables import load_landing


def lstsq_fit(obs):
    """obs: list of (year, week, deaths) of one area; returns (trend, {week: effect})."""
    weeks = sorted({w for _, w, _ in obs})
    x = np.zeros((len(obs), len(weeks) + 1))
    for i, (yr, w, _) in enumerate(obs):
        x[i, weeks.index(w)] = 1.0
        x[i, -1] = yr - TREND_ORIGIN
    coef, *_ = np.linalg.lstsq(x, np.array([d for _, _, d in obs], float), rcond=None)
    return coef[-1], dict(zip(weeks, coef[:-1]))


def test_fit_equals_lstsq(spark, data_root):
    totals = region_totals(load_landing(spark, f"{data_root}/sf0.001")).cache()
    got = expected_deaths(totals, 2019, (2010, 2018)).collect()
    hist = {}
    for r in totals.where("year between 2010 and 2018 and week is not null and total_deaths is not null").collect():
        hist.setdefault(r.area_code, []).append((r.year, r.week, r.total_deaths))
    fits = {a: lstsq_fit(obs) for a, obs in hist.items()}
    assert got
    for r in got:
        trend, effects = fits[r.area_code]
        week = max(w for w in effects if w <= r.week)
        assert abs(r.trend_per_year - trend) < 1e-6
        assert abs(r.expected - (effects[week] + trend * (2019 - TREND_ORIGIN))) < 1e-6


def test_held_out_year_error(spark, data_root):
    totals = region_totals(load_landing(spark, f"{data_root}/sf0.01"))
    pred = expected_deaths(totals, 2019, (2010, 2018)).where(F.col("deaths").isNotNull())
    avg = (totals.where("year between 2014 and 2018").groupBy("area_code", "week")
           .agg(F.avg("total_deaths").alias("avg")))
    rows = pred.join(avg, ["area_code", "week"]).select("deaths", "expected", "avg").collect()
    model_mae = np.mean([abs(r.deaths - r.expected) for r in rows])
    avg_mae = np.mean([abs(r.deaths - r.avg) for r in rows if r.avg is not None])
    assert len(rows) > 100
    assert model_mae <= 1.25 * avg_mae
