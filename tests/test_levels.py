"""Ordered levels in column metadata, merged orders, and the order of age bands."""

from pyspark.sql import functions as F

from sheetfold.functions.bands import AGE_BANDS
from sheetfold.functions.levels import LEVELS, by_level, levels_of, merge_levels, union_with_levels
from sheetfold.plans.finest_ages import age_levels
from sheetfold.plans.weekly import build, build_and_store

from builders import landing, listing_row


def test_levels_survive_parquet_and_sort_by_age(spark, tmp_path):
    labels = ["85+", "Under 1 year", "01-14", "odd"]
    rows = [(1, "PB001", "Weekly Figures 2012", 2, ["Week number", "1"])]
    rows += [(1, "PB001", "Weekly Figures 2012", 8 + k, [label, "1"]) for k, label in enumerate(labels)]
    layouts = [("age", None, 2, 8, 11, None, None, None)]
    land = landing(spark, [listing_row(1, "A1", 2012, "publishedweek2012.xls")], rows, row_layouts=layouts)
    assert levels_of(build(land, "age"), "age") == list(AGE_BANDS)
    build_and_store(spark, land, "age", str(tmp_path / "ages"))
    back = spark.read.parquet(str(tmp_path / "ages")).where("week = 1")
    assert levels_of(back, "age") == list(AGE_BANDS)
    assert [r.age for r in back.orderBy(by_level(back, "age")).collect()] == ["<1", "1-14", "85<", "odd"]


def test_unions_keep_one_order(spark):
    assert merge_levels(["a", "c"], ["a", "b", "c", "d"]) == ["a", "b", "c", "d"]
    assert merge_levels([], ["b", "a"]) == ["b", "a"]
    assert merge_levels(["a", "b"], ["z", "b", "a"]) == ["z", "a", "b"]

    def leveled(name, *levels):
        return spark.createDataFrame([(x,) for x in levels], f"{name} string").select(F.col(name).alias(name, metadata={LEVELS: levels}))

    both = union_with_levels(leveled("age", "<1", "85<"), leveled("age", "<1", "1-4", "85<", "90+").withColumn("n", F.lit(1)))
    assert levels_of(both, "age") == ["<1", "1-4", "85<", "90+"]
    assert levels_of(both, "n") == []
    assert both.count() == 6


def test_age_bands_are_numbered_by_age(spark):
    ordered = ["<1", "1-4", "01-14", "1-14", "5-9", "85-89", "85+", "85<", "90+", "100-9999999999999999999999999999999999999999999", "", "1-4 ", "all"]
    rows = spark.createDataFrame([(a,) for a in [*reversed(ordered), "<1", None]], "age string")
    assert [r.age for r in age_levels(rows).orderBy("level").collect()] == ordered
    assert sorted(r.level for r in age_levels(rows).collect()) == list(range(1, len(ordered) + 1))
