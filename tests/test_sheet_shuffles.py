"""Jobs over all sheet rows shuffle no more than they need."""

import re

from sheetfold.plans import weekly
from sheetfold.plans.sheets import sheet_inventory, staged_rows

from builders import as_bag, landing, listing_row


def test_rows_are_staged_after_one_shuffle_by_workbook(spark):
    row = (1, "PB001", "Weekly Figures 2012", 4, [" North ", "3", ""])
    staged = staged_rows(landing(spark, [listing_row(1, "A1", 2012, "publishedweek2012.xls")], [row, row, (2, *row[1:])]))
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert as_bag(staged.collect()) == as_bag([(1, "A1", 2012, "Weekly Figures 2012", 4, ["North", "3", None])])
    assert not re.search(r"hashpartitioning\([^)]*row_idx", plan)


def test_the_inventory_shuffles_no_cells(spark, tmp_path):
    row = (1, "PB001", "Weekly Figures 2012", 4, ["North", "3", "4"])
    part = landing(spark, [listing_row(1, "A1", 2012, "publishedweek2012.xls")], [row, row, (1, "PB001", "Notes", 1, ["None"])])
    for name in ("workbooks", "sheet_rows", "row_layouts", "column_layouts"):
        getattr(part, name).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([("PB001",)], "publisher_code string").write.parquet(f"{tmp_path}/publishers.parquet")
    found = sheet_inventory(spark, str(tmp_path))
    assert as_bag(found.collect()) == as_bag([(1, 2, 2, 3, True)])
    assert "cells#" not in found._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[0]


def test_block_rows_are_cut_after_one_shuffle_of_cells(spark):
    rows = [(1, "PB001", "Weekly Figures 2012", n, ["Row", "1", "2"]) for n in (2, 4, 5)]
    blocks = weekly.Releases.of(landing(spark, [listing_row(1, "A1", 2012, "publishedweek2012.xls")], rows * 2), ["region"]).blocks()
    plan = blocks._jdf.queryExecution().optimizedPlan().toString()
    assert blocks.count() == 2
    assert "Repartition" not in plan


def test_block_rows_are_dealt_by_number(spark, monkeypatch):
    monkeypatch.setattr(weekly, "BLOCK_ROWS_AT_ONCE", 2)
    areas = [f"A{n}" for n in range(40)]
    part = landing(spark, [listing_row(n, a, 2012, "publishedweek2012.xls") for n, a in enumerate(areas)],
                   [(n, "PB001", "Weekly Figures 2012", 4, ["North", "3"]) for n in range(len(areas))])
    assert weekly.Releases.of(part, ["region"]).staged_blocks().rdd.getNumPartitions() == 20
