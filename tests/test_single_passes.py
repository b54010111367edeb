"""Jobs that compare counts with each other cut them out of the sheet rows once."""

import re

import pytest

from sheetfold.plans import analysis
from sheetfold.plans.editions import edition_totals

from builders import landing, listing_row


@pytest.fixture
def part(spark, monkeypatch):
    part = landing(spark, [listing_row(1, "A1", 2020, "publishedweek222020.xlsx"), listing_row(2, "A1", 2012, "publishedweek2012.xls")],
                   [(1, "PB001", "Weekly figures 2020", 2, ["Week number", None, "1"]), (2, "PB001", "Weekly Figures 2012", 2, ["Week number", "1"]),
                    (2, "PB001", "Weekly Figures 2012", 4, ["North", "3"])])
    monkeypatch.setattr(analysis, "load_landing", lambda *_: part)
    return part


def staged(df):
    return {re.search(r"sheetfold/(\w+/run-\w+)", f).group(1) for f in df.inputFiles()}


def test_edition_totals_are_staged(part):
    totals, _ = edition_totals(part)
    assert [name.split("/")[0] for name in staged(totals)] == ["edition_totals"]


def test_age_shares_read_the_counts_once(spark, part):
    assert [name.split("/")[0] for name in staged(analysis.age_share_of_deaths(spark, ""))] == ["weekly_by_age"]


def test_reconciliation_cuts_all_blocks_together(spark, part):
    assert [name.split("/")[0] for name in staged(analysis.region_vs_age_reconciliation(spark, ""))] == ["block_rows"]
