"""Streams follow re-issues and repeats, on a small made-up landing zone."""

import pyarrow.parquet as pq

from sheetfold.plans.weekly import by_region
from sheetfold.sources.tables import WORKBOOKS_SCHEMA, read_stream
from sheetfold.streaming.arrivals import read_latest_editions, start_latest_edition_tracker

from builders import landing, listing_row

FIRST = [(1, "PB001", "Weekly Figures 2012", 2, ["Week number", "1", "2"]),
         (1, "PB001", "Weekly Figures 2012", 4, ["North", "3", "4"]),
         (2, "PB001", "Weekly Figures 2013", 2, ["Week number", "1"]),
         (2, "PB001", "Weekly Figures 2013", 4, ["North", "5"]),
         (4, "PB001", "Weekly Figures 2012", 2, ["Week number", "1"]),
         (4, "PB001", "Weekly Figures 2012", 4, ["South", "8"])]


def test_a_small_keyed_table_is_one_file(spark, tmp_path):
    part = landing(spark, [listing_row(1, "A1", 2012, "publishedweek2012.xls"), listing_row(2, "A2", 2020, "publishedweek222020.xlsx")], [])
    part.workbooks.write.parquet(f"{tmp_path}/workbooks")
    start_latest_edition_tracker(read_stream(spark, f"{tmp_path}/workbooks", WORKBOOKS_SCHEMA), f"{tmp_path}/newest",
                                 f"{tmp_path}/checkpoint").awaitTermination()
    assert [r.area_code for r in read_latest_editions(spark, f"{tmp_path}/newest").collect()] == ["A2"]
    assert len(list((tmp_path / "newest").rglob("*.parquet"))) == 1
