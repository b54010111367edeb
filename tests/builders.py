"""Small hand-built landing zones for tests (all names, codes and counts are made up)."""

import datetime as dt
from collections import Counter

import duckdb

from sheetfold.sources.tables import LANDING_TABLES, Landing

WB_SCHEMA = ("workbook_id bigint, publisher_code string, area_code string, area_name string, year int, "
             "edition_week int, revision int, file_name string, file_format string, path string, "
             "byte_size bigint, published_at timestamp_ntz, listed_at timestamp_ntz")
ROW_SCHEMA = "workbook_id bigint, publisher_code string, sheet string, row_idx int, cells array<string>"
RL_SCHEMA = ("dataset string, year int, header_row int, first_row int, last_row int, gap_first int, "
             "gap_last int, block_rows int")
CL_SCHEMA = "from_year int, to_year int, id_col int, label_col int, first_value_col int"

ROW_LAYOUTS = [("region", None, 2, 4, 6, None, None, None), ("region", 2020, 3, 5, 7, None, None, None),
               ("age", None, 2, 8, 9, None, None, None), ("age", 2020, 3, 9, 11, None, None, None),
               ("age_gender", None, 2, 10, 14, 12, 12, 2), ("age_gender", 2020, 3, 12, 16, 14, 14, 2)]
COL_LAYOUTS = [(2010, 2015, None, 1, 2), (2016, 2019, 1, 2, 3), (2020, 2020, 1, 2, 3)]


def listing_row(wid, area, year, file_name, revision=0, published=None, listed=None, fmt=None):
    published = published or dt.datetime(year + 1, 1, 10, 9, 0, 0)
    listed = listed or published + dt.timedelta(days=1)
    fmt = fmt or file_name.rsplit(".", 1)[-1]
    return (wid, "PB001", area, "Area " + area, year, None, revision, file_name, fmt,
            f"landing/pb001/{area}/r{revision}/{file_name}", 1000, published, listed)


def landing(spark, workbooks, rows, row_layouts=ROW_LAYOUTS, col_layouts=COL_LAYOUTS) -> Landing:
    return Landing(
        workbooks=spark.createDataFrame(workbooks, WB_SCHEMA),
        sheet_rows=spark.createDataFrame(rows, ROW_SCHEMA),
        row_layouts=spark.createDataFrame(row_layouts, RL_SCHEMA),
        column_layouts=spark.createDataFrame(col_layouts, CL_SCHEMA))


def duck_for(root: str):
    con = duckdb.connect()
    for t in LANDING_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def as_bag(rows):
    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, list):
            return tuple(v)
        return v
    return Counter(tuple(norm(x) for x in r) for r in rows)
