"""Releases whose blocks are shifted, torn apart or ambiguous, on small made-up sheets."""

import pytest

from sheetfold.functions.bands import AGE_LABELS_TO_2019
from sheetfold.plans.repair import build_repaired, find_repairs, repaired_rows

from builders import landing, listing_row

WEEKS = [str(n) for n in range(1, 53)]
# Header on row 2, regions on 4-5, ages on 7-13, men on 15-21 and women on 23-29.
LAYOUTS = [("region", None, 2, 4, 5, None, None, None), ("age", None, 2, 7, 13, None, None, None),
           ("age_gender", None, 2, 15, 29, 22, 22, 7)]


def sheet(wid, year, header_row=2, shift=0, copies=(), drop=()):
    """A main sheet with its header and blocks where they are asked for; ``copies`` are further shifts."""
    rows = {header_row: ["Week number", *WEEKS]}
    for s in (shift, *copies):
        for first, labels in ((4, ["North", "South"]), (7, AGE_LABELS_TO_2019), (15, AGE_LABELS_TO_2019), (23, AGE_LABELS_TO_2019)):
            for k, label in enumerate(labels):
                rows[first + k + s] = [f" {label} ", str(100 * first + k + s)]
    return [(wid, "PB001", f"Weekly Figures {year}", r, cells) for r, cells in rows.items() if r not in drop]


@pytest.fixture(scope="module")
def repaired(spark):
    listed = [listing_row(wid, "A1", 2009 + wid, f"publishedweek{2009 + wid}.xls") for wid in range(1, 6)]
    rows = (sheet(1, 2010)                                      # as the layout says
            + sheet(2, 2011, header_row=3, shift=2) * 2         # header and blocks moved apart, all rows repeated
            + sheet(3, 2012, shift=3, drop=(12,))               # a row of the age block is missing
            + sheet(4, 2013, header_row=40, shift=1)            # no header near the top
            + sheet(5, 2014, shift=40, copies=(-40 + 80,), header_row=1))
    land = landing(spark, listed, rows, row_layouts=LAYOUTS)
    return land, find_repairs(land)


def test_shifts_are_found_and_others_are_in_quarantine(repaired):
    _, repairs = repaired
    assert {tuple(r) for r in repairs.found.select("workbook_id", "found_row", "row_shift").collect()} == {(2, 3, 2), (5, 1, 40)}
    assert {r.workbook_id for r in repairs.quarantine.collect()} == {3, 4}


def test_of_two_equally_near_shifts_the_lower_rows_win(spark):
    listed = [listing_row(1, "A1", 2012, "publishedweek2012.xls")]
    layouts = [(d, y, h, *[v + 40 if v else v for v in rest[:4]], b) for d, y, h, *rest, b in LAYOUTS]
    land = landing(spark, listed, sheet(1, 2012, shift=10, copies=(70,)), row_layouts=layouts)
    assert [r.row_shift for r in find_repairs(land).found.collect()] == [30]


def test_repaired_rows_keep_their_counts(repaired):
    got = [r for r in repaired_rows(*repaired).collect() if r.workbook_id == 2 and r.position == 1]
    assert {(r.dataset, r.row_idx, r.label, r.gender, r.week, r.deaths) for r in got} == (
        {("region", 6, "North", None, 1, 402), ("region", 7, "South", None, 1, 403)}
        | {("age", 9 + k, label, None, 1, 702 + k) for k, label in enumerate(AGE_LABELS_TO_2019)}
        | {("age_gender", 17 + k, label, "Men", 1, 1502 + k) for k, label in enumerate(AGE_LABELS_TO_2019)}
        | {("age_gender", 25 + k, label, "Women", 1, 2302 + k) for k, label in enumerate(AGE_LABELS_TO_2019)})
    assert len(got) == 23


def test_counts_rejoin_the_dataset(repaired):
    land, repairs = repaired
    first = build_repaired(land, "region", repairs).where("week = 1").collect()
    assert {(r.year, r.reg_nm, r.deaths) for r in first} == {
        ("2010", "North", 400), ("2010", "South", 401), ("2011", "North", 402), ("2011", "South", 403),
        ("2014", "North", 440), ("2014", "South", 441)}
