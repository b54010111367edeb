"""Listing reports and analyses of area totals, on small made-up releases with results worked out by hand."""

from datetime import datetime, timedelta

import pytest
from builders import landing, listing_row

from sheetfold.plans import analysis, releases


def saved(tables, folder) -> str:
    for name in ("workbooks", "sheet_rows", "row_layouts", "column_layouts"):
        getattr(tables, name).write.parquet(f"{folder}/{name}.parquet")
    tables.workbooks.selectExpr("publisher_code", "'P' as publisher_name", "'p' as landing_prefix").distinct().write.parquet(
        f"{folder}/publishers.parquet")
    return str(folder)


def found(job, spark, root):
    rows = [tuple(r) for r in job(spark, root).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def listing(spark, tmp_path_factory):
    twenty, after = datetime(2020, 5, 22, 12), timedelta(days=7)
    books = [listing_row(1, "A", 2015, "publishedweek2015.xls")] * 2 + [
        listing_row(2, "A", 2020, "publishedweek202020.xlsx", published=twenty, listed=twenty + timedelta(days=8)),
        listing_row(3, "A", 2020, "publishedweek232020.xlsx", published=datetime(2020, 6, 10), listed=datetime(2020, 6, 10) + after),
        listing_row(4, "A", 2020, "publishedweek202020.xlsx", revision=1, published=datetime(2020, 8, 1)),
        listing_row(5, "B", 2020, "notice.pdf", fmt="PDF"),
        listing_row(6, "B", 2020, "publishedweek102020.xlsx", fmt="XLSX", published=datetime(2020, 3, 10)),
        listing_row(7, "B", 2012, "publishedweek2012.xls")]
    rows = [(k, "PB001", "Notes", 1, ["x"]) for k in (1, 4, 4, 99)]
    return saved(landing(spark, books, rows), tmp_path_factory.mktemp("listing"))


def test_repeated_and_late_listings(spark, listing):
    assert found(releases.duplicate_listing_report, spark, listing) == {(1, "landing/pb001/A/r0/publishedweek2015.xls", 2)}
    # A file listed exactly seven days after publication isn't late.
    assert found(releases.late_listings_report, spark, listing) == {(2, "PB001", "A", "publishedweek202020.xlsx", 8.0)}


def test_timeliness_and_gaps_of_weekly_editions(spark, listing):
    # Delays of the first issues: 2.5, 0 and -1 days.
    assert found(releases.publisher_release_timeliness, spark, listing) == {("PB001", 3, 0.5, 2.5)}
    assert found(releases.edition_schedule_gaps, spark, listing) == {("A", 21), ("A", 22)}


def test_needed_releases_and_orphans(spark, listing):
    status = {(r[0], r[2]): r[3] for r in found(releases.missing_release_report, spark, listing)}
    assert len(status) == 24
    assert {k: v for k, v in status.items() if v != "not_listed"} == {
        ("A", "publishedweek2015.xls"): "decoded", ("A", "publishedweek202020.xlsx"): "decoded",
        ("B", "publishedweek2012.xls"): "listed_not_decoded"}
    assert found(releases.listing_row_orphans, spark, listing) == {
        (99, "unlisted_rows"), (2, "no_rows"), (3, "no_rows"), (6, "no_rows"), (7, "no_rows")}


def test_layouts_fall_back_to_the_default(spark, listing):
    old = {(area, *layout[:1], year, wid, *layout[1:], None, 1, 2) for area, year, wid in (("A", 2015, 1), ("B", 2012, 7))
           for layout in (("region", 2, 4, 6, None, None, None), ("age", 2, 8, 9, None, None, None), ("age_gender", 2, 10, 14, 12, 12, 2))}
    assert found(releases.layout_dispatch_job, spark, listing) == old | {("A", "age", 2020, 4, 3, 9, 11, None, None, None, 1, 2, 3)}


@pytest.fixture(scope="module")
def weekly(spark, tmp_path_factory):
    """Region counts of two areas; totals of A are (6, 12, 10), (4, null, 6), (8, 6, 2) and in 2020 (10, 10, null, 10)."""
    counts = [(1, "A", 2015, [["5", "10", "7"], ["1", " 2 ", "3.0"]]), (2, "A", 2016, [["4", ":", "6"]]), (3, "A", 2019, [["8", "6", "2"]]),
              (4, "A", 2020, [["9", "9", "", "5"], ["1", "1", "1", "5"]]), (5, "B", 2020, [["0", "3"]])]
    books, rows = [], []
    for wid, area, year, block in counts:
        name = {2015: "publishedweek2015.xls", 2020: "publishedweek222020.xlsx"}.get(year, f"publishedweek52{year}.xls")
        book = list(listing_row(wid, area, year, name))
        book[1] = "PB002" if area == "B" else "PB001"
        books.append(tuple(book))
        sheet, top = f"Weekly {'F' if year < 2016 else 'f'}igures {year}", 3 if year == 2020 else 2
        lead = [] if year < 2016 else [None]
        rows.append((wid, book[1], sheet, top, ["Week number", *lead, *[str(k + 1) for k in range(len(block[0]))]]))
        for k, cells in enumerate(block):
            rows.append((wid, book[1], sheet, top + 2 + k, [*(lead and [f"R{k}"]), f"Region {k}", *cells]))
    return saved(landing(spark, books, rows), tmp_path_factory.mktemp("weekly"))


def test_totals_are_null_when_a_region_is_missing(spark, weekly):
    assert found(analysis.weekly_region_totals_strict, spark, weekly) == {
        ("A", 2015, 1, 6, 2), ("A", 2015, 2, 12, 2), ("A", 2015, 3, 10, 2), ("A", 2016, 1, 4, 1), ("A", 2016, 2, None, 1),
        ("A", 2016, 3, 6, 1), ("A", 2019, 1, 8, 1), ("A", 2019, 2, 6, 1), ("A", 2019, 3, 2, 1), ("A", 2020, 1, 10, 2),
        ("A", 2020, 2, 10, 2), ("A", 2020, 3, None, 2), ("A", 2020, 4, 10, 2), ("B", 2020, 1, 0, 1), ("B", 2020, 2, 3, 1)}


def test_baseline_and_excess(spark, weekly):
    assert found(analysis.five_year_weekly_average, spark, weekly) == {("A", 1, 6.0, 3), ("A", 2, 9.0, 2), ("A", 3, 6.0, 3)}
    assert found(analysis.excess_deaths_2020, spark, weekly) == {
        ("A", 1, 10, 6.0, 4.0, 10 / 6), ("A", 2, 10, 9.0, 1.0, 10 / 9), ("A", 3, None, 6.0, None, None),
        ("A", 4, 10, None, None, None), ("B", 1, 0, None, None, None), ("B", 2, 3, None, None, None)}


def test_running_totals_and_peaks(spark, weekly):
    assert found(analysis.cumulative_deaths_2020, spark, weekly) == {
        ("A", 1, 10, 10), ("A", 2, 10, 20), ("A", 3, None, None), ("A", 4, 10, None), ("B", 1, 0, 0), ("B", 2, 3, 3)}
    assert found(analysis.peak_week_per_area_2020, spark, weekly) == {("A", 1, 10), ("B", 2, 3)}


def test_change_against_the_year_before(spark, weekly):
    rows = found(analysis.year_over_year_weekly_change, spark, weekly)
    assert len(rows) == 15
    assert {r for r in rows if r[4] is not None} == {
        ("A", 2016, 1, 4, 6, -2, -2 / 6), ("A", 2016, 2, None, 12, None, None), ("A", 2016, 3, 6, 10, -4, -0.4),
        ("A", 2020, 1, 10, 8, 2, 0.25), ("A", 2020, 2, 10, 6, 4, 4 / 6), ("A", 2020, 3, None, 2, None, None)}


def test_rollup_and_completeness(spark, weekly):
    rows = found(analysis.weekly_deaths_rollup, spark, weekly)
    assert {r for r in rows if r[1] == 2020} == {
        ("PB001", 2020, 1, 10, 1, 0), ("PB001", 2020, 2, 10, 1, 0), ("PB001", 2020, 3, 0, 0, 1), ("PB001", 2020, 4, 10, 1, 0),
        ("PB002", 2020, 1, 0, 1, 0), ("PB002", 2020, 2, 3, 1, 0), (None, 2020, 1, 10, 2, 0), (None, 2020, 2, 13, 2, 0),
        (None, 2020, 3, 0, 0, 1), (None, 2020, 4, 10, 1, 0)}
    assert found(analysis.deaths_completeness_matrix, spark, weekly) == {
        ("A", "2015", 6, 0, 3), ("A", "2016", 3, 1, 2), ("A", "2019", 3, 0, 3), ("A", "2020", 8, 1, 3), ("B", "2020", 2, 0, 2)}
