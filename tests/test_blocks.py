from sheetfold.plans import weekly
from sheetfold.plans.sheets import wide_weeks
from sheetfold.plans.weekly import Releases, long_rows

from builders import landing, listing_row


def region_sheet(wid, year, names, counts, ids=None, header=("1", "2", "3")):
    """A tiny main sheet: title, header at row 2, decoys at row 3, region block at rows 4-6."""
    sheet = ("Weekly Figures " if year <= 2015 else "Weekly figures ") + str(year)
    rows = [(wid, "PB001", sheet, 1, ["Title"])]
    lead = [] if ids is None else [None]
    rows.append((wid, "PB001", sheet, 2, lead + ["Week number", *header]))
    rows.append((wid, "PB001", sheet, 3, lead + ["Decoy", "999999", "999999", "999999"]))
    for i, (name, vals) in enumerate(zip(names, counts)):
        lead = [] if ids is None else [ids[i]]
        rows.append((wid, "PB001", sheet, 4 + i, lead + [name, *vals]))
    return rows


def test_region_block_odd_rows(spark):
    wbs = [listing_row(1, "A1", 2012, "publishedweek2012.xls"),
           listing_row(1, "A1", 2012, "publishedweek2012.xls"),          # exact repeat listing row
           listing_row(2, "A1", 2013, "publishedweek2013.xls"),
           listing_row(3, "A1", 2013, "publishedweek2013.xls", revision=1),  # corrected re-issue
           listing_row(4, "A1", 2013, "notice.pdf", fmt="pdf")]
    rows = region_sheet(1, 2012, [" North ", "South", None], [[" 5 ", "6.0", ":"], ["1,234", "", "7"], ["1", "2"]])
    rows += rows[-1:]                                                     # exact repeat sheet row
    rows += region_sheet(2, 2013, ["North"], [["100", "100", "100"]])
    rows += region_sheet(3, 2013, ["North", "East"], [["8", "9"], ["3", "4", "5", "6"]])
    land = landing(spark, wbs, rows)
    got = sorted(tuple(r) for r in long_rows(Releases.of(land, ["region"]).blocks())
                 .select("year", "row_idx", "label", "position", "week", "deaths").collect())
    # 2012: width is 4 cells from the header row, so 3 value columns; the short row is padded.
    # 2013: the re-issue (revision 1) wins; its widest row has 4 values, the header names 3 weeks.
    expected = sorted([
        (2012, 4, "North", 1, 1, 5), (2012, 4, "North", 2, 2, 6), (2012, 4, "North", 3, 3, None),
        (2012, 5, "South", 1, 1, None), (2012, 5, "South", 2, 2, None), (2012, 5, "South", 3, 3, 7),
        (2012, 6, None, 1, 1, 1), (2012, 6, None, 2, 2, 2), (2012, 6, None, 3, 3, None),
        (2013, 4, "North", 1, 1, 8), (2013, 4, "North", 2, 2, 9), (2013, 4, "North", 3, 3, None),
        (2013, 4, "North", 4, None, None),
        (2013, 5, "East", 1, 1, 3), (2013, 5, "East", 2, 2, 4), (2013, 5, "East", 3, 3, 5),
        (2013, 5, "East", 4, None, 6)])
    assert got == expected


def test_backfill_codes_from_2020(spark):
    wbs = [listing_row(1, "A1", 2012, "publishedweek2012.xls"),
           listing_row(2, "A1", 2020, "publishedweek222020.xlsx"),
           listing_row(3, "B2", 2012, "publishedweek2012.xls")]
    rows = region_sheet(1, 2012, ["North", "South", "West"], [["1"], ["2"], ["3"]])
    sheet20 = "Weekly figures 2020"
    rows += [(2, "PB001", sheet20, 3, [None, "Week number", "1"]),
             (2, "PB001", sheet20, 5, ["N-1", "North", "10"]),
             (2, "PB001", sheet20, 6, ["S-1", "South", "20"]),
             (2, "PB001", sheet20, 7, ["S-2", "South", "30"])]    # one name, two codes
    rows += region_sheet(3, 2012, ["North"], [["4"]])
    land = landing(spark, wbs, rows)
    got = sorted((r["area_code"], r["year"], r["reg_nm"], r["reg_id"], r["deaths"])
                 for r in weekly.by_region(land).where("week = 1").collect())
    assert got == sorted([
        ("A1", "2012", "North", "N-1", 1), ("A1", "2012", "South", "S-1", 2), ("A1", "2012", "South", "S-2", 2),
        ("A1", "2012", "West", None, 3),
        ("A1", "2020", "North", "N-1", 10), ("A1", "2020", "South", "S-1", 20), ("A1", "2020", "South", "S-2", 30),
        ("B2", "2012", "North", None, 4)])


def test_age_gender_split_and_reband(spark):
    wbs = [listing_row(1, "A1", 2020, "publishedweek222020.xlsx"),
           listing_row(2, "A1", 2020, "publishedweek202020.xlsx")]
    sheet = "Weekly figures 2020"
    rows = [(1, "PB001", sheet, 3, [None, "Week number", "1", "2"]),
            (1, "PB001", sheet, 12, [None, "<1", "1", "2"]),
            (1, "PB001", sheet, 13, [None, "1-4", "3", None]),
            (1, "PB001", sheet, 14, [None, "Gap", "999999", "999999"]),
            (1, "PB001", sheet, 15, [None, "85-89", "5", "6"]),
            (1, "PB001", sheet, 16, [None, "90+", "7", "8"])]
    land = landing(spark, wbs, rows)
    got = sorted(tuple(r) for r in weekly.by_age_gender(land).select("age", "gender", "week", "deaths").collect())
    assert got == sorted([("<1", "Men", 1, 1), ("<1", "Men", 2, 2), ("1-14", "Men", 1, 3), ("1-14", "Men", 2, None),
                          ("85<", "Women", 1, 12), ("85<", "Women", 2, 14)])


def test_wide_weeks_follow_the_header(spark):
    wbs = [listing_row(1, "A1", 2012, "publishedweek2012.xls"), listing_row(2, "A1", 2017, "publishedweek522017.xls")]
    rows = region_sheet(1, 2012, ["North", "South"], [["10", "20.0", "x"], ["7"]], header=("2", "1.0", "2"))
    # A block without any value column still has its rows.
    rows += [(2, "PB001", "Weekly figures 2017", 4, ["N-1", "North"])]
    wide = wide_weeks(Releases.of(landing(spark, wbs, rows), ["region"]).blocks())
    got = {tuple(r) for r in wide.select("year", "row_idx", "reg_id", "reg_nm", "week_1", "week_2", "week_53").collect()}
    assert got == {(2012, 4, "", "North", 20, 10, None), (2012, 5, "", "South", None, 7, None), (2017, 4, "N-1", "North", None, None, None)}
