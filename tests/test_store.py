"""Replace-mode dataset writes and per-area merges on small hand-built rows."""

from collections import Counter

from sheetfold.plans.store import column_levels, ordered_levels_roundtrip
from sheetfold.plans.weekly import Releases
from sheetfold.sources.sinks import REGION_SCHEMA, read_dataset, write_dataset

from builders import landing, listing_row

ROWS = [("A1", "North", 1, 5, "2019", "A1R1"), ("A1", "North", 1, 5, "2019", "A1R1"),
        ("A1", None, 2, None, "2020", None), ("B2", "South", 1, 7, "2020", "B2R1")]


def test_second_write_replaces(spark, tmp_path):
    df = spark.createDataFrame(ROWS, REGION_SCHEMA)
    path = str(tmp_path / "ds")
    write_dataset(df, path)
    write_dataset(df, path)
    back = read_dataset(spark, path, REGION_SCHEMA)
    assert back.schema == REGION_SCHEMA
    assert Counter(tuple(r) for r in back.collect()) == Counter(ROWS)


def test_levels_put_declared_values_first(spark):
    rows = spark.createDataFrame([("85<",), ("b",), ("a",), ("a",), (None,)], "age string")
    got = {r.level: r.position for r in column_levels(rows, "age").collect()}
    assert got == {"<1": 1, "1-14": 2, "15-44": 3, "45-64": 4, "65-74": 5, "75-84": 6, "85<": 7, "a": 8, "b": 9}


def test_both_age_datasets_come_from_one_pass_over_the_sheet_rows(spark, tmp_path, monkeypatch):
    part = landing(spark, [listing_row(1, "A1", 2012, "publishedweek2012.xls")],
                   [(1, "PB001", "Weekly Figures 2012", row, cells) for row, cells in
                    [(2, ["Week number", "1"]), (8, ["Under 1 year", "3"]), (10, ["Under 1 year", "1"]), (13, ["Under 1 year", "2"])]])
    for name in ("workbooks", "sheet_rows", "row_layouts", "column_layouts"):
        getattr(part, name).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([], "publisher_code string").write.parquet(f"{tmp_path}/publishers.parquet")
    passes = []
    sections = Releases.sections
    monkeypatch.setattr(Releases, "sections", lambda self: passes.append(1) or sections(self))
    counts = Counter()
    for r in ordered_levels_roundtrip(spark, str(tmp_path)).collect():
        counts[r.dataset, r.column_name] += r.row_count
    assert counts == {("age", "age"): 1, ("age_gender", "age"): 2, ("age_gender", "gender"): 2}
    assert len(passes) == 1
