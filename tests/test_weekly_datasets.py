import pytest

from sheetfold.plans import weekly, weekly_sql
from sheetfold.sources.tables import load_landing

from builders import as_bag, duck_for, landing, listing_row

CASES = [("region", weekly.by_region, weekly_sql.WEEKLY_DEATHS_BY_REGION_SQL),
         ("age", weekly.by_age, weekly_sql.WEEKLY_DEATHS_BY_AGE_SQL),
         ("age_gender", weekly.by_age_gender, weekly_sql.WEEKLY_DEATHS_BY_AGE_GENDER_SQL)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_dataset_matches_sql(spark, data_root, scale, name, build, sql):
    root = f"{data_root}/{scale}"
    got = build(load_landing(spark, root)).collect()
    assert as_bag(got) == as_bag(duck_for(root).sql(sql).fetchall())


def test_region_dataset_written_and_typed(spark, data_root):
    df = weekly.weekly_deaths_by_region(spark, f"{data_root}/sf0.001")
    assert [f.dataType.simpleString() for f in df.schema.fields] == \
        ["string", "string", "int", "bigint", "string", "string"]
    assert df.where("year = '2020'").count() > 0


def test_refresh_reports_every_dataset(spark, data_root):
    root = f"{data_root}/sf0.001"
    report = {(r["dataset"], r["year"]): r for r in weekly.refresh_all_weekly_datasets(spark, root).collect()}
    landing = load_landing(spark, root)
    for dataset, build, _ in CASES:
        rows = build(landing).collect()
        years = {r["year"] for r in rows}
        for y in years:
            mine = [r for r in rows if r["year"] == y]
            rec = report[(dataset, y)]
            assert rec["row_count"] == len(mine)
            assert rec["null_deaths"] == sum(r["deaths"] is None for r in mine)
            assert rec["deaths_total"] == sum(r["deaths"] or 0 for r in mine)


def test_bands_are_told_from_rows_before_weeks_are_unfolded(spark):
    sheet = "Weekly figures 2020"
    rows = [(1, "PB001", sheet, 3, [None, "Week number", "1", "2"]), (1, "PB001", sheet, 9, [None, "1-4", "5", "6"]),
            (1, "PB001", sheet, 10, [None, "5-9", "7", None]), (1, "PB001", sheet, 11, [None, "90+", "8", "9"])]
    blocks = weekly.Releases.of(landing(spark, [listing_row(1, "A1", 2020, "publishedweek202020.xlsx")], rows), ["age"]).blocks()
    out = weekly.rebanded(blocks, ["area_code"])
    assert as_bag(out.select("age", "week", "deaths").collect()) == as_bag([("1-14", 1, 12), ("1-14", 2, None), ("85<", 1, 8), ("85<", 2, 9)])
    assert "split(" not in out._jdf.queryExecution().optimizedPlan().toString().split("Generate")[0]
