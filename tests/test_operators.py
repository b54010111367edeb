import random

from pyspark.sql import functions as F

from sheetfold.operators.components import connected_components
from sheetfold.operators.ranking import consecutive_rank
from sheetfold.sources.listing import current_listing, release_manifest

from builders import WB_SCHEMA, listing_row


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [("s", f"v{i:03d}", f"v{i + 1:03d}") for i in range(30)]          # one long chain
    edges += [("s", f"w{rng.randrange(40):02d}", f"w{rng.randrange(40):02d}") for _ in range(40)]
    edges += [("t", "v000", "v001")]                                          # other scope
    df = spark.createDataFrame(edges, "scope string, src string, dst string")
    got = {(r["scope"], r["vertex"]): r["component"] for r in connected_components(df, ["scope"]).collect()}
    for scope in ("s", "t"):
        expected = union_find([(a, b) for s, a, b in edges if s == scope])
        assert {v: c for (s, v), c in got.items() if s == scope} == expected


def test_consecutive_rank_over_many_partitions(spark):
    rng = random.Random(3)
    rows = [("big", f"x{i:05d}") for i in rng.sample(range(100000), 3000)]
    rows += [("small", "b"), ("small", "a"), ("other", "z")]
    df = spark.createDataFrame(rows, "g string, label string").repartition(13)
    got = {(r["g"], r["label"]): r["level"] for r in consecutive_rank(df, ["g"], "label").collect()}
    for g in ("big", "small", "other"):
        labels = sorted(label for gg, label in rows if gg == g)
        assert [got[(g, label)] for label in labels] == list(range(1, len(labels) + 1))


def test_current_listing_and_manifest_ties(spark):
    import datetime as dt
    t0 = dt.datetime(2021, 1, 1)
    rows = [listing_row(1, "A", 2020, "publishedweek222020.xlsx", 0, t0),
            listing_row(2, "A", 2020, "publishedweek222020.xlsx", 1, t0 + dt.timedelta(days=30)),
            listing_row(3, "A", 2020, "publishedweek222020.xlsx", 1, t0 + dt.timedelta(days=30)),
            listing_row(3, "A", 2020, "publishedweek222020.xlsx", 1, t0 + dt.timedelta(days=30)),
            listing_row(4, "A", 2020, "publishedweek202020.xlsx", 0, t0),
            listing_row(5, "A", 2017, "publishedweek262017.xls", 0, t0),
            listing_row(6, "A", 2017, "publishedweek522017.xls", 0, t0),
            listing_row(7, "A", 2017, "notes.pdf", 0, t0, fmt="PDF")]
    wb = spark.createDataFrame(rows, WB_SCHEMA)
    cur = {r["file_name"]: r["workbook_id"] for r in current_listing(wb).collect()}
    assert cur == {"publishedweek222020.xlsx": 3, "publishedweek202020.xlsx": 4,
                   "publishedweek262017.xls": 5, "publishedweek522017.xls": 6}
    man = {(r["dataset"], r["year"]): r["workbook_id"] for r in release_manifest(wb).collect()}
    assert man == {("region", 2020): 3, ("age_gender", 2020): 3, ("age", 2020): 4,
                   ("region", 2017): 6, ("age", 2017): 6, ("age_gender", 2017): 6}
