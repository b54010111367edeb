from sheetfold.functions.bands import band_bounds, band_code, code_label, label_level, recode_age, split_label

BAND_CASES = [
    ("<1", None, 1.0, 1, "<1"), ("1-4", 1.0, 4.0, 2, "1-14"), ("10-14", 10.0, 14.0, 2, "1-14"),
    ("15-19", 15.0, 19.0, 3, "15-44"), ("40-44", 40.0, 44.0, 3, "15-44"), ("60-64", 60.0, 64.0, 4, "45-64"),
    ("70-74", 70.0, 74.0, 5, "65-74"), ("80-84", 80.0, 84.0, 6, "75-84"), ("85-89", 85.0, 89.0, 7, "85<"),
    ("90+", 90.0, 90.0, 7, "85<"), ("90-94", 90.0, 90.0, 7, "85<"), ("10-19", 10.0, 19.0, 3, "15-44"),
    ("Under 1 year", None, 1.0, 1, "<1"), ("85+", 85.0, None, None, None), ("7", 7.0, None, None, None),
    ("0-0", 0.0, 0.0, None, None),
]


def test_band_bounds_and_codes(spark):
    df = spark.createDataFrame([(c[0],) for c in BAND_CASES], "label string")
    lower, upper = band_bounds("label")
    out = df.select("label", lower.alias("lo"), upper.alias("hi"))
    out = out.select("*", band_code("hi").alias("code")).select("*", code_label("code").alias("band"))
    assert [tuple(r) for r in out.collect()] == BAND_CASES


def test_split_label_pieces(spark):
    cases = [("<1", "", "1"), ("90+", "90", ""), ("Under 1 year", "Under", "1"), ("7", "7", None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "label string")
    lo, hi = split_label("label")
    assert [tuple(r) for r in df.select("label", lo, hi).collect()] == cases


def test_recode_and_level(spark):
    cases = [("Under 1 year", "<1", 1), ("01-14", "1-14", 2), ("85+", "85<", 7), ("15-44", "15-44", 3),
             ("under 1 year", "under 1 year", None), (None, None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "label string")
    out = df.select("label", recode_age("label").alias("age")).select("*", label_level("age"))
    assert [tuple(r) for r in out.collect()] == cases
