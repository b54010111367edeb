import pytest
from pyspark.sql import functions as F

from sheetfold.functions.cells import clean_text, evaluated_once, strict_sum, to_count, to_double

COUNT_CASES = [
    (" 12 ", 12), ("12.7", 12), ("-12.7", -12), ("1e3", 1000), ("57.0", 57), ("+7", 7), (".5", 0),
    ("2147483647", 2147483647), ("-2147483647", -2147483647),
    ("", None), (":", None), ("1,234", None), ("12f", None), ("NaN", None), ("Inf", None),
    ("0x1A", None), ("3000000000", None), ("-2147483648", None), ("...55", None), (None, None),
]


def test_to_count(spark):
    df = spark.createDataFrame([(s,) for s, _ in COUNT_CASES], "s string")
    got = [r[0] for r in df.select(to_count("s")).collect()]
    assert got == [v for _, v in COUNT_CASES]


def test_to_double(spark):
    cases = [(" 1.5 ", 1.5), ("1e3", 1000.0), ("", None), (":", None), ("1,234", None), ("NaN", None),
             ("Inf", None), ("0x1A", None), ("1e400", None), ("-0.25", -0.25)]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    assert [r[0] for r in df.select(to_double("s")).collect()] == [v for _, v in cases]


def test_clean_text(spark):
    df = spark.createDataFrame([(" a ",), ("",), ("  ",), (None,)], "s string")
    assert [r[0] for r in df.select(clean_text("s")).collect()] == ["a", None, None, None]


def test_strict_sum_keeps_missing(spark):
    df = spark.createDataFrame([("a", 2), ("a", 3), ("b", 1), ("b", None), ("c", None), (None, 4)],
                               "k string, v int")
    got = {r["k"]: r["s"] for r in df.groupBy("k").agg(strict_sum("v").alias("s")).collect()}
    assert got == {"a": 5, "b": None, "c": None, None: 4}


def test_white_space_and_long_fractions(spark):
    texts = ["\t12\n", " 7.9 ", "12.9999999999999999999999999999999", "-3.99999999999999999999999999", "1.5e1", "2147483647.9", "99999999999", "1 2"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_count("t"), to_double("t")).collect()
    assert [r[0] for r in rows] == [12, 7, 12, -3, 15, 2147483647, None, None]
    assert [r[1] for r in rows[:2]] == [12.0, 7.9]


def test_exponents_move_the_point_without_rounding(spark):
    cases = {"12.9999999999999999999999e0": 12, "-0.0012e5": -120, "1e-3": 0, "2147483647.9e0": 2147483647, "21474836480e-1": None,
             "0e99999999999999999999999999999999999999999": 0, "5e99999999999999999999999999999999999999999": None,
             "5e-99999999999999999999999999999999999999999": 0, "00000000000000000000000000000000000000000017E+1": 170, ".5e1": 5,
             "e3": None, "1e": None, "1e1.5": None}
    got = spark.createDataFrame([(t,) for t in cases], "t string").select("t", to_count("t").alias("n")).collect()
    assert {r.t: r.n for r in got} == cases


def test_a_value_used_twice_is_computed_once(spark):
    row = spark.range(100).select(evaluated_once(F.rand(), lambda r: r - r).alias("zero")).distinct().collect()
    assert [r.zero for r in row] == [0.0]
