"""Revisions between weekly editions, on small made-up totals."""

from datetime import datetime

import pytest

from sheetfold.plans.editions import (convergence, current_spans, edition_revisions, lag_profile, nowcast, totals_as_of,
                                      totals_history)


@pytest.fixture(scope="module")
def published(spark):
    """Edition 11 has no block, and edition 12 leaves out week 2."""
    totals = spark.createDataFrame(
        [("A", 10, 1, 5), ("A", 10, 2, 7), ("A", 10, None, 1), ("A", 12, 1, 6), ("A", 12, 2, None),
         ("A", 13, 1, 6), ("A", 13, 2, 9), ("A", 13, 13, 0), ("B", 10, 10, 4)],
        "area_code string, edition_week int, week int, total long")
    editions = spark.createDataFrame([("A", 10), ("A", 11), ("A", 12), ("A", 13), ("B", 10)],
                                     "area_code string, edition_week int")
    return totals, editions


def test_revisions_compare_with_the_edition_before(published):
    got = {tuple(r) for r in edition_revisions(*published).collect()}
    assert got == {("A", 10, 1, 5, None, None, None), ("A", 10, 2, 7, None, None, None),
                   ("A", 12, 1, 6, 11, None, None), ("A", 13, 1, 6, 12, 6, 0), ("A", 13, 2, 9, 12, None, None),
                   ("A", 13, 13, 0, 12, None, None), ("B", 10, 10, 4, None, None, None)}


def test_a_week_settles_where_all_later_editions_agree(published):
    got = {tuple(r) for r in convergence(*published).collect()}
    assert got == {("A", 1, 6, 12), ("A", 2, 9, 13), ("A", 13, 0, 13), ("B", 10, 4, 10)}


def test_completeness_is_measured_against_the_newest_edition(spark, published):
    assert {tuple(r) for r in lag_profile(*published).collect()} == {("A", 13, 0, None), ("B", 10, 0, 1.0)}
    totals, editions = published
    newer = editions.union(spark.createDataFrame([("B", 11)], editions.schema))
    assert {r.area_code for r in lag_profile(totals, newer).collect()} == {"A"}


def test_young_weeks_are_scaled_by_how_earlier_ones_filled_up(spark):
    totals = spark.createDataFrame(
        # Weeks 1 and 2 are complete in edition 8: after 0 weeks 30 of 60 deaths were known, after 1 week 40 of 50.
        [("A", 1, 1, 10), ("A", 2, 1, 40), ("A", 8, 1, 50), ("B", 2, 2, 20), ("B", 8, 2, 10), ("B", 3, 2, None),
         ("A", 8, 8, 7), ("A", 8, 7, 8), ("A", 8, 6, 9), ("A", 8, 5, None), ("A", 8, 9, 1), ("A", 8, None, 3), ("B", 8, 8, 0),
         ("A", 7, 7, 100)],
        "area_code string, edition_week int, week int, total long")
    editions = totals.select("area_code", "edition_week").distinct()
    assert {tuple(r) for r in nowcast(totals, editions).collect()} == {
        ("A", 1, 7, 50, 50.0), ("B", 2, 6, 10, 10.0), ("A", 8, 0, 7, 14.0), ("A", 7, 1, 8, 10.0), ("A", 6, 2, 9, None),
        ("B", 8, 0, 0, 0.0)}
    assert nowcast(totals.where("week > 100"), editions).collect() == []


def day(n):
    return datetime(2020, 5, n)


@pytest.fixture(scope="module")
def history(spark):
    releases = spark.createDataFrame(
        [(1, "A", 10, 0, day(1)), (2, "A", 11, 0, day(8)), (3, "A", 10, 1, day(9)),   # a re-issue of an old edition
         (4, "A", 11, 1, day(12)), (5, "A", 12, 0, day(15)), (6, "A", 13, 0, day(15)),  # two at the same moment
         (7, "A", 14, 0, day(20)), (8, "B", 10, 0, day(3))],
        "workbook_id long, area_code string, edition_week int, revision int, published_at timestamp_ntz")
    totals = spark.createDataFrame(
        [(1, 1, 5), (2, 1, 5), (3, 1, 99), (4, 1, 6), (5, 1, 98), (6, 1, None), (7, 1, 6), (2, 2, 3), (4, 2, 3), (6, 2, 4),
         (7, 2, 3), (8, 1, 1), (8, None, 2)], "workbook_id long, week int, total long")
    return totals_history(current_spans(releases), totals)


def test_totals_keep_the_time_in_which_they_were_current(history):
    assert {tuple(r) for r in history.collect()} == {
        ("A", 1, 5, day(1), day(12)), ("A", 1, 6, day(12), day(15)), ("A", 1, 6, day(20), None),
        ("A", 2, 3, day(8), day(15)), ("A", 2, 4, day(15), day(20)), ("A", 2, 3, day(20), None), ("B", 1, 1, day(3), None)}


def test_a_past_state_can_be_reproduced(history):
    assert {tuple(r) for r in totals_as_of(history, day(10)).collect()} == {("A", 1, 5), ("A", 2, 3), ("B", 1, 1)}
    assert {tuple(r) for r in totals_as_of(history, day(15)).collect()} == {("A", 2, 4), ("B", 1, 1)}
    assert totals_as_of(history, datetime(2020, 4, 30)).collect() == []
