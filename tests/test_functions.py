"""Edge cases of the column functions, on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from touchline.functions import columns as C


def test_goal_clock(spark):
    times = ["7", "45+3", " 46 ", "90+3", "?", None, "", "90+", "+3", "4a", "99999999999"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = df.select("t", C.goal_clock_minute("t").alias("m"), C.goal_clock_stoppage("t").alias("s")).collect()
    assert [(r.m, r.s) for r in got] == [
        (7, 0), (45, 3), (46, 0), (90, 3), (None, None), (None, None), (None, None),
        (None, None), (None, None), (None, None), (None, None),
    ]


def test_goal_kind(spark):
    extras = [None, "(PG)", "(pg)", " (OG)", "(OG) ", "(ET)", "(P)", "", "  "]
    df = spark.createDataFrame([(e,) for e in extras], "e string")
    kinds = [r.k for r in df.select(C.goal_kind("e").alias("k")).collect()]
    assert kinds == ["regular", "penalty", "penalty", "own_goal", "own_goal", "other", "other", "other", "other"]
    own = [r.o for r in df.select(C.is_own_goal("e").alias("o")).collect()]
    assert own == [False, False, False, True, True, False, False, False, False]


def test_digits_to_int(spark):
    vals = ["180", "0", "", None, "1899.0", " 72 ", "x1"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r.i for r in df.select(C.digits_to_int("v").alias("i")).collect()] == [180, 0, None, None, None, 72, None]


def test_kickoff_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1640995200,), (None,)], "d bigint")
        ts = C.kickoff_timestamp("d")
        parts = C.calendar_parts(ts)
        row = df.select(ts.alias("ts"), C.match_date("d").alias("md"), *[c.alias(n) for n, c in parts.items()]).first()
        assert row.ts == dt.datetime(2022, 1, 1, 0, 0)
        assert row.md == dt.date(2022, 1, 1)
        assert (row.hour, row.day, row.week, row.month, row.year, row.weekday) == (0, 1, 52, 1, 2022, 7)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_labels(spark):
    df = spark.createDataFrame([("Home", 3, 1, "Away"), ("Home", None, 1, "Away")], "h string, hg bigint, ag bigint, a string")
    got = df.select(C.fixture_label("h", "a").alias("f"), C.scoreline("h", "hg", "ag", "a").alias("s")).collect()
    assert [(r.f, r.s) for r in got] == [("Home vs Away", "Home 3-1 Away"), ("Home vs Away", None)]
    assert df.select(F.lit(1)).count() == 2
