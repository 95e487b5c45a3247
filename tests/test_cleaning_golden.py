"""Small hand-built tables with known answers: recoding, validation, text,
renames, casts, dates and keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tillage.functions import parse, text
from tillage.functions.parse import to_whole
from tillage.operators import similarity


def test_similar_values_golden_pairs(spark):
    df = spark.createDataFrame([("cradiff", "b"), ("cardiff", "b"), ("bristol", "a"), ("pardiff", "a"),
                                ("cardif", "a")], "A string, B string")
    got = spark_rows(similarity.similar_values(df, "A"))
    assert_same_rows(got, [["cardif", "cardiff", 0.923077], ["cardiff", "cradiff", 0.857143],
                           ["cardiff", "pardiff", 0.857143]], rel=1e-5)


def test_similar_values_orientation_is_fixed(spark):
    for rows in ([("abaabba",), ("abbaaba",)], [("abbaaba",), ("abaabba",)]):
        got = spark_rows(similarity.similar_values(spark.createDataFrame(rows, "A string"), "A"))
        assert_same_rows(got, [["abaabba", "abbaaba", 0.857143]], rel=1e-5)


def test_simplify_and_tokenize_text(spark):
    df = spark.createDataFrame([("dsfdv, fve(dvw)!", 1), ("Ecbgf %df", 2), ("EdFg", 5), ("", 6), ("!!", 7),
                                (None, 8), ("Ünïcode  café ٣!", 9)], "A string, B bigint")
    out = df.select(text.simplify_text("A").alias("s"), text.tokenize_text("A").alias("t"), "B").collect()
    got = {r.B: (r.s, r.t) for r in out}
    assert got[1] == ("dsfdv fvedvw", ["dsfdv", "fvedvw"])
    assert got[2] == ("ecbgf df", ["ecbgf", "df"])
    assert got[5] == ("edfg", ["edfg"])
    assert got[6] == ("", [])
    assert got[7] == ("", [])
    assert got[8] == (None, None)
    assert got[9] == ("ünïcode  café ٣", ["ünïcode", "café", "٣"])


def test_date_parsers(spark):
    df = spark.createDataFrame([("05-JAN-13", "5/1/2013 7:05", "05/01/2013"),
                                ("05-Jan-95", "05/01/2013 07:05", "5/1/2013"),
                                ("31-FEB-13", "32/01/2013 7:05", None),
                                (None, "5/1/13 7:05", "29/02/2012")], "m string, t string, d string")
    got = df.select(parse.day_mon_yy("m").alias("m"), parse.dmy_timestamp("t").alias("t"),
                    parse.dmy_date_strict("d").alias("d"), parse.weekday(parse.dmy_date("d")).alias("w")).collect()
    assert [r.m for r in got] == [dt.date(2013, 1, 5), dt.date(1995, 1, 5), None, None]
    assert [r.t for r in got] == [dt.datetime(2013, 1, 5, 7, 5), dt.datetime(2013, 1, 5, 7, 5), None, None]
    assert [r.d for r in got] == [dt.date(2013, 1, 5), dt.date(2013, 1, 5), None, dt.date(2012, 2, 29)]
    assert [r.w for r in got] == [5, 5, None, 2]


def test_strict_date_parse_fails_on_bad_text(spark):
    df = spark.createDataFrame([("31/02/2013",)], "d string")
    with pytest.raises(Exception):
        df.select(parse.dmy_date_strict("d")).collect()
from hypothesis import strategies as st

_vals = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "A", "b ", ""]))


def test_whole_numbers_are_read_exactly(spark):
    want = {"3": 3, "3.0": 3, " -7. ": -7, "3e2": 300, ".0": 0, "9223372036854775807": 2**63 - 1, "9223372036854775807.0": 2**63 - 1,
            "9223372036854775808": None, "3.5": None, "1e30": None, "3.00000000000000000001": None, "three": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in want], "t string").select("t", to_whole("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == want
