import datetime

import pytest

from ticketlens.functions.parsing import normalize_code, parse_feed_issue_date, parse_issue_date, whole_number

MIDNIGHT = datetime.datetime(2018, 7, 4)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("07/04/2018", MIDNIGHT),
        ("7/4/2018", MIDNIGHT),
        ("07/04/2018 12:00:00 AM", MIDNIGHT),
        (" 07/04/2018", MIDNIGHT),
        ("02/30/2018", None),
        ("13/01/2018", None),
        ("07/04/18", None),
        ("2018-07-04T00:00:00.000", None),
        ("07/04/20181", None),
        ("junk", None),
        ("", None),
        (None, None),
        ("2/29/2016", datetime.datetime(2016, 2, 29)),
        ("02/29/2017", None),
    ],
)
def test_parse_issue_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_issue_date("s")).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [("2018-07-04T00:00:00.000", MIDNIGHT), ("2018/07/04", MIDNIGHT), ("7/4/2018", MIDNIGHT), ("2018-02-30T00:00:00.000", None), (None, None)],
)
def test_parse_feed_issue_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_feed_issue_date("s")).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [("21", 21), (" 21 ", 21), ("01", 1), ("04", 4), (" 41", 41), ("37-38", None), ("21.0", None), ("", None), ("XX", None), (None, None), ("99999999999", None)],
)
def test_normalize_code(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(normalize_code("s")).first()[0] == expected


def test_whole_number_long(spark):
    df = spark.createDataFrame([(" 1234567890123 ",)], "s string")
    assert df.select(whole_number("s", "long")).first()[0] == 1234567890123


# Made-up number texts, including control characters around digits.
NUMBER_TEXTS = ["38.0", "21.5", "+5", "-3", "1e3", "0x10", " 5 ", "\t5", "5\t", "", " ", "XX", "99999999999",
                "٣", "１２", "5 5", ".5", "5.", "007", "-", "+", None]


def test_whole_number_equals_pattern(spark):
    import re

    pattern = re.compile(r"^[+-]?[0-9]+$")
    df = spark.createDataFrame([(v,) for v in NUMBER_TEXTS], "s string")
    got = {r.s: (r.i, r.l) for r in df.select("s", whole_number("s", "int").alias("i"), whole_number("s", "long").alias("l")).collect()}
    for text in NUMBER_TEXTS:
        t = None if text is None else text.strip(" ")
        ok = t is not None and pattern.match(t) is not None
        want_long = int(t) if ok and -(2**63) <= int(t) < 2**63 else None
        want_int = int(t) if ok and -(2**31) <= int(t) < 2**31 else None
        assert got[text] == (want_int, want_long), text
