"""The parsing and formatting expressions on hand-made values, odd ones included."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from matchstats.functions import format_report_line, int_lenient, parse_date, split_fields, strip
from matchstats.functions.parse import int_strict


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [(" a ", "a"), ("\t\r\nb\x00", "b"), (" c", " c"), ("﻿d", "﻿d"), ("", ""), (None, None)],
)
def test_strip_removes_only_control_and_space(spark, text, expected):
    assert _one(spark, strip, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("3", 3), (" 1 ", 1), ("3\t", 3), ("1.0", 1), ("60.5", 60), ("+7", 7), ("-2", -2), ("45+2", None),
     ("NA", None), ("88'", None), ("1.", None), (".5", None), ("x", None), ("-", None), ("", None), (None, None),
     ("99999999999", None)],
)
def test_int_lenient(spark, text, expected):
    assert _one(spark, int_lenient, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("2019-06-05", datetime.date(2019, 6, 5)), (" 2019-06-05 ", datetime.date(2019, 6, 5)),
     ("2019-06-05T12:00:00", datetime.date(2019, 6, 5)), ("2019-06-05 12:00", datetime.date(2019, 6, 5)),
     ("1872-11-30", datetime.date(1872, 11, 30)), ("2019/06/05", None), ("05.06.2019", None),
     ("2019-02-30", None), ("2019-06-05x", None), (None, None)],
)
def test_parse_date(spark, text, expected):
    assert _one(spark, parse_date, text) == expected


@pytest.mark.parametrize(
    "line, fields",
    [("a,b,c", ["a", "b", "c"]), ("a, b ,,", ["a", "b"]), ("a,b, ", ["a", "b", ""]), (",,,", []), ("", []),
     ("﻿date,x", ["﻿date", "x"]), ('x,"a,b",y', ["x", '"a', 'b"', "y"]), ("a,,b", ["a", "", "b"]),
     ("t\r", ["t"])],
)
def test_split_fields(spark, line, fields):
    assert _one(spark, split_fields, line) == fields


def test_report_line_uses_a_point_and_one_decimal(spark):
    df = spark.createDataFrame([("Spain", 3, 33.3, 100.0, 0.0)], "t string, m bigint, w double, d double, l double")
    assert df.select(format_report_line("t", "m", "w", "d", "l")).first()[0] == "Spain,3,33.3,100.0,0.0"


def test_strict_int_fails_the_query_on_bad_text(spark):
    df = spark.createDataFrame([("1",), ("1.0",)], "v string")
    with pytest.raises(Exception, match="malformed"):
        df.select(int_strict("v")).collect()
