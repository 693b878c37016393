"""Comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    if ordered:
        assert actual == expected, _diff(actual, expected)
    else:
        assert Counter(actual) == Counter(expected), _diff(actual, expected)


def _diff(actual, expected) -> str:
    a, e = Counter(actual), Counter(expected)
    extra = list((a - e).items())[:5]
    missing = list((e - a).items())[:5]
    return f"{len(actual)} vs {len(expected)} rows; extra {extra}; missing {missing}"
