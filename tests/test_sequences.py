"""The two-level numbering, runs and rolling operators against a brute-force
Python version, on made-up timelines where one key holds a third of the rows
and several rows share a date."""

from __future__ import annotations

import datetime
import random
import re

import pytest
from pyspark.sql import functions as F

from matchstats.operators import sequences
from matchstats.operators.sequences import longest_run_per_key, number_rows, rolling_sum, runs


def _rows(seed: int, n: int = 3000):
    rng = random.Random(seed)
    base = datetime.date(2000, 1, 1)
    out = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(40)}"
        day = base + datetime.timedelta(days=rng.randrange(400))
        out.append((key, day, f"o{rng.randrange(6)}", rng.randrange(3), rng.random() < 0.7))
    return out


def _ordered(rows):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key in by_key:
        by_key[key].sort(key=lambda r: (r[1], r[2], r[3], r[4]))
    return by_key


def _brute_runs(rows):
    found = []
    for key, seq in _ordered(rows).items():
        i = 0
        while i < len(seq):
            if seq[i][4]:
                j = i
                while j < len(seq) and seq[j][4]:
                    j += 1
                broken = seq[j][2] if j < len(seq) else None
                found.append((key, i + 1, j - i, seq[i][1], seq[j - 1][1], broken))
                i = j
            else:
                i += 1
    return found


@pytest.fixture(scope="module", params=[1, 2])
def timeline(spark, request):
    rows = _rows(request.param)
    df = spark.createDataFrame(rows, "team string, date date, opponent string, gf int, ok boolean")
    return rows, df


def test_number_rows_matches_sorting(timeline):
    rows, df = timeline
    got = number_rows(df, "team", "date", ["opponent", "gf", "ok"]).collect()
    expected = {}
    for key, seq in _ordered(rows).items():
        for i, r in enumerate(seq):
            expected.setdefault((key, i + 1), r[1:])
    assert len(got) == len(rows)
    assert {(r["team"], r["seq"]): (r["date"], r["opponent"], r["gf"], r["ok"]) for r in got} == expected


def test_runs_match_brute_force(timeline):
    rows, df = timeline
    got = runs(df, "team", "date", ["opponent", "gf", "ok"], succeeds=F.col("ok")).collect()
    assert sorted(tuple(r) for r in got) == sorted(_brute_runs(rows))


def test_longest_run_is_the_earliest_of_the_longest(timeline):
    rows, df = timeline
    all_runs = runs(df, "team", "date", ["opponent", "gf", "ok"], succeeds=F.col("ok"))
    got = {r["team"]: (r["start_seq"], r["length"]) for r in longest_run_per_key(all_runs, "team").collect()}
    expected = {}
    for key, start, length, *_ in _brute_runs(rows):
        best = expected.get(key)
        if best is None or length > best[1] or (length == best[1] and start < best[0]):
            expected[key] = (start, length)
    assert got == expected


@pytest.mark.parametrize("block", [7, 4096])
def test_rolling_sum_matches_brute_force(spark, timeline, block):
    rows, df = timeline
    numbered = number_rows(df, "team", "date", ["opponent", "gf", "ok"])
    got = rolling_sum(numbered, "team", "seq", "gf", 5, "s", "c", block=block).collect()
    expected = {}
    for key, seq in _ordered(rows).items():
        for i in range(len(seq)):
            window = seq[max(0, i - 4) : i + 1]
            expected[(key, i + 1)] = (sum(r[3] for r in window), len(window))
    assert {(r["team"], r["seq"]): (r["s"], r["c"]) for r in got} == expected


def test_prefix_sums_match_brute_force(timeline):
    rows, df = timeline
    got = number_rows(df, "team", "date", ["opponent", "gf", "ok"], prefix_sums={"gf": "gf_before"}).collect()
    expected = {}
    for key, seq in _ordered(rows).items():
        total = 0
        for i, r in enumerate(seq):
            expected[(key, i + 1)] = total
            total += r[3]
    assert {(r["team"], r["seq"]): r["gf_before"] for r in got} == expected


def test_a_hot_group_of_copies_is_numbered_and_run_correctly(spark):
    # Made-up timeline: one row repeated 1500 times (a third of the rows),
    # other rows around it on the same day and on other days.
    base = datetime.date(2001, 1, 1)
    rows = [("hot", base, "o1", 1, True)] * 1500
    rng = random.Random(7)
    for _ in range(3000):
        rows.append(("hot", base + datetime.timedelta(days=rng.randrange(3)), f"o{rng.randrange(3)}",
                     rng.randrange(2), rng.random() < 0.6))
    df = spark.createDataFrame(rows, "team string, date date, opponent string, gf int, ok boolean")
    numbered = number_rows(df, "team", "date", ["opponent", "gf", "ok"], flag="ok", fails_col="fails").collect()
    seq = _ordered(rows)["hot"]
    assert sorted(r["seq"] for r in numbered) == list(range(1, len(rows) + 1))
    expected = {}
    fails = 0
    for i, r in enumerate(seq):
        expected[i + 1] = (r[1], r[2], r[3], r[4], fails)
        fails += 0 if r[4] else 1
    assert {r["seq"]: (r["date"], r["opponent"], r["gf"], r["ok"], r["fails"]) for r in numbered} == expected
    got = runs(df, "team", "date", ["opponent", "gf", "ok"], succeeds=F.col("ok")).collect()
    assert sorted(tuple(r) for r in got) == sorted(_brute_runs(rows))


def test_rows_are_shuffled_by_key_and_year_only(timeline, capsys):
    _, df = timeline
    runs(df, "team", "date", ["opponent", "gf", "ok"], succeeds=F.col("ok")).explain()
    plan = capsys.readouterr().out
    assert re.search(r"hashpartitioning\(team#\d+, _year#", plan)
    assert not re.search(r"hashpartitioning\(team#\d+, date#", plan)


def test_runs_reach_over_the_turn_of_the_year(spark):
    # Made-up timeline: a run of three years, its breaker first in a year, and failures in a row.
    days = [("2001-12-30", False), ("2001-12-31", True), ("2002-05-01", True), ("2003-01-01", True), ("2004-01-01", False),
            ("2004-01-02", False), ("2005-01-01", False), ("2005-01-02", True)]
    rows = [("a", datetime.date.fromisoformat(day), f"o{i}", 0, ok) for i, (day, ok) in enumerate(days)]
    df = spark.createDataFrame(rows, "team string, date date, opponent string, gf int, ok boolean")
    got = runs(df, "team", "date", ["opponent", "gf", "ok"], succeeds=F.col("ok")).collect()
    assert sorted(tuple(r) for r in got) == sorted(_brute_runs(rows))


def test_larger_tables_are_dealt_into_more_parts(spark, monkeypatch):
    monkeypatch.setattr(sequences, "ROWS_PER_PART", 100)
    df = spark.createDataFrame(_rows(3), "team string, date date, opponent string, ga int, ok boolean")
    plan = number_rows(df, "team", "date", ["opponent"])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(team#\d+, _year#\d+, 31\)", plan)
