"""How often the rows of large tables move, and that they are never broadcast.

All matches, goals and feed lines here are made up for these tests."""

from __future__ import annotations

import datetime
import os

import pytest

from matchstats.jobs import reports
from matchstats.operators import sequences
from matchstats.plans import goals as goal_plans
from matchstats.plans import ratings
from matchstats.sources.files import read_exports, sink_csv, work_root
from matchstats.sources.tables import GOALSCORERS_COLUMNS, MATCH_LINES_SCHEMA, RESULTS_COLUMNS

MATCHES = [("2001-03-01", "A", "B", "2", "1", "Cup", "X", "A", "FALSE"), ("2001-04-01", "B", "C", "0", "1", "Cup", "X", "B", "FALSE")]
GOALS = [("2001-03-01", "A", "B", "B", "p", "10", "FALSE", "FALSE"), ("2001-03-01", "A", "B", "A", "q", "20", "FALSE", "FALSE"),
         ("2001-03-01", "A", "B", "A", "q", "30", "FALSE", "FALSE"), ("2001-05-01", "A", "C", "A", "q", "30", "FALSE", "FALSE")]
LINES = [("f.csv", 1, "2001-04-01,B,C,3,1,Cup,X,B,FALSE", datetime.datetime(2020, 1, 1))]


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame(MATCHES, ", ".join(f"{c} string" for c in RESULTS_COLUMNS)),
            spark.createDataFrame(GOALS, ", ".join(f"{c} string" for c in GOALSCORERS_COLUMNS)),
            spark.createDataFrame(LINES, MATCH_LINES_SCHEMA))


def moves(df) -> tuple[int, int]:
    """How many shuffles and broadcasts a plan has."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count(" Exchange "), plan.count("BroadcastExchange")


def test_comeback_wins_move_each_table_once(tables):
    found = goal_plans.comeback_wins(*tables[:2])
    assert moves(found) == (2, 0)
    assert [(r["winner"], r["max_deficit"], r["deficit_minute"]) for r in found.collect()] == [("A", 1, 10)]


def test_exports_are_read_without_moving_their_rows(spark, tables, tmp_path):
    sink_csv(tables[0], f"{tmp_path}/matches", compression="gzip")
    assert all(f.endswith(".csv.gz") for f in os.listdir(f"{tmp_path}/matches") if f.startswith("part-"))
    found = read_exports(spark, f"{tmp_path}/matches", RESULTS_COLUMNS)
    assert moves(found) == (0, 1)
    assert sorted(tuple(r) for r in found.collect()) == MATCHES


def test_report_changes_write_only_the_merged_matches(spark, tables, tmp_path):
    for name, table in zip(("results", "goalscorers", "match_lines"), tables):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([(1, "A", "UEFA")], "seq long, team string, confederation string").write.parquet(
        f"{tmp_path}/confederation_entries.parquet")
    folder = f"{work_root(spark).removeprefix('file:')}/matchstats/reports-input"
    earlier = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    reports.report_changes(spark, str(tmp_path)).collect()
    (written,) = set(os.listdir(folder)) - earlier
    assert spark.read.parquet(f"{folder}/{written}").columns == RESULTS_COLUMNS


def test_ratings_do_not_look_up_the_matches_again(spark, tables, tmp_path):
    found = ratings.elo_ratings(spark, tables[0], f"{tmp_path}/ratings")
    assert moves(found)[1] == 0
    assert {r["team"]: r["seq"] for r in found.collect()} == {"A": 1, "B": 2, "C": 1}


def test_parts_stay_small_however_large_the_table(spark):
    rows = spark.range(8_000_000)
    assert rows.count() / sequences.parts_for(rows) <= 250_000
