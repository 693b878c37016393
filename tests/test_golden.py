"""The reports on a small hand-made fixture whose results were worked out by
hand from the rules: 16 invented matches and 19 invented goals."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from matchstats.plans import confederations, reports
from matchstats.sources.tables import GOALSCORERS_COLUMNS, RESULTS_COLUMNS

RESULTS = """\
1969-12-31,Brazil,Peru,1,0,FIFA World Cup qualification
1970-01-01,Brazil,Italy,4,1,FIFA World Cup
1974-06-18,Yugoslavia,Brazil,0,0,FIFA World Cup
1989-12-31,Italy,Spain,0,0,UEFA Euro
1990-01-01,Italy,Spain,1,0,UEFA Euro qualification
1990-06-09,Italy,Israel,2,0,FIFA World Cup
1990-06-12,Peru,Italy,1,0,Friendly
1990-06-14,Brazil,Italy,0,0,FIFA World Cup
1990-07-03,Italy,Australia,0,1,FIFA World Cup
1998-06-14,FR Yugoslavia,Italy,0,0,FIFA World Cup
2005-09-07,Spain,Serbia and Montenegro,1,1,UEFA Euro qualification
2010-06-18,Serbia,Spain,2,0,Friendly
2011-03-01,Spain,Serbia,3,1,Friendly
2012-09-01,Israel,Atlantis,2,3,FIFA World Cup qualification
2013-05-05,Fiji,Tonga,0,0,Friendly
2030-06-01,Brazil,Peru,NA,NA,FIFA World Cup"""

GOALS = """\
1969-12-31,Brazil,Peru,Brazil,10,FALSE
1970-01-01,Brazil,Italy,Italy,59,FALSE
1970-01-01,Brazil,Italy,Brazil,60,FALSE
1970-01-01,Brazil,Italy,Brazil,71,FALSE
1970-01-01,Brazil,Italy,Brazil,90,FALSE
1970-01-01,Brazil,Italy,Brazil,90,FALSE
1990-06-09,Italy,Israel,Italy,NA,FALSE
1990-06-09,Italy,Israel,Italy,80,TRUE
1990-07-03,Italy,Australia,Australia,67,FALSE
2011-03-01,Spain,Serbia,Spain,61,FALSE
2011-03-01,Spain,Serbia,Spain,70,FALSE
2011-03-01,Spain,Serbia,Serbia,75,FALSE
2011-03-01,Spain,Serbia,Spain,88,TRUE
2012-09-01,Israel,Atlantis,Israel,62,FALSE
2012-09-01,Israel,Atlantis,Israel,65,false
2012-09-01,Israel,Atlantis,Atlantis,70,FALSE
2012-09-01,Israel,Atlantis,Atlantis,85,FALSE
2012-09-01,Israel,Atlantis,Atlantis,118,FALSE
2015-01-01,Japan,Iran,Japan,77,FALSE"""

# Ordered entries: Israel is first listed under UEFA, later overridden by AFC.
ENTRIES = [
    (1, "Israel", "UEFA"), (2, "Brazil", "CONMEBOL"), (3, "Peru", "CONMEBOL"), (4, "Italy", "UEFA"),
    (5, "Spain", "UEFA"), (6, "Australia", "OFC"), (7, "Israel", "AFC"), (8, " Japan ", "AFC"),
    (9, "Iran", "AFC"), (10, "Fiji", "OFC"), (11, "Tonga", "OFC"),
]


def _d(s):
    return datetime.date.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def tables(spark):
    def frame(text, cols, extra):
        rows = [tuple(line.split(",")) + (None,) * extra for line in text.splitlines()]
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))

    results = frame(RESULTS, RESULTS_COLUMNS, 3)
    goals = frame(GOALS, ["date", "home_team", "away_team", "team", "minute", "own_goal"], 0)
    goals = goals.select(*[F.col(c) if c in goals.columns else F.lit(None).cast("string").alias(c)
                           for c in GOALSCORERS_COLUMNS])
    entries = spark.createDataFrame(ENTRIES, "seq bigint, team string, confederation string")
    return results, goals, entries


def test_head_to_head(tables):
    results, _, _ = tables
    rows = [tuple(r) for r in reports.head_to_head(results).collect()]
    assert rows == [("Spain", 3, 33.3, 33.3, 33.3), ("Italy", 1, 0.0, 100.0, 0.0)]


def test_late_goal_matches(tables):
    results, goals, _ = tables
    rows = [tuple(r) for r in reports.late_goal_matches(results, goals).collect()]
    assert rows == [
        (_d("2012-09-01"), "Israel", "Atlantis", "FIFA World Cup qualification", 4, 5),
        (_d("1970-01-01"), "Brazil", "Italy", "FIFA World Cup", 4, 5),
    ]


def test_confederation_top_scorers(tables):
    results, goals, entries = tables
    rows = [tuple(r) for r in reports.confederation_top_scorers(results, goals, entries).collect()]
    assert rows == [
        ("CONMEBOL", "Brazil", 4, 1970, 1970),
        ("UEFA", "Italy", 2, 1970, 1990),
        ("AFC", "Israel", 1, 2012, 2012),
        ("OFC", "Australia", 1, 1990, 1990),
    ]


def test_clean_sheet_streaks(tables):
    results, _, _ = tables
    rows = [tuple(r) for r in reports.clean_sheet_streaks(results).collect()]
    assert rows == [
        ("Italy", 3, _d("1990-01-01"), _d("1990-06-14"), "Australia"),
        ("Australia", 1, _d("1990-07-03"), _d("1990-07-03"), None),
        ("Brazil", 1, _d("1990-06-14"), _d("1990-06-14"), "Peru"),
        ("FR Yugoslavia", 1, _d("1998-06-14"), _d("1998-06-14"), None),
        ("Italy", 1, _d("1998-06-14"), _d("1998-06-14"), None),
    ]


def test_clean_sheet_leaders(tables):
    results, _, _ = tables
    rows = [tuple(r) for r in reports.clean_sheet_leaders(results).collect()]
    assert rows == [
        ("Italy", 2, _d("1990-01-01"), _d("1990-06-09"), "Peru"),
        ("Australia", 1, _d("1990-07-03"), _d("1990-07-03"), None),
        ("Brazil", 1, _d("1990-06-14"), _d("1990-06-14"), "Peru"),
        ("FR Yugoslavia", 1, _d("1998-06-14"), _d("1998-06-14"), None),
        ("Peru", 1, _d("1990-06-12"), _d("1990-06-12"), "Brazil"),
    ]


def test_stage_counts(tables):
    results, goals, _ = tables
    rows = [tuple(r) for r in reports.stage_counts(results, goals).collect()]
    assert rows == [
        ("results", 16), ("goalscorers", 19), ("world_cup_matches", 8), ("world_cup_goals", 11),
        ("world_cup_scoring_teams", 5), ("major_matches", 8), ("team_pool", 12), ("team_match_rows", 16),
    ]


def test_duplicate_key_doubles_rows_and_goals(spark, tables):
    results, goals, entries = tables
    doubled = results.unionByName(results.where(F.col("date") == "1970-01-01"))
    late = reports.late_goal_matches(doubled, goals).where(F.col("HomeTeam") == "Brazil").count()
    assert late == 2
    top = reports.confederation_top_scorers(doubled, goals, entries).where(F.col("Team") == "Brazil").first()
    assert top["WorldCupGoals"] == 8


def _matches(spark, rows):
    cols = ", ".join(f"{c} string" for c in RESULTS_COLUMNS)
    return spark.createDataFrame([r + (None,) * (9 - len(r)) for r in rows], cols)


def test_head_to_head_between_two_aliases_counts_once(spark):
    m = _matches(spark, [("2000-01-01", "Serbia", "FR Yugoslavia", "1", "0", "Friendly")])
    assert [tuple(r) for r in reports.head_to_head(m).collect()] == [("FR Yugoslavia", 1, 100.0, 0.0, 0.0)]


def test_head_to_head_strips_padded_names(spark):
    m = _matches(spark, [("2000-01-01", " Serbia ", " Spain\t", "1", "0", "Friendly")])
    assert [r["Team"] for r in reports.head_to_head(m).collect()] == ["Spain"]


def test_head_to_head_bad_score_fails_or_is_skipped(spark):
    m = _matches(spark, [("2000-01-01", "Serbia", "Spain", "NA", "NA", "Friendly"),
                         ("2001-01-01", "Serbia", "Spain", "2", "0", "Friendly")])
    with pytest.raises(Exception, match="malformed"):
        reports.head_to_head(m, on_bad_score="error").collect()
    assert [tuple(r) for r in reports.head_to_head(m).collect()] == [("Spain", 1, 100.0, 0.0, 0.0)]


def test_confederation_lookup_edges(spark):
    entries = spark.createDataFrame(ENTRIES, "seq bigint, team string, confederation string")
    m = _matches(spark, [("2000-01-01", None, "", "1", "0"), ("2000-01-02", " Brazil ", "brazil", "1", "0"),
                         ("2000-01-03", "Curaçao", "Japan", "1", "0")])
    got = {r["team"]: r["confederation"] for r in confederations.confederation_lookup(m, entries).collect()}
    assert got == {None: "UNKNOWN", "": "UNKNOWN", " Brazil ": "CONMEBOL", "brazil": "UNKNOWN",
                   "Curaçao": "UNKNOWN", "Japan": "AFC"}


def test_empty_input_keeps_schemas(spark, tables):
    results, goals, entries = tables
    empty_r, empty_g = results.limit(0), goals.limit(0)
    assert reports.head_to_head(empty_r).count() == 0
    assert reports.late_goal_matches(empty_r, empty_g).columns == [
        "Date", "HomeTeam", "AwayTeam", "Tournament", "LateGoals", "TotalGoals"]
    assert reports.clean_sheet_streaks(empty_r).count() == 0
    assert reports.confederation_top_scorers(empty_r, empty_g, entries).count() == 0


def test_comeback_wins_follow_the_score_minute_by_minute(spark):
    from matchstats.plans import goals as goal_plans

    # Made-up matches: a 2-1 comeback, a same-minute pair of goals, a match whose
    # goal rows do not add up, and a goal without a readable minute.
    results = _matches(spark, [
        ("2001-01-01", "A", "B", "2", "1", "Cup"),
        ("2001-01-02", "C", "D", "1", "2", "Cup"),
        ("2001-01-03", "E", "F", "2", "1", "Cup"),
        ("2001-01-04", "G", "H", "2", "1", "Cup"),
    ])
    rows = [
        ("2001-01-01", "A", "B", "B", "10"), ("2001-01-01", "A", "B", "A", "50"), ("2001-01-01", "A", "B", "A", "80"),
        ("2001-01-02", "C", "D", "C", "30"), ("2001-01-02", "C", "D", "D", "30"), ("2001-01-02", "C", "D", "D", "88"),
        ("2001-01-03", "E", "F", "F", "5"), ("2001-01-03", "E", "F", "E", "70"),
        ("2001-01-04", "G", "H", "H", "5"), ("2001-01-04", "G", "H", "G", "45+2"), ("2001-01-04", "G", "H", "G", "90"),
    ]
    goals = spark.createDataFrame(
        [r[:4] + ("x", r[4], "FALSE", "FALSE") for r in rows], ", ".join(f"{c} string" for c in GOALSCORERS_COLUMNS)
    )
    got = [(r["home_team"], r["winner"], r["max_deficit"], r["deficit_minute"])
           for r in goal_plans.comeback_wins(results, goals).collect()]
    assert got == [("A", "A", 1, 10)]
