"""The four match reports and the tables they are built from.

* :func:`head_to_head` - a team's most frequent opponents with win, draw and
  loss percentages;
* :func:`late_goal_matches` - matches with many goals from minute 60 on;
* :func:`confederation_top_scorers` - each confederation's top World Cup
  scoring team since 1970;
* :func:`clean_sheet_streaks` / :func:`clean_sheet_leaders` - the longest runs
  without conceding since 1990.

Each report is a lazy function of DataFrames; only sinks run Spark jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchstats.functions import format_report_line, int_lenient, parse_date, percentage, strip
from matchstats.functions.parse import is_strict_int
from matchstats.operators import dimensions as dims
from matchstats.operators.matches import (
    EURO,
    WORLD_CUP,
    filter_participant,
    join_on_match_key,
    late_goals,
    real_goals,
    since,
    team_perspective,
    tournament_matches,
)
from matchstats.operators.sequences import longest_run_per_key, runs
from matchstats.sources.tables import MATCH_KEY

# The names one national team has played under: the current one and its
# predecessors from 1992 on. "Yugoslavia" is deliberately not among them.
SERBIA = ("Serbia", "Serbia and Montenegro", "FR Yugoslavia")

# Tournament fragments whose matches decide the clean-sheet reports.
MAJOR_TOURNAMENTS = (WORLD_CUP, EURO)

H2H_COLUMNS = ["Team", "MatchesPlayed", "WinPercentage", "DrawPercentage", "LossPercentage"]
STREAK_COLUMNS = ["Team", "CleanSheetStreak", "StartDate", "EndDate", "StreakBrokenBy"]


# --------------------------------------------------------------------------- head to head


def head_to_head_counts(matches: DataFrame, aliases: Sequence[str] = SERBIA) -> DataFrame:
    """Per opponent of the team: ``matches, wins, draws, losses`` over matches
    with two well-formed integer scores, and ``skipped``, the matches left out
    because a score is not an integer. One pass, partial aggregation first."""
    mine = team_perspective(filter_participant(matches, aliases), aliases)
    valid = is_strict_int("goals_for_text") & is_strict_int("goals_against_text")
    gf = strip("goals_for_text").try_cast("int")
    ga = strip("goals_against_text").try_cast("int")
    return mine.groupBy("opponent").agg(
        F.count_if(valid).alias("matches"),
        F.count_if(valid & (gf > ga)).alias("wins"),
        F.count_if(valid & (gf == ga)).alias("draws"),
        F.count_if(valid & (gf < ga)).alias("losses"),
        F.count_if(~valid).alias("skipped"),
    )


def head_to_head(
    matches: DataFrame,
    aliases: Sequence[str] = SERBIA,
    k: int = 15,
    on_bad_score: str = "skip",
) -> DataFrame:
    """The team's ``k`` most frequent opponents with matches played and win,
    draw and loss percentages, each rounded half up to one decimal on its own.

    ``matches`` needs text columns ``home_team, away_team, home_score,
    away_score``. With ``on_bad_score="error"`` a selected match whose score is
    not an integer fails the query; with ``"skip"`` that match is left out.
    Ordered by matches played (descending), then opponent name.
    """
    if on_bad_score not in ("skip", "error"):
        raise ValueError("on_bad_score must be 'skip' or 'error'")
    return head_to_head_from_counts(head_to_head_counts(matches, aliases), k, on_bad_score)


def head_to_head_from_counts(counts: DataFrame, k: int = 15, on_bad_score: str = "skip") -> DataFrame:
    """The head-to-head report from :func:`head_to_head_counts`."""
    if on_bad_score == "error":
        counts = counts.withColumn(
            "matches",
            F.when(F.col("skipped") == 0, F.col("matches")).otherwise(
                F.raise_error(F.concat(F.lit("malformed score in a match against "), F.col("opponent")))
            ),
        )
    return (
        counts.where(F.col("matches") > 0)
        .select(
            F.col("opponent").alias("Team"),
            F.col("matches").alias("MatchesPlayed"),
            percentage("wins", "matches").alias("WinPercentage"),
            percentage("draws", "matches").alias("DrawPercentage"),
            percentage("losses", "matches").alias("LossPercentage"),
        )
        .orderBy(F.desc("MatchesPlayed"), F.asc("Team"))
        .limit(k)
    )


def report_lines(h2h: DataFrame) -> DataFrame:
    """``(rank, line)``: each head-to-head row as one comma-separated text line,
    ranked in report order. The report has at most ``k`` rows, so numbering it
    with a global window is a single small task."""
    from pyspark.sql import Window

    order = Window.orderBy(F.desc("MatchesPlayed"), F.asc("Team"))
    return h2h.select(
        F.row_number().over(order).alias("rank"),
        format_report_line("Team", "MatchesPlayed", "WinPercentage", "DrawPercentage", "LossPercentage").alias(
            "line"
        ),
    )


# --------------------------------------------------------------------------- late goals


def late_goal_matches(
    results: DataFrame, goals: DataFrame, from_minute: int = 60, min_goals: int = 4
) -> DataFrame:
    """Every match with at least ``min_goals`` real goals (own goals excluded)
    from ``from_minute`` on, with its tournament and final total score.

    Goals are counted per raw match key before the join, so only the few
    qualifying keys meet the results table. A key present in several results
    rows yields one output row per results row.
    """
    per_match = (
        late_goals(real_goals(goals), from_minute)
        .groupBy(*MATCH_KEY)
        .agg(F.count(F.lit(1)).alias("LateGoals"))
        .where(F.col("LateGoals") >= min_goals)
    )
    joined = join_on_match_key(per_match, results.select(*MATCH_KEY, "tournament", "home_score", "away_score"))
    return joined.select(
        parse_date("date").alias("Date"),
        F.col("home_team").alias("HomeTeam"),
        F.col("away_team").alias("AwayTeam"),
        F.col("tournament").alias("Tournament"),
        F.col("LateGoals"),
        (int_lenient("home_score") + int_lenient("away_score")).alias("TotalGoals"),
    ).orderBy(
        F.desc("LateGoals"), F.desc("Date"), F.asc("HomeTeam"), F.asc("AwayTeam"), F.asc("Tournament"),
        F.asc("TotalGoals"),
    )


# --------------------------------------------------------------------------- world cup goals


def world_cup_matches(results: DataFrame, since_year: int = 1970, tournament: str = WORLD_CUP) -> DataFrame:
    """Results rows of the tournament (substring, so qualifiers count) dated in
    or after ``since_year``; only the match key is kept."""
    return results.where(tournament_matches("tournament", [tournament]) & since("date", since_year)).select(
        *MATCH_KEY
    )


def world_cup_goals(results: DataFrame, goals: DataFrame, since_year: int = 1970) -> DataFrame:
    """Real goals of those matches, one row per (goal, results row) pair."""
    return join_on_match_key(real_goals(goals).select(*MATCH_KEY, "team"), world_cup_matches(results, since_year))


def team_goal_span(results: DataFrame, goals: DataFrame, since_year: int = 1970) -> DataFrame:
    """Per raw scoring team: World Cup ``goals`` since ``since_year`` and the
    first and last year in which it scored one."""
    year = F.year(parse_date("date"))
    return world_cup_goals(results, goals, since_year).groupBy("team").agg(
        F.count(F.lit(1)).alias("goals"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
    )


def confederation_top_scorers(
    results: DataFrame, goals: DataFrame, entries: DataFrame, since_year: int = 1970
) -> DataFrame:
    """The team of each confederation with the most World Cup goals since
    ``since_year``, with its first and last scoring year. Teams without a
    confederation entry drop; ties go to the smaller team name.

    The confederation lookup runs after the per-team aggregation, so the
    dimension meets one row per team instead of one per goal.
    """
    spans = team_goal_span(results, goals, since_year)
    dim = dims.resolve_confederations(entries)
    labelled = dims.lookup_confederation(spans, "team", dim, default=None)
    # Smallest (-goals, team) = most goals, then the smaller name on a tie.
    best = labelled.groupBy("confederation").agg(
        F.min(F.struct((-F.col("goals")).alias("neg_goals"), "team", "goals", "first_year", "last_year")).alias(
            "best"
        )
    )
    return best.select(
        F.col("confederation").alias("Confederation"),
        F.col("best.team").alias("Team"),
        F.col("best.goals").alias("WorldCupGoals"),
        F.col("best.first_year").alias("FirstAppearanceYear"),
        F.col("best.last_year").alias("LastAppearanceYear"),
    ).orderBy(F.desc("WorldCupGoals"), F.asc("Confederation"))


# --------------------------------------------------------------------------- clean sheets


def major_matches(results: DataFrame, since_year: int = 1990) -> DataFrame:
    """World Cup or Euro results rows (substring match) dated in or after ``since_year``."""
    return results.where(tournament_matches("tournament", MAJOR_TOURNAMENTS) & since("date", since_year))


def eligible_team_pool(results: DataFrame, tournaments: Sequence[str] = MAJOR_TOURNAMENTS) -> DataFrame:
    """Distinct non-null raw names: home sides of the given tournaments' matches
    (any year) together with away sides of all matches.

    This is the team list the clean-sheet job was first built with, kept as an
    audit table. Its away half is not filtered by tournament, so it admits
    every team that ever played away; the clean-sheet reports do not depend
    on it."""
    home = F.when(tournament_matches("tournament", tournaments), F.col("home_team"))
    sides = results.select(F.explode(F.array(home, F.col("away_team"))).alias("team"))
    return sides.where(F.col("team").isNotNull()).distinct()


def clean_sheet_timeline(results: DataFrame) -> DataFrame:
    """Two rows per match, one per raw side: ``date, team, opponent, clean``;
    clean when the opponent's score reads as 0 (a missing score is not clean).
    Values are parsed once in a projection, then unpivoted."""
    parsed = results.select(
        parse_date("date").alias("date"),
        "home_team",
        "away_team",
        int_lenient("away_score").eqNullSafe(0).alias("_home_clean"),
        int_lenient("home_score").eqNullSafe(0).alias("_away_clean"),
    )
    home = F.struct(
        F.col("home_team").alias("team"), F.col("away_team").alias("opponent"), F.col("_home_clean").alias("clean")
    )
    away = F.struct(
        F.col("away_team").alias("team"), F.col("home_team").alias("opponent"), F.col("_away_clean").alias("clean")
    )
    return parsed.select("date", F.inline(F.array(home, away))).where(
        F.col("team").isNotNull() & F.col("date").isNotNull()
    )


def _clean_runs(timeline: DataFrame) -> DataFrame:
    return runs(timeline, "team", "date", ["opponent", "clean"], succeeds=F.col("clean"))


def _streak_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("team").alias("Team"),
        F.col("length").alias("CleanSheetStreak"),
        F.col("start_date").alias("StartDate"),
        F.col("end_date").alias("EndDate"),
        F.col("broken_by").alias("StreakBrokenBy"),
    )


def clean_sheet_streaks(
    results: DataFrame, tournaments: Sequence[str] = MAJOR_TOURNAMENTS, since_year: int = 1990, k: int = 15
) -> DataFrame:
    """The ``k`` longest runs of consecutive matches without conceding, counting
    only matches of the given tournaments (substring) since ``since_year``.

    Other matches neither extend nor break a run, and a team may appear with
    several runs. Ordered by length (descending), team, then earlier run.
    """
    matches = results.where(tournament_matches("tournament", tournaments) & since("date", since_year))
    all_runs = _clean_runs(clean_sheet_timeline(matches))
    top = all_runs.orderBy(F.desc("length"), F.asc("team"), F.asc("start_seq")).limit(k)
    return _streak_columns(top)


def clean_sheet_leaders(
    results: DataFrame, tournaments: Sequence[str] = MAJOR_TOURNAMENTS, since_year: int = 1990, k: int = 15
) -> DataFrame:
    """The ``k`` teams with the longest run without conceding over all their
    matches since ``since_year``, one best (earliest if tied) run per team.

    Only teams that played at least one match of the given tournaments, in
    any year and on either side, are eligible.
    """
    involved = results.where(tournament_matches("tournament", tournaments))
    eligible = involved.select(F.inline(F.array(F.struct(F.col("home_team").alias("team")),
                                                F.struct(F.col("away_team").alias("team"))))).distinct()
    timeline = clean_sheet_timeline(results.where(since("date", since_year))).join(eligible, "team", "left_semi")
    best = longest_run_per_key(_clean_runs(timeline), "team")
    top = best.orderBy(F.desc("length"), F.asc("team")).limit(k)
    return _streak_columns(top)


# --------------------------------------------------------------------------- audit


def stage_counts(results: DataFrame, goals: DataFrame, wc_since: int = 1970, major_since: int = 1990) -> DataFrame:
    """Row counts at the eight fixed stages of the reports, as ``(stage, row_count)``.

    The four stages that only filter the results table are conditional counts
    of one pass over it; the goal stages share one join; the team pool is one
    distinct. Each part is a global aggregate (partial counts per task, one
    tiny final merge), and the one-row parts are appended into one table.
    """
    wc = tournament_matches("tournament", [WORLD_CUP]) & since("date", wc_since)
    major = tournament_matches("tournament", MAJOR_TOURNAMENTS) & since("date", major_since)
    per_results = results.agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(wc).alias("world_cup_matches"),
        F.count_if(major).alias("major_matches"),
        (F.count_if(major & F.col("home_team").isNotNull()) + F.count_if(major & F.col("away_team").isNotNull()))
        .alias("team_match_rows"),
    )
    per_team = world_cup_goals(results, goals, wc_since).groupBy("team").agg(F.count(F.lit(1)).alias("n"))
    per_goals = per_team.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("world_cup_goals"),
        F.count(F.lit(1)).alias("world_cup_scoring_teams"),
    )
    goal_rows = goals.agg(F.count(F.lit(1)).alias("goalscorers"))
    pool = eligible_team_pool(results).agg(F.count(F.lit(1)).alias("team_pool"))
    stage_order = [
        "results", "goalscorers", "world_cup_matches", "world_cup_goals", "world_cup_scoring_teams",
        "major_matches", "team_pool", "team_match_rows",
    ]

    def rows(agg: DataFrame) -> DataFrame:
        # One aggregate row turned into one row per stage it holds, so each
        # source is scanned once however many stages it answers.
        return agg.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(stage_order.index(c)).alias("_pos"),
                            F.lit(c).alias("stage"),
                            F.col(c).cast("long").alias("row_count"),
                        )
                        for c in agg.columns
                    ]
                )
            )
        )

    out = rows(per_results).unionByName(rows(goal_rows)).unionByName(rows(per_goals)).unionByName(rows(pool))
    return out.orderBy("_pos").select("stage", "row_count")


def tournament_match_filter(
    results: DataFrame, patterns: Sequence[str] = (WORLD_CUP,), exact: bool = True, since_year: int = 1970
) -> DataFrame:
    """Results rows of the named tournaments (exact name or substring) dated in
    or after ``since_year``, unchanged."""
    return results.where(tournament_matches("tournament", patterns, exact) & since("date", since_year))

