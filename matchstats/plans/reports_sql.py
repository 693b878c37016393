"""Reference SQL (DuckDB) for the report queries of :mod:`matchstats.plans.reports`.

Each constant computes the same rows as the Spark job of the same name, over
views named after the tables. The run queries take another route than the
Spark plan: islands from row-number differences and the breaker from ``lead``.
"""

from __future__ import annotations

from matchstats.plans.reports import SERBIA
from matchstats.plans.sqltext import date_, in_list, int_, pct, strip

_ALIASES = in_list(SERBIA)
_STRICT = "'^[+-]?[0-9]+$'"


def _h2h_from(matches: str) -> str:
    return f"""
WITH sel AS (
    SELECT {strip('home_team')} AS h, {strip('away_team')} AS a,
           {strip('home_score')} AS hs, {strip('away_score')} AS aws
    FROM {matches}
    WHERE {strip('home_team')} IN ({_ALIASES}) OR {strip('away_team')} IN ({_ALIASES})
), persp AS (
    SELECT CASE WHEN h IN ({_ALIASES}) THEN a ELSE h END AS opp,
           CASE WHEN h IN ({_ALIASES}) THEN hs ELSE aws END AS f,
           CASE WHEN h IN ({_ALIASES}) THEN aws ELSE hs END AS g
    FROM sel
), played AS (
    SELECT opp, CAST(f AS INTEGER) AS f, CAST(g AS INTEGER) AS g
    FROM persp
    WHERE regexp_matches(f, {_STRICT}) AND regexp_matches(g, {_STRICT})
      AND TRY_CAST(f AS INTEGER) IS NOT NULL AND TRY_CAST(g AS INTEGER) IS NOT NULL
), agg AS (
    SELECT opp, count(*) AS n, count(*) FILTER (WHERE f > g) AS w,
           count(*) FILTER (WHERE f = g) AS d, count(*) FILTER (WHERE f < g) AS l
    FROM played GROUP BY opp
)
SELECT opp AS Team, CAST(n AS BIGINT) AS MatchesPlayed,
       {pct('w', 'n')} AS WinPercentage, {pct('d', 'n')} AS DrawPercentage, {pct('l', 'n')} AS LossPercentage
FROM agg ORDER BY n DESC, opp LIMIT 15
"""


def _split(value: str) -> str:
    raw = f"regexp_replace({value}, ',+$', '')"
    return f"CASE WHEN {raw} = '' THEN []::VARCHAR[] ELSE list_transform(string_split({raw}, ','), lambda x: {strip('x')}) END"


PARSED_LINES_SQL = f"""
SELECT file_name, line_no, f[1] AS date, f[2] AS home_team, f[3] AS away_team,
       f[4] AS home_score, f[5] AS away_score, f[6] AS tournament
FROM (SELECT file_name, line_no, value, {_split('value')} AS f FROM match_lines)
WHERE NOT starts_with(value, 'date,') AND len(f) >= 6
"""

HEAD_TO_HEAD_SQL = _h2h_from("results")

HEAD_TO_HEAD_FROM_LINES_SQL = _h2h_from(f"({PARSED_LINES_SQL})")

REPORT_LINES_RENDER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY MatchesPlayed DESC, Team) AS INTEGER) AS rank,
       Team || ',' || CAST(MatchesPlayed AS VARCHAR) || ',' || printf('%.1f', WinPercentage) || ','
       || printf('%.1f', DrawPercentage) || ',' || printf('%.1f', LossPercentage) AS line
FROM ({HEAD_TO_HEAD_SQL})
"""

LATE_GOAL_MATCHES_SQL = f"""
WITH lg AS (
    SELECT date, home_team, away_team, count(*) AS c
    FROM goalscorers
    WHERE own_goal = 'FALSE' AND {int_('minute')} >= 60
    GROUP BY date, home_team, away_team
    HAVING count(*) >= 4
)
SELECT {date_('r.date')} AS Date, r.home_team AS HomeTeam, r.away_team AS AwayTeam, r.tournament AS Tournament,
       CAST(lg.c AS BIGINT) AS LateGoals, {int_('r.home_score')} + {int_('r.away_score')} AS TotalGoals
FROM lg JOIN results r ON r.date = lg.date AND r.home_team = lg.home_team AND r.away_team = lg.away_team
ORDER BY LateGoals DESC, Date DESC NULLS LAST, HomeTeam NULLS FIRST, AwayTeam NULLS FIRST,
         Tournament NULLS FIRST, TotalGoals NULLS FIRST
"""

_WC_GOALS = f"""
    SELECT g.team, year({date_('g.date')}) AS y
    FROM goalscorers g
    JOIN (SELECT date, home_team, away_team FROM results
          WHERE contains(tournament, 'FIFA World Cup') AND year({date_('date')}) >= 1970) m
      ON g.date = m.date AND g.home_team = m.home_team AND g.away_team = m.away_team
    WHERE g.own_goal = 'FALSE'
"""

TEAM_GOAL_SPAN_SQL = f"""
SELECT team, CAST(count(*) AS BIGINT) AS goals, CAST(min(y) AS INTEGER) AS first_year,
       CAST(max(y) AS INTEGER) AS last_year
FROM ({_WC_GOALS}) GROUP BY team
"""

CONFEDERATION_DIMENSION_SQL = f"""
SELECT {strip('team')} AS team, arg_max(confederation, seq) AS confederation
FROM confederation_entries WHERE {strip('team')} <> '' GROUP BY 1
"""

CONFEDERATION_TOP_SCORERS_SQL = f"""
WITH span AS ({TEAM_GOAL_SPAN_SQL}),
dim AS ({CONFEDERATION_DIMENSION_SQL}),
ranked AS (
    SELECT d.confederation, s.*,
           row_number() OVER (PARTITION BY d.confederation ORDER BY s.goals DESC, s.team) AS k
    FROM span s JOIN dim d ON {strip('s.team')} = d.team
)
SELECT confederation AS Confederation, team AS Team, goals AS WorldCupGoals,
       first_year AS FirstAppearanceYear, last_year AS LastAppearanceYear
FROM ranked WHERE k = 1 ORDER BY WorldCupGoals DESC, Confederation
"""

_MAJOR = "(contains(tournament, 'FIFA World Cup') OR contains(tournament, 'UEFA Euro'))"


def _runs(timeline: str) -> str:
    """Islands of clean rows per team from a ``(team, d, opp, clean)`` timeline."""
    return f"""
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY team ORDER BY d, opp, clean) AS rn FROM ({timeline})
    ), looked AS (
        SELECT *, lead(opp) OVER (PARTITION BY team ORDER BY rn) AS next_opp FROM numbered
    ), islands AS (
        SELECT *, rn - row_number() OVER (PARTITION BY team ORDER BY rn) AS island FROM looked WHERE clean
    ), runs AS (
        SELECT team, island, count(*) AS len, min(d) AS s, max(d) AS e, min(rn) AS start_rn,
               arg_max_null(next_opp, rn) AS broken
        FROM islands GROUP BY team, island
    )"""


def _timeline(matches: str) -> str:
    return f"""
        SELECT {date_('date')} AS d, home_team AS team, away_team AS opp,
               coalesce({int_('away_score')} = 0, false) AS clean FROM {matches}
        UNION ALL
        SELECT {date_('date')}, away_team, home_team, coalesce({int_('home_score')} = 0, false) FROM {matches}
    """


CLEAN_SHEET_STREAKS_SQL = f"""
WITH major AS (SELECT * FROM results WHERE {_MAJOR} AND {date_('date')} >= DATE '1990-01-01'),
{_runs(_timeline('major'))}
SELECT team AS Team, CAST(len AS BIGINT) AS CleanSheetStreak, s AS StartDate, e AS EndDate,
       broken AS StreakBrokenBy
FROM runs ORDER BY len DESC, team, start_rn LIMIT 15
"""

CLEAN_SHEET_LEADERS_SQL = f"""
WITH eligible AS (
    SELECT home_team AS team FROM results WHERE {_MAJOR}
    UNION SELECT away_team FROM results WHERE {_MAJOR}
), recent AS (SELECT * FROM results WHERE {date_('date')} >= DATE '1990-01-01'),
timeline AS (SELECT * FROM ({_timeline('recent')}) WHERE team IN (SELECT team FROM eligible)),
{_runs('SELECT * FROM timeline')},
best AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY len DESC, start_rn) AS k FROM runs)
SELECT team AS Team, CAST(len AS BIGINT) AS CleanSheetStreak, s AS StartDate, e AS EndDate,
       broken AS StreakBrokenBy
FROM best WHERE k = 1 ORDER BY len DESC, team LIMIT 15
"""

ELIGIBLE_TEAM_POOL_SQL = f"""
SELECT home_team AS team FROM results WHERE {_MAJOR} AND home_team IS NOT NULL
UNION
SELECT away_team FROM results WHERE away_team IS NOT NULL
"""

STAGE_COUNTS_SQL = f"""
WITH wc AS (
    SELECT * FROM results WHERE contains(tournament, 'FIFA World Cup') AND year({date_('date')}) >= 1970
), wcg AS (
    SELECT g.team FROM goalscorers g JOIN wc
      ON g.date = wc.date AND g.home_team = wc.home_team AND g.away_team = wc.away_team
    WHERE g.own_goal = 'FALSE'
), major AS (
    SELECT * FROM results WHERE {_MAJOR} AND {date_('date')} >= DATE '1990-01-01'
)
SELECT stage, CAST(row_count AS BIGINT) AS row_count FROM (
    SELECT 1 AS pos, 'results' AS stage, (SELECT count(*) FROM results) AS row_count
    UNION ALL SELECT 2, 'goalscorers', (SELECT count(*) FROM goalscorers)
    UNION ALL SELECT 3, 'world_cup_matches', (SELECT count(*) FROM wc)
    UNION ALL SELECT 4, 'world_cup_goals', (SELECT count(*) FROM wcg)
    UNION ALL SELECT 5, 'world_cup_scoring_teams', (SELECT count(DISTINCT team) FROM wcg)
    UNION ALL SELECT 6, 'major_matches', (SELECT count(*) FROM major)
    UNION ALL SELECT 7, 'team_pool', (SELECT count(*) FROM ({ELIGIBLE_TEAM_POOL_SQL}))
    UNION ALL SELECT 8, 'team_match_rows',
        (SELECT count(home_team) + count(away_team) FROM major)
) ORDER BY pos
"""

TOURNAMENT_MATCH_FILTER_SQL = f"""
SELECT * FROM results WHERE tournament IN ('FIFA World Cup') AND {date_('date')} >= DATE '1970-01-01'
"""

LATE_GOAL_MATCHES_STREAM_SQL = LATE_GOAL_MATCHES_SQL

WORLD_CUP_GOALS_STREAM_SQL = TEAM_GOAL_SPAN_SQL

LIVE_MATCH_GOALS_STREAM_SQL = """
SELECT date, home_team, away_team,
       CAST(count(*) FILTER (WHERE team = home_team) AS BIGINT) AS home_goals,
       CAST(count(*) FILTER (WHERE team <> home_team AND team = away_team) AS BIGINT) AS away_goals,
       CAST(count(*) FILTER (WHERE NOT (team = home_team) AND NOT (team = away_team)) AS BIGINT) AS other_goals
FROM goalscorers GROUP BY date, home_team, away_team
"""

MATCH_REPORTS_RUN_SQL = f"""
SELECT 'head_to_head' AS report, CAST(count(*) AS BIGINT) AS row_count FROM ({HEAD_TO_HEAD_SQL})
UNION ALL SELECT 'late_goal_matches', count(*) FROM ({LATE_GOAL_MATCHES_SQL})
UNION ALL SELECT 'confederation_top_scorers', count(*) FROM ({CONFEDERATION_TOP_SCORERS_SQL})
UNION ALL SELECT 'clean_sheet_streaks', count(*) FROM ({CLEAN_SHEET_STREAKS_SQL})
"""
