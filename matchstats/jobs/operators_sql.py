"""Reference SQL (DuckDB) for the single-operator jobs of :mod:`matchstats.jobs.operators`."""

from __future__ import annotations

from matchstats.plans.reports import SERBIA
from matchstats.plans.sqltext import date_, in_list, int_, pct, strip

_ALIASES = in_list(SERBIA)
_MAJOR = "(contains(tournament, 'FIFA World Cup') OR contains(tournament, 'UEFA Euro'))"
_RESULTS = "date, home_team, away_team, home_score, away_score, tournament, city, country, neutral"
_GOALS = "date, home_team, away_team, team, scorer, minute, own_goal, penalty"

PROJECT_RENAME_SQL = """
SELECT date AS Date, home_team AS HomeTeam, away_team AS AwayTeam, home_score AS HomeScore,
       away_score AS AwayScore, tournament AS Tournament FROM results
"""

DERIVE_COLUMNS_SQL = f"""
SELECT {_RESULTS}, {date_('date')} AS match_date, CAST(year({date_('date')}) AS INTEGER) AS year,
       {int_('home_score')} AS home_goals, {int_('away_score')} AS away_goals,
       {int_('home_score')} + {int_('away_score')} AS total_goals,
       coalesce({int_('away_score')} = 0, false) AS home_clean, coalesce({int_('home_score')} = 0, false) AS away_clean
FROM results
"""

FILTER_PARTICIPANT_SQL = f"""
SELECT {_RESULTS} FROM results WHERE {strip('home_team')} IN ({_ALIASES}) OR {strip('away_team')} IN ({_ALIASES})
"""

FILTER_LATE_GOALS_SQL = f"SELECT {_GOALS} FROM goalscorers WHERE {int_('minute')} >= 60"

FILTER_OWN_GOALS_SQL = f"SELECT {_GOALS} FROM goalscorers WHERE own_goal = 'FALSE'"

FILTER_TOURNAMENT_SQL = f"SELECT {_RESULTS} FROM results WHERE {_MAJOR}"

FILTER_SINCE_YEAR_SQL = f"SELECT {_RESULTS} FROM results WHERE {date_('date')} >= DATE '1990-01-01'"

TEAM_PERSPECTIVE_SQL = f"""
SELECT date,
       CASE WHEN {strip('home_team')} IN ({_ALIASES}) THEN {strip('away_team')} ELSE {strip('home_team')} END AS opponent,
       {int_(f"CASE WHEN {strip('home_team')} IN ({_ALIASES}) THEN home_score ELSE away_score END")} AS goals_for,
       {int_(f"CASE WHEN {strip('home_team')} IN ({_ALIASES}) THEN away_score ELSE home_score END")} AS goals_against,
       tournament
FROM results WHERE {strip('home_team')} IN ({_ALIASES}) OR {strip('away_team')} IN ({_ALIASES})
"""

CLEAN_SHEET_FLAG_SQL = f"""
SELECT * FROM (
    SELECT {date_('date')} AS date, home_team AS team, away_team AS opponent,
           coalesce({int_('away_score')} = 0, false) AS clean FROM results
    UNION ALL
    SELECT {date_('date')}, away_team, home_team, coalesce({int_('home_score')} = 0, false) FROM results
) WHERE team IS NOT NULL AND date IS NOT NULL
"""

UNPIVOT_SIDES_SQL = f"""
SELECT {date_('date')} AS date, {strip('home_team')} AS team, {strip('away_team')} AS opponent,
       {int_('home_score')} AS gf, {int_('away_score')} AS ga, tournament FROM results
UNION ALL
SELECT {date_('date')}, {strip('away_team')}, {strip('home_team')}, {int_('away_score')}, {int_('home_score')},
       tournament FROM results
"""

FILTER_BY_FLAG_SQL = f"SELECT * FROM ({CLEAN_SHEET_FLAG_SQL}) WHERE NOT clean"

AGG_COUNT_HAVING_SQL = f"""
SELECT date, home_team, away_team, CAST(count(*) AS BIGINT) AS late_goals FROM goalscorers
WHERE own_goal = 'FALSE' AND {int_('minute')} >= 60 GROUP BY ALL HAVING count(*) >= 4
"""

JOIN_MATCH_DETAILS_SQL = """
SELECT g.date, g.home_team, g.away_team, CAST(g.goals AS BIGINT) AS goals, r.tournament, r.home_score, r.away_score
FROM (SELECT date, home_team, away_team, count(*) AS goals FROM goalscorers WHERE own_goal = 'FALSE' GROUP BY ALL) g
JOIN results r ON r.date = g.date AND r.home_team = g.home_team AND r.away_team = g.away_team
"""

JOIN_GOALS_TO_MATCHES_SQL = f"""
SELECT g.date, g.home_team, g.away_team, g.team FROM goalscorers g
JOIN (SELECT date, home_team, away_team FROM results
      WHERE contains(tournament, 'FIFA World Cup') AND {date_('date')} >= DATE '1970-01-01') m
  ON g.date = m.date AND g.home_team = m.home_team AND g.away_team = m.away_team
WHERE g.own_goal = 'FALSE'
"""

JOIN_ELIGIBLE_TEAMS_SQL = f"""
SELECT * FROM (
    SELECT {date_('date')} AS date, home_team AS team, away_team AS opponent,
           coalesce({int_('away_score')} = 0, false) AS clean FROM results WHERE {date_('date')} >= DATE '1990-01-01'
    UNION ALL
    SELECT {date_('date')}, away_team, home_team, coalesce({int_('home_score')} = 0, false)
    FROM results WHERE {date_('date')} >= DATE '1990-01-01'
) WHERE team IN (SELECT home_team FROM results WHERE {_MAJOR} UNION SELECT away_team FROM results WHERE {_MAJOR})
"""

JOIN_CONFEDERATION_SQL = f"""
WITH span AS (
    SELECT g.team, count(*) AS goals, min(year({date_('g.date')})) AS first_year, max(year({date_('g.date')})) AS last_year
    FROM goalscorers g
    JOIN (SELECT date, home_team, away_team FROM results
          WHERE contains(tournament, 'FIFA World Cup') AND {date_('date')} >= DATE '1970-01-01') m
      ON g.date = m.date AND g.home_team = m.home_team AND g.away_team = m.away_team
    WHERE g.own_goal = 'FALSE' GROUP BY g.team
), dim AS (
    SELECT {strip('team')} AS team, arg_max(confederation, seq) AS confederation
    FROM confederation_entries WHERE {strip('team')} <> '' GROUP BY 1
)
SELECT s.team, CAST(s.goals AS BIGINT) AS goals, CAST(s.first_year AS INTEGER) AS first_year,
       CAST(s.last_year AS INTEGER) AS last_year, d.confederation
FROM span s JOIN dim d ON {strip('s.team')} = d.team
"""

AGG_OUTCOME_COUNTS_SQL = f"""
WITH persp AS (
    SELECT CASE WHEN {strip('home_team')} IN ({_ALIASES}) THEN {strip('away_team')} ELSE {strip('home_team')} END AS opp,
           {strip(f"CASE WHEN {strip('home_team')} IN ({_ALIASES}) THEN home_score ELSE away_score END")} AS f,
           {strip(f"CASE WHEN {strip('home_team')} IN ({_ALIASES}) THEN away_score ELSE home_score END")} AS g
    FROM results WHERE {strip('home_team')} IN ({_ALIASES}) OR {strip('away_team')} IN ({_ALIASES})
), ok AS (
    SELECT opp, CAST(f AS INTEGER) AS f, CAST(g AS INTEGER) AS g FROM persp
    WHERE regexp_matches(f, '^[+-]?[0-9]+$') AND regexp_matches(g, '^[+-]?[0-9]+$')
      AND TRY_CAST(f AS INTEGER) IS NOT NULL AND TRY_CAST(g AS INTEGER) IS NOT NULL
)
SELECT opp AS opponent, CAST(count(*) AS BIGINT) AS matches, CAST(count(*) FILTER (WHERE f > g) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE f = g) AS BIGINT) AS draws, CAST(count(*) FILTER (WHERE f < g) AS BIGINT) AS losses
FROM ok GROUP BY opp
"""

_MAJOR_TIMELINE = f"""
    SELECT * FROM ({CLEAN_SHEET_FLAG_SQL.replace('FROM results', f"FROM results WHERE {_MAJOR} AND {date_('date')} >= DATE '1990-01-01'")})
"""

AGG_RUN_SUMMARY_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY date, opponent, clean) AS rn FROM ({_MAJOR_TIMELINE})),
l AS (SELECT *, lead(opponent) OVER (PARTITION BY team ORDER BY rn) AS nxt FROM n),
i AS (SELECT *, rn - row_number() OVER (PARTITION BY team ORDER BY rn) AS isl FROM l WHERE clean)
SELECT team, CAST(min(rn) AS BIGINT) AS start_seq, CAST(count(*) AS BIGINT) AS length, min(date) AS start_date,
       max(date) AS end_date, arg_max_null(nxt, rn) AS broken_by
FROM i GROUP BY team, isl
"""

WINDOW_RUNNING_BREAKS_SQL = f"""
SELECT team, CAST(rn AS BIGINT) AS seq, date, opponent, clean,
       CAST(coalesce(sum(CASE WHEN clean THEN 0 ELSE 1 END) OVER (PARTITION BY team ORDER BY rn
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS breaks_before
FROM (SELECT *, row_number() OVER (PARTITION BY team ORDER BY date, opponent, clean) AS rn FROM ({_MAJOR_TIMELINE}))
"""

SORT_ROWS_SQL = f"""
SELECT {_RESULTS}, {date_('date')} AS match_date FROM results
ORDER BY match_date NULLS LAST, home_team NULLS FIRST, away_team NULLS FIRST, tournament NULLS FIRST,
         home_score NULLS FIRST, away_score NULLS FIRST, date NULLS FIRST, city NULLS FIRST, country NULLS FIRST,
         neutral NULLS FIRST
"""

UNION_ALL_SQL = """
SELECT date, home_team AS team, away_team AS opponent FROM results
UNION ALL SELECT date, away_team, home_team FROM results
"""

CAST_INT_LENIENT_SQL = f"SELECT minute AS minute_text, {int_('minute')} AS minute FROM goalscorers"

EXTRACT_YEAR_SQL = f"SELECT date AS date_text, CAST(year({date_('date')}) AS INTEGER) AS year FROM results"

TOTAL_GOALS_SQL = f"""
SELECT date, home_team, away_team, {int_('home_score')} + {int_('away_score')} AS total_goals FROM results
"""

PERCENTAGE_SQL = f"""
WITH s AS (
    SELECT {strip('home_team')} AS team, {int_('home_score')} AS f, {int_('away_score')} AS g, {date_('date')} AS d
    FROM results
    UNION ALL SELECT {strip('away_team')}, {int_('away_score')}, {int_('home_score')}, {date_('date')} FROM results
), c AS (
    SELECT team, count(*) AS n, count(*) FILTER (WHERE f > g) AS w, count(*) FILTER (WHERE f = g) AS dr,
           count(*) FILTER (WHERE f < g) AS l
    FROM s WHERE d IS NOT NULL AND f IS NOT NULL AND g IS NOT NULL GROUP BY team
)
SELECT team, CAST(n AS BIGINT) AS matches, {pct('w', 'n')} AS win_pct, {pct('dr', 'n')} AS draw_pct,
       {pct('l', 'n')} AS loss_pct FROM c
"""

SQL_OVER_VIEW_SQL = f"""
SELECT team, CAST(count(*) AS BIGINT) AS matches, CAST(count(*) FILTER (WHERE clean) AS BIGINT) AS clean_sheets
FROM ({CLEAN_SHEET_FLAG_SQL}) GROUP BY team
"""
