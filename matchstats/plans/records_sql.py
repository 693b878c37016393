"""Reference SQL (DuckDB) for the team-history queries of :mod:`matchstats.plans.records`.

Runs are found here with plain per-team windows (row-number differences and
``lead``), unlike the two-level Spark plan.
"""

from __future__ import annotations

from matchstats.plans.sqltext import date_, int_, pct, strip

_SIDES = f"""
    SELECT {date_('date')} AS d, {strip('home_team')} AS team, {strip('away_team')} AS opp,
           {int_('home_score')} AS gf, {int_('away_score')} AS ga, tournament FROM results
    UNION ALL
    SELECT {date_('date')}, {strip('away_team')}, {strip('home_team')},
           {int_('away_score')}, {int_('home_score')}, tournament FROM results
"""

_ORDER = "d, opp NULLS FIRST, gf NULLS FIRST, ga NULLS FIRST"

TEAM_MATCH_TIMELINE_SQL = f"""
SELECT team, CAST(row_number() OVER (PARTITION BY team ORDER BY {_ORDER}, tournament NULLS FIRST) AS BIGINT) AS seq,
       d AS date, opp AS opponent, gf, ga, coalesce(ga = 0, false) AS clean, tournament
FROM ({_SIDES}) WHERE d IS NOT NULL
"""

TEAM_MATCH_OUTCOMES_SQL = f"""
SELECT d AS date, team, opp AS opponent, gf, ga,
       CAST(sign(gf - ga) AS INTEGER) AS outcome, CAST(gf > ga AS INTEGER) AS win,
       CAST(gf = ga AS INTEGER) AS draw, CAST(gf < ga AS INTEGER) AS loss
FROM ({_SIDES}) WHERE d IS NOT NULL AND gf IS NOT NULL AND ga IS NOT NULL
"""

_RECORD = """CAST(count(*) AS BIGINT) AS matches, CAST(count(*) FILTER (WHERE gf > ga) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE gf = ga) AS BIGINT) AS draws,
       CAST(count(*) FILTER (WHERE gf < ga) AS BIGINT) AS losses"""

HEAD_TO_HEAD_ALL_PAIRS_SQL = f"""
SELECT team, opponent, matches, wins, draws, losses,
       {pct('wins', 'matches')} AS win_pct, {pct('draws', 'matches')} AS draw_pct, {pct('losses', 'matches')} AS loss_pct
FROM (SELECT team, opp AS opponent, {_RECORD} FROM ({_SIDES})
      WHERE gf IS NOT NULL AND ga IS NOT NULL GROUP BY team, opp)
"""

TEAM_RECORDS_SQL = f"""
SELECT team, {_RECORD}, CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
FROM ({_SIDES}) WHERE d IS NOT NULL AND gf IS NOT NULL AND ga IS NOT NULL GROUP BY team
"""

TEAM_RECORDS_BY_YEAR_SQL = f"""
SELECT team, CAST(year(d) AS INTEGER) AS year, {_RECORD},
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
FROM ({_SIDES}) WHERE d IS NOT NULL AND gf IS NOT NULL AND ga IS NOT NULL GROUP BY team, year(d)
"""

POINTS_TABLE_SQL = f"""
WITH t AS (
    SELECT {strip('tournament')} AS tournament, CAST(year(d) AS INTEGER) AS year, team,
           CAST(count(*) AS BIGINT) AS played,
           CAST(sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS BIGINT) AS points,
           CAST(sum(gf - ga) AS BIGINT) AS goal_diff, CAST(sum(gf) AS BIGINT) AS goals_for
    FROM ({_SIDES}) WHERE d IS NOT NULL AND gf IS NOT NULL AND ga IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, CAST(row_number() OVER (PARTITION BY tournament, year
                                  ORDER BY points DESC, goal_diff DESC, goals_for DESC, team) AS INTEGER) AS position
FROM t
"""

HOME_ADVANTAGE_SQL = f"""
WITH m AS (
    SELECT {strip('tournament')} AS tournament, {int_('home_score')} AS h, {int_('away_score')} AS a
    FROM results WHERE neutral = 'FALSE'
), p AS (SELECT * FROM m WHERE h IS NOT NULL AND a IS NOT NULL),
g AS (
    SELECT tournament, count(*) AS n, count(*) FILTER (WHERE h > a) AS hw,
           count(*) FILTER (WHERE h = a) AS dr, count(*) FILTER (WHERE h < a) AS aw
    FROM p GROUP BY tournament
)
SELECT tournament, CAST(n AS BIGINT) AS matches, {pct('hw', 'n')} AS home_win_pct,
       {pct('dr', 'n')} AS draw_pct, {pct('aw', 'n')} AS away_win_pct
FROM g
"""

_PLAYED = f"""
    SELECT {date_('date')} AS date, {strip('home_team')} AS home_team, {strip('away_team')} AS away_team,
           {int_('home_score')} AS home_score, {int_('away_score')} AS away_score, tournament
    FROM results WHERE {int_('home_score')} IS NOT NULL AND {int_('away_score')} IS NOT NULL
"""

BIGGEST_WINS_SQL = f"""
SELECT *, abs(home_score - away_score) AS margin FROM ({_PLAYED})
ORDER BY margin DESC, home_score + away_score DESC, date DESC NULLS LAST,
         home_team NULLS FIRST, away_team NULLS FIRST, tournament NULLS FIRST
LIMIT 20
"""

HIGHEST_SCORING_MATCHES_SQL = f"""
SELECT *, home_score + away_score AS total FROM ({_PLAYED})
ORDER BY total DESC, date DESC NULLS LAST, home_team NULLS FIRST, away_team NULLS FIRST, tournament NULLS FIRST
LIMIT 20
"""

MATCHES_PER_YEAR_SQL = f"""
SELECT CAST(year({date_('date')}) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS matches,
       CAST(count(*) FILTER (WHERE {int_('home_score')} IS NOT NULL AND {int_('away_score')} IS NOT NULL) AS BIGINT)
         AS played
FROM results GROUP BY 1
"""

ROLLING_FORM_SQL = f"""
WITH p AS (
    SELECT team, d, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS pts,
           row_number() OVER (PARTITION BY team ORDER BY {_ORDER}) AS seq
    FROM ({_SIDES}) WHERE d IS NOT NULL AND gf IS NOT NULL AND ga IS NOT NULL
)
SELECT team, CAST(seq AS BIGINT) AS seq, d AS date,
       CAST(sum(pts) OVER w AS INTEGER) AS form_points, CAST(count(*) OVER w AS INTEGER) AS form_matches
FROM p WINDOW w AS (PARTITION BY team ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

TEAM_FIRST_LAST_MATCH_SQL = f"""
SELECT team, min(d) AS first_date, max(d) AS last_date, CAST(count(*) AS BIGINT) AS matches
FROM ({_SIDES}) WHERE d IS NOT NULL AND team <> '' GROUP BY team
"""

_RULES = {
    "win": "gf > ga",
    "unbeaten": "gf >= ga",
    "losing": "gf < ga",
    "winless": "gf <= ga",
    "scoring": "gf >= 1",
    "clean_sheet": "ga = 0",
}


def _runs(rule: str) -> str:
    return f"""
    n AS (
        SELECT *, row_number() OVER (PARTITION BY team ORDER BY {_ORDER}) AS rn,
               coalesce(gf IS NOT NULL AND ga IS NOT NULL AND ({_RULES[rule]}), false) AS ok
        FROM ({_SIDES}) WHERE d IS NOT NULL
    ), l AS (SELECT *, lead(opp) OVER (PARTITION BY team ORDER BY rn) AS nxt FROM n),
    i AS (SELECT *, rn - row_number() OVER (PARTITION BY team ORDER BY rn) AS isl FROM l WHERE ok),
    r AS (
        SELECT team, CAST(min(rn) AS BIGINT) AS start_seq, CAST(count(*) AS BIGINT) AS length,
               min(d) AS start_date, max(d) AS end_date, arg_max_null(nxt, rn) AS broken_by
        FROM i GROUP BY team, isl
    )"""


def longest_streak_sql(rule: str) -> str:
    """Each team's longest run meeting ``rule``, earliest if tied."""
    return f"""
WITH {_runs(rule)},
b AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY length DESC, start_seq) AS k FROM r)
SELECT team, length, start_date, end_date, broken_by FROM b WHERE k = 1
"""


WIN_STREAKS_SQL = longest_streak_sql("win")
UNBEATEN_STREAKS_SQL = longest_streak_sql("unbeaten")
LOSING_STREAKS_SQL = longest_streak_sql("losing")
WINLESS_STREAKS_SQL = longest_streak_sql("winless")
SCORING_STREAKS_SQL = longest_streak_sql("scoring")
LONGEST_CLEAN_SHEET_PER_TEAM_SQL = longest_streak_sql("clean_sheet")

CLEAN_SHEET_RUNS_ALL_SQL = f"""
WITH {_runs('clean_sheet')}
SELECT team, start_seq, length, start_date, end_date, broken_by FROM r
"""

TEAM_RECORDS_STREAM_SQL = TEAM_RECORDS_SQL
