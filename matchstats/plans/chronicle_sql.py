"""Reference SQL (DuckDB) for :mod:`matchstats.plans.chronicle`."""

from __future__ import annotations

from matchstats.plans.quality_sql import USABLE_FEED_LINES_SQL
from matchstats.plans.records_sql import ROLLING_FORM_SQL
from matchstats.plans.sqltext import date_, int_, strip

_TYPED = f"""{date_('date')} AS date, {strip('home_team')} AS home_team, {strip('away_team')} AS away_team,
             {int_('home_score')} AS home_score, {int_('away_score')} AS away_score"""

MATCH_SCORE_HISTORY_SQL = f"""
WITH first AS (
    SELECT date, home_team, away_team, any_value(s) AS s FROM (
        SELECT date, home_team, away_team, coalesce(CAST(home_score AS VARCHAR), '-') || ':' || coalesce(CAST(away_score AS VARCHAR), '-') AS s
        FROM (SELECT {_TYPED} FROM results) WHERE date IS NOT NULL)
    GROUP BY ALL HAVING count(DISTINCT s) = 1
), versions AS (
    SELECT date, home_team, away_team, s, CAST(NULL AS TIMESTAMP) AS valid_from, '' AS file_name, 0 AS line_no FROM first
    UNION ALL
    SELECT date, home_team, away_team, coalesce(CAST(home_score AS VARCHAR), '-') || ':' || coalesce(CAST(away_score AS VARCHAR), '-'),
           received_at, file_name, line_no
    FROM (SELECT {_TYPED}, received_at, file_name, line_no FROM ({USABLE_FEED_LINES_SQL}))
), changes AS (
    SELECT * FROM versions
    QUALIFY s IS DISTINCT FROM lag(s) OVER (PARTITION BY date, home_team, away_team ORDER BY valid_from NULLS FIRST, file_name, line_no)
)
SELECT date, home_team, away_team, CAST(row_number() OVER w AS INTEGER) AS version,
       TRY_CAST(split_part(s, ':', 1) AS INTEGER) AS home_score, TRY_CAST(split_part(s, ':', 2) AS INTEGER) AS away_score,
       valid_from, lead(valid_from) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY date, home_team, away_team ORDER BY valid_from NULLS FIRST, file_name, line_no)
"""

FIXTURE_PREVIEWS_SQL = f"""
WITH m AS MATERIALIZED (SELECT {_TYPED} FROM results WHERE {date_('date')} IS NOT NULL),
fixtures AS (
    SELECT date, home_team, away_team FROM m WHERE home_team <> away_team
    GROUP BY ALL HAVING count(home_score + away_score) = 0
), form AS MATERIALIZED (SELECT team, date, arg_max(form_points, seq) AS points FROM ({ROLLING_FORM_SQL}) GROUP BY ALL),
met AS (
    SELECT f.date, f.home_team, f.away_team, count(m.date) AS meetings,
           count(*) FILTER (WHERE m.home_score <> m.away_score AND (m.home_score > m.away_score) = (m.home_team = f.home_team)) AS home_wins,
           count(*) FILTER (WHERE m.home_score = m.away_score) AS draws,
           count(*) FILTER (WHERE m.home_score <> m.away_score AND (m.home_score > m.away_score) = (m.home_team = f.away_team)) AS away_wins,
           max(m.date) AS last_meeting
    FROM fixtures f LEFT JOIN m ON m.date < f.date AND m.home_score + m.away_score IS NOT NULL
         AND least(m.home_team, m.away_team) = least(f.home_team, f.away_team)
         AND greatest(m.home_team, m.away_team) = greatest(f.home_team, f.away_team)
    GROUP BY ALL
)
SELECT met.date, home_team, away_team, h.points AS home_form, a.points AS away_form, meetings, home_wins, draws, away_wins, last_meeting
FROM met ASOF LEFT JOIN form h ON met.home_team = h.team AND met.date > h.date
         ASOF LEFT JOIN form a ON met.away_team = a.team AND met.date > a.date
"""

LINEAL_TITLE_REIGNS_SQL = f"""
WITH RECURSIVE m AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY date, home_team, away_team, home_score, away_score) AS n,
           CASE WHEN home_score > away_score THEN home_team WHEN home_score < away_score THEN away_team END AS winner,
           CASE WHEN home_score < away_score THEN home_team WHEN home_score > away_score THEN away_team END AS loser
    FROM (SELECT {_TYPED} FROM results)
    WHERE date IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL AND home_team <> away_team
), reigns AS (
    SELECT 1 AS reign, n, winner AS team, date FROM m WHERE n = (SELECT min(n) FROM m WHERE winner IS NOT NULL)
    UNION ALL
    SELECT r.reign + 1, x.n, x.winner, x.date
    FROM reigns r, LATERAL (SELECT min(m.n) AS n FROM m WHERE m.loser = r.team AND m.n > r.n) k, m x WHERE x.n = k.n
), ended AS (
    SELECT *, lead(n) OVER (ORDER BY reign) AS stop, lead(date) OVER (ORDER BY reign) AS end_date, lead(team) OVER (ORDER BY reign) AS lost_to FROM reigns
)
SELECT CAST(reign AS BIGINT) AS reign, team, e.date AS start_date, count(m.n) AS defences, end_date, lost_to
FROM ended e LEFT JOIN m ON e.team IN (m.home_team, m.away_team) AND m.n > e.n AND (stop IS NULL OR m.n < stop)
GROUP BY ALL
"""
