"""Reference SQL (DuckDB) for the goal queries of :mod:`matchstats.plans.goals`."""

from __future__ import annotations

from matchstats.plans.sqltext import date_, int_, strip

_PLAYERS = f"""
    SELECT {strip('scorer')} AS scorer, {strip('team')} AS team, date, home_team, away_team
    FROM goalscorers WHERE own_goal = 'FALSE' AND scorer IS NOT NULL AND {strip('scorer')} <> ''
"""

TOP_SCORERS_SQL = f"""
SELECT scorer, team, CAST(count(*) AS BIGINT) AS goals FROM ({_PLAYERS})
GROUP BY scorer, team ORDER BY goals DESC, scorer, team LIMIT 20
"""

TOP_SCORERS_PER_TEAM_SQL = f"""
SELECT team, scorer, goals FROM (
    SELECT team, scorer, CAST(count(*) AS BIGINT) AS goals,
           row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, scorer) AS k
    FROM ({_PLAYERS}) GROUP BY team, scorer
) WHERE k = 1
"""

HAT_TRICKS_SQL = f"""
SELECT date, home_team, away_team, team, scorer, CAST(count(*) AS BIGINT) AS goals
FROM ({_PLAYERS}) GROUP BY ALL HAVING count(*) >= 3
"""

GOALS_BY_MINUTE_BAND_SQL = f"""
WITH b AS (
    SELECT CASE WHEN m IS NULL THEN 'unknown' WHEN m <= 15 THEN '0-15' WHEN m <= 30 THEN '16-30'
                WHEN m <= 45 THEN '31-45' WHEN m <= 60 THEN '46-60' WHEN m <= 75 THEN '61-75'
                WHEN m <= 90 THEN '76-90' ELSE '91+' END AS band
    FROM (SELECT {int_('minute')} AS m FROM goalscorers)
)
SELECT band, CAST(count(*) AS BIGINT) AS goals, count(*) / (SELECT count(*) FROM goalscorers) AS share
FROM b GROUP BY band
"""

_GOALS_WITH_TOURNAMENT = """
    SELECT g.*, r.tournament FROM goalscorers g
    JOIN results r ON g.date = r.date AND g.home_team = r.home_team AND g.away_team = r.away_team
"""

LATE_GOAL_SHARE_BY_TOURNAMENT_SQL = f"""
SELECT tournament, CAST(count(*) AS BIGINT) AS goals,
       CAST(count(*) FILTER (WHERE {int_('minute')} >= 60) AS BIGINT) AS late_goals,
       count(*) FILTER (WHERE {int_('minute')} >= 60) / count(*) AS late_share
FROM ({_GOALS_WITH_TOURNAMENT}) WHERE own_goal = 'FALSE' GROUP BY tournament
"""

OWN_GOAL_RATE_BY_TOURNAMENT_SQL = f"""
SELECT tournament, CAST(count(*) AS BIGINT) AS goals,
       CAST(count(*) FILTER (WHERE f = 'true') AS BIGINT) AS own_goals,
       count(*) FILTER (WHERE f = 'true') / count(*) AS own_share
FROM (SELECT tournament, lower({strip('own_goal')}) AS f FROM ({_GOALS_WITH_TOURNAMENT}))
WHERE f IN ('true', 'false') GROUP BY tournament
"""

PENALTY_SHARE_BY_TEAM_SQL = f"""
SELECT {strip('team')} AS team, CAST(count(*) AS BIGINT) AS goals,
       CAST(count(*) FILTER (WHERE penalty = 'TRUE') AS BIGINT) AS penalties,
       count(*) FILTER (WHERE penalty = 'TRUE') / count(*) AS penalty_share
FROM goalscorers WHERE own_goal = 'FALSE' GROUP BY 1
"""

SCORER_GOAL_SPAN_SQL = f"""
SELECT scorer, team, CAST(count(*) AS BIGINT) AS goals, CAST(min(y) AS INTEGER) AS first_year,
       CAST(max(y) AS INTEGER) AS last_year
FROM (SELECT scorer, team, year({date_('date')}) AS y FROM ({_PLAYERS})) WHERE y IS NOT NULL GROUP BY scorer, team
"""

UNPARSED_MINUTES_SQL = f"""
SELECT minute AS minute_text, CAST(count(*) AS BIGINT) AS rows FROM goalscorers
WHERE minute IS NOT NULL AND {int_('minute')} IS NULL GROUP BY minute
"""

APPROX_TOP_SCORERS_SQL = f"""
WITH p AS (SELECT scorer, team, count(*) AS goals FROM ({_PLAYERS}) GROUP BY scorer, team)
SELECT scorer, team, CAST(goals AS BIGINT) AS goals FROM p WHERE goals >= 0.001 * (SELECT sum(goals) FROM p)
"""

COMEBACK_WINS_SQL = f"""
WITH g AS (
    SELECT date, home_team, away_team, {int_('minute')} AS m,
           CASE WHEN team = home_team THEN 1 WHEN team = away_team THEN -1 ELSE 0 END AS side
    FROM goalscorers
), checks AS (
    SELECT date, home_team, away_team, count(*) FILTER (WHERE side = 1) AS hr,
           count(*) FILTER (WHERE side = -1) AS ar, count(*) FILTER (WHERE side = 0 OR m IS NULL) AS bad
    FROM g GROUP BY ALL
), running AS (
    SELECT date, home_team, away_team, m,
           sum(sum(side)) OVER (PARTITION BY date, home_team, away_team ORDER BY m) AS diff
    FROM g WHERE m IS NOT NULL AND side <> 0 GROUP BY date, home_team, away_team, m
), ext AS (
    SELECT date, home_team, away_team, min(diff) AS lo, max(diff) AS hi,
           arg_min(m, diff * 1000 + m) AS lo_m, arg_min(m, -diff * 1000 + m) AS hi_m
    FROM running GROUP BY ALL
), r AS (
    SELECT DISTINCT date, home_team, away_team, tournament,
           {int_('home_score')} AS hs, {int_('away_score')} AS aws
    FROM results
    WHERE {int_('home_score')} IS NOT NULL AND {int_('away_score')} IS NOT NULL
      AND {int_('home_score')} <> {int_('away_score')}
)
SELECT * FROM (
    SELECT {date_('r.date')} AS date, r.home_team, r.away_team, r.tournament, r.hs AS home_score, r.aws AS away_score,
           CASE WHEN r.hs > r.aws THEN r.home_team ELSE r.away_team END AS winner,
           CAST(CASE WHEN r.hs > r.aws THEN -e.lo ELSE e.hi END AS INTEGER) AS max_deficit,
           CASE WHEN r.hs > r.aws THEN e.lo_m ELSE e.hi_m END AS deficit_minute
    FROM r JOIN checks c USING (date, home_team, away_team) JOIN ext e USING (date, home_team, away_team)
    WHERE c.bad = 0 AND c.hr = r.hs AND c.ar = r.aws
) WHERE max_deficit > 0
"""

OUTCOMES_BY_LEAD_SQL = f"""
WITH g AS (
    SELECT DISTINCT *, coalesce({int_('minute')},
                                TRY_CAST(regexp_extract({strip('minute')}, '^([0-9]+)[+][0-9]+$', 1) AS INTEGER)) AS m
    FROM goalscorers
), r AS (
    SELECT DISTINCT date, home_team, away_team, {int_('home_score')} AS h, {int_('away_score')} AS a
    FROM results WHERE {int_('home_score')} IS NOT NULL AND {int_('away_score')} IS NOT NULL
), used AS (
    SELECT r.date, r.home_team, r.away_team, h, a,
           coalesce(list(CASE WHEN team = r.home_team THEN m END) FILTER (WHERE team = r.home_team), []) AS hm,
           coalesce(list(m) FILTER (WHERE team = r.away_team AND team <> r.home_team), []) AS am
    FROM r LEFT JOIN g USING (date, home_team, away_team) GROUP BY ALL
    HAVING len(hm) = h AND len(am) = a AND count(team) = h + a AND count(m) = h + a
), led AS (
    SELECT CAST(minute AS INTEGER) AS minute, h, a,
           CAST(len(list_filter(hm, lambda x: x <= minute)) - len(list_filter(am, lambda x: x <= minute)) AS INTEGER) AS lead
    FROM used, range(91) t(minute)
)
SELECT minute, lead, count(*) AS matches, count(*) FILTER (WHERE h > a) AS home_wins,
       count(*) FILTER (WHERE h = a) AS draws, count(*) FILTER (WHERE h < a) AS away_wins
FROM led GROUP BY ALL
"""
