"""Reference SQL (DuckDB) for :mod:`matchstats.plans.confederations`."""

from __future__ import annotations

from matchstats.plans.sqltext import date_, int_, strip

CONFEDERATION_DIMENSION_SQL = f"""
SELECT {strip('team')} AS team, arg_max(confederation, seq) AS confederation
FROM confederation_entries WHERE {strip('team')} <> '' GROUP BY 1
"""

_DIM = f"({CONFEDERATION_DIMENSION_SQL})"

CONFEDERATION_LOOKUP_SQL = f"""
SELECT n.team, coalesce(d.confederation, 'UNKNOWN') AS confederation
FROM (SELECT home_team AS team FROM results UNION SELECT away_team FROM results) n
LEFT JOIN {_DIM} d ON {strip('n.team')} = d.team
"""

TEAM_IS_KNOWN_SQL = f"""
SELECT n.team, d.team IS NOT NULL AS known
FROM (SELECT DISTINCT team FROM goalscorers) n LEFT JOIN {_DIM} d ON {strip('n.team')} = d.team
"""

CONFEDERATION_MEMBERS_SQL = f"SELECT team FROM {_DIM} WHERE confederation = 'OFC'"

_SIDES = f"""
    SELECT {strip('home_team')} AS team FROM results UNION ALL SELECT {strip('away_team')} FROM results
"""

UNKNOWN_TEAMS_SQL = f"""
SELECT team, CAST(count(*) AS BIGINT) AS matches FROM ({_SIDES})
WHERE team <> '' AND team NOT IN (SELECT team FROM {_DIM}) GROUP BY team
"""

CONFEDERATION_MATCH_RECORDS_SQL = f"""
WITH p AS (
    SELECT coalesce(dh.confederation, 'UNKNOWN') AS hc, coalesce(da.confederation, 'UNKNOWN') AS ac,
           {int_('r.home_score')} AS h, {int_('r.away_score')} AS a
    FROM results r
    LEFT JOIN {_DIM} dh ON {strip('r.home_team')} = dh.team
    LEFT JOIN {_DIM} da ON {strip('r.away_team')} = da.team
), s AS (
    SELECT hc AS c, ac AS o, h AS f, a AS g FROM p WHERE h IS NOT NULL AND a IS NOT NULL
    UNION ALL
    SELECT ac, hc, a, h FROM p WHERE h IS NOT NULL AND a IS NOT NULL
)
SELECT c AS confederation, o AS opponent_confederation, CAST(count(*) AS BIGINT) AS matches,
       CAST(count(*) FILTER (WHERE f > g) AS BIGINT) AS wins, CAST(count(*) FILTER (WHERE f = g) AS BIGINT) AS draws,
       CAST(count(*) FILTER (WHERE f < g) AS BIGINT) AS losses
FROM s GROUP BY c, o
"""

CONFEDERATION_GOALS_BY_YEAR_SQL = f"""
SELECT coalesce(d.confederation, 'UNKNOWN') AS confederation, CAST(year({date_('g.date')}) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS goals
FROM goalscorers g LEFT JOIN {_DIM} d ON {strip('g.team')} = d.team
WHERE g.own_goal = 'FALSE' AND {date_('g.date')} IS NOT NULL
GROUP BY 1, 2
"""
