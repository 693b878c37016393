"""Reference SQL (DuckDB) for :mod:`matchstats.plans.graphs`: reachability by
recursive queries instead of label propagation and frontier expansion."""

from __future__ import annotations

from matchstats.plans.sqltext import strip

_EDGES = f"""
    SELECT DISTINCT src, dst FROM (
        SELECT {strip('home_team')} AS src, {strip('away_team')} AS dst FROM results
        UNION ALL SELECT {strip('away_team')}, {strip('home_team')} FROM results
    ) WHERE src <> '' AND dst <> ''
"""

_NODES = f"""
    SELECT DISTINCT node FROM (
        SELECT {strip('home_team')} AS node FROM results UNION ALL SELECT {strip('away_team')} FROM results
    ) WHERE node <> ''
"""

MATCH_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS ({_EDGES}), n AS ({_NODES}),
reach(src, dst) AS (
    SELECT node, node FROM n
    UNION
    SELECT r.src, e.dst FROM reach r JOIN e ON r.dst = e.src
)
SELECT src AS team, min(dst) AS component FROM reach GROUP BY src
"""

OPPONENT_DISTANCE_SQL = f"""
WITH RECURSIVE e AS ({_EDGES}), n AS ({_NODES}),
walk(node, hops) AS (
    SELECT node, 0 FROM n WHERE node = 'Serbia'
    UNION
    SELECT e.dst, w.hops + 1 FROM walk w JOIN e ON w.node = e.src
    WHERE w.hops < (SELECT count(*) FROM n)
)
SELECT node AS team, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY node
"""
