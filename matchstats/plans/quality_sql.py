"""Reference SQL (DuckDB) for :mod:`matchstats.plans.quality` and the feed and
ingest jobs."""

from __future__ import annotations

from matchstats.plans.sqltext import date_, int_, strip

_RESULTS = "date, home_team, away_team, home_score, away_score, tournament, city, country, neutral"
_GOALS = "date, home_team, away_team, team, scorer, minute, own_goal, penalty"


def _bad(c: str) -> str:
    return f"({c} IS NOT NULL AND {strip(c)} <> 'NA' AND {int_(c)} IS NULL)"


MALFORMED_SCORES_SQL = f"""
SELECT {_RESULTS},
       CASE WHEN {_bad('home_score')} AND {_bad('away_score')} THEN 'both'
            WHEN {_bad('home_score')} THEN 'home' ELSE 'away' END AS bad_side
FROM results WHERE {_bad('home_score')} OR {_bad('away_score')}
"""

SCORE_GOAL_RECONCILIATION_SQL = f"""
WITH r AS (
    SELECT DISTINCT date, home_team, away_team, {int_('home_score')} AS home_score, {int_('away_score')} AS away_score
    FROM results WHERE {int_('home_score')} IS NOT NULL AND {int_('away_score')} IS NOT NULL
), g AS (
    SELECT date, home_team, away_team,
           count(*) FILTER (WHERE team = home_team) AS hg,
           count(*) FILTER (WHERE team <> home_team AND team = away_team) AS ag,
           count(*) AS n
    FROM goalscorers GROUP BY date, home_team, away_team
)
SELECT r.date, r.home_team, r.away_team, r.home_score, r.away_score,
       CAST(g.hg AS BIGINT) AS home_goal_rows, CAST(g.ag AS BIGINT) AS away_goal_rows,
       CAST(g.n - g.hg - g.ag AS BIGINT) AS other_goal_rows
FROM r JOIN g ON r.date = g.date AND r.home_team = g.home_team AND r.away_team = g.away_team
WHERE g.hg <> r.home_score OR g.ag <> r.away_score OR g.n - g.hg - g.ag > 0
"""

ORPHAN_GOALS_SQL = f"""
SELECT {_GOALS} FROM goalscorers g
WHERE NOT EXISTS (SELECT 1 FROM results r
                  WHERE r.date = g.date AND r.home_team = g.home_team AND r.away_team = g.away_team)
"""

DUPLICATE_MATCH_KEYS_SQL = f"""
SELECT date, home_team, away_team, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT ({_RESULTS})) AS BIGINT) AS distinct_rows
FROM results GROUP BY date, home_team, away_team HAVING count(*) >= 2
"""

DUPLICATE_GOAL_ROWS_SQL = f"""
SELECT {_GOALS}, CAST(count(*) AS BIGINT) AS copies FROM goalscorers GROUP BY ALL HAVING count(*) >= 2
"""

TEAM_NAME_VARIANTS_SQL = r"""
WITH n AS (
    SELECT home_team AS v FROM results UNION ALL SELECT away_team FROM results
    UNION ALL SELECT home_team FROM goalscorers UNION ALL SELECT away_team FROM goalscorers
    UNION ALL SELECT team FROM goalscorers
), c AS (
    SELECT v AS variant, count(*) AS occurrences,
           lower(regexp_replace(v, '^[\x00-\x20\xa0]+|[\x00-\x20\xa0]+$', '', 'g')) AS normalized
    FROM n WHERE v IS NOT NULL GROUP BY v
)
SELECT normalized, variant, CAST(occurrences AS BIGINT) AS occurrences FROM c
WHERE normalized IN (SELECT normalized FROM c GROUP BY normalized HAVING count(*) >= 2)
"""

SAME_DAY_MATCHES_SQL = f"""
WITH s AS (
    SELECT {strip('home_team')} AS team, {date_('date')} AS date, {strip('away_team')} AS opp FROM results
    UNION ALL
    SELECT {strip('away_team')}, {date_('date')}, {strip('home_team')} FROM results
)
SELECT team, date, CAST(count(*) AS BIGINT) AS matches, list_sort(list_distinct(list(opp))) AS opponents
FROM s WHERE date IS NOT NULL GROUP BY team, date HAVING count(*) >= 2
"""

_SPLIT = (
    "CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE "
    f"list_transform(string_split(regexp_replace(value, ',+$', ''), ','), lambda x: {strip('x')}) END"
)

MATCH_LINES_SPLIT_SQL = f"SELECT file_name, line_no, {_SPLIT} AS fields FROM match_lines"

MATCH_LINES_PARSE_SQL = f"""
SELECT file_name, line_no, f[1] AS date, f[2] AS home_team, f[3] AS away_team,
       f[4] AS home_score, f[5] AS away_score, f[6] AS tournament
FROM (SELECT file_name, line_no, value, {_SPLIT} AS f FROM match_lines)
WHERE NOT starts_with(value, 'date,') AND len(f) >= 6
"""


def _score_ok(x: str) -> str:
    return f"coalesce({x} = 'NA' OR {int_(x)} IS NOT NULL, false)"


_CLASSIFIED = f"""
    SELECT *, CASE
        WHEN starts_with(value, 'date,') THEN 'header'
        WHEN len(f) < 6 THEN 'short'
        WHEN {date_('f[1]')} IS NULL THEN 'bad_date'
        WHEN NOT {_score_ok('f[4]')} OR NOT {_score_ok('f[5]')} THEN 'bad_score'
        WHEN f[2] = '' OR f[3] = '' THEN 'empty_team'
    END AS reason
    FROM (SELECT *, {_SPLIT} AS f FROM match_lines)
"""

MATCH_LINES_QUARANTINE_SQL = f"""
SELECT file_name, line_no, value, reason FROM ({_CLASSIFIED}) WHERE reason IS NOT NULL
"""

USABLE_FEED_LINES_SQL = f"""
    SELECT f[1] AS date, f[2] AS home_team, f[3] AS away_team, f[4] AS home_score, f[5] AS away_score,
           f[6] AS tournament, f[7] AS city, f[8] AS country, f[9] AS neutral,
           received_at, file_name, line_no
    FROM ({_CLASSIFIED}) WHERE reason IS NULL
"""

RESULTS_UPSERT_SQL = f"""
WITH usable AS ({USABLE_FEED_LINES_SQL}), ranked AS (
    SELECT *, {date_('date')} AS kd, {strip('home_team')} AS kh, {strip('away_team')} AS ka,
           row_number() OVER (PARTITION BY {date_('date')}, {strip('home_team')}, {strip('away_team')}
                              ORDER BY received_at DESC, file_name DESC, line_no DESC) AS k
    FROM usable
), latest AS (SELECT * FROM ranked WHERE k = 1)
SELECT {_RESULTS}, 'results' AS source FROM results r
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.kd = {date_('r.date')}
                  AND l.kh = {strip('r.home_team')} AND l.ka = {strip('r.away_team')})
UNION ALL
SELECT {_RESULTS}, 'feed' FROM latest
"""

_VALID_RESULTS = f"""
    {date_('date')} IS NOT NULL AND coalesce({strip('home_team')}, '') <> '' AND coalesce({strip('away_team')}, '') <> ''
    AND (home_score IS NULL OR {strip('home_score')} = 'NA' OR {int_('home_score')} IS NOT NULL)
    AND (away_score IS NULL OR {strip('away_score')} = 'NA' OR {int_('away_score')} IS NOT NULL)
"""

RESULTS_INGEST_SQL = f"""
SELECT {date_('date')} AS date, {strip('home_team')} AS home_team, {strip('away_team')} AS away_team,
       {int_('home_score')} AS home_score, {int_('away_score')} AS away_score, tournament, city, country,
       CASE WHEN neutral = 'TRUE' THEN true WHEN neutral = 'FALSE' THEN false END AS neutral
FROM results WHERE {_VALID_RESULTS}
"""

GOALSCORERS_INGEST_SQL = f"""
SELECT {date_('date')} AS date, home_team, away_team, team, scorer, {int_('minute')} AS minute, own_goal,
       CASE WHEN penalty = 'TRUE' THEN true WHEN penalty = 'FALSE' THEN false END AS penalty
FROM goalscorers WHERE {date_('date')} IS NOT NULL AND coalesce({strip('team')}, '') <> ''
"""

RESULTS_CSV_ROUNDTRIP_SQL = f"SELECT {_RESULTS} FROM results"

MATCH_LINES_INCREMENTAL_INGEST_SQL = MATCH_LINES_PARSE_SQL

RESULTS_QUARANTINE_SQL = f"""
SELECT {_RESULTS},
       CASE WHEN {date_('date')} IS NULL THEN 'bad_date'
            WHEN coalesce({strip('home_team')}, '') = '' OR coalesce({strip('away_team')}, '') = '' THEN 'bad_team'
            ELSE 'bad_score' END AS reason
FROM results WHERE NOT ({_VALID_RESULTS})
"""

GOALSCORERS_QUARANTINE_SQL = f"""
SELECT {_GOALS}, CASE WHEN {date_('date')} IS NULL THEN 'bad_date' ELSE 'empty_team' END AS reason
FROM goalscorers WHERE {date_('date')} IS NULL OR coalesce({strip('team')}, '') = ''
"""
