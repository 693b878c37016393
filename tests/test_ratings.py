"""Yearly-period Elo ratings against a direct Python computation on made-up
matches (ties on a date, a neutral venue, an unplayed match, a bad date)."""

from __future__ import annotations

import os
import tempfile

from matchstats.plans import ratings
from matchstats.sources.tables import RESULTS_COLUMNS

MATCHES = [
    ("2001-03-01", "A", "B", "2", "0", "Cup", "X", "A", "FALSE"),
    ("2001-03-01", "C", "D", "1", "1", "Cup", "X", "C", "TRUE"),
    ("2001-06-01", "A", "C", "0", "1", "Cup", "X", "A", "FALSE"),
    ("2002-01-10", "B", "A", "3", "1", "Cup", "X", "B", "FALSE"),
    ("2002-02-10", "D", "A", "NA", "NA", "Cup", "X", "D", "FALSE"),
    ("2003/01/01", "A", "D", "1", "0", "Cup", "X", "A", "FALSE"),
    ("2004-05-05", "D", "B", "0", "0", "Cup", "X", "D", "FALSE"),
]


def _brute(k=20.0, home=100.0, initial=1500.0):
    played = [m for m in MATCHES if m[3].isdigit() and m[4].isdigit() and "-" in m[0]]
    start = {}
    out = {}
    for year in sorted({m[0][:4] for m in played}):
        current = dict(start)
        for m in sorted((m for m in played if m[0][:4] == year), key=lambda m: m[0]):
            rh, ra = start.get(m[1], initial), start.get(m[2], initial)
            edge = 0.0 if m[8] == "TRUE" else home
            e = 1 / (1 + 10 ** ((ra - rh - edge) / 400))
            s = 1.0 if int(m[3]) > int(m[4]) else 0.5 if m[3] == m[4] else 0.0
            change = k * (s - e)
            for team, delta in ((m[1], change), (m[2], -change)):
                before = current.get(team, initial)
                current[team] = before + delta
                out[(team, m[0])] = (before, current[team])
        start = current
    return out


def test_ratings_follow_the_period_rule(spark):
    df = spark.createDataFrame(MATCHES, ", ".join(f"{c} string" for c in RESULTS_COLUMNS))
    work = tempfile.mkdtemp(prefix="elo-", dir="/tmp")
    got = ratings.elo_ratings(spark, df, os.path.join(work, "w")).collect()
    expected = _brute()
    assert len(got) == len(expected)
    for r in got:
        before, after = expected[(r["team"], r["date"].isoformat())]
        assert abs(r["rating_before"] - before) < 1e-9
        assert abs(r["rating_after"] - after) < 1e-9
