"""Row-level operators on match and goal tables: filters, perspectives, outcomes.

Every operator is a plain ``DataFrame -> DataFrame`` function made of built-in
expressions, so Catalyst can push its filters into the Parquet scan, prune the
columns it does not read and fuse it with its neighbours in generated code.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchstats.functions import int_lenient, parse_date, strip
from matchstats.sources.tables import MATCH_KEY

# Tournament name fragments of the two major finals competitions.
WORLD_CUP = "FIFA World Cup"
EURO = "UEFA Euro"

# Exact own-goal text of a goal credited to the scorer's own side ("real" goal).
NOT_OWN_GOAL = "FALSE"


def tournament_matches(tournament: Column | str, patterns: Iterable[str], exact: bool = False) -> Column:
    """True when the tournament equals (``exact``) or contains one of the
    patterns, case-sensitively. A NULL tournament never matches."""
    t = F.col(tournament) if isinstance(tournament, str) else tournament
    patterns = list(patterns)
    if exact:
        cond = t.isin(patterns)
    else:
        cond = F.lit(False)
        for p in patterns:
            cond = cond | t.contains(p)
    return F.coalesce(cond, F.lit(False))


def filter_tournament(df: DataFrame, patterns: Iterable[str], exact: bool = False) -> DataFrame:
    """Rows whose ``tournament`` equals or contains one of the patterns."""
    return df.where(tournament_matches("tournament", patterns, exact))


def since(date_text: Column | str, year: int) -> Column:
    """True when the parsed date is on or after 1 January of ``year``.

    Compared against a date literal rather than through ``year()``, so the bound
    stays a plain range predicate."""
    return F.coalesce(parse_date(date_text) >= F.lit(_dt.date(year, 1, 1)), F.lit(False))


def filter_since_year(df: DataFrame, year: int, date_col: str = "date") -> DataFrame:
    """Rows dated on or after 1 January of ``year`` (unparsable dates drop)."""
    return df.where(since(date_col, year))


def real_goals(goals: DataFrame) -> DataFrame:
    """Goal rows whose own-goal flag is exactly ``FALSE`` (case and blanks matter)."""
    return goals.where(F.col("own_goal") == F.lit(NOT_OWN_GOAL))


def late_goals(goals: DataFrame, from_minute: int = 60) -> DataFrame:
    """Goal rows at or after ``from_minute``; unparsable minutes drop."""
    return goals.where(int_lenient("minute") >= F.lit(from_minute))


def filter_participant(results: DataFrame, aliases: Sequence[str]) -> DataFrame:
    """Matches in which either side, stripped, is one of a team's names."""
    return results.where(strip("home_team").isin(list(aliases)) | strip("away_team").isin(list(aliases)))


def team_perspective(results: DataFrame, aliases: Sequence[str]) -> DataFrame:
    """A team's matches restated as ``opponent, goals_for, goals_against`` text.

    When the stripped home side is one of the names the team played at home,
    otherwise away; a match between two of its names counts once, from home.
    """
    at_home = strip("home_team").isin(list(aliases))
    return results.select(
        "*",
        F.when(at_home, strip("away_team")).otherwise(strip("home_team")).alias("opponent"),
        F.when(at_home, F.col("home_score")).otherwise(F.col("away_score")).alias("goals_for_text"),
        F.when(at_home, F.col("away_score")).otherwise(F.col("home_score")).alias("goals_against_text"),
    )


def outcome(goals_for: Column | str, goals_against: Column | str) -> Column:
    """1 for a win, 0 for a draw, -1 for a loss; NULL when a score is missing."""
    gf = F.col(goals_for) if isinstance(goals_for, str) else goals_for
    ga = F.col(goals_against) if isinstance(goals_against, str) else goals_against
    return F.when(gf > ga, F.lit(1)).when(gf == ga, F.lit(0)).when(gf < ga, F.lit(-1))


def classify_outcome(df: DataFrame, goals_for: str = "gf", goals_against: str = "ga") -> DataFrame:
    """Adds ``outcome`` and the 0/1 indicators ``win``, ``draw``, ``loss``."""
    o = outcome(goals_for, goals_against)
    return df.withColumns(
        {
            "outcome": o,
            "win": (o == 1).cast("int"),
            "draw": (o == 0).cast("int"),
            "loss": (o == -1).cast("int"),
        }
    )


def clean_sheet(goals_against: Column | str) -> Column:
    """True exactly when the other side scored 0; never NULL."""
    ga = F.col(goals_against) if isinstance(goals_against, str) else goals_against
    return ga.eqNullSafe(F.lit(0))


def unpivot_sides(results: DataFrame, strip_names: bool = True, extra: Sequence[str] = ()) -> DataFrame:
    """Each match as two rows, one per side: ``team, opponent, gf, ga`` plus the
    parsed ``date`` and the given extra columns.

    Names are stripped unless ``strip_names`` is false (then the raw text is kept);
    the scores are the lenient integers of the raw text. Every value is parsed
    once in a projection (compiled, with common subexpressions shared) and the
    two rows are then produced by ``inline`` of a two-element array: no union,
    no second scan.
    """

    def nm(c: str) -> Column:
        return strip(c) if strip_names else F.col(c)

    parsed = results.select(
        parse_date("date").alias("date"),
        nm("home_team").alias("_home"),
        nm("away_team").alias("_away"),
        int_lenient("home_score").alias("_hs"),
        int_lenient("away_score").alias("_as"),
        *[F.col(c) for c in extra],
    )
    extras = [F.col(c) for c in extra]
    home = F.struct(
        F.col("_home").alias("team"), F.col("_away").alias("opponent"), F.col("_hs").alias("gf"),
        F.col("_as").alias("ga"), *extras,
    )
    away = F.struct(
        F.col("_away").alias("team"), F.col("_home").alias("opponent"), F.col("_as").alias("gf"),
        F.col("_hs").alias("ga"), *extras,
    )
    return parsed.select("date", F.inline(F.array(home, away)))


def join_on_match_key(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Equi-join on the raw match key text. Duplicated keys multiply rows, as a
    relational join does; NULL keys never match."""
    return left.join(right, on=MATCH_KEY, how=how)
