"""Typed ingest of the raw exports, with invalid rows set aside.

Each ingest classifies every raw row once: a valid row gets its typed columns,
an invalid one keeps its raw text and gets a ``reason``. The caller writes each
kind to a table of its own, so nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchstats.functions import int_lenient, is_na, parse_date, parse_flag, strip
from matchstats.sources.tables import GOALSCORERS_COLUMNS, RESULTS_COLUMNS

RESULTS_TYPED = [
    "date", "home_team", "away_team", "home_score", "away_score", "tournament", "city", "country", "neutral",
]
GOALSCORERS_TYPED = ["date", "home_team", "away_team", "team", "scorer", "minute", "own_goal", "penalty"]


def _score_ok(c: str) -> Column:
    return F.col(c).isNull() | is_na(c) | int_lenient(c).isNotNull()


def classify_results(results: DataFrame) -> DataFrame:
    """Raw results rows with ``reason`` (NULL when valid; else the first of
    ``bad_date``, ``bad_team``, ``bad_score``) and the typed columns prefixed
    ``t_``. Valid: a readable date, both stripped names non-empty, and each
    score NULL, the unplayed marker ``NA`` or an integer."""
    reason = (
        F.when(parse_date("date").isNull(), F.lit("bad_date"))
        .when(F.coalesce(strip("home_team"), F.lit("")) == "", F.lit("bad_team"))
        .when(F.coalesce(strip("away_team"), F.lit("")) == "", F.lit("bad_team"))
        .when(~(_score_ok("home_score") & _score_ok("away_score")), F.lit("bad_score"))
    )
    typed = {
        "t_date": parse_date("date"),
        "t_home_team": strip("home_team"),
        "t_away_team": strip("away_team"),
        "t_home_score": int_lenient("home_score"),
        "t_away_score": int_lenient("away_score"),
        "t_tournament": F.col("tournament"),
        "t_city": F.col("city"),
        "t_country": F.col("country"),
        "t_neutral": parse_flag("neutral"),
    }
    return results.select(*RESULTS_COLUMNS).withColumns(typed).withColumn("reason", reason)


def classify_goalscorers(goals: DataFrame) -> DataFrame:
    """Raw goal rows with ``reason`` (NULL when valid; ``bad_date`` or
    ``empty_team``) and typed columns prefixed ``t_``. Key columns and the
    own-goal flag keep their text, as they are join keys and filter values."""
    reason = F.when(parse_date("date").isNull(), F.lit("bad_date")).when(
        F.coalesce(strip("team"), F.lit("")) == "", F.lit("empty_team")
    )
    typed = {
        "t_date": parse_date("date"),
        "t_home_team": F.col("home_team"),
        "t_away_team": F.col("away_team"),
        "t_team": F.col("team"),
        "t_scorer": F.col("scorer"),
        "t_minute": int_lenient("minute"),
        "t_own_goal": F.col("own_goal"),
        "t_penalty": parse_flag("penalty"),
    }
    return goals.select(*GOALSCORERS_COLUMNS).withColumns(typed).withColumn("reason", reason)


def valid_rows(classified: DataFrame, typed: list[str]) -> DataFrame:
    """The typed table: valid rows, typed columns under their plain names."""
    return classified.where(F.col("reason").isNull()).select(*[F.col(f"t_{c}").alias(c) for c in typed])


def quarantined_rows(classified: DataFrame, raw: list[str]) -> DataFrame:
    """The quarantine: invalid rows, raw text unchanged, with their reason."""
    return classified.where(F.col("reason").isNotNull()).select(*raw, "reason")
