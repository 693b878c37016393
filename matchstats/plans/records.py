"""Team histories: timelines, records, standings, streaks and form.

All of these start from the team timeline: every dated match seen from each
side, with stripped names and lenient integer scores. Ordering inside a team
uses ``(date, opponent, gf, ga)``, ascending with NULLs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchstats.functions import int_lenient, parse_date, percentage, strip
from matchstats.operators.matches import classify_outcome, clean_sheet, unpivot_sides
from matchstats.operators.sequences import longest_run_per_key, number_rows, rolling_sum, runs

TIE_BREAK = ["opponent", "gf", "ga"]


def sides(results: DataFrame, dated_only: bool = True) -> DataFrame:
    """``date, team, opponent, gf, ga, tournament``: two rows per results row."""
    df = unpivot_sides(results, extra=["tournament"])
    return df.where(F.col("date").isNotNull()) if dated_only else df


def played(df: DataFrame) -> DataFrame:
    """Rows where both scores read as integers."""
    return df.where(F.col("gf").isNotNull() & F.col("ga").isNotNull())


def team_match_timeline(results: DataFrame) -> DataFrame:
    """Every team's dated matches, numbered from 1 in ``(date, opponent, gf, ga)``
    order, with goals and a clean-sheet flag (true exactly when ``ga = 0``).
    Rows equal in that order are numbered by tournament, so numbers are stable."""
    numbered = number_rows(sides(results), "team", "date", [*TIE_BREAK, "tournament"])
    return numbered.select(
        "team", "seq", "date", "opponent", "gf", "ga", clean_sheet("ga").alias("clean"), "tournament"
    )


def team_match_outcomes(results: DataFrame) -> DataFrame:
    """Each played dated match from each side as win (1), draw (0) or loss (-1)
    with 0/1 indicators."""
    return classify_outcome(played(sides(results))).select(
        "date", "team", "opponent", "gf", "ga", "outcome", "win", "draw", "loss"
    )


def _record_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("gf") > F.col("ga")).alias("wins"),
        F.count_if(F.col("gf") == F.col("ga")).alias("draws"),
        F.count_if(F.col("gf") < F.col("ga")).alias("losses"),
    ]


def head_to_head_all_pairs(results: DataFrame) -> DataFrame:
    """Record of every team against every opponent over played matches,
    undated ones included, with percentages rounded half up."""
    pairs = played(sides(results, dated_only=False)).groupBy("team", "opponent").agg(*_record_aggs())
    return pairs.select(
        "team", "opponent", "matches", "wins", "draws", "losses",
        percentage("wins", "matches").alias("win_pct"),
        percentage("draws", "matches").alias("draw_pct"),
        percentage("losses", "matches").alias("loss_pct"),
    )


def team_records(results: DataFrame) -> DataFrame:
    """All-time record per team over played dated matches."""
    return played(sides(results)).groupBy("team").agg(
        *_record_aggs(),
        F.sum("gf").cast("long").alias("goals_for"),
        F.sum("ga").cast("long").alias("goals_against"),
    )


def team_records_by_year(results: DataFrame) -> DataFrame:
    """Record per team and calendar year over played dated matches."""
    return (
        played(sides(results))
        .withColumn("year", F.year("date"))
        .groupBy("team", "year")
        .agg(
            *_record_aggs(),
            F.sum("gf").cast("long").alias("goals_for"),
            F.sum("ga").cast("long").alias("goals_against"),
        )
    )


def points_table(results: DataFrame) -> DataFrame:
    """Standings of every tournament edition (stripped tournament, year): three
    points for a win, one for a draw, positions by points, goal difference,
    goals for, then team name.

    The ranking window is partitioned by edition and runs over one aggregated
    row per team, so its groups are bounded by the number of teams."""
    rows = played(sides(results)).select(
        strip("tournament").alias("tournament"), F.year("date").alias("year"), "team", "gf", "ga"
    )
    table = rows.groupBy("tournament", "year", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.sum(F.when(F.col("gf") > F.col("ga"), 3).when(F.col("gf") == F.col("ga"), 1).otherwise(0))
        .cast("long")
        .alias("points"),
        F.sum(F.col("gf") - F.col("ga")).cast("long").alias("goal_diff"),
        F.sum("gf").cast("long").alias("goals_for"),
    )
    order = Window.partitionBy("tournament", "year").orderBy(
        F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"), F.asc("team")
    )
    return table.withColumn("position", F.row_number().over(order))


def home_advantage(results: DataFrame) -> DataFrame:
    """Home win, draw and away win percentages per stripped tournament over
    played matches at a non-neutral venue (``neutral`` exactly ``FALSE``)."""
    h, a = int_lenient("home_score"), int_lenient("away_score")
    rows = results.where((F.col("neutral") == "FALSE") & h.isNotNull() & a.isNotNull()).select(
        strip("tournament").alias("tournament"), h.alias("h"), a.alias("a")
    )
    agg = rows.groupBy("tournament").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("h") > F.col("a")).alias("hw"),
        F.count_if(F.col("h") == F.col("a")).alias("dr"),
        F.count_if(F.col("h") < F.col("a")).alias("aw"),
    )
    return agg.select(
        "tournament",
        "matches",
        percentage("hw", "matches").alias("home_win_pct"),
        percentage("dr", "matches").alias("draw_pct"),
        percentage("aw", "matches").alias("away_win_pct"),
    )


def _played_matches(results: DataFrame) -> DataFrame:
    h, a = int_lenient("home_score"), int_lenient("away_score")
    return results.where(h.isNotNull() & a.isNotNull()).select(
        parse_date("date").alias("date"),
        strip("home_team").alias("home_team"),
        strip("away_team").alias("away_team"),
        h.alias("home_score"),
        a.alias("away_score"),
        "tournament",
    )


def biggest_wins(results: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` played matches with the largest winning margin (top-k, so only
    ``k`` rows per task reach the final merge)."""
    m = _played_matches(results).withColumn("margin", F.abs(F.col("home_score") - F.col("away_score")))
    return (
        m.orderBy(
            F.desc("margin"), F.desc(F.col("home_score") + F.col("away_score")), F.desc_nulls_last("date"),
            "home_team", "away_team", "tournament",
        )
        .limit(k)
        .select("date", "home_team", "away_team", "home_score", "away_score", "tournament", "margin")
    )


def highest_scoring_matches(results: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` played matches with the most goals."""
    m = _played_matches(results).withColumn("total", F.col("home_score") + F.col("away_score"))
    return (
        m.orderBy(F.desc("total"), F.desc_nulls_last("date"), "home_team", "away_team", "tournament")
        .limit(k)
        .select("date", "home_team", "away_team", "home_score", "away_score", "tournament", "total")
    )


def matches_per_year(results: DataFrame) -> DataFrame:
    """Match rows and played matches per calendar year (undated rows: year NULL)."""
    both = int_lenient("home_score").isNotNull() & int_lenient("away_score").isNotNull()
    return results.groupBy(F.year(parse_date("date")).alias("year")).agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(both).alias("played")
    )


def rolling_form(results: DataFrame, width: int = 5) -> DataFrame:
    """Points (3 win, 1 draw) over each played match and up to ``width - 1``
    before it in the team's order, with the number of matches in that window."""
    rows = played(sides(results)).drop("tournament").withColumn(
        "points", F.when(F.col("gf") > F.col("ga"), 3).when(F.col("gf") == F.col("ga"), 1).otherwise(0)
    )
    numbered = number_rows(rows, "team", "date", TIE_BREAK)
    rolled = rolling_sum(numbered, "team", "seq", "points", width, "form_points", "form_matches")
    return rolled.select(
        "team", "seq", "date", F.col("form_points").cast("int"), F.col("form_matches").cast("int")
    )


def team_first_last_match(results: DataFrame) -> DataFrame:
    """First and last match date and number of dated match rows of every team."""
    return (
        sides(results)
        .where(F.col("team") != "")
        .groupBy("team")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("matches"))
    )


# Success rules of the per-team streak reports; a missing score always fails.
STREAK_RULES = {
    "win": lambda gf, ga: gf > ga,
    "unbeaten": lambda gf, ga: gf >= ga,
    "losing": lambda gf, ga: gf < ga,
    "winless": lambda gf, ga: gf <= ga,
    "scoring": lambda gf, ga: gf >= 1,
    "clean_sheet": lambda gf, ga: ga == 0,
}


def _succeeds(rule: str) -> Column:
    gf, ga = F.col("gf"), F.col("ga")
    return F.coalesce(gf.isNotNull() & ga.isNotNull() & STREAK_RULES[rule](gf, ga), F.lit(False))


def all_runs(results: DataFrame, rule: str) -> DataFrame:
    """Every maximal run of consecutive rows meeting ``rule`` in each team's
    dated timeline: ``team, start_seq, length, start_date, end_date, broken_by``."""
    return runs(sides(results), "team", "date", TIE_BREAK, succeeds=_succeeds(rule))


def longest_streaks(results: DataFrame, rule: str) -> DataFrame:
    """Each team's longest run (earliest if tied) meeting ``rule``."""
    return longest_run_per_key(all_runs(results, rule), "team").select(
        "team", "length", "start_date", "end_date", "broken_by"
    )
