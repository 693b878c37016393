"""Elo-style team ratings with yearly rating periods.

Every team starts at ``initial``. Within a calendar year (a rating period)
each match's expected result uses both teams' ratings at the start of that
year: ``E = 1 / (1 + 10 ** ((R_opponent - R_team - home) / 400))``, where
``home`` is the home advantage for the home side at a non-neutral venue. A
match moves the team by ``k * (S - E)`` with ``S`` 1 for a win, 0.5 for a draw
and 0 for a loss, and the away side by the opposite amount. A team's rating
after a match is its start-of-year rating plus the changes of its matches so
far that year, in date order; the year-end rating starts the next year.

Freezing expectations within a period is what makes the computation a Spark
job rather than one long chain: each year is one join of that year's matches
with the current ratings (one row per team) and one aggregation, and the
matches are stored once partitioned by year so an iteration reads only its
own year. What each match changed is stored as well, so the matches meet the
ratings once. The ratings after every match then come from running totals per
team (the two-level sequence operator), so no team's history is ever sorted
in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.functions import int_lenient, parse_date, strip
from matchstats.operators.sequences import number_rows


def _played(results: DataFrame) -> DataFrame:
    h, a = int_lenient("home_score"), int_lenient("away_score")
    played = results.select(
        parse_date("date").alias("date"),
        strip("home_team").alias("home_team"),
        strip("away_team").alias("away_team"),
        h.alias("home_score"),
        a.alias("away_score"),
        F.coalesce(F.col("neutral") == "TRUE", F.lit(False)).alias("neutral"),
    ).where(F.col("date").isNotNull() & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    return played.withColumn("period", F.year("date")).withColumn("match_id", F.monotonically_increasing_id())


class _Step:
    """The column expressions of one rating period, built once and reused for
    every period (a Column is an unresolved expression, valid in any plan)."""

    def __init__(self, k: float, home_advantage: float, initial: float) -> None:
        self.initial = initial
        rh = F.coalesce(F.col("rh"), F.lit(initial))
        ra = F.coalesce(F.col("ra"), F.lit(initial))
        edge = F.when(F.col("neutral"), F.lit(0.0)).otherwise(F.lit(home_advantage))
        expected = F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (ra - rh - edge) / F.lit(400.0)))
        score = (
            F.when(F.col("home_score") > F.col("away_score"), 1.0)
            .when(F.col("home_score") == F.col("away_score"), 0.5)
            .otherwise(0.0)
        )
        self.change = (F.lit(k) * (score - expected)).alias("home_change")
        self.home_rating = [F.col("team").alias("home_team"), F.col("rating").alias("rh")]
        self.away_rating = [F.col("team").alias("away_team"), F.col("rating").alias("ra")]
        self.moves = F.inline(
            F.array(
                F.struct(F.col("home_team").alias("team"), F.col("home_change").alias("value"),
                         F.lit(False).alias("is_start")),
                F.struct(F.col("away_team").alias("team"), (-F.col("home_change")).alias("value"),
                         F.lit(False).alias("is_start")),
            )
        )
        self.held = [F.col("team"), F.col("rating").alias("value"), F.lit(True).alias("is_start")]
        self.rating = (
            F.sum("value") + F.when(F.max(F.col("is_start").cast("int")) == 1, F.lit(0.0)).otherwise(F.lit(initial))
        ).alias("rating")

    def changes(self, matches: DataFrame, start: DataFrame) -> DataFrame:
        """Per match of one period: the home side's rating change, from the start-of-period
        ratings ``start`` (``team, rating``; missing teams at ``initial``)."""
        rated = matches.join(start.select(*self.home_rating), "home_team", "left").join(
            start.select(*self.away_rating), "away_team", "left"
        )
        return rated.select("date", "match_id", "home_team", "away_team", self.change)

    def next_start(self, changes: DataFrame, start: DataFrame) -> DataFrame:
        """Ratings after a period: held ratings and the period's changes
        summed per team in one aggregation, a new team starting from ``initial``."""
        moves = changes.select(self.moves)
        return moves.unionByName(start.select(*self.held)).groupBy("team").agg(self.rating)


def elo_ratings(
    spark: SparkSession,
    results: DataFrame,
    work_dir: str,
    k: float = 20.0,
    home_advantage: float = 100.0,
    initial: float = 1500.0,
) -> DataFrame:
    """Ratings before and after every played, dated match of every team.

    ``work_dir`` (a new shared folder) receives the matches partitioned by year, their
    rating changes and each team's rating at the start of every year. Returns ``team, seq,
    date, opponent, rating_before, rating_after``.
    """
    matches_dir, changes_dir = f"{work_dir}/matches", f"{work_dir}/changes"
    played = _played(results)
    # A few tasks write each year, so a year has a few files however many tasks read the table.
    spread = F.pmod(F.xxhash64("home_team", "away_team", "date"), F.lit(8))
    played.repartition("period", spread).write.partitionBy("period").parquet(matches_dir)
    matches = spark.read.parquet(matches_dir)
    periods = [r[0] for r in matches.select("period").distinct().orderBy("period").collect()]

    step = _Step(k, home_advantage, initial)
    start = spark.createDataFrame([], "team string, rating double")
    columns = "date date, match_id long, home_team string, away_team string, home_change double"
    for this, following in zip(periods, [*periods[1:], None]):
        # Each year's changes and ratings are written before the next year reads them:
        # it joins the ratings twice (home and away side), so planning years lazily on
        # top of each other would double the plan with every year.
        path = f"{changes_dir}/year={this}"
        step.changes(matches.where(F.col("period") == this), start).write.parquet(path)
        if following is not None:
            held = f"{work_dir}/ratings/year={following}"
            step.next_start(spark.read.schema(columns).parquet(path), start).write.parquet(held)
            start = spark.read.schema("team string, rating double").parquet(held)

    changes = spark.read.schema(columns).parquet(changes_dir) if periods else spark.createDataFrame([], columns)
    home = F.struct(
        F.col("home_team").alias("team"), F.col("away_team").alias("opponent"), F.col("home_change").alias("change")
    )
    away = F.struct(
        F.col("away_team").alias("team"), F.col("home_team").alias("opponent"), (-F.col("home_change")).alias("change")
    )
    sides = changes.select("date", "match_id", F.inline(F.array(home, away)))
    # A team's rating before a match is the initial rating plus all its earlier
    # changes: earlier years are settled, and same-year changes add to the
    # start-of-year rating.
    numbered = number_rows(sides, "team", "date", ["opponent", "match_id"], prefix_sums={"change": "change_before"})
    before = F.lit(initial) + F.col("change_before")
    return numbered.select(
        "team",
        "seq",
        "date",
        "opponent",
        before.alias("rating_before"),
        (before + F.col("change")).alias("rating_after"),
    )
