"""Finals tournaments: who won each edition, and what happened in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchstats.functions import int_lenient, strip
from matchstats.plans.goals import hat_tricks
from matchstats.sources.tables import MATCH_KEY


def tournament_winners(stages: DataFrame, results: DataFrame) -> DataFrame:
    """The champion and the runner-up of every edition that has a final.

    Of several finals of an edition the last one counts. Its scores stand in the
    results table; all its rows must agree on the winner. A level final is decided
    by penalties. Where scores or penalties are missing or contradict each other,
    both columns are NULL."""
    final = F.lower(strip("stage")) == "final"
    columns = ["tournament", "season", *MATCH_KEY, "home_penalties", "away_penalties"]
    finals = stages.where(final).groupBy("edition_id").agg(F.max_by(F.struct(*columns), "match_no").alias("f"))
    finals = finals.select("edition_id", "f.*")
    home, away = int_lenient("home_score"), int_lenient("away_score")
    lead = F.signum(home - away).cast("int")
    played = results.where(home.isNotNull() & away.isNotNull()).select(*MATCH_KEY, lead.alias("_lead"))
    leads = played.join(finals.select(*MATCH_KEY).distinct(), MATCH_KEY, "left_semi").groupBy(*MATCH_KEY).agg(
        F.min("_lead").alias("_low"), F.max("_lead").alias("_high"))
    shoot_out = F.signum(int_lenient("home_penalties") - int_lenient("away_penalties")).cast("int")
    side = F.when(F.col("_low") == F.col("_high"), F.when(F.col("_low") == 0, shoot_out).otherwise(F.col("_low")))
    decided = finals.join(leads, MATCH_KEY, "left").withColumn("_side", side)
    champion = F.when(F.col("_side") > 0, F.col("home_team")).when(F.col("_side") < 0, F.col("away_team"))
    runner_up = F.when(F.col("_side") > 0, F.col("away_team")).when(F.col("_side") < 0, F.col("home_team"))
    return decided.select("edition_id", "tournament", "season", "date", champion.alias("champion"), runner_up.alias("runner_up"))


def edition_summaries(stages: DataFrame, results: DataFrame, goals: DataFrame) -> DataFrame:
    """Every edition with its matches, goals, champion and top scorers.

    A match of several result rows counts its goals once, and only if all its
    readable scores agree. All players with the most goals are top scorers; own
    goals don't count. An edition without goal rows has an empty list.

    Scores and goals are reduced to one row per match, or per match and player,
    before they meet the editions. Only goals of the editions' matches are counted.
    The list of matches grows with the number of editions and is never broadcast."""
    named = stages.groupBy("edition_id").agg(F.max_by(F.struct("tournament", "season"), "match_no").alias("e"))
    fixtures = stages.select("edition_id", *MATCH_KEY).distinct().hint("merge")
    home, away = int_lenient("home_score"), int_lenient("away_score")
    score = F.struct(home.alias("home"), away.alias("away"))
    scores = results.where(home.isNotNull() & away.isNotNull()).groupBy(*MATCH_KEY).agg(
        F.min(score).alias("_low"), F.max(score).alias("_high"))
    agreed = scores.where("_low = _high").select(*MATCH_KEY, (F.col("_low.home") + F.col("_low.away")).alias("_goals"))
    played = fixtures.join(agreed, MATCH_KEY, "left").groupBy("edition_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count("_goals").alias("with_score"),
        F.coalesce(F.sum("_goals"), F.lit(0)).alias("goals"),
    )
    theirs = goals.join(fixtures.select(*MATCH_KEY).hint("merge"), MATCH_KEY, "left_semi")
    players = fixtures.join(hat_tricks(theirs, min_goals=1), MATCH_KEY).groupBy("edition_id", "team", "scorer").agg(
        F.sum("goals").alias("n"))
    most = players.groupBy("edition_id").agg(F.max("n").alias("n"))
    top = players.join(most, ["edition_id", "n"]).groupBy("edition_id").agg(
        F.sort_array(F.collect_list("scorer")).alias("top_scorers"), F.max("n").alias("top_goals"))
    champions = tournament_winners(stages, results).select("edition_id", "champion")
    found = named.join(played, "edition_id").join(champions, "edition_id", "left").join(top, "edition_id", "left")
    return found.select(
        "edition_id", "e.tournament", "e.season", "matches", "with_score", "goals", "champion",
        F.coalesce("top_scorers", F.array().cast("array<string>")).alias("top_scorers"),
        F.coalesce("top_goals", F.lit(0)).alias("top_goals"),
    )
