"""Runnable team-history jobs over the ``results`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchstats.plans import chronicle, finals, records
from matchstats.sources.tables import read_goalscorers, read_match_lines, read_results, read_table


def team_match_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's matches in date order, numbered, with goals and clean-sheet flag."""
    return records.team_match_timeline(read_results(spark, data_dir))


def team_match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each played match from each side as win, draw or loss."""
    return records.team_match_outcomes(read_results(spark, data_dir))


def head_to_head_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record of every team against every opponent."""
    return records.head_to_head_all_pairs(read_results(spark, data_dir))


def team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time record of every team."""
    return records.team_records(read_results(spark, data_dir))


def team_records_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's record per calendar year."""
    return records.team_records_by_year(read_results(spark, data_dir))


def points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings of every tournament edition."""
    return records.points_table(read_results(spark, data_dir))


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home win, draw and away win rates per tournament at non-neutral venues."""
    return records.home_advantage(read_results(spark, data_dir))


def biggest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 played matches with the largest winning margin."""
    return records.biggest_wins(read_results(spark, data_dir))


def highest_scoring_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 played matches with the most goals."""
    return records.highest_scoring_matches(read_results(spark, data_dir))


def matches_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows and played matches per calendar year."""
    return records.matches_per_year(read_results(spark, data_dir))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's points from its last five played matches, at every played match."""
    return records.rolling_form(read_results(spark, data_dir))


def team_first_last_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last match date and number of match rows of every team."""
    return records.team_first_last_match(read_results(spark, data_dir))


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's longest run of consecutive wins."""
    return records.longest_streaks(read_results(spark, data_dir), "win")


def unbeaten_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's longest run without defeat."""
    return records.longest_streaks(read_results(spark, data_dir), "unbeaten")


def losing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's longest run of consecutive defeats."""
    return records.longest_streaks(read_results(spark, data_dir), "losing")


def winless_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's longest run without a win."""
    return records.longest_streaks(read_results(spark, data_dir), "winless")


def scoring_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's longest run of matches in which it scored."""
    return records.longest_streaks(read_results(spark, data_dir), "scoring")


def longest_clean_sheet_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's longest run without conceding, over all matches and years."""
    return records.longest_streaks(read_results(spark, data_dir), "clean_sheet")


def clean_sheet_runs_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run without conceding of every team, with dates and breaker."""
    return records.all_runs(read_results(spark, data_dir), "clean_sheet")


def match_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of win, draw or loss from both teams' earlier form."""
    from matchstats.plans import model

    return model.match_outcome_model(read_results(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's rating before and after each match, with yearly rating periods."""
    from matchstats.plans import ratings
    from matchstats.sources.files import fresh_path

    return ratings.elo_ratings(spark, read_results(spark, data_dir), fresh_path(spark, "ratings", "elo"))


def tournament_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The champion of every finals tournament edition."""
    return finals.tournament_winners(read_table(spark, data_dir, "match_stages"), read_results(spark, data_dir))


def edition_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, goals, champion and top scorers of every finals tournament edition."""
    stages = read_table(spark, data_dir, "match_stages")
    return finals.edition_summaries(stages, read_results(spark, data_dir), read_goalscorers(spark, data_dir))


def match_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score a match has had since it was entered, with the time each held."""
    return chronicle.match_score_history(read_results(spark, data_dir), read_match_lines(spark, data_dir))


def fixture_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and earlier meetings of both teams, for every match not yet played."""
    return chronicle.fixture_previews(read_results(spark, data_dir))


def lineal_title_reigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unofficial champions, each until the first match it lost."""
    return chronicle.lineal_title_reigns(read_results(spark, data_dir))
