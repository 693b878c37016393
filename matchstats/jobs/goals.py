"""Runnable goal-statistics and confederation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchstats.plans import confederations, goals
from matchstats.sources.tables import read_confederation_entries, read_goalscorers, read_results


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 players with most goals, own goals excluded."""
    return goals.top_scorers(read_goalscorers(spark, data_dir))


def top_scorers_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading scorer of every team."""
    return goals.top_scorers_per_team(read_goalscorers(spark, data_dir))


def hat_tricks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every performance of three or more goals in one match."""
    return goals.hat_tricks(read_goalscorers(spark, data_dir))


def goals_by_minute_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """How goals spread over fifteen-minute bands."""
    return goals.goals_by_minute_band(read_goalscorers(spark, data_dir))


def late_goal_share_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of real goals from minute 60 on, per tournament."""
    return goals.late_goal_share_by_tournament(read_results(spark, data_dir), read_goalscorers(spark, data_dir))


def own_goal_rate_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of own goals per tournament."""
    return goals.own_goal_rate_by_tournament(read_results(spark, data_dir), read_goalscorers(spark, data_dir))


def penalty_share_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each team's goals scored from penalties."""
    return goals.penalty_share_by_team(read_goalscorers(spark, data_dir))


def scorer_goal_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career span of every scorer."""
    return goals.scorer_goal_span(read_goalscorers(spark, data_dir))


def unparsed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute texts that do not read as a minute, with counts."""
    return goals.unparsed_minutes(read_goalscorers(spark, data_dir))


def approx_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players with at least 0.1% of all real goals."""
    return goals.approx_top_scorers(read_goalscorers(spark, data_dir))


def approx_goal_minute_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile goal minute per tournament."""
    return goals.approx_goal_minute_quantiles(read_results(spark, data_dir), read_goalscorers(spark, data_dir))


def confederation_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One confederation per team, the last entry winning."""
    return confederations.confederation_dimension(read_confederation_entries(spark, data_dir))


def confederation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team name of the match rows with its confederation or UNKNOWN."""
    return confederations.confederation_lookup(
        read_results(spark, data_dir), read_confederation_entries(spark, data_dir)
    )


def team_is_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring team name, flagged when listed in the dimension."""
    return confederations.team_is_known(read_goalscorers(spark, data_dir), read_confederation_entries(spark, data_dir))


def confederation_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The teams of one confederation (OFC by default)."""
    return confederations.confederation_members(read_confederation_entries(spark, data_dir))


def unknown_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams that play matches but have no confederation entry."""
    return confederations.unknown_teams(read_results(spark, data_dir), read_confederation_entries(spark, data_dir))


def confederation_match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win, draw and loss counts between confederations."""
    return confederations.confederation_match_records(
        read_results(spark, data_dir), read_confederation_entries(spark, data_dir)
    )


def confederation_goals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals per confederation and calendar year, own goals excluded."""
    return confederations.confederation_goals_by_year(
        read_goalscorers(spark, data_dir), read_confederation_entries(spark, data_dir)
    )


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of different opponents of every team."""
    return goals.approx_distinct_opponents(read_results(spark, data_dir))


def comeback_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches won by a team that trailed at some point, from goal order."""
    return goals.comeback_wins(read_results(spark, data_dir), read_goalscorers(spark, data_dir))


def outcomes_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """How matches ended, by the home side's lead at each minute."""
    return goals.outcomes_by_lead(read_results(spark, data_dir), read_goalscorers(spark, data_dir))


def team_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed teams that unlisted team names are most likely meant to be."""
    return confederations.team_name_suggestions(read_results(spark, data_dir), read_confederation_entries(spark, data_dir))
