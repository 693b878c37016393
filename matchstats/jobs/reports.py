"""Runnable report jobs: each reads the tables of a data folder and returns the
report as a DataFrame. Jobs that publish write their CSV folder below the
session's shared work folder (``spark.checkpoint.dir``) and return the rows
read back from it, so the result is not computed twice."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.functions.text import report_line
from matchstats.plans import quality, reports
from matchstats.sources import feed
from matchstats.sources.files import input_id, publish_csv, stored, work_path
from matchstats.sources.tables import (
    GOALSCORERS_COLUMNS,
    RESULTS_COLUMNS,
    read_confederation_entries,
    read_goalscorers,
    read_match_lines,
    read_results,
)

log = logging.getLogger(__name__)


def publish(report: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a report as CSV and return it read back. Each report of each data folder
    has one place below ``<spark.checkpoint.dir>/matchstats/reports``, where a new run
    replaces the last one."""
    root = work_path(report.sparkSession, "reports", input_id(report.sparkSession, data_dir))
    log.info("publishing %s below %s", name, root)
    return publish_csv(report, root, name)


def _head_to_head_logged(spark: SparkSession, matches: DataFrame, on_bad_score: str) -> DataFrame:
    """The report, after counting (and logging) the matches left out for a
    malformed score. The per-opponent counts are small (one row per opponent)
    and checkpointed, so the count and the report share one pass over the input."""
    counts = reports.head_to_head_counts(matches).checkpoint()
    skipped = counts.agg(F.coalesce(F.sum("skipped"), F.lit(0))).first()[0]
    if skipped:
        if on_bad_score == "error":
            raise ValueError(f"{skipped} selected matches have a malformed score")
        log.warning("head_to_head: %d matches with a malformed score were left out", skipped)
    return reports.head_to_head_from_counts(counts)


def head_to_head(spark: SparkSession, data_dir: str, on_bad_score: str = "skip") -> DataFrame:
    """Serbia's 15 most frequent opponents with win/draw/loss percentages."""
    return _head_to_head_logged(spark, read_results(spark, data_dir), on_bad_score)


def head_to_head_from_lines(spark: SparkSession, data_dir: str, on_bad_score: str = "skip") -> DataFrame:
    """The head-to-head report computed from raw feed lines split by position."""
    matches = feed.parse_lines(read_match_lines(spark, data_dir))
    return _head_to_head_logged(spark, matches, on_bad_score)


def report_lines_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """The head-to-head report as ranked comma-separated text lines."""
    return reports.report_lines(reports.head_to_head(read_results(spark, data_dir)))


def late_goal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches with at least four real goals from minute 60 on, published as CSV."""
    df = reports.late_goal_matches(read_results(spark, data_dir), read_goalscorers(spark, data_dir))
    out = publish(df, data_dir, "late_goal_matches")
    return out.orderBy(
        F.desc("LateGoals"), F.desc("Date"), F.asc("HomeTeam"), F.asc("AwayTeam"), F.asc("Tournament"),
        F.asc("TotalGoals"),
    )


def confederation_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each confederation's top World Cup scoring team since 1970, published as CSV."""
    df = reports.confederation_top_scorers(
        read_results(spark, data_dir), read_goalscorers(spark, data_dir), read_confederation_entries(spark, data_dir)
    )
    out = publish(df, data_dir, "confederation_top_scorers")
    return out.orderBy(F.desc("WorldCupGoals"), F.asc("Confederation"))


def clean_sheet_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 longest World Cup / Euro clean-sheet runs since 1990, published as CSV."""
    df = reports.clean_sheet_streaks(read_results(spark, data_dir))
    out = publish(df, data_dir, "clean_sheet_streaks")
    return out.orderBy(F.desc("CleanSheetStreak"), F.asc("Team"), F.asc("StartDate"))


def clean_sheet_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 eligible teams with the longest clean-sheet run since 1990."""
    return reports.clean_sheet_leaders(read_results(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at the eight stages of the reports."""
    return reports.stage_counts(read_results(spark, data_dir), read_goalscorers(spark, data_dir))


def eligible_team_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean-sheet team pool: home sides of World Cup / Euro matches plus all away sides."""
    return reports.eligible_team_pool(read_results(spark, data_dir))


def team_goal_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """World Cup goals since 1970 per scoring team, with first and last year."""
    return reports.team_goal_span(read_results(spark, data_dir), read_goalscorers(spark, data_dir))


def tournament_match_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """World Cup finals matches (exact name) since 1970, rows unchanged."""
    return reports.tournament_match_filter(read_results(spark, data_dir))


def match_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch entry point: count both inputs, run the four reports, publish three
    of them as CSV folders, in place of the last run's, and return one row per report
    with its row count."""
    results = read_results(spark, data_dir)
    goals = read_goalscorers(spark, data_dir)
    log.info("results rows: %d, goalscorers rows: %d", results.count(), goals.count())
    counts = [("head_to_head", head_to_head(spark, data_dir).count())]
    for name, job in (
        ("late_goal_matches", late_goal_matches),
        ("confederation_top_scorers", confederation_top_scorers),
        ("clean_sheet_streaks", clean_sheet_streaks),
    ):
        counts.append((name, job(spark, data_dir).count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def reports_from_exports(results: DataFrame, goals: DataFrame, entries: DataFrame) -> DataFrame:
    """``(report, line)``: the rows of the four reports as comma-separated text.

    The inputs are read once for all reports, so they may be slow to read, like CSV
    exports; what the reports need of them is written as Parquet first."""
    results = stored(results.select(*RESULTS_COLUMNS), "reports-input")
    return report_text(results, stored(goals.select(*GOALSCORERS_COLUMNS), "reports-input"), entries)


def report_text(results: DataFrame, goals: DataFrame, entries: DataFrame) -> DataFrame:
    """``(report, line)``: the rows of the four reports as comma-separated text. Every
    report reads the inputs for itself."""
    made = {
        "head_to_head": reports.head_to_head(results),
        "late_goal_matches": reports.late_goal_matches(results, goals),
        "confederation_top_scorers": reports.confederation_top_scorers(results, goals, entries),
        "clean_sheet_streaks": reports.clean_sheet_streaks(results),
    }
    lines = [df.select(F.lit(name).alias("report"), report_line(df).alias("line")) for name, df in made.items()]
    return functools.reduce(DataFrame.unionByName, lines)


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report rows that the correction feed would add, change or remove, each with
    how often it stands in the reports before and after. Nothing is published, and the
    match table stays as it is; the merged matches are written once, for all reports."""
    results, goals, entries = (read(spark, data_dir) for read in (read_results, read_goalscorers, read_confederation_entries))
    merged = quality.results_upsert(results, read_match_lines(spark, data_dir)).select(*RESULTS_COLUMNS)
    before = report_text(results, goals, entries).withColumn("step", F.lit("before"))
    after = report_text(stored(merged, "reports-input"), goals, entries).withColumn("step", F.lit("after"))
    counts = before.unionByName(after).groupBy("report", "line").agg(
        F.count_if(F.col("step") == "before").alias("before"), F.count_if(F.col("step") == "after").alias("after"))
    return counts.where("before <> after")
