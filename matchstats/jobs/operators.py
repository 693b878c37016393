"""The table operators behind the reports, each runnable on its own over a
data folder: filters, projections, joins, aggregations, windows, sorts, set
operations, casts and the CSV / text / SQL-view entry points.

Every job applies one operator to the whole input tables, so each step of
the reports can be inspected, timed and checked in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.functions import int_lenient, parse_date, percentage as pct
from matchstats.operators import dimensions as dims
from matchstats.operators.matches import (
    MATCH_KEY,
    classify_outcome,
    filter_participant as participant,
    filter_since_year as since_year,
    filter_tournament as tournament,
    join_on_match_key,
    late_goals,
    real_goals,
    team_perspective as perspective,
)
from matchstats.operators.sequences import number_rows, runs
from matchstats.plans import records, reports
from matchstats.sources.files import fresh_path, sink_csv
from matchstats.sources.tables import RESULTS_COLUMNS, read_confederation_entries, read_goalscorers, read_results

# Report-style names of the match columns, as the published reports use them.
REPORT_NAMES = {
    "date": "Date",
    "home_team": "HomeTeam",
    "away_team": "AwayTeam",
    "home_score": "HomeScore",
    "away_score": "AwayScore",
    "tournament": "Tournament",
}


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results table published as a CSV file set, read back as raw text
    lines (``file_name, value``): the line form the text-based jobs consume.
    Every part file starts with its own header line."""
    path = fresh_path(spark, "exports", "results_lines")
    sink_csv(read_results(spark, data_dir).select(*RESULTS_COLUMNS), path)
    lines = spark.read.text(path).withColumn("file_name", F.input_file_name())
    return lines.select(F.regexp_extract("file_name", "[^/]*$", 0).alias("file_name"), "value")


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean-sheet timeline published as a session view and summarised with
    SQL (chained common table expressions): matches and clean sheets per team."""
    timeline = reports.clean_sheet_timeline(read_results(spark, data_dir))
    view = "matchstats_clean_sheets"
    timeline.createOrReplaceTempView(view)
    return spark.sql(
        f"""
        WITH per_team AS (
            SELECT team, count(*) AS matches, count_if(clean) AS clean_sheets FROM {view} GROUP BY team
        )
        SELECT team, matches, clean_sheets FROM per_team
        """
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match columns selected and renamed to the report names."""
    results = read_results(spark, data_dir)
    return results.select(*[F.col(c).alias(n) for c, n in REPORT_NAMES.items()])


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match with derived typed columns: parsed date, year, integer scores,
    total goals and the two clean-sheet flags."""
    results = read_results(spark, data_dir)
    h, a = int_lenient("home_score"), int_lenient("away_score")
    return results.select(*RESULTS_COLUMNS).withColumns(
        {
            "match_date": parse_date("date"),
            "year": F.year(parse_date("date")),
            "home_goals": h,
            "away_goals": a,
            "total_goals": h + a,
            "home_clean": a.eqNullSafe(0),
            "away_clean": h.eqNullSafe(0),
        }
    )


def filter_participant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches in which Serbia, under any of its names, took part."""
    return participant(read_results(spark, data_dir), reports.SERBIA)


def filter_late_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal rows from minute 60 on."""
    return late_goals(read_goalscorers(spark, data_dir))


def filter_own_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal rows that are not own goals (flag exactly ``FALSE``)."""
    return real_goals(read_goalscorers(spark, data_dir))


def filter_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches of World Cup or Euro competitions, qualifiers included."""
    return tournament(read_results(spark, data_dir), reports.MAJOR_TOURNAMENTS)


def filter_since_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches from 1 January 1990 on."""
    return since_year(read_results(spark, data_dir), 1990)


def team_perspective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serbia's matches restated as opponent, goals for and goals against."""
    mine = perspective(participant(read_results(spark, data_dir), reports.SERBIA), reports.SERBIA)
    return mine.select(
        "date",
        "opponent",
        int_lenient("goals_for_text").alias("goals_for"),
        int_lenient("goals_against_text").alias("goals_against"),
        "tournament",
    )


def clean_sheet_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated match from each raw side with its clean-sheet flag."""
    return reports.clean_sheet_timeline(read_results(spark, data_dir))


def unpivot_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match as two rows, one per side (stripped names, integer goals)."""
    return records.sides(read_results(spark, data_dir), dated_only=False)


def filter_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the clean-sheet timeline that break a run (not clean)."""
    return clean_sheet_flag(spark, data_dir).where(~F.col("clean"))


def agg_count_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real goals from minute 60 on per raw match key, keys with four or more."""
    goals = late_goals(real_goals(read_goalscorers(spark, data_dir)))
    return goals.groupBy(*MATCH_KEY).agg(F.count(F.lit(1)).alias("late_goals")).where(F.col("late_goals") >= 4)


def join_match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real-goal counts per match joined to the match rows' details (inner
    equi-join on the raw key; a repeated key repeats the row)."""
    per_match = real_goals(read_goalscorers(spark, data_dir)).groupBy(*MATCH_KEY).agg(
        F.count(F.lit(1)).alias("goals")
    )
    details = read_results(spark, data_dir).select(*MATCH_KEY, "tournament", "home_score", "away_score")
    return join_on_match_key(per_match, details)


def join_goals_to_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real goals joined to World Cup matches since 1970, one row per pair."""
    return reports.world_cup_goals(read_results(spark, data_dir), read_goalscorers(spark, data_dir))


def join_eligible_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean-sheet timeline since 1990 restricted (semi join) to teams that
    played a World Cup or Euro match."""
    results = read_results(spark, data_dir)
    involved = tournament(results, reports.MAJOR_TOURNAMENTS)
    eligible = involved.select(F.explode(F.array("home_team", "away_team")).alias("team")).distinct()
    timeline = reports.clean_sheet_timeline(since_year(results, 1990))
    return timeline.join(eligible, "team", "left_semi").select(*timeline.columns)


def join_confederation(spark: SparkSession, data_dir: str) -> DataFrame:
    """World Cup goal spans labelled with the team's confederation (teams
    without an entry drop)."""
    spans = reports.team_goal_span(read_results(spark, data_dir), read_goalscorers(spark, data_dir))
    dim = dims.resolve_confederations(read_confederation_entries(spark, data_dir))
    return dims.lookup_confederation(spans, "team", dim, default=None)


def agg_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serbia's wins, draws, losses and matches per opponent (every opponent)."""
    return reports.head_to_head_counts(read_results(spark, data_dir)).where(F.col("matches") > 0).drop("skipped")


def agg_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean-sheet run in World Cup and Euro matches since 1990:
    length, first and last date and the opponent that ended it."""
    results = read_results(spark, data_dir)
    matches = since_year(tournament(results, reports.MAJOR_TOURNAMENTS), 1990)
    return runs(reports.clean_sheet_timeline(matches), "team", "date", ["opponent", "clean"], F.col("clean"))


def window_running_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The World Cup / Euro clean-sheet timeline since 1990, numbered per team,
    with the running number of non-clean rows before each row."""
    results = read_results(spark, data_dir)
    matches = since_year(tournament(results, reports.MAJOR_TOURNAMENTS), 1990)
    return number_rows(
        reports.clean_sheet_timeline(matches), "team", "date", ["opponent", "clean"], flag="clean",
        fails_col="breaks_before",
    ).select("team", "seq", "date", "opponent", "clean", "breaks_before")


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match, globally sorted by parsed date (undated last), then by the
    remaining columns. The sort is range-partitioned, so it runs in parallel."""
    results = read_results(spark, data_dir).select(*RESULTS_COLUMNS)
    return results.withColumn("match_date", parse_date("date")).orderBy(
        F.asc_nulls_last("match_date"), "home_team", "away_team", "tournament", "home_score", "away_score",
        "date", "city", "country", "neutral",
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home sides and away sides of every match appended (duplicates kept)."""
    results = read_results(spark, data_dir)
    home = results.select("date", F.col("home_team").alias("team"), F.col("away_team").alias("opponent"))
    away = results.select("date", F.col("away_team").alias("team"), F.col("home_team").alias("opponent"))
    return home.unionByName(away)


def cast_int_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every goal row's minute text with its integer reading (NULL if none)."""
    goals = read_goalscorers(spark, data_dir)
    return goals.select(F.col("minute").alias("minute_text"), int_lenient("minute").alias("minute"))


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match's date text with its calendar year (NULL if unreadable)."""
    results = read_results(spark, data_dir)
    return results.select(F.col("date").alias("date_text"), F.year(parse_date("date")).alias("year"))


def total_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match with its total goals (NULL when a score is missing)."""
    results = read_results(spark, data_dir)
    return results.select(
        *MATCH_KEY, (int_lenient("home_score") + int_lenient("away_score")).alias("total_goals")
    )


def percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win, draw and loss percentages of every team over its played matches,
    each rounded half up to one decimal on its own."""
    rows = classify_outcome(records.played(records.sides(read_results(spark, data_dir))))
    agg = rows.groupBy("team").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("win").alias("w"), F.sum("draw").alias("d"), F.sum("loss").alias("l")
    )
    return agg.select(
        "team", "matches", pct("w", "matches").alias("win_pct"), pct("d", "matches").alias("draw_pct"),
        pct("l", "matches").alias("loss_pct"),
    )
