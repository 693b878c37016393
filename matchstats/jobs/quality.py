"""Runnable ingest, feed and data-quality jobs.

Jobs that write tables put them below ``<spark.checkpoint.dir>/matchstats`` and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchstats.plans import quality
from matchstats.sources import feed, ingest
from matchstats.sources.files import fresh_path, input_id, replace_output, scan_csv, sink_csv, work_path
from matchstats.sources.tables import (
    GOALSCORERS_COLUMNS,
    RESULTS_COLUMNS,
    read_goalscorers,
    read_match_lines,
    read_results,
)


def write_ingested(classified: DataFrame, typed: list[str], raw: list[str], path: str) -> DataFrame:
    """Write the typed table to ``path/typed`` and the rows set aside, as they came
    and with their reason, to ``path/quarantine``; returns the typed table."""
    ingest.quarantined_rows(classified, raw).write.parquet(f"{path}/quarantine")
    ingest.valid_rows(classified, typed).write.parquet(f"{path}/typed")
    return classified.sparkSession.read.parquet(f"{path}/typed")


def results_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated match table; invalid rows go to a quarantine beside it."""
    classified = ingest.classify_results(read_results(spark, data_dir))
    return write_ingested(classified, ingest.RESULTS_TYPED, RESULTS_COLUMNS, fresh_path(spark, "ingest", "results"))


def results_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results rows set aside by :func:`results_ingest`, with their reason."""
    classified = ingest.classify_results(read_results(spark, data_dir))
    return ingest.quarantined_rows(classified, RESULTS_COLUMNS)


def goalscorers_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed goal events; rows with a bad date or empty team go to the quarantine."""
    classified = ingest.classify_goalscorers(read_goalscorers(spark, data_dir))
    path = fresh_path(spark, "ingest", "goalscorers")
    return write_ingested(classified, ingest.GOALSCORERS_TYPED, GOALSCORERS_COLUMNS, path)


def goalscorers_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The goal rows set aside by :func:`goalscorers_ingest`, with their reason."""
    return ingest.quarantined_rows(ingest.classify_goalscorers(read_goalscorers(spark, data_dir)), GOALSCORERS_COLUMNS)


def match_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines as match rows by position; header and short lines dropped."""
    return feed.parse_lines(read_match_lines(spark, data_dir))


def match_lines_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line with its list of stripped fields."""
    return feed.split_lines(read_match_lines(spark, data_dir))


def match_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line that cannot become a match row, with the reason."""
    return feed.quarantine_lines(read_match_lines(spark, data_dir))


def results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the correction feed into the results table and write the merged table
    in place of the last one; a rerun gives the same table."""
    merged = quality.results_upsert(read_results(spark, data_dir), read_match_lines(spark, data_dir))
    root = work_path(spark, "tables", input_id(spark, data_dir))
    return spark.read.parquet(replace_output(merged, root, "results_merged"))


def results_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the results table as a CSV folder and read it back as text."""
    path = fresh_path(spark, "exports", "results_csv")
    sink_csv(read_results(spark, data_dir).select(*RESULTS_COLUMNS), path)
    return scan_csv(spark, path)


def malformed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results rows whose score text is neither a number nor NA."""
    return quality.malformed_scores(read_results(spark, data_dir))


def score_goal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played matches whose goal rows disagree with the final score."""
    return quality.score_goal_reconciliation(read_results(spark, data_dir), read_goalscorers(spark, data_dir))


def orphan_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal rows that belong to no match row."""
    return quality.orphan_goals(read_results(spark, data_dir), read_goalscorers(spark, data_dir))


def duplicate_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match keys used by more than one results row."""
    return quality.duplicate_match_keys(read_results(spark, data_dir))


def duplicate_goal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal rows that appear more than once with every column equal."""
    return quality.duplicate_goal_rows(read_goalscorers(spark, data_dir))


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team names spelt in more than one way once spacing and case are ignored."""
    return quality.team_name_variants(read_results(spark, data_dir), read_goalscorers(spark, data_dir))


def same_day_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams listed in more than one match on the same date."""
    return quality.same_day_matches(read_results(spark, data_dir))


def cast_int_strict(spark: SparkSession, data_dir: str, on_bad_score: str = "skip") -> DataFrame:
    """Match scores as integers; a malformed one leaves the row out or, with
    ``on_bad_score="error"``, stops the job."""
    return quality.strict_scores(read_results(spark, data_dir), on_bad_score)


def orphan_goal_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan goal rows with the match they belong to, where only one fits."""
    return quality.orphan_goal_repair(read_results(spark, data_dir), read_goalscorers(spark, data_dir))
