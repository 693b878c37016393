"""Runnable streaming jobs over a data folder.

A table that is a folder is the landing folder: each file in it is a file that
has arrived. A table that is a single file is the only arrival so far. Checkpoint and output live below
``<spark.checkpoint.dir>/matchstats/streams/<job>/<input id>``, where the
input id is derived from the landing folder, so running a job again on the
same folder resumes its own progress (and finds nothing new), while another
folder starts from a clean state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchstats.sources.files import input_id, is_folder, work_path
from matchstats.sources.tables import read_results, table_path
from matchstats.streaming import jobs


def _dirs(spark: SparkSession, name: str, landing: str) -> tuple[str, str]:
    base = work_path(spark, "streams", name, input_id(spark, landing))
    return f"{base}/output", f"{base}/checkpoint"


def _landing(spark: SparkSession, data_dir: str, table: str) -> dict[str, str | None]:
    """Where a table's files arrive: below the table itself if it is a folder, else
    in the data folder under the table's name."""
    path = table_path(data_dir, table)
    folder, name = os.path.split(path)
    return {"landing": path, "glob": None} if is_folder(spark, path) else {"landing": folder, "glob": name}


def late_goal_matches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late-goal match report kept up to date as goal files arrive."""
    out, ckpt = _dirs(spark, "late_goal_matches_stream", data_dir)
    at = _landing(spark, data_dir, "goalscorers")
    return jobs.late_goal_matches_stream(
        spark, at["landing"], read_results(spark, data_dir), out, ckpt, glob=at["glob"]
    )


def live_match_goals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running goal count of each match from arriving goal files."""
    out, ckpt = _dirs(spark, "live_match_goals_stream", data_dir)
    at = _landing(spark, data_dir, "goalscorers")
    return jobs.live_match_goals_stream(spark, at["landing"], out, ckpt, glob=at["glob"])


def world_cup_goals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """World Cup goal totals per team since 1970, updated as goal files arrive."""
    out, ckpt = _dirs(spark, "world_cup_goals_stream", data_dir)
    at = _landing(spark, data_dir, "goalscorers")
    return jobs.world_cup_goals_stream(
        spark, at["landing"], read_results(spark, data_dir), out, ckpt, glob=at["glob"]
    )


def team_records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time team records updated as results files arrive."""
    out, ckpt = _dirs(spark, "team_records_stream", data_dir)
    at = _landing(spark, data_dir, "results")
    return jobs.team_records_stream(spark, at["landing"], out, ckpt, glob=at["glob"])


def match_lines_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed line files parsed into match rows as they arrive, exactly once."""
    out, ckpt = _dirs(spark, "match_lines_incremental_ingest", data_dir)
    at = _landing(spark, data_dir, "match_lines")
    return jobs.match_lines_incremental_ingest(spark, at["landing"], out, ckpt, glob=at["glob"])
