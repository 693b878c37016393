"""Reading the raw tables and the column lists the jobs rely on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from matchstats.sources.files import exists, scan_csv

# Natural key of a match: raw (date, home_team, away_team) text. Never enforced.
MATCH_KEY = ["date", "home_team", "away_team"]

# Columns of the raw results export, in file order; every one is text.
RESULTS_COLUMNS = [
    "date",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "tournament",
    "city",
    "country",
    "neutral",
]

# Columns of the raw goal export; every one is text.
GOALSCORERS_COLUMNS = [
    "date",
    "home_team",
    "away_team",
    "team",
    "scorer",
    "minute",
    "own_goal",
    "penalty",
]

RESULTS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RESULTS_COLUMNS])
GOALSCORERS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in GOALSCORERS_COLUMNS])
MATCH_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
CONFEDERATION_ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("team", T.StringType()),
        T.StructField("confederation", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a data folder (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder. Parquet lets Catalyst prune columns and
    push filters into the scan; without a Parquet table, a CSV export of that name
    (a file or folder ``<name>.csv`` with headers, no line breaks in values) is read,
    its columns as text."""
    path, export = table_path(data_dir, name), os.path.join(data_dir, f"{name}.csv")
    if not exists(spark, path) and exists(spark, export):
        return scan_csv(spark, export, multi_line=False)
    return spark.read.parquet(path)


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "results")


def read_goalscorers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "goalscorers")


def read_match_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_lines")


def read_confederation_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "confederation_entries")
