"""The results correction feed: raw CSV lines of delivered files.

Each row of the feed table is one line of one delivered file. Lines are split
by position, as the files are plain comma-separated text in which quotes carry
no meaning. Everything here is a column expression over the line table, so a
feed of any size is parsed in parallel, one task per input split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchstats.functions import int_lenient, parse_date, split_fields
from matchstats.sources.tables import RESULTS_COLUMNS

HEADER_PREFIX = "date,"

# Fields of a parsed line, by position.
PARSED_FIELDS = ["date", "home_team", "away_team", "home_score", "away_score", "tournament"]

# Minimum number of fields of a usable line.
MIN_FIELDS = 6


def is_header(value: Column | str = "value") -> Column:
    """A line is a header when it starts with ``date,`` (a byte-order mark in
    front makes it an ordinary line)."""
    v = F.col(value) if isinstance(value, str) else value
    return v.startswith(HEADER_PREFIX)


def split_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, fields)``: every line with its list of stripped fields."""
    return lines.select("file_name", "line_no", split_fields("value").alias("fields"))


def parse_lines(lines: DataFrame, min_fields: int = MIN_FIELDS) -> DataFrame:
    """Match rows from feed lines by position: header and short lines dropped,
    fields 0-5 kept as stripped text, scores still text."""
    fields = split_fields("value")
    kept = lines.select("file_name", "line_no", "value", fields.alias("fields")).where(
        ~is_header() & (F.size("fields") >= min_fields)
    )
    return kept.select(
        "file_name",
        "line_no",
        *[F.get("fields", i).alias(name) for i, name in enumerate(PARSED_FIELDS)],
    )


def _score_ok(c: Column) -> Column:
    return F.coalesce((c == F.lit("NA")) | int_lenient(c).isNotNull(), F.lit(False))


def _reason(fields: Column, value: Column) -> Column:
    home, away = F.get(fields, 1), F.get(fields, 2)
    return (
        F.when(is_header(value), F.lit("header"))
        .when(F.size(fields) < MIN_FIELDS, F.lit("short"))
        .when(parse_date(F.get(fields, 0)).isNull(), F.lit("bad_date"))
        .when(~_score_ok(F.get(fields, 3)) | ~_score_ok(F.get(fields, 4)), F.lit("bad_score"))
        .when((home == "") | (away == ""), F.lit("empty_team"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its fields and ``reason``: NULL for a usable line, else the
    first failing test among header, short, bad_date, bad_score, empty_team."""
    fields = split_fields("value")
    with_fields = lines.withColumn("fields", fields)
    return with_fields.withColumn("reason", _reason(F.col("fields"), F.col("value")))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """The lines that cannot become match rows, each with its reason."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "value", "reason")
    )


def usable_feed_rows(lines: DataFrame) -> DataFrame:
    """Results rows carried by usable feed lines: fields 0-8 as the results text
    columns (missing ones NULL), with the line's arrival time and position."""
    classified = classify_lines(lines).where(F.col("reason").isNull())
    return classified.select(
        *[F.get("fields", i).alias(name) for i, name in enumerate(RESULTS_COLUMNS)],
        "received_at",
        "file_name",
        "line_no",
    )
