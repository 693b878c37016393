"""Streaming versions of the reports: the result is kept up to date while goal,
match or feed files arrive in a landing folder.

Each job reads the files that have arrived, updates its checkpointed state and
output, and returns the current result table. Running it again later picks up
only files that arrived since; running it after a crash resumes from the last
committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchstats.functions import int_lenient, parse_date
from matchstats.operators.matches import late_goals, real_goals
from matchstats.plans import records, reports
from matchstats.sources import feed
from matchstats.sources.files import exists
from matchstats.sources.tables import GOALSCORERS_SCHEMA, MATCH_KEY, MATCH_LINES_SCHEMA, RESULTS_SCHEMA
from matchstats.streaming.runner import read_latest, run_append, run_keyed_updates

# Files a micro-batch takes at most; a landing folder is worked through in
# bounded batches in arrival (modification time) order.
MAX_FILES_PER_BATCH = 1000

# Arrival times in a landing folder can span years; never skip old files.
_MAX_FILE_AGE = "36500d"


def parquet_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, glob: str | None = None) -> DataFrame:
    """Parquet files arriving in ``landing_dir`` (those matching ``glob``, if
    given), oldest first."""
    reader = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
        .option("maxFileAge", _MAX_FILE_AGE)
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(landing_dir)


# --------------------------------------------------------------------------- goals


LATE_GOAL_SCHEMA = T.StructType(
    [*(T.StructField(c, T.StringType()) for c in MATCH_KEY), T.StructField("LateGoals", T.LongType())]
)


def late_goal_matches_stream(
    spark: SparkSession,
    goals_landing: str,
    results: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    from_minute: int = 60,
    min_goals: int = 4,
    glob: str | None = None,
) -> DataFrame:
    """The late-goal match report kept up to date as goal files arrive.

    Qualifying goals are counted per raw match key in the stream's state, and
    counts that reached ``min_goals`` are written. The results table gives the
    details when the report is read, once for all batches. A match enters the
    report with its fourth qualifying goal and its count grows afterwards."""
    goals = parquet_stream(spark, goals_landing, GOALSCORERS_SCHEMA, glob)
    counts = late_goals(real_goals(goals), from_minute).groupBy(*MATCH_KEY).agg(F.count(F.lit(1)).alias("LateGoals"))
    run_keyed_updates(counts, out_dir, checkpoint_dir, lambda batch: batch.where(F.col("LateGoals") >= min_goals))
    fixtures = results.select(*MATCH_KEY, "tournament", "home_score", "away_score")
    return read_latest(spark, out_dir, MATCH_KEY, LATE_GOAL_SCHEMA).join(fixtures, on=MATCH_KEY).select(
        parse_date("date").alias("Date"),
        F.col("home_team").alias("HomeTeam"),
        F.col("away_team").alias("AwayTeam"),
        F.col("tournament").alias("Tournament"),
        F.col("LateGoals"),
        (int_lenient("home_score") + int_lenient("away_score")).alias("TotalGoals"),
    )


LIVE_GOALS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("home_goals", T.LongType()),
        T.StructField("away_goals", T.LongType()),
        T.StructField("other_goals", T.LongType()),
    ]
)


def live_match_goals_stream(
    spark: SparkSession, goals_landing: str, out_dir: str, checkpoint_dir: str, glob: str | None = None
) -> DataFrame:
    """Running goal count of every match (home side, away side, other team) from
    arriving goal files; own goals and repeated rows count."""
    goals = parquet_stream(spark, goals_landing, GOALSCORERS_SCHEMA, glob)
    is_home = F.col("team") == F.col("home_team")
    is_away = ~is_home & (F.col("team") == F.col("away_team"))
    counts = goals.groupBy(*MATCH_KEY).agg(
        F.count_if(is_home).alias("home_goals"),
        F.count_if(is_away).alias("away_goals"),
        F.count_if(~F.coalesce(is_home, F.lit(False)) & ~F.coalesce(is_away, F.lit(False))).alias("other_goals"),
    )
    run_keyed_updates(counts, out_dir, checkpoint_dir)
    return read_latest(spark, out_dir, MATCH_KEY, LIVE_GOALS_SCHEMA)


SPAN_SCHEMA = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("goals", T.LongType()),
        T.StructField("first_year", T.IntegerType()),
        T.StructField("last_year", T.IntegerType()),
    ]
)


def world_cup_goals_stream(
    spark: SparkSession,
    goals_landing: str,
    results: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    glob: str | None = None,
) -> DataFrame:
    """World Cup goals since 1970 per scoring team, with first and last scoring
    year, updated as goal files arrive (a stream-static join with the World
    Cup matches, then a stateful aggregation per team)."""
    goals = parquet_stream(spark, goals_landing, GOALSCORERS_SCHEMA, glob)
    matches = reports.world_cup_matches(results)
    joined = real_goals(goals).select(*MATCH_KEY, "team").join(matches, on=MATCH_KEY)
    year = F.year(parse_date("date"))
    spans = joined.groupBy("team").agg(
        F.count(F.lit(1)).alias("goals"), F.min(year).alias("first_year"), F.max(year).alias("last_year")
    )
    run_keyed_updates(spans, out_dir, checkpoint_dir)
    return read_latest(spark, out_dir, ["team"], SPAN_SCHEMA)


# --------------------------------------------------------------------------- matches


RECORD_SCHEMA = T.StructType(
    [T.StructField("team", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("matches", "wins", "draws", "losses", "goals_for", "goals_against")]
)


def team_records_stream(
    spark: SparkSession, results_landing: str, out_dir: str, checkpoint_dir: str, glob: str | None = None
) -> DataFrame:
    """All-time team records updated as results files arrive; each match row is
    counted once however often the job restarts."""
    matches = parquet_stream(spark, results_landing, RESULTS_SCHEMA, glob)
    table = records.team_records(matches)
    run_keyed_updates(table, out_dir, checkpoint_dir)
    return read_latest(spark, out_dir, ["team"], RECORD_SCHEMA)


# --------------------------------------------------------------------------- feed files


def feed_file_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Delivered feed files as ``(file_name, line_no, value)`` lines.

    Each file is read whole (``wholetext``), so a file is always processed
    within one micro-batch and never half applied. ``file_name`` is the path
    below the landing folder; lines are the file's text split at line feeds
    (a carriage return stays part of its line), numbered from 1."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(landing_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root_path = fs.makeQualified(root).toUri().getPath().rstrip("/") + "/"
    files = (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
        .option("maxFileAge", _MAX_FILE_AGE)
        .text(landing_dir, wholetext=True)
        .select(F.input_file_name().alias("uri"), "value")
    )
    # The file's path without scheme and authority, then relative to the root.
    path = F.regexp_replace(F.col("uri"), "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    named = files.select(
        F.substring(path, len(root_path) + 1, 1 << 30).alias("file_name"),
        F.regexp_replace("value", "\n\\z", "").alias("text"),
    )
    return named.select("file_name", F.posexplode(F.split("text", "\n", -1)).alias("pos", "value")).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "value"
    )


PARSED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in feed.PARSED_FIELDS]
)


def match_lines_incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    raw_files: bool = False,
    glob: str | None = None,
) -> DataFrame:
    """Parse feed files as they arrive into match rows (header and short lines
    dropped), appending to the match-row table exactly once per file.

    The landing folder holds either line tables (Parquet files of
    ``file_name, line_no, value, received_at``, one or more delivered files
    each) or, with ``raw_files``, the delivered CSV files themselves. Either
    way a file is read within a single micro-batch, so it is never half
    applied."""
    if raw_files:
        lines = feed_file_stream(spark, landing_dir)
    else:
        lines = parquet_stream(spark, landing_dir, MATCH_LINES_SCHEMA, glob)
    run_append(feed.parse_lines(lines), out_dir, checkpoint_dir)
    if not exists(spark, out_dir):
        return spark.createDataFrame([], PARSED_SCHEMA)
    return spark.read.schema(PARSED_SCHEMA).parquet(out_dir)
