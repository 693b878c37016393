"""The team -> confederation dimension and lookups against it.

The dimension is resolved from an ordered entry table in which a later entry
for the same team overrides earlier ones. It has one row per team, so its size
is bounded by the number of national teams, not by the number of matches; it is
joined through :func:`matchstats.operators.joins.join_dimension`, which
broadcasts it only after checking its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchstats.functions import strip
from matchstats.operators.joins import join_dimension

UNKNOWN = "UNKNOWN"


def resolve_confederations(entries: DataFrame) -> DataFrame:
    """``(team, confederation)``, one row per non-empty stripped team name: the
    confederation of its entry with the highest ``seq``. Names stay
    case-sensitive and accents matter."""
    named = entries.select(strip("team").alias("team"), "seq", "confederation").where(F.col("team") != "")
    return named.groupBy("team").agg(F.max_by("confederation", "seq").alias("confederation"))


def lookup_confederation(
    df: DataFrame, team: Column | str, dim: DataFrame, out: str = "confederation", default: str | None = UNKNOWN
) -> DataFrame:
    """Adds ``out``: the confederation of the stripped ``team``. NULL, blank and
    unlisted names get ``default``; with ``default=None`` they are dropped."""
    keyed = df.withColumn("_dim_key", strip(team))
    right = dim.select(F.col("team").alias("_dim_key"), F.col("confederation").alias(out))
    if default is None:
        return join_dimension(keyed, right, "_dim_key", how="inner").drop("_dim_key")
    joined = join_dimension(keyed, right, "_dim_key", how="left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(default))).drop("_dim_key")


def flag_known(df: DataFrame, team: str, dim: DataFrame, out: str = "known") -> DataFrame:
    """Adds ``out``: whether the stripped ``team`` is listed in the dimension."""
    keyed = df.withColumn("_dim_key", strip(team))
    right = dim.select(F.col("team").alias("_dim_key"), F.lit(True).alias(out))
    joined = join_dimension(keyed, right, "_dim_key", how="left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(False))).drop("_dim_key")


def members(dim: DataFrame, confederation: str) -> DataFrame:
    """The teams of one confederation; an unknown name gives no rows."""
    return dim.where(F.col("confederation") == F.lit(confederation)).select("team")
