"""What several corpus operations share: intermediate tables, white space, running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchstats.sources.files import fresh_path

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
# Largest table, in rows of a few numbers each, that is copied to every task.
MAX_SMALL_ROWS = 500_000


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table into the session's shared checkpoint folder
    and read it back: later steps reuse it, the lineage ends there, and a lost
    executor loses nothing."""
    path = fresh_path(df.sparkSession, "corpus", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a table for broadcasting if it has few enough rows; otherwise leave
    the join to Spark, which shuffles and splits hot keys."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= MAX_SMALL_ROWS else df


def one_space(text: Column) -> Column:
    """The text with every run of white space replaced by one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def running_total(rows: DataFrame, key: str, value: str, order: list[str], per_part: int = 1000) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over the earlier rows of the
    same ``key``, in an arbitrary but repeatable order by the hash of ``order``.

    The rows of a key are dealt into parts of about ``per_part`` rows; each part
    is summed on its own and starts where the parts before it end, so a key with
    most of the rows is spread over many tasks."""
    place = F.xxhash64(*order)
    counts = keep(rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / per_part).alias("_parts")), "parts")
    dealt = rows.join(small(counts), key).withColumn("_part", F.pmod(place, F.col("_parts")))
    sums = dealt.groupBy(key, "_part").agg(F.sum(value).alias("_start"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = keep(sums.select(key, "_part", F.coalesce(F.sum("_start").over(earlier), F.lit(0)).alias("_start")), "starts")
    inside = Window.partitionBy(key, "_part").orderBy(place, *order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return dealt.join(small(starts), [key, "_part"]).withColumn("before", total).drop("_part", "_parts", "_start")
