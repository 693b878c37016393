"""Mixing sources to target weights that change during training.

Every source has a weight schedule: points of training progress (0 to 1) and
weight, joined by straight lines. The integral of the schedule is the source's
share of all words. The integral up to a moment is the part of its words that the
source has delivered by then; inverted, it gives each document, by its place in
the source's words, the moment of training at which it is read. Documents sorted
by that position are the training order.

A source delivers at most ``repeats`` times its own words; what it cannot deliver
is shared among the others by weight. Documents larger than a small part of their
source are placed first, and the many small ones make up the difference, so a
source comes near its target although documents are never cut.

Defined cases: a word is a run of characters other than ASCII white space; NULL
texts have no words; a NULL source is a source of its own, after the others; a
source without words has target 0 and delivers nothing; repeated rows count as
documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchstats.llm.common import keep, running_total, small

# Progress and weight: sources of the first kind fade out, those of the last fade in.
SCHEDULES = (((0.0, 1.5), (1.0, 0.5)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 2.5), (1.0, 3.5)))
REPEATS = 3
# A document with more than one of this many parts of its source's words is large.
LARGE = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _lines(points) -> list[tuple[float, float, float, float, float]]:
    """Start, length, first and last weight and earlier area of each line of a schedule."""
    found, area = [], 0.0
    for (a, v), (b, w) in zip(points, points[1:]):
        found.append((a, b - a, v, w, area))
        area += (b - a) * (v + w) / 2
    return found


def _area(points) -> float:
    return sum(length * (v + w) / 2 for _, length, v, w, _ in _lines(points))


def _moment(points, share: Column) -> Column:
    """The progress at which ``share`` of the area under a schedule lies behind."""
    moment = F.lit(None).cast("double")
    for start, length, v, w, area in _lines(points):
        rest = share * F.lit(_area(points)) - F.lit(area)
        root = F.sqrt(F.greatest(F.lit(0.0), F.lit(v * v) + rest * F.lit(2 * (w - v) / length)))
        inside = F.when(rest > 0, 2 * rest / (F.lit(v) + root)).otherwise(0.0)
        moment = F.when(rest >= 0, F.lit(start) + inside).otherwise(moment)
    return moment


def source_targets(sizes: DataFrame, schedules=SCHEDULES, repeats: int = REPEATS) -> DataFrame:
    """``(key, source_size, kind, target)`` for ``sizes (key, size)``: the words each
    source is to deliver. Sources take the schedules in turn, by key. The windows
    see one row per source."""
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    kind = (F.row_number().over(Window.orderBy("key")) - 1) % len(schedules)
    weight = F.element_at(F.array(*(F.lit(_area(s)) for s in schedules)), F.col("kind") + 1)
    sources = sources.withColumn("kind", kind).withColumn("weight", weight).withColumn("most", repeats * F.col("source_size"))
    # Sources that reach their limit first come first; the level is the words per
    # unit of weight that the sources below their limit get.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "key")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(0, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    levels = sources.withColumn("level", rest / F.sum("weight").over(later)).withColumn("n", F.row_number().over(by_limit))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("n", "level"))
    level = F.min(fits).over(everything)["level"]
    return levels.withColumn("target", F.least(F.col("most").cast("double"), level * F.col("weight"))).select(
        "key", "source_size", "kind", "target")


def mix(docs: DataFrame, payload: list[str] | None = None, schedules=SCHEDULES, repeats: int = REPEATS) -> DataFrame:
    """``(doc, size, source_size, target, taken, positions)``, one row per document.

    ``doc`` is a struct of the columns ``payload`` (``doc_id`` alone by default),
    ``positions`` has one training position for each time the document is read.
    """
    key = F.when(docs["source"].isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), docs["source"]))
    base = docs.select(F.struct(*(docs[c] for c in payload or ["doc_id"])).alias("doc"), docs["doc_id"].alias("id"),
                       key.alias("key"), word_count(docs["text"]).alias("size"))
    if "text" in (payload or []):
        sizes = keep(base.select("id", "key", "size"), "sizes")
    else:
        base = keep(base, "sizes")
        sizes = base.select("id", "key", "size")
    targets = keep(source_targets(sizes, schedules, repeats), "targets")

    def placed(rows: DataFrame) -> DataFrame:
        large = F.col("size") * LARGE > F.col("source_size")
        known = rows.join(small(targets), "key").withColumn("tier", F.concat(F.when(large, "0").otherwise("1"), "key"))
        return known.withColumn("large", large)

    def passes(goal: str, all_: str) -> Column:
        middle = F.col("before") + F.col("size") / 2
        shares = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda k: (k * F.col(all_) + middle) / F.col(goal))
        return F.when(F.col(goal) > 0, F.filter(shares, lambda u: u < 1)).otherwise(F.array().cast("array<double>"))

    # The large documents are a bounded number for each source.
    big = placed(sizes).where("large")
    total = big.groupBy("tier").agg(F.sum("size").alias("tier_size"))
    big = running_total(big, "tier", "size", ["id", "size"]).join(total, "tier")
    big = big.withColumn("goal", F.col("target") * F.col("tier_size") / F.col("source_size"))
    done = big.groupBy("key").agg(F.sum(F.size(passes("goal", "tier_size")) * F.col("size")).alias("done"),
                                  F.max("tier_size").alias("large_size"))
    done = keep(done, "large-documents")
    rows = running_total(placed(base), "tier", "size", ["id", "size"]).join(small(done), "key", "left")
    large_size = F.coalesce("large_size", F.lit(0))
    tier_size = F.when(F.col("large"), large_size).otherwise(F.col("source_size") - large_size)
    rows = rows.withColumn("tier_size", tier_size)
    rest = F.least(F.greatest(F.col("target") - F.coalesce("done", F.lit(0)), F.lit(0.0)), repeats * F.col("tier_size"))
    share = F.col("target") * F.col("tier_size") / F.col("source_size")
    rows = rows.withColumn("goal", F.when(F.col("large"), share).otherwise(rest)).withColumn("shares", passes("goal", "tier_size"))
    moment = F.lit(None).cast("array<double>")
    for i, points in enumerate(schedules):
        moment = F.when(F.col("kind") == i, F.transform("shares", functools.partial(_moment, points))).otherwise(moment)
    return rows.select("doc", "size", "source_size", "target", (F.size("shares") * F.col("size")).alias("taken"),
                       moment.alias("positions"))


def readings(docs: DataFrame, positions: DataFrame, row: str) -> DataFrame:
    """``docs`` with ``position``, sorted by it: each document as often as ``positions
    (row, positions)`` has it read. The column ``row`` tells the rows of ``docs`` apart."""
    read = positions.where(F.size("positions") > 0)
    return docs.join(small(read), row).withColumn("position", F.explode("positions")).drop("positions").orderBy("position", row)


def training_order(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix reads them, sorted by training position."""
    copies = mix(docs, docs.columns).select("doc", F.explode("positions").alias("position"))
    return copies.orderBy("position", "doc.doc_id").select("doc.*")
