"""What was known or held at a given time: versions of scores, previews of
fixtures and the line of unofficial champions.

All of them look up the latest earlier row of something. Where a team or a pair of
teams has very many matches, these are first reduced to one row per day, so the
windows that look back hold no more rows than the calendar has days.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchstats.functions import int_lenient, parse_date, strip
from matchstats.operators.sequences import parts_for
from matchstats.plans.records import rolling_form
from matchstats.sources import feed

_MATCH = ["date", "home_team", "away_team"]


def _typed(rows: DataFrame, *others: str) -> DataFrame:
    """Dated matches with stripped names and whole scores (NULL if there is none)."""
    names = [strip(c).alias(c) for c in ("home_team", "away_team")]
    scores = [int_lenient(c).alias(c) for c in ("home_score", "away_score")]
    return rows.select(parse_date("date").alias("date"), *names, *scores, *others).where("date IS NOT NULL")


def match_score_history(results: DataFrame, lines: DataFrame) -> DataFrame:
    """Every score a match has had, with the time each held.

    The match table gives a first version if all its rows for the match agree; after
    that every line of the correction feed that changes the score starts a new one.
    The current score is always that of the latest line, so comparing a line with the
    one before it is enough. The window holds the corrections of one match."""
    score = F.struct("home_score", "away_score")
    first = _typed(results).groupBy(*_MATCH).agg(F.min(score).alias("score"), F.max(score).alias("other"))
    first = first.where(F.col("score").eqNullSafe(F.col("other"))).select(
        *_MATCH, "score", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"))
    later = _typed(feed.usable_feed_rows(lines), "received_at", "file_name", "line_no")
    later = later.select(*_MATCH, score.alias("score"), F.col("received_at").alias("valid_from"), "file_name", "line_no")
    in_order = Window.partitionBy(*_MATCH).orderBy("valid_from", "file_name", "line_no")
    rows = first.unionByName(later).withColumn("before", F.lag("score").over(in_order))
    # Scores are never NULL as a whole, so a missing one before means the first row.
    versions = rows.where(F.col("before").isNull() | ~F.col("score").eqNullSafe(F.col("before")))
    return versions.select(
        *_MATCH, F.row_number().over(in_order).alias("version"), "score.home_score", "score.away_score", "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"))


def fixture_previews(results: DataFrame) -> DataFrame:
    """Both teams' form and their earlier meetings, for every match not yet played.

    Form is the points of a team's last five matches on earlier days; meetings count
    played matches of the two teams on earlier days, whoever was at home."""
    matches = _typed(results)
    played = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    fixtures = matches.where("home_team <> away_team").groupBy(*_MATCH).agg(F.max(played).alias("played")).where("NOT played")
    fixtures = fixtures.select(*_MATCH).checkpoint()

    # A team's form after each of its days, then the last one before each fixture.
    form = rolling_form(results).groupBy("team", "date").agg(F.max_by("form_points", "seq").alias("form"))
    sides = fixtures.select("date", F.explode(F.array("home_team", "away_team")).alias("team")).distinct()
    rows = form.withColumn("asked", F.lit(False)).unionByName(sides.withColumns({"form": F.lit(None).cast("int"), "asked": F.lit(True)}))
    # On one day the fixture comes first, so that day's own matches don't count.
    earlier = Window.partitionBy("team").orderBy("date", F.desc("asked")).rowsBetween(Window.unboundedPreceding, -1)
    known = rows.withColumn("form", F.last("form", True).over(earlier)).where("asked").select("team", "date", "form")

    # The same for pairs of teams, with running totals over the days they met.
    pair = {"one": F.least("home_team", "away_team"), "two": F.greatest("home_team", "away_team")}
    lead = F.signum(F.col("home_score") - F.col("away_score")) * F.when(F.col("home_team") == F.col("one"), 1).otherwise(-1)
    asked = fixtures.withColumns(pair).select("one", "two", "date").distinct()
    met = matches.where(played & (F.col("home_team") != F.col("away_team"))).withColumns(pair).withColumn("lead", lead)
    met = met.join(asked.select("one", "two").distinct(), ["one", "two"], "left_semi").groupBy("one", "two", "date").agg(
        F.count_if(F.col("lead") > 0).alias("one_wins"), F.count_if(F.col("lead") < 0).alias("two_wins"), F.count_if(F.col("lead") == 0).alias("draws"))
    counts = ["one_wins", "two_wins", "draws"]
    rows = met.withColumns({"day": F.col("date"), "asked": F.lit(False)}).unionByName(
        asked.withColumns({**{c: F.lit(0).cast("long") for c in counts}, "day": F.lit(None).cast("date"), "asked": F.lit(True)}))
    earlier = Window.partitionBy("one", "two").orderBy("date", F.desc("asked")).rowsBetween(Window.unboundedPreceding, -1)
    totals = {c: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in counts}
    meetings = rows.withColumns({**totals, "last_meeting": F.max("day").over(earlier)}).where("asked").drop("day", "asked")

    found = fixtures.withColumns(pair).join(meetings, ["one", "two", "date"])
    for side in ("home", "away"):
        found = found.join(known.toDF(f"{side}_team", "date", f"{side}_form"), [f"{side}_team", "date"])
    own = F.col("home_team") == F.col("one")
    return found.select(
        *_MATCH, "home_form", "away_form", F.expr("one_wins + two_wins + draws").alias("meetings"),
        F.when(own, F.col("one_wins")).otherwise(F.col("two_wins")).alias("home_wins"), "draws",
        F.when(own, F.col("two_wins")).otherwise(F.col("one_wins")).alias("away_wins"), "last_meeting")


def _heirs(batches):
    """For each year, who holds the title at its end if a team holds it at its start
    (None: nobody yet). Teams that would keep it are left out.

    ``firsts`` has the teams whose title each team holds by now; when a team loses,
    they all go to the winner."""
    year, firsts = None, {}

    def changed():
        rows = [(year, first, heir) for heir, all_ in firsts.items() for first in all_ if first != heir]
        return pa.RecordBatch.from_pylist([dict(zip(_HEIRS.names, r)) for r in rows], _HEIRS)

    for batch in batches:
        for this, winner, loser in zip(*(c.to_pylist() for c in batch.columns)):
            if this != year:
                yield changed()
                year, firsts = this, {winner: [winner, None]}
            lost, won = firsts.get(loser, [loser]), firsts.get(winner, [winner])
            small, large = sorted((lost, won), key=len)
            large.extend(small)
            firsts[loser], firsts[winner] = [], large
    yield changed()


def _reigns(entering, batches):
    """The reigns of each year, numbered from its start, where the holder that
    ``entering`` names for it has number 0."""
    year, found, reign = None, [], None

    def taken():
        rows = [r for r in (*found, reign) if r and r[2] is not None]
        return pa.RecordBatch.from_pylist([dict(zip(_REIGNS.names, r)) for r in rows], _REIGNS)

    for batch in batches:
        for this, date, home, away, lead in zip(*(c.to_pylist() for c in batch.columns)):
            if this != year:
                yield taken()
                year, found, reign = this, [], [this, 0, entering[this], None, 0, None, None]
            holder = reign[2]
            winner = home if lead > 0 else away
            if lead and (holder is None or holder == (away if lead > 0 else home)):
                reign[5:] = date, winner
                found.append(reign)
                reign = [year, reign[1] + 1, winner, date, 0, None, None]
            elif holder in (home, away):
                reign[4] += 1
    yield taken()


_HEIRS = pa.schema([("year", pa.int32()), ("first", pa.string()), ("heir", pa.string())])
_REIGNS = pa.schema([("year", pa.int32()), ("n", pa.int64()), ("team", pa.string()), ("start_date", pa.date32()),
                     ("defences", pa.int64()), ("end_date", pa.date32()), ("lost_to", pa.string())])


def lineal_title_reigns(results: DataFrame) -> DataFrame:
    """The reigns of the unofficial champions: the winner of the first decided match
    holds the title until it loses, and whoever beats it takes over.

    Years are followed side by side, in two passes over the matches. The first finds
    where the title would end up in each year from every team that could hold it. From
    that, the true holder at the start of each year is looked up year by year, and the
    second pass follows only that one. A reign over several years is then put together."""
    order = ["date", "home_team", "away_team", "home_score", "away_score"]
    matches = _typed(results).where("home_score IS NOT NULL AND away_score IS NOT NULL AND home_team <> away_team")
    lead = F.signum(F.col("home_score") - F.col("away_score")).cast("int")
    matches = matches.withColumns({"year": F.year("date"), "lead": lead})
    matches = matches.repartition(parts_for(matches), "year").sortWithinPartitions(*order)

    won = F.col("lead") > 0
    sides = [F.when(won, F.col(a)).otherwise(F.col(b)) for a, b in (("home_team", "away_team"), ("away_team", "home_team"))]
    decided = matches.where("lead <> 0").select("year", *sides)
    heirs = decided.mapInArrow(_heirs, "year int, first string, heir string").checkpoint()
    holder, entering = None, {}
    for (year,) in results.select(F.year(parse_date("date")).alias("year")).where("year IS NOT NULL").distinct().orderBy("year").collect():
        entering[year] = holder
        heir = heirs.where((F.col("year") == year) & F.col("first").eqNullSafe(F.lit(holder))).collect()  # one row at most
        holder = heir[0]["heir"] if heir else holder

    columns = "year int, n long, team string, start_date date, defences long, end_date date, lost_to string"
    reigns = matches.select("year", "date", "home_team", "away_team", "lead").mapInArrow(functools.partial(_reigns, entering), columns).checkpoint()
    # One row per year: how often the title changed hands before it.
    before = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = reigns.groupBy("year").agg(F.max("n").alias("changes")).select("year", F.coalesce(F.sum("changes").over(before), F.lit(0)).alias("earlier"))
    return reigns.join(F.broadcast(years), "year").groupBy((F.col("earlier") + F.col("n")).alias("reign")).agg(
        F.max("team").alias("team"), F.max("start_date").alias("start_date"), F.sum("defences").alias("defences"),
        F.max("end_date").alias("end_date"), F.max("lost_to").alias("lost_to"))
