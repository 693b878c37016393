"""Confederation queries: the resolved dimension and what it labels.

The dimension has one row per team and is joined after a size check
(:func:`matchstats.operators.joins.join_dimension`); fact rows are reduced to
one row per team name or team pair before they meet it wherever the query
allows, so the join itself stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchstats.functions import int_lenient, parse_date, strip, strip_nbsp_lower, without_accents
from matchstats.operators import dimensions as dims
from matchstats.operators.matches import real_goals

DEFAULT_CONFEDERATION = "OFC"


def confederation_dimension(entries: DataFrame) -> DataFrame:
    """One row per stripped team name: the confederation of its latest entry."""
    return dims.resolve_confederations(entries)


def confederation_lookup(results: DataFrame, entries: DataFrame) -> DataFrame:
    """Every distinct raw team name of the match rows with its confederation
    (``UNKNOWN`` for NULL, blank or unlisted names)."""
    names = results.select(F.inline(F.array(F.struct(F.col("home_team").alias("team")),
                                            F.struct(F.col("away_team").alias("team"))))).distinct()
    return dims.lookup_confederation(names, "team", dims.resolve_confederations(entries)).select(
        "team", "confederation"
    )


def team_is_known(goals: DataFrame, entries: DataFrame) -> DataFrame:
    """Every distinct raw scoring team name, flagged when listed in the dimension."""
    names = goals.select("team").distinct()
    return dims.flag_known(names, "team", dims.resolve_confederations(entries)).select("team", "known")


def confederation_members(entries: DataFrame, confederation: str = DEFAULT_CONFEDERATION) -> DataFrame:
    """The teams whose resolved confederation is ``confederation``."""
    return dims.members(dims.resolve_confederations(entries), confederation)


def unknown_teams(results: DataFrame, entries: DataFrame) -> DataFrame:
    """Stripped side names absent from the dimension, with their number of
    appearances. Sides are counted per name first; only the distinct names
    meet the dimension (as an anti join)."""
    sides = results.select(F.explode(F.array(strip("home_team"), strip("away_team"))).alias("team"))
    counts = sides.where(F.col("team") != "").groupBy("team").agg(F.count(F.lit(1)).alias("matches"))
    known = dims.resolve_confederations(entries).select("team")
    return dims.join_dimension(counts, known, "team", how="left_anti")


def confederation_match_records(results: DataFrame, entries: DataFrame) -> DataFrame:
    """Wins, draws and losses between confederations over played matches.

    Matches are first reduced to counts per (home name, away name, outcome);
    only these pair counts are labelled with both confederations and summed
    from each side's point of view."""
    h, a = int_lenient("home_score"), int_lenient("away_score")
    pairs = (
        results.where(h.isNotNull() & a.isNotNull())
        .groupBy(strip("home_team").alias("home"), strip("away_team").alias("away"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(h > a).alias("hw"),
            F.count_if(h == a).alias("d"),
            F.count_if(h < a).alias("aw"),
        )
    )
    dim = dims.resolve_confederations(entries)
    labelled = dims.lookup_confederation(pairs, "home", dim, out="home_conf")
    labelled = dims.lookup_confederation(labelled, "away", dim, out="away_conf")
    home = F.struct(
        F.col("home_conf").alias("confederation"), F.col("away_conf").alias("opponent_confederation"),
        F.col("n").alias("n"), F.col("hw").alias("w"), F.col("d").alias("d"), F.col("aw").alias("l"),
    )
    away = F.struct(
        F.col("away_conf").alias("confederation"), F.col("home_conf").alias("opponent_confederation"),
        F.col("n").alias("n"), F.col("aw").alias("w"), F.col("d").alias("d"), F.col("hw").alias("l"),
    )
    both = labelled.select(F.inline(F.array(home, away)))
    return both.groupBy("confederation", "opponent_confederation").agg(
        F.sum("n").cast("long").alias("matches"),
        F.sum("w").cast("long").alias("wins"),
        F.sum("d").cast("long").alias("draws"),
        F.sum("l").cast("long").alias("losses"),
    )


def confederation_goals_by_year(goals: DataFrame, entries: DataFrame) -> DataFrame:
    """Real dated goals per confederation and calendar year (unlisted teams
    under ``UNKNOWN``); goals are counted per (team, year) before the lookup."""
    year = F.year(parse_date("date"))
    per_team = (
        real_goals(goals)
        .where(year.isNotNull())
        .groupBy(strip("team").alias("team"), year.alias("year"))
        .agg(F.count(F.lit(1)).alias("goals"))
    )
    labelled = dims.lookup_confederation(per_team, "team", dims.resolve_confederations(entries))
    return labelled.groupBy("confederation", "year").agg(F.sum("goals").cast("long").alias("goals"))


def team_name_suggestions(results: DataFrame, entries: DataFrame, max_edits: int = 2, characters_per_edit: int = 5) -> DataFrame:
    """For each team name without a confederation entry, the listed names it is
    most likely meant to be.

    Names are compared without padding, case and accents. The listed names with the
    fewest edits are suggested, at most ``max_edits`` and at most one for every
    ``characters_per_edit`` characters of the shorter name.

    Only names that share a piece are compared: of ``max_edits + 1`` pieces of a
    listed name, one at least survives that many edits unchanged, shifted by no more
    than ``max_edits`` places. So no candidate is missed, and the work grows with the
    names and not with their pairs."""
    def pieces(length, make):
        """One entry of ``make(number, start, size)`` for every piece of a name of that length."""
        cuts = [F.floor(length * i / (max_edits + 1)).cast("int") for i in range(max_edits + 2)]
        return [make(i, cuts[i], cuts[i + 1] - cuts[i]) for i in range(max_edits + 1)]

    def piece(name, length, number, start, size):
        return F.struct(length.alias("length"), F.lit(number).alias("number"), F.substring(name, start + 1, size).alias("piece"))

    folded = without_accents(strip_nbsp_lower("team"))
    listed = dims.resolve_confederations(entries).select(F.col("team").alias("suggestion"), "confederation", folded.alias("_known"))
    known, length = F.col("_known"), F.length("_known")
    listed = listed.select("*", F.inline(F.array(*pieces(length, lambda *at: piece(known, length, *at)))))

    unlisted = unknown_teams(results, entries).select("team", folded.alias("_name"))
    name, probes = F.col("_name"), []
    for longer in range(-max_edits, max_edits + 1):
        length = F.length(name) + longer
        for shift in range(-max_edits, max_edits + 1):
            probes += pieces(length, lambda number, start, size: F.when(
                (length >= 0) & (start + shift >= 0), piece(name, length, number, start + shift, size)))
    unlisted = unlisted.select("*", F.inline(F.array_distinct(F.array_compact(F.array(*probes)))))

    # An empty piece says nothing, except that of an empty name.
    telling = (F.col("piece") != "") | ((F.col("length") == 0) & (F.col("number") == 0))
    pairs = unlisted.where(telling).join(listed.where(telling), ["length", "number", "piece"])
    edits = F.levenshtein("_name", "_known", max_edits)
    allowed = F.floor(F.least(F.length("_name"), F.length("_known")) / characters_per_edit)
    near = pairs.select("team", "suggestion", "confederation", edits.alias("edits"), allowed.alias("_allowed")).distinct()
    near = near.where((F.col("edits") >= 0) & (F.col("edits") <= F.col("_allowed")))
    fewest = F.min("edits").over(Window.partitionBy("team"))
    return near.withColumn("_fewest", fewest).where("edits = _fewest").select("team", "suggestion", "confederation", "edits")
