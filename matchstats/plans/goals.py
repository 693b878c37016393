"""Goal statistics: scorers, hat-tricks, goal timing and shares.

A *real* goal is a goal row whose own-goal flag is exactly ``FALSE``; repeated
rows count each time. Players are (stripped scorer, stripped team) pairs.
Every query is one or two aggregations with map-side partial aggregation, so a
team or player holding a large share of all goals adds no single-task work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchstats.functions import int_lenient, parse_date, safe_ratio, strip
from matchstats.operators.matches import join_on_match_key, real_goals
from matchstats.operators.sequences import parts_for
from matchstats.sources.tables import GOALSCORERS_COLUMNS, MATCH_KEY


def _players(goals: DataFrame) -> DataFrame:
    """Real goals with a non-blank scorer, as stripped ``scorer, team``."""
    return (
        real_goals(goals)
        .select(strip("scorer").alias("scorer"), strip("team").alias("team"), *[F.col(c) for c in MATCH_KEY])
        .where(F.col("scorer").isNotNull() & (F.col("scorer") != ""))
    )


def player_goals(goals: DataFrame) -> DataFrame:
    """Real goals per player."""
    return _players(goals).groupBy("scorer", "team").agg(F.count(F.lit(1)).alias("goals"))


def top_scorers(goals: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` players with most real goals, then scorer and team ascending."""
    return player_goals(goals).orderBy(F.desc("goals"), "scorer", "team").limit(k)


def top_scorers_per_team(goals: DataFrame) -> DataFrame:
    """The leading scorer of every team (ties to the smaller name). The best
    player is picked by an aggregate over one row per player, not a window over
    a team's goals."""
    best = player_goals(goals).groupBy("team").agg(
        F.min(F.struct((-F.col("goals")).alias("neg"), F.col("scorer"), F.col("goals"))).alias("b")
    )
    return best.select("team", F.col("b.scorer").alias("scorer"), F.col("b.goals").alias("goals"))


def hat_tricks(goals: DataFrame, min_goals: int = 3) -> DataFrame:
    """Every (match, team, scorer) with at least ``min_goals`` real goals.

    Hardly any goals of a match have the same scorer, so counting before the shuffle
    would only fill the memory of the tasks that read the goals. They are counted once
    they have come together by match, in as many parts as the session's shuffles have."""
    parts = int(goals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        _players(goals)
        .repartition(parts, *MATCH_KEY)
        .groupBy(*MATCH_KEY, "team", "scorer")
        .agg(F.count(F.lit(1)).alias("goals"))
        .where(F.col("goals") >= min_goals)
        .select(*MATCH_KEY, "team", "scorer", "goals")
    )


# Fifteen-minute bands of the match clock, by upper bound in minutes.
MINUTE_BANDS = [(15, "0-15"), (30, "16-30"), (45, "31-45"), (60, "46-60"), (75, "61-75"), (90, "76-90")]


def goals_by_minute_band(goals: DataFrame) -> DataFrame:
    """Goal rows (all of them) per fifteen-minute band, with each band's share.
    Unreadable minutes form the band ``unknown``. The share's denominator is a
    window over the few band rows, not a second pass over the goals."""
    m = int_lenient("minute")
    band = F.when(m.isNull(), F.lit("unknown"))
    for upper, label in MINUTE_BANDS:
        band = band.when(m <= upper, F.lit(label))
    band = band.otherwise(F.lit("91+"))
    counts = goals.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("goals"))
    total = F.sum("goals").over(Window.partitionBy())
    return counts.select("band", "goals", (F.col("goals") / total).alias("share"))


def late_goal_share_by_tournament(results: DataFrame, goals: DataFrame, from_minute: int = 60) -> DataFrame:
    """Per tournament: real goals, those from ``from_minute`` on and their share.
    Goals are first reduced to counts per match key, so the join meets one
    row per match instead of one per goal."""
    per_match = real_goals(goals).groupBy(*MATCH_KEY).agg(
        F.count(F.lit(1)).alias("g"), F.count_if(int_lenient("minute") >= from_minute).alias("lg")
    )
    joined = join_on_match_key(per_match, results.select(*MATCH_KEY, "tournament"))
    agg = joined.groupBy("tournament").agg(F.sum("g").alias("goals"), F.sum("lg").alias("late_goals"))
    return agg.select("tournament", "goals", "late_goals", safe_ratio("late_goals", "goals").alias("late_share"))


def own_goal_rate_by_tournament(results: DataFrame, goals: DataFrame) -> DataFrame:
    """Per tournament: goals with a readable own-goal flag (``true``/``false``
    in any case after stripping), own goals and their share."""
    flag = F.lower(strip("own_goal"))
    per_match = goals.groupBy(*MATCH_KEY).agg(
        F.count_if(flag.isin("true", "false")).alias("g"), F.count_if(flag == "true").alias("og")
    )
    joined = join_on_match_key(per_match, results.select(*MATCH_KEY, "tournament"))
    agg = joined.groupBy("tournament").agg(F.sum("g").alias("goals"), F.sum("og").alias("own_goals"))
    agg = agg.where(F.col("goals") > 0)
    return agg.select("tournament", "goals", "own_goals", safe_ratio("own_goals", "goals").alias("own_share"))


def penalty_share_by_team(goals: DataFrame) -> DataFrame:
    """Per stripped team: real goals, penalties (exactly ``TRUE``) and their share."""
    agg = real_goals(goals).groupBy(strip("team").alias("team")).agg(
        F.count(F.lit(1)).alias("goals"), F.count_if(F.col("penalty") == "TRUE").alias("penalties")
    )
    return agg.select("team", "goals", "penalties", safe_ratio("penalties", "goals").alias("penalty_share"))


def scorer_goal_span(goals: DataFrame) -> DataFrame:
    """Per player: real dated goals and first and last scoring year."""
    year = F.year(parse_date("date"))
    return (
        _players(goals)
        .where(parse_date("date").isNotNull())
        .groupBy("scorer", "team")
        .agg(F.count(F.lit(1)).alias("goals"), F.min(year).alias("first_year"), F.max(year).alias("last_year"))
    )


def unparsed_minutes(goals: DataFrame) -> DataFrame:
    """Distinct non-null minute texts that do not read as a minute, with counts."""
    return (
        goals.where(F.col("minute").isNotNull() & int_lenient("minute").isNull())
        .groupBy(F.col("minute").alias("minute_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def approx_top_scorers(goals: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Players holding at least ``min_share`` of all real goals.

    One pass with map-side partial counts per player: each task sends one
    count per player it saw, so the shuffle is bounded by players, not goals.
    The grand total is a scalar subquery over the same counts. The counts are
    exact, which is within any stated error bound."""
    per = player_goals(goals)
    total = per.agg(F.sum("goals")).scalar()
    return per.where(F.col("goals") >= F.lit(min_share) * total).select("scorer", "team", "goals")


def approx_goal_minute_quantiles(results: DataFrame, goals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile goal minute per tournament, estimated with
    Spark's mergeable quantile sketch (``percentile_approx``); relative rank
    error is about ``1 / accuracy``."""
    minutes = goals.select(*MATCH_KEY, int_lenient("minute").alias("m")).where(F.col("m").isNotNull())
    joined = join_on_match_key(minutes, results.select(*MATCH_KEY, "tournament"))
    q = F.percentile_approx("m", [0.5, 0.9], accuracy)
    return joined.groupBy("tournament").agg(q.alias("q")).select(
        "tournament", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def approx_distinct_opponents(results: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated number of distinct opponents per stripped team name.

    HyperLogLog++ sketches (``approx_count_distinct``) are built per task and
    merged, so a team with very many matches costs one fixed-size sketch per
    task rather than a set of all its opponents."""
    h, a = strip("home_team"), strip("away_team")
    sides = results.select(
        F.inline(F.array(F.struct(h.alias("team"), a.alias("opponent")), F.struct(a.alias("team"), h.alias("opponent"))))
    )
    return sides.where(F.col("team").isNotNull()).groupBy("team").agg(
        F.approx_count_distinct("opponent", rsd=relative_sd).alias("opponents")
    )


def comeback_wins(results: DataFrame, goals: DataFrame) -> DataFrame:
    """Matches won by a side that was behind at some point, reconstructed from
    the order of the goal rows.

    Only matches whose goal rows can be trusted take part: both scores
    readable, a winner, every goal row with a readable minute, and exactly as
    many home and away goal rows as the final score says (no rows for a third
    team). Goals of the same minute count together, so the score is followed
    minute by minute. ``max_deficit`` is the largest lead the loser held and
    ``deficit_minute`` the first minute at which it held it.

    Goals are first reduced to one net change per match and minute; the running
    score is a window per match, whose groups hold at most one row per minute.
    Both tables are dealt by match once, and every later step works on the matches
    where they are.
    """
    side = (
        F.when(F.col("team") == F.col("home_team"), F.lit(1))
        .when(F.col("team") == F.col("away_team"), F.lit(-1))
        .otherwise(F.lit(0))
    )
    parts = parts_for(goals)
    g = goals.select(*MATCH_KEY, side.alias("side"), int_lenient("minute").alias("minute")).repartition(parts, *MATCH_KEY)
    # Counts per match and minute; unreadable minutes form their own group, which
    # makes the match unusable if it has any goals.
    minutes = g.groupBy(*MATCH_KEY, "minute").agg(
        F.count_if(F.col("side") == 1).alias("h"),
        F.count_if(F.col("side") == -1).alias("a"),
        F.count_if(F.col("side") == 0).alias("o"),
    )
    so_far = Window.partitionBy(*MATCH_KEY).orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    running = minutes.withColumn("diff", F.sum(F.col("h") - F.col("a")).over(so_far))
    totals = running.groupBy(*MATCH_KEY).agg(
        F.sum("h").alias("home_rows"),
        F.sum("a").alias("away_rows"),
        F.sum(F.col("o") + F.when(F.col("minute").isNull(), F.col("h") + F.col("a")).otherwise(F.lit(0))).alias(
            "unusable"
        ),
        F.min(F.struct("diff", "minute")).alias("low"),
        F.min(F.struct((-F.col("diff")).alias("neg"), F.col("minute"))).alias("high"),
    )
    h, a = int_lenient("home_score"), int_lenient("away_score")
    decided = (
        results.where(h.isNotNull() & a.isNotNull() & (h != a))
        .select(*MATCH_KEY, "tournament", h.alias("home_score"), a.alias("away_score"))
        .repartition(parts, *MATCH_KEY)
        .distinct()
    )
    # As differences, or the scores would become keys of the join and move every row again.
    joined = decided.join(totals.hint("merge"), on=MATCH_KEY).where(
        (F.col("unusable") == 0)
        & (F.col("home_rows") - F.col("home_score") == 0)
        & (F.col("away_rows") - F.col("away_score") == 0)
    )
    home_won = F.col("home_score") > F.col("away_score")
    deficit = F.when(home_won, -F.col("low.diff")).otherwise(-F.col("high.neg"))
    minute = F.when(home_won, F.col("low.minute")).otherwise(F.col("high.minute"))
    return joined.select(
        parse_date("date").alias("date"),
        "home_team",
        "away_team",
        "tournament",
        "home_score",
        "away_score",
        F.when(home_won, F.col("home_team")).otherwise(F.col("away_team")).alias("winner"),
        deficit.cast("int").alias("max_deficit"),
        minute.alias("deficit_minute"),
    ).where(F.col("max_deficit") > 0)


def outcomes_by_lead(results: DataFrame, goals: DataFrame, last_minute: int = 90) -> DataFrame:
    """How matches ended, by the home side's lead at each minute from 0 on.

    A match takes part if its distinct goal rows agree with its final score and
    all have a readable minute. Stoppage time belongs to the minute it follows:
    ``45+2`` counts from minute 45 on. Repeated rows change nothing.

    A match is reduced to the few spans of minutes in which its lead stayed the
    same. Equal spans of all matches are counted before they are spread over their
    minutes, so that step has no more rows than there are different spans."""
    stoppage = F.regexp_extract(strip("minute"), r"^([0-9]+)[+][0-9]+\z", 1).try_cast("int")
    side = F.when(F.col("team") == F.col("home_team"), 1).when(F.col("team") == F.col("away_team"), -1).otherwise(0)
    # Both tables are dealt by match once; every later step works on the matches where they are.
    rows = goals.select(*GOALSCORERS_COLUMNS)
    parts = parts_for(rows)
    minutes = (
        rows.repartition(parts, *MATCH_KEY).distinct()
        .groupBy(*MATCH_KEY, F.greatest(F.coalesce(int_lenient("minute"), stoppage), F.lit(0)).alias("minute"),
                 (int_lenient("minute").isNull() & stoppage.isNull()).alias("unread"))
        .agg(F.count_if(side == 1).alias("h"), F.count_if(side == -1).alias("a"), F.count_if(side == 0).alias("o"))
    )
    change = F.struct("minute", (F.col("h") - F.col("a")).alias("net"))
    totals = minutes.groupBy(*MATCH_KEY).agg(
        F.sum("h").alias("home_rows"), F.sum("a").alias("away_rows"), (F.max("unread") | (F.sum("o") > 0)).alias("unusable"),
        F.collect_list(F.when(F.col("minute") <= last_minute, change)).alias("changes"))
    h, a = int_lenient("home_score"), int_lenient("away_score")
    played = results.where(h.isNotNull() & a.isNotNull()).select(*MATCH_KEY, h.alias("hs"), a.alias("as"))
    usable = played.repartition(parts, *MATCH_KEY).distinct().join(totals.hint("merge"), MATCH_KEY, "left").where(
        ~F.coalesce("unusable", F.lit(False))
        & (F.coalesce("home_rows", F.lit(0)) == F.col("hs")) & (F.coalesce("away_rows", F.lit(0)) == F.col("as"))
    )
    kick_off = F.array(F.struct(F.lit(-1).alias("minute"), F.lit(0).cast("long").alias("net")))
    steps = usable.select(*MATCH_KEY, F.signum(F.col("hs") - F.col("as")).cast("int").alias("result"),
                          F.inline(F.concat(kick_off, F.coalesce("changes", F.array()))))
    in_match = Window.partitionBy(*MATCH_KEY).orderBy("minute")
    spans = steps.select(
        "result",
        F.greatest("minute", F.lit(0)).alias("start"),
        F.coalesce(F.lead("minute").over(in_match), F.lit(last_minute + 1)).alias("stop"),
        F.sum("net").over(in_match.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("lead"),
    )
    counted = spans.where("start < stop").groupBy("result", "start", "stop", "lead").agg(F.count(F.lit(1)).alias("n"))
    each = counted.select(F.explode(F.sequence("start", F.col("stop") - 1)).alias("minute"), "lead", "result", "n")

    def ended(result: int):
        return F.sum(F.when(F.col("result") == result, F.col("n")).otherwise(0))

    return each.groupBy("minute", "lead").agg(
        F.sum("n").alias("matches"), ended(1).alias("home_wins"), ended(0).alias("draws"), ended(-1).alias("away_wins"))
