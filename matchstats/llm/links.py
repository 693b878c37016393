"""From candidate buckets to verified groups, without comparing all pairs."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchstats.llm.common import keep, small
from matchstats.operators.graph import connected_components

# Hub rounds before the remaining pairs are compared one by one.
HUB_ROUNDS = 8
# The remaining pairs are few when there are no more than this many for each node.
PAIRS_PER_NODE = 25
# Hubs have done their work when a round leaves more than this share of the pairs.
STILL_LEFT = 0.9
# Sums of weights are rounded; bounds give way by this share so that no link is lost.
ROUNDING = 1e-4


def bands_for(threshold: float, rows: int, recall: float) -> int:
    """The fewest bands of ``rows`` minima that meet in at least one band with
    probability ``recall`` for a pair of similarity ``threshold``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def shared_weights(runs: DataFrame, threshold: float) -> DataFrame:
    """``(node, weight, shared)`` for the nodes of ``runs (node, run, weight)`` that can
    be as similar as ``threshold`` to another one: the weight of all their runs, and of
    those that another such node has too.

    Two nodes have no more in common than the smaller of their shared weights. A node
    with too many runs of its own is similar to none and leaves, after which more runs
    belong to one node alone; this is repeated while it removes a tenth of the nodes."""
    nodes = keep(runs.groupBy("node").agg(F.sum("weight").alias("weight")), "weights")
    before = nodes.count()
    while True:
        single = runs.groupBy("run").agg(F.min("node").alias("node"), F.max("node").alias("last"), F.max("weight").alias("own"))
        own = single.where("node = last").groupBy("node").agg(F.sum("own").alias("own"))
        shared = F.col("weight") - F.coalesce("own", F.lit(0.0))
        able = nodes.join(own, "node", "left").select("node", "weight", shared.alias("shared"))
        able = keep(able.where(F.col("shared") >= F.col("weight") * (threshold - ROUNDING)), "able")
        now = able.count()
        if now > 0.9 * before or not now:
            return able
        before, nodes = now, able.select("node", "weight")
        runs = runs.join(small(nodes.select("node"), now), "node", "left_semi")


def group_candidates(
    buckets: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    runs_of: Callable[[DataFrame], DataFrame],
    threshold: float,
) -> DataFrame:
    """``(node, component)`` for every node of ``buckets (bucket, node)`` that
    shares a bucket: the groups formed by the verified links between nodes of
    one bucket.

    ``verify`` takes pairs ``(a, b)`` and returns those that hold. In each round
    every bucket compares one node, its hub, with the nodes not yet in the hub's
    group, so a bucket of n nodes costs n comparisons instead of n squared. Once
    the pairs that still join different groups are no more than a few per node,
    or hubs no longer help, exactly those pairs are compared. If they are many,
    ``runs_of`` gives ``(node, run, weight)`` for a table of nodes, and only pairs
    are formed whose shared runs (:func:`shared_weights`) can reach ``threshold``, a
    weighted Jaccard similarity. No pair that could join two groups is left out.

    Between the rounds a group only takes the smallest label within two links,
    which is enough to gather a hub's group; labels that still belong together are
    joined once, at the end.
    """

    def label_links(held: DataFrame, groups: DataFrame) -> DataFrame:
        """The pairs of different labels that links join."""
        a, b = (small(groups.toDF(node, label), total) for node, label in (("a", "src"), ("b", "dst")))
        return held.join(a, "a").join(b, "b").where("src <> dst").select("src", "dst")

    def relabel(groups: DataFrame, changed: DataFrame) -> DataFrame:
        return groups.join(changed, "component", "left").select("node", F.coalesce("new", "component").alias("component"))

    shared = buckets.groupBy("bucket").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x < y")
    buckets = keep(buckets.join(shared.select("bucket"), "bucket", "left_semi").distinct(), "buckets")
    nodes = keep(buckets.select("node").distinct(), "nodes")
    total = nodes.count()
    groups, tried, links, before = nodes.withColumn("component", F.col("node")), None, None, math.inf
    for turn in range(HUB_ROUNDS + 1):
        labelled = buckets.join(small(groups, total), "node")
        sizes = labelled.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
        open_ = sizes.groupBy("bucket").agg(
            F.sum("n").cast("double").alias("all"),
            F.sum(F.col("n").cast("double") * F.col("n")).alias("within"),
            F.max_by("component", F.struct("n", "component")).alias("main"),
            F.count(F.lit(1)).alias("groups"),
        )
        open_ = keep(open_.where("groups > 1"), "open")
        left = open_.agg(F.sum((F.col("all") ** 2 - F.col("within")) / 2)).first()[0]
        if not left:
            break
        few = left <= PAIRS_PER_NODE * total
        last = few or turn == HUB_ROUNDS or left > STILL_LEFT * before
        before = left
        if last:
            here, can_hold = labelled.join(open_.select("bucket", "main"), "bucket"), F.lit(True)
            if not few and turn:
                able = shared_weights(runs_of(here.select("node").distinct()), threshold)
                here = here.join(small(able), "node")
                common, both = F.least("shared", "their_shared"), F.col("weight") + F.col("their_weight")
                can_hold = common >= (both - common) * (threshold - ROUNDING)
            others = here.drop("main").withColumnsRenamed(
                {"node": "other", "component": "theirs", "weight": "their_weight", "shared": "their_shared"}
            )
            pairs = here.where("component <> main").join(others, "bucket").where((F.col("component") != F.col("theirs")) & can_hold)
        else:
            turns = F.min_by(F.struct(F.col("node").alias("other"), F.col("component").alias("theirs")),
                             F.xxhash64("node", F.lit(turn)))
            hubs = labelled.join(open_.select("bucket"), "bucket", "left_semi").groupBy("bucket").agg(turns.alias("hub"))
            pairs = labelled.join(hubs.select("bucket", "hub.*"), "bucket").where("component <> theirs")
        pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = keep(pairs, "pairs")
        held = keep(verify(pairs), "links")
        tried = pairs if tried is None else tried.unionByName(pairs)
        links = held if links is None else links.unionByName(held)
        joined = label_links(held, groups)
        both = keep(joined.unionByName(joined.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(), "joined")
        near = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("new"))
        changed = both.join(near.toDF("dst", "new"), "dst").groupBy("src").agg(F.min("new").alias("new"))
        groups = keep(relabel(groups, changed.withColumnRenamed("src", "component")), "groups")
        if last:
            break
    if links is None:
        return groups
    joined = keep(label_links(links, groups).distinct(), "joined")
    whole = connected_components(joined.select(F.explode(F.array("src", "dst")).alias("node")), joined)
    return keep(relabel(groups, whole.select(F.col("node").alias("component"), F.col("component").alias("new"))), "groups")
