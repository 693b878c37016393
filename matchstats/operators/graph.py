"""Iterative graph algorithms over the team graph, as DataFrame jobs.

Teams are nodes and matches are edges. Every algorithm works on the distinct
(or weight-aggregated) edge list, which is bounded by the number of team pairs
however many matches there are, and iterates joins and aggregations until a
fixed point. Each iteration's result is written with ``checkpoint()`` to the
session's checkpoint folder, which cuts the lineage (plans stay small) and lets
a lost executor be recovered from the last iteration instead of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: each node labelled with the smallest node of its
    connected component.

    ``nodes`` has a column ``node``; ``edges`` has ``src, dst`` in any direction,
    repeats and self-loops allowed. The edge list is read once. It is then
    contracted by alternating stars: first every node hands its larger
    neighbours to the smallest node it knows, then every node hands its smaller
    ones over. The number of rounds grows with the logarithm of the component
    size, however long the chains are, and the loop ends only when a round
    changes nothing, so every component is complete.
    """
    hi, lo = F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    links = _cut(edges.where(F.col("src") != F.col("dst")).select(hi, lo).distinct())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        centre = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        large = both.join(centre, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        large = large.distinct()
        centre = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(centre, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = _cut(small.unionByName(centre.withColumnRenamed("m", "lo")).distinct())
    label = links.select(F.col("hi").alias("node"), F.col("lo").alias("label"))
    found = nodes.select("node").distinct().join(label, "node", "left")
    return found.select("node", F.coalesce("label", "node").alias("component"))


def bfs_hops(nodes: DataFrame, edges: DataFrame, source: str) -> DataFrame:
    """``(node, hops)``: fewest edges from ``source`` to every reachable node
    (the source itself at 0), by frontier expansion until no new node is found.
    The edge list is read once. Unreachable nodes are absent; a source that is
    not a node gives no rows."""
    edges = _cut(edges.select("src", "dst").distinct())
    reached = _cut(nodes.where(F.col("node") == source).select("node", F.lit(0).alias("hops")).distinct())
    frontier, step = reached, 0
    while not frontier.isEmpty():
        step += 1
        frontier = _cut(
            edges.join(frontier, edges.src == frontier.node)
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached, "node", "left_anti")
            .select("node", F.lit(step).alias("hops"))
        )
        reached = _cut(reached.unionByName(frontier))
    return reached


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 1000,
    check_every: int = 10,
) -> DataFrame:
    """``(node, score)``: the stationary distribution of a random walk that
    follows out-edges in proportion to their ``weight`` with probability
    ``damping`` and otherwise jumps to a uniformly chosen node; nodes without
    out-edges always jump uniformly. Scores sum to 1.

    Because the jump and the escape from nodes without out-edges are both
    uniform, the walk's distribution is proportional to the fixed point of
    ``x = (1 - damping) / n + damping * P^T x`` in which the mass of such nodes
    simply leaves; the result is that fixed point normalised to sum 1. Each
    iteration is then one join and one aggregation over the weighted edge list
    (``src, dst, weight``), with no global value to carry between iterations.
    Every ``check_every`` iterations the vector is checkpointed and the
    iteration stops once its L1 change falls below ``tolerance``.
    """
    nodes = _cut(nodes.select("node").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(0.0).cast("double"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    transitions = _cut(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p"))
    )
    base = (1.0 - damping) / n
    # Expressions of one iteration, built once: joins use column names, so the
    # same expressions serve every iteration's plan.
    inflow = F.sum(F.col("p") * F.col("score")).alias("inflow")
    updated = (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("score")
    as_source = [F.col("node").alias("src"), F.col("score")]
    as_node = [F.col("dst").alias("node"), F.col("inflow")]
    x = _cut(nodes.withColumn("score", F.lit(base)))
    last = x
    for i in range(1, max_iterations + 1):
        flow = transitions.join(x.select(*as_source), "src").groupBy("dst").agg(inflow).select(*as_node)
        x = nodes.join(flow, "node", "left").select("node", updated)
        if i % check_every == 0:
            x = _cut(x)
            diff = F.sum(F.abs(F.col("a.score") - F.col("b.score")))
            delta = x.alias("a").join(last.alias("b"), "node").agg(diff).first()[0]
            last = x
            if delta is not None and delta < tolerance * base * n:
                break
    else:
        raise RuntimeError(f"the scores still changed after {max_iterations} iterations; raise max_iterations")
    total = x.agg(F.sum("score")).first()[0]
    return x.select("node", (F.col("score") / F.lit(total)).alias("score"))


def rank_by_score(scores: DataFrame, node_col: str = "node") -> DataFrame:
    """Adds ``rank`` (1 = highest score, ties by node name), computed as a
    distributed global numbering (:func:`global_rank`)."""
    return global_rank(scores, [F.desc("score"), F.asc(node_col)], "rank")


def global_rank(df: DataFrame, order: list, out: str, partitions: int | None = None) -> DataFrame:
    """Adds ``out``: each row's 1-based position in the global ``order``.

    The rows are range-partitioned on the order and sorted within each
    partition, then checkpointed so every row keeps its partition. Rows are
    numbered inside their partition, and each partition's offset is a running
    sum over one count per partition (a table with as many rows as there are
    partitions). No task ever holds more than its own range.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    placed = _cut(ranged.withColumn("_part", F.spark_partition_id()))
    local = placed.withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranked = local.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(out, (F.col("_offset") + F.col("_pos")).cast("int")).drop("_part", "_pos", "_offset")
