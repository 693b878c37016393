"""A Merkle manifest of a dataset, with a proof for every row.

Each row is a leaf, the hash of its values. The leaves of one tree, such as the
documents of one source, stand in the order of a key; every three neighbours are
hashed into a node, and so on up to one hash for the tree. The hashes of the trees,
in the order of their names, are joined in the same way into the root of the dataset.
A row's proof holds the hashes that its own is joined with on the way to the root:
who knows the root can check a row with nothing else at hand.

Up to 81 neighbours are hashed four levels up in one row of a table, a storey. A
node of a storey points to the one above it and holds the siblings in between.
Pointer jumping then takes all nodes to the root: each round joins the nodes with
themselves, appends the siblings of the node pointed to and takes over its pointer,
which doubles the distance covered. Only these nodes, one for every 81 rows, take
part in joins; the rows themselves are shuffled twice, as hashes.

A path is written as text: for every level the siblings to the left, ``*`` for the
node itself, the siblings to the right, and ``/``.

Defined cases: NULL is a value of its own, also as a key or as the name of a tree,
and comes first; rows with equal keys are ordered by their hash; repeated rows are
leaves of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchstats.llm.common import keep

FAN = 3
LEVELS = 4
RUN = FAN**LEVELS
# Rows of a partition are counted in the low bits of the numbers Spark gives them.
_ROWS = 2**33


def leaf(*values: Column) -> Column:
    """The hash of a row: of each value its bytes in UTF-8, after their number and
    a colon; a dash where there is none."""
    def one(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(one, values)), 256)


def fold(start: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    steps = F.filter(F.split(path, "/"), lambda step: step != "")
    return F.aggregate(steps, start, lambda node, step: F.sha2(F.replace(step, F.lit("*"), node), 256))


def siblings(path: Column) -> Column:
    """The hashes of a path, from the leaf's level up and from left to right, as one text."""
    return F.translate(path, "*/", "")


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, the number of a row within its ``tree`` from 0, and
    ``count``, the rows of the tree. A tree may fill any number of partitions."""
    columns = ["tree", *order]
    numbered = keep(rows.repartitionByRange(*columns).sortWithinPartitions(*columns)
                    .withColumn("row", F.monotonically_increasing_id()), "rows-in-order")
    part = F.floor(F.col("row") / _ROWS).alias("part")
    held = numbered.groupBy("tree", part).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("held"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("held").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = held.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("count"))
    found = numbered.withColumn("part", part).join(starts, ["tree", "part"])
    return found.withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _storey(nodes: DataFrame) -> DataFrame:
    """``nodes (tree, place, count, hash, item)`` in runs of neighbours: ``members``,
    the hashes of each level, and ``top``, what the run becomes."""
    run = F.floor(F.col("place") / RUN).alias("run")
    runs = nodes.groupBy("tree", run, "count").agg(F.array_sort(F.collect_list(F.struct("place", "hash", "item"))).alias("members"))
    runs = runs.withColumn("level0", F.transform("members", lambda m: m["hash"]))
    for n in range(LEVELS):
        below = F.col(f"level{n}")
        threes = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FAN).cast("int"))
        joined = F.transform(threes, lambda i: F.sha2(F.array_join(F.slice(below, i * FAN + 1, FAN), ""), 256))
        runs = runs.withColumn(f"level{n + 1}", F.when(F.col("count") > FAN**n, joined).otherwise(below))
    return keep(runs.withColumn("top", F.col(f"level{LEVELS}")[0]).drop("level0", f"level{LEVELS}"), "storey")


def _members(runs: DataFrame, *columns: str) -> DataFrame:
    """Every member of ``runs`` with its path to the top of its run, and ``columns``."""
    one = runs.withColumn("level0", F.transform("members", lambda m: m["hash"])).select("*", F.posexplode("members").alias("at", "member"))
    path = []
    for n in range(LEVELS):
        level, at = F.col(f"level{n}"), F.floor(F.col("at") / FAN**n).cast("int")
        own = at % FAN
        left, right = F.slice(level, at - own + 1, own), F.slice(level, at + 2, FAN - 1 - own)
        step = F.concat(F.array_join(left, ""), F.lit("*"), F.array_join(right, ""), F.lit("/"))
        path.append(F.when(F.col("count") > FAN**n, step).otherwise(""))
    return one.select("member.item", F.concat(*path).alias("path"), *columns)


def _build(leaves: DataFrame, kind: str) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """The lowest storey of all trees, the pointers of the nodes above it, and
    ``(tree, hash, node)`` with the top of each tree."""
    def node(storey: int) -> Column:
        return F.concat_ws("/", F.lit(f"{kind}{storey}"), F.col("run").cast("string"), F.col("tree"))

    level, storey, lowest, pointers, tops = leaves, 0, None, None, None
    while True:
        runs = _storey(level)
        if storey:
            found = _members(runs.withColumn("above", node(storey)), "above").withColumnRenamed("item", "node")
            pointers = found if pointers is None else pointers.unionByName(found)
        else:
            lowest = runs.withColumn("above", node(0))
        up = runs.select("tree", F.col("run").alias("place"), F.ceil(F.col("count") / RUN).alias("count"),
                         F.col("top").alias("hash"), node(storey).alias("item"))
        done = up.where("count = 1").select("tree", "hash", F.col("item").alias("node"))
        tops = done if tops is None else tops.unionByName(done)
        level, storey = up.where("count > 1"), storey + 1
        if level.isEmpty():
            return lowest, pointers, keep(tops, "tops")


def _to_root(pointers: DataFrame) -> DataFrame:
    """``pointers (node, above, path)`` with the whole path to the root."""
    while True:
        onward = pointers.select(F.col("node").alias("above"), F.col("above").alias("next"), F.col("path").alias("rest"))
        moved = keep(pointers.join(onward, "above", "left"), "pointers")
        pointers = moved.select("node", F.coalesce("next", "above").alias("above"), F.concat("path", F.coalesce("rest", F.lit(""))).alias("path"))
        if moved.where("next IS NOT NULL").isEmpty():
            return pointers


def manifest(rows: DataFrame, tree: str, key: str, hashed: str) -> DataFrame:
    """``(row, subroot, root, path)``, one row for each of ``rows``, which ``row``
    holds. ``tree`` and ``key`` name the columns that part and order the rows,
    ``hashed`` the one with their leaf hashes."""
    # NULL becomes the empty text and so comes first; all other names are longer.
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = keep(rows.select(name.alias("tree"), F.col(key).alias("key"), F.col(hashed).alias("hash"), F.struct("*").alias("item")), "leaves")
    lowest, inner, tops = _build(_placed(leaves, ["key", "hash"]), "tree")
    named = tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "hash", F.col("node").alias("item"))
    joined, upper, top = _build(_placed(named, ["key"]), "root")
    pointers = _members(joined, "above").withColumnRenamed("item", "node")
    for more in (inner, upper):
        pointers = pointers if more is None else pointers.unionByName(more)
    rest = _to_root(keep(pointers, "pointers")).select(F.col("node").alias("above"), F.col("path").alias("rest"))
    root = top.first()
    runs = lowest.join(rest, "above").join(tops.select("tree", F.col("hash").alias("subroot")), "tree")
    return _members(runs, "subroot", "rest").select(
        F.col("item").alias("row"), "subroot", F.lit(root and root["hash"]).alias("root"), F.concat("path", "rest").alias("path"))


def audit(docs: DataFrame, received: str) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)``, one
    row per document: whether the text in the column ``received`` is the one that the
    manifest of ``docs (doc_id, source, lang, n_chars, text)`` was made of."""
    known = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", leaf(*known, F.col("text")).alias("leaf"), leaf(*known, F.col(received)).alias("found"))
    proofs = manifest(leaves, "source", "doc_id", "leaf")
    proofs = proofs.select("row.*", "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
                           fold(F.col("row.found"), F.col("path")).alias("folded_root"))
    return proofs.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
