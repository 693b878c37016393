"""Near-duplicate vectors by product quantisation, checked exactly.

Vectors of one label are linked when their cosine is at least a threshold. The
coarse quantiser and the codebooks are fitted on a bounded sample; every vector
is indexed and every vector is a query:

* a vector is stored in the inverted list of its nearest centre, as the codes of
  its residual in a few subspaces, with the exact length of the coding error;
* a query probes every list that a vector within the threshold can lie in: for
  unit vectors the threshold is a distance, and a list is left out only when all
  of its vectors are farther away, because the plane halfway between its centre
  and the query's own is, or the ball around its centre that holds them all;
* in a list, distances from lookup tables, less the coding error, leave few
  candidates, whose cosine is then computed in double precision.

In many dimensions such bounds rule out few lists, and every list a vector probes
costs a copy of it. So lists are long, and there is more than one only for labels
with tens of thousands of vectors.

Vectors with equal components count as one vector with copies. A task works on
one block of a list and the queries that probe it, and returns counts and a
spanning forest of the links, not the links themselves.

Defined cases: a vector that is NULL, all zero, or holds NULL or non-finite
components links with nothing, and so does one with a NULL label; vectors of
different lengths do not link; repeated ``vec_id`` rows keep one row each; an
empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchstats.llm.common import keep
from matchstats.operators.graph import connected_components

SAMPLE = 20_000
LIST_SIZE = 20_000
MAX_LISTS = 1024
SUBSPACES = 8
CODES = 32
# Numbers in a block of a list and in a part of its queries, and the vectors of each
# that are compared at a time.
BLOCK = 2_000_000
TILE = 1500


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)


def fit_centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``points`` by k-means, started from evenly spaced rows."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)]
    for _ in range(rounds):
        near = _nearest(points, centres)
        size = np.bincount(near, minlength=len(centres))
        order = np.argsort(near, kind="stable")
        sums = np.add.reduceat(points[order], (np.cumsum(size) - size)[size > 0], axis=0)
        centres = centres.copy()
        centres[size > 0] = sums / size[size > 0, None]
    return centres


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges (row, column) that join the same rows and columns as all true cells."""
    edges, rows, columns = [], np.ones(len(linked), bool), np.ones(linked.shape[1], bool)
    for start in np.flatnonzero(linked.any(1)):
        if not rows[start]:
            continue
        rows[start], front = False, [start]
        while front:
            row = front.pop()
            new = np.flatnonzero(linked[row] & columns)
            columns[new] = False
            edges += [(row, c) for c in new]
            for c in new:
                more = np.flatnonzero(linked[:, c] & rows)
                rows[more] = False
                edges += [(r, c) for r in more]
                front += more.tolist()
    return edges


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors
    (vec_id, embedding, label)``."""
    reach = math.sqrt(2 - 2 * threshold) + 1e-6
    numbers = F.transform("embedding", lambda x: x + F.lit(0).cast("float"))  # -0.0 becomes 0.0
    usable = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(numbers, lambda x: x != 0)
    kind = vectors.select(numbers.alias("v")).schema["v"].dataType.simpleString()
    valid = vectors.where(F.col("label").isNotNull() & usable).select("vec_id", "label", numbers.alias("v"))
    members = valid.withColumn("copy", F.struct("label", F.xxhash64("v").alias("x"), F.xxhash64(F.lit(1), F.reverse("v")).alias("y")))
    members = keep(members.select("vec_id", "copy", "v"), "vectors")
    unique = members.groupBy("copy").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v"))
    unique = keep(unique.select("node", "copies", F.col("copy.label").alias("label"), F.size("v").alias("width"), "v"), "distinct-vectors")
    total = unique.count()
    largest = unique.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    lists = max(1, min(MAX_LISTS, largest // LIST_SIZE))
    share = 2**31 * min(1.0, SAMPLE / max(1, total))
    drawn = unique.where(F.pmod(F.xxhash64("node"), F.lit(2**31)) < share)
    models = {}
    for width, rows in drawn.select("width", "node", "v").toPandas().sort_values("node").groupby("width"):
        points = np.array(rows["v"].tolist(), np.float64)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        centres = fit_centres(points, lists)
        residual = np.array_split(points - centres[_nearest(points, centres)], SUBSPACES, axis=1)
        apart = np.sqrt([((centres - c) ** 2).sum(1) for c in centres])
        models[width] = centres, [fit_centres(r, CODES) for r in residual], apart

    def squared_distances(batches):
        for batch in batches:
            for width, rows in batch.groupby("width"):
                points = np.array(rows["v"].tolist(), np.float64)
                points /= np.linalg.norm(points, axis=1, keepdims=True)
                centres = models[width][0] if width in models else np.zeros((1, width))
                yield width, rows, centres, 1 + (centres**2).sum(1) - 2 * points @ centres.T

    def measure(batches):
        for width, _, _, away in squared_distances(batches):
            # Rounding can decide between centres that are equally near, so both count.
            row, near = np.nonzero(away <= away.min(1)[:, None] + 1e-9)
            nearest = pd.DataFrame({"width": width, "list": near, "radius": np.sqrt(np.maximum(0, away[row, near]))})
            yield nearest.groupby(["width", "list"], as_index=False).max()

    measured = unique.select("width", "v").mapInPandas(measure, "width int, list int, radius double")
    radii = {(r["width"], r["list"]): r["radius"] for r in measured.groupBy("width", "list").agg(F.max("radius").alias("radius")).collect()}

    def index(batches):
        for width, rows, centres, away in squared_distances(batches):
            home = np.argmin(away, axis=1)
            apart = models[width][2][home] if width in models else np.zeros((1, 1))
            radius = np.array([radii.get((width, at), -reach) for at in range(len(centres))])
            beyond = away - away[np.arange(len(rows)), home][:, None] > 2 * reach * apart + 1e-9
            query, probed = np.nonzero(~beyond & (np.sqrt(np.maximum(0, away)) <= reach + radius))
            out = rows.iloc[query][["node", "copies", "label", "width"]].assign(list=probed, stored=home[query] == probed)
            yield out.assign(v=rows["v"].to_numpy()[query])

    def compare(key, stored, queries):
        _, width, at, _ = key
        centres, books, _ = models.get(width, (np.zeros((1, width)), None, None))

        def unit(rows):
            points = np.array(rows["v"].tolist(), np.float64)
            return points / np.linalg.norm(points, axis=1, keepdims=True)

        found = [pd.DataFrame({"node": [], "links": [], "other": []}, dtype=np.int64)]
        for a in range(0, len(stored) if len(queries) else 0, TILE):
            own = stored.iloc[a : a + TILE]
            points, copies, own = unit(own), own["copies"].to_numpy(np.float64), own["node"].to_numpy()
            if books:
                residual = np.array_split(points - centres[at], SUBSPACES, axis=1)
                codes = [_nearest(r, b) for r, b in zip(residual, books)]
                error = np.sqrt(sum(((r - b[c]) ** 2).sum(1) for r, b, c in zip(residual, books, codes)))
                within = ((reach + error) ** 2 + 1e-4).astype(np.float32)
            for b in range(0, len(queries), TILE):
                asked, node = unit(queries.iloc[b : b + TILE]), queries["node"].to_numpy()[b : b + TILE]
                near = node[:, None] != own
                if books:
                    away = np.zeros(near.shape, np.float32)
                    for q, book, c in zip(np.array_split(asked - centres[at], SUBSPACES, axis=1), books, codes):
                        table = (q**2).sum(1)[:, None] + (book**2).sum(1) - 2 * q @ book.T
                        away += np.take(table.astype(np.float32), c, axis=1)
                    near &= away <= within
                row, column = np.nonzero(near)
                linked = np.zeros(near.shape, bool)
                for i in range(0, len(row), 2**16):
                    r, c = row[i : i + 2**16], column[i : i + 2**16]
                    linked[r, c] = np.einsum("ij,ij->i", asked[r], points[c]) >= threshold
                links = linked @ copies
                hit = links > 0
                if hit.any():
                    forest = np.array(_forest(linked), np.int64).reshape(-1, 2)
                    found.append(pd.DataFrame({"node": node[hit], "links": links[hit].astype(np.int64), "other": node[hit]}))
                    found.append(pd.DataFrame({"node": node[forest[:, 0]], "links": 0, "other": own[forest[:, 1]]}))
        return pd.concat(found)

    # Long lists are cut into blocks and their queries into parts; a task holds one of each.
    probes = unique.mapInPandas(index, "node long, copies long, label long, width int, list int, stored boolean, v " + kind)
    probes = keep(probes, "probes")

    def pieces(rows):
        return F.ceil(rows * F.col("width") / BLOCK).cast("int")

    sizes = probes.groupBy("label", "width", "list").agg(F.count_if("stored").alias("held"), F.count(F.lit(1)).alias("asked"))
    sizes = sizes.where("held > 0").select("label", "width", "list", pieces(F.col("held")).alias("blocks"), pieces(F.col("asked")).alias("parts"))
    probes = probes.join(sizes, ["label", "width", "list"])
    key = ["label", "width", "list", "block"]
    stored = probes.where("stored").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    stored = stored.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asked = probes.withColumn("part", F.pmod(F.xxhash64("node", F.lit(7)), F.col("parts")).cast("int"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    deal = F.struct("block", "part").alias("block")
    columns = ["node", "copies", "v"]
    found = (
        stored.select("label", "width", "list", deal, *columns).toDF(*key, *columns).groupBy(*key)
        .cogroup(asked.select("label", "width", "list", deal, *columns).toDF(*key, *columns).groupBy(*key))
        .applyInPandas(compare, "node long, links long, other long")
    )
    found = keep(found, "links")
    nodes = unique.select("node")
    groups = connected_components(nodes, found.where("node <> other").select(F.col("node").alias("src"), F.col("other").alias("dst")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = unique.select("node", "copies").join(groups, "node").join(counts, "node", "left")
    texts = members.groupBy("copy").agg(F.min("vec_id").alias("node")).join(classes, "node")
    labelled = members.select("vec_id", "copy").join(texts, "copy").groupBy("vec_id").agg(
        F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.min("component").alias("component"))
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(labelled, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
