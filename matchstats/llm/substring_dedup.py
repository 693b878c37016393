"""Passages that repeat across documents.

Two kinds of repeats are found. The first are equal runs of at least 50 words,
wherever they start and end: in the middle of a line or across lines. Every such
run is found. A window of 50 words is known by the least hash of the shorter runs
in it, so equal windows have equal marks; only windows whose mark stands in
another document too are compared, by a hash of all their words.

The second are whole paragraphs with small changes. A document's paragraphs are
its lines. Paragraphs with the same words are one candidate; different ones are
near copies when the Jaccard similarity of their runs of five words is at least
0.8. MinHash bands, as many as the wanted recall asks for, propose the pairs,
every pair is checked exactly, and linked paragraphs form one passage. A stretch
of neighbouring paragraphs is reported when each of them also stands in another
document and together they have at least 50 words, so short common lines in an
otherwise unique text are left alone. A changed passage inside longer, different
lines is found as far as its equal runs have 50 words.

Defined cases: words are lower-cased and parted by white space; lines without
words do not count and do not part neighbours; NULL and empty texts have no
paragraphs; repeats within one document alone are not reported; the first place
of a passage, by ``doc_id`` and position, stays and the others are to be
removed; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchstats.llm.common import keep, small
from matchstats.llm.links import bands_for, group_candidates
from matchstats.llm.shingles import band_keys, flat_words, list_column, mix, read_pairs, run_rows, shingle, slices, word_lists

WORDS = 5
SIMILARITY = 0.8
LEAST_WORDS = 50
BAND_ROWS = 3
RECALL = 0.9995
_SEEDS = mix(np.arange(1, 1025, dtype=np.uint64))


def paragraphs(text: Column) -> Column:
    """The lines of a text."""
    return F.split(text, r"\r\n|\n|\r")


def _lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, para, words)`` for every line that has words."""
    lines = docs.select("doc_id", F.posexplode(paragraphs(docs["text"])).alias("para", "text"))
    return word_lists(lines).where(F.length("words") > 0)


def near_copies(lines: DataFrame, threshold: float) -> DataFrame:
    """``(node, component)`` of the paragraphs of ``lines (node, words)`` that
    share a band with another one; equal components are copies of each other.

    Two different sets of similarity s differ in one run at least, so they have
    s / (1 - s) common runs or more; shorter paragraphs need no comparison."""
    bands = bands_for(threshold, BAND_ROWS, RECALL)
    least = int(threshold / (1 - threshold) + 1e-9) + WORDS - 1

    def sketch(batches):
        for batch in slices(batches, "words"):
            runs, _, ends = shingle(*flat_words(batch.column("words")), WORDS)
            minima = np.empty((len(ends) - 1, bands * BAND_ROWS), np.uint64)
            for k in range(minima.shape[1] if len(runs) else 0):
                minima[:, k] = np.minimum.reduceat((runs ^ _SEEDS[k]) * _SEEDS[-1 - k] >> np.uint64(8), ends[:-1])
            keys = list_column(band_keys(minima, BAND_ROWS), bands)
            yield pa.RecordBatch.from_arrays([batch.column("node"), keys], ["node", "bands"])

    def run_sets(column):
        runs, _, ends = shingle(*flat_words(column), WORDS)
        return [np.unique(runs[a:b]) for a, b in zip(ends[:-1], ends[1:])]

    def check(batches):
        for batch, sets in read_pairs(batches, run_sets):
            held = []
            for x, y in sets:
                common = len(np.intersect1d(x, y, assume_unique=True))
                held.append(common >= threshold * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(held, pa.bool_()))

    def weigh(batches):
        for batch in slices(batches, "words"):
            yield run_rows(batch.column("node"), [(runs, np.ones(len(runs))) for runs in run_sets(batch.column("words"))])

    def lists_of(nodes: DataFrame) -> DataFrame:
        sets = lines.join(small(nodes), "node", "left_semi").groupBy("node").agg(F.first("words").alias("words"))
        return keep(sets, "word-lists")

    def runs_of(nodes: DataFrame) -> DataFrame:
        return keep(lists_of(nodes).mapInArrow(weigh, "node long, run long, weight float"), "runs")

    def verify(pairs: DataFrame) -> DataFrame:
        sets = lists_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        return pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").mapInArrow(check, "a long, b long")

    sketched = lines.where(F.length("words") >= 4 * least).mapInArrow(sketch, "node long, bands array<long>")
    return group_candidates(sketched.select(F.explode("bands").alias("bucket"), "node"), verify, runs_of, threshold)


def _over(values: np.ndarray, size: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """At each place, ``join`` over the ``size`` values that start there. Places
    near the end, where fewer values are left, hold no meaning."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = join(values, np.concatenate([values[step:], values[:step]]))
        reach += step
    return values


def windows_of(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places at which ``size`` words of one text start, with a hash of those
    words and their mark, the least hash of the runs of half as many words in them."""
    places = np.flatnonzero(np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words)) >= size)
    single = mix(words.astype(np.int64).view(np.uint64) + np.uint64(1 << 33))
    half = _over(single, (size + 1) // 2, _chain)
    marks = _over(half, size - (size + 1) // 2 + 1, np.minimum)
    return places, _over(single, size, _chain)[places].view(np.int64), marks[places].view(np.int64)


def stretches_of(
    row: np.ndarray, places: np.ndarray, marks: np.ndarray, hashes: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of windows start, and a hash of the windows of each. A stretch
    has neighbouring windows of one text with one mark, ``longest`` at most, so texts
    that share a passage have the same stretches in it, but for the first and last."""
    each = np.arange(len(row))
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (places[1:] != places[:-1] + 1) | (marks[1:] != marks[:-1])
    new |= (each - np.maximum.accumulate(np.where(new, each, 0))) % longest == 0
    first = np.flatnonzero(new)
    if not len(first):
        return first, np.zeros(0, np.int64)
    order = (each - np.repeat(first, np.diff(first, append=len(row)))).astype(np.uint64)
    return first, np.add.reduceat(mix(hashes.view(np.uint64) + order * _SEEDS[1]), first).view(np.int64)


def _chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * _SEEDS[0] + second)


def equal_runs(docs: DataFrame, least_words: int) -> DataFrame:
    """``(doc_id, start, stop, passage_id, first_doc_id, removed)``: the runs of at
    least ``least_words`` words that also stand in another document, by the places
    of their words in the text. Runs of different passages can overlap."""
    texts = keep(word_lists(docs.select("doc_id", "text")).where(F.length("words") >= 4 * least_words), "texts")

    def mark(batches):
        for batch in slices(batches, "words"):
            words, offsets = flat_words(batch.column("words"))
            places, _, marks = windows_of(words, offsets, least_words)
            row = np.searchsorted(offsets, places, "right") - 1
            new = np.ones(len(places), bool)
            new[1:] = (marks[1:] != marks[:-1]) | (row[1:] != row[:-1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row[new])), pa.array(marks[new])], ["doc_id", "mark"])

    def compare(batches):
        for batch in slices(batches, "words"):
            words, offsets = flat_words(batch.column("words"))
            places, hashes, marks = windows_of(words, offsets, least_words)
            row = np.searchsorted(offsets, places, "right") - 1
            shared = np.zeros(len(places), bool)
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            for a, b, known in zip(ends[:-1], ends[1:], batch.column("marks")):
                shared[a:b] = np.isin(marks[a:b], known.values.to_numpy())
            row, places, marks, hashes = row[shared], places[shared], marks[shared], hashes[shared]
            first, keys = stretches_of(row, places, marks, hashes, least_words)
            ids = batch.column("doc_id").take(pa.array(row[first]))
            at = pa.array((places - offsets[row])[first].astype(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(row)).astype(np.int32)), pa.array(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(keys), ids, at, lists], ["stretch", "doc_id", "at", "windows"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    marks = keep(texts.mapInArrow(mark, f"doc_id {kind}, mark long"), "marks")
    common = marks.groupBy("mark").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y")).where("x < y").select("mark")
    common = keep(common, "common-marks")
    known = marks.join(small(common), "mark").groupBy("doc_id").agg(F.collect_set("mark").alias("marks"))
    found = texts.join(known, "doc_id").mapInArrow(compare, f"stretch long, doc_id {kind}, at int, windows array<long>")
    stretches = keep(found, "stretches")
    different = stretches.groupBy("stretch").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last_doc"), F.first("windows").alias("windows")
    )
    windows = keep(different, "different-stretches").select("stretch", "first", "last_doc", F.posexplode("windows").alias("i", "window"))

    # A passage is a run of windows that stand nowhere earlier.
    earliest = F.min(F.struct("first.doc_id", (F.col("first.at") + F.col("i")).alias("at"))).alias("first")
    firsts = windows.groupBy("window").agg(earliest, F.max("last_doc").alias("last_doc")).where("first.doc_id < last_doc")
    firsts = firsts.select("window", F.col("first.doc_id").alias("first_doc_id"), F.col("first.at").alias("first_at"))
    in_first = Window.partitionBy("first_doc_id").orderBy("first_at")
    firsts = firsts.withColumn("run", F.col("first_at") - F.row_number().over(in_first))
    firsts = keep(firsts.select("window", "first_doc_id", "first_at", F.xxhash64("first_doc_id", "run").alias("passage_id")), "first-windows")

    # Windows of a stretch that follow each other in their passage too are one part of it.
    origin = (F.col("first_at") - F.col("i")).alias("origin")
    parts = windows.join(small(firsts), "window").groupBy("stretch", "passage_id", "first_doc_id", origin)
    parts = keep(parts.agg(F.min("i").alias("i"), F.max("i").alias("j")), "parts")
    placed = stretches.select("stretch", "doc_id", "at").join(small(parts), "stretch")
    placed = placed.withColumn("removed", (F.col("first_doc_id") != F.col("doc_id")) | (F.col("origin") != F.col("at")))
    placed = placed.withColumn("start", F.col("at") + F.col("i")).withColumn("stop", F.col("at") + F.col("j") + 1)
    key = ["doc_id", "passage_id", "first_doc_id", "removed"]
    in_text = Window.partitionBy(*key).orderBy("start")
    apart = F.coalesce(F.col("start") > F.lag("stop").over(in_text), F.lit(True)).cast("int")
    placed = placed.withColumn("apart", apart).withColumn("run", F.sum("apart").over(in_text))
    runs = placed.groupBy(*key, "run").agg(F.min("start").alias("start"), (F.max("stop") + least_words - 1).alias("stop"))
    return runs.select("doc_id", "start", "stop", "passage_id", "first_doc_id", "removed")


def repeated_passages(docs: DataFrame, threshold: float = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, para, start, n_words, passage_id, first_doc_id, removed)``, one
    row for every paragraph of a repeated stretch, or for the part of it that is
    repeated. ``para`` counts lines and ``start`` the words of a line from 0."""
    lines = keep(_lines(docs), "lines").withColumn("node", F.xxhash64("words"))
    placed = keep(lines.select("doc_id", "para", (F.length("words") / 4).cast("int").alias("n_words"), "node"), "paragraphs")
    groups = near_copies(lines.select("node", "words"), threshold)
    groups = keep(groups.where("node <> component"), "near-copies")
    placed = placed.join(small(groups), "node", "left")
    placed = placed.withColumn("passage_id", F.coalesce("component", "node"))
    place = F.struct("doc_id", "para")
    passages = placed.groupBy("passage_id").agg(F.min(place).alias("first"), F.max("doc_id").alias("last_doc"))
    passages = keep(passages.where("first.doc_id < last_doc").select("passage_id", "first"), "passages")
    in_order = Window.partitionBy("doc_id").orderBy("para")
    single = F.col("first").isNull()
    marked = placed.join(small(passages), "passage_id", "left").withColumn("stretch", F.sum(single.cast("int")).over(in_order))
    repeated = marked.where(~single).withColumn("together", F.sum("n_words").over(Window.partitionBy("doc_id", "stretch")))
    whole = keep(repeated.where(F.col("together") >= least_words).select(
        "doc_id", "para", F.lit(0).alias("start"), "n_words", "passage_id", F.col("first.doc_id").alias("first_doc_id"),
        (F.col("first") != place).alias("removed"),
    ), "whole-paragraphs")
    runs = keep(equal_runs(docs, least_words), "equal-runs")
    before = F.sum("n_words").over(in_order) - F.col("n_words")
    spread = placed.join(small(runs.select("doc_id").distinct()), "doc_id", "left_semi").select("doc_id", "para", "n_words", before.alias("before"))
    parts = runs.join(spread, "doc_id").where("start < before + n_words AND before < stop")
    start = F.greatest(F.col("start") - F.col("before"), F.lit(0))
    stop = F.least(F.col("stop") - F.col("before"), F.col("n_words"))
    parts = parts.select("doc_id", "para", start.cast("int").alias("start"), (stop - start).cast("int").alias("n_words"),
                         "passage_id", "first_doc_id", "removed")
    # A paragraph reported as a whole needs no parts, unless it stays and a part of it does not.
    gone = whole.select("doc_id", "para", F.col("removed").alias("gone"))
    parts = parts.join(gone, ["doc_id", "para"], "left").where("gone IS NULL OR (removed AND NOT gone)").drop("gone")
    return whole.unionByName(parts)


def remove_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents without the words that ``passages`` marks as removed, and
    without the lines that have no other words."""
    part = F.struct("para", "start", (F.col("start") + F.col("n_words")).alias("stop"))
    gone = passages.where("removed").groupBy("doc_id").agg(F.collect_set(part).alias("_gone"))

    def rest(line: Column, i: Column) -> Column:
        own = F.filter("_gone", lambda p: p["para"] == i)
        words = F.regexp_extract_all(line, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
        left = F.filter(words, lambda _, k: ~F.exists(own, lambda p: (p["start"] <= k) & (k < p["stop"])))
        return F.when(F.size(own) == 0, line).when(F.size(left) > 0, F.array_join(left, ""))

    kept = F.filter(F.transform(paragraphs(docs["text"]), rest), lambda line: line.isNotNull())
    text = F.when(F.col("_gone").isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    return docs.join(gone, "doc_id", "left").withColumn("text", text).select(docs.columns)
