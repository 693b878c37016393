"""Near-duplicate documents by consistent weighted sampling.

Two documents are linked when the weighted Jaccard similarity of their runs of
five words is at least 0.8; linked documents form a group. The weight of a run
in a document is its number of occurrences times the mean inverse document
frequency of its words, counted over all documents. Improved consistent weighted
sampling (Ioffe, 2010) draws samples that two documents share with a probability
equal to that similarity. Documents that share a band of samples are candidates,
and every link is checked on the complete sets with their exact weights; only the
sampling, which needs them roughly, gives all rare words the same one.

Defined cases: words are lower-cased and parted by white space; a document with
fewer than five words has one run; NULL and texts without words are alone in
their group; documents with the same words in the same order are one candidate,
so even a very large group of copies is compared once; repeated ``doc_id`` rows
give one row each; an empty table gives an empty result.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchstats.llm.common import keep, small
from matchstats.llm.links import bands_for, group_candidates
from matchstats.llm.shingles import band_keys, flat_words, list_column, mix, read_pairs, run_rows, shingle, slices, word_lists

WORDS = 5
SIMILARITY = 0.8
BAND_ROWS = 5
RECALL = 0.9995
# Words in at least one of this many documents are frequent. Their counts are known to
# every task, at most this many times the mean words of a document; others are joined.
RAREST = 1000

_ODD = np.uint64(0xD6E8FEB86659FD93)
_SEEDS = mix(np.arange(1, 1025, dtype=np.uint64))


def document_counts(words: DataFrame) -> DataFrame:
    """``(word, count)``: in how many rows of ``words (doc_id, words)`` each word stands."""

    def in_documents(batches):
        for batch in slices(batches, "words"):
            found, offsets = flat_words(batch.column("words"))
            owner = np.repeat(np.arange(batch.num_rows, dtype=np.int64) << 32, np.diff(offsets))
            each = np.unique(owner + found.view(np.uint32)).astype(np.uint32).view(np.int32)
            word, count = np.unique(each, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(count)], ["word", "count"])

    counts = words.select("words").mapInArrow(in_documents, "word int, count long")
    return keep(counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts")


def inverse_frequency(word: np.ndarray, count: np.ndarray, total: int, other: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted words and their weights, 1 + ln(documents / documents with the word).
    A last weight is that of all words not listed, which stand in ``other`` documents."""
    order = np.argsort(word)
    return word[order], 1 + np.log(total / np.append(count[order], other).astype(np.float64))


def with_rare_counts(lists: DataFrame, counts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``lists (doc_id, words)`` with the document counts of their rare words behind
    the words of each: the words counted, their counts and how many they are. Words of
    one document alone, most of all words, are left out.

    Only rare words are joined, so no word brings a large share of the rows."""

    def rare_words(batches):
        for batch in slices(batches, "words"):
            found, offsets = flat_words(batch.column("words"))
            owner = np.repeat(np.arange(batch.num_rows, dtype=np.int64) << 32, np.diff(offsets))
            each = np.unique(owner + found.view(np.uint32))
            word = each.astype(np.uint32).view(np.int32)
            rare = ~np.isin(word, frequent)
            doc = batch.column("doc_id").take(pa.array(each[rare] >> 32))
            yield pa.RecordBatch.from_arrays([doc, pa.array(word[rare])], ["doc_id", "word"])

    def append(batches):
        for batch in slices(batches, "words"):
            rows = zip(batch.column("words").to_pylist(), batch.column("rare").to_pylist(), batch.column("counts").to_pylist())
            joined = [words + np.array([*(rare or []), *(n or []), len(rare or [])], np.int32).tobytes() for words, rare, n in rows]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(joined, pa.binary())], ["doc_id", "words"])

    owned = lists.mapInArrow(rare_words, "doc_id long, word int").join(counts.where("count > 1"), "word")
    found = owned.groupBy("doc_id").agg(F.collect_list(F.struct("word", F.col("count").cast("int").alias("count"))).alias("r"))
    both = lists.join(found, "doc_id", "left").select("doc_id", "words", F.col("r.word").alias("rare"), F.col("r.count").alias("counts"))
    return both.mapInArrow(append, "doc_id long, words binary")


def split_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """From the lists of :func:`with_rare_counts`: all words, the offset of each list,
    the rare words and their counts."""
    values, ends = flat_words(column)
    words, rare, counts = [], [], []
    for start, stop in zip(ends[:-1], ends[1:] - 1):
        n = int(values[stop])
        words.append(values[start : stop - 2 * n])
        rare.append(values[stop - 2 * n : stop - n])
        counts.append(values[stop - n : stop])
    rare, first = np.unique(np.concatenate(rare), return_index=True)
    return np.concatenate(words), np.cumsum([0, *map(len, words)]), rare, np.concatenate(counts)[first]


def weighted_runs(words: np.ndarray, offsets: np.ndarray, weights: tuple[np.ndarray, np.ndarray]):
    """For each text of a flat list of words: its distinct runs of words and their weights."""
    known, weight = weights
    place = np.searchsorted(known, words)
    known = np.append(known, 0)
    each = np.where((known[place] == words) & (place < len(known) - 1), weight[place], weight[-1])
    sums = np.concatenate([[0.0], np.cumsum(np.round(each * 2**20))])
    runs, at, ends = shingle(words, offsets, WORDS)
    stop = np.minimum(at + WORDS, np.repeat(offsets[1:], np.diff(ends)))
    mean = (sums[stop] - sums[at]) / (stop - at) / 2**20
    for a, b in zip(ends[:-1], ends[1:]):
        order = np.argsort(runs[a:b])
        found = runs[a:b][order]
        first = np.flatnonzero(np.diff(found, prepend=~found[:1]))
        yield found[first], np.diff(first, append=b - a) * mean[a:b][order[first]]


@functools.cache
def _gamma_tables() -> tuple[np.ndarray, np.ndarray]:
    """Quantiles of the Gamma(2, 1) distribution, which the sampling draws from:
    by even steps of 2**-16, and as logarithms by the leading bits of a 32-bit
    float, whose steps shrink towards zero, where the smallest draws decide."""
    even = (np.arange(2**16) + 0.5) / 2**16
    leading = ((np.arange(2**18, dtype=np.uint32) << np.uint32(12)) + np.uint32(2**11)).view(np.float32).astype(np.float64)
    level = np.concatenate([even, np.clip(leading, 1e-12, 1 - 1e-9)])
    x = np.where(level < 0.3, np.sqrt(2 * level), 1 - np.log1p(-level))
    for _ in range(40):  # Newton's method on 1 - (1 + x) exp(-x) = level
        x = np.maximum(x - (-np.expm1(-x) - x * np.exp(-x) - level) / (x * np.exp(-x)), x / 4)
    return x[: 2**16].astype(np.float32), np.log(x[2**16 :]).astype(np.float32)


def samples(runs: np.ndarray, weights: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """``count`` consistent samples, as hashes, of each weighted set; set i has
    the elements from ``ends[i]`` to ``ends[i + 1]``, sorted, at least one."""
    spread, log_scale = _gamma_tables()
    chosen = np.zeros((len(ends) - 1, count), np.uint64)
    block = np.searchsorted(ends, np.arange(0, ends[-1], 2**15), "left")  # blocks that stay in the cache
    for first, last in zip(block, [*block[1:], len(ends) - 1]):
        if first == last:
            continue
        part, sizes = runs[ends[first] : ends[last]], np.diff(ends[first : last + 1])
        starts, log_weight = ends[first:last] - ends[first], np.log(weights[ends[first] : ends[last]]).astype(np.float32)
        for k in range(count):
            bits = (part ^ _SEEDS[k]) * _ODD
            bits ^= bits >> np.uint64(32)
            bits *= _ODD
            r = spread[bits >> np.uint64(48)]
            shift = (bits >> np.uint64(32)).astype(np.uint16).astype(np.float32) * np.float32(2**-16)
            level = ((bits & np.uint64(0xFFFFFFFF)).astype(np.float32) + np.float32(0.5)) * np.float32(2**-32)
            step = np.floor(log_weight / r + shift)
            score = log_scale[level.view(np.uint32) >> np.uint32(12)] - r * (step - shift + 1)
            least = np.flatnonzero(score == np.repeat(np.minimum.reduceat(score, starts), sizes))[::-1]
            owner = np.searchsorted(starts, least, "right") - 1
            chosen[first + owner, k] = part[least] + step[least].astype(np.int64).view(np.uint64)
    return chosen


def similarity(one, two) -> float:
    """Weighted Jaccard similarity of two results of :func:`weighted_runs`, neither empty."""
    place = np.searchsorted(two[0], one[0])
    place[place == len(two[0])] = 0
    same = two[0][place] == one[0]
    low = np.minimum(one[1][same], two[1][place[same]]).sum()
    total = one[1].sum() + two[1].sum() - low
    return float(low / total) if total else 0.0


def near_duplicate_groups(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``(doc_id, group_id, kept)``, one row per document; ``group_id`` is the
    smallest ``doc_id`` of the group, and that document is kept."""
    bands = bands_for(threshold, BAND_ROWS, RECALL)
    words = keep(word_lists(docs.select("doc_id", "text")), "words")
    total, counts = max(1, words.count()), document_counts(words)
    common = F.col("count") >= total / RAREST
    frequent = counts.where(common).toPandas()
    frequent = frequent["word"].to_numpy(np.int32), frequent["count"].to_numpy(np.int64)
    rough = inverse_frequency(*frequent, total, max(1, total / RAREST))

    def sketch(batches):
        for batch in slices(batches, "words"):
            sets = list(weighted_runs(*flat_words(batch.column("words")), rough))
            if sets:
                ends = np.cumsum([0, *(len(runs) for runs, _ in sets)])
                drawn = samples(*(np.concatenate(x) for x in zip(*sets)), ends, bands * BAND_ROWS)
                keys = list_column(band_keys(drawn, BAND_ROWS), bands)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("copy"), keys], ["doc_id", "copy", "bands"])

    filled = words.where(F.length("words") > 0).withColumn("copy", F.md5("words"))
    sketched = keep(filled.mapInArrow(sketch, "doc_id long, copy string, bands array<long>"), "sketches")
    texts = sketched.groupBy("copy").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    texts = keep(texts, "texts")
    buckets = texts.select(F.explode("bands").alias("bucket"), "node")

    def exact_runs(column):
        found, offsets, *rare = split_counts(column)
        return weighted_runs(found, offsets, inverse_frequency(*map(np.append, frequent, rare), total, 1))

    def check(batches):
        for batch, sets in read_pairs(batches, exact_runs):
            held = np.array([similarity(x, y) >= threshold for x, y in sets], bool)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(held))

    candidates = []

    def verify(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        if not candidates:  # the first pairs hold every text that later ones do
            lists = keep(words.join(small(wanted), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "word-lists")
            candidates.append(keep(with_rare_counts(lists, counts.where(~common), frequent[0]), "counted-lists"))
        sets = candidates[0].join(small(wanted), "doc_id", "left_semi")
        both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
        return both.mapInArrow(check, "a long, b long")

    def weigh(batches):
        for batch in slices(batches, "words"):
            yield run_rows(batch.column("doc_id"), exact_runs(batch.column("words")))

    def runs_of(nodes: DataFrame) -> DataFrame:
        sets = candidates[0].join(small(nodes.toDF("doc_id")), "doc_id", "left_semi")
        return keep(sets.mapInArrow(weigh, "node long, run long, weight float"), "runs")

    groups = group_candidates(buckets, verify, runs_of, threshold)
    label = texts.join(small(groups), "node", "left").select("copy", F.coalesce("component", "node").alias("group_id"))
    labelled = sketched.select("doc_id", "copy").join(label, "copy").groupBy("doc_id").agg(F.min("group_id").alias("group_id"))
    moved = keep(labelled.where("group_id <> doc_id"), "moved")
    found = docs.select("doc_id").join(small(moved), "doc_id", "left")
    group = F.coalesce("group_id", "doc_id")
    return found.select("doc_id", group.alias("group_id"), (group == F.col("doc_id")).alias("kept"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without those whose group has a smaller ``doc_id``."""
    gone = keep(near_duplicate_groups(docs).where("NOT kept").select("doc_id"), "near-copies")
    return docs.join(small(gone), "doc_id", "left_anti").select(docs.columns)
