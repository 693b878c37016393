"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector: the vectors, shifted by the letter's place, are multiplied. The
sum of a text's bound vectors is its profile, and the sum of the profiles of a
language's texts, each at length one, is the language's prototype. A text gets
the language whose prototype has the largest cosine with its profile.

Prototypes are learned from a bounded sample of labelled texts, about
``SAMPLE`` for each language; every text is then classified as a whole.

Defined cases: letters are compared in lower case, and everything between letters
counts as one word boundary; NULL texts and texts without letters are ``und`` with
score 0, as are all texts when no labelled text is given; on a tie the first
language by code point wins; repeated rows are classified alike; an empty table
gives an empty result.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchstats.llm.common import keep

SIZE = 1024
SAMPLE = 1500
UNKNOWN = "und"
# Texts that share one matrix product, and different letter groups in it at a time.
TOGETHER, GROUPS = 256, 4096


@functools.cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@functools.cache
def _letter(code: int) -> np.ndarray:
    """The random vector of a letter, the same in every process."""
    return np.random.Generator(np.random.PCG64(code)).integers(0, 2, SIZE, np.int8) * 2 - 1


def letter_groups(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The different groups of three letters of a text, as numbers, and their counts."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    codes = np.concatenate([[0], np.where(_is_letter()[codes], codes, 0), [0]])
    codes = codes[(codes > 0) | (np.roll(codes, 1) > 0)]  # one boundary between words
    if not codes.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.concatenate([[0], codes])
    return np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)


def profiles(texts: list[str | None]) -> np.ndarray:
    """The profile of each text; all zero where there is no letter."""
    found = [letter_groups(t) for t in texts]
    out = np.zeros((len(texts), SIZE), np.float32)
    groups, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    counts = np.concatenate([c for _, c in found])
    owner = np.repeat(np.arange(len(texts)), [len(g) for g, _ in found])
    letters, index = np.unique(np.stack([groups >> 42, groups >> 21 & 0x1FFFFF, groups & 0x1FFFFF]), return_inverse=True)
    vectors = np.array([_letter(int(c)) for c in letters]).reshape(-1, SIZE)
    index = index.reshape(3, -1)
    for a in range(0, len(groups), GROUPS):
        one, two, three = index[:, a : a + GROUPS]
        bound = np.roll(vectors, 2, 1)[one] * np.roll(vectors, 1, 1)[two] * vectors[three]
        times = np.zeros((len(texts), len(bound)), np.float32)
        here = (place >= a) & (place < a + GROUPS)
        times[owner[here], place[here] - a] = counts[here]
        out += times @ bound.astype(np.float32)
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def learn(labelled: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and unit prototypes from ``labelled (doc_id, lang, text)``.

    The sample of a language is drawn by the hash of ``doc_id``; the partial sums,
    one vector for each task and language, are added up by Spark in whole numbers,
    so the result does not depend on the partitions."""
    labelled = labelled.where(F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return [], np.zeros((0, SIZE))
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(10**6)) < share[F.col("lang")] * 10**6)

    def add(batches):
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                total = np.zeros(SIZE, np.int64)
                for a in range(0, len(rows), TOGETHER):
                    total += np.round(_unit(profiles(rows["text"].tolist()[a : a + TOGETHER])) * 2**20).astype(np.int64).sum(0)
                yield pd.DataFrame({"lang": lang, "i": np.arange(SIZE), "x": total})

    sums = drawn.select("lang", "text").mapInPandas(add, "lang string, i int, x long")
    table = sums.groupBy("lang", "i").agg(F.sum("x").alias("x")).toPandas().pivot(index="lang", columns="i", values="x")
    table = table.sort_index()
    return list(table.index), _unit(table.to_numpy(np.float64))


def identify(docs: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """``(doc_id, lang_pred, score)``, one row per document."""
    names, table = np.array([*languages, UNKNOWN], object), prototypes.astype(np.float32)

    def classify(batches):
        for batch in batches:
            for a in range(0, len(batch), TOGETHER):
                part = batch.iloc[a : a + TOGETHER]
                own = profiles(part["text"].tolist())
                known = own.any(1) & (len(table) > 0)
                cosine = np.round(_unit(own) @ table.T, 5) if len(table) else np.zeros((len(part), 1))
                best = np.where(known, cosine.argmax(1), len(table))
                score = np.where(known, np.clip(cosine.max(1), 0, 1), 0.0).astype(np.float64)
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": names[best], "score": score})

    return docs.select("doc_id", "text").mapInPandas(classify, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, least_score: float) -> DataFrame:
    """The documents that resemble one of their own languages: those without
    letters or with a lower score are left out. Where no document has a label there
    is nothing to compare with, and all stay."""
    languages, prototypes = learn(docs.select("doc_id", "lang", "text"))
    if not languages:
        return docs
    found = identify(docs, languages, prototypes)
    refused = keep(found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least_score)).select("doc_id"), "refused")
    return docs.join(refused, "doc_id", "left_anti").select(docs.columns)
