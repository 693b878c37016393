"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns what the next one works
on; :func:`run` writes the result of every stage to the shared checkpoint folder
and reads it back, so a stage never repeats the work of those before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchstats.llm import exact_dedup, language, mixing, near_dedup, packing
from matchstats.llm.common import keep
from matchstats.sources.tables import read_table

# Clean texts of few words score little more than this, so it is low: it refuses texts in
# another script at times, and texts in another language of the same script hardly ever.
LEAST_RESEMBLANCE = 0.03


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents without letters, and those that resemble none of the
    labelled languages more than chance would have it."""
    return language.keep_identified(docs, LEAST_RESEMBLANCE)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of those with the same text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of those with nearly the same text."""
    return near_dedup.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources meet their weights, in training order."""
    return mixing.training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of a document in the training sequences."""
    return packing.pack(packing.pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
