"""Corpus jobs on a data folder: each reads its table and applies one operation.

The jobs take the session and the folder that holds ``documents.parquet``,
``embeddings.parquet`` and ``pages.parquet`` and return one row per document,
vector or page, or per piece or passage where they say so.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.llm import (
    exact_dedup, html_text, language, mixing, near_dedup, packing, secrets, substring_dedup, token_files, vector_dedup, warc,
)
from matchstats.llm.common import keep
from matchstats.sources.files import fresh_path
from matchstats.sources.tables import read_table


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes, and when.

    The mix itself is written, whole texts in training order, and its words are counted there."""
    row = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row")
    docs = read_table(spark, data_dir, "documents").select(row, "doc_id", "source", "text")
    mixed = keep(mixing.mix(docs, ["row", "doc_id"]).select("doc.*", "size", "source_size", "target", "positions"), "mix")
    order = keep(mixing.readings(docs.select("row", "doc_id", "text"), mixed.select("row", "positions"), "row"), "training-order")
    taken = order.groupBy("row").agg(F.sum(mixing.word_count(F.col("text"))).alias("taken"))
    return mixed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "positions")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters
    of them; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.learn(docs.where(~held_out).select("doc_id", "lang", "text"))
    return language.identify(docs, *model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, counted by kind, with their places."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    formed = F.concat("assign", "access", "hex")
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(secrets.places(formed), 256).alias("base_sha256"),
        secrets.places(F.concat(formed, "random")).alias("spans"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label that are nearly parallel, and the groups they form."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the same text but for white space."""
    return exact_dedup.duplicate_classes(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    texts = html_text.extract(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web pages written as WARC archives and read back in capture order."""
    path = fresh_path(spark, "corpus", "archives")
    warc.write(read_table(spark, data_dir, "pages"), path)
    return warc.read_captures(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")


def pack_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens.
    ``tokenizers`` is the folder of ``word_bpe_49k.json``, by default
    ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.pieces(read_table(spark, data_dir, "documents"), path))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs that belong to passages repeated across documents."""
    return substring_dedup.repeated_passages(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return near_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_ids(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The token ids of every document, written to compressed files and read back:
    where they start, how many there are and their checksum."""
    path, tokenizer = fresh_path(spark, "corpus", "token-ids"), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write(read_table(spark, data_dir, "documents"), path, tokenizer, end=2)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return token_files.read(spark, path).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
