"""Exact duplicates through an exchange of compressed fingerprints.

A document's text is compared after every run of white space has become one
space. Texts themselves move only when they are suspected copies:

1. every task hashes its texts and sends each owner (a range of the hash space)
   its sorted, distinct hashes as a Golomb-Rice code, with one bit per hash that
   says whether the task holds it more than once;
2. an owner decodes the lists it received and answers each with a bitmap of the
   hashes that occur twice or more in the corpus;
3. the bitmaps are laid over the coded lists, which gives the suspected hashes;
4. only documents with such a hash are grouped by their full text, so two
   different texts with one hash stay apart.

Defined cases: NULL counts as an empty text, and all empty texts are copies of
each other; of equal texts the smallest ``doc_id`` stays; repeated rows with one
``doc_id`` form a group of which every row with that id is kept; other columns
are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchstats.llm.common import keep, one_space, small


def encode(values: np.ndarray) -> tuple[int, bytes]:
    """Golomb-Rice code of sorted distinct unsigned numbers: ``(shift, code)``.

    Each gap is split at ``shift`` bits: the high part is written in unary, the
    low part in binary, all unary parts first.
    """
    if len(values) == 0:
        return 0, b""
    gaps = np.diff(values, prepend=np.uint64(0))
    shift = max(0, int(values[-1] // np.uint64(len(values))).bit_length() - 1)
    high = (gaps >> np.uint64(shift)).astype(np.int64)
    unary = np.zeros(int(high.sum()) + len(values), np.uint8)
    unary[np.cumsum(high + 1) - 1] = 1
    low = (gaps[:, None] >> np.arange(shift, dtype=np.uint64)) & np.uint64(1)
    return shift, np.packbits(np.concatenate([unary, low.astype(np.uint8).ravel()])).tobytes()


def decode(shift: int, code: bytes, count: int) -> np.ndarray:
    """The numbers that :func:`encode` was given."""
    if count == 0:
        return np.zeros(0, np.uint64)
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ends = np.flatnonzero(bits)[:count]
    high = np.diff(ends, prepend=-1) - 1
    low = bits[ends[-1] + 1 : ends[-1] + 1 + count * shift].reshape(count, shift).astype(np.uint64)
    gaps = (high.astype(np.uint64) << np.uint64(shift)) + (low << np.arange(shift, dtype=np.uint64)).sum(1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64)


def suspected_hashes(hashes: DataFrame, owners: int) -> DataFrame:
    """``(hash)``: the 64-bit hashes that occur more than once in the one column
    of ``hashes``, found by exchanging coded lists between tasks and ``owners``."""
    width = 2**64 // max(2, owners) + 1

    def send(batches):
        for batch in batches:
            found, count = np.unique(batch.iloc[:, 0].to_numpy(np.int64).view(np.uint64), return_counts=True)
            owner = (found // np.uint64(width)).astype(np.int64)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            rows = []
            for a, b in zip(starts, [*starts[1:], len(found)]):
                shift, code = encode(found[a:b] - np.uint64(int(owner[a]) * width))
                rows.append((owner[a], b - a, shift, code, np.packbits(count[a:b] > 1).tobytes()))
            yield pd.DataFrame(rows, columns=["owner", "size", "shift", "code", "again"])

    def answer(lists: pd.DataFrame) -> pd.DataFrame:
        parts = [decode(s, c, n) for s, c, n in zip(lists["shift"], lists["code"], lists["size"])]
        again = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(lists["again"], lists["size"])]
        found, place = np.unique(np.concatenate(parts), return_inverse=True)
        twice = np.bincount(place, 1 + np.concatenate(again), len(found))[place] > 1
        bitmaps = np.split(twice, np.cumsum(lists["size"].to_numpy())[:-1])
        return lists[["list_id"]].assign(bitmap=[np.packbits(b).tobytes() for b in bitmaps])

    def resolve(batches):
        for batch in batches:
            hits = [
                decode(s, c, n)[np.unpackbits(np.frombuffer(b, np.uint8), count=n) > 0] + np.uint64(o * width)
                for o, n, s, c, b in zip(batch["owner"], batch["size"], batch["shift"], batch["code"], batch["bitmap"])
            ]
            if hits:
                yield pd.DataFrame({"hash": np.concatenate(hits).view(np.int64)})

    sent = hashes.mapInPandas(send, "owner long, size long, shift int, code binary, again binary")
    lists = keep(sent.withColumn("list_id", F.monotonically_increasing_id()), "fingerprints")
    bitmaps = lists.groupBy("owner").applyInPandas(answer, "list_id long, bitmap binary")
    return lists.drop("again").join(bitmaps, "list_id").mapInPandas(resolve, "hash long").distinct()


def duplicate_classes(docs: DataFrame, owners: int | None = None) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per document.

    ``owners`` is the number of hash ranges, by default the session's number of
    shuffle partitions, so an owner's share stays even as the corpus grows.
    """
    owners = owners or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", one_space(docs["text"]).alias("norm"))
    suspects = keep(suspected_hashes(texts.select(F.xxhash64("norm")), owners), "suspects")
    copies = texts.withColumn("hash", F.xxhash64("norm")).join(small(suspects), "hash", "left_semi")
    classes = (
        copies.groupBy("norm")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    marked = texts.select("doc_id", F.sha2("norm", 256).alias("text_sha256"))
    found = marked.join(small(keep(classes, "classes")), "text_sha256", "left")
    return found.select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those that copy one with a smaller ``doc_id``."""
    gone = keep(duplicate_classes(docs).where("NOT kept").select("doc_id"), "copies")
    return docs.join(small(gone), "doc_id", "left_anti").select(docs.columns)
