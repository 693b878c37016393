"""Token ids of a corpus in compressed binary files.

Documents are written in the order of ``doc_id``, many to a part and many parts to a
file. The ids of a part are coded with a static range asymmetric numeral system (Duda,
2013): one table of frequencies serves all blocks of the part, and each block of
32,768 ids is coded on its own, its ids dealt in turn to 32 interleaved states. A
block has four checkpoints, the states and the place in the code at that point, so a
part is decoded from all checkpoints at once, and a checksum for each block.

A part is, little-endian: ``_HEAD``; then, deflated, the arrays that ``_fields``
lists; then the code in 32-bit words. A line feed ends it. Spark's own writer commits
the files, so a lost task leaves nothing behind.

Defined cases: NULL and empty texts are the end id alone; a NULL ``doc_id`` comes
first; repeated rows are documents of their own, the shorter first; an empty table
gives no part and an empty result; a damaged part is an error.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchstats.llm.common import keep, small
from matchstats.llm.tokens import encoded

# Frequencies of a part sum to this power of two.
BITS = 20
LANES, STEPS, CHECKS = 32, 1024, 4
BLOCK = LANES * STEPS
PARTS_PER_FILE = 16
# Mark, task that wrote the part, its number there, documents, ids, different ids,
# bytes of the deflated arrays, words of code.
_HEAD = struct.Struct("<4sqqqqqqq")
_MARK = b"TIDS"
_LOW = np.uint64(2**31)


def _fields(documents: int, ids: int, symbols: int) -> list[tuple[str, int]]:
    """Type and length of the arrays of a part: doc_id, whether it is NULL, ids of
    each document, the table's ids and frequencies, checksums of the blocks, and place
    and states of the checkpoints."""
    blocks = -(-ids // BLOCK)
    return [("<i8", documents), ("u1", documents), ("<i8", documents), ("<u4", symbols), ("<u4", symbols),
            ("<u4", blocks), ("<i8", blocks * CHECKS), ("<u8", blocks * CHECKS * LANES)]


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids and how often each is taken to occur, of 2**20 times."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    shares = 1 + counts[symbols] * (2**BITS - len(symbols)) // len(ids)
    shares[np.argmax(shares)] += 2**BITS - shares.sum()
    return symbols.astype(np.uint32), shares.astype(np.uint32)


def _checksums(ids: np.ndarray) -> np.ndarray:
    return np.array([zlib.crc32(ids[a : a + BLOCK]) for a in range(0, len(ids), BLOCK)], np.uint32)


def compress(ids: np.ndarray, symbols: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code of 32-bit ids, and the place in it and the states at every checkpoint."""
    blocks = -(-len(ids) // BLOCK)
    share, first = (np.zeros(int(symbols[-1]) + 1, np.uint64) for _ in range(2))
    share[symbols], first[symbols] = shares, np.cumsum(shares) - shares
    # What fills the last block has all of the range, which leaves a state as it is.
    whole, start = np.full(blocks * BLOCK, 2**BITS, np.uint64), np.zeros(blocks * BLOCK, np.uint64)
    whole[: len(ids)], start[: len(ids)] = share[ids], first[ids]
    whole, start = (x.reshape(blocks, STEPS, LANES).transpose(1, 0, 2).copy() for x in (whole, start))
    state = np.full((blocks, LANES), _LOW)
    words, given = np.zeros((STEPS, blocks, LANES), np.uint32), np.zeros((STEPS, blocks, LANES), bool)
    states = np.zeros((CHECKS, blocks, LANES), np.uint64)
    for step in range(STEPS - 1, -1, -1):
        part = whole[step]
        given[step] = state >= part << np.uint64(63 - BITS)
        words[step] = state & np.uint64(2**32 - 1)
        state = np.where(given[step], state >> np.uint64(32), state)
        times = state // part
        state = (times << np.uint64(BITS)) + (state - times * part) + start[step]
        if step % (STEPS // CHECKS) == 0:
            states[step // (STEPS // CHECKS)] = state
    given = given.transpose(1, 0, 2)
    sizes = given.reshape(blocks * CHECKS, -1).sum(1)
    return words.transpose(1, 0, 2)[given], np.cumsum(sizes) - sizes, states.transpose(1, 0, 2)


def expand(code: np.ndarray, places: np.ndarray, states: np.ndarray, symbols: np.ndarray, shares: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids that :func:`compress` was given, read from all checkpoints
    at once. What follows the last id has no meaning and is cut off."""
    share, first = shares.astype(np.uint64), (np.cumsum(shares) - shares).astype(np.uint64)
    owner = np.repeat(np.arange(len(symbols)), shares)
    state, at = states.reshape(-1, LANES), places.astype(np.int64)
    code = np.append(code, np.uint32(0)).astype(np.uint64)
    found = np.zeros((STEPS // CHECKS, *state.shape), np.uint32)
    for step in range(len(found)):
        slot = state & np.uint64(2**BITS - 1)
        which = owner[slot.astype(np.int64)]
        found[step] = which
        state = share[which] * (state >> np.uint64(BITS)) + slot - first[which]
        short = state < _LOW
        taken = np.cumsum(short, 1)
        word = code[np.minimum(at[:, None] + taken - 1, len(code) - 1)]
        state = np.where(short, state << np.uint64(32) | word, state)
        at = at + taken[:, -1]
    return symbols[found.transpose(1, 0, 2).ravel()[:count]]


def write_part(task: int, number: int, documents: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> bytes:
    """One part with the given ``documents``, whose ids lie between ``offsets``."""
    symbols, shares = frequencies(ids)
    code, places, states = compress(ids, symbols, shares)
    null = documents.is_null().to_numpy(zero_copy_only=False)
    arrays = [documents.fill_null(0).to_numpy(), null, np.diff(offsets), symbols, shares, _checksums(ids), places, states]
    fields = _fields(len(null), len(ids), len(symbols))
    packed = zlib.compress(b"".join(x.astype(kind).tobytes() for x, (kind, _) in zip(arrays, fields)), 1)
    head = _HEAD.pack(_MARK, task, number, len(null), len(ids), len(symbols), len(packed), len(code))
    return head + packed + code.astype("<u4").tobytes()


def _heads(content: bytes):
    """Start and head of every part of a file."""
    at = 0
    while at < len(content):
        head = _HEAD.unpack_from(content, at)
        if head[0] != _MARK:
            raise ValueError(f"no part starts at byte {at}")
        yield at + _HEAD.size, head[1:]
        at += _HEAD.size + head[6] + 4 * head[7] + 1


def read_part(content: bytes, at: int, head: tuple) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """What :func:`write_part` was given: documents, ids and offsets."""
    _, _, documents, count, different, packed, words = head
    held, arrays, place = zlib.decompress(content[at : at + packed]), [], 0
    for kind, size in _fields(documents, count, different):
        arrays.append(np.frombuffer(held, kind, size, place))
        place += arrays[-1].nbytes
    names, null, sizes, symbols, shares, sums, places, states = arrays
    code = np.frombuffer(content, "<u4", words, at + packed)
    ids = expand(code, places, states, symbols, shares, count)
    if not np.array_equal(_checksums(ids), sums):
        raise ValueError("the ids of a part do not agree with its checksums")
    return pa.array(names, mask=null.astype(bool)), ids, np.concatenate([[0], np.cumsum(sizes)])


def write(docs: DataFrame, path: str, tokenizer: str, end: int) -> None:
    """Write the ids of ``docs (doc_id, text)`` below ``path``, each text followed by
    the id ``end``. ``tokenizer`` is a tokenizer's file, as in :mod:`~matchstats.llm.tokens`."""
    def parts(batches):
        task = TaskContext.get().partitionId()
        for number, (batch, ids, offsets) in enumerate(encoded(batches, tokenizer, end)):
            part = write_part(task, number, batch.column("doc_id"), ids, offsets)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.binary())], ["part"])

    order = ["doc_id", F.length("text"), F.xxhash64("text")]
    sorted_docs = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions(*order)
    made = sorted_docs.mapInArrow(parts, "part binary").select(F.col("part").cast("string"))
    made.write.option("maxRecordsPerFile", PARTS_PER_FILE).text(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of all documents below ``path``: the ids as 32-bit
    little-endian numbers, and how many ids all documents before have."""
    def sizes(batches):
        for batch in batches:
            heads = [head for content in batch.column("content") for _, head in _heads(content.as_py())]
            columns = [pa.array([head[i] for head in heads], pa.int64()) for i in (0, 1, 3)]
            yield pa.RecordBatch.from_arrays(columns, ["task", "number", "size"])

    def documents(batches):
        for batch in batches:
            for content in batch.column("content"):
                content = content.as_py()
                for at, head in _heads(content):
                    names, ids, offsets = read_part(content, at, head)
                    where = [pa.array(np.full(len(names), x)) for x in head[:2]]
                    held = pa.Array.from_buffers(pa.large_binary(), len(names), [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids.astype("<u4"))])
                    yield pa.RecordBatch.from_arrays([*where, names, pa.array(offsets[:-1]), held.cast(pa.binary())],
                                                     ["task", "number", "doc_id", "at", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    parts = keep(files.mapInArrow(sizes, "task long, number long, size long"), "parts")
    earlier = (Window.unboundedPreceding, -1)
    tasks = parts.groupBy("task").agg(F.sum("size").alias("size"))  # as many rows as tasks have written
    tasks = tasks.select("task", F.coalesce(F.sum("size").over(Window.orderBy("task").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    inside = F.coalesce(F.sum("size").over(Window.partitionBy("task").orderBy("number").rowsBetween(*earlier)), F.lit(0))
    starts = keep(parts.withColumn("inside", inside).join(tasks, "task").select("task", "number", (F.col("before") + F.col("inside")).alias("first")), "starts")
    found = files.mapInArrow(documents, "task long, number long, doc_id long, at long, ids binary")
    return found.join(small(starts), ["task", "number"]).select("doc_id", (F.col("first") + F.col("at")).alias("start"), "ids")
