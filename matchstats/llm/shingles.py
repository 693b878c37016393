"""Runs of consecutive words as hashes, and minima over them, in NumPy.

Texts become lists of 32-bit word hashes, one Arrow batch at a time: a whole
batch is one flat array with offsets and needs no loop over its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def slices(batches, column: str, size: int = 1_200_000):
    """The rows of Arrow batches in parts of at most ``size`` bytes of a text or
    binary column, or one row, so that long texts do not add up in a task's memory."""
    for batch in batches:
        ends, start = np.cumsum(_byte_counts(batch.column(column))), 0
        while start < batch.num_rows:
            full = np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right")
            stop = max(start + 1, int(full))
            yield batch.slice(start, stop - start)
            start = stop


def _byte_counts(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def flat_bytes(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column as numbers of one ``kind``, and the
    offset of each row; NULL is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if len(column) and data else np.zeros(0, np.uint8)
    return held.view(kind), (offsets - offsets[0]) // np.dtype(kind).itemsize


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the lower-cased words of each text, in order, and the
    offset of each text. Words are parted by ASCII white space.

    A word's hash is a polynomial in its bytes. One running sum over all bytes
    gives the polynomial of every word, times a power that its place decides."""
    data, offsets = flat_bytes(pc.utf8_lower(texts), np.uint8)
    letter = (data != 32) & ((data < 9) | (data > 13))
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1]
    last[:-1] &= ~letter[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = letter[inner]
    last[inner - 1] = letter[inner - 1]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers = np.full(len(data) + 1, _STEP)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * np.cumprod(powers)[:-1])])
    powers[1:] = pow(int(_STEP), -1, 2**64)
    words = mix((sums[stop] - sums[start]) * np.cumprod(powers)[start]) >> np.uint64(32)
    return words.astype(np.uint32).view(np.int32), np.searchsorted(start, offsets)


def word_lists(rows: DataFrame) -> DataFrame:
    """``rows`` with ``words`` in place of ``text``: the hashes of its words, in
    order, as little-endian 32-bit numbers."""
    others = [c for c in rows.columns if c != "text"]

    def hashed(batches):
        for batch in slices(batches, "text"):
            words, offsets = hash_words(batch.column("text"))
            buffers = [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(words)]
            lists = pa.Array.from_buffers(pa.binary(), batch.num_rows, buffers)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), lists], [*others, "words"])

    schema = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in others)
    return rows.mapInArrow(hashed, f"{schema}, words binary")


def flat_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and offsets of a column of word lists; NULL is an empty list."""
    return flat_bytes(column, np.int32)


def shingle(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each text, the position
    each starts at, and new offsets. A text with fewer words has one shingle of
    all its words; a text without words has none."""
    length = np.diff(offsets)
    start = np.repeat(offsets[:-1], length)
    room = np.repeat(offsets[1:], length) - np.arange(len(words))
    hashed = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words.astype(np.int64).view(np.uint64) + np.uint64(1 << 33), np.zeros(size, np.uint64)])
    for k in range(size):
        hashed = mix(hashed * _STEP + np.where(room > k, padded[k : k + len(words)], np.uint64(0)))
    at = np.flatnonzero((room >= size) | (np.arange(len(words)) == start))
    counts = np.where(length > 0, np.maximum(length - size + 1, 1), 0)
    return hashed[at], at, np.concatenate([[0], np.cumsum(counts)])


def read_pairs(batches, read, remembered: int = 8_000_000):
    """Each batch of pairs ``(a, b, x, y)``, nodes and their word lists, with what
    ``read`` makes of both lists of a pair. A node that stands in many pairs is read
    once, until about ``remembered`` bytes of word lists have been read."""
    known, size = {}, 0
    for batch in slices(batches, "x"):
        if size > remembered:
            known, size = {}, 0
        pairs = [batch.column("a").to_pylist(), batch.column("b").to_pylist()]
        for nodes, words in zip(pairs, ("x", "y")):
            new = {node: i for i, node in enumerate(nodes) if node not in known}
            if new:
                column = batch.column(words).take(pa.array(list(new.values())))
                size += column.nbytes
                known.update(zip(new, read(column)))
        yield batch, [(known[a], known[b]) for a, b in zip(*pairs)]


def run_rows(nodes: pa.Array, sets) -> pa.RecordBatch:
    """``(node, run, weight)`` for every run of the weighted sets of ``nodes``."""
    sets = list(sets)
    owner = np.repeat(np.arange(len(sets)), [len(runs) for runs, _ in sets])
    runs, weights = (np.concatenate([np.zeros(0, kind), *each]) for kind, each in zip((np.uint64, np.float32), zip(*sets)))
    columns = [nodes.take(pa.array(owner)), pa.array(runs.view(np.int64)), pa.array(weights.astype(np.float32))]
    return pa.RecordBatch.from_arrays(columns, ["node", "run", "weight"])


def band_keys(minima: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` columns; equal bands have equal keys."""
    texts, columns = minima.shape
    keys = np.zeros((texts, columns // rows), np.uint64) + np.arange(columns // rows, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * _STEP + minima[:, k::rows][:, : columns // rows])
    return keys.view(np.int64)


def list_column(values: np.ndarray, width: int) -> pa.Array:
    """A column of lists with ``width`` numbers each."""
    offsets = np.arange(0, values.size + 1, width, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
