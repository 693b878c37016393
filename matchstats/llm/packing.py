"""Best-fit packing of tokenised documents into sequences of one length.

A document is its tokens and an end token. Documents longer than a sequence are
cut into full sequences and a rest; nothing else is cut. What decides the packing
is only how many pieces there are of each length, a table with at most as many
rows as a sequence has tokens, whatever the size of the corpus:

1. from the longest length down, the gap a piece leaves is looked up among the
   lengths, their pair sums and their triple sums; a combination that fills it
   exactly is used as often as its pieces last;
2. the pieces left over go, longest first, into the smallest gap that holds them.

The plan says for each length which pieces, by number, go where. The pieces are
numbered and placed on the executors.

Defined cases: a NULL or empty text is the end token alone; repeated rows are
pieces of their own; other columns are ignored; an empty table gives an empty
result.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchstats.llm.common import keep, running_total
from matchstats.llm.tokens import encoded

SEQUENCE = 2048
END = 0


def pieces(docs: DataFrame, tokenizer: str, room: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` and, if asked, ``ids``."""
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids

    def cut(batches):
        for batch, ids, offsets in encoded(batches, tokenizer, END):
            rows, ids = [], ids.astype("<u4").tobytes()
            for doc, first, stop in zip(batch.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                for piece, at in enumerate(range(first, stop, room)):
                    part = ids[4 * at : 4 * min(at + room, stop)]
                    rows.append((doc, piece, at - first, len(part) // 4, zlib.crc32(part), part)[: 5 + with_ids])
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(x, k) for x, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _mates(gap: int, stock: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three lengths in ``stock`` that sum to ``gap``, longest first."""
    if gap and stock[gap]:
        return (gap,)
    there = stock > 0

    def pair(total: int, less: int = 0) -> tuple[int, int] | None:
        one = np.arange(total - 1, (total - 1) // 2, -1)
        two = total - one
        fits = (stock[one] - (one == less) > 0) & (stock[two] - (two == less) - (one == two) > 0)
        return (int(one[fits][0]), int(two[fits][0])) if fits.any() else None

    if found := pair(gap):
        return found
    sums = np.convolve(there[: gap + 1].astype(np.float32), there[: gap + 1].astype(np.float32))[: gap + 1] > 0.5
    for third in np.flatnonzero(there[: gap + 1] & sums[::-1])[::-1]:
        if third and (found := pair(gap - int(third), int(third))):
            return (int(third), *found)
    return None


def plan(counts: dict[int, int], room: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences have each, for ``counts``
    pieces of each length."""
    stock = np.zeros(room + 1, np.int64)
    for length, count in counts.items():
        stock[length] = count
    made = [((room,), int(stock[room]))] if stock[room] else []
    for longest in range(room - 1, 0, -1):
        while stock[longest]:
            stock[longest] -= 1
            mates = _mates(room - longest, stock)
            stock[longest] += 1
            if not mates:
                break
            need = Counter((longest, *mates))
            times = min(int(stock[x]) // n for x, n in need.items())
            for x, n in need.items():
                stock[x] -= n * times
            made.append((tuple(sorted((longest, *mates), reverse=True)), times))
    gaps: dict[int, Counter] = defaultdict(Counter)
    for length in range(room - 1, 0, -1):
        left = int(stock[length])
        while left:
            gap = min((g for g, held in gaps.items() if g >= length and held), default=None)
            if gap is None:
                fit = min(left, room // length)
                gaps[room - fit * length][(length,) * fit] += left // fit
                left %= fit
                continue
            held, there = next(iter(gaps[gap].items()))
            moved = min(left, there)
            gaps[gap][held] -= moved
            gaps[gap] += Counter()
            gaps[gap - length][(*held, length)] += moved
            left -= moved
    return made + [(held, times) for group in gaps.values() for held, times in group.items()]


def pack(cut: DataFrame, room: int = SEQUENCE) -> DataFrame:
    """``cut`` (with ``doc_id, piece, length``) and the place of every piece:
    ``sequence_id`` and ``offset``."""
    cut = keep(cut, "pieces")
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # at most `room` rows
    used, first, slots = Counter(), 0, []
    for held, times in plan(counts, room):
        offset = 0
        for length, each in Counter(held).items():
            slots.append((length, used[length], each, first, offset))
            used[length] += each * times
            offset += each * length
        first += times
    names = "length long, low long, each long, first long, at long"
    table = cut.sparkSession.createDataFrame(slots, names).groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("low", "each", "first", "at"))).alias("slots"))
    numbered = running_total(cut.withColumn("one", F.lit(1)), "length", "one", ["doc_id", "piece", "ids_crc32"])
    found = numbered.join(F.broadcast(table), "length")
    slot = F.element_at(F.filter("slots", lambda s: s["low"] <= F.col("before")), -1)
    found = found.withColumn("slot", slot).withColumn("n", F.col("before") - F.col("slot.low"))
    sequence = F.col("slot.first") + F.floor(F.col("n") / F.col("slot.each"))
    offset = F.col("slot.at") + F.col("n") % F.col("slot.each") * F.col("length")
    return found.select(*cut.columns, sequence.alias("sequence_id"), offset.alias("offset"))
