"""Token ids of whole texts, one Arrow batch at a time.

Texts are cut into words at white space, and the ids of a word are copied to every
place where it stands. A worker remembers the words it has met in a table of fixed
size, so only new ones reach the tokenizer; all other work is NumPy's.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa

from matchstats.llm.shingles import flat_bytes, mix, slices

# Places for words in a worker's table, and the ids that are kept for them.
PLACES = 2**21
REMEMBERED = 8_000_000
# A word of its own that parts others when many are encoded at once.
_BETWEEN = "0"
_STEP = 0x9E3779B97F4A7C15


@functools.lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of a number and of its inverse, modulo 2**64."""
    found = []
    for base in (_STEP, pow(_STEP, -1, 2**64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        found.append(np.cumprod(powers))
    return found[0], found[1]


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of texts start and end in their bytes. Words are parted by
    ASCII white space; a full stop or comma that ends one after a letter is another."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    mark = last & ~first & ((data == 44) | (data == 46))
    mark[1:] &= letter[:-1]
    first |= mark
    last[:-1] |= mark[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


class Encoder:
    """Encodes texts with the tokenizer of a file. It must drop white space, join
    nothing across it and part a full stop or comma from the letter before it."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.between = self._encode([_BETWEEN])[0][0]
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.entry = np.zeros(PLACES, np.uint64), np.zeros(PLACES, np.int32)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Append the ids of new words to those that are known."""
        ids, sizes, plain = [], np.zeros(len(words), np.int64), [_BETWEEN not in w for w in words]
        for a in range(0, len(words), 256):
            part = words[a : a + 256]
            if all(plain[a : a + 256]):
                found = np.array(self._encode([f" {_BETWEEN} ".join(part)])[0], np.uint32)
                stops = np.append(np.flatnonzero(found == self.between), len(found))
                if len(stops) == len(part):
                    sizes[a : a + 256] = np.diff(stops, prepend=-1) - 1
                    ids.append(found[found != self.between])
                    continue
            each = self._encode(part)
            sizes[a : a + 256] = [len(x) for x in each]
            ids += [np.array(x, np.uint32) for x in each]
        self.ids = np.concatenate([self.ids, *ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def __call__(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and their offsets."""
        data, offsets = flat_bytes(texts, np.uint8)
        start, stop = words_of(data, offsets)
        power, inverse = _powers(1 << len(data).bit_length())
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * power[: len(data)])])
        hashes = mix((sums[stop] - sums[start]) * inverse[start])
        if len(self.ids) > REMEMBERED:
            self._forget()
        at = (hashes & np.uint64(PLACES - 1)).astype(np.int64)
        entry, new = self.entry[at], np.flatnonzero(self.hashes[at] != hashes)
        if len(new):
            _, one, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            entry[new], one = len(self.ends) - 1 + which, new[one]
            raw = data.tobytes()
            self._learn([raw[a:b].decode("utf-8", "replace") for a, b in zip(start[one].tolist(), stop[one].tolist())])
            self.hashes[at[one]], self.entry[at[one]] = hashes[one], entry[one]
        # After the words of each text comes one more entry, the end.
        after = np.searchsorted(start, offsets[1:])
        begins, sizes = np.insert(self.ends[entry], after, len(self.ids)), np.insert(self.ends[entry + 1] - self.ends[entry], after, 1)
        total = np.cumsum(sizes)
        ids = np.append(self.ids, np.uint32(end))
        found = ids[np.repeat(begins - (total - sizes), sizes) + np.arange(total[-1] if len(total) else 0)]
        return found, np.concatenate([[0], total[after + np.arange(len(after))]])


# One for each worker and tokenizer.
encoder = functools.lru_cache(1)(Encoder)


def encoded(batches, path: str, end: int, size: int = 4_000_000):
    """For Arrow batches with a column ``text``: parts of them with their ids, each
    text followed by ``end``, and the offsets of the texts in the ids."""
    for batch in slices(batches, "text", size):
        yield batch, *encoder(path)(batch.column("text"), end)
