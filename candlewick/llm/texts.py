"""Words of many texts at once: numpy over one UTF-8 buffer instead of a Python loop per word.

Every delimiter used here is an ASCII character, so a text can be cut and
lower-cased byte by byte; bytes of other characters always stay inside words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once. The arrays built for them take about 60 times as much memory.
BLOCK_BYTES = 1 << 19

#: The same where nothing is gained from words that a block repeats: it keeps a worker some 50 MB smaller.
SMALL_BLOCK = 1 << 17

#: Bytes of words that are split at white space: all but space and \t \n \v \f \r.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of digits, letters and non-ASCII characters.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True

#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_SPAN = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finalizer); a one-to-one mapping."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return factors.cumprod(dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _SPAN), _powers(pow(_BASE, -1, 1 << 64), _SPAN)


class Texts:
    """Texts laid end to end: ``data`` holds their bytes, text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def of(cls, array: pa.Array) -> Texts:
        """From a string array without copying; null counts as empty."""
        array = array.fill_null("").cast(pa.large_string()) if array.null_count else array.cast(pa.large_string())
        _, offsets, data = array.buffers()
        if not len(array) or data is None:
            return cls(np.empty(0, np.uint8), np.zeros(len(array) + 1, np.int64))
        offsets = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1]
        return cls(np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0])

    def words(self, inside: np.ndarray) -> Words:
        """Maximal runs of the bytes marked in ``inside``; no word spans two texts."""
        return Words(self, inside)


class Words:
    """Word i is ``data[starts[i]:ends[i]]``; text t has the words ``first[t]`` to ``first[t + 1] - 1``.

    ``cuts`` marks bytes at which a new word begins in any case.
    """

    def __init__(self, texts: Texts, inside: np.ndarray, cuts: np.ndarray | None = None):
        self.texts = texts
        mark = inside[texts.data]
        edges = np.zeros(len(mark) + 1, bool)
        edges[1:-1] = mark[1:] != mark[:-1]
        edges[texts.offsets] = True
        if cuts is not None:
            edges[:-1] |= cuts
        edges = np.flatnonzero(edges)
        keep = mark[edges[:-1]] if len(mark) else np.zeros(0, bool)
        self.starts, self.ends = edges[:-1][keep], edges[1:][keep]
        self.first = np.searchsorted(self.starts, texts.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the text it stands in."""
        return np.repeat(np.arange(len(self.texts)), self.per_text)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """64-bit hashes; equal words have equal hashes in every block, task and run."""
        out, i = np.empty(len(self), np.uint64), 0
        while i < len(self):
            base = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, base + _SPAN, "right")))
            data = self.texts.data[base:self.ends[j - 1]]
            up, down = (_UP, _DOWN) if len(data) <= _SPAN else (
                _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 1 << 64), 1))
            # The sum of byte * base**position, from which each word's share is cut and moved to position 0.
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(((LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)) * up[:len(data)],
                      out=total[1:])
            starts, ends = self.starts[i:j] - base, self.ends[i:j] - base
            out[i:j] = (total[ends] - total[starts]) * down[starts]
            i = j
        return mix(out)


def blocks(array: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string array into slices of about ``limit`` bytes, each with its start; a longer text stays whole."""
    total = np.cumsum(pc.binary_length(array).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(array):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
        yield start, array.slice(start, stop - start)
        start = stop


def portions(array: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Non-empty strings behind one more space, about ``limit`` bytes at once, each with the row that it is from.

    A longer string comes in portions, cut before a space that follows a visible
    ASCII character and is not the last one; only a string without such a place stays whole.
    """
    for start, block in blocks(array, limit):
        rows = np.flatnonzero(pc.greater(pc.binary_length(block), 0).fill_null(False).to_numpy(zero_copy_only=False))
        if not len(rows):
            continue
        block = pc.binary_join_element_wise(pa.scalar("", block.type), block.take(rows), pa.scalar(" ", block.type))
        texts = Texts.of(block)
        if len(texts) > 1 or len(texts.data) <= limit + 1:
            yield start + rows, block
            continue
        data = texts.data
        places = np.flatnonzero((data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)) + 1
        places = np.append(places[places < len(data) - 1], len(data))
        begin = 0
        while begin < len(data):
            after = int(np.searchsorted(places, begin, "right"))
            end = int(places[max(after, int(np.searchsorted(places, begin + limit, "right")) - 1)])
            yield start + rows, pa.array([data[begin:end].tobytes().decode()], pa.large_string())
            begin = end
