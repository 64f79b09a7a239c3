"""NumPy views of Arrow text columns: words, word hashes, k-grams and window minima of many texts at once.

A word is a longest run of bytes other than the six ASCII white-space
characters. Texts are handled in blocks, so memory follows the longest text
and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
BLOCK_TEXTS = 1000

IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit number (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE = mix(np.arange(1000, 1000 + 4096, dtype=np.uint64)) | np.uint64(1)


@dataclass
class TextBlock:
    """Some consecutive texts of a column: their UTF-8 bytes, and where each begins and ends."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text each byte position lies in."""
        return np.searchsorted(self.ends, positions, side="right")

    def counts(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        return self.sums(mask, self.starts, self.ends)

    @staticmethod
    def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return total[ends] - total[starts]


def text_blocks(column: pa.Array) -> Iterator[TextBlock]:
    """The texts of an Arrow string column in blocks; nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    column = pc.fill_null(column, "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, side="right")) - 1
        end = min(max(end, at + 1), at + BLOCK_TEXTS, len(column))
        edges = offsets[at: end + 1] - offsets[at]
        yield TextBlock(at, data[offsets[at]: offsets[end]], edges[:-1], edges[1:])
        at = end


@dataclass
class Words:
    """The words of a block in order: byte spans, the text each belongs to, and each text's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray
    count: np.ndarray


def find_words(block: TextBlock) -> Words:
    inside = IS_WORD[block.data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = block.starts[block.starts < block.ends]
    begins[edges] = inside[edges]
    stops[edges[1:] - 1] = inside[edges[1:] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    text = block.owner(starts)
    count = np.bincount(text, minlength=len(block))
    return Words(starts, ends, text, np.cumsum(count) - count, count)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty, non-overlapping byte span."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
    terms = _BYTE[data[place + np.repeat(starts, lengths)]]
    terms *= _PLACE[place & 4095]
    if lengths.max() > 4096:  # each further stretch of a long span has a factor of its own
        stretch = place >> 12
        terms *= np.where(stretch > 0, mix(stretch.astype(np.uint64)) | np.uint64(1), np.uint64(1))
    return mix(np.add.reduceat(terms, offsets) + lengths.astype(np.uint64))


def kgrams(hashes: np.ndarray, owner: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Start index and hash of every run of ``k`` items that lies within one owner."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total += hashes[j: j + n] * _PLACE[j]
    starts = np.flatnonzero(owner[:n] == owner[k - 1:])
    return starts, mix(total[starts])


#: Low bits of a packed value that hold the place of an item within its owner.
_PLACE_BITS = 24


def window_minima(values: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """Indices that hold the minimum of some ``window`` consecutive items of one owner, the last among equals.

    ``owner`` ascends. An owner with fewer items than a window has one window of all its items.
    """
    n = len(values)
    if not n:
        return np.zeros(0, np.int64)
    mask = (1 << _PLACE_BITS) - 1
    heads = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    sizes = np.diff(np.concatenate((heads, [n])))
    place = np.arange(n) - np.repeat(heads, sizes)
    packed = (values & ~np.uint64(mask)) | (mask - (place & mask)).astype(np.uint64)

    def index(starts: np.ndarray, least: np.ndarray) -> np.ndarray:
        return starts + (((mask - (least & np.uint64(mask)).astype(np.int64)) - place[starts]) & mask)

    chosen = np.zeros(n, bool)
    short = sizes < window
    if short.any():
        chosen[index(heads, np.minimum.reduceat(packed, heads))[short]] = True
    if n >= window:
        least, span = packed, 1
        while span * 2 <= window:
            least, span = np.minimum(least[:-span], least[span:]), span * 2
        if span < window:
            least = np.minimum(least[: span - window], least[window - span:])
        whole = np.flatnonzero(owner[: n - window + 1] == owner[window - 1:])
        chosen[index(whole, least[whole])] = True
    return np.flatnonzero(chosen)
