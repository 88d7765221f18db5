"""Words and word shingles of whole batches of texts as arrays of hashes.

Everything works on the UTF-8 bytes of a text column at once, so that a word
costs a few array operations and no Python object.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: ASCII characters that are neither letters nor digits.  Others, like letters with accents, belong to words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    made = np.full(size, base, "uint64")
    made[0] = 1
    return np.multiply.accumulate(made)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit hashes over all others."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


@dataclass
class Words:
    """``data`` holds the bytes of all texts, ``start`` and ``end`` the places of all words; text i has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        size = 1 << max(16, len(self.data).bit_length())
        total = np.zeros(len(self.data) + 1, "uint64")
        np.cumsum((self.data + np.uint64(1)) * _powers(size, BASE)[: len(self.data)], out=total[1:])
        return mixed((total[self.end] - total[self.start]) * _powers(size, BASE_INVERSE)[self.start])

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words of one text; text i has the runs ``first[i]`` to ``first[i + 1]`` of the second array.

        A run is identified by the word that it starts with: word j of text i starts its run j.
        """
        counts = np.maximum(np.diff(self.first) - n + 1, 0)
        first = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], counts)
        return self.spans(at, at + n), first

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words from each ``start`` to ``end``."""
        total = np.zeros(len(self.start) + 1, "uint64")
        size = 1 << max(16, len(total).bit_length())
        np.cumsum(self.hashes * _powers(size, BASE)[: len(self.start)], out=total[1:])
        return mixed((total[end] - total[start]) * _powers(size, BASE_INVERSE)[start])


def words_of(texts: pa.Array, separators: bytes = SEPARATORS, lower: bool = True) -> Words:
    """The words of a string column, null texts having none; ``lower`` compares letters regardless of case."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    texts = pc.utf8_lower(texts) if lower else texts
    offsets = np.frombuffer(texts.buffers()[1], "int32")[texts.offset : texts.offset + len(texts) + 1].astype("int64")
    data = np.frombuffer(texts.buffers()[2] or b"", "uint8")[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # words of neighbouring texts don't run together
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))
