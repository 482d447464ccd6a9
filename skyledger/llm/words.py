"""Words of whole batches of texts as hash arrays.

Python string work costs about a microsecond a word. Here a batch of texts is
one byte buffer, and words, their 64-bit hashes and the hashes of word windows
come from a few numpy passes over it. A word is a run of bytes that are not
separators. All separators are ASCII, so a word never splits a UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII but digits and lower-case letters.
NOT_ALNUM = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

# Bytes of text handled at once: the working arrays then stay in the CPU cache's reach.
CHUNK_BYTES = 1 << 19

_RNG = np.random.default_rng(20240607)
_BYTE_CODES = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_WINDOW_CODES = _RNG.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < size:
        steps = np.full(max(size, 2 * len(have) if have is not None else 1), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others; a bijection."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of several documents: byte ranges, hashes, and each document's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    doc: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.doc)

    def text(self, first: int, last: int) -> bytes:
        """Words first..last-1 joined by single spaces."""
        return b" ".join(self.data[a:b].tobytes()
                         for a, b in zip(self.start[first:last], self.end[first:last]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and each text's offset; a null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]: at[-1]], at - at[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents with at most ``size`` bytes, or one longer document."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES,
                lower: bool = True, cuts: np.ndarray | None = None) -> Words:
    """Words of the documents that ``offsets`` marks in ``data``; ``lower`` folds A-Z.

    ``cuts`` tells for each pair of bytes whether a word also ends between them.
    """
    if lower:
        fold = np.arange(256, dtype=np.uint8)
        fold[65:91] += 32
        data = fold[data]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    word = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    if cuts is not None:
        edge[1:-1] |= cuts.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    first = word.copy()
    first[1:] &= ~word[:-1] | edge[1:-1]
    last = word.copy()
    last[:-1] &= ~word[1:] | edge[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power(_BASE, len(data)), out=total[1:])
    codes = (total[end] - total[start]) * _power(_UNBASE, len(data) + 1)[start]
    return Words(data, start, end, mix(codes), np.searchsorted(start, offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a document, and its first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words.hash[:n] * _WINDOW_CODES[0]
    for k in range(1, size):
        total += words.hash[k: n + k] * _WINDOW_CODES[k]
    ends = np.repeat(words.doc[1:], words.counts)[:n]
    first = np.flatnonzero(np.arange(size, n + size) <= ends)
    return mix(total[first]), first


def covered(first: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """For each of ``n_words`` words, whether a window of ``size`` words from ``first`` has it."""
    change = np.zeros(n_words + 1, np.int32)
    np.add.at(change, first, 1)
    np.add.at(change, np.minimum(first + size, n_words), -1)
    return np.cumsum(change[:-1]) > 0


class HashIndex:
    """Positions of distinct 64-bit keys, found for whole arrays at once.

    Open addressing: every pass places or compares all keys still open at
    their next slot. At most half of the slots are in use, so few passes are
    needed.
    """

    def __init__(self, keys: np.ndarray | None = None, room: int = 0):
        keys = np.zeros(0, np.uint64) if keys is None else keys
        self.bits = max(10, int(2 * max(len(keys), room)).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.at = np.full(1 << self.bits, -1, np.int32)
        self.size = 0
        self.add(keys)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys that are not there yet; positions continue."""
        order = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        self.size += len(keys)
        slot = self._slot(keys)
        while len(keys):
            free = self.at[slot] < 0
            self.at[slot[free]] = order[free]
            placed = self.at[slot] == order
            self.keys[slot[placed]] = keys[placed]
            keys, order = keys[~placed], order[~placed]
            slot = (slot[~placed] + 1) & ((1 << self.bits) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or -1."""
        slot = self._slot(keys)
        found = self.at[slot]
        open_ = np.flatnonzero((found >= 0) & (self.keys[slot] != keys))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
            found[open_] = self.at[slot[open_]]
            open_ = open_[(found[open_] >= 0) & (self.keys[slot[open_]] != keys[open_])]
        return found
