"""Prediction by partial matching: byte contexts of bounded length with escapes.

A model predicts each byte of a text from the longest context that it knows. A
byte that never followed the context costs an escape to the context without its
oldest byte, where the symbols already ruled out are excluded. An escape is as
likely as the context has different followers (method C).

Statistics are frozen after training, so a byte's probability depends only on
the byte and its ``order`` predecessors. Training therefore counts byte strings of
one length; shorter contexts are their sums. Scoring is a table lookup for known
strings, and the walk down the contexts is taken for unknown ones alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import SPACES, HashIndex, chunks, text_bytes
from skyledger.session import saved

# Neither byte occurs in UTF-8: they mark the start and the end of a text.
START, END = 0xFE, 0xFF
SYMBOLS = 255  # all bytes but START can be predicted
_TRAIN_BYTES = 1 << 22


def strings(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every predicted byte with its ``order`` predecessors as one number; each text's first.

    A text is its words with A-Z folded, each followed by one space, then the end.
    """
    kind = np.arange(256, dtype=np.uint8)
    kind[65:91] += 32
    kind[list(SPACES)] = 0x20
    pad = order + 2
    shift = order + pad * np.arange(len(offsets) - 1)
    flat = np.full(len(data) + pad * (len(offsets) - 1), 0x20, np.uint8)
    flat[np.arange(len(data)) + np.repeat(shift, np.diff(offsets))] = kind[data]
    begin = offsets[:-1] + shift - order
    for k in range(order):
        flat[begin + k] = START
    flat[offsets[1:] + shift + 1] = END
    keep = flat != 0x20
    keep[1:] |= keep[:-1] & (flat[:-1] != START)
    flat = flat[keep]
    wide = flat.astype(np.uint64)
    keys = wide.copy()
    for k in range(1, order + 1):
        keys[k:] |= wide[:-k] << np.uint64(8 * k)
    keys = keys[flat != START]
    ends = np.flatnonzero((keys & np.uint64(0xFF)) == END) + 1
    return keys, np.concatenate([[0], ends])


def count_strings(texts: DataFrame, order: int) -> DataFrame:
    """(label, string, n): how often each string occurs in the texts of each label.

    ``texts`` has the columns ``label`` (an int) and ``text``. Each task adds up
    its own counts before anything is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
            keys, n = (np.concatenate(x) for x in zip(*parts))
            keys, at = np.unique(keys, return_inverse=True)
            return keys, np.bincount(at, n, len(keys)).astype(np.int64)

        for batch in batches:
            label = batch.column("label").to_numpy()
            for one in np.unique(label):
                data, offsets = text_bytes(batch.column("text").filter(pa.array(label == one)))
                for a, b in chunks(offsets, _TRAIN_BYTES):
                    keys, _ = strings(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], order)
                    parts = held.setdefault(int(one), [])
                    parts.append(np.unique(keys, return_counts=True))
                    if len(parts) > 8:
                        held[int(one)] = [merged(parts)]
        for one, parts in held.items():
            keys, n = merged(parts)
            for a in range(0, len(keys), 100_000):
                part = keys[a: a + 100_000].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), one, np.int32)), pa.array(part), pa.array(n[a: a + 100_000])],
                    names=["label", "string", "n"])
    counted = texts.select("label", "text").mapInArrow(count, "label int, string long, n long")
    return counted.groupBy("label", "string").agg(F.sum("n").alias("n"))


def train(texts: DataFrame, labels: int, order: int, most: int | None = None) -> "Model":
    """A model of each label 0..labels-1 with contexts of up to ``order`` bytes.

    All texts count. With ``most``, the deepest model of at most that many strings is taken.
    """
    counts = saved(count_strings(texts, order))
    while most is not None and order > 1 and counts.count() > most:
        order -= 1
        short = F.col("string").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))
        counts = saved(counts.groupBy("label", short.alias("string")).agg(F.sum("n").alias("n")))
    table = counts.toArrow()
    label, key, n = (table.column(c).to_numpy() for c in ("label", "string", "n"))
    return Model(order, [(key[label == k].view(np.uint64), n[label == k]) for k in range(labels)])


class _Level:
    """Contexts of one length: their totals, followers, and what is left of the next shorter one."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, shorter: "_Level | None"):
        self.keys, self.counts = keys, counts
        context = keys >> np.uint64(8)
        start = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])) if len(keys) else []
        self.contexts = context[start]
        self.total = np.add.reduceat(counts, start) if len(keys) else counts
        self.kinds = np.diff(np.append(start, len(keys)))
        if shorter is not None and len(keys):
            bits = int(shorter.keep)
            below = np.searchsorted(shorter.keys, keys & np.uint64(bits))
            parent = np.searchsorted(shorter.contexts, self.contexts & np.uint64(bits >> 8))
            self.left = shorter.total[parent] - np.add.reduceat(shorter.counts[below], start)
            self.left_kinds = shorter.kinds[parent] - self.kinds


def _at(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Position of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


class Tree:
    """One label's contexts of every length up to ``order``.

    If ``keys`` are only the strings of some contexts, ``pairs`` has all strings of
    two bytes and their counts, from which the shortest contexts are made.
    """

    def __init__(self, order: int, keys: np.ndarray, counts: np.ndarray,
                 pairs: tuple[np.ndarray, np.ndarray] | None = None):
        self.order, self.levels = order, []
        for k in range(order + 1):
            keep = (1 << 8 * (k + 1)) - 1
            own, n = pairs if pairs is not None and k < 2 else (keys, counts)
            short, at = np.unique(own & np.uint64(keep), return_inverse=True)
            level = _Level(short, np.bincount(at, n, len(short)).astype(np.int64),
                           self.levels[-1] if k else None)
            level.keep = keep
            self.levels.append(level)

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of each string's last byte after the bytes before it."""
        result = np.zeros(len(keys))
        todo = np.arange(len(keys))
        above = np.full(len(keys), -1)  # the longer context that the byte has escaped from
        for k in range(self.order, -1, -1):
            level, part = self.levels[k], keys[todo] & np.uint64(self.levels[k].keep)
            context = _at(level.contexts, part >> np.uint64(8))
            known = context >= 0
            total, kinds = np.zeros(len(todo)), np.zeros(len(todo))
            total[known], kinds[known] = level.total[context[known]], level.kinds[context[known]]
            escaped = above[todo] >= 0
            if escaped.any():
                longer = self.levels[k + 1]
                total[escaped] = longer.left[above[todo][escaped]]
                kinds[escaped] = longer.left_kinds[above[todo][escaped]]
            found = _at(level.keys, part)
            hit, open_ = found >= 0, kinds > 0
            result[todo[hit]] += np.log10(level.counts[found[hit]] / (total + kinds)[hit])
            miss = ~hit & open_
            result[todo[miss]] += np.log10(kinds[miss] / (total + kinds)[miss])
            above[todo] = context
            todo = todo[~hit]
        root = self.levels[0]
        result[todo] -= np.log10(SYMBOLS - (root.kinds[0] if len(root.kinds) else 0))
        return result


class Model:
    """Frozen trees of one or more labels with a lookup table over all their strings."""

    def __init__(self, order: int, counted: list[tuple[np.ndarray, np.ndarray]]):
        self.order, self.counted = order, counted

    def prepare(self) -> "Model":
        """Build the lookup table; done once where the model is used."""
        self.trees = [Tree(self.order, *x) for x in self.counted]
        keys = np.unique(np.concatenate([k for k, _ in self.counted]))
        self.index = HashIndex(keys)
        self.table = np.stack([t.log10(keys) for t in self.trees], 1).astype(np.float32)
        return self

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """log10 probability of every text (rows) under every label (columns)."""
        keys, at = strings(data, offsets, self.order)
        found = self.index.find(keys)
        new, back = np.unique(keys[found < 0], return_inverse=True)
        scores = np.empty((len(at) - 1, len(self.trees)))
        for k, tree in enumerate(self.trees):
            each = self.table[:, k][found].astype(np.float64) if len(self.table) else np.zeros(len(keys))
            each[found < 0] = tree.log10(new)[back]
            scores[:, k] = np.add.reduceat(each, at[:-1]) if len(at) > 1 else 0
        return scores


def string_scores(counted: DataFrame, pairs: pa.Table, order: int, parts: int) -> DataFrame:
    """(string, score): log10 probability of each string's last byte after the bytes before it.

    ``counted`` has distinct strings and ``n``, how often each occurs in training,
    0 for one to be scored only. ``pairs`` are the training's strings of two bytes
    (``count_strings`` of order 1). Contexts with the same last two bytes meet in
    one of ``parts`` groups, which have all that the walk down the contexts needs.
    """
    short = pairs.column("string").to_numpy().view(np.uint64), pairs.column("n").to_numpy()

    def score(rows: pa.Table) -> pa.Table:
        keys, n = rows.column("string").to_numpy().view(np.uint64), rows.column("n").to_numpy()
        tree = Tree(order, keys[n > 0], n[n > 0], short)
        return pa.table({"string": rows.column("string"), "score": tree.log10(keys)})

    context = F.shiftrightunsigned("string", 8).bitwiseAND(F.lit(0xFFFF))
    part = F.pmod(F.xxhash64(context), F.lit(parts)).alias("part")
    return counted.groupBy(part).applyInArrow(score, "string long, score double")
