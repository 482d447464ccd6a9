"""Removal of training documents that repeat benchmark passages.

The normalised n-grams of the benchmark are a hash set that every task holds.
Training texts are read once, each window of words is looked up, and a hit is
confirmed on the words themselves. The set is cut into blocks of a fixed number
of n-grams, so what a task holds does not depend on the benchmark's size; each
block is one more pass over the same rows, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import map_texts
from skyledger.llm.words import (NOT_ALNUM, HashIndex, covered, split_words, text_bytes,
                                 windows)

WINDOW = 13
# Benchmark n-grams in one broadcast block: about 100 MB with their words.
BLOCK_NGRAMS = 1_000_000
# A document is contaminated when at least one word in so many is hit.
HIT_SHARE = 20


class Ngrams:
    """A block of benchmark n-grams: their hashes, words and items, by length in words."""

    def __init__(self):
        self.items: dict[int, dict[bytes, set]] = {}
        self.hashes: dict[int, dict[int, bytes]] = {}
        self.size = 0

    def add(self, item_id, text: str, window: int) -> None:
        """An item's windows; an item shorter than a window counts as one."""
        data, offsets = text_bytes(pa.array([text], pa.large_string()))
        words = split_words(data, offsets, NOT_ALNUM)
        length = min(window, len(words.hash))
        if not length:
            return
        for code, first in zip(*windows(words, length)):
            phrase = words.text(first, first + length)
            self.items.setdefault(length, {}).setdefault(phrase, set()).add(item_id)
            self.hashes.setdefault(length, {})[int(code)] = phrase
            self.size += 1

    def index(self) -> dict[int, tuple[HashIndex, list[bytes]]]:
        return {length: (HashIndex(np.fromiter(found, np.uint64, len(found))), list(found.values()))
                for length, found in self.hashes.items()}


def _blocks(benchmark: DataFrame, window: int, limit: int) -> Iterator[Ngrams]:
    block = Ngrams()
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.add(row.item_id, row.text, window)
        if block.size >= limit:
            yield block
            block = Ngrams()
    yield block


def _scan(block: Ngrams, share: int):
    """Look up the windows of texts in one block and add the findings to earlier ones."""
    def setup():
        index = block.index()

        def work(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list:
            words = split_words(data, offsets, NOT_ALNUM)
            hit = np.zeros(len(words.hash), bool)
            items = [set(x) for x in rows.column("_items").to_pylist()]
            for k, old in enumerate(rows.column("_hit").to_pylist()):
                if old:
                    i, j = words.doc[k: k + 2]
                    hit[i:j] = np.unpackbits(np.frombuffer(old, np.uint8), count=j - i)
            for length, (keys, phrases) in index.items():
                codes, first = windows(words, length)
                at = keys.find(codes)
                sure = np.array([k for k in np.flatnonzero(at >= 0)
                                 if words.text(first[k], first[k] + length) == phrases[at[k]]], int)
                hit |= covered(first[sure], length, len(hit))
                for doc, k in zip(np.searchsorted(words.doc, first[sure], "right") - 1, at[sure]):
                    items[doc] |= block.items[length][phrases[k]]
            n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[words.doc])
            bits = [np.packbits(hit[i:j]).tobytes() if n else None
                    for n, i, j in zip(n_hit, words.doc, words.doc[1:])]
            return [words.counts, n_hit, (n_hit > 0) & (share * n_hit >= words.counts), bits,
                    [sorted(x, key=lambda item: (item is None, item or 0)) for x in items]]
        return work
    return setup


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None,
                       window: int = WINDOW, share: int = HIT_SHARE,
                       block_ngrams: int = BLOCK_NGRAMS) -> DataFrame:
    """``docs`` with what each text shares with the benchmark.

    New columns: ``n_words``; ``n_hit``, the words inside any occurrence of a
    benchmark window; ``contaminated``, true if at least one word in ``share``
    is hit; ``hit_words``, a bit per word (null without hits); ``items``, the
    ids of the benchmark items found. Words are runs of letters and digits, A-Z
    folded. Null and empty texts have no words and are never contaminated; an
    item without words matches nothing; repeated items are all reported, and those
    without an id once, as a null at the end. ``keep``
    names the columns of ``docs`` to return, all by default.
    """
    names = docs.columns if keep is None else keep
    none = {"_hit": F.lit(None).cast("binary"), "_items": F.array().cast("array<long>")}
    found, blocks = docs.withColumns(none), _blocks(benchmark, window, block_ngrams)
    block = next(blocks)
    while block:
        after = next(blocks, None)
        found = map_texts(found, _scan(block, share),
                          "n_words long, n_hit long, contaminated boolean, _hit binary, _items array<long>",
                          keep=[*names, "text"] if after else names, needs=("_hit", "_items"))
        block = after
    result = {"n_words", "n_hit", "contaminated", "hit_words", "items"}
    return found.select(*(f"`{c}`" for c in names if c not in result), "n_words", "n_hit",
                        "contaminated", F.col("_hit").alias("hit_words"), F.col("_items").alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that don't repeat the benchmark, unchanged."""
    found = find_contamination(docs.withColumn("_row", F.struct(*(f"`{c}`" for c in docs.columns))),
                               benchmark, keep=["_row"], **options)
    return found.where(~F.col("contaminated")).select("_row.*")
