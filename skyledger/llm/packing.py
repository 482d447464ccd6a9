"""Packing documents into training sequences of a fixed capacity with minimum bin slack.

Full sequences are cut off long documents. What remains of each document is
packed in one sequence at a time: the longest remainder comes first, and a
dynamic programme over the sums that the other lengths can reach finds those
that fill the sequence best. Sums are the bits of one integer, so a length is
added by a shift. A gap that no sum closes is closed by a cut. Tasks pack what
they read, without a shuffle, and hold a bounded number of ids.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tokens import shared_encoder, with_end
from skyledger.llm.words import chunks, text_bytes

CAPACITY = 4096
# Ids that a task holds before it packs, 8 MB.
HELD_IDS = 2_000_000


def fill(lengths: list[int], space: int) -> list[int]:
    """Positions in ``lengths`` whose sum is as near to ``space`` as possible without exceeding it."""
    sums, before, mask = 1, [], (1 << space + 1) - 1
    for length in lengths:
        before.append(sums)
        sums |= sums << length & mask
        if sums >> space:
            break
    left, chosen = sums.bit_length() - 1, []
    for k in range(len(before) - 1, -1, -1):
        if not before[k] >> left & 1:
            chosen.append(k)
            left -= lengths[k]
    return chosen


class Packer:
    """Documents on their way into sequences; a piece is (document, start, length)."""

    def __init__(self, capacity: int):
        self.capacity, self.sequence = capacity, 0
        self.rest: list[tuple[int, int, int]] = []  # (length, document, start), shortest first
        self.placed: list[tuple[int, int, int, int, int]] = []

    def _close(self, pieces: list[tuple[int, int, int]]) -> None:
        offset = 0
        for length, doc, start in pieces:
            self.placed.append((doc, start, length, self.sequence, offset))
            offset += length
        self.sequence += 1

    def add(self, doc: int, size: int) -> None:
        start = 0
        while size - start >= self.capacity:
            self._close([(self.capacity, doc, start)])
            start += self.capacity
        if size > start:
            self.rest.append((size - start, doc, start))

    def pack(self, last: bool) -> None:
        """Fill sequences while the remainders suffice; if ``last``, place all.

        The end is cut into sequences of a power of two, which need no padding.
        """
        self.rest.sort()
        total = sum(length for length, _, _ in self.rest)
        while total >= self.capacity or last and total:
            goal = self.capacity if total >= self.capacity else 1 << total.bit_length() - 1
            pieces, space = [], goal
            if self.rest[-1][0] <= goal:
                pieces.append(self.rest.pop())
                space -= pieces[0][0]
                for k in fill([length for length, _, _ in reversed(self.rest)], space):
                    pieces.append(self.rest.pop(len(self.rest) - 1 - k))
                    space -= pieces[-1][0]
            if space:
                length, doc, start = self.rest.pop(min(bisect_left(self.rest, (space,)), len(self.rest) - 1))
                pieces.append((space, doc, start))
                insort(self.rest, (length - space, doc, start + space))
            self._close(pieces)
            total -= goal


def pack_documents(docs: DataFrame, tokenizer: str, end: int, by_word: bool = False,
                   id_column: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Pieces of documents in sequences of at most ``capacity`` ids.

    Each document is its ids and the id ``end``; a null or empty text is the end
    alone. Per piece: the document's id, ``start`` (its ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Every sequence is full but
    the last few of a task, whose lengths are powers of two. ``tokenizer`` is the
    JSON text of a tokenizer; for ``by_word`` see ``tokens.Encoder``. Repeated
    rows are packed each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = shared_encoder(tokenizer, by_word), Packer(capacity)
        base = TaskContext.get().partitionId() << 33
        held: dict[int, tuple] = {}  # ids and row id of documents not fully placed
        number = size = 0

        def placed() -> pa.RecordBatch:
            rows, packer.placed = packer.placed, []
            doc, start, length, sequence, offset = (
                np.array(x, np.int64) for x in zip(*rows)) if rows else [np.zeros(0, np.int64)] * 5
            ids = [held[d][0][s: s + n].tobytes() for d, s, n, _, _ in rows]
            owner = pa.array([held[d][1] for d in doc.tolist()], kind)
            total = np.array([len(held[d][0]) for d in doc.tolist()], np.int64)
            open_ = {d for _, d, _ in packer.rest}
            for d in [d for d in held if d not in open_]:
                del held[d]
            return pa.RecordBatch.from_arrays(
                [owner, *map(pa.array, (start, length)), pa.array(ids, pa.binary()), pa.array(total),
                 pa.array(sequence + base), pa.array(offset)], names=names)

        kind = pa.null()
        for batch in batches:
            kind = batch.column("id").type
            data, offsets = text_bytes(batch.column("text"))
            for a, b in chunks(offsets):
                ids, at = with_end(*encoder.encode(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]), end)
                ids = ids.astype("<u4")
                for k, owner in enumerate(batch.column("id").slice(a, b - a).to_pylist()):
                    held[number] = ids[at[k]: at[k + 1]].copy(), owner
                    packer.add(number, int(at[k + 1] - at[k]))
                    number += 1
                size += len(ids)
                if size >= HELD_IDS:
                    packer.pack(last=False)
                    yield placed()
                    size = 0
        if held:
            packer.pack(last=True)
            yield placed()

    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kind = docs.schema[id_column].dataType.simpleString()
    pieces = docs.select(F.col(f"`{id_column}`").alias("id"), "text").mapInArrow(
        run, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return pieces.withColumnRenamed("id", id_column)
