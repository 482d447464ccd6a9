"""Token ids on disk in patched frame-of-reference blocks.

A segment is one run of documents as bytes:

    header    magic "PFR1", then documents, ids and blocks as unsigned 64-bit
    lengths   ids of each document, unsigned 64-bit
    index     where each block starts in the payload, and the payload's end, unsigned 64-bit
    payload   blocks of 256 ids (the last may be shorter)
    block     least id (4 bytes), bit width (1), exceptions (2), then all ids less the
              least, packed at that width, then the exceptions: positions (1 byte each)
              and the high bits that the width cuts off (4 bytes each)

The width holds a chosen share of a block's ids; the rest are exceptions. All
numbers are little-endian. A table of segments is stored as Parquet, which any
shared file system can hold, with each segment's place beside its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.tokens import shared_encoder, lists_of_bytes, with_end
from skyledger.llm.words import chunks, text_bytes

MAGIC = b"PFR1"
BLOCK = 256
SHARE = 0.95  # of a block's ids that its bit width holds
SEGMENT_IDS = 1_000_000


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 256 numbers as rows of bytes, ``width`` bits a number."""
    bits = np.unpackbits(values.astype("<u4").view(np.uint8), bitorder="little").reshape(*values.shape, 32)
    return np.packbits(bits[:, :, :width].reshape(len(values), -1), axis=1, bitorder="little")


def _unpacked(rows: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(rows, axis=1, bitorder="little").reshape(len(rows), BLOCK, width)
    wide = np.zeros((len(rows), BLOCK, 32), np.uint8)
    wide[:, :, :width] = bits
    return np.packbits(wide, axis=2, bitorder="little").view("<u4")[:, :, 0]


def encode_segment(ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """Ids (unsigned 32-bit) of documents with the given lengths as one segment."""
    blocks = -(-len(ids) // BLOCK)
    table = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    table[: len(ids)] = ids
    table = table.reshape(blocks, BLOCK)
    least = table.min(1) if blocks else np.zeros(0, np.uint32)
    table = table - least[:, None]
    kept = np.sort(table, 1)[:, int(SHARE * BLOCK) - 1]
    width = np.ceil(np.log2(kept.astype(np.float64) + 1)).astype(np.int64)
    high = (table.astype(np.uint64) >> width[:, None].astype(np.uint64)).astype("<u4")
    parts: list = [None] * blocks
    for w in np.unique(width):
        rows = np.flatnonzero(width == w)
        for row, body in zip(rows.tolist(), _packed(table[rows], int(w))):
            odd = np.flatnonzero(high[row])
            parts[row] = (int(least[row]).to_bytes(4, "little") + bytes([w]) + len(odd).to_bytes(2, "little")
                          + body.tobytes() + odd.astype(np.uint8).tobytes() + high[row, odd].tobytes())
    index = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
    head = np.array([len(lengths), len(ids), blocks], "<u8")
    return b"".join([MAGIC, head.tobytes(), lengths.astype("<u8").tobytes(), index.astype("<u8").tobytes(), *parts])


def document_starts(segment: bytes) -> np.ndarray:
    """Where each document's ids begin in the segment, and the number of ids."""
    if segment[:4] != MAGIC:
        raise ValueError("not a segment of token ids")
    docs = int(np.frombuffer(segment, "<u8", 1, 4)[0])
    return np.concatenate([[0], np.cumsum(np.frombuffer(segment, "<u8", docs, 28))]).astype(np.int64)


def read_ids(segment: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids first..last-1 of a segment; only the blocks that hold them are unpacked."""
    docs, total, blocks = (int(x) for x in np.frombuffer(segment, "<u8", 3, 4))
    last = total if last is None else min(last, total)
    if first >= last:
        return np.zeros(0, np.uint32)
    index = np.frombuffer(segment, "<u8", blocks + 1, 28 + 8 * docs).astype(np.int64) + 28 + 8 * (docs + blocks + 1)
    data = np.frombuffer(segment, np.uint8)
    i, j = first // BLOCK, -(-last // BLOCK)
    at = index[i:j]
    least = (data[at[:, None] + np.arange(4)]).view("<u4")[:, 0]
    width = data[at + 4].astype(np.int64)
    table = np.empty((j - i, BLOCK), np.uint32)
    for w in np.unique(width):
        rows = np.flatnonzero(width == w)
        table[rows] = _unpacked(data[at[rows, None] + 7 + np.arange(BLOCK // 8 * w)], int(w)) if w else 0
    odd = data[at[:, None] + np.array([5, 6])].view("<u2")[:, 0].astype(np.int64)
    for row in np.flatnonzero(odd).tolist():
        start, n = int(at[row] + 7 + BLOCK // 8 * width[row]), int(odd[row])
        high = np.frombuffer(segment, "<u4", n, start + n).astype(np.uint64) << np.uint64(width[row])
        table[row, data[start: start + n]] |= high.astype(np.uint32)
    return (table + least[:, None]).reshape(-1)[first - i * BLOCK: last - i * BLOCK]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int, by_word: bool = False,
                 id_column: str = "doc_id") -> None:
    """Write every document's ids and the id ``end`` to a new table of segments, in order of their ids.

    A null or empty text is the end alone. Documents without an id come first;
    repeated rows are written each. ``tokenizer`` is the JSON text of a
    tokenizer; for ``by_word`` see ``tokens.Encoder``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = shared_encoder(tokenizer, by_word), TaskContext.get().partitionId()
        held: list[tuple] = []
        size = before = 0

        def segment() -> pa.RecordBatch:
            ids, lengths = np.concatenate([x for x, _, _ in held]), np.concatenate([x for _, x, _ in held])
            owners = pa.concat_arrays([x for _, _, x in held])
            return pa.RecordBatch.from_arrays(
                [pa.array([shard]), pa.array([before]), pa.array([len(ids)]),
                 pa.ListArray.from_arrays(pa.array([0, len(owners)], pa.int32()), owners),
                 pa.array([encode_segment(ids, lengths)], pa.binary())], names=["shard", "before", "n", "ids", "data"])

        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in chunks(offsets):
                ids, at = with_end(*encoder.encode(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]), end)
                held.append((ids, np.diff(at), batch.column("id").slice(a, b - a)))
                size += len(ids)
                if size >= SEGMENT_IDS:
                    yield segment()
                    held, size, before = [], 0, before + size
        if held:
            yield segment()

    kind = docs.schema[id_column].dataType.simpleString()
    (docs.select(F.col(f"`{id_column}`").alias("id"), "text")
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(run, f"shard long, before long, n long, ids array<{kind}>, data binary")
     .write.option("compression", "none").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a table of segments: ``id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    table = spark.read.parquet(path)
    # One row for each task that wrote the table; a segment knows its place in its shard.
    shards = table.groupBy("shard").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                data = batch.column("data")[k].as_py()
                at = document_starts(data)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column("shard")[k], len(at) - 1), batch.column("ids")[k].values,
                     pa.array(at[:-1] + batch.column("before")[k].as_py()), pa.array(np.diff(at)),
                     lists_of_bytes(read_ids(data), at)],
                    names=["shard", "id", "inner", "n_tokens", "ids"])

    kind = table.schema["ids"].dataType.elementType.simpleString()
    found = table.select("shard", "before", "ids", "data").mapInArrow(
        run, f"shard long, id {kind}, inner long, n_tokens long, ids binary")
    return (found.join(F.broadcast(shards), "shard")
            .select("id", (F.col("base") + F.col("inner")).alias("start"), "n_tokens", "ids"))
