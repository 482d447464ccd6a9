"""Which tokens of two vocabularies stand for the same bytes.

Both tokenizers cut the same bytes, so their tokens line up wherever two token ends
meet. On usual text most tokens are equal in both. The search therefore keeps the
shift between the two token numbers and compares whole stretches of end positions
at it, twice as long each time, until they differ. Only where one token meets
several is the next common end looked up step by step, which gives the new shift.

How often two ids meet in the whole corpus is counted from the distinct pairs of
blocks of documents. Each block then asks for the counts of its own pairs.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import map_texts

BLOCK_BYTES = 8 << 20
# A worker process remembers so much distinct text, in about 200 MB; then it starts anew.
REMEMBERED_CHARACTERS = 4 << 20
# Up to the next space after something else than white space.
WORD = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*|\s+")
# Up to here a run of white space is safe for the fast encoder, which looks ahead recursively.
LONG_SPACE = re.compile(r"\s{50000}")
# How a byte-level vocabulary splits text before merging, and the bytes that it writes as themselves.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PLAIN_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

FIELDS = ("n_a long, n_b long, n_groups long, n_links long, groups string, "
          "links array<struct<a: int, b: int, n: int>>, block long")


class Lists:
    """Many lists of numbers in one array, from which any of them are taken at once."""

    def __init__(self, lists: list, kind: type):
        self.first, self.size, self.data = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind)
        self.count = self.used = 0
        self.add(np.array([len(x) for x in lists], np.int64), np.fromiter(chain.from_iterable(lists), kind))

    def add(self, size: np.ndarray, data: np.ndarray) -> None:
        """Add lists of these sizes, whose numbers stand in a row in ``data``."""
        self.first = _with(self.first, self.count, self.used + np.cumsum(size) - size)
        self.size = _with(self.size, self.count, size)
        self.data = _with(self.data, self.used, data)
        self.count, self.used = self.count + len(size), self.used + len(data)

    def take(self, at: np.ndarray) -> np.ndarray:
        size = self.size[at]
        return self.data[np.arange(size.sum()) + np.repeat(self.first[at] - np.cumsum(size) + size, size)]


def _with(array: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    """``array`` with ``more`` after its used part, in twice the room if it is full."""
    if used + len(more) > len(array):
        array = np.concatenate([array[:used], np.zeros((used + 2 * len(more), *array.shape[1:]), array.dtype)])
    array[used: used + len(more)] = more
    return array


class ByteLevel:
    """A byte-level vocabulary in the JSON format of ``tokenizers``, with ids in the order of merging.

    ``tiktoken`` encodes with it, four times as fast and with the same ids.
    """

    def __init__(self, source: str):
        import tiktoken
        from tokenizers import Tokenizer

        spec = json.loads(source)
        others = [b for b in range(256) if b not in PLAIN_BYTES]
        byte = {chr(b): b for b in PLAIN_BYTES} | {chr(256 + k): b for k, b in enumerate(others)}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): n for token, n in spec["model"]["vocab"].items() if token not in special}
        tokens = [b""] * (1 + max(ranks.values()))
        for token, n in ranks.items():
            tokens[n] = token
        self.bytes = Lists(tokens, np.uint8)
        self.fast = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.slow = Tokenizer.from_str(source)
        self.slow.encode_special_tokens = True

    def encode(self, texts: list[str]) -> list:
        return [self.slow.encode(t, add_special_tokens=False).ids if LONG_SPACE.search(t)
                else self.fast.encode_ordinary(t) for t in texts]


class Pieces:
    """A model of ``sentencepiece``, which puts a space before each text by itself."""

    def __init__(self, source: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=source)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.bytes = Lists([bytes([int(p[3:5], 16)]) if self.model.is_byte(k) else p.replace("▁", " ").encode()
                            for k, p in enumerate(pieces)], np.uint8)
        if any(re.search(r"[^\s▁]▁", p) for p in pieces):
            raise ValueError("a piece has a space after the end of a word")

    def encode(self, texts: list[str]) -> list:
        space = [self.model.piece_to_id("▁")]  # put before texts, but not before an empty one
        found = self.model.encode([t.removeprefix(" ") for t in texts], num_threads=1)
        return [space if t == " " else ids for t, ids in zip(texts, found)]


@lru_cache(maxsize=2)
def _decimals(n: int) -> np.ndarray:
    """The digits of 0 to n - 1, a row each, filled up with zero bytes."""
    return np.array([str(k) for k in range(n)], "S").view(np.uint8).reshape(n, -1)


def irregular_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Where the ends ``a`` and ``b`` of the same bytes' tokens don't pair up one to one.

    Each group is (first a, next a, first b, next b); all other tokens are equal in turn.
    """
    groups, i, j, n = [], 0, 0, len(a)
    while i < n:
        step = 4
        while i < n and a[i: i + step] == b[j: j + step]:
            i, j, step = i + step, j + step, 2 * step
        while step > 1:
            step //= 2
            if a[i: i + step] == b[j: j + step]:
                i, j = i + step, j + step
        if i >= n:
            break
        first, other = i, j
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        i, j = i + 1, j + 1
        groups.append((first, i, other, j))
    return groups


def _marked(size: int, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Whether each of ``size`` places lies in one of some disjoint ranges."""
    change = np.zeros(size + 1, np.int8)
    change[first] += 1
    change[after] -= 1
    return np.cumsum(change[:-1], dtype=np.int8) > 0


def _group_text(a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray,
                last: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups written as ``a1,a2|b1;a3|b2``, as bytes, and where each group's begin.

    ``first_a`` and ``first_b`` are each group's first tokens; no separator follows the groups ``last``.
    All ids are below ``size``.
    """
    if not len(a):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ids, mark = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    next_a, next_b = np.append(first_a[1:], len(a)), np.append(first_b[1:], len(b))
    ids[np.arange(len(a)) + np.repeat(first_b, next_a - first_a)] = a
    ids[np.arange(len(b)) + np.repeat(next_a, next_b - first_b)] = b
    mark[next_a + first_b - 1], mark[next_a + next_b - 1] = ord("|"), ord(";")
    mark[(next_a + next_b - 1)[last]] = 0
    text = np.column_stack([_decimals(size)[ids], mark])
    length = np.concatenate([[0], np.cumsum((text > 0).sum(axis=1))])
    return text[text > 0], length[np.append(first_a + first_b, len(ids))]


def _given_back(text: np.ndarray, size: np.ndarray, ids: np.ndarray, count: np.ndarray, known: Lists) -> np.ndarray:
    """Whether each text's ids spell its bytes. Texts of ``size`` bytes and ``count`` ids stand in a row."""
    at = np.cumsum([0, *count])
    good = np.diff(np.append(0, np.cumsum(known.size[ids]))[at]) == size
    wrong = known.take(ids[np.repeat(good, count)]) != text[np.repeat(good, size)]
    good[np.repeat(np.flatnonzero(good), size[good])[wrong]] = False
    return good


def align(texts: list[bytes], a: list, b: list, bytes_a: Lists, bytes_b: Lists) -> list:
    """The columns ``FIELDS`` but for the block, from each text's bytes and its ids in two vocabularies.

    ``bytes_a`` and ``bytes_b`` are the bytes of every id. A text whose tokens don't give back its
    bytes counts as one without tokens.
    """
    n, text = len(texts), np.frombuffer(b"".join(texts), np.uint8)
    size, count_a, count_b = (np.fromiter(map(len, x), np.int64, n) for x in (texts, a, b))
    a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
    good = _given_back(text, size, a, count_a, bytes_a) & _given_back(text, size, b, count_b, bytes_b)
    a, b = a[np.repeat(good, count_a)], b[np.repeat(good, count_b)]
    at_a, at_b = (np.append(0, np.cumsum(count * good)) for count in (count_a, count_b))
    ends_a, ends_b = np.cumsum(bytes_a.size[a]), np.cumsum(bytes_b.size[b])
    found = np.array(irregular_groups(ends_a.tolist(), ends_b.tolist()), np.int64).reshape(-1, 4)
    odd_a, odd_b = _marked(len(a), found[:, 0], found[:, 1]), _marked(len(b), found[:, 2], found[:, 3])
    first_a = np.sort(np.append(np.flatnonzero(~odd_a), found[:, 0]))
    first_b = np.sort(np.append(np.flatnonzero(~odd_b), found[:, 2]))
    groups = np.searchsorted(first_a, at_a)
    # Between two neighbouring ends lie one token of each kind, and every overlapping pair has one such place.
    ends = np.union1d(ends_a[odd_a], ends_b[odd_b])
    link_a = np.append(np.flatnonzero(~odd_a), np.searchsorted(ends_a, ends))
    link_b = np.append(np.flatnonzero(~odd_b), np.searchsorted(ends_b, ends))
    doc = np.searchsorted(at_a, link_a, "right") - 1
    many, wide = len(bytes_a.size), len(bytes_b.size)
    pairs, count = np.unique((doc * many + a[link_a]) * wide + b[link_b], return_counts=True)
    links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in
                                        (pairs // wide % many, pairs % wide, count)], names=["a", "b", "n"])
    begin = np.searchsorted(pairs, np.arange(n + 1) * many * wide).astype(np.int32)
    text, at = _group_text(a, b, first_a, first_b, groups[1:][np.diff(groups) > 0] - 1, max(many, wide))
    text = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(at[groups]), pa.py_buffer(text)])
    return [np.diff(at_a), np.diff(at_b), np.diff(groups), np.bincount(doc, minlength=n), text.cast(pa.string()),
            pa.ListArray.from_arrays(pa.array(begin), links)]


class Aligner:
    """Lines up the tokens of texts in two vocabularies.

    No token of either holds a space after the end of a word. So the tokens of a text are those of
    its words, each with the white space before it, and both kinds end where a word does.
    Distinct words are encoded and lined up once, and then remembered.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        self.vocabularies = ByteLevel(byte_level), Pieces(pieces)
        self.bytes = [v.bytes for v in self.vocabularies]
        self._forget()

    def _forget(self) -> None:
        self.known, self.held, self.groups = {}, 0, []
        # Of each word: its numbers as align() returns them, then whether it has tokens.
        self.numbers = np.zeros((0, 5), np.int64)
        self.pairs, self.times = Lists([], np.int64), Lists([], np.int64)

    def _learn(self, words: list[str]) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.held += sum(map(len, words))
        ids = (v.encode(words) for v in self.vocabularies)
        *numbers, groups, links = align([w.encode() for w in words], *ids, *self.bytes)
        self.numbers = _with(self.numbers, len(self.groups), np.column_stack([*numbers, numbers[0] > 0]))
        self.groups += groups.to_pylist()
        pair, n, size = links.flatten(), len(self.bytes[1].size), links.value_lengths().to_numpy()
        self.pairs.add(size, pair.field("a").to_numpy().astype(np.int64) * n + pair.field("b").to_numpy())
        self.times.add(size, pair.field("n").to_numpy())

    def align(self, texts: list[str]) -> list:
        """The columns ``FIELDS`` but for the block."""
        if self.held > REMEMBERED_CHARACTERS:
            self._forget()
        words = [WORD.findall(t) for t in texts]
        new = set(chain.from_iterable(words)).difference(self.known)
        if new:
            self._learn(list(new))
        places = [list(map(self.known.__getitem__, found)) for found in words]
        # A word that a vocabulary can't give back leaves its text without tokens.
        places = [at if self.numbers[at, 4].all() else [] for at in places]
        at = np.fromiter(chain.from_iterable(places), np.int64)
        begin = np.cumsum([0] + [len(x) for x in places])
        numbers = np.diff(np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.numbers[at, :4], axis=0)])[begin], axis=0)
        doc = np.repeat(np.repeat(np.arange(len(texts)), np.diff(begin)), self.pairs.size[at])
        wide, many = len(self.bytes[1].size), len(self.bytes[0].size) * len(self.bytes[1].size)
        pairs, where = np.unique(doc * many + self.pairs.take(at), return_inverse=True)
        times = np.bincount(where, self.times.take(at), len(pairs))
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in
                                            (pairs % many // wide, pairs % wide, times)], names=["a", "b", "n"])
        first = np.searchsorted(pairs, np.arange(len(texts) + 1) * many).astype(np.int32)
        groups = pa.array([";".join(map(self.groups.__getitem__, x)) for x in places], pa.string())
        return [*numbers.T, groups, pa.ListArray.from_arrays(pa.array(first), links)]


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """Kept for the next tasks of the same worker process."""
    return Aligner(byte_level, pieces)


def align_texts(docs: DataFrame, byte_level: str, pieces: bytes, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the tokens of column ``text`` in two vocabularies, lined up.

    ``byte_level`` and ``pieces`` are the contents of a ``tokenizers`` and of a ``sentencepiece``
    file. Both see the text after a space; special tokens are plain text. New columns: ``n_a``
    and ``n_b``, the numbers of tokens; ``groups``, ids between common ends, as
    ``a1,a2|b1;a3|b2,b3``; ``n_groups``; ``n_links``, how many pairs of tokens overlap; ``links``, the
    distinct pairs of ids with their numbers; ``block``, for ``count_links``. ``keep`` names the columns
    to return besides, all by default; old ones of the same names are replaced. Null and empty
    texts, and those that a vocabulary can't give back byte by byte, have no tokens. A document is
    handled whole, about 100 bytes of memory for each byte of text.
    """
    def setup():
        aligner = _aligner(byte_level, pieces)
        block, held = TaskContext.get().partitionId() << 32, 0

        def work(data, offsets, rows):
            nonlocal block, held
            if held > BLOCK_BYTES:
                block, held = block + 1, 0
            held += len(data)
            texts = [" " + data[p:q].tobytes().decode() if q > p else "" for p, q in zip(offsets, offsets[1:])]
            return [*aligner.align(texts), np.full(len(texts), block)]
        return work
    return map_texts(docs, setup, FIELDS, keep)


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` instead of ``links`` and ``block``.

    A pair of ids counts as often as the whole corpus links it. ``count_sum`` adds this up over a
    document's links. ``n_best`` is how many of them have the highest count of any pair with their
    second id, ties included. The rows are read twice, so store them first.
    """
    pairs = (aligned.select("block", F.inline("links")).groupBy("block", "a", "b").agg(F.sum("n").alias("n")))
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    # An id of b has at most as many pairs as there are ids of a.
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))
    answers = pairs.join(counts, ["a", "b"]).select(F.col("block").alias("of"), "a", "b", "count", "best")
    names = [c for c in aligned.columns if c not in ("links", "block", "n_best", "count_sum")]
    schema = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in names)

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        code = lambda a, b: a.to_numpy().astype(np.int64) << 32 | b.to_numpy()
        known = code(answers.column("a"), answers.column("b"))
        order = np.argsort(known)
        links = rows.column("links").combine_chunks()
        links = links if isinstance(links, pa.Array) else pa.concat_arrays(links.chunks)
        pair, begin = links.flatten(), np.append(0, np.cumsum(links.value_lengths().to_numpy(zero_copy_only=False)))
        at = order[np.searchsorted(known, code(pair.field("a"), pair.field("b")), sorter=order)] if len(pair) else []
        n = pair.field("n").to_numpy().astype(np.int64)
        total = lambda x: np.diff(np.append(0, np.cumsum(x))[begin.astype(np.int64)])
        best = answers.column("best").to_numpy()[at] if len(pair) else n
        count = answers.column("count").to_numpy()[at] if len(pair) else n
        return pa.table({c: rows.column(c) for c in names} | {
            "n_best": total(n * best), "count_sum": total(n * count)})
    return (aligned.select(*(f"`{c}`" for c in names), "links", "block").groupBy("block")
            .cogroup(answers.groupBy("of")).applyInArrow(score, f"{schema}, n_best long, count_sum long"))
