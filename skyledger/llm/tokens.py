"""Token ids of whole batches of texts."""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa

from skyledger.llm.words import SPACES, HashIndex, split_words

# Distinct words whose ids a worker process remembers, about 60 MB; then it starts anew.
REMEMBERED_WORDS = 1_000_000
# New words that are encoded as one text: each call of the tokenizer has a cost of its own.
JOINED_WORDS = 100


def read_tokenizer(path: str) -> str:
    """A tokenizer file's JSON text, read where the job is planned and sent to its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def word_cuts(added: list[str]) -> np.ndarray:
    """Pairs of bytes between which a word can be cut: an ASCII letter or digit and punctuation.

    An apostrophe stays with what follows it, as in "'s", and the strings ``added`` stay whole.
    """
    code = np.arange(128)
    name = np.isin(code, np.frombuffer((string.ascii_letters + string.digits).encode(), np.uint8))
    mark = np.isin(code, np.frombuffer(string.punctuation.encode(), np.uint8))
    cuts = np.zeros((256, 256), bool)
    cuts[:128, :128] = name[:, None] & mark | (mark & (code != ord("'")))[:, None] & name
    for text in added:
        for pair in zip(text.encode(), text.encode()[1:]):
            cuts[pair] = False
    return cuts


class Encoder:
    """Encodes texts with a tokenizer of the ``tokenizers`` library, without special tokens.

    With ``by_word`` the tokenizer must treat words between ASCII white space
    independently, drop the white space itself, and never join letters or digits
    with punctuation, except after an apostrophe. Then each distinct word or mark
    is encoded once, which saves nine tenths of the work on usual text.
    """

    def __init__(self, tokenizer: str, by_word: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.by_word = Tokenizer.from_str(tokenizer), by_word
        self.cuts = word_cuts([t.content for t in self.tokenizer.get_added_tokens_decoder().values()])
        self._forget()

    def _forget(self, room: int = 0) -> None:
        room = max(room, REMEMBERED_WORDS)
        self.index = HashIndex(room=room)
        self.first, self.size = np.zeros(room, np.int64), np.zeros(room, np.int64)
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        groups = [words[k: k + JOINED_WORDS] for k in range(0, len(words), JOINED_WORDS)]
        found = self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)
        sizes = []
        for group, e in zip(groups, found):
            begin = np.cumsum([0] + [len(w) + 1 for w in group])
            sizes.append(np.diff(np.searchsorted([a for a, _ in e.offsets], begin)))
        size = np.concatenate(sizes)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
        self.ids[self.used: self.used + len(ids)] = ids
        new = slice(self.index.size, self.index.size + len(keys))
        self.first[new], self.size[new] = self.used + np.cumsum(size) - size, size
        self.used += len(ids)
        self.index.add(keys)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin."""
        if not self.by_word:
            texts = [data[a:b].tobytes().decode() for a, b in zip(offsets, offsets[1:])]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            ids = np.fromiter((i for x in found for i in x), np.uint32)
            return ids, np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)])
        words = split_words(data, offsets, SPACES, lower=False, cuts=self.cuts)
        at = self.index.find(words.hash)
        if (at < 0).any():
            keys, where = np.unique(words.hash[at < 0], return_index=True)
            if self.index.size + len(keys) > REMEMBERED_WORDS:
                keys, where = np.unique(words.hash, return_index=True)
                self._forget(len(keys))
                at = np.full(len(words.hash), -1)
            spot = np.flatnonzero(at < 0)[where]
            self._learn(keys, [data[a:b].tobytes().decode()
                               for a, b in zip(words.start[spot], words.end[spot])])
            at = self.index.find(words.hash)
        size = self.size[at]
        begin = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(begin[-1]) + np.repeat(self.first[at] - begin[:-1], size)]
        return ids, begin[words.doc]


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str, by_word: bool) -> Encoder:
    """An encoder that the next tasks of a worker process find again, with all words it has learned."""
    return Encoder(tokenizer, by_word)


def with_end(ids: np.ndarray, at: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with the id ``end`` after each."""
    return np.insert(ids, at[1:], end), at + np.arange(len(at))


def lists_of_bytes(ids: np.ndarray, at: np.ndarray) -> pa.Array:
    """Each text's ids as little-endian unsigned 32-bit integers."""
    return pa.Array.from_buffers(pa.large_binary(), len(at) - 1,
                                 [None, pa.py_buffer(4 * at.astype(np.int64)),
                                  pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())
