"""Toxicity of texts by a string-kernel support vector machine.

The kernel counts the three-byte subsequences that two words share, less for
every byte between them, so an insult with inserted characters stays similar to
the plain one. Landmarks are words that mark toxic texts in a labelled sample
(the Nystroem method: a text is described by its similarity to them alone). A
linear support vector machine weighs these, and a logistic curve turns its
margin into a probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import map_texts
from skyledger.llm.words import SPACES, HashIndex, Words, split_words
from skyledger.session import saved

SAMPLE_ROWS = 10_000  # labelled texts that a model learns from, at most
LANDMARKS = 64
# Least log-likelihood ratio of a landmark: chance explains a smaller one too often.
EVIDENCE = 20
COST = 0.01  # of an error against a small margin
DECAY = 0.8  # of a subsequence's weight for each byte between its own
SPAN = 5  # bytes from a subsequence's first to its last, at most
NEAR, SAME = 0.6, 0.75  # similarities to a landmark from which a word counts, and counts in full
_GAPS = [(i, j) for j in range(2, SPAN) for i in range(1, j)]
_CHUNK = 1 << 19


def subsequences(words: Words, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, three bytes as a number, weight) of all subsequences of all words.

    ``wanted`` has a flag for each value of ``_slot`` and drops those not set.
    """
    data = words.data.astype(np.uint64)
    size = words.end - words.start
    at = np.arange(size.sum()) + np.repeat(words.start - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
    word, left = np.repeat(np.arange(len(size)), size), np.repeat(words.end, size) - at
    found = []
    for i, j in _GAPS:
        ok = left > j
        a = at[ok]
        code = data[a] << np.uint64(16) | data[a + i] << np.uint64(8) | data[a + j]
        own = word[ok]
        if wanted is not None:
            good = np.flatnonzero(wanted[_slot(code)])
            own, code = own[good], code[good]
        found.append((own, code, np.full(len(own), DECAY ** (j - 2))))
    return tuple(np.concatenate(x) for x in zip(*found))


def _slot(code: np.ndarray) -> np.ndarray:
    return (code * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)) >> np.uint64(14)


def _words_of(texts: list[str]) -> Words:
    data = np.frombuffer(" ".join(texts).encode(), np.uint8)
    return split_words(data, np.array([0, len(data)]), SPACES)


class Landmarks:
    """Subsequence weights of landmark words, so that a lookup gives the similarity to all of them."""

    def __init__(self, words: list[str]):
        self.words = words
        owner, code, weight = subsequences(_words_of(words))
        pairs, at = np.unique(code * np.uint64(len(words)) + owner.astype(np.uint64), return_inverse=True)
        weight = np.bincount(at, weight, len(pairs))
        code, owner = pairs // np.uint64(len(words)), (pairs % np.uint64(len(words))).astype(np.int64)
        norm = np.bincount(owner, weight**2, len(words))
        keys, first = np.unique(code, return_index=True)
        self.index, self.first = HashIndex(keys), np.append(first, len(code))
        self.owner, self.weight = owner, weight / norm[owner]
        self.wanted = np.zeros(1 << 18, bool)
        self.wanted[_slot(keys)] = True

    def near(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word, landmark, similarity) of pairs at least NEAR; 1 is as near as the landmark itself."""
        word, code, weight = subsequences(words, self.wanted)
        at = self.index.find(code)
        word, weight, at = word[at >= 0], weight[at >= 0], at[at >= 0]
        many = np.diff(self.first)[at]
        entry = np.arange(many.sum()) + np.repeat(self.first[at] - np.cumsum(many) + many, many)
        pairs, back = np.unique(np.repeat(word, many) * len(self.words) + self.owner[entry], return_inverse=True)
        sums = np.bincount(back, np.repeat(weight, many) * self.weight[entry], len(pairs))
        good = sums >= NEAR
        return pairs[good] // len(self.words), pairs[good] % len(self.words), np.minimum(sums[good], 1)

    def describe(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text (rows) and landmark, the weight of near words among all its words."""
        words = split_words(data, offsets, SPACES)
        _, place, back = np.unique(words.hash, return_index=True, return_inverse=True)
        distinct = Words(words.data, words.start[place], words.end[place], words.hash[place], words.doc)
        word, landmark, near = self.near(distinct)
        table = np.zeros((len(place), len(self.words)), np.float32)
        table[word, landmark] = np.minimum((near - NEAR) / (SAME - NEAR), 1)
        hot = np.flatnonzero(table.any(1)[back])
        doc = np.searchsorted(words.doc, hot, "right") - 1
        sums = np.zeros((len(offsets) - 1, len(self.words)))
        np.add.at(sums, doc, table[back[hot]])
        return sums / (words.counts[:, None] + 20)


def _candidates(sample: DataFrame) -> list[str]:
    """Words and beginnings of words that mark positive texts, the strongest first."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w) >= 4)
    forms = F.concat(words, *[F.transform(F.filter(words, lambda w: F.length(w) > n), lambda w: F.left(w, F.lit(n)))
                              for n in (5, 7)])
    total = sample.agg(F.sum("label").alias("p"), F.count(F.lit(1)).alias("n")).first()
    if not total.n or not 0 < total.p < total.n:
        return []
    counts = (sample.select("label", F.explode(F.array_distinct(forms)).alias("form"))
              .groupBy("form").agg(F.sum("label").alias("a"), F.count(F.lit(1)).alias("n")))
    share, rest = F.lit(total.p / total.n), F.col("n") - F.col("a")
    part = lambda x, p: F.when(x > 0, x * F.log(x / (F.col("n") * p))).otherwise(0.0)
    ratio = 2 * (part(F.col("a"), share) + part(rest, 1 - share))
    found = (counts.where(F.col("a") > F.col("n") * share).withColumn("ratio", ratio)
             .where(F.col("ratio") >= EVIDENCE).orderBy(F.desc("ratio"), "form").limit(10 * LANDMARKS))
    return [r.form for r in found.collect()]


def _support_vectors(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights (the last is the bias) of least squared hinge loss, by Newton's method."""
    x, sign = np.c_[x, np.ones(len(x))], 2 * y - 1
    weights = np.r_[np.zeros(x.shape[1] - 1), -1.0]
    ridge = np.eye(len(weights)) / COST
    ridge[-1, -1] = 1e-6
    for _ in range(100):
        slack = 1 - sign * (x @ weights)
        wrong = slack > 0
        slope = ridge @ weights - 2 * x[wrong].T @ (sign * slack)[wrong]
        step = np.linalg.solve(ridge + 2 * x[wrong].T @ x[wrong], slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


class ToxicityModel:
    """A classifier learned from ``labelled``, with columns ``text`` and ``label`` (0 or 1).

    Pass a bounded sample: its descriptions meet on the driver. Without texts of
    both labels, or without words that tell them apart, every score is the share
    of label 1 (0 without any text).
    """

    def __init__(self, labelled: DataFrame):
        sample = saved(labelled.where("text is not null and label is not null")
                       .select("text", F.col("label").cast("int").alias("label")))
        self.share = sample.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        chosen: list[str] = []
        for form in _candidates(sample):
            if len(chosen) < LANDMARKS and not (chosen and (Landmarks(chosen).near(_words_of([form]))[2] > 0.95).any()):
                chosen.append(form)
        self.landmarks = Landmarks(chosen) if chosen else None
        if chosen:
            table = self._described(sample, ["label"]).toArrow()
            x = np.array(table.column("near").to_pylist())
            y = table.column("label").to_numpy()
            scale = x.std(0) + 1e-6
            weights = _support_vectors(x / scale, y)
            weights[:-1] /= scale
            margin = (x @ weights[:-1] + weights[-1]) * (2 * y - 1)
            slopes = np.geomspace(0.5, 20, 60)
            self.weights = weights * slopes[np.argmin([np.logaddexp(0, -s * margin).sum() for s in slopes])]

    def _described(self, docs: DataFrame, keep: list[str]) -> DataFrame:
        landmarks = self.landmarks
        return map_texts(docs, lambda: lambda data, offsets, rows: [landmarks.describe(data, offsets).tolist()],
                         "near array<double>", keep=keep, chunk=_CHUNK)

    def score(self, docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """``docs`` with ``toxicity``, the probability of label 1. A null or empty text has no words
        and gets what a text without any marked word gets. ``keep`` names the columns to return."""
        names = [c for c in (docs.columns if keep is None else keep) if c != "toxicity"]
        if self.landmarks is None:
            return docs.select(*(f"`{c}`" for c in names), F.lit(float(self.share)).alias("toxicity"))

        landmarks, weights = self.landmarks, self.weights

        def setup():
            def work(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list:
                margin = landmarks.describe(data, offsets) @ weights[:-1] + weights[-1]
                return [1 / (1 + np.exp(-np.clip(margin, -500, 500)))]
            return work
        return map_texts(docs, setup, "toxicity double", keep=names, chunk=_CHUNK)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, id_column: str = "doc_id",
                    rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, the same at every run."""
    known = labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
    chosen = (known.select(id_column, F.col(label).alias("_label")).orderBy(F.xxhash64(id_column), id_column)
              .limit(rows))
    return (docs.select(id_column, "text").join(F.broadcast(chosen), id_column)
            .select("text", F.col("_label").alias("label")))
