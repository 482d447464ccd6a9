"""Removal of passages that an earlier document already has.

A passage repeats if 13 consecutive words of it occur in a document with a
smaller id. The steps:

1. Each 13-word window is filed under the smallest hash of its five-word
   phrases. Equal windows have the same such phrase, and one phrase serves about
   five windows in a row, so only a fifth of all positions is shuffled. Phrases
   of a single document are done with.
2. Stretches of text whose phrase recurs are dealt by document into blocks of a
   bounded size, copies of one text into the same few blocks. Each block asks once
   for every distinct window that it has, and
   is told the smallest document with that window if one of its own is larger. A
   passage that many documents share thus costs a row for each block, not a task
   for all of its copies.
3. A block compiles these windows into Aho-Corasick automata of a bounded size over
   word codes and streams its stretches through them, which locates every
   occurrence.
4. The words found are cut out of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import map_texts
from skyledger.llm.words import SPACES, Words, covered, mix, split_words, windows
from skyledger.operators.joins import join_checked
from skyledger.session import saved

WINDOW = 13
PHRASE = 5
# Words of text in a block, about, if no single document has more; windows in an automaton.
BLOCK_WORDS = 250_000

_RUNS = "runs array<struct<phrase: long, start: int, n: int, shared: boolean, copy: int>>"


def phrase_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one smallest phrase: its hash, first window, number of windows, document."""
    _, first = windows(words, WINDOW)
    if not len(first):
        return np.zeros(0, np.uint64), first, first, first
    total = np.full(len(words.hash), 2**64 - 1, np.uint64)
    codes, at = windows(words, PHRASE)
    total[at] = codes
    least, span, want = total, 1, WINDOW - PHRASE + 1
    while span < want:
        step = min(span, want - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    phrase = least[first]
    doc = np.searchsorted(words.doc, first, "right") - 1
    fresh = np.concatenate([[True], (phrase[1:] != phrase[:-1]) | (doc[1:] != doc[:-1])])
    begin = np.flatnonzero(fresh)
    return phrase[begin], first[begin], np.diff(np.append(begin, len(first))), doc[begin]


def _copies(phrase: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run, whether another document of the piece has its phrase, and how many runs before it do."""
    order = np.argsort(phrase, kind="stable")
    phrase, doc = phrase[order], doc[order]
    first = np.flatnonzero(np.r_[True, phrase[1:] != phrase[:-1]][:len(phrase)])
    size = np.diff(np.r_[first, len(phrase)])
    shared, copy = np.zeros(len(phrase), bool), np.zeros(len(phrase), np.int32)
    shared[order] = np.repeat(doc[first] != doc[first + size - 1], size)
    copy[order] = np.arange(len(phrase)) - np.repeat(first, size)
    return shared, np.where(shared, copy, 0).astype(np.int32)


def _runs(texts: DataFrame) -> DataFrame:
    """Runs of each document whose phrase another document has too.

    A piece of the texts knows the phrases that several of its documents share. Only the first
    run of these has to meet the runs of other pieces; the rest are dealt apart from it, so that
    a phrase of very many documents doesn't fill one task.
    """
    def setup():
        def work(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list:
            words = split_words(data, offsets, SPACES, lower=False)
            phrase, start, n, doc = phrase_runs(words)
            fields = [pa.array(phrase.view(np.int64)), pa.array((start - words.doc[doc]).astype(np.int32)),
                      pa.array(n.astype(np.int32)), *map(pa.array, _copies(phrase, doc))]
            runs = pa.StructArray.from_arrays(fields, ["phrase", "start", "n", "shared", "copy"])
            at = np.searchsorted(doc, np.arange(len(offsets)))
            return [pa.ListArray.from_arrays(pa.array(at, pa.int32()), runs)]
        return work
    runs = map_texts(texts, setup, _RUNS, keep=["id"]).select("id", F.inline("runs"))
    alike = Window.partitionBy("phrase", "copy")
    return (runs.withColumn("least", F.min("id").over(alike)).withColumn("last", F.max("id").over(alike))
            .where("shared or least < last").select("id", "phrase", "start", "n"))


def _dealt(runs: DataFrame, blocks: int, most: int) -> DataFrame:
    """(_id, _runs, block): the runs of each document and the block that it goes to.

    Documents with the same smallest phrase, as copies have, share a block. If they have more than
    ``most`` windows together, they share as many blocks as that takes.
    """
    lists = saved(runs.groupBy(F.col("id").alias("_id")).agg(
        F.collect_list(F.struct("start", "n")).alias("_runs"), F.min("phrase").alias("theme"), F.sum("n").alias("n")))
    large = saved(lists.groupBy("theme").agg((F.floor(F.sum("n") / most) + 1).alias("parts")).where("parts > 1"))
    part = F.pmod(F.xxhash64("_id"), F.coalesce("parts", F.lit(1)))
    return (join_checked(lists, large, "theme", "left")
            .select("_id", "_runs", F.pmod(F.xxhash64("theme", part), F.lit(blocks)).alias("block")))


def _stretches(marked: DataFrame) -> DataFrame:
    """Word codes of each document's recurring runs, joined where they touch."""
    def setup():
        def work(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list:
            words = split_words(data, offsets, SPACES, lower=False)
            codes = (words.hash >> np.uint64(33)).astype(np.int32)
            made = []
            for k, runs in enumerate(rows.column("_runs")):
                own = codes[words.doc[k]: words.doc[k + 1]]
                start, n = (runs.values.field(c).to_numpy() for c in ("start", "n"))
                order = np.argsort(start)
                start, end = start[order], (start + n)[order]
                cut = np.flatnonzero(start[1:] != end[:-1]) + 1
                made.append([{"start": a, "codes": own[a: b + WINDOW - 1]}
                             for a, b in zip(start[np.r_[0, cut]].tolist(), end[np.r_[cut - 1, -1]].tolist())])
            return [made]
        return work
    # All columns are read, as where the words are cut: then both uses share one shuffle of the texts.
    found = map_texts(marked, setup, "_parts array<struct<start: int, codes: array<int>>>",
                      keep=["_id", "block"], needs=tuple(marked.columns))
    return found.select(F.col("_id").alias("id"), "block", F.inline("_parts"))


def _flat(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word codes of all stretches in a row, and where each stretch begins and the last one ends."""
    return codes.flatten().to_numpy(), np.concatenate([[0], np.cumsum(codes.value_lengths().to_numpy())])


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, window, first, last, at): distinct windows of a block, the smallest and largest document
    with each, and the word of the largest where it starts."""
    for batch in batches:
        codes, begin = _flat(batch.column("codes"))
        hashes = mix(codes.astype(np.uint64) + np.uint64(1))
        key, first = windows(Words(codes, begin, begin, hashes, begin), WINDOW)
        part = np.searchsorted(begin, first, "right") - 1
        block, doc, start = (batch.column(c).to_numpy()[part] for c in ("block", "id", "start"))
        order = np.lexsort([doc, key, block])
        key, block, doc = key[order], block[order], doc[order]
        fresh = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (block[1:] != block[:-1])][:len(key)])
        last = np.r_[fresh[1:], len(key)][:len(fresh)] - 1
        at = (start + first - begin[part])[order[last]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(block[fresh]), pa.array(key[fresh].view(np.int64)), pa.array(doc[fresh]),
             pa.array(doc[last]), pa.array(at.astype(np.int32))], names=["block", "window", "first", "last", "at"])


def _locate(parts: pa.Table, answers: pa.Table, most: int) -> pa.Table:
    """(id, first, last): spans of a block's words that a smaller document has too.

    ``answers`` names windows by a document of the block and the word ``at`` which they start.
    """
    none = pa.table({"id": np.zeros(0, np.int64), "first": np.zeros(0, np.int32), "last": np.zeros(0, np.int32)})
    if not len(answers) or not len(parts):
        return none
    parts = parts.sort_by([("id", "ascending"), ("start", "ascending")]).combine_chunks()
    doc, start = (parts.column(c).to_numpy() for c in ("id", "start"))
    codes, begin = _flat(pa.concat_arrays(parts.column("codes").chunks))
    owner, at, least = (answers.column(c).to_numpy() for c in ("last", "at", "least"))
    ids, rank = np.unique(doc, return_inverse=True)
    part = np.searchsorted(rank << 32 | start, np.searchsorted(ids, owner) << 32 | at, "right") - 1
    place = (begin[part] + at - start[part]).tolist()
    spoken, least, hits = codes.tolist(), least.tolist(), []
    for a in range(0, len(place), most):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for i, smallest in zip(place[a: a + most], least[a: a + most]):
            automaton.add_word(tuple(spoken[i: i + WINDOW]), smallest)
        automaton.make_automaton()
        for d, i, j in zip(doc.tolist(), begin[:-1].tolist(), begin[1:].tolist()):
            hits += [i + end for end, smallest in automaton.iter(tuple(spoken[i:j])) if smallest < d]
    hit = covered(np.array(hits, int) - WINDOW + 1, WINDOW, len(codes))
    # Spans end with their stretch.
    inner = np.ones(len(codes) + 1, bool)
    inner[begin] = False
    before, after = np.r_[False, hit], np.r_[hit, False]
    first, last = np.flatnonzero(after & ~(before & inner)), np.flatnonzero(before & ~(after & inner))
    own = np.searchsorted(begin, first, "right") - 1
    move = start[own] - begin[own]
    return pa.table({"id": doc[own], "first": (first + move).astype(np.int32),
                     "last": (last + move).astype(np.int32)})


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(id, first, last): word ranges of documents that an earlier document also has.

    ``texts`` has the columns ``_id``, a distinct long that isn't null, and ``text``.
    """
    most = BLOCK_WORDS
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    lists = _dealt(_runs(texts.select(F.col("_id").alias("id"), "text")), size // (6 * most) + 1, most)
    parts = _stretches(texts.join(lists, "_id")).repartition("block")
    asked = parts.sortWithinPartitions("block").mapInArrow(
        _asked, "block long, window long, first long, last long, at int")
    least = F.min("first").over(Window.partitionBy("window"))
    answers = asked.withColumn("least", least).where("least < last").select("block", "last", "at", "least")
    return (parts.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(lambda a, b: _locate(a, b, most), "id long, first int, last int"))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with repeated words cut out of ``text``; new columns ``n_words`` and ``n_removed``.

    A word is cut if a window of 13 words around it also starts in a document
    with a smaller id. All else of the text stays as it is, so a document without
    repeats is unchanged. Windows are judged on the texts as given. Texts under
    13 words, empty and null ones repeat nothing (a null stays null), and a row
    without an id takes no part. Ids are otherwise distinct longs.
    """
    ids = docs.withColumn("_id", F.col(f"`{id_column}`").cast("long"))
    known = ids.where(F.col("_id").isNotNull())
    spans = repeated_spans(known)
    spans = spans.groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("first", "last")).alias("_cut"))
    nothing = F.lit(None).cast(spans.schema["_cut"].dataType)
    marked = known.join(spans, "_id", "left").unionByName(
        ids.where(F.col("_id").isNull()).withColumn("_cut", nothing))

    def setup():
        def work(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list:
            words = split_words(data, offsets, SPACES, lower=False)
            texts, removed = rows.column("text").to_pylist(), np.zeros(len(rows), np.int64)
            cuts = rows.column("_cut")
            for k in np.flatnonzero(cuts.is_valid().to_numpy(zero_copy_only=False)):
                a, b = words.doc[k: k + 2]
                hit = np.zeros(b - a + 1, np.int32)
                cut = cuts[k].values
                np.add.at(hit, cut.field("first").to_numpy(), 1)
                np.add.at(hit, cut.field("last").to_numpy(), -1)
                hit = np.cumsum(hit[:-1]) > 0
                removed[k] = hit.sum()
                stay = np.ones(offsets[k + 1] - offsets[k], bool)
                for i, j in zip(words.start[a:b][hit] - offsets[k], words.end[a:b][hit] - offsets[k]):
                    stay[i:j] = False
                texts[k] = data[offsets[k]: offsets[k + 1]][stay].tobytes().decode()
            return [texts, words.counts, removed]
        return work
    names = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    made = map_texts(marked, setup, "text string, n_words long, n_removed long", keep=names,
                     needs=("_cut",))
    order = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return made.select(*(f"`{c}`" for c in order), "n_words", "n_removed")
