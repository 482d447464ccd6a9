"""Log probability of documents under a byte model and a word model.

The byte model predicts by partial matching (``ppm``), the word model is a count
of every training word. Both grow with the corpus and fit nowhere. So documents
are dealt into blocks of a bounded size; each block asks for the counts of its own
distinct words and the probabilities of its byte strings, and gets back just these.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import ppm
from skyledger.llm.words import SPACES, HashIndex, chunks, split_words, text_bytes
from skyledger.session import saved

ORDER = 4
BLOCK_BYTES = 8 << 20
_END = np.uint64(1)  # stands for the end of a text among the word hashes


def _pieces(texts: pa.Array):
    """Bytes and offsets of a piece of texts at a time."""
    data, offsets = text_bytes(texts)
    for a, b in chunks(offsets):
        yield data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of texts, each closed by its end, and each text's first."""
    words = split_words(data, offsets, SPACES)
    return np.insert(words.hash, words.doc[1:], _END), words.doc + np.arange(len(words.doc))


def _block_keys(split):
    """(key, block, n): every distinct key that ``split`` finds in a block, its count in the block's training texts."""
    def done(block: int, parts: list) -> pa.RecordBatch:
        keys, n = (np.concatenate(x) for x in zip(*parts))
        keys, at = np.unique(keys, return_inverse=True)
        n = np.bincount(at, n, len(keys)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), block)),
                                           pa.array(n)], names=["key", "block", "n"])

    def run(batches):
        held, parts = None, []
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for block in np.unique(blocks):
                if held is not None and block != held:
                    yield done(held, parts)
                    parts = []
                held = block
                rows = batch.filter(pa.array(blocks == block))
                train, first = rows.column("train").to_numpy(zero_copy_only=False), 0
                for piece in _pieces(rows.column("text")):
                    found, at = split(*piece)
                    mine = np.repeat(train[first: first + len(at) - 1], np.diff(at))
                    first += len(at) - 1
                    keys, n = np.unique(found[mine], return_counts=True)
                    other = np.unique(found[~mine])
                    parts += [(keys, n), (other, np.zeros(len(other), np.int64))]
        if parts:
            yield done(held, parts)
    return run


def score_documents(docs: DataFrame, train: F.Column, order: int = ORDER, id_column: str = "doc_id",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text with models of the texts for which ``train`` holds.

    Per document: its id; ``train``; ``n_tokens``, its words (A-Z folded) and its
    end; ``n_known``, those of them that occur in training; ``train_tokens``, all
    tokens of training; ``base_score``, the sum over tokens of
    log10((c + 0.5) / (N + 0.5 (V + 1))) with the token's count c, N tokens and V
    distinct ones in training; ``score``, the byte model's log10 probability of
    the text as its words and end. A null or empty text is an end alone. Repeated
    rows are scored each. Without training texts all bytes are equally likely.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(train, F.lit(False)).alias("train"))
    pairs = ppm.count_strings(texts.where("train").select(F.lit(0).alias("label"), "text"), 1).toArrow()
    size = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    blocks = size // block_bytes + 1
    dealt = (texts.withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks)))
             .repartition("block"))

    asked = lambda split: dealt.sortWithinPartitions("block").mapInArrow(
        _block_keys(split), "key long, block long, n long")
    counted = asked(_tokens).groupBy("key").agg(F.sum("n").alias("count"), F.collect_list("block").alias("blocks"))
    # The first block of a word's list also counts it for the size of the vocabulary.
    words = counted.select("key", F.col("count").cast("double").alias("value"),
                           F.posexplode("blocks").alias("place", "block"), F.lit(True).alias("word"))
    # Both uses read all columns of the same rows: then they share one shuffle.
    strings = (asked(lambda data, offsets: ppm.strings(data, offsets, order)).where("key is not null")
               .repartition("key"))
    counted = strings.groupBy(F.col("key").alias("string")).agg(F.sum("n").alias("n"), F.max("block").alias("block"))
    scores = ppm.string_scores(counted, pairs, order, blocks).withColumnRenamed("string", "key")
    strings = strings.join(scores, "key").select("key", F.col("score").alias("value"),
                                                 F.col("n").cast("int").alias("place"), "block",
                                                 F.lit(False).alias("word"))
    answers = words.unionByName(strings)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        key, value, place, word = (answers.column(c).to_numpy() for c in ("key", "value", "place", "word"))
        key = key.view(np.uint64)
        count, place, chance = value[word], place[word], value[~word]
        words, strings = HashIndex(key[word]), HashIndex(key[~word])
        rows = []
        text = texts.column("text").combine_chunks()
        text = text if isinstance(text, pa.Array) else pa.concat_arrays(text.chunks)
        for piece in _pieces(text):
            tokens, at = _tokens(*piece)
            c = count[words.find(tokens)]
            add = lambda x: np.add.reduceat(x, at[:-1])
            found, begin = ppm.strings(*piece, order)
            rows.append((np.diff(at), add((c > 0).astype(np.int64)), add(np.log10(c + 0.5)),
                         np.add.reduceat(chance[strings.find(found)], begin[:-1])))
        n, known, base, score = (np.concatenate(x) for x in zip(*rows)) if rows else [np.zeros(0)] * 4
        own = np.zeros(len(n), np.int64)
        own[:1] = ((place == 0) & (count > 0)).sum()
        return pa.table({"id": texts.column("id"), "train": texts.column("train"), "n_tokens": n,
                         "n_known": known, "base": base, "score": score, "vocabulary": own})

    schema = (f"id {docs.schema[id_column].dataType.simpleString()}, train boolean, n_tokens long, "
              "n_known long, base double, score double, vocabulary long")
    scored = saved(dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema))
    total = scored.agg(F.coalesce(F.sum(F.when(F.col("train"), F.col("n_tokens"))), F.lit(0)).alias("N"),
                       F.coalesce(F.sum("vocabulary"), F.lit(0)).alias("V")).first()
    return scored.select(F.col("id").alias(id_column), "train", "n_tokens", "n_known",
                         F.lit(total.N).cast("long").alias("train_tokens"),
                         (F.col("base") - F.col("n_tokens") * F.log10(F.lit(total.N + 0.5 * (total.V + 1))))
                         .alias("base_score"), "score")
