import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skyledger.llm import packing, tokenfile, tokens
from skyledger.llm.words import text_bytes

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " \n", "The cat's  sat.", "ÉTÉ é été\t日本語 x", "it's 2024! <|endoftext|> <|ENDOFTEXT|> a<|endoftext|>b",
         "word " * 3000, "the cat's sat."]


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.read_tokenizer(os.path.join(FOLDER, "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["alpha", "Beta,", "gamma", "réelle", "x" * 30, "9.5"]
    return TEXTS + [" ".join(rng.choices(words, k=rng.choice([3, 200, 900]))) for _ in range(150)]


def expected(tokenizer, texts, end):
    whole = Tokenizer.from_str(tokenizer)
    return [whole.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def test_words_and_marks_are_learned_once(tokenizer):
    encoder = tokens.Encoder(tokenizer, by_word=True)
    names, marks = ["cat", "don", "x9", "été", "e\u0301a"], [".", ",", "!?", ")", "'s", "'Tis", "<|endoftext|>", "-'"]
    texts = [f"{a}{m}{b} {m}{a}" for a in names for m in marks for b in names]
    data, offsets = text_bytes(pa.array(texts))
    ids, at = encoder.encode(data, offsets)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [x[:-1] for x in expected(tokenizer, texts, 0)]
    plain = tokens.Encoder(tokenizer, by_word=True)
    plain.encode(*text_bytes(pa.array([f"({a}{m}" for a in names[:3] for m in marks[:4]])))
    assert plain.index.size == 1 + 3 + 4


def test_more_distinct_words_than_are_remembered(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 500)
    encoder = tokens.Encoder(tokenizer, by_word=True)
    for size in (300, 2500, 400):
        text = " ".join(f"w{k * size}" for k in range(size))
        ids, _ = encoder.encode(*text_bytes(pa.array([text])))
        assert ids.tolist() == expected(tokenizer, [text], 0)[0][:-1]


def test_segments_round_trip():
    rng = np.random.default_rng(9)
    for ids in (np.zeros(0), np.full(300, 7), rng.integers(0, 50_000, 1000),
                np.r_[rng.integers(0, 60, 700), 2**32 - 1, 0, 5]):
        ids = ids.astype(np.uint32)
        cut = np.sort(rng.integers(0, len(ids) + 1, 4))
        lengths = np.diff(np.r_[0, cut, len(ids)])
        data = tokenfile.encode_segment(ids, lengths)
        assert (tokenfile.read_ids(data) == ids).all()
        assert (np.diff(tokenfile.document_starts(data)) == lengths).all()
        assert (tokenfile.read_ids(data, 250, 520) == ids[250:520]).all()


@pytest.mark.parametrize("by_word", [True, False])
def test_files_hold_all_ids_in_order(spark, documents, tokenizer, texts, scratch, by_word, monkeypatch):
    monkeypatch.setattr(tokenfile, "SEGMENT_IDS", 5000)
    docs = documents(texts).orderBy("lang", "n_chars").selectExpr("*", "1 as id", "2 as shard")
    tokenfile.write_tokens(docs, f"{scratch}/t", tokenizer, end=1, by_word=by_word)
    found = sorted(tokenfile.read_tokens(spark, f"{scratch}/t").collect())
    start = 0
    for row, ids in zip(found, expected(tokenizer, texts, 1), strict=True):
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_fill_finds_the_best_sum():
    rng = random.Random(10)
    for _ in range(200):
        lengths, space = rng.choices(range(1, 40), k=rng.randrange(9)), rng.randrange(80)
        sums = {0}
        for length in lengths:
            sums |= {s + length for s in sums if s + length <= space}
        chosen = packing.fill(lengths, space)
        assert len(set(chosen)) == len(chosen) and sum(lengths[k] for k in chosen) == max(sums)


def test_packing_places_every_id_once(documents, tokenizer, texts, monkeypatch):
    monkeypatch.setattr(packing, "HELD_IDS", 20_000)
    docs = documents(texts).selectExpr("*", "1 as id", "2 as start").repartition(3)
    rows = packing.pack_documents(docs, tokenizer, end=2, by_word=True).collect()
    sequences = {}
    for doc_id, ids in enumerate(expected(tokenizer, texts, 2)):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert b"".join(r.ids for r in own) == np.array(ids, "<u4").tobytes()
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert {r.doc_tokens for r in own} == {len(ids)}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        size = sum(n for _, n in pieces)
        assert size <= packing.CAPACITY and size & size - 1 == 0
    assert packing.pack_documents(documents([]), tokenizer, end=2).count() == 0
