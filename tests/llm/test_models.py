import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import language, perplexity, ppm
from skyledger.llm.words import text_bytes

TEXTS = [None, "", " \n", "a", "The cat sat.", "the  CAT sat on the mat", "ÉTÉ été", "the cat", "the cat"]


def walk(training, text, order):
    """Byte by byte with dictionaries: the probability of a text, one context at a time."""
    def symbols(t):
        t = "".join(c.lower() if c.isascii() else c for c in t or "")
        return [ppm.START] * order + list("".join(w + " " for w in re.findall(r"[^\x20\x09-\x0D]+", t)).encode()) + [ppm.END]
    after = {}
    for t in training:
        s = symbols(t)
        for i in range(order, len(s)):
            for k in range(order + 1):
                after.setdefault(tuple(s[i - k:i]), Counter())[s[i]] += 1
    total, s = 0.0, symbols(text)
    for i in range(order, len(s)):
        gone = set()
        for k in range(order, -1, -1):
            seen = {b: n for b, n in after.get(tuple(s[i - k:i]), {}).items() if b not in gone}
            if not seen:
                continue
            size = sum(seen.values()) + len(seen)
            if s[i] in seen:
                total += math.log10(seen[s[i]] / size)
                break
            total += math.log10(len(seen) / size)
            gone |= set(seen)
        else:
            total -= math.log10(ppm.SYMBOLS - len(gone))
    return total


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_a_walk_through_the_contexts(spark, order):
    train = spark.createDataFrame([(0, t) for t in TEXTS[3:]], "label int, text string")
    model = ppm.train(train, 1, order).prepare()
    new = TEXTS + ["zebra cat", "cat été @"]
    found = model.score(*text_bytes(pa.array(new)))[:, 0]
    assert np.allclose(found, [walk(TEXTS[3:], t, order) for t in new])


def test_a_model_stays_within_its_bound(spark):
    rng = random.Random(4)
    rows = [(0, "".join(rng.choices("abcdefgh ", k=500))) for _ in range(20)]
    model = ppm.train(spark.createDataFrame(rows, "label int, text string"), 1, 4, most=1000)
    assert model.order < 4 and len(model.counted[0][0]) <= 1000


def test_word_scores_match_brute_force(spark, documents):
    docs = documents(TEXTS * 3).selectExpr("*", "1 as word", "2 as block")
    got = {r.doc_id: r for r in perplexity.score_documents(docs, F.col("doc_id") % 4 != 1, block_bytes=60).collect()}
    fold = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    texts = [fold(t) for t in TEXTS * 3]
    seen = Counter(w for k, t in enumerate(texts) if k % 4 != 1 for w in t)
    N, V = sum(seen.values()), len(seen)
    assert len(got) == len(texts)
    for k, t in enumerate(texts):
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(t), sum(seen[w] > 0 for w in t), N)
        assert math.isclose(got[k].base_score, sum(math.log10((seen[w] + .5) / (N + .5 * (V + 1))) for w in t))
    assert perplexity.score_documents(documents([]), F.lit(True)).count() == 0


def test_byte_scores_keep_their_contexts_in_a_varied_corpus(spark, documents, monkeypatch):
    monkeypatch.setattr(ppm.train, "__defaults__", (50,))
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choices("abcdé ", k=80)) for _ in range(20)]
    rows = perplexity.score_documents(documents(texts), F.col("doc_id") % 4 != 1, block_bytes=300).collect()
    train = [t for k, t in enumerate(texts) if k % 4 != 1]
    assert np.allclose([r.score for r in sorted(rows)], [walk(train, t, perplexity.ORDER) for t in texts])


def test_languages(spark, documents):
    spoken = {"en": "the of and to in that is was for with", "de": "der die und von das mit sich auf nicht",
              "fr": "le la les des que dans pour une sur"}
    rng = random.Random(6)
    rows = [(k, " ".join(rng.choices(text.split(), k=12)), lang)
            for k, (lang, text) in enumerate([*spoken.items()] * 20)]
    rows += [(900, None, "en"), (901, "", "de"), (902, "123 !", "fr"), (903, "und das", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as score")
    model = language.LanguageModel(docs.where("doc_id % 2 = 0"))
    found = {r.doc_id: r for r in model.predict(docs).collect()}
    assert all(found[k].lang_pred == lang and found[k].score > 0.5 for k, _, lang in rows[:60])
    assert {found[k].lang_pred for k in (900, 901, 902)} == {"und"} and found[903].lang_pred == "de"
    assert language.LanguageModel(docs.where("false")).predict(docs).where("lang_pred = 'und'").count() == len(rows)


def test_languages_keep_their_contexts_with_much_text(spark):
    letters = "abcdefghijklmnopqrstuvwxyz0123456789!#$%&()*+,-./:;<=>?@[]^_{|}~"
    rng = random.Random(7)
    rows = [("".join(rng.choices(letters, k=100_000)), "en") for _ in range(28)]
    model = language.LanguageModel(spark.createDataFrame(rows, "text string, lang string")).model
    assert model.order == language.ORDER and len(model.counted[0][0]) > 2_000_000
