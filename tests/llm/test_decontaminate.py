import hashlib
import random
import re
import string

from skyledger.llm import decontaminate

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force(texts, items):
    rows = {}
    for doc_id, text in enumerate(texts):
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            wanted = words_of(item)
            n = min(13, len(wanted))
            for i in range(len(wanted) - n + 1 if n else 0):
                for j in range(len(words) - n + 1):
                    if words[j:j + n] == wanted[i:i + n]:
                        hit |= set(range(j, j + n))
                        found.add(item_id)
        rows[doc_id] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    return rows


def test_matches_brute_force_whatever_the_block_size(spark, documents):
    rng = random.Random(1)
    vocabulary = ["the", "Ça", "x9", "owl", "Réd", "of", "in"]
    items = [(k, " ".join(rng.choices(vocabulary, k=n)))
             for k, n in enumerate([3, 13, 20, 14, 40, 13, 1])] + [(7, None), (8, "..."), (9, "short item")]
    items.append((10, items[2][1]))
    texts = [None, "", " ,.; ", "Short, ITEM!", "short", items[2][1].upper().replace(" ", ", ")]
    for _ in range(40):
        filler = [" ".join(rng.choices(vocabulary, k=rng.choice([5, 300]))) for _ in range(2)]
        texts.append((f" {rng.choice(items[:6])[1]} ").join(filler))
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(texts).selectExpr("*", "'old' as items", "1 as n_hit")
    for block in (10**6, 20):
        found = decontaminate.find_contamination(docs, bench, block_ngrams=block).collect()
        got = {r.doc_id: (r.n_words, r.n_hit, r.items, r.contaminated) for r in found}
        assert got == brute_force(texts, items)
    clean = decontaminate.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {k for k, v in got.items() if not v[3]}


def test_empty_tables(spark, documents):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_contamination(documents([]), bench).count() == 0
    row = decontaminate.find_contamination(documents(["a b"]), bench).first()
    assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (2, 0, [], False)


def test_items_without_an_id(spark, documents):
    bench = spark.createDataFrame([(None, "owl of"), (3, "owl of"), (None, "the owl"), (1, "red")], "item_id long, text string")
    row = decontaminate.find_contamination(documents(["the owl of red"]), bench).first()
    assert (row.n_hit, row["items"], row.contaminated) == (4, [1, 3, None], True)
