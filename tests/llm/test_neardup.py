import random
import re
import string

import numpy as np

from skyledger.llm import neardup

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return set()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}


def brute_force(texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            y = sets[j]
            if x and y and 100 * len(x & y) >= 75 * len(x | y) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {k: (len(s), g, g == k) for k, (s, g) in enumerate(zip(sets, group))}


def corpus(rng):
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", " \n", "One", "one", "one two three", "ONE two\tthree", "one three two"]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([6, 60, 300]))
        texts += [" ".join(base)] * rng.choice([1, 3])
        for _ in range(rng.choice([0, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([1, 2, 5, 9])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    # A chain: each text links only with its neighbours.
    chain = rng.choices(words, k=400)
    texts += [" ".join(chain[k: k + 200]) for k in range(0, 200, 25)]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark, documents):
    texts = corpus(random.Random(3))
    docs = documents(texts).selectExpr("*", "1 as id", "2 as component_id")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in neardup.near_duplicates(docs).collect()}
    assert got == brute_force(texts)


def test_crowded_buckets_lose_no_link(spark, documents, monkeypatch):
    monkeypatch.setattr(neardup, "CROWD", 0)
    monkeypatch.setattr(neardup, "HUBS", (1,))
    texts = corpus(random.Random(4))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in neardup.near_duplicates(documents(texts)).collect()}
    assert got == brute_force(texts)


def test_pages_of_one_template_are_not_paired(spark):
    def pages(own):
        # 200 shingles a page, some of them its own.
        return spark.createDataFrame([(k, [*range(200 - own), *range(1000 * k + 1000, 1000 * k + 1000 + own)])
                                      for k in range(60)], "id long, shingles array<long>")
    assert neardup._sharing_rare_shingles(pages(38)).count() == 0  # similarity 0.68
    assert neardup._sharing_rare_shingles(pages(28)).count() == 60 * 59 // 2  # 0.754


def test_estimate_is_near_the_true_similarity():
    rng = np.random.default_rng(5)
    for share in (0.3, 0.75, 0.95):
        both = int(2000 * share)
        codes = rng.integers(0, 2**64, 2000, dtype=np.uint64)
        x, y = codes[: both + (2000 - both) // 2], np.r_[codes[:both], codes[both + (2000 - both) // 2:]]
        sketches = neardup.registers(np.r_[x, y], np.array([0, len(x), len(x) + len(y)]))
        found = neardup.estimate(sketches[:1], sketches[1:], np.array([len(x)]), np.array([len(y)]))
        assert abs(found[0] - share) < 0.12


def test_empty_table(spark, documents):
    assert neardup.near_duplicates(documents([])).count() == 0
