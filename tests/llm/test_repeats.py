import random
import re

from pyspark.sql import functions as F

from skyledger.llm import repeats


def brute_force(texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen, rows = set(), {}
    for k, own in enumerate(words):
        here = {tuple(own[i:i + 13]): i for i in range(len(own) - 12)}
        gone = {j for i in range(len(own) - 12) if tuple(own[i:i + 13]) in seen for j in range(i, i + 13)}
        seen |= set(here)
        rows[k] = (len(own), len(gone), [w for j, w in enumerate(own) if j not in gone])
    return rows


def test_cuts_match_brute_force(spark, documents, monkeypatch):
    rng = random.Random(2)
    few, many = ["a", "B", "é"], [f"w{k}" for k in range(500)]
    passages = [rng.choices(many, k=n) for n in (12, 13, 14, 30, 80)] + [["a"] * 20]
    texts = [None, "", " \n ", "a", " ".join(["a"] * 13), " ".join(["a"] * 40)]
    for _ in range(60):
        parts = []
        for _ in range(rng.choice([1, 3])):
            passage = rng.choice(passages)
            parts += rng.choices(rng.choice([few, many]), k=rng.choice([0, 20, 60]))
            parts += passage[rng.randrange(8):]
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    texts += rng.sample(texts, 10)
    monkeypatch.setattr(repeats, "BLOCK_WORDS", 300)
    docs = documents(texts).selectExpr("*", "1 as id", "2 as n_words", "3 as runs", "4 as shard")
    rows = repeats.remove_repeats(docs).collect()
    got = {r.doc_id: (r.n_words, r.n_removed, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in rows}
    assert got == brute_force(texts)
    assert all(r.text == texts[r.doc_id] for r in rows if not r.n_removed)


def test_rows_without_id_and_empty_table(spark, documents):
    text = " ".join(f"w{k}" for k in range(20))
    docs = documents([text, text]).selectExpr("if(doc_id = 1, null, doc_id) as doc_id", "text")
    assert {(r.doc_id, r.n_removed) for r in repeats.remove_repeats(docs).collect()} == {(0, 0), (None, 0)}
    assert repeats.remove_repeats(documents([])).count() == 0


def test_a_passage_of_all_documents_is_spread_over_tasks(spark, documents, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_WORDS", 300)
    passage = " ".join(f"p{k}" for k in range(40))
    docs = documents([f"a{k} {passage} b{k}" for k in range(200)]).withColumn("_id", F.col("doc_id"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        spans = repeats.repeated_spans(docs).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(merging)
    assert {(r.id, r.first, r.last) for r in spans} == {(k, 1, 41) for k in range(1, 200)}
    assert len({r.task for r in spans}) > 1
