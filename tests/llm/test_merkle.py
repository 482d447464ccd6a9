import hashlib
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from skyledger.llm import jobs, merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root of some nodes, and the siblings and places on each one's way to it."""
    paths, spans = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for at in spans[k]:
                    paths[at].append((k - run[0], [nodes[x] for x in run if x != k]))
        spans = [[at for k in run for at in spans[k]] for run in runs]
        nodes = [sha("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def manifest(rows):
    """(leaf, subroot, root, path) of each row, by its id, worked out in one go."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r.lang is not None, (r.lang or "").encode(), r.doc_id)):
        groups.setdefault(row.lang, []).append((row.doc_id, leaf(row.doc_id, row.source, row.lang, row.n_chars, row.text)))
    subs = [tree([x for _, x in rows]) for rows in groups.values()]
    root, upper = tree([s for s, _ in subs])
    return {doc_id: (x, sub, root, path + above) for rows, (sub, paths), above in zip(groups.values(), subs, upper)
            for (doc_id, x), path in zip(rows, paths)}


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1, "fr": 8}, {f"l{k:02}": 1 + k % 3 for k in range(70)},
                                   {"en": 150, "de": 17, None: 64, "é": 65}])
def test_matches_a_tree_built_in_one_go(spark, tmp_path, monkeypatch, sizes):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", 1)
    monkeypatch.setattr(merkle, "BLOCK", 8)
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    texts = ["Some Text", "", None, "lower", "Ünï\ncode Ä"]
    rows = [(7 * k, texts[k % 5], lang, None if k % 4 else "s", k if k % 3 else None) for k, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    expected, found = manifest(docs.collect()), jobs.dataset_manifest(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == sorted(expected)
    text = {r[0]: r[1] for r in rows}
    for r in found:
        own, sub, root, path = expected[r.doc_id]
        assert (r.leaf, r.subroot, r.root) == (own, sub, root)
        assert r.proof_sha256 == sha("".join(x for _, run in path for x in run))
        changed = crc32(str(r.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in text[r.doc_id] or "")
        assert r.verified is (not changed) and (r.folded_root == r.root) is r.verified


def test_whole_blocks_repeated_rows_and_clashing_columns(spark):
    n = 1300
    rows = spark.range(n).select(F.lit("x").alias("row"), (F.col("id") % 650).alias("at"), F.lit(None).cast("string").alias("g"),
                                 F.lit(1).alias("merkle"), F.lit(2).alias("path"))
    rows = rows.withColumn("top", merkle.leaf_digest(F.col("at")))
    found = merkle.add_proofs(rows, "g", "at", "top").withColumn("again", merkle.root_from(F.col("top"), F.col("merkle.path")))
    assert found.columns == ["row", "at", "g", "path", "top", "merkle", "again"]
    expected, paths = tree([leaf(k // 2) for k in range(n)])
    found = found.orderBy("at").collect()
    assert len(found) == n and {(r.merkle.root, r.merkle.subroot, r.again) for r in found} == {(expected,) * 3}
    as_text = lambda path: str([(step[0], list(step[1])) for step in path])
    assert sorted(as_text(r.merkle.path) for r in found) == sorted(map(as_text, paths))
    assert merkle.add_proofs(rows.limit(0), "g", "at", "top").count() == 0
