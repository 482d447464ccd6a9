import hashlib
import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyledger.llm import alignment, jobs

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "The cat's  sat.\n", "ÉTÉ é été\t日本語 x \U0001f600", "a<|endoftext|>b</s> <unk> <s>", "a ▁ b", "word " * 2500,
         " " * 60_000 + "x", "unbelievably internationalization 12345 67,8", "The cat's  sat.\n"]


def test_irregular_groups_match_a_merge_of_both_lists():
    rng = random.Random(3)
    for _ in range(300):
        size = rng.randrange(1, 120)
        a, b = (sorted({size, *rng.sample(range(1, size + 1), rng.randrange(size))}) for _ in range(2))
        if rng.random() < 0.5:  # mostly equal, as on real text
            b = sorted({*a} ^ {*rng.sample(range(1, size), min(size - 1, 3))})
        found, i, j = [], 0, 0
        for end in sorted({*a} & {*b}):
            group = (i, a.index(end) + 1, j, b.index(end) + 1)
            i, j = group[1], group[3]
            found += [group] if group[1] - group[0] + group[3] - group[2] > 2 else []
        assert alignment.irregular_groups(a, b) == found


def expected(texts):
    """Each text's (groups, links) by comparing all ends and all byte ranges."""
    byte_level = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
    for text in texts:
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False)
        b = pieces.encode(text or "")
        of_a = [bytes(byte[c] for c in t) for t in a.tokens]
        of_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(k) else p.replace("▁", " ").encode()
                for k, p in zip(b, pieces.id_to_piece(b))]
        if not text or not b"".join(of_a) == b"".join(of_b) == (" " + text).encode():
            yield [], [], 0, 0
            continue
        ends_a, ends_b = (np.cumsum([len(t) for t in x]).tolist() for x in (of_a, of_b))
        groups, links, i, j = [], [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            p, q = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append(",".join(map(str, a.ids[i:p])) + "|" + ",".join(map(str, b[j:q])))
            links += [(a.ids[x], b[y]) for x in range(i, p) for y in range(j, q)
                      if ends_a[x] > ends_b[y] - len(of_b[y]) and ends_b[y] > ends_a[x] - len(of_a[x])]
            i, j = p, q
        yield groups, links, len(a.ids), len(b)


def test_documents_match_a_comparison_of_all_ranges(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 2000)
    rng = random.Random(4)
    words = ["unhappily", "Beta,", "réelle", "x" * 30, "9.57", "the", "  ", "\n", "ﬁn", "();\r", "\r\n", "\x1c", "\u3000"]
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.choice([3, 40, 300]))) for _ in range(60)]
    documents(texts).selectExpr("*", "1 as block", "2 as links").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(jobs.tokenizer_alignment(spark, str(tmp_path)).collect())
    truth = list(expected(texts))
    count = Counter(link for _, links, _, _ in truth for link in links)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    assert [r.doc_id for r in found] == list(range(len(texts)))
    for r, (groups, links, n_a, n_b) in zip(found, truth):
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups), len(links))
        assert r.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        assert r.count_sum == sum(count[x] for x in links)
        assert r.n_best == sum(count[x] == best[x[1]] for x in links)


def test_tables_without_texts(spark, documents, tmp_path):
    for name, texts in (("none", []), ("null", [None, ""])):
        documents(texts).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        rows = jobs.tokenizer_alignment(spark, f"{tmp_path}/{name}").collect()
        assert [(r.doc_id, r.n_links, r.n_best, r.groups_sha256) for r in sorted(rows)] == [(k, 0, 0, "") for k in range(len(texts))]
