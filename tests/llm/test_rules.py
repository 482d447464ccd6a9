import random
import re
from collections import Counter

import pytest

from skyledger.llm import licenses, quality


def test_measures_match_a_plain_count(documents):
    rng = random.Random(12)
    words = ["the", "of", "é#", "a", "$x$", "run", "<b>", "WORD", "w|w"]
    texts = [None, "", " \n\t\n", "a", "a b", "x y z x y z", "a a a a a", "\x0b#\x0c"]
    texts += [rng.choice(["\n", " \n ", "\r\n"]).join(" ".join(rng.choices(words, k=rng.randrange(9)))
                                                     for _ in range(rng.randrange(80))) for _ in range(60)]
    docs = documents(texts).selectExpr("*", "1 as quality")
    for row in quality.judge(docs).collect():
        text, got = texts[row.doc_id] or "", row.quality
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        times = Counter(zip(own, own[1:], own[2:]))
        again = {i + k for i in range(len(own) - 2) if times[tuple(own[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (
            len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
        assert got.base_failed == (len(own) < 50 or 100 * len(again) > 50 * len(own))
        assert not (got.kept and got.base_failed)


def test_verdicts(documents):
    plain = " ".join(f"the owl {k} is in {k} of a {k} tree" for k in range(20))
    texts = [plain, plain.replace("owl", "owl### ###"), re.sub(r"the|is|in|of|a\b", "qu", plain), "\n".join(["a b c"] * 99)]
    assert [r.quality.kept for r in quality.judge(documents(texts)).orderBy("doc_id").collect()] == [True, False, False, False]


def test_licenses_are_found_wherever_they_stand(documents):
    rng = random.Random(13)
    filler = lambda n: " ".join(rng.choices(["river", "stone", "under", "the", "license"], k=n))
    notices = [(name, text) for name, texts in licenses.TEMPLATES.items() for text in texts]
    texts, expected = [None, "", "the MIT"], set()
    for before in (0, 1, 7, 30, 63, 500):
        for name, text in notices:
            expected.add((len(texts), name))
            texts.append(f"{filler(before)} {text.upper()}\n{filler(rng.randrange(90))}")
    long = licenses.TEMPLATES["MIT"][1].split()
    expected.add((len(texts), "MIT"))
    texts.append(" ".join([*long[:12], "really", *long[12:]]))
    texts += [" ".join(long[:12]), " ".join(long[::-1]), filler(2000)]
    found = licenses.find_licenses(documents(texts).selectExpr("*", "1 as license", "2 as id")).collect()
    assert {(r.doc_id, r.license) for r in found} == expected
    first = next(r for r in found if r.doc_id == 3)
    assert (first.containment, first.first_word, first.last_word) == (1.0, 0, 7)


def test_related_licenses_are_told_apart(documents):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
           "License as published by the Free Software Foundation; either version {} of the License, or (at your "
           "option) any later version. See the GNU {} Public License for more details.")
    short = "This work is licensed under the GNU General Public License, version {}."
    texts = {gnu.format("program", "General", "2", "General"): {"GPL-2.0"},
             gnu.format("program", "General", "3", "General"): {"GPL-3.0"},
             gnu.format("program", "Affero General", "3", "Affero General"): {"AGPL-3.0"},
             gnu.format("library", "Lesser General", "2.1", "Lesser General"): {"LGPL-2.1"},
             short.format(2) + " " + short.format(3): {"GPL-2.0", "GPL-3.0"},
             "Text: Creative Commons Attribution-ShareAlike 4.0": {"CC-BY-SA-4.0"}}
    found = licenses.find_licenses(documents([*texts])).collect()
    assert [{r.license for r in found if r.doc_id == k} for k in range(len(texts))] == [*texts.values()]


def test_empty_table_and_short_template(documents):
    assert licenses.find_licenses(documents([])).count() == 0
    with pytest.raises(ValueError):
        licenses.find_licenses(documents([]), {"x": ["too short"]})
