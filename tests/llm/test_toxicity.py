import random

from pyspark.sql import functions as F

from skyledger.llm import toxicity


def similarity(word, landmark):
    """Shared three-byte subsequences, each less for the bytes between, counted one by one."""
    def table(w):
        w, found = w.encode(), {}
        for a in range(len(w)):
            for b in range(a + 1, len(w)):
                for c in range(b + 1, min(len(w), a + toxicity.SPAN)):
                    key = w[a], w[b], w[c]
                    found[key] = found.get(key, 0) + toxicity.DECAY ** (c - a - 2)
        return found
    x, y = table(word), table(landmark)
    return sum(n * y.get(k, 0) for k, n in x.items()) / sum(n * n for n in y.values())


def test_similarity_matches_a_count_of_subsequences():
    landmarks = ["stupid", "clown", "réeux"]
    words = ["stupid", "stup-id", "s.t.u.p.i.d", "stupidity", "clwn", "cloown", "réeuxaux", "a", "table", "st"]
    word, landmark, near = toxicity.Landmarks(landmarks).near(toxicity._words_of(words))
    found = {(words[w], landmarks[k]): round(float(s), 9) for w, k, s in zip(word, landmark, near)}
    exact = {(w, k): similarity(w, k) for w in words for k in landmarks}
    assert found == {k: round(min(s, 1), 9) for k, s in exact.items() if s >= toxicity.NEAR}
    assert ("stup-id", "stupid") in found and ("cloown", "clown") in found


def test_held_out_accuracy(spark):
    # Made-up texts: random syllables, with mild insults in the ones labelled 1.
    rng = random.Random(11)
    syllables = "an re th on er in ou ha st ly".split()
    insults = ["clown", "stupid", "clo-wn", "stuupid"]
    rows = []
    for k in range(600):
        words = ["".join(rng.choices(syllables, k=rng.choice([1, 2, 3]))) for _ in range(rng.choice([10, 80, 400]))]
        label = int(k % 5 == 0)
        for _ in range(label * (1 + len(words) // 40)):
            words.insert(rng.randrange(len(words)), rng.choice(insults[:2] if k < 400 else insults))
        rows.append((k, " ".join(words), label))
    rows += [(600, None, 0), (601, "", 0), (602, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").selectExpr("*", "'a' as near")
    model = toxicity.ToxicityModel(docs.where("doc_id < 400"))
    scored = model.score(docs).collect()
    assert all((r.toxicity >= 0.5) == bool(r.label) for r in scored if 400 <= r.doc_id < 600)
    assert all(0 <= r.toxicity < 0.5 for r in scored if r.doc_id >= 600)


def test_nothing_to_learn(spark, documents):
    docs = documents(["a b", None])
    for labelled in (docs.withColumn("label", F.lit(0)), docs.withColumn("label", F.lit(0)).where("false")):
        assert {r.toxicity for r in toxicity.ToxicityModel(labelled).score(docs).collect()} == {0.0}
