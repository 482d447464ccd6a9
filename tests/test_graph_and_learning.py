"""Friend circles against a union-find over the same links; polarity on held-out reviews."""

from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.operators.graph import connected_components, undirected_edges
from tests.conftest import data_dir


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in comp.values() for n in members}


def test_components_on_small_graph(spark):
    # A chain, a pair listed one way only, a self-link, an unknown friend and a loner.
    nodes = spark.createDataFrame([(x,) for x in "abcdefg"], "id string")
    pairs = spark.createDataFrame(
        [("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("f", "g"), ("g", "g"), ("g", "z"),
         ("a", None)], "src string, dst string")
    got = {r["id"]: r["component"] for r in
           connected_components(nodes, undirected_edges(pairs, nodes)).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "f": "f", "g": "f"}


def test_friend_components_match_union_find(spark):
    folder = data_dir("sf0.01")
    reviewer = spark.read.parquet(f"{folder}/reviewer.parquet").dropDuplicates(["user_id"])
    accounts = [r["user_id"] for r in reviewer.select("user_id").collect()]
    known = set(accounts)
    links = [(r["user_id"], f) for r in reviewer.select("user_id", "friends").collect()
             for f in (r["friends"] or []) if f in known and f != r["user_id"]]
    want = _union_find(accounts, links)
    got = {r["user_id"]: (r["component_id"], r["component_size"])
           for r in jobs.reviewer_friend_components(spark, folder).collect()}
    assert got == want


def test_polarity_beats_the_bar(spark):
    folder = data_dir("sf0.01")
    scored = jobs.review_polarity_classifier(spark, folder)
    rows = scored.collect()
    assert all(r["review_id"].endswith("A") for r in rows)
    assert all(0.0 <= r["score"] <= 1.0 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    accuracy = sum(r["predicted"] == r["label"] for r in rows) / len(rows)
    train = (spark.read.parquet(f"{folder}/review.parquet").dropDuplicates(["review_id"])
             .where(F.col("stars").isNotNull() & ~F.col("review_id").endswith("A")))
    share = train.agg(F.avg((F.col("stars") >= 4).cast("double"))).first()[0]
    baseline = sum(r["label"] == (share >= 0.5) for r in rows) / len(rows)
    assert accuracy >= 0.80
    assert accuracy >= baseline + 0.10, (accuracy, baseline)


def test_components_of_long_chains_move_little_data(spark, monkeypatch):
    from skyledger.operators import graph
    kept, saved = [], graph.saved
    monkeypatch.setattr(graph, "saved", lambda df: kept.append(saved(df)) or kept[-1])
    # Chains of 200 numbers, in order and shuffled.
    order = {n: n if n < 1000 else 1000 + n * 7919 % 1000 for n in range(2000)}
    nodes = spark.range(2000)
    pairs = spark.createDataFrame([(order[n], order[n + 1]) for n in range(1999) if n % 200 != 199], "src long, dst long")
    got = {r.id: r.component for r in connected_components(nodes, undirected_edges(pairs, nodes)).collect()}
    assert got == {order[n]: min(order[m] for m in range(n - n % 200, n - n % 200 + 200)) for n in range(2000)}
    assert sum(df.count() for df in kept if "src" in df.columns) < 2 * 1990
