"""Near-duplicate documents by SetSketch registers.

A document is the set of its five-word shingles. A sketch register holds the
smallest of a random exponential variable over that set, rounded down on a
logarithmic scale, so registers of similar sets are often equal. The steps:

1. One pass over the texts makes a fixed-size sketch per document and a digest
   of its set. Documents with equal sets are one class; only a class's smallest
   id goes on.
2. Registers are compared in bands. Classes that agree on a whole band share a
   bucket. Each bucket first compares its members with one of them, its hub, and
   those still apart with several more, which joins a large group of copies by a
   number of comparisons linear in its size. Only pairs that are in different
   components after that are compared directly. In a crowded bucket, as pages with
   one template make, two lone members are compared only if they share one of their
   rarest shingles, which no pair that reaches the threshold fails to do.
3. A pair goes on if the likelihood of its registers, given both set sizes,
   doesn't rule out the threshold. The full sets decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import map_texts
from skyledger.llm.words import SPACES, mix, split_words, windows
from skyledger.operators.graph import connected_components
from skyledger.operators.joins import join_checked
from skyledger.session import saved

SHINGLE = 5
SIMILARITY = 75  # per cent of the union that two documents must share
BANDS, ROWS = 40, 5  # a pair at the threshold misses every band once in 50,000 times
STEP = 1.001  # base of the registers' logarithmic scale
# A pair is compared in full unless its estimate is lower than this: five standard errors.
LEAST_ESTIMATE = 0.60
# Two lone members of a bucket are compared if at most this many of their registers' last bits differ.
# At the threshold 25 of 200 do on average, and five standard errors more than that are allowed.
MOST_BITS = 48
BLOCK = 1000  # members of a component, and strays, that one task compares at a time
HUBS = (1, 8)  # of a bucket in each round
CROWD = 32  # lone members of a bucket that are compared without looking at their rarest shingles

_RNG = np.random.default_rng(7)
_FLIP = _RNG.integers(0, 2**64, BANDS * ROWS, dtype=np.uint64)
_TURN = _RNG.integers(0, 2**64, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_SLICE = 1 << 15


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every document, in a row, and each document's first.

    A text of fewer words than a shingle has its whole word sequence as one.
    """
    words = split_words(data, offsets, SPACES)
    codes, first = windows(words, SHINGLE)
    at = np.searchsorted(first, words.doc)
    sets = []
    for k, n in enumerate(words.counts):
        if n >= SHINGLE:
            own = np.sort(codes[at[k]: at[k + 1]])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            own = words.hash[words.doc[k]: words.doc[k + 1]]
            code = np.full(min(n, 1), n, np.uint64)
            for word in own:
                code = mix(code * np.uint64(0x9E3779B97F4A7C15) + word)
            sets.append(code)
    sizes = np.array([len(x) for x in sets])
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum(sizes)])


def registers(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row of registers for each non-empty set of hashes; the sets start at ``at``."""
    least = np.full((len(at) - 1, BANDS * ROWS), np.uint64(2**64 - 1))
    docs = np.arange(len(at) - 1)
    for a in range(0, len(codes), _SLICE):
        part = codes[a: a + _SLICE]
        i, j = np.searchsorted(at, a, "right") - 1, np.searchsorted(at, a + len(part), "left")
        starts = np.maximum(at[i:j] - a, 0)
        for k in range(BANDS * ROWS):
            low = np.minimum.reduceat((part ^ _FLIP[k]) * _TURN[k], starts)
            least[docs[i:j], k] = np.minimum(least[docs[i:j], k], low)
    # The smallest of n uniform values is about that of n exponential ones of rate 1.
    rates = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64 * (1 - 2.0**-52))
    return np.clip(np.floor(1 - np.log(rates) / np.log(STEP)), 0, 65535).astype("<u2")


def sketch(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document: its id, ``n_shingles``, a digest of the set (``high``, ``low``), ``sketch`` and the last
    bits of its registers as longs, ``bits``.

    A text without words, or a null one, has no shingles and a null sketch.
    """
    def setup():
        def work(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list:
            codes, at = shingle_sets(data, offsets)
            sizes = np.diff(at)
            full = np.flatnonzero(sizes)
            high, low = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
            made: list = [None] * len(sizes)
            bits: list = [None] * len(sizes)
            if len(full):
                high[full] = np.add.reduceat(mix(codes), at[full])
                low[full] = np.add.reduceat(mix(codes ^ _FLIP[0]), at[full])
                for k, row in zip(full, registers(codes, np.append(at[full], at[-1]))):
                    made[k] = row.tobytes()
                    last = np.packbits((row & 1).astype(np.uint8)).tobytes()
                    bits[k] = np.frombuffer(last + b"\0" * (-len(last) % 8), np.int64)
            return [sizes.astype(np.int64), high.view(np.int64), low.view(np.int64), made, bits]
        return work
    return map_texts(docs, setup, "n_shingles long, high long, low long, sketch binary, bits array<long>",
                     keep=[id_column])


def estimate(ours: np.ndarray, theirs: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair of sketches, given both set sizes.

    Registers are larger, smaller or equal with probabilities that follow from
    the similarity; the likelihood of the three counts is taken on a grid.
    """
    larger, smaller = (ours > theirs).sum(1), (ours < theirs).sum(1)
    same = ours.shape[1] - larger - smaller
    u, v = n / (n + m), m / (n + m)
    grid = np.linspace(0, 1, 101)[:, None]
    gap = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (STEP - 1) / STEP) / np.log(STEP)
    above, below = gap(u - v * grid), gap(v - u * grid)
    equal = np.clip(1 - above - below, 1e-9, 1)
    fits = larger * np.log(above) + smaller * np.log(below) + same * np.log(equal)
    # A similarity above the ratio of the sizes is impossible.
    fits = np.where(grid <= np.minimum(n / m, m / n) + 0.01, fits, -np.inf)
    return grid[np.argmax(fits, axis=0), 0]


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (a, b) whose sketches allow the threshold."""
    side = lambda c: classes.select(F.col("id").alias(c), F.col("n_shingles").alias(f"n_{c}"),
                                    F.col("sketch").alias(f"sketch_{c}"))
    least, most = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")

    def keep(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(batch.num_rows, -1)
                    for c in ("sketch_a", "sketch_b"))
            n, m = (batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
            good = estimate(x, y, n, m) >= LEAST_ESTIMATE if batch.num_rows else np.zeros(0, bool)
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))
    return (pairs.join(side("a"), "a").join(side("b"), "b").where(100 * least >= SIMILARITY * most)
            .select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(keep, "a long, b long"))


def _linked(ours: str, theirs: str) -> F.Column:
    """Whether two columns of shingles share enough of their union."""
    both, total = F.size(F.array_intersect(ours, theirs)), F.size(ours) + F.size(theirs)
    least, most = F.least(F.size(ours), F.size(theirs)), F.greatest(F.size(ours), F.size(theirs))
    return (100 * least >= SIMILARITY * most) & (100 * both >= SIMILARITY * (total - both))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose full sets reach the threshold."""
    side = lambda c: sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").where(_linked("set_a", "set_b"))
            .select("a", "b"))


def _components(classes: DataFrame, links: DataFrame) -> DataFrame:
    """(id, component) of the classes that have links."""
    both = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    both = both.union(both.select("dst", "src")).distinct()
    return connected_components(both.select(F.col("src").alias("id")), both)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if they share at least 75 per cent of the union of
    their five-word shingles; a component is what links join, named by its
    smallest id, which is the one document kept. A null or wordless text has no
    shingles, is linked with nothing and is kept; so is a row without an id, whose
    component is null. Ids are otherwise distinct longs.
    """
    sketches = saved(sketch(docs.select(F.col(id_column).cast("long").alias("id"), "text"), "id"))
    digest = ["n_shingles", "high", "low"]
    filled = sketches.where("n_shingles > 0 and id is not null")
    classes = saved(filled.groupBy(*digest).agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"),
                                                 F.first("bits").alias("bits")))

    width = 2 * ROWS
    keys = F.array(*[F.xxhash64(F.lit(k), F.substring("sketch", k * width + 1, width))
                     for k in range(BANDS)])
    members = classes.select("id", F.explode(keys).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = saved(members.join(shared.select("bucket"), "bucket"))
    wanted = members.select("id").distinct()
    texts = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    sets = saved(_sets(join_checked(texts, wanted, "id", "left_semi")))

    labelled, links = members.withColumn("component", F.col("id")), None
    for hubs in HUBS:
        pairs = saved(_with_hubs(labelled, hubs))
        found = saved(_confirmed(_likely(pairs, classes), sets))
        links = found if links is None else links.union(found)
        labelled = _label(members, _components(classes, links))
    links = links.union(saved(_strays(labelled, classes.select("id", "bits"), sets)))
    joined = _components(classes, links)

    rows = (sketches.join(classes.select(*digest, F.col("id").alias("class")), digest, "left")
            .join(joined.withColumnRenamed("id", "class"), "class", "left")
            .withColumn("component_id", F.when(F.col("id").isNotNull(),
                                               F.coalesce("component", "class", "id"))))
    return rows.select(F.col("id").alias(id_column), "n_shingles", "component_id",
                       F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _sets(texts: DataFrame) -> DataFrame:
    def setup():
        def work(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list:
            codes, at = shingle_sets(data, offsets)
            return [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(codes.view(np.int64)))]
        return work
    return map_texts(texts, setup, "shingles array<long>", keep=["id"])


def _label(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Members with their component; one without links is ``alone`` in its own."""
    return (members.join(joined, "id", "left").withColumn("alone", F.col("component").isNull())
            .withColumn("component", F.coalesce("component", "id")))


def _with_hubs(labelled: DataFrame, hubs: int) -> DataFrame:
    """Pairs of each bucket's members with its hubs, unless they are in one component already."""
    first = [F.min(F.struct(F.xxhash64(F.lit(hubs + k), "id").alias("order"), "id", "component"))
             for k in range(hubs)]
    chosen = labelled.groupBy("bucket").agg(F.array(*first).alias("hubs"))
    return (labelled.join(chosen, "bucket").select("id", "component", F.explode("hubs").alias("hub"))
            .where(F.col("component") != F.col("hub.component"))
            .select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct())


def _strays(labelled: DataFrame, bits: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members of a bucket that are still in different components.

    Of any two, one is outside the bucket's largest component. These strays are
    compared with the bucket's other components, a block of strays against a block
    of members at a time; only links leave the task. Lone members of crowded
    buckets are paired by their rarest shingles instead.
    """
    parts = labelled.groupBy("bucket", "component", "alone").agg(F.count(F.lit(1)).alias("n"))
    mixed = (parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("n"),
                                         F.count_if("alone").alias("lone"))
             .where("n > 1").select("bucket", "main.component", (F.col("lone") > CROWD).alias("crowded")))
    # Whether a stray faces single members (true) and larger components (false) of its bucket.
    faces = F.when(F.col("alone") & F.col("crowded"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    strays = (labelled.join(mixed.withColumnRenamed("component", "main"), "bucket").where("component != main")
              .withColumn("single", F.explode(faces)))
    crowded = labelled.where("alone").join(mixed.where("crowded").select("bucket"), "bucket").select("id").distinct()
    others = (parts.join(mixed.select("bucket"), "bucket")
              .select("bucket", F.col("component").alias("other"), F.col("alone").alias("single"))
              .join(bits.select(F.col("id").alias("other"), F.col("bits").alias("theirs")), "other"))
    apart = sum((F.bit_count(F.get("bits", F.lit(k)).bitwiseXOR(F.get("theirs", F.lit(k))))
                 for k in range(-(-BANDS * ROWS // 64))), F.lit(0))
    # Each pair of lone members is compared once: from its stray, or from the larger id if both are.
    wanted = (F.col("component") != F.col("other")) & (
        ~F.col("single") | (apart <= MOST_BITS) &
        (~F.col("alone") | (F.col("other") == F.col("main")) | (F.col("id") > F.col("other"))))
    facing = strays.join(bits, "id").join(others, ["bucket", "single"]).where(wanted).select("id", "other")
    rare = (_sharing_rare_shingles(join_checked(sets, saved(crowded), "id", "left_semi")).join(bits, "id")
            .join(bits.select(F.col("id").alias("other"), F.col("bits").alias("theirs")), "other")
            .where(apart <= MOST_BITS).select("id", "other"))
    facing = saved(facing.union(rare).distinct())
    members = labelled.select("id", F.col("component").alias("other")).distinct()

    blocks = lambda rows, name: rows.groupBy("other").agg((F.floor((F.count(F.lit(1)) - 1) / BLOCK) + 1).alias(name))
    key = ["other", "across", "down"]
    grid = blocks(facing, "across").join(blocks(members, "down"), "other")
    spread = lambda rows, own, rest: (rows.join(grid, "other").join(sets, "id")
                                      .withColumn(own, F.pmod(F.xxhash64("id"), own))
                                      .withColumn(rest, F.explode(F.sequence(F.lit(0), F.col(rest) - 1)))
                                      .select(*(F.col(c).alias(c) for c in (*key, "id", "shingles"))))
    return (spread(facing, "across", "down").groupBy(*key)
            .cogroup(spread(members, "down", "across").groupBy(*key)).applyInArrow(_compare, "a long, b long"))


def _sharing_rare_shingles(sets: DataFrame) -> DataFrame:
    """Pairs (id, other) of sets that may reach the threshold, by the shingles that fewest sets have.

    Of two sets that share 3/4 of their union, the smaller one has at least 6/7 of its shingles in
    common with the other, and the larger one 3/4. In one order of all shingles, the first seventh of the
    smaller set (and one more) therefore meets the first quarter of the larger one (and one more).
    Shingles of a template come last in the order, so its pages don't meet by them.
    """
    rows = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    spread = saved(rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")))
    order = F.sort_array(F.collect_list(F.struct("sets", "shingle")))
    ordered = rows.join(spread, "shingle").groupBy("id", "n").agg(order.alias("order"))
    first = saved(ordered.select("id", "n", F.posexplode(F.slice("order", F.lit(1), F.floor(F.col("n") / 4).cast("int") + 1)))
                  .where("col.sets > 1").select("id", "n", "pos", "col.shingle"))
    smaller = first.where(F.col("pos") <= F.floor(F.col("n") / 7))
    larger = first.select(F.col("id").alias("other"), F.col("n").alias("m"), "shingle")
    return (smaller.join(larger, "shingle").where("4 * n >= 3 * m and (n < m or n = m and id < other)")
            .select("id", "other").distinct())


def _compare(strays: pa.Table, members: pa.Table) -> pa.Table:
    """Pairs of a stray and a member whose full sets reach the threshold."""
    def flat(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lists = [c for c in table.column("shingles").chunks if len(c)]
        sizes = [c.value_lengths().to_numpy() for c in lists]
        codes = [c.flatten().to_numpy() for c in lists]
        return table.column("id").to_numpy(), np.concatenate([*sizes, np.zeros(0, int)]), np.concatenate([*codes, np.zeros(0, np.int64)])

    (a, n, ours), (b, m, theirs) = flat(strays), flat(members)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    if len(a) and len(b):
        known, theirs = np.unique(theirs, return_inverse=True)
        at, start = np.minimum(np.searchsorted(known, ours), len(known) - 1), np.cumsum(m) - m
        at[known[at] != ours] = len(known)
        flag = np.zeros(len(known) + 1, bool)
        for k, end in enumerate(np.cumsum(n)):
            own = at[end - n[k]: end]
            flag[own] = True
            both = np.add.reduceat(flag[theirs], start, dtype=np.int64)
            flag[own] = False
            near = b[100 * both >= SIMILARITY * (n[k] + m - both)]
            found.append((np.full(len(near), a[k]), near))
    x, y = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    return pa.table({"a": x, "b": y})
