"""A manifest of a table as a hash tree, with a proof for every row.

Rows are leaves. Each group's leaves stand in order; while several nodes remain,
every eight consecutive ones are hashed into their parent. The groups' roots form
a tree of the same kind, whose root stands for the whole table. A row's proof is
the siblings on its way up: whoever has the root can then check the row alone.

Blocks of 512 consecutive leaves build their lowest levels by themselves. The rest
is a butterfly exchange: in each round, the blocks below eight neighbouring nodes
swap these nodes' digests, and every one of them hashes the parent for itself. A block
so collects the upper part of its rows' proofs on the way up, and nothing has to
be handed down from the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.keys import with_dense_key
from skyledger.session import saved

FANOUT = 8
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS
_PATH = "array<struct<place: int, siblings: array<string>>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of some values: each as its byte count, a colon and its text, or ``-`` if null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def _parent(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def _parents(nodes: Column) -> Column:
    """The next level above all nodes of a level."""
    last = F.floor((F.size(nodes) - 1) / FANOUT).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: _parent(F.slice(nodes, k * FANOUT + 1, FANOUT)))


def _step(run: Column, place: Column) -> Column:
    """A step of a proof: a node's place among the children of its parent, and the others."""
    others = F.concat(F.slice(run, 1, place), F.slice(run, place + 2, FANOUT))
    return F.struct(place.cast("int").alias("place"), others.alias("siblings"))


def root_from(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof. It equals the true one only for the true leaf."""
    return F.aggregate(path, leaf, lambda node, step: _parent(F.concat(
        F.slice(step["siblings"], 1, step["place"]), F.array(node),
        F.slice(step["siblings"], step["place"] + 1, FANOUT))))


def _numbered(rows: DataFrame, group: str, order: str, leaf: str) -> tuple[DataFrame, DataFrame]:
    """Rows with their group's number ``g`` and their place ``at`` in it; and all groups with their blocks.

    Only counts for each task and group are summed, so no group has to fit in a task.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col("row")[c] for c in (group, order, leaf)]
    dealt = saved(rows.select(F.struct("*").alias("row")).repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                  .select("row", F.monotonically_increasing_id().alias("i")))
    dealt = dealt.withColumns({"group": F.col("row")[group], "task": F.shiftright("i", 33)})
    parts = dealt.groupBy("group", "task").agg(F.min("i").alias("first"), F.count("*").alias("n"))
    groups = with_dense_key(parts.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks")), ["group"], "g",
                            start=-1)
    earlier = Window.partitionBy("g").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts.join(groups.withColumnRenamed("group", "own"), F.col("group").eqNullSafe(F.col("own")))
             .select("g", "blocks", "task", "first", F.col("group").alias("own"),
                     F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    same = (dealt["task"] == parts["task"]) & dealt["group"].eqNullSafe(parts["own"])
    return dealt.join(parts, same).select("row", "g", "blocks", (F.col("before") + F.col("i") - F.col("first")).alias("at")), groups


def _swap(members: DataFrame, run: list[Column], node: Column, member: Column, sizes: Column,
          grows: Column) -> DataFrame:
    """One round: the members of up to eight sibling nodes swap digests and hash the parent.

    ``node`` is a member's node among the siblings, ``member`` its number in there and ``sizes``
    how many members each sibling has. Each member gets every sibling's digest from one of
    its members; those of small siblings send theirs to several. ``grows`` is false where the
    node is the last one left.
    """
    def receivers(d: Column) -> Column:
        others = F.transform(F.sequence(F.col("member"), F.col("sizes")[d] - 1, F.col("sizes")[F.col("node")]),
                             lambda m: F.struct(d.alias("node"), m.alias("member")))
        own = F.array(F.struct(d.alias("node"), F.col("member").alias("member")))
        return F.when(d == F.col("node"), own).when(F.col("member") < F.col("sizes")[d], others)

    long = lambda c: c.cast("long")
    sent = members.select(F.struct(*members.columns).alias("own"), F.struct(*run).alias("run"), grows.alias("grows"),
                          long(node).alias("node"), long(member).alias("member"),
                          sizes.cast("array<long>").alias("sizes"))
    to = F.transform(F.sequence(F.lit(0).cast("long"), F.size("sizes").cast("long") - 1), receivers)
    sent = sent.select("*", F.explode(F.flatten(F.filter(to, lambda x: x.isNotNull()))).alias("to"))
    home = F.col("to.node") == F.col("node")
    met = sent.groupBy("run", "to").agg(
        F.sort_array(F.collect_list(F.struct("node", F.col("own.top").alias("top")))).alias("all"),
        F.first(F.when(home, F.struct("own", "grows")), ignorenulls=True).alias("self"))
    tops = F.transform("all", lambda x: x["top"])
    step = F.array(_step(tops, F.col("to.node").cast("int"))).cast(_PATH)
    old = {c: F.col("self.own")[c] for c in members.columns}
    new = old | {"top": F.when(F.col("self.grows"), _parent(tops)).otherwise(old["top"]),
                 "path": F.when(F.col("self.grows"), F.concat(old["path"], step)).otherwise(old["path"])}
    return met.select(*(c.alias(name) for name, c in new.items()))


def _rounds(nodes: int) -> int:
    """Levels above so many nodes."""
    levels = 0
    while FANOUT ** levels < nodes:
        levels += 1
    return levels


def _exchange(blocks: DataFrame, groups: DataFrame) -> DataFrame:
    """For every block (g, block): its group's root, the table's root and the path between block and root."""
    size = groups.agg(F.max("blocks").alias("blocks"), F.count("*").alias("groups")).first()
    members = blocks.select("g", "block", "blocks", "top", F.array().cast(_PATH).alias("path"))
    for level in range(_rounds(size.blocks or 0)):
        width = FANOUT ** level
        parent = F.floor(F.col("block") / (FANOUT * width))
        nodes = F.ceil(F.col("blocks") / width)
        sizes = F.transform(F.sequence(parent * FANOUT, F.least(nodes, (parent + 1) * FANOUT) - 1),
                            lambda k: F.least(F.lit(width), F.col("blocks") - k * width))
        members = _swap(members, [F.col("g"), parent.alias("parent")], F.floor(F.col("block") / width) % FANOUT,
                        F.col("block") % width, sizes, nodes > 1)
    members = members.withColumns({"subroot": F.col("top"), "node": F.col("g"), "member": F.col("block")})
    nodes = groups.select(F.col("g").alias("node"), F.col("blocks").alias("size"))
    for _ in range(_rounds(size.groups)):
        runs = nodes.groupBy(F.floor(F.col("node") / FANOUT).alias("run")).agg(
            F.transform(F.sort_array(F.collect_list(F.struct("node", "size"))), lambda x: x["size"]).alias("sizes"))
        place = F.col("node") % FANOUT
        members = members.join(runs, F.floor(F.col("node") / FANOUT) == F.col("run"))
        members = _swap(members, [F.col("run")], place, F.col("member"), F.col("sizes"), F.lit(True))
        total = lambda sizes: F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)
        members = members.select("g", "block", "blocks", "top", "path", "subroot", F.col("run").alias("node"),
                                 (F.col("member") + total(F.slice("sizes", 1, place.cast("int")))).alias("member"))
        nodes = runs.select(F.col("run").alias("node"), total(F.col("sizes")).alias("size"))
    return members.select("g", "block", "subroot", F.col("top").alias("root"), "path")


def add_proofs(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """``rows`` with a struct ``merkle``: ``subroot`` of the row's group, ``root`` of the table, and ``path``.

    ``leaf`` names the column with each row's digest (see ``leaf_digest``). Groups stand in
    ascending order with null first, a group's rows by ``order`` and then by digest. ``path``
    is the proof: from the leaf upwards, the node's place among its siblings and the siblings'
    digests. All columns travel along, so leave out long texts. Rows equal throughout each
    get their own leaf. A group of one row has its leaf as root; an empty table gives no
    rows. An old column ``merkle`` is replaced. Columns must be sortable, which maps are not.
    """
    rows = rows.drop("merkle")
    numbered, groups = _numbered(rows, group, order, leaf)
    blocks = (numbered.groupBy("g", "blocks", F.floor(F.col("at") / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct((F.col("at") % BLOCK).alias("at"), "row"))).alias("rows"))
              .withColumn("level0", F.transform("rows", lambda x: x["row"][leaf])))
    for k in range(BLOCK_LEVELS):
        nodes = F.col(f"level{k}")
        # A lone node is the root of its group, unless further blocks follow or came before.
        blocks = blocks.withColumn(f"level{k + 1}", F.when((F.col("blocks") > 1) | (F.size(nodes) > 1), _parents(nodes)))
    tops = [F.element_at(f"level{k}", 1) for k in range(BLOCK_LEVELS, -1, -1)]
    upper = _exchange(blocks.select("g", "block", "blocks", F.coalesce(*tops).alias("top")), groups)

    def step(k: int) -> Column:
        node = F.floor(F.col("at") / FANOUT ** k).cast("int")
        run = F.slice(f"level{k}", F.floor(node / FANOUT).cast("int") * FANOUT + 1, FANOUT)
        return F.when(F.col(f"level{k + 1}").isNotNull(), _step(run, node % FANOUT))

    lower = F.filter(F.array(*(step(k) for k in range(BLOCK_LEVELS))), lambda x: x.isNotNull())
    found = blocks.join(upper, ["g", "block"]).select("*", F.posexplode("rows").alias("at", "one"))
    return found.select(*(F.col("one.row")[c].alias(c) for c in rows.columns),
                        F.struct("subroot", "root", F.concat(lower.cast(_PATH), "path").alias("path")).alias("merkle"))
