"""A Merkle manifest of a dataset: one root for all records, and for every record the proof that it belongs there.

Records form one tree for each group, and the roots of these trees form a tree of their own. Every ``FANOUT``
consecutive nodes are hashed into one, until a single node is left.

The records of a tree are dealt in order to blocks of ``BLOCK`` leaves, each of which hashes its own subtree. Above the
blocks the work is a butterfly exchange: in round r, blocks whose numbers differ only in digit r (to the base
``FANOUT``) swap the roots that they have reached, and each of them hashes the common ancestor itself. So after the last
round every block knows the root and all siblings on its way there, and nothing is passed down again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwatch.llm.storage import saved, sent_if_small

#: Nodes under one parent.
FANOUT = 8
#: Levels that a block hashes by itself, and the leaves that makes.
DEPTH = 3
BLOCK = FANOUT**DEPTH


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def record_digest(*values: Column) -> Column:
    """The leaf of a record: its values in order, each as byte count, colon and text, or ``-`` where it is null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(F.concat(*map(part, values)))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(proof, leaf, lambda node, level: digest(F.concat(level["left"], node, level["right"])))


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf's level to the root's, left to right."""
    return digest(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""))


def _level(nodes: Column, own: Column) -> Column:
    """The siblings of node ``own`` (from 0) among all ``nodes`` of a level."""
    start = own - own % FANOUT
    side = lambda first, count: F.array_join(F.slice(nodes, first.cast("int") + 1, count.cast("int")), "")
    return F.struct(side(start, own - start).alias("left"), side(own + 1, start + FANOUT - 1 - own).alias("right"))


def _placed(leaves: DataFrame) -> DataFrame:
    """The leaves with their place in the tree (from 0) and the tree's size. leaves: tree, id, tie, leaf, row."""
    order = ["tree", "id", "leaf", "tie"]
    ranged = saved(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    # the upper bits of ``at`` number the partition, the lower ones the row in it
    ranged = ranged.withColumn("part", F.shiftright("at", 33))
    runs = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    starts = runs.select("tree", "part", F.sum("n").over(tree).alias("leaves"),
                         (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return ranged.join(sent_if_small(starts), ["tree", "part"]).select(
        "tree", "leaves", (F.col("at") + F.col("shift")).alias("place"), "leaf", "row")


def _blocks(leaves: DataFrame) -> DataFrame:
    """tree, block, blocks (of the tree), rows, levels (all nodes, the leaves first): one row for each block."""
    parents = lambda nodes: F.transform(
        F.sequence(F.lit(0), F.ceil(F.size(nodes) / FANOUT).cast("int") - 1),
        lambda i: digest(F.array_join(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT)), "")))
    # levels of a tree: digits of its last place to the base of the fanout
    height = F.when(F.col("leaves") == 1, 0).otherwise(F.length(F.conv((F.col("leaves") - 1).cast("string"), 10, FANOUT)))
    grouped = _placed(leaves).groupBy("tree", "leaves", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "leaf", "row"))).alias("rows"))
    return saved(grouped.select(
        "tree", "block", F.ceil(F.col("leaves") / BLOCK).alias("blocks"), F.col("rows.row").alias("rows"),
        F.aggregate(F.sequence(F.lit(1), F.lit(DEPTH)), F.array(F.col("rows.leaf")), lambda levels, i: F.when(
            i <= height, F.concat(levels, F.array(parents(F.element_at(levels, -1))))).otherwise(levels)).alias("levels")), "blocks")


def _exchanged(blocks: DataFrame) -> DataFrame:
    """tree, block, root (of its tree), proof (from the block's root up), after all rounds of the butterfly exchange."""
    state = blocks.select("tree", "block", "blocks", F.element_at(F.element_at("levels", -1), 1).alias("root"),
                          F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("proof"))
    state, stride = saved(state, "exchange"), 1
    most = state.agg(F.max("blocks")).first()[0] or 0
    while stride < most:
        # a subtree at the end of a tree may have too few blocks to partner each of the others; they then serve several
        start = F.col("block") - F.col("block") % (FANOUT * stride)
        first = lambda digit: start + digit * stride
        partner = lambda digit: first(digit) + F.col("block") % stride % F.least(F.lit(stride), F.col("blocks") - first(digit))
        digits = F.filter(F.sequence(F.lit(0), F.lit(FANOUT - 1)), lambda digit: first(digit) < F.col("blocks"))
        asked = state.where(F.col("blocks") > stride).select(
            "tree", "block", F.explode(F.transform(digits, lambda d: F.struct(d.alias("digit"), partner(d).alias("partner")))).alias("ask"))
        told = state.select("tree", F.col("block").alias("partner"), "root")
        met = (asked.select("tree", "block", "ask.*").join(told, ["tree", "partner"]).groupBy("tree", "block")
               .agg(F.array_sort(F.collect_list(F.struct("digit", "root")))["root"].alias("nodes")))
        own = F.floor(F.col("block") / stride) % FANOUT
        state = saved(state.join(met, ["tree", "block"], "left").select(
            "tree", "block", "blocks", F.when(F.col("nodes").isNull(), F.col("root")).otherwise(digest(F.array_join("nodes", ""))).alias("root"),
            F.when(F.col("nodes").isNull(), F.col("proof")).otherwise(F.concat("proof", F.array(_level(F.col("nodes"), own)))).alias("proof")), "exchange")
        stride *= FANOUT
    return state.drop("blocks")


def _leaves(blocks: DataFrame, tops: DataFrame) -> DataFrame:
    """Every leaf of the blocks: the columns of its row, leaf, the columns of ``tops``, and the whole proof."""
    levels = F.col("levels")
    proof = lambda i: F.transform(F.slice(levels, 1, F.size(levels) - 1), lambda nodes, level: _level(
        nodes, F.floor(i / F.pow(F.lit(FANOUT), level))))
    each = F.transform("rows", lambda row, i: F.struct(row.alias("row"), levels[0][i].alias("leaf"), proof(i).alias("lower")))
    more = [c for c in tops.columns if c not in ("tree", "block", "proof")]
    return (blocks.join(tops, ["tree", "block"]).select(F.explode(each).alias("one"), "proof", *more)
            .select("one.row.*", "one.leaf", *more, F.concat("one.lower", "proof").alias("proof")))


def manifest(docs: DataFrame, leaf: Column, group: str = "lang", doc_id: str = "doc_id", **keep: Column) -> DataFrame:
    """One row per record: doc_id, the columns of ``keep``, leaf, subroot (of its group), root, proof.

    The leaves of a group ascend by id, those without one first; rows that repeat an id follow by their digests, so
    the root doesn't depend on how the table is stored. Groups ascend by the bytes of their names; records
    without a group form the first one. A proof lists, level by level, the joined digests to the left and to the right.
    An empty table gives no rows.
    """
    # a prefix keeps the missing group apart from an empty name, and first
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = saved(docs.select(
        tree.alias("tree"), F.col(f"`{doc_id}`").alias("id"), F.monotonically_increasing_id().alias("tie"), leaf.alias("leaf"),
        F.struct(F.col(f"`{doc_id}`").alias("doc_id"), *[c.alias(name) for name, c in keep.items()]).alias("row")), "leaves")
    blocks = _blocks(leaves)
    tops = _exchanged(blocks)
    roots = _blocks(tops.where("block = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("id"), F.lit(0).alias("tie"), F.col("root").alias("leaf"), F.struct("tree").alias("row")))
    groups = saved(_leaves(roots, _exchanged(roots)), "groups").select("tree", F.col("root").alias("top"), F.col("proof").alias("above"))
    return _leaves(blocks, tops.join(sent_if_small(groups), "tree").select(
        "tree", "block", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "above").alias("proof")))
