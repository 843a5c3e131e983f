"""Near-duplicate classes of texts by ProbMinHash, banding and exact verification.

A text is the weighted set of its shingles of five words; a shingle that occurs n times weighs 1 + ln n. Every
shingle sends exponential arrivals to random registers, faster the heavier it is, and stops once no register can
still improve. Two texts agree in a register with the probability Jaccard similarity of their shingles. Texts that
agree in a whole band of registers are candidates, and their shingle sets are compared in full. As sets know no repeats, a text
that repeats shingles also has a signature in which all of them weigh 1; for other texts the two are the same.

Equal word sequences are one node from the start. Bands are joined a few at a time. In every bucket, the nodes outside the
leader's class are compared with the leader, not with each other. As all buckets prefer the same leaders and the first
bands already bring most of a group together, the pairs grow with the nodes. Buckets in which other nodes than the leader's
may still be linked to each other are split by a further band, which gives smaller and purer buckets with leaders of their own.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwatch.llm.storage import saved, sent_if_small
from rankwatch.llm.words import Hashed, chunks, combine, lists, map_texts, mix, packed

#: Words in a shingle, registers of a signature, registers in a band. At similarity 0.8 a pair misses all bands once in 5,000.
WIDTH = 5
REGISTERS = 256
ROWS = 7
BANDS = REGISTERS // ROWS

#: Where the blocks of bands begin that are joined at once.
STEPS = (0, 1, 6, BANDS)
#: Further bands that a mixed bucket is split by in one round.
SPLITS = 12
SIMILARITY = 0.8

#: Arrivals drawn at once, which bounds a task's memory.
_DRAWS = 1 << 19
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_weights(words: Hashed, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, shingle, weight) of a chunk; a document of fewer words than ``width``, but not none, is one shingle."""
    many = np.diff(words.first)
    grams = combine(words.hashes, width)
    doc = np.repeat(np.arange(len(many)), np.maximum(many - width + 1, 0))
    place = np.arange(len(doc)) - np.repeat(np.cumsum(np.maximum(many - width + 1, 0)) - np.maximum(many - width + 1, 0),
                                            np.maximum(many - width + 1, 0)) + words.first[doc]
    short = np.flatnonzero((many > 0) & (many < width))
    whole = np.array([combine(words.hashes[words.first[d]:words.first[d + 1]], int(many[d]))[0] for d in short], dtype=np.uint64)
    doc, gram = np.concatenate([doc, short]), np.concatenate([grams[place], whole])
    order = np.lexsort((gram, doc))
    doc, gram = doc[order], gram[order]
    first = np.flatnonzero(np.concatenate([[True], (gram[1:] != gram[:-1]) | (doc[1:] != doc[:-1])])) if len(doc) else doc
    return doc[first], gram[first], 1 + np.log(np.diff(np.append(first, len(doc))))


def sketch(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, docs: int, registers: int = REGISTERS) -> np.ndarray:
    """ProbMinHash signatures: the element that arrives first in each register, one row per document (0: none)."""
    least = np.full(docs * registers, np.inf)
    time, drawn, log = np.zeros(len(doc)), 0, []
    step = 1
    while len(doc):
        # the next arrivals of all elements that can still come first somewhere
        count = np.arange(drawn + 1, drawn + step + 1, dtype=np.uint64)
        bits = mix(element[:, None] + count * _GOLDEN)
        gap = -np.log(((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weight[:, None]
        at = np.cumsum(np.concatenate([time[:, None], gap], axis=1), axis=1)[:, 1:]
        slot = doc[:, None] * registers + (bits % np.uint64(registers)).astype(np.int64)
        useful = at < least[slot]
        slot, came, who = slot[useful], at[useful], np.broadcast_to(element[:, None], at.shape)[useful]
        np.minimum.at(least, slot, came)
        log.append((slot, came, who))
        time, drawn = at[:, -1], drawn + step
        open_ = time < least.reshape(docs, registers).max(axis=1)[doc]
        doc, element, weight, time = doc[open_], element[open_], weight[open_], time[open_]
        step = max(1, min(2 * step if drawn > 2 else 1, _DRAWS // max(1, len(doc))))
    out = np.zeros(docs * registers, dtype=np.uint64)
    for slot, came, who in log:
        won = came == least[slot]
        out[slot[won]] = who[won]
    return out.reshape(docs, registers)


def _node(words: Hashed) -> np.ndarray:
    """A 64-bit number for the word sequence of every document; 0 without words."""
    many = np.diff(words.first)
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], many)
    total = np.concatenate([[0], np.cumsum(mix(words.hashes + mix(place.astype(np.uint64) + np.uint64(1))))]).astype(np.uint64)
    return np.where(many > 0, mix(total[words.first[1:]] - total[words.first[:-1]] + many.astype(np.uint64)), np.uint64(0))


def _bands(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, docs: int) -> np.ndarray:
    """The band hashes of each document's signature, one row per document."""
    registers = sketch(doc, element, weight, docs)[:, :BANDS * ROWS].reshape(docs, BANDS, ROWS)
    band = np.zeros((docs, BANDS), dtype=np.uint64)
    for k in range(ROWS):
        band = mix(band * np.uint64(3) + registers[:, :, k])
    return mix(band + np.arange(BANDS, dtype=np.uint64))


def sketches(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """id, node (equal word sequences share it; 0 without words) and band hashes of every document.

    The first ``BANDS`` hashes are those of the shingle set; a text that repeats shingles has as many again by weight.
    """

    def make(column: pa.Array) -> list[pa.Array]:
        nodes, bands, banded = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, _, words in chunks(column):
            n = len(words.first) - 1
            doc, gram, weight = shingle_weights(words)
            full, repeats = np.flatnonzero(np.diff(words.first) > 0), np.unique(doc[weight > 1])
            heavy = np.isin(doc, repeats)
            band = np.concatenate([_bands(doc, gram, np.ones(len(doc)), n)[full],
                                   _bands(np.searchsorted(repeats, doc[heavy]), gram[heavy], weight[heavy], len(repeats))])
            owner = np.concatenate([full, repeats])
            nodes.append(_node(words))
            bands.append(band[np.argsort(owner, kind="stable")].ravel())
            banded.append(np.bincount(owner, minlength=n) * BANDS)
        return [pa.array(np.concatenate(nodes).view(np.int64)),
                lists(np.concatenate(bands).view(np.int64), np.concatenate(banded), pa.int64())]

    found = map_texts(docs, text, [doc_id], "node long, bands array<long>", make)
    return found.select(F.col(f"`{doc_id}`").alias("id"), "_found.*")


def shingle_sets(docs: DataFrame, text: str, wanted: DataFrame) -> DataFrame:
    """node, shingles (a set of 32-bit hashes) of the ``wanted`` nodes, one row each."""

    def make(column: pa.Array) -> list[pa.Array]:
        nodes, sets, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for _, _, words in chunks(column):
            doc, gram, _ = shingle_weights(words)
            nodes.append(_node(words))
            sets.append((gram >> np.uint64(32)).astype(np.uint32))
            sizes.append(np.bincount(doc, minlength=len(words.first) - 1))
        return [pa.array(np.concatenate(nodes).view(np.int64)),
                lists(np.concatenate(sets).view(np.int32), np.concatenate(sizes), pa.int32())]

    found = map_texts(docs, text, [], "node long, shingles array<int>", make)
    return found.select("_found.*").join(sent_if_small(wanted), "node", "left_semi").dropDuplicates(["node"])


def components(edges: DataFrame) -> DataFrame:
    """node, class (its smallest connected node) of every node in ``edges`` (a, b), by large-star and small-star steps.

    Every step hangs nodes nearer to the smallest node they know; the steps end when nothing moves.
    """
    pairs, before = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*").where("a != b").distinct()
        pairs = saved(small, "edges")
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            # every node now hangs on the smallest node of its component
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("class"))
        before = state


def _in_classes(rows: DataFrame, classes: DataFrame | None, node: str = "node", name: str = "class") -> DataFrame:
    """The rows with the class of their ``node``: itself, as long as it is linked to nothing."""
    if classes is None:
        return rows.withColumn(name, F.col(node))
    found = classes.select(F.col("node").alias(node), F.col("class").alias("_class"))
    return rows.join(sent_if_small(found), node, "left").withColumn(name, F.coalesce("_class", node)).drop("_class")


def merged(classes: DataFrame | None, links: DataFrame) -> DataFrame | None:
    """node, class after further ``links`` (a, b): classes are joined as wholes, so old links aren't walked again."""
    links = saved(_in_classes(_in_classes(links, classes, "a", "ca"), classes, "b", "cb"), "links")
    if links.isEmpty():
        return classes
    whole = saved(components(links.select(F.col("ca").alias("a"), F.col("cb").alias("b"))), "classes")
    if classes is None:
        known = whole
    else:
        alone = links.select(F.explode(F.array("ca", "cb")).alias("node")).distinct()
        known = classes.unionByName(alone.join(sent_if_small(classes), "node", "left_anti").withColumn("class", F.col("node")))
        known = _in_classes(known.withColumnRenamed("class", "old"), whole, "old", "class").select("node", "class")
    top = known.select(F.col("class").alias("node"), "class")
    return saved(known.unionByName(top).distinct(), "classes")


def _verified(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of nodes whose shingle sets have a Jaccard similarity of ``least`` or more."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(shared >= least * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def _leader_pairs(keys: DataFrame, own: bool) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of every node with its bucket's leader, and the buckets that this may not settle. keys: bucket, node, class.

    The leader is the first node in one random order, or in an order of each bucket's ``own``. Nodes of its class need no pair.
    """
    draw = F.xxhash64("node", "bucket") if own else F.xxhash64("node")
    leader = saved(keys.groupBy("bucket").agg(
        F.min_by(F.struct("node", "class"), draw).alias("leader"), F.min("class").alias("c0"), F.max("class").alias("c1")
    ).where("c0 != c1").select("bucket", "leader"), "leaders")
    rest = saved(keys.join(sent_if_small(leader), "bucket").where("class != leader.class"), "compared")
    open_ = rest.groupBy("bucket").agg(F.min("class").alias("c0"), F.max("class").alias("c1")).where("c0 != c1").select("bucket")
    return rest.select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).distinct(), open_


def node_classes(docs: DataFrame, text: str, rows: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """node, class of every node that is linked to another. rows: the sketches of ``docs``."""
    every = rows.select("node", F.posexplode("bands").alias("place", "bucket"))
    shared = (every.groupBy("bucket").agg(F.min("node").alias("c0"), F.max("node").alias("c1"))
              .where("c0 != c1").select("bucket"))
    keys = saved(every.join(sent_if_small(saved(shared, "buckets")), "bucket", "left_semi").distinct(), "keys")
    sets = saved(shingle_sets(docs, text, saved(keys.select("node").distinct(), "candidates")), "sets")
    classes, unsettled = None, []
    for start, stop in zip(STEPS, STEPS[1:]):
        block = _in_classes(keys.where((F.col("place") % BANDS).between(start, stop - 1)), classes)
        pairs, open_ = _leader_pairs(block, own=False)
        unsettled.append(open_)
        classes = merged(classes, _verified(saved(pairs, "pairs"), sets, least))
    open_ = saved(reduce(DataFrame.unionByName, unsettled), "unsettled")
    keys = saved(keys.join(sent_if_small(open_), "bucket", "left_semi"), "keys")
    bands = saved(rows.join(sent_if_small(saved(keys.select("node").distinct(), "candidates")), "node", "left_semi")
                  .select("node", "bands").dropDuplicates(["node"]), "bands")
    for start in range(1, BANDS, SPLITS):
        known = saved(_in_classes(keys, classes), "known")
        mixed = known.groupBy("bucket").agg(F.min("class").alias("c0"), F.max("class").alias("c1")).where("c0 != c1").select("bucket")
        mixed = saved(known.join(sent_if_small(saved(mixed, "mixed")), "bucket", "left_semi"), "mixed")
        if mixed.isEmpty():
            break
        # the further band comes from the same signature as the bucket's
        further = ", ".join(f"xxhash64(bucket, bands[place - place % {BANDS} + (place + {k}) % {BANDS}])" for k in range(start, min(start + SPLITS, BANDS)))
        finer = mixed.join(bands, "node").select("node", "class", F.explode(F.expr(f"array({further})")).alias("bucket"))
        pairs, _ = _leader_pairs(saved(finer, "finer"), own=True)
        classes = merged(classes, _verified(saved(pairs, "pairs"), sets, least))
    return classes if classes is not None else keys.select("node", F.col("node").alias("class")).where("false")


def near_duplicate_classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, node, class_id (smallest id of its class), class_size, kept.

    Null and empty texts, and others without a word, are linked to nothing. Texts of fewer words than a shingle are
    linked only if their words are equal. Rows that repeat an id and its words share their fate.
    """
    rows = saved(sketches(docs, text, doc_id), "sketches")
    own = rows.where("node != 0").groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    own = saved(own.join(node_classes(docs, text, rows, least), "node", "left").withColumn("class", F.coalesce("class", "node")), "members")
    whole = own.groupBy("class").agg(F.min(F.struct("id", "node")).alias("first"), F.sum("n").alias("size"))
    member = own.join(whole, "class").select("node", "n", "first", "size")
    # a node with a thousandth of all rows is joined by broadcast: there are at most a thousand of them
    common = F.col("n") > rows.count() / 1000
    slim = rows.select("id", "node")
    hot = F.broadcast(member.where(common))
    joined = slim.join(hot, "node").unionByName(
        slim.join(hot.select("node"), "node", "left_anti").join(member.where(~common), "node", "left"))
    alone = F.col("first").isNull()
    return joined.select(
        F.col("id").alias("doc_id"), "node", F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("class_id"),
        F.coalesce("size", F.lit(1)).alias("class_size"),
        (alone | (F.col("node").eqNullSafe(F.col("first.node")) & F.col("id").eqNullSafe(F.col("first.id")))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least: float = SIMILARITY) -> DataFrame:
    """The documents, with all their columns, without those whose class keeps another one."""

    def nodes(column: pa.Array) -> list[pa.Array]:
        found = [_node(words) for _, _, words in chunks(column)]
        return [pa.array(np.concatenate(found).view(np.int64) if found else [], pa.int64())]

    gone = near_duplicate_classes(docs, text, doc_id, least).where("not kept").select("doc_id", F.col("node").alias("gone")).distinct()
    known = map_texts(packed(docs, text=text, id=doc_id), "text", ["row", "id"], "node long", nodes)
    same = known["id"].eqNullSafe(gone["doc_id"]) & (known["_found.node"] == gone["gone"])
    return known.join(gone, same, "left_anti").select("row.*")
