"""Fixity audit of web-archive replicas with Merkle trees.

Records are hashed where they lie. The hashes of an archive's ordered offset ranges form a tree: a leaf covers
``RANGE_BYTES`` of the file, an inner node ``FAN`` nodes below. Two replicas are compared from the roots down, and
only branches that differ are followed, until single records are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwatch.llm.storage import saved, sent_if_small

ARCHIVE_BYTES = 256 << 20
RANGE_BYTES = 1 << 20
FAN = 16


def archive_records(pages: DataFrame, record_id: str = "page_id", url: str = "url", body: str = "html",
                    archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Pages as WARC response records: archive, offset, length, record_id, record.

    Pages are spread over archives of about ``archive_bytes`` by a hash of their contents and their place in
    the table; an archive is written in the order of that place. Null urls and bodies are written as empty ones.
    """
    text = F.coalesce(F.col(f"`{body}`"), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(F.col(f"`{url}`"), F.lit("")),
        F.lit("\r\nContent-Length: "), F.octet_length(text).cast("string"), F.lit("\r\n\r\n"), text, F.lit("\r\n\r\n"))
    total = pages.agg(F.sum(F.octet_length(f"`{body}`"))).first()[0] or 0
    archives = 1 + total // archive_bytes
    placed = pages.select(F.col(f"`{record_id}`").alias("record_id"), record.alias("record"), F.monotonically_increasing_id().alias("place"))
    placed = placed.withColumn("archive", F.pmod(F.xxhash64("place", "record"), F.lit(archives)).cast("int"))
    length = F.octet_length("record").cast("long")
    before = Window.partitionBy("archive").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select("archive", (F.sum(length).over(before) - length).alias("offset"), length.alias("length"), "record_id", "record")


def _digests(records: DataFrame) -> DataFrame:
    return saved(records.select("archive", "offset", "length", "record_id",
                                F.sha2(F.coalesce(F.col("record"), F.lit("")).cast("binary"), 256).alias("digest")), "digests")


def _level(below: DataFrame, position: str, span: int) -> DataFrame:
    """Parents of ``below``: archive, node, digest of the children in order."""
    children = F.array_sort(F.collect_list(F.struct(F.col(position), F.col("digest"))))
    joined = F.array_join(F.transform(children, lambda c: F.concat(c[position].cast("string"), F.lit(":"), c["digest"])), ",")
    return saved(below.groupBy("archive", F.floor(F.col(position) / span).alias("parent")).agg(
        F.sha2(joined.cast("binary"), 256).alias("digest")).withColumnRenamed("parent", "node"), "tree")


def _differing(one: DataFrame, other: DataFrame, position: str) -> DataFrame:
    a, b = one.alias("a"), other.alias("b")
    return a.join(b, ["archive", position], "full").where(~F.col("a.digest").eqNullSafe(F.col("b.digest")))


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas: archive, offset, record_id, state (changed, missing, added).

    Both need archive, offset, length, record_id and record. ``missing`` is in the primary alone, ``added`` in the
    replica alone. Equal replicas, empty ones too, give no rows. A null record counts as an empty one.
    """
    leaves = [_digests(primary), _digests(replica)]
    trees = [[_level(x, "offset", RANGE_BYTES)] for x in leaves]
    top = max(x.agg(F.max("node")).first()[0] or 0 for x, in trees)
    while top:
        for tree in trees:
            tree.append(_level(tree[-1], "node", FAN))
        top //= FAN
    levels = list(zip(*trees, strict=True))[::-1]
    branch = saved(_differing(*levels[0], "node").select("archive", "node"), "branches")
    for level in levels[1:]:
        parent = sent_if_small(branch.withColumnRenamed("node", "parent"))
        one, other = (x.withColumn("parent", F.floor(F.col("node") / FAN)).join(parent, ["archive", "parent"], "left_semi") for x in level)
        branch = saved(_differing(one, other, "node").select("archive", "node"), "branches")
    one, other = (x.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(sent_if_small(branch), ["archive", "node"], "left_semi") for x in leaves)
    state = F.when(F.col("b.digest").isNull(), "missing").when(F.col("a.digest").isNull(), "added").otherwise("changed")
    return _differing(one, other, "offset").select(
        "archive", "offset", F.coalesce("a.record_id", "b.record_id").alias("record_id"), state.alias("state"))
