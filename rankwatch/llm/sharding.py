"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a hash of the key. A bucket that is over its byte limit splits on
its next bit, and only such buckets do, until every shard fits. Sizes are first summed at a depth a little below the
expected one, so that one pass settles nearly all buckets; only the rows of buckets that are still too large go on.
Every shard is then written as one file, by a single shuffle on the shard's name.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwatch.llm.storage import saved, sent_if_small

SHARD_BYTES = 64 << 20
#: Bits looked at beyond those that even buckets would need, and bits added for buckets that stay too large.
_SLACK, _MORE = 4, 8


def _prefix(address: Column, bits: int) -> Column:
    return F.shiftrightunsigned(address, 64 - bits) if bits else F.lit(0).cast("long")


def assign_shards(docs: DataFrame, text: str = "text", key: str = "doc_id", limit: int = SHARD_BYTES) -> DataFrame:
    """One row per document: the key, bytes (UTF-8), shard (its hash prefix in binary), depth, shard_bytes, fits.

    Null texts have no bytes. A key whose rows alone are over the limit is hashed together with a row number,
    so it spreads over several shards. ``fits`` is false only for a single document over the limit, alone in its shard.
    An empty table gives no rows.
    """
    return _place(saved(_measured(docs, text, key).drop("document"), "sizes"), limit).select(
        F.col("key").alias(key), "bytes", "shard", "depth", "shard_bytes", "fits")


def write_shards(docs: DataFrame, path: str, text: str = "text", key: str = "doc_id", limit: int = SHARD_BYTES) -> DataFrame:
    """Write every document into its shard below ``path`` (a new folder), and return what the files hold.

    Each shard is one folder ``shard=<hash prefix>`` with one file of whole rows: document (all columns of docs), bytes and
    depth. Rules for nulls, heavy keys and long documents are those of ``assign_shards``; an empty table gives no shard.
    """
    placed = _place(saved(_measured(docs, text, key), "documents", "zstd"), limit).select("document", "bytes", "depth", "shard")
    placed.repartition("shard").write.partitionBy("shard").parquet(path, compression="zstd")
    # a single shard has an empty prefix, which a folder name can't hold
    return docs.sparkSession.read.schema(placed.schema).parquet(path).withColumn("shard", F.coalesce("shard", F.lit("")))


def _measured(docs: DataFrame, text: str, key: str) -> DataFrame:
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col(f"`{key}`").alias("key"),
                       F.coalesce(F.octet_length(f"`{text}`"), F.lit(0)).cast("long").alias("bytes"), F.monotonically_increasing_id().alias("row"))


def _place(rows: DataFrame, limit: int) -> DataFrame:
    """rows (key, bytes, row and any others) with shard, depth, shard_bytes and fits."""
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    heavy = saved(rows.groupBy(F.xxhash64("key").alias("hash")).agg(F.sum("bytes").alias("b")).where(F.col("b") > limit)
                  .select("hash", F.lit(True).alias("heavy")), "heavy-keys")
    open_rows = rows.withColumn("hash", F.xxhash64("key")).join(sent_if_small(heavy), "hash", "left").select(
        *rows.columns, F.when(F.col("heavy"), F.xxhash64("key", "row")).otherwise(F.col("hash")).alias("address"))
    settled, above = None, 0
    depth = min(64, max(0, math.ceil(math.log2(max(1, total / limit)))) + _SLACK)
    while True:
        cells = saved(open_rows.groupBy(_prefix(F.col("address"), depth).alias("cell"))
                      .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n")), "cells")
        at = lambda first, last: F.explode(F.array(*[
            F.struct(F.lit(d).alias("depth"), F.shiftrightunsigned("cell", depth - d).alias("prefix")) for d in range(first, last + 1)]))
        fitting = saved(cells.select("bytes", "n", at(above, depth).alias("at")).groupBy("at")
                        .agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("n"))
                        .where((F.col("shard_bytes") <= limit) | (F.col("n") == 1) | (F.col("at.depth") == 64))
                        .select("at.*", "shard_bytes"), "fitting")
        # splitting stopped at the buckets that fit while the one above them did not
        parents = fitting.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("above"))
        directory = saved(fitting.withColumn("above", F.shiftrightunsigned("prefix", 1))
                          .join(parents, ["depth", "above"], "left_anti").select("depth", "prefix", "shard_bytes"), "directory")
        first, last = directory.agg(F.min("depth"), F.max("depth")).first()
        shard = cells.limit(0).select("cell", F.lit(None).cast("struct<depth int, prefix long, shard_bytes long>").alias("to"))
        if first is not None:
            shard = saved(cells.select("cell", at(first, last).alias("at")).select("cell", "at.*")
                          .join(sent_if_small(directory), ["depth", "prefix"])
                          .select("cell", F.struct("depth", "prefix", "shard_bytes").alias("to")), "cells-to-shards")
        placed = open_rows.withColumn("cell", _prefix(F.col("address"), depth)).join(sent_if_small(shard), "cell", "left")
        done = placed.where("to is not null").select(
            *rows.columns, F.when(F.col("to.depth") == 0, "").otherwise(
                F.substring(F.lpad(F.bin("to.prefix"), 64, "0"), F.lit(65) - F.col("to.depth"), F.col("to.depth"))).alias("shard"),
            F.col("to.depth").alias("depth"), F.col("to.shard_bytes").alias("shard_bytes"),
            (F.col("to.shard_bytes") <= limit).alias("fits"))
        settled = done if settled is None else settled.unionByName(done)
        if cells.join(shard, "cell", "left_anti").isEmpty():
            return settled
        open_rows = saved(placed.where("to is null").select(*rows.columns, "address"), "oversized")
        above, depth = depth + 1, min(64, depth + _MORE)
