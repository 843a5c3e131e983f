"""Mixing sources to target weights, in Spark functions only.

Words are totalled for each source, and the source's target over its size is its repetition rate. Every document is
taken floor(rate) times, and once more with the fraction as probability, drawn from a seeded hash of its id. Of
``SEEDS`` such draws, each source uses the one that comes nearest to its target, so that a few very long documents don't
take the mix off it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwatch.llm.storage import saved, sent_if_small

#: Weights that the sources get in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: How often a document may be repeated at most.
MOST = 3
#: Draws that a source chooses from.
SEEDS = 128

_STEPS = 2**52


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; 0 for null."""
    space = r"\x20\x09-\x0D"
    # every word with the space around it becomes one letter; what is left of a text without words is space
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), f"[{space}]*[^{space}]+[{space}]*", "x")
    return F.when(marks.startswith("x"), F.length(marks)).otherwise(0).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST) -> DataFrame:
    """source, source_size, target: the words that the mix should take from each source. sizes: source, source_size.

    All sizes are shared out by weight. No target is over ``most`` times its source's size; what is over goes to the
    others by weight. Sources ascend by code points, null last. ``sizes`` has one row for each source.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1).cast("double")
    full = most * F.col("source_size").cast("double")
    rows = sizes.withColumn("weight", weight).withColumn("full", full).withColumn("level", F.col("full") / F.col("weight"))
    # words for each unit of weight rise until all are shared out; sources fill up in the order of their levels
    every, before = Window.partitionBy(), Window.orderBy("level", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce(F.sum("full").over(before), F.lit(0.0))
    open_ = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    total = F.sum("source_size").over(every)
    rows = rows.withColumn("stops", filled + F.col("level") * open_ <= total)
    rest = total - F.coalesce(F.sum(F.when(F.col("stops"), F.col("full"))).over(every), F.lit(0.0))
    share = F.col("weight") * rest / F.sum(F.when(~F.col("stops"), F.col("weight"))).over(every)
    return rows.select("source", "source_size", F.when(F.col("stops"), F.col("full")).otherwise(F.least(share, "full")).alias("target"))


def mixture(docs: DataFrame, keep: list[str], text: str = "text", source: str = "source", doc_id: str = "doc_id",
            weights: Sequence[float] = WEIGHTS, most: float = MOST) -> DataFrame:
    """Columns ``keep`` of every document, then ``_found``: size, source_size, target (both its source's), copies.

    Documents that the mix leaves out have 0 copies. Null and empty texts have size 0. Documents without a source form
    one of their own. Rows that repeat an id and its size are drawn alike. The same table gives the same mix, however it is stored.
    """
    sized = saved(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), F.col(f"`{source}`").alias("source"),
        F.col(f"`{doc_id}`").alias("id"), word_count(F.col(f"`{text}`")).alias("size")), "sizes")
    shares = saved(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "targets").select(
        F.col("source").alias("of"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))
    rated = sized.join(sent_if_small(shares), F.col("source").eqNullSafe(F.col("of")))
    copies = lambda seed: F.floor("rate") + (
        F.pmod(F.xxhash64("id", "size", seed), F.lit(_STEPS)) < (F.col("rate") - F.floor("rate")) * _STEPS).cast("long")
    taken = (rated.select("of", "target", "size", "rate", "id", F.explode(F.sequence(F.lit(0), F.lit(SEEDS - 1))).alias("seed"))
             .groupBy("of", "seed").agg(F.abs(F.sum(F.col("size") * copies(F.col("seed"))) - F.first("target")).alias("off")))
    seeds = saved(taken.groupBy(F.col("of").alias("drawn")).agg(F.min(F.struct("off", "seed"))["seed"].alias("seed")), "seeds")
    return rated.join(sent_if_small(seeds), F.col("of").eqNullSafe(F.col("drawn"))).select(
        "kept.*", F.struct("size", "source_size", "target", copies(F.col("seed")).alias("copies")).alias("_found"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents with all their columns, each as often as the mix takes it; see ``mixture``."""
    found = mixture(docs, docs.columns, **options).where("_found.copies > 0")
    return found.select(*[found[f"`{c}`"] for c in docs.columns], F.explode(F.sequence(F.lit(1), "_found.copies")).alias("_copy")).drop("_copy")
