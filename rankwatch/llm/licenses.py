"""License notices by an exact set-similarity join, in Spark functions only.

A text block is a run of words as long as a template, or the whole text where that is shorter. A template is contained in it when at least the share ``contained`` of the
template's words occurs there. Template words are ordered by how often all documents use them. A block that
meets the threshold must hold one of the template's first (rarest) words, so only places of those become candidates.
Length and position bounds drop blocks that leave the text and words too far down the order; the rest is verified.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """label; the notice's words; the share of them that a block must hold; exact: the words in this very order."""

    label: str
    words: str
    contained: float = 0.8
    exact: bool = False


#: Phrases that name a licence, counted place by place.
PHRASES = (Template("mit", "mit license", 1.0, True), Template("apache", "apache license", 1.0, True),
           Template("gpl", "general public license", 1.0, True))
#: Longer notices, which may be worded a little differently.
NOTICES = (
    Template("cc-by-nc", "licensed under cc by nc 4 0", 1.0),
    Template("cc-by-sa", "licensed under cc by sa 4 0", 1.0),
    Template("gpl-notice", "this work is licensed under the gnu general public license version 3"),
    Template("apache-notice", "licensed under the apache license version 2 0"),
    Template("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd-notice", "redistribution and use in source and binary forms with or without modification are permitted"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: Column) -> Column:
    """Words of a text: A-Z folded, cut at every other ASCII character that is no letter or digit."""
    folded = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _prefixes(templates: tuple[Template, ...], counts: dict[str, int]) -> list[tuple]:
    """One row per template and prefix word, by global frequency order."""
    rows = []
    for t in templates:
        words = t.words.split()
        order = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
        need = math.ceil(t.contained * len(order) - 1e-9)
        for rank, word in enumerate(order[:len(order) - need + 1]):
            # an exact template can only start where its word's own place says
            places = [i for i, w in enumerate(words) if w == word] if t.exact else list(range(len(words)))
            rows.append((word, t.label, words, len(order), need, order[:rank], places, t.exact))
    return rows


def find_licenses(docs: DataFrame, keep: list[str], text: str = "text", phrases: tuple[Template, ...] = PHRASES,
                  notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """Columns ``keep`` of every document and ``found``: n_words, places (start, label of each exact phrase),
    notices (labels of contained templates), blocks (start, length, share and label of every block that contains one,
    overlapping blocks included) and score (the largest share of a template found, 0 without any).

    Null and empty texts have no words and no labels. Repeated rows are reported each for itself.
    """
    spark, templates = docs.sparkSession, phrases + notices
    vocabulary = sorted({w for t in templates for w in t.words.split()})
    used = docs.select(F.explode(F.filter(text_words(F.col(f"`{text}`")), lambda w: w.isin(vocabulary))).alias("word"))
    counts = {r["word"]: r["n"] for r in used.groupBy("word").agg(F.count("*").alias("n")).collect()}
    prefixes = _prefixes(templates, counts)
    table = spark.createDataFrame(prefixes, "word string, label string, template array<string>, size int, need int, "
                                            "rarer array<string>, places array<int>, exact boolean")
    rare, reach = sorted({r[0] for r in prefixes}), max(len(t.words.split()) for t in templates)
    split = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), text_words(F.col(f"`{text}`")).alias("words"),
                        F.monotonically_increasing_id().alias("row"))
    hits = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
    near = F.transform(hits, lambda i: F.struct(
        i.alias("at"), F.element_at("words", i + 1).alias("word"), F.greatest(i - (reach - 1), F.lit(0)).alias("from"),
        F.slice("words", F.greatest(i - (reach - 1), F.lit(0)) + 1, F.lit(2 * reach - 1)).alias("around")))
    places = (split.select("kept", "row", F.size("words").cast("long").alias("n_words"), F.explode_outer(near).alias("hit"))
              .select("kept", "row", "n_words", "hit.*").join(F.broadcast(table), "word", "left"))
    # every block of that length that holds the prefix word and lies whole in the text
    length = F.least(F.size("template").cast("long"), "n_words")
    starts = F.filter(F.transform("places", lambda p: F.col("at") - p), lambda s: (s >= 0) & (s + length <= F.col("n_words")))
    block = lambda s: F.slice("around", s - F.col("from") + 1, F.size("template"))
    shared = lambda s: F.size(F.array_intersect(block(s), F.col("template")))
    # a rarer template word in the block means that the block was already found from there
    good = lambda s: F.when(F.col("exact"), block(s) == F.col("template")).otherwise(
        (shared(s) >= F.col("need")) & ~F.arrays_overlap(block(s), F.col("rarer")))
    checked = places.withColumn("starts", F.filter(starts, good)).withColumn(
        "share", F.array_max(F.transform("starts", lambda s: shared(s) / F.col("size")))).withColumn("blocks", F.when(~F.col("exact"), F.transform("starts", lambda s: F.struct(
            s.cast("long").alias("start"), length.alias("length"), (shared(s) / F.col("size")).alias("share"), F.col("label").alias("label")))))
    exact = F.when(F.col("exact") & (F.size("starts") > 0), F.transform("starts", lambda s: F.struct(s.cast("long").alias("start"), F.col("label").alias("label"))))
    return checked.groupBy("row").agg(
        F.first("kept").alias("kept"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list(exact)).alias("places"),
        F.collect_set(F.when(~F.col("exact") & (F.size("starts") > 0), F.col("label"))).alias("notices"),
        # a block that holds a prefix word twice is found twice
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("blocks")))).alias("blocks"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).select("kept.*", F.struct("n_words", "places", "notices", "blocks", "score").alias("_found"))
