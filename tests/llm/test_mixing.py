"""Mixing against a plain count of words and a plain resharing of the excess."""

import os
import re

import pytest
from pyspark.sql import functions as F

from rankwatch.llm import mixing


def shared_out(sizes, weights=(5, 2, 1), most=3):
    """Targets by resharing what is over the limit until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full, rest = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = most * sizes[s]
            rest -= full[s]


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 500, "é": 3, "B": 40, None: 100}, {"a": 7}, {"a": 0, "b": 5}, {"a": 1, "b": 1, "c": 10**12}, {None: 0}])
def test_targets_equal_a_plain_resharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.targets(rows).collect()}
    assert found == pytest.approx(shared_out(sizes))


def test_words_of_odd_texts(spark):
    texts = [None, "", " \t\n", "a", " a  b\x0b\x0cc ", "x y z", " ", "xx x", "a\x00b\x1fc d"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(mixing.word_count(F.col("t")).alias("n"))
    assert [r.n for r in found.collect()] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_the_mix_meets_its_targets(spark, data_root, scale):
    docs = spark.read.parquet(os.path.join(data_root, scale, "documents.parquet"))
    rows = mixing.mixture(docs, ["source"]).select("source", "_found.*").collect()
    assert len(rows) == docs.count() and sum(r.size for r in rows) > 0
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        size, taken = sum(r.size for r in own), sum(r.size * r.copies for r in own)
        assert {r.source_size for r in own} == {size} and max(r.copies for r in own) <= 3
        assert abs(taken - own[0].target) <= 0.02 * own[0].target + 10


def test_a_document_is_repeated_with_its_columns(spark):
    rows = [(k, "big", "w " * 10, k) for k in range(200)] + [(k, "small", "w " * 5, k) for k in range(200, 210)] + [(None, None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies long").withColumn("size", F.lit("own"))
    plan = {r.doc_id: r._found.copies for r in mixing.mixture(docs, ["doc_id"]).collect()}
    found = mixing.mix(docs)
    assert found.columns == docs.columns
    counts = {r.doc_id: r.n for r in found.groupBy("doc_id", "copies", "size").agg(F.count("*").alias("n")).collect()}
    assert counts == {k: n for k, n in plan.items() if n} and plan == {r.doc_id: r._found.copies for r in mixing.mixture(docs.repartition(9), ["doc_id"]).collect()}


def test_an_empty_table_gives_an_empty_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mix(docs).count() == 0
